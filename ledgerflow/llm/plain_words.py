"""Fast path that passes plain words directly to the model of a byte-level BPE tokenizer.

The ``tokenizers`` library spends most of its time per word on pre-tokenization and offset
tracking. Plain words need neither, and no token spans two of them. They can therefore be encoded
in batches, and the resulting ids split back into words using each token's byte length.
"""

import re
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from ledgerflow.llm.arrays import to_binary_array, sizes_to_offsets, get_string_buffers

# A word consists of Latin, Greek or Cyrillic letters, with optional trailing punctuation after an
# ASCII letter. A plain pre-token is a space followed by one or more words separated by single newlines.
_PUNCTUATION_PATTERN = "[!-&(-/:;?]"
_WORD_PATTERN = f"[A-Za-zÀ-ÖØ-öø-ſΑ-Ρα-ωА-я]+(?:[A-Za-z]{_PUNCTUATION_PATTERN}+)?"
_PLAIN_WORDS_PATTERN = rf"^ {_WORD_PATTERN}(?:\n{_WORD_PATTERN})*$"
# Matches tokens that cross a boundary between these parts. U+0120 encodes a space and U+010A a newline.
_CROSS_BOUNDARY_PATTERN = re.compile(f"[A-Za-z]{_PUNCTUATION_PATTERN}|.[ĠĊ]|Ċ.")
_WORDS_PER_CALL = 64


class PlainWordEncoder:
    """Fast-path encoder for plain words. The tokenizer must pass the :meth:`suits` check."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._merges = Tokenizer(tokenizer.model)
        vocab = self._merges.get_vocab()
        self._lengths = np.zeros(max(vocab.values()) + 1, np.int64)
        self._lengths[list(vocab.values())] = list(map(len, vocab))
        # Printable bytes map to themselves; the rest map to code points starting at 256.
        self._alphabet = np.arange(256, dtype="<u2")
        is_unprintable = ~np.isin(self._alphabet, list(map(ord, ByteLevel.alphabet())))
        self._alphabet[is_unprintable] = 256 + np.arange(is_unprintable.sum())

    @staticmethod
    def suits(tokenizer: Tokenizer) -> bool:
        """Return whether concatenated plain words get the same ids as when encoded individually."""
        model = tokenizer.model
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        return (
            tokenizer.normalizer is None
            and isinstance(tokenizer.pre_tokenizer, ByteLevel)
            and isinstance(model, BPE)
            and not (model.ignore_merges or model.continuing_subword_prefix)
            and not model.end_of_word_suffix
            and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
            and all(token.content.startswith(("<", "[")) for token in added_tokens)
            and not any(
                _CROSS_BOUNDARY_PATTERN.search(token)
                and not tokenizer.decode([token_id]).isspace()
                for token, token_id in tokenizer.get_vocab().items()
            )
        )

    @staticmethod
    def among(pretokens: pa.Array) -> np.ndarray:
        """Return a boolean mask of the pre-tokens that are plain words."""
        return pc.match_substring_regex(pretokens, _PLAIN_WORDS_PATTERN).to_numpy(
            zero_copy_only=False
        )

    def encode(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each plain word as packed int32 bytes."""
        data, offsets = get_string_buffers(words)
        text = self._alphabet[data].tobytes().decode("utf-16-le")
        chunks = [
            text[start:end]
            for start, end in pairwise([*offsets[::_WORDS_PER_CALL].tolist(), None])
        ]
        encodings = self._merges.encode_batch_fast(chunks, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return to_binary_array(
            ids, np.searchsorted(sizes_to_offsets(self._lengths[ids]), offsets)
        )
