"""Tokenizer wrappers and pre-tokenization of texts into independently encodable units.

A pre-token is a word with its leading spaces. Supported tokenizers never produce a token that
spans two pre-tokens, and most pre-tokens repeat, so each distinct one is encoded once and cached.
"""

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerflow.llm.arrays import (
    to_pylist,
    to_binary_array,
    sizes_to_offsets,
    get_string_buffers,
    merge_by_mask,
)
from ledgerflow.llm.plain_words import PlainWordEncoder
from ledgerflow.llm.worker_cache import WorkerCache

# SentencePiece represents a space with this character.
SPACE_MARKER = "\u2581"
# Sample text used to check that a tokenizer can encode pre-tokens independently.
_PROBE_TEXT = (
    " One of the  things,\n it's \ufb01ne \u00a0 here \u2581 \t12 3.   Caf\u00e9 "
)


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a SentencePiece ``.model`` file or a ``tokenizers`` ``.json`` file."""

    content: bytes
    is_sentencepiece: bool

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        """Read and validate the file on the driver; executors receive it by broadcast."""
        file = cls(Path(path).read_bytes(), str(path).endswith(".model"))
        if not encoder_for(file).respects_pretokens():
            raise ValueError(
                f"The tokenizer {path} does not encode each word on its own."
            )
        return file


class Pretokens(NamedTuple):
    """Dictionary-encoded pre-tokens: ``codes`` index ``distinct``; text ``i`` starts at ``bounds[i]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def pretokenize(texts: pa.Array, leading_space: bool) -> Pretokens:
    """Split texts before every space that follows a visible character.

    With ``leading_space``, non-empty texts are first prefixed with a space, matching
    SentencePiece's dummy prefix.
    """
    if leading_space:
        prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
        texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, prefixed)
    data, text_offsets = get_string_buffers(texts)
    space_positions = np.flatnonzero(data == 0x20)
    prev1, prev2, prev3 = (
        data.take(space_positions - lag, mode="clip") for lag in (1, 2, 3)
    )
    # In UTF-8, all non-ASCII whitespace and the space marker start with byte C2, E1, E2 or E3.
    maybe_whitespace = (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_positions[(prev1 > 0x20) & ~maybe_whitespace]] = True
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    all_pretokens = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    encoded = all_pretokens.dictionary_encode()
    return Pretokens(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(offsets, text_offsets),
    )


def concat_token_ids(
    pretokens: Pretokens, ids: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids of all texts and the offset of each pre-token.

    ``ids`` holds the token ids of each distinct pre-token as packed int32 bytes.
    """
    data, byte_offsets = get_string_buffers(ids.take(pretokens.codes))
    return data.view(np.int32), byte_offsets // 4


class Encoder:
    """Common interface to both tokenizer libraries, without special tokens, truncation or padding."""

    def __init__(self, file: TokenizerFile) -> None:
        self.leading_space = file.is_sentencepiece
        self._plain_words = None
        if file.is_sentencepiece:
            self._model = SentencePieceProcessor(model_proto=file.content)
            self.n_ids = self._model.get_piece_size()
        else:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._model = Tokenizer.from_buffer(file.content)
            self._model.no_truncation()
            self._model.no_padding()
            self.n_ids = max(self._model.get_vocab().values()) + 1
            if PlainWordEncoder.suits(self._model):
                self._plain_words = PlainWordEncoder(self._model)

    def encode(self, pretokens: list[str]) -> list[list[int]]:
        """Return the token ids of each pre-token."""
        if not self.leading_space:
            return self._encode_texts(pretokens)
        # SentencePiece restores the stripped leading space, unless the remaining text is empty.
        encoded = self._encode_texts([pretoken[1:] for pretoken in pretokens])
        return [ids or [self._model.piece_to_id(SPACE_MARKER)] for ids in encoded]

    def id_records(self, pretokens: pa.Array) -> pa.Array:
        """Return the token ids of each pre-token as packed int32 bytes."""
        if self._plain_words is None:
            return _to_id_records(self.encode(to_pylist(pretokens)))
        is_plain = self._plain_words.among(pretokens)
        non_plain_ids = _to_id_records(
            self.encode(to_pylist(pretokens.filter(~is_plain)))
        )
        return merge_by_mask(
            is_plain,
            self._plain_words.encode(pretokens.filter(is_plain)),
            non_plain_ids,
        )

    def respects_pretokens(self) -> bool:
        """Return whether the probe text gets the same ids encoded whole and per pre-token."""
        pretokens = pretokenize(pa.array([_PROBE_TEXT]), self.leading_space)
        id_lists = self.encode(to_pylist(pretokens.distinct.take(pretokens.codes)))
        return [token_id for ids in id_lists for token_id in ids] == self._encode_texts(
            [_PROBE_TEXT]
        )[0]

    def _encode_texts(self, texts: list[str]) -> list[list[int]]:
        if self.leading_space:
            return self._model.encode(texts, num_threads=1) if texts else []
        return [
            encoding.ids
            for encoding in self._model.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


@lru_cache(maxsize=2)
def encoder_for(file: TokenizerFile) -> Encoder:
    """Return the encoder for a tokenizer file, cached per process."""
    return Encoder(file)


@lru_cache(maxsize=1)
def worker_cache(
    file: TokenizerFile, compute: Callable[[TokenizerFile, pa.Array], pa.Array]
) -> WorkerCache:
    """Return the process-wide cache, reused across tasks until ``file`` or ``compute`` changes."""
    return WorkerCache(partial(compute, file))


def encode_texts(texts: pa.Array, file: TokenizerFile) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened token ids and per-text offsets, matching the library's whole-text encoding."""
    pretokens = pretokenize(texts, file.is_sentencepiece)
    ids, pretoken_offsets = concat_token_ids(
        pretokens, encode_pretokens_cached(pretokens.distinct, file)
    )
    return ids, pretoken_offsets[pretokens.bounds]


def encode_pretokens_cached(pretokens: pa.Array, file: TokenizerFile) -> pa.Array:
    """Return the token ids of distinct pre-tokens as packed int32 bytes, using the worker cache."""
    return worker_cache(file, _encode_id_records)(pretokens)


def _encode_id_records(file: TokenizerFile, pretokens: pa.Array) -> pa.Array:
    return encoder_for(file).id_records(pretokens)


def _to_id_records(id_lists: list[list[int]]) -> pa.Array:
    ids = np.fromiter(chain.from_iterable(id_lists), np.int32)
    return to_binary_array(ids, sizes_to_offsets(list(map(len, id_lists))))
