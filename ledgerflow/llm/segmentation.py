"""SentencePiece encoding with N-best segmentation of whole texts, and decoding."""

from bisect import bisect_left
from itertools import accumulate, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import (
    to_pylist,
    to_binary_array,
    sizes_to_offsets,
    get_string_buffers,
)
from ledgerflow.llm.frames import select_id_and_text
from ledgerflow.llm.piece_lattice import (
    NO_ALTERNATIVE_MARGIN,
    SCORE_UNIT,
    Lattice,
    vocabulary_for,
)
from ledgerflow.llm.pretokens import (
    TokenizerFile,
    pretokenize,
    concat_token_ids,
    worker_cache,
)
from ledgerflow.operators.tasks import ColumnBatch, map_slices

_ENCODED_SCHEMA = """
    doc_id long, n_tokens long, ids array<int>, score double,
    alternatives array<struct<
        score: double, edits: array<struct<start: int, length: int, ids: array<int>>>>>,
    round_trip boolean
"""
# Approximate text size per lattice. Limits memory: a lattice uses well over 100 bytes per character.
_LATTICE_TEXT_BYTES = 64 * 1024


def encode_pieces(documents: DataFrame, model_path: str, n_best: int = 4) -> DataFrame:
    """Encode each row as ``(doc_id, n_tokens, ids, score, alternatives, round_trip)``.

    ``ids`` is the most probable segmentation of the whole text and ``score`` its log-probability.
    ``alternatives`` holds up to ``n_best - 1`` further segmentations, best first. Each is stored
    as its score and a list of edits to ``ids``; :func:`get_ids_at_rank` applies the edits.
    ``round_trip`` is true if decoding ``ids`` reproduces the text, which always holds for a
    model with byte fallback. For a BPE model, the best path may differ from the result of BPE
    merging, but the SentencePiece library decodes both to the same text.

    Pieces never span words, so the best path and its margin over the second best are computed
    once per distinct word. The N best paths of a text can differ only in the N - 1 words with
    the smallest margins, so the A* search runs on a lattice of those words only.

    Ties favour longer final pieces and earlier words. A null or empty text has no ids, score 0
    and no alternatives. Duplicate rows and rows with a null id are encoded like any other.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1.")
    model_broadcast = documents.sparkSession.sparkContext.broadcast(
        _load_model(model_path)
    )

    def encode_batch(batch: pa.RecordBatch) -> ColumnBatch:
        return batch["doc_id"], *_segment_texts(
            batch["text"], model_broadcast.value, n_best
        )

    return map_slices(select_id_and_text(documents), encode_batch, _ENCODED_SCHEMA)


def get_ids_at_rank(rank: int) -> Column:
    """Return the ids of the segmentation at ``rank`` (1 is the best), or null if there is none."""
    if rank == 1:
        return F.col("ids")

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["start"] + edit["length"] + 1, F.size(ids))
        return F.concat(F.slice(ids, 1, edit["start"]), edit["ids"], suffix)

    return F.aggregate(
        F.reverse(F.get("alternatives", rank - 2)["edits"]), F.col("ids"), apply_edit
    )


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``(doc_id, ids)`` rows to ``(doc_id, text)``.

    Control ids and nulls produce no output, so a null list decodes to an empty string.
    Out-of-vocabulary ids, the unknown id and invalid UTF-8 bytes become U+FFFD.
    """
    model_broadcast = encoded_df.sparkSession.sparkContext.broadcast(
        _load_model(model_path)
    )

    def decode_batch(batch: pa.RecordBatch) -> ColumnBatch:
        vocabulary = vocabulary_for(model_broadcast.value)
        ids = batch["ids"].flatten().to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(vocabulary.scores) - 1), ids, vocabulary.unknown
        )
        offsets = sizes_to_offsets(
            pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
        )
        return batch["doc_id"], vocabulary.decode(ids, offsets)

    ids = F.array_compact(F.col("ids").cast("array<long>")).alias("ids")
    ids_df = encoded_df.select(F.col("doc_id").cast("long"), ids)
    return map_slices(ids_df, decode_batch, "doc_id long, text string")


def _load_model(path: str) -> TokenizerFile:
    file = TokenizerFile.read(path)
    if not file.is_sentencepiece:
        raise ValueError(f"{path} is not a SentencePiece model.")
    return file


def _segment_texts(texts: pa.Array, file: TokenizerFile, n_best: int) -> ColumnBatch:
    vocabulary = vocabulary_for(file)
    words = pretokenize(texts, leading_space=True)
    records = worker_cache(file, _encode_words_with_margins)(words.distinct)
    data, record_offsets = get_string_buffers(records)
    margins = data.view(np.int32)[record_offsets[:-1] // 4][words.codes]
    ids, word_starts = concat_token_ids(
        words, pc.binary_replace_slice(records, 0, 4, b"")
    )
    offsets = word_starts[words.bounds]
    scores = np.diff(sizes_to_offsets(vocabulary.scores[ids])[offsets])

    candidate_indices = [
        start + _smallest_margin_indices(margins[start:end], n_best - 1)
        for start, end in pairwise(words.bounds)
    ]
    word_iter = iter(
        to_pylist(words.distinct.take(words.codes[np.concatenate(candidate_indices)]))
    )
    candidate_words = [
        list(islice(word_iter, len(indices))) for indices in candidate_indices
    ]
    lattice = Lattice(vocabulary, ["".join(row_words) for row_words in candidate_words])
    alternatives = []
    for row, indices in enumerate(candidate_indices):
        (best_score, best_path), *alternative_paths = islice(
            lattice.ranked_paths(row), n_best
        )
        starts = (word_starts[indices] - offsets[row]).tolist()
        ends = list(accumulate(map(len, candidate_words[row])))
        best_ids, base_score = (
            _split_path_by_word(best_path, ends),
            int(scores[row]) - best_score,
        )
        alternatives.append(
            [
                (
                    (base_score + score) * SCORE_UNIT,
                    _diff_segmentations(
                        starts, best_ids, _split_path_by_word(path, ends)
                    ),
                )
                for score, path in alternative_paths
            ]
        )

    round_trip = pc.equal(pa.array(vocabulary.decode(ids, offsets), texts.type), texts)
    id_lists = pa.ListArray.from_arrays(offsets, ids)
    return np.diff(offsets), id_lists, scores * SCORE_UNIT, alternatives, round_trip


def _encode_words_with_margins(file: TokenizerFile, words: pa.Array) -> pa.Array:
    """Encode each word as a binary record of 32-bit integers: its margin, then its best-path ids."""
    word_starts = get_string_buffers(words)[1][:-1]
    records = []
    split_points = np.flatnonzero(np.diff(word_starts // _LATTICE_TEXT_BYTES)) + 1
    for start, end in pairwise([0, *split_points, len(words)]):
        lattice = Lattice(vocabulary_for(file), to_pylist(words[start:end]))
        ids, offsets, margins = lattice.best_paths()
        record_values = np.insert(ids, offsets[:-1], margins)
        records.append(
            to_binary_array(record_values, offsets + np.arange(len(offsets)))
        )
    return pa.concat_arrays(records)


def _smallest_margin_indices(margins: np.ndarray, n: int) -> np.ndarray:
    """Return the sorted indices of the ``n`` smallest margins, skipping words with only one path."""
    keys = np.sort(margins.astype(np.int64) << 32 | np.arange(len(margins)))[:n]
    return np.sort(keys[keys >> 32 < NO_ALTERNATIVE_MARGIN] & 0xFFFFFFFF)


def _split_path_by_word(
    path: list[tuple[int, int]], word_ends: list[int]
) -> list[list[int]]:
    ids: list[list[int]] = [[] for _ in word_ends]
    for piece_id, end in path:
        ids[bisect_left(word_ends, end)].append(piece_id)
    return ids


def _diff_segmentations(
    starts: list[int], best_ids: list[list[int]], alternative_ids: list[list[int]]
) -> list[tuple]:
    words = zip(starts, best_ids, alternative_ids, strict=True)
    return [(start, len(old), new) for start, old, new in words if new != old]
