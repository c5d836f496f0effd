"""Document quality classifier using an additive model over document-level text statistics."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.additive_model import AdditiveModel, fit_additive_model
from ledgerflow.llm.arrays import (
    sizes_to_offsets,
    get_string_buffers,
    gram_hashes,
    sorted_unique,
    split_words,
)
from ledgerflow.llm.frames import select_id_and_text, sanitize_text
from ledgerflow.operators.tasks import (
    ColumnBatch,
    map_slices,
    distribute_library,
    slice_batches,
)
from ledgerflow.session import materialize

# Documents that score below this are rejected.
DEFAULT_QUALITY_THRESHOLD = 0.3

# Each class yields one feature: the fraction of a text's bytes that belong to it.
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops_and_commas": b".,",
    "exclamations": b"!?",
    "symbols": b"#$%&*+<=>@[\\]^_`{|}~",
    "line_breaks": b"\n",
    "beyond_ascii": bytes(range(0x80, 0x100)),
}
FEATURE_NAMES = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "log_words",
    "mean_word_length",
    "lone_characters",
    "short_words",
    "long_words",
    "doubled_words",
    "repeated_words",
    "repeated_trigrams",
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of language-agnostic features per text, in ``FEATURE_NAMES`` order.

    All features are 0 for an empty text.
    """
    data, byte_offsets = get_string_buffers(texts)
    byte_counts = np.array(
        [
            np.bincount(data[start:end], minlength=256)
            for start, end in pairwise(byte_offsets)
        ]
    )
    byte_freqs = byte_counts / np.maximum(np.diff(byte_offsets), 1)[:, None]
    entropy = -(byte_freqs * np.log2(byte_freqs + (byte_freqs == 0))).sum(axis=1)

    hashes, lengths, word_offsets = split_words(texts)
    n_words = np.diff(word_offsets)
    word_stats = lengths, lengths == 1, (lengths == 2) | (lengths == 3), lengths >= 16
    totals = [np.diff(sizes_to_offsets(stat)[word_offsets]) for stat in word_stats]
    repeat_counts = np.array(
        [
            _count_repetitions(hashes[start:end])
            for start, end in pairwise(word_offsets.tolist())
        ]
    )
    return np.column_stack(
        [
            *(
                byte_freqs[:, list(class_bytes)].sum(axis=1)
                for class_bytes in _BYTE_CLASSES.values()
            ),
            entropy,
            np.log1p(n_words),
            np.column_stack([*totals, repeat_counts]) / np.maximum(n_words, 1)[:, None],
        ]
    )


def train_quality_model(
    documents: DataFrame, labels: DataFrame, max_training_rows: int = 100_000
) -> AdditiveModel:
    """Train a model to predict the binary ``quality`` label from text, joining on ``doc_id``.

    The model is fitted on at most ``max_training_rows`` labelled documents, sampled by a hash of
    their ids. Features are computed on the executors. Null labels and labels with no matching
    document are ignored. A document with multiple labels counts once, using their mean.
    """
    texts = select_id_and_text(documents)
    valid_labels = (
        labels.select("doc_id", "quality").dropna().join(texts, "doc_id", "left_semi")
    )
    mean_labels = valid_labels.groupBy("doc_id").agg(
        F.avg(F.col("quality").cast("double")).alias("label")
    )
    sample = materialize(
        mean_labels.orderBy(F.xxhash64("doc_id")).limit(max_training_rows)
    )

    def featurize_batch(batch: pa.RecordBatch) -> ColumnBatch:
        return batch["doc_id"], batch["label"], *extract_text_features(batch["text"]).T

    schema = ", ".join(
        ["doc_id long", *(f"{name} double" for name in ("label", *FEATURE_NAMES))]
    )
    examples = map_slices(
        texts.join(F.broadcast(sample), "doc_id"), featurize_batch, schema
    )
    table = examples.dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id")
    features = np.column_stack([table[name].to_numpy() for name in FEATURE_NAMES])
    return fit_additive_model(features, table["label"].to_numpy())


def score_documents(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return ``(doc_id, score)`` per row, where the score is the probability of good quality.

    The score depends only on the text, and null text is treated as empty. Duplicate rows and rows
    with a null id are scored like any other row.
    """
    return documents.select(
        F.col("doc_id").cast("long"), _quality_score(documents, model).alias("score")
    )


def filter_by_quality(
    documents: DataFrame,
    model: AdditiveModel,
    threshold: float = DEFAULT_QUALITY_THRESHOLD,
) -> DataFrame:
    """Keep rows that score at least ``threshold``, preserving all columns. Requires no shuffle."""
    return documents.filter(_quality_score(documents, model) >= threshold)


def _quality_score(documents: DataFrame, model: AdditiveModel) -> Column:
    distribute_library(documents.sparkSession)

    def score(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})])
        scores = [
            model.probabilities(extract_text_features(batch["text"]))
            for batch in batches
        ]
        return pa.array(np.concatenate([[], *scores]))

    return F.arrow_udf(score, "double")(sanitize_text())


def _count_repetitions(word_hashes: np.ndarray) -> tuple[int, int, int]:
    """Return the counts of consecutive duplicate words, duplicate words and duplicate trigrams."""
    trigrams = gram_hashes(word_hashes, 3)
    return (
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]),
        len(word_hashes) - len(sorted_unique(word_hashes)),
        len(trigrams) - len(sorted_unique(trigrams)),
    )
