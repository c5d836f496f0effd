"""Pipeline from raw documents to token IDs: quality filtering, deduplication, mixing, encoding.

Every stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory.
All stages except the last preserve the input columns.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm import corpus
from ledgerflow.llm.line_dedup import drop_duplicate_lines
from ledgerflow.llm.mixing import mix_documents
from ledgerflow.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from ledgerflow.llm.quality import filter_by_quality
from ledgerflow.llm.segmentation import encode_pieces
from ledgerflow.session import materialize_job, release_stages


def quality_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the corpus labels."""
    return filter_by_quality(docs, corpus.train_corpus_quality_model(spark, sf_dir))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping each only in the first document that contains it."""
    return drop_duplicate_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (5-word shingles, 0.8 similarity threshold)."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample with the default recipe, capped at one epoch to avoid reintroducing duplicates."""
    return mix_documents(docs, replace(corpus.DEFAULT_RECIPE, max_epochs=1))


def sentencepiece_encoding(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Encode each text with its best segmentations and verify the decoding round trip."""
    return encode_pieces(
        docs, corpus.get_tokenizer_path(corpus.SENTENCEPIECE_MODEL_FILE)
    )


STAGES = [
    ("quality_filter", quality_filter),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("sentencepiece_encoding", sentencepiece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, each reading the previous stage's Parquet output.

    Once a stage is written, its intermediate tables and the previous output are released, so
    the shared directory never holds more than two copies of the corpus.
    """
    docs = corpus.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_job(partial(stage, spark, docs, sf_dir))
        release_stages(previous_docs)
    return docs
