"""Corpus table readers and default settings for the standard corpus jobs."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.filesystem import literal_path
from ledgerflow.llm.additive_model import AdditiveModel
from ledgerflow.llm.mixing import Recipe
from ledgerflow.llm.quality import train_quality_model
from ledgerflow.operators.partitions import spread

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_LENGTH = 4096
EOS_TOKEN_ID = 0

# Upsample curated sources and lower-resource languages relative to their natural token share.
DEFAULT_RECIPE = Recipe(
    domains={
        "src1": "encyclopedia",
        "src2": "encyclopedia",
        "src3": "encyclopedia",
        "src4": "encyclopedia",
        "src5": "books",
        "src6": "books",
        "src7": "books",
    },
    domain_weights={"web": 0.55, "encyclopedia": 0.25, "books": 0.2},
    lang_weights={"en": 0.52, "de": 0.16, "fr": 0.16, "es": 0.16, "*": 0.04},
    share=0.8,
    max_epochs=2,
)


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``embeddings`` from ``<name>.parquet``."""
    return spread(spark.read.parquet(literal_path(f"{corpus_dir}/{name}.parquet")))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(tokenizer_dir, name)


def is_held_out() -> Column:
    """Build a predicate for the 20% of document IDs held out for model evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def train_corpus_quality_model(spark: SparkSession, corpus_dir: str) -> AdditiveModel:
    """Train the quality classifier on the corpus labels, excluding the holdout set."""
    labels_df = read_table(spark, corpus_dir, "labels").filter(~is_held_out())
    return train_quality_model(read_table(spark, corpus_dir, "documents"), labels_df)
