"""Queries that run each corpus operator with its standard settings on the full tables in a folder.

The DuckDB SQL provides independent reference implementations for the tests to check exact results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import corpus, quality
from ledgerflow.llm.corpus import read_table, get_tokenizer_path
from ledgerflow.llm.embedding_dedup import find_near_duplicate_vectors
from ledgerflow.llm.html_extraction import extract_main_text, train_block_classifier
from ledgerflow.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from ledgerflow.llm.mixing import plan_mixture
from ledgerflow.llm.near_dedup import SimilarityConfig, find_near_duplicates
from ledgerflow.llm.segmentation import encode_pieces
from ledgerflow.llm.token_counts import count_tokens
from ledgerflow.llm.token_shards import read_shards, write_shards
from ledgerflow.llm.winnowing import fingerprint_documents
from ledgerflow.session import work_folder

NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT doc_id, unnest(words[:-2]) || ' ' || unnest(words[2:]) AS shingle FROM split
    UNION SELECT doc_id, words[1] FROM split WHERE len(words) = 1
), sizes AS (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), common AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT c.doc_id, c.other
    FROM common c JOIN sizes a ON a.doc_id = c.doc_id JOIN sizes b ON b.doc_id = c.other
    WHERE 100 * c.n >= 80 * (a.n + b.n - c.n)
), reach AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT r.doc_id, l.other FROM reach r JOIN links l ON l.doc_id = r.other
), lowest AS (
    SELECT doc_id, min(other) AS component_id FROM reach GROUP BY doc_id
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM documents JOIN lowest USING (doc_id) LEFT JOIN sizes USING (doc_id)
"""

REPEATED_LINES_SQL = r"""
WITH split AS (
    SELECT DISTINCT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split)
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.95, its cluster and whether it is kept."""
    return find_near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def token_counts(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    documents = read_table(spark, folder, "documents")
    counts = count_tokens(
        documents, get_tokenizer_path(corpus.SENTENCEPIECE_MODEL_FILE, tokenizers)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > corpus.CONTEXT_LENGTH)


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of each web page and its length in characters."""
    pages = read_table(spark, folder, "pages")
    extracted = extract_main_text(pages, train_block_classifier(pages))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted class and whether its label was held out."""
    documents = read_table(spark, folder, "documents")
    scores = quality.score_documents(
        documents, corpus.train_corpus_quality_model(spark, folder)
    )
    predicted = (
        (F.col("score") >= quality.DEFAULT_QUALITY_THRESHOLD)
        .cast("int")
        .alias("predicted")
    )
    return scores.select(
        "doc_id", corpus.is_held_out().alias("held_out"), "score", predicted
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster, at Jaccard similarity >= 0.8 on word bigrams."""
    return find_near_duplicates(
        read_table(spark, folder, "documents"), SimilarityConfig(shingle_words=2)
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Return the winnowing fingerprints of each document, with their positions."""
    return fingerprint_documents(read_table(spark, folder, "documents"))


def packed_token_ids(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Write the corpus as token shards in a new work folder and return a listing of their contents."""
    documents = read_table(spark, folder, "documents")
    shard_dir = work_folder(spark, "tokens")
    tokenizer_path = get_tokenizer_path(corpus.BYTE_TOKENIZER_FILE, tokenizers)
    write_shards(documents, tokenizer_path, shard_dir, corpus.EOS_TOKEN_ID)
    return read_shards(spark, shard_dir, with_ids=False)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's total and dropped line counts, and the SHA-256 of its remaining text.

    Lines are deduplicated against earlier documents.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    text = F.col("document.text")
    n_newlines = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    return apply_bitmaps(documents, build_keep_bitmaps(documents)).select(
        "document.doc_id",
        (F.zeroifnull(n_newlines) + 1).cast("long").alias("n_lines"),
        "n_dropped",
        F.sha2(F.coalesce("kept_text", F.lit("")), 256).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return the documents selected by the default recipe, with their epochs and token counts."""
    return plan_mixture(read_table(spark, folder, "documents"), corpus.DEFAULT_RECIPE)


def piece_segmentations(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's top four segmentations and whether the best round-trips to its text."""
    documents = read_table(spark, folder, "documents")
    return encode_pieces(
        documents, get_tokenizer_path(corpus.SENTENCEPIECE_MODEL_FILE, tokenizers)
    )
