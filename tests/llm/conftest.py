"""Fixtures for small corpora with edge-case rows and for reference tokenizer encoders."""

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerflow.llm.corpus import get_tokenizer_path
from ledgerflow.schemas import LONG, TEXT, make_struct
from ledgerflow.session import create_local_dataframe

# Extra columns whose names collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "id",
    "score",
    "n_tokens",
    "document",
    "kept_text",
    "n_dropped",
    "epoch",
    "a.b",
)
DOCUMENT_SCHEMA = make_struct(
    doc_id=LONG,
    text=TEXT,
    lang=TEXT,
    source=TEXT,
    n_chars=LONG,
    **dict.fromkeys(CONFLICTING_COLUMNS, TEXT),
)


@pytest.fixture
def documents(spark):
    """Return a factory that builds a documents DataFrame from (doc_id, text, ...) tuples."""

    def build(rows):
        extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, "mine")
        records = (
            dict(zip(DOCUMENT_SCHEMA.names, row, strict=False)) | extra_columns
            for row in rows
        )
        return create_local_dataframe(spark, DOCUMENT_SCHEMA, records).coalesce(3)

    return build


@pytest.fixture(scope="session")
def sample(spark, data_root):
    """Return the sorted (doc_id, text) tuples of the smallest sample corpus."""
    df = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    return sorted(map(tuple, df.select("doc_id", "text").collect()))


@pytest.fixture(scope="session")
def odd_rows():
    """Return edge cases: null, empty, blank, very long and unusual texts, a duplicate row and a null ID."""
    texts = [
        None,
        "",
        " ",
        "  a  b ",
        "\n\n",
        "a\r\n b\t c",
        "café \u00a0  \u3000 x\u0085  y",
    ]
    texts += ["a▁ ▁b", "<s> <|endoftext|> it's <0x41></s>", "\0\ufffd \U0001f600 中文"]
    texts += ["ab" * 3000, " " * 300, "one, two.\nThree " * 20_000]
    return [
        *enumerate(texts, -20),
        (-1, "twice over"),
        (-1, "twice over"),
        (None, "no id"),
    ]


@pytest.fixture(scope="session")
def library_encoder():
    """Return a loader for reference encoders, which encode a full text with the tokenizer's own library."""

    def load(name):
        if name.endswith(".model"):
            return SentencePieceProcessor(model_file=get_tokenizer_path(name)).encode
        tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids

    return load
