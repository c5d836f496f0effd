"""Test n-best segmentation against exhaustive path enumeration, and the encode/decode round trip."""

import random

import pytest
from sentencepiece import SentencePieceProcessor

from ledgerflow.llm.corpus import SENTENCEPIECE_MODEL_FILE, get_tokenizer_path
from ledgerflow.llm.piece_lattice import SCORE_UNIT, Lattice, vocabulary_for
from ledgerflow.llm.pretokens import TokenizerFile
from ledgerflow.llm.segmentation import decode_pieces, encode_pieces, get_ids_at_rank
from tests.support import column_values, sort_rows


@pytest.fixture(scope="module")
def model():
    return get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)


def enumerate_segmentations(vocabulary, text):
    if not text:
        return [[]]
    pieces = vocabulary.pieces
    prefix_ids = {
        n: [pieces[text[:n]]] for n in range(len(text) + 1) if text[:n] in pieces
    }
    prefix_ids.setdefault(1, vocabulary.fallback(text[0]))
    return [
        ids + rest
        for n, ids in prefix_ids.items()
        for rest in enumerate_segmentations(vocabulary, text[n:])
    ]


@pytest.mark.parametrize("n_best", [1, 3, 7])
def test_n_best_paths_match_brute_force(documents, model, n_best):
    vocabulary = vocabulary_for(TokenizerFile.read(model))
    rng = random.Random(n_best)
    words = ["a", "to", "the", "aaa", "7", "", "\n", "é", "𝔘"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 4))) + "x" for _ in range(60)]
    encoded_df = encode_pieces(documents(enumerate(texts)), model, n_best)
    rank_columns = [get_ids_at_rank(rank) for rank in range(1, n_best + 1)]
    rows = encoded_df.select(
        "doc_id", "score", "alternatives.score", *rank_columns
    ).collect()
    for doc_id, top_score, alternative_scores, *paths in rows:
        segmentations = enumerate_segmentations(vocabulary, f" {texts[doc_id]}")
        path_scores = {
            tuple(ids): vocabulary.scores[ids].sum() for ids in segmentations
        }
        best_scores = sorted(path_scores.values(), reverse=True)[:n_best]
        paths = [tuple(ids) for ids in paths if ids is not None]
        assert [path_scores[ids] for ids in paths] == best_scores and len(
            set(paths)
        ) == len(paths)
        assert [top_score, *alternative_scores] == pytest.approx(
            [score * SCORE_UNIT for score in best_scores]
        )


def test_encode_decode_round_trips(documents, sample, odd_rows, model):
    rows = sample + odd_rows
    reference_tokenizer = SentencePieceProcessor(model_file=model)
    expected = sort_rows((doc_id, text or "") for doc_id, text in rows)
    encoded_df = encode_pieces(documents(rows), model).withColumn(
        "fourth", get_ids_at_rank(4)
    )
    assert sort_rows(decode_pieces(encoded_df, model).collect()) == expected
    encoded_rows = encoded_df.collect()
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in encoded_rows)
    for ids_column in ("ids", "fourth"):
        decoded = [
            (row.doc_id, reference_tokenizer.decode(row[ids_column] or row.ids))
            for row in encoded_rows
        ]
        assert sort_rows(decoded) == expected
    bpe_token_count = sum(len(reference_tokenizer.encode(text)) for _, text in expected)
    assert sum(row.n_tokens for row in encoded_rows) == pytest.approx(
        bpe_token_count, rel=0.05
    )


def test_text_with_many_distinct_words_matches_full_lattice_path(documents, model):
    rng = random.Random(0)
    words = ["".join(rng.choices("etaoinshré中𝔘", k=9)) for _ in range(20_000)]
    text = " ".join(words)
    full_lattice = Lattice(vocabulary_for(TokenizerFile.read(model)), [f" {text}"])
    encoded_df = encode_pieces(documents([(1, text)]), model)
    assert encoded_df.first().ids == full_lattice.best_paths()[0].tolist()


def test_decodes_null_empty_and_invalid_ids(spark, model):
    id_lists = [None, [], [1, None, 264, 2], [-1, 0, 10**6], [258]]
    encoded_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, ids array<int>"
    )
    assert column_values(decode_pieces(encoded_df, model), "text") == [
        "",
        "",
        "a",
        "\ufffd" * 3,
        "\ufffd",
    ]
