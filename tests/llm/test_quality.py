"""Test the additive model on known functions and the quality classifier on held-out labels."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import corpus, queries
from ledgerflow.llm.additive_model import fit_additive_model
from ledgerflow.llm.quality import (
    filter_by_quality,
    score_documents,
    train_quality_model,
)
from tests.support import column_values, sort_rows, values


def test_detects_interaction_without_main_effects():
    features = np.random.default_rng(1).normal(size=(6000, 5))
    labels = (features[:, 1] > 0) ^ (features[:, 3] > 0)

    def fit_and_evaluate(interactions):
        model = fit_additive_model(
            features[:4000], labels[:4000] * 1.0, interactions=interactions
        )
        return (
            model,
            ((model.probabilities(features[4000:]) > 0.5) == labels[4000:]).mean(),
        )

    model, accuracy = fit_and_evaluate(1)
    assert (1, 3) in model.tables and accuracy > 0.9 and fit_and_evaluate(0)[1] < 0.6


def test_accuracy_on_held_out_labels(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    labels = dict(
        values(corpus.read_table(spark, data_dir, "labels"), "doc_id quality")
    )
    rows = queries.quality_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert len(predictions) > 80 and predictions.count(label) > 0.97 * len(
            predictions
        )


def test_scores_ignore_metadata_and_held_out_labels(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    docs_df, labels_df = (
        corpus.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    flipped_label = F.when(corpus.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df.select("doc_id", "text").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    original_df, modified_df = (
        queries.quality_scores(spark, str(path)) for path in (data_dir, tmp_path)
    )
    assert sorted(original_df.collect()) == sorted(modified_df.collect())


def test_scores_edge_case_rows_and_filters_without_modifying_them(
    spark, data_root, documents, odd_rows
):
    model = corpus.train_corpus_quality_model(spark, f"{data_root}/sf0.01")
    input_df = documents(odd_rows)
    scored_rows = score_documents(input_df, model).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(odd_rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert len({scores[doc_id] for doc_id, text in odd_rows if not text}) == 1
    expected = [row for row in input_df.collect() if scores[row.doc_id] >= 0.3]
    assert sort_rows(filter_by_quality(input_df, model).collect()) == sort_rows(
        expected
    )


@pytest.mark.parametrize(("most", "score"), [(9, 3 / 4), (1, 2 / 3), (0, 1 / 2)])
def test_single_class_training_predicts_smoothed_prior(spark, documents, most, score):
    docs_df = documents([(1, "a"), (1, "a"), (2, None), (3, "c")])
    labels = [(1, 1), (1, 1), (2, 1), (3, None), (None, 0), (4, 0)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    model = train_quality_model(docs_df, labels, most)
    assert column_values(score_documents(docs_df, model), "score") == pytest.approx(
        [score] * 4
    )
