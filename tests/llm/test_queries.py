"""Test corpus queries against their reference SQL and on empty tables, and the pipeline end to end."""

import os
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from ledgerflow.llm import corpus, queries
from ledgerflow.llm.__main__ import JOBS, main
from ledgerflow.session import materialize
from tests.support import assert_matches_sql, values


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_documents, queries.NEAR_DUPLICATE_DOCUMENTS_SQL),
        (queries.repeated_lines, queries.REPEATED_LINES_SQL),
    ],
    ids=["near duplicates", "repeated lines"],
)
def test_query_matches_reference_sql(spark, data_root, query, statement, dataset):
    data_dir = f"{data_root}/{dataset}"
    if not os.path.isdir(data_dir):
        pytest.skip("the data folder has no irregular tables")
    assert_matches_sql(query(spark, data_dir), statement, data_dir)


def test_job_runs_from_cli(spark, data_root, tmp_path):
    main(["repeated_lines", f"{data_root}/sf0.001", f"{tmp_path}/result"])
    output_df = spark.read.parquet(f"{tmp_path}/result")
    assert_matches_sql(output_df, queries.REPEATED_LINES_SQL, f"{data_root}/sf0.001")


def test_empty_tables_produce_empty_results(spark, data_root, tmp_path):
    for name in ("documents", "labels", "pages", "embeddings"):
        df = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        df.limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    jobs = [*JOBS.values(), corpus_pipeline.run]
    with ThreadPoolExecutor(4) as pool:
        assert (
            list(pool.map(lambda job: job(spark, str(tmp_path)).collect(), jobs))
            == [[]] * 11
        )


@pytest.mark.parametrize("job", [queries.document_fingerprints, queries.source_mixture])
def test_fingerprint_and_mixing_plans_avoid_python_udfs_and_cross_joins(
    spark, data_root, capsys, job
):
    job(spark, f"{data_root}/sf0.001").explain()
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_each_pipeline_stage_takes_effect(spark, data_root, documents):
    data_dir = f"{data_root}/sf0.01"
    labels = dict(
        values(corpus.read_table(spark, data_dir, "labels"), "doc_id quality")
    )
    rows = sorted(values(corpus.read_table(spark, data_dir, "documents")))
    words = next(
        row[1] for row in rows if labels.get(row[0]) and row[4] > 3000
    ).split()[::-1]
    original = " ".join(words)
    near_duplicate = " ".join(words[1:])
    injected_texts = [
        original,
        near_duplicate,
        f"{original}\n{' '.join(words[::2])}",
        "spam " * 300,
    ]
    rows += [
        (n, text, "en", "src1", len(text))
        for n, text in enumerate(injected_texts, 5000)
    ]
    docs_df = documents(rows)

    expected_dtypes, stage_texts = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == expected_dtypes
        stage_texts[name] = dict(values(docs_df, "doc_id text"))
    assert all(
        (doc_id in stage_texts["quality_filter"]) == label
        for doc_id, label in labels.items()
    )
    assert [n for n in sorted(stage_texts["quality_filter"]) if n >= 5000] == [
        5000,
        5001,
        5002,
    ]
    assert stage_texts["line_dedup"].keys() == stage_texts["quality_filter"].keys()
    assert stage_texts["line_dedup"][5002] == " ".join(words[::2])
    assert [n for n in sorted(stage_texts["near_dedup"]) if n >= 5000] == [5000, 5002]
    assert stage_texts["source_mixing"].items() < stage_texts["near_dedup"].items()
    word_counts = {
        name: sum(len(text.split()) for text in texts.values())
        for name, texts in stage_texts.items()
    }
    assert 0.8 <= word_counts["source_mixing"] / word_counts["near_dedup"] < 0.9

    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert dict(values(encoded_df, "doc_id round_trip")) == dict.fromkeys(
        stage_texts["source_mixing"], True
    )


def test_pipeline_cleans_up_intermediate_results(spark, data_root, stages_left):
    encoded_df = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert stages_left() == 1
    assert set(values(encoded_df, "round_trip")) == {(True,)}
