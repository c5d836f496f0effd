"""Tests that a job releases its own intermediate stages and no others."""

import pytest

from ledgerflow.session import materialize, materialize_job, release_stages
from tests.support import column_values


def test_nested_jobs_retain_only_input_and_result(spark, stages_left):
    def double_ids(df):
        return materialize(df.selectExpr("2 * id AS id"))

    input_df = materialize(spark.range(3))
    result = materialize_job(
        lambda: double_ids(materialize_job(lambda: double_ids(input_df)))
    )
    assert stages_left() == 2
    assert [sorted(column_values(df, "id")) for df in (input_df, result)] == [
        [0, 1, 2],
        [0, 4, 8],
    ]


def test_failed_job_releases_its_stages(spark, stages_left):
    def failing_job():
        materialize(spark.range(3))
        raise OSError("The store is gone.")

    with pytest.raises(OSError, match="gone"):
        materialize_job(failing_job)
    assert stages_left() == 0


def test_release_stages_ignores_non_staged_tables(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.range(3).write.parquet(path)
    release_stages(spark.read.parquet(path))
    assert spark.read.parquet(path).count() == 3
