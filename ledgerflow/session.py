"""Spark session setup, the shared working directory, and related helpers."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar, copy_context
from typing import TypeVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerflow.filesystem import FileSystem, literal_path

Result = TypeVar("Result")

# None of these settings affect query results.
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
_STAGE_DIRS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_JOB_STAGES: ContextVar[list[DataFrame]] = ContextVar("job_stages")


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from the cluster config."""
    options = {**SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("ledgerflow").config(map=options).getOrCreate()


def work_folder(spark: SparkSession, prefix: str) -> str:
    """A path that nothing uses yet, inside the shared folder named by ``spark.checkpoint.dir``.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerflow-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/ledgerflow/{sc.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a shared staging directory as Parquet and read them back.

    This truncates the lineage, survives executor loss, and gives the optimizer exact size
    statistics. A checkpoint would instead keep a size estimate that grows with every iteration
    of a loop.
    """
    spark = rows.sparkSession
    stage_dir = work_folder(spark, "stage")
    FileSystem(spark, stage_dir).make_own_folder(stage_dir)
    rows.write.parquet(stage_dir, mode="append")
    staged_df = spark.read.schema(rows.schema).parquet(literal_path(stage_dir))
    _STAGE_DIRS[staged_df] = stage_dir
    _JOB_STAGES.get([]).append(staged_df)
    return staged_df


def materialize_job(job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``job`` and release the intermediates it staged in this thread.

    They are released even if the job fails, so only the returned DataFrame is safe to read later.
    """
    staged_dfs: list[DataFrame] = []
    job_context = copy_context()
    job_context.run(_JOB_STAGES.set, staged_dfs)
    try:
        return materialize(job_context.run(job))
    finally:
        release_stages(*staged_dfs)


def release_stages(*staged_dfs: DataFrame) -> None:
    """Delete the staging files of :func:`materialize` results that will not be read again."""
    for staged_df in staged_dfs:
        if stage_dir := _STAGE_DIRS.pop(staged_df, None):
            FileSystem(staged_df.sparkSession, stage_dir).remove_own(stage_dir)


def create_local_dataframe(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping[str, object]] = ()
) -> DataFrame:
    """Create a small or empty DataFrame via Arrow, so that reading it needs no Python worker."""
    arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema)


def run_in_parallel(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
