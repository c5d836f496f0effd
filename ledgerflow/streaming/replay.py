"""Replay an archived raw table through a stream in its original arrival order."""

from dataclasses import replace
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.streaming.loads import RecordStream


def replay(stream: RecordStream, archive_df: DataFrame, num_batches: int = 3) -> None:
    """Land ``archive_df`` in ordered chunks of similar size, draining the stream after each one.

    The stream stops between chunks and resumes from its checkpoint, as it would in a scheduled
    job. Each chunk is written in parallel and may span several files. Those files are unordered,
    so each chunk is processed as a single micro-batch.
    """
    stream = replace(stream, max_files=None)
    order_col = stream.channel.order[0]
    dtype = archive_df.schema[order_col].dataType
    probs = [i / num_batches for i in range(1, num_batches + 1)]
    (pctls,) = archive_df.agg(
        F.percentile_approx(order_col, probs).cast("array<string>")
    ).first()
    bounds = dict.fromkeys((pctls or [])[:-1])
    is_above = [
        F.lit(True),
        *(F.col(order_col) > F.lit(b).cast(dtype) for b in bounds),
        F.lit(False),
    ]
    for above_lower, above_upper in pairwise(is_above):
        archive_df.filter(above_lower & ~above_upper).write.parquet(
            stream.landing, mode="append"
        )
        stream.drain()
