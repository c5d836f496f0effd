"""Source registry operations: filter enabled sources, classify files and check freshness."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.columns import union_all
from ledgerflow.operators.joins import lookup_join


def get_enabled_sources(registry: DataFrame, kind: str) -> DataFrame:
    """Return the enabled sources of the given kind. A null ``enabled`` flag means disabled."""
    return registry.filter(F.col("enabled") & (F.col("kind") == kind)).drop("enabled")


def join_enabled_sources(df: DataFrame, registry: DataFrame, kind: str) -> DataFrame:
    """Keep the rows from enabled sources and add their registry columns.

    The registry grows with the number of accounts, so no broadcast is forced.
    """
    return lookup_join(df, get_enabled_sources(registry, kind), ["source_id"])


def is_eligible_file() -> Column:
    """Check that ``file_path`` is the source's ``csv_path`` or a ``.csv`` directly inside it."""
    path = F.col("file_path")
    child_path = F.concat("csv_path", F.lit("/"), F.substring_index(path, "/", -1))
    return (path == F.col("csv_path")) | ((path == child_path) & path.endswith(".csv"))


def classify_files(registry: DataFrame, **records_by_kind: DataFrame) -> DataFrame:
    """Classify each export file by how a load handles it, given the records of each source kind.

    A file is ``read``, ``ignored`` because of its name or location, or skipped because its source
    is ``disabled`` or ``unregistered``. An enabled source with no eligible files is ``missing``.
    """
    keys = ["kind", "source_id"]
    records = union_all(
        df.select(F.lit(kind).alias("kind"), "source_id", "file_path")
        for kind, df in records_by_kind.items()
    )
    files = records.groupBy(*keys, "file_path").agg(F.count("*").alias("record_count"))
    sources = registry.filter(F.col("kind").isin(*records_by_kind)).fillna(
        {"enabled": False}
    )
    state = (
        F.when(F.isnull("enabled"), "unregistered")
        .when(~F.col("enabled"), "disabled")
        .when(is_eligible_file(), "read")
        .otherwise("ignored")
    )
    classified_df = lookup_join(files, sources, keys, "left").select(
        *keys, "file_path", state.alias("state"), "record_count"
    )
    sources_with_files = (
        classified_df.filter(F.col("state") == "read").select(*keys).distinct()
    )
    missing_df = sources.filter("enabled").join(sources_with_files, keys, "left_anti")
    default_cols = [F.lit("missing").alias("state"), F.lit(0).alias("record_count")]
    return union_all([classified_df, missing_df.select(*keys, *default_cols)])


def compute_freshness(
    registry: DataFrame, deliveries: DataFrame, today: date, max_silent_days: int = 7
) -> DataFrame:
    """Return the last delivery time and freshness state of each enabled source.

    ``deliveries`` must have the columns ``kind``, ``source_id`` and ``arrived_at``.
    A sync succeeds even if a source has stopped sending, so its reports can go stale unnoticed.
    The state is ``never``, ``stale`` after more than ``max_silent_days``, or ``current``.
    """
    keys = ["kind", "source_id"]
    latest_df = deliveries.groupBy(*keys).agg(
        F.max("arrived_at").alias("last_delivery")
    )
    age_days = F.datediff(F.lit(today), F.col("last_delivery").cast("date"))
    state = (
        F.when(F.isnull(age_days), "never")
        .when(age_days > max_silent_days, "stale")
        .otherwise("current")
    )
    sources = registry.filter("enabled").join(latest_df, keys, "left")
    return sources.select(
        *keys,
        "source_name",
        "last_delivery",
        age_days.alias("silent_days"),
        state.alias("state")
    )
