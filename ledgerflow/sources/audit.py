"""Pre-load audits that profile the input, show how it is parsed and flag potential data loss."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import parse_export_date
from ledgerflow.functions.ids import format_number_for_id
from ledgerflow.functions.numbers import parse_export_number
from ledgerflow.functions.text import or_default
from ledgerflow.operators.columns import with_columns_no_pushdown, union_all
from ledgerflow.operators.ranking import rank_top_n
from ledgerflow.sources.broker import DATE_CELLS, NUMBER_CELLS, ORDER_STATE_COLUMNS
from ledgerflow.sources.exports import filter_eligible_files, missing_headers
from ledgerflow.sources.feed import FEED_KIND, FEED_ORDER
from ledgerflow.sources.layouts import ExportFormat
from ledgerflow.sources.registry import get_enabled_sources

# Maximum widths of the name columns in previews.
_PAYEE_WIDTH = 30
_SECURITY_WIDTH = 20


def audit_date_parsing(bank_cells: DataFrame, broker_cells: DataFrame) -> DataFrame:
    """Return each distinct date string in the scanned exports with its count and parsed date."""
    bank_counts_df = _count_distinct_cells(bank_cells, ["date_cell"])
    broker_counts_df = _count_distinct_cells(broker_cells, DATE_CELLS.values())
    return bank_counts_df.withColumn(
        "parsed_date", parse_export_date("cell")
    ).unionByName(
        broker_counts_df.withColumn(
            "parsed_date", parse_export_date("cell", short_years=True)
        )
    )


def audit_number_parsing(bank_cells: DataFrame, broker_cells: DataFrame) -> DataFrame:
    """Return each distinct number string in the exports with its parsed value and format in ids."""
    parsed_value = parse_export_number("cell")
    bank_counts_df = _count_distinct_cells(bank_cells, ["amount_cell"])
    broker_counts_df = _count_distinct_cells(broker_cells, NUMBER_CELLS.values())
    return (
        bank_counts_df.withColumn("parsed_value", parsed_value)
        .unionByName(
            broker_counts_df.withColumn("parsed_value", or_default(parsed_value, 0))
        )
        .withColumn("id_text", format_number_for_id(F.col("parsed_value")))
    )


def find_incomplete_headers(
    records: DataFrame, registry: DataFrame, exports: ExportFormat
) -> DataFrame:
    """Return the eligible files whose header is missing columns from their source's layout.

    This explains files in which every record is rejected. It also exposes files that load silently
    with default values and so assign new ids to existing payments. A header that does not contain
    the expected separator suggests the file was saved with a different one.
    """
    file_key = ["source_id", "file_path", "header_text"]
    files_df = records.groupBy(*file_key).agg(F.count("*").alias("record_count"))
    eligible_df = filter_eligible_files(files_df, registry, exports)
    missing = F.array_join(missing_headers(exports), ", ")
    incomplete_df = with_columns_no_pushdown(
        eligible_df, missing_columns=missing
    ).filter(F.col("missing_columns") != "")
    lacks_separator = ~F.col("header_text").contains(exports.separator)
    return incomplete_df.select(
        "kind",
        *file_key,
        "missing_columns",
        lacks_separator.alias("wrong_separator"),
        "record_count"
    )


def count_rows_by_outcome(
    registry: DataFrame, checked_exports: Iterable[DataFrame], checked_feed: DataFrame
) -> DataFrame:
    """Count accepted and rejected rows per export file and enabled feed, including duplicates."""
    outcome_aggs = [
        F.count_if(F.isnull("reason")).alias("accepted"),
        F.count("reason").alias("rejected"),
    ]
    file_count_dfs = [
        checked_df.groupBy("kind", "source_id", "file_path", "source_name").agg(
            *outcome_aggs
        )
        for checked_df in checked_exports
    ]
    feed_counts_df = (
        get_enabled_sources(registry, FEED_KIND)
        .select("kind", "source_id", "source_name")
        .join(checked_feed.groupBy("source_id").agg(*outcome_aggs), "source_id", "left")
        .fillna(0)
    )
    return union_all([*file_count_dfs, feed_counts_df])


def find_id_collisions(transactions: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the ids for which deduplication would drop rows that may not be true duplicates.

    Overlapping files each contain one identical copy of a row. An id that occurs twice in one file,
    or with different contents, suggests distinct payments or an order whose state has changed.
    """
    transaction_collisions_df = _find_collisions(
        transactions, ["counterpart", "description"]
    )
    return transaction_collisions_df.unionByName(
        _find_collisions(orders, ORDER_STATE_COLUMNS)
    )


def preview_transactions(
    export_df: DataFrame, feed_df: DataFrame, count: int = 5
) -> DataFrame:
    """Return the latest accepted export and feed transactions, formatted for console output."""
    origins = {"csv": (export_df, ["record_id"]), "feed": (feed_df, FEED_ORDER)}
    return union_all(
        rank_top_n(
            df, [_descending_date_key("booking_date"), *arrival_order], count
        ).select(
            F.lit(origin).alias("origin"),
            "place",
            "booking_date",
            "bank_name",
            "amount",
            F.substring("counterpart", 1, _PAYEE_WIDTH).alias("counterpart"),
        )
        for origin, (df, arrival_order) in origins.items()
    )


def preview_orders(orders: DataFrame, count: int = 5) -> DataFrame:
    """Return the most recently executed accepted orders, formatted for console output."""
    executed_df = orders.dropna(subset=["execution_date"])
    return rank_top_n(
        executed_df, [_descending_date_key("execution_date"), "record_id"], count
    ).select(
        "place",
        "execution_date",
        "direction",
        "quantity_executed",
        F.substring("security_name", 1, _SECURITY_WIDTH).alias("security_name"),
        "execution_price",
    )


def _count_distinct_cells(scanned_df: DataFrame, columns: Iterable[str]) -> DataFrame:
    cells_df = scanned_df.select(
        "kind", F.explode(F.array(*columns)).alias("cell")
    ).dropna()
    return cells_df.groupBy("kind", "cell").agg(F.count("*").alias("cell_count"))


def _find_collisions(df: DataFrame, content_columns: Iterable[str]) -> DataFrame:
    # Grouping sets count each id by file and by content in one pass, without collecting its rows.
    by_file = ["kind", "id", "file_path"]
    by_variant = ["kind", "id", "variant"]
    counts_df = (
        df.withColumn("variant", F.struct(*content_columns))
        .groupingSets([by_file, by_variant], *by_file, "variant")
        .agg(F.count("*").alias("size"), F.min("record_id").alias("record_id"))
    )
    count_in_file = F.when(F.isnotnull("file_path"), F.col("size"))
    return (
        counts_df.groupBy("kind", "id")
        .agg(
            F.sum(count_in_file).alias("row_count"),
            F.count("file_path").alias("file_count"),
            F.max(count_in_file).alias("most_in_one_file"),
            F.count("variant").alias("variant_count"),
            F.min("record_id").alias("first_record_id"),
        )
        .filter(F.greatest("most_in_one_file", "variant_count") > 1)
    )


def _descending_date_key(date_column: str) -> Column:
    return F.negative(F.unix_date(date_column))
