"""Named queries that run the jobs that write data.

Input data is never modified. Each query uses a new warehouse in the session's shared folder.
"""

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.analytics.classifier import extract_labelled_transactions
from ledgerflow.clock import Now, present
from ledgerflow.operators.columns import union_all
from ledgerflow.plans import snapshots, tracker
from ledgerflow.plans.categorization import train_and_predict_categories
from ledgerflow.plans.channels import (
    BANK_CSV,
    BANK_FEED,
    BROKER_CSV,
    TRADES,
    WALLETS,
    Channel,
    FeedWindow,
)
from ledgerflow.plans.loads import load
from ledgerflow.plans.order_status import merge_order_states
from ledgerflow.plans.quarantine import evidence, quarantine
from ledgerflow.plans.replay import replay_quarantine
from ledgerflow.plans.report_run import run_reports
from ledgerflow.plans.sync import SYNCED_TABLES, sync
from ledgerflow.reports.cash import monthly_totals
from ledgerflow.reports.securities import compare_positions
from ledgerflow.reports.summary import (
    summarize_by_sync_day,
    summarize_registered_tables,
)
from ledgerflow.reports.views import unregister_views
from ledgerflow.session import run_in_parallel, create_local_dataframe, work_folder
from ledgerflow.sources.broker import ORDER_STATE_COLUMNS
from ledgerflow.sources.checked import read_checked_orders
from ledgerflow.sources.dataset import AsOfTables, DataSource, open_tables
from ledgerflow.sources.manual import manual_trades
from ledgerflow.sources.outcome import accepted, rejected, with_lineage_columns
from ledgerflow.warehouse.catalog import CORE_TABLES, Warehouse, create_warehouse
from ledgerflow.warehouse.maintenance import maintain

_LOAD_COUNT_COLUMNS = (
    "table_name",
    "rows_before",
    "loaded",
    "inserted",
    "skipped",
    "updated",
    "rows_after",
)


def warehouse_tables(spark: SparkSession, data: DataSource) -> DataFrame:
    """Set up a warehouse, seed it with the stored tables, rerun setup and return its inventory."""
    tables = open_tables(spark, data)
    warehouse = create_warehouse(spark, tables)
    warehouse.set_up()
    warehouse.take_over(tables, CORE_TABLES)
    warehouse.set_up()
    return warehouse.inventory()


def append_bank_transactions(
    spark: SparkSession, data: DataSource, now: Now = None
) -> DataFrame:
    """Load the bank exports and the last 90 days of the feeds, and return the ledger."""
    return _load_and_read_target(spark, data, [BANK_CSV, BANK_FEED], present(now))


def append_orders(spark: SparkSession, data: DataSource, now: Now = None) -> DataFrame:
    """Load the broker exports and return the order table."""
    return _load_and_read_target(spark, data, [BROKER_CSV], present(now))


def append_crypto_trades(
    spark: SparkSession, data: DataSource, now: Now = None
) -> DataFrame:
    """Load the exchange's trade pages and return the trade table."""
    return _load_and_read_target(spark, data, [TRADES], present(now))


def upsert_wallets(spark: SparkSession, data: DataSource, now: Now = None) -> DataFrame:
    """Insert new wallets, update the balances of existing ones and return the wallet table."""
    return _load_and_read_target(spark, data, [WALLETS], present(now))


def rejected_rows(spark: SparkSession, data: DataSource, now: Now = None) -> DataFrame:
    """Quarantine and return the bank and broker records that cannot be loaded."""
    return _load_and_read_quarantine(
        spark, data, [BANK_CSV, BROKER_CSV], present(now)
    ).drop("header_text")


def rejected_feed_records(
    spark: SparkSession, data: DataSource, now: Now = None
) -> DataFrame:
    """Quarantine and return the pages, trades, wallets and feed entries that cannot be loaded."""
    channels = [TRADES, WALLETS, BANK_FEED]
    quarantined_df = _load_and_read_quarantine(spark, data, channels, present(now))
    return quarantined_df.drop("raw_content", "source_id", "file_path")


def quarantine_replay(
    spark: SparkSession, data: DataSource, now: Now = None
) -> DataFrame:
    """Load bank and broker data, then replay the quarantined records and return the outcomes."""
    tables, now = open_tables(spark, data), present(now)
    warehouse = create_warehouse(spark, tables, [BANK_CSV.target, BROKER_CSV.target])
    channel_groups = [BANK_CSV, BANK_FEED], [BROKER_CSV]
    run_in_parallel(
        spark,
        [
            partial(load, warehouse, tables, channels, now)
            for channels in channel_groups
        ],
    )
    return replay_quarantine(warehouse, tables["source_registry"], now)


def full_sync(spark: SparkSession, data: DataSource, now: Now = None) -> DataFrame:
    """Sync all sources and return the load counts for each table."""
    tables = open_tables(spark, data)
    warehouse = create_warehouse(spark, tables, SYNCED_TABLES)
    sync(spark, tables, warehouse.location, present(now))
    return warehouse["sync_runs"].select(*_LOAD_COUNT_COLUMNS)


def sync_summary(spark: SparkSession, data: DataSource, now: Now = None) -> DataFrame:
    """Sync all sources and summarize the warehouse by bank account, brokerage account and exchange."""
    tables = open_tables(spark, data)
    warehouse = create_warehouse(spark, tables, SYNCED_TABLES)
    return sync(spark, tables, warehouse.location, present(now)).summary


def daily_sync_runs(
    spark: SparkSession, data: DataSource, now: Now = None, days: int = 3
) -> DataFrame:
    """Backfill the daily syncs through ``now``, each using the input available at its run time."""
    runs_df = _simulate_daily_syncs(spark, data, present(now), days)["sync_runs"]
    return runs_df.select(
        F.col("run_time").cast("date").alias("run_date"), *_LOAD_COUNT_COLUMNS
    )


def warehouse_maintenance(
    spark: SparkSession, data: DataSource, now: Now = None, days: int = 3
) -> DataFrame:
    """Run warehouse maintenance after a series of daily syncs and count rows by sync date."""
    warehouse = _simulate_daily_syncs(spark, data, present(now), days)
    maintain(warehouse)
    return summarize_by_sync_day(warehouse)


def sql_follows_loads(
    spark: SparkSession, data: DataSource, now: Now = None
) -> DataFrame:
    """Return the totals visible to Spark SQL before a sync, after it and after a snapshot.

    The SQL runs in a separate session, so the caller's views are unaffected.
    """
    tables = open_tables(spark, data)
    now = present(now)
    warehouse = create_warehouse(spark, tables, CORE_TABLES)
    warehouse.set_up()
    sql_session = spark.newSession()
    steps = {
        "before": Warehouse(sql_session, warehouse.location).register,
        "synced": partial(sync, spark, tables, warehouse.location, now),
        "snapshot": partial(snapshots.take_snapshot, warehouse, warehouse, now.date()),
    }
    summary_dfs = []
    for stage, step in steps.items():
        step()
        summary_dfs.append(
            summarize_registered_tables(sql_session).select(
                F.lit(stage).alias("stage"), "*"
            )
        )
    unregister_views(sql_session)
    return union_all(
        [create_local_dataframe(spark, summary_dfs[0].schema), *summary_dfs]
    )


def exports_to_monthly_cashflow(
    spark: SparkSession, data: DataSource, now: Now = None
) -> DataFrame:
    """Load the bank exports into an empty ledger and return monthly totals per account."""
    tables = open_tables(spark, data)
    warehouse = create_warehouse(spark, tables)
    load(warehouse, tables, [BANK_CSV], present(now))
    return monthly_totals(warehouse["bank_transactions"])


def exports_to_portfolio(
    spark: SparkSession, data: DataSource, now: Now = None
) -> DataFrame:
    """Load the broker exports and compare each position before and after the load."""
    orders_before_df = open_tables(spark, data)["securities_orders"]
    return compare_positions(orders_before_df, append_orders(spark, data, present(now)))


def merge_order_status(
    spark: SparkSession, data: DataSource, now: Now = None
) -> DataFrame:
    """Merge each order's latest exported state into a table of current orders."""
    tables = open_tables(spark, data)
    stored_df = tables["securities_orders"]
    exported_df = accepted(read_checked_orders(tables))
    merged_df = merge_order_states(
        create_warehouse(spark, tables), stored_df, exported_df, present(now)
    )
    return merged_df.select(
        "id", "broker_name", "isin", "direction", *ORDER_STATE_COLUMNS, "action"
    )


def portfolio_snapshot(
    spark: SparkSession, data: DataSource, now: Now = None
) -> DataFrame:
    """Return the snapshot history with today's rows replaced by the current holdings."""
    tables = open_tables(spark, data)
    warehouse = create_warehouse(spark, tables, ["portfolio_snapshots"])
    return snapshots.take_snapshot(warehouse, tables, present(now).date())


def snapshot_backfill(
    spark: SparkSession, data: DataSource, now: Now = None, months: int = 30
) -> DataFrame:
    """Backfill month-end holdings for the last ``months`` months, including the current one."""
    tables = open_tables(spark, data)
    today = present(now).date()
    year, month = divmod(today.year * 12 + today.month - months, 12)
    start_date = date(year, month + 1, 1)
    history_df = snapshots.backfill(
        create_warehouse(spark, tables), tables, start_date, today
    )
    return history_df.select(
        "snapshot_date", "asset_type", "asset_symbol", "quantity", "value_eur"
    )


def tracker_export(spark: SparkSession, data: DataSource) -> DataFrame:
    """Write all trades as CSV files for a portfolio tracker, and read them back."""
    tables = open_tables(spark, data)
    manual_trades_df = manual_trades(tables["manual_trade_records"])
    trades_df = tracker.build_tracker_trades(
        tables["securities_orders"], tables["crypto_trades"], manual_trades_df
    )
    output_dir = work_folder(spark, "tracker")
    tracker.write_export(trades_df, output_dir)
    return tracker.read_export(spark, output_dir)


def report_suite(spark: SparkSession, data: DataSource) -> DataFrame:
    """Write the standard reports and return each report's row count and control total."""
    output_dir = work_folder(spark, "reports")
    return run_reports(spark, open_tables(spark, data), output_dir).control_totals


def learn_transaction_categories(spark: SparkSession, data: DataSource) -> DataFrame:
    """Train on the bank-provided labels and predict a category for every stored transaction."""
    tables = open_tables(spark, data)
    output_dir = work_folder(spark, "categories")
    return train_and_predict_categories(
        extract_labelled_transactions(tables), tables["bank_transactions"], output_dir
    )


def _simulate_daily_syncs(
    spark: SparkSession, data: DataSource, now: datetime, days: int
) -> Warehouse:
    tables = open_tables(spark, data)
    warehouse = create_warehouse(spark, tables, SYNCED_TABLES)
    for days_ago in reversed(range(days)):
        run_time = now - timedelta(days=days_ago)
        sync(spark, AsOfTables(tables, run_time), warehouse.location, run_time)
    return warehouse


def _load_and_read_target(
    spark: SparkSession, data: DataSource, channels: list[Channel], now: datetime
) -> DataFrame:
    tables = open_tables(spark, data)
    target = channels[0].target
    warehouse = create_warehouse(spark, tables, [target])
    load(warehouse, tables, channels, now)
    return warehouse[target]


def _load_and_read_quarantine(
    spark: SparkSession, data: DataSource, channels: list[Channel], now: datetime
) -> DataFrame:
    tables = open_tables(spark, data)
    warehouse = create_warehouse(spark, tables)

    def quarantine_rejected_rows(channel: Channel) -> None:
        rejected_df = with_lineage_columns(
            rejected(channel.check(tables, FeedWindow()))
        )
        quarantine(
            warehouse,
            channel,
            rejected_df.select(F.inline(F.array(evidence(channel)))),
            now,
        )

    run_in_parallel(
        spark, [partial(quarantine_rejected_rows, channel) for channel in channels]
    )
    return warehouse[channels[0].quarantine].drop("id", "synced_at")
