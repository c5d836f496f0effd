"""Load bank, broker and exchange data into a warehouse, and report on it."""

import argparse
import inspect
import logging
import sys
from collections import ChainMap
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgerflow.analytics.classifier import CategoryModel, extract_labelled_transactions
from ledgerflow.clock import present
from ledgerflow.config import Config, read_config
from ledgerflow.named_queries import get_all_queries
from ledgerflow.plans import snapshots, tracker
from ledgerflow.plans.channels import (
    BANK_CSV,
    BANK_FEED,
    BROKER_CSV,
    CHANNELS,
    Channel,
    FeedWindow,
)
from ledgerflow.plans.failures import describe_unreadable_paths
from ledgerflow.plans.order_status import merge_order_states
from ledgerflow.plans.replay import replay_quarantine
from ledgerflow.plans.report_run import run_reports
from ledgerflow.plans.sync import sync
from ledgerflow.reports.views import run_sql
from ledgerflow.session import build_session, materialize, work_folder
from ledgerflow.sources import audit
from ledgerflow.sources.dataset import Dataset
from ledgerflow.sources.manual import manual_trades
from ledgerflow.sources.outcome import accepted, with_lineage_columns
from ledgerflow.streaming.loads import FileStream, RecordStream
from ledgerflow.streaming.totals import refresh_monthly_totals
from ledgerflow.warehouse.catalog import CORE_TABLES, TABLES, Warehouse
from ledgerflow.warehouse.maintenance import maintain


class Commands:
    """One method per command. Its parameters are the command's options."""

    def __init__(
        self, spark: SparkSession, config: Config, now: datetime, rows: int
    ) -> None:
        self.spark = spark
        self.config = config
        self.now = now
        self.rows = rows
        self.warehouse = Warehouse(spark, config.warehouse)
        self.raw = config.raw_input(spark)
        self.errors: list[str] = []

    def init(self, take_over: str | None) -> None:
        """Create the warehouse where it is absent, and list its tables and views."""
        self.warehouse.set_up()
        if take_over:
            stored = Dataset(self.spark, take_over)
            offered = [name for name in CORE_TABLES if name in stored]
            filled = [name for name in offered if self.warehouse.table(name).writes()]
            self.errors += [
                f"{name} already has rows and was left as it is." for name in filled
            ]
            self.warehouse.take_over(
                stored, [name for name in offered if name not in filled]
            )
        self._show("Tables and views", self.warehouse.inventory())

    def preview(self) -> None:
        """Show the latest transactions and orders in the input, without loading them."""
        exported = self._accepted(BANK_CSV)
        from_feed = self._accepted(BANK_FEED)
        self._show("Transactions", audit.preview_transactions(exported, from_feed))
        self._show("Orders", audit.preview_orders(self._accepted(BROKER_CSV)))

    def sync(self) -> None:
        """Load all enabled sources, and summarize the warehouse."""
        config = self.config
        switches = {
            "exchange": config.exchange,
            "feed": config.feed,
            "feed_days": config.feed_days,
        }
        result = sync(self.spark, self.raw, config.warehouse, self.now, **switches)
        self.errors += result.errors
        self._show("Loads", result.counts.drop("run_time", "errors"))
        troubled = result.sources.filter("failure_count > 0").drop("run_time")
        if not troubled.isEmpty():
            self._show("Sources with failures", troubled.orderBy("kind", "source_id"))
        self._show("Warehouse", result.summary)

    def replay(self) -> None:
        """Try the quarantined export records again, and load those that can be read now."""
        outcomes = replay_quarantine(
            self.warehouse, self.raw["source_registry"], self.now
        )
        self._show(
            "Records",
            outcomes.groupBy("kind", "outcome").count().sort("kind", "outcome"),
        )

    def stream(
        self, kind: str, landing: str, checkpoint: str, every: str | None
    ) -> None:
        """Load one kind of input as its files land in a folder."""
        channel, config = CHANNELS[kind], self.config
        settings = {
            "registry": self.raw["source_registry"],
            "feed_days": config.feed_days,
        }
        if channel.target == "bank_transactions":
            settings["after_batch"] = refresh_monthly_totals
        build = (
            RecordStream
            if config.raw_tables
            else partial(FileStream, sources=config.sources)
        )
        stream = build(self.warehouse, channel, landing, checkpoint, **settings)
        stream.start(every).awaitTermination()

    def order_status(self) -> None:
        """Bring the table current_orders up to the newest exported state of each order."""
        stored = self.warehouse["securities_orders"]
        exported = self._accepted(BROKER_CSV)
        merged = merge_order_states(self.warehouse, stored, exported, self.now)
        self._show("Orders", merged.groupBy("action").count().orderBy("action"))

    def snapshot(self) -> None:
        """Add today's holdings to the snapshot history."""
        snapshots.take_snapshot(self.warehouse, self.warehouse, self.now.date())
        self._show(
            "Net worth",
            self.warehouse["net_worth"].sort("snapshot_date", ascending=False),
        )

    def backfill(self, first: date) -> None:
        """Rebuild the holdings at every month end from a first day's month until now."""
        history = snapshots.backfill(
            self.warehouse, self.warehouse, first, self.now.date()
        )
        self._show("Holdings", history)

    def reports(self, output: str | None) -> None:
        """Write the standard reports as Parquet files, and show the start of each."""
        run = run_reports(
            self.spark, self.warehouse, output or work_folder(self.spark, "reports")
        )
        print(f"Tables and views: {', '.join(run.tables)}")
        for delivery in run.deliveries:
            if delivery.error:
                self.errors.append(delivery.error)
            else:
                self._show(delivery.report, delivery.rows)
        self._show("Control totals", run.control_totals)

    def query(self, name: str, data: str | None, output: str | None) -> None:
        """Run a named query on the warehouse and its sources, or on a folder of Parquet tables."""
        query = get_all_queries()[name]
        config = self.config
        settings = {
            "now": self.now,
            "rules": config.categories,
            "budgets": config.budgets,
        }
        wanted = inspect.signature(query).parameters
        arguments = {key: value for key, value in settings.items() if key in wanted}
        tables = data or ChainMap(self.warehouse, self.raw)
        self._deliver(name, query(self.spark, tables, **arguments), output)

    def sql(
        self, statement: str, param: list[tuple[str, str]], output: str | None
    ) -> None:
        """Answer a Spark SQL statement over the warehouse's tables and views."""
        self._deliver(
            "Result",
            run_sql(self.spark, self.warehouse, statement, dict(param)),
            output,
        )

    def learn(self, folder: str) -> None:
        """Learn categories from the labels in the bank exports, and save the model."""
        CategoryModel.train(materialize(extract_labelled_transactions(self.raw))).save(
            folder
        )

    def categorize(self, folder: str, output: str | None) -> None:
        """Give every stored transaction the category that a saved model predicts."""
        categorized = CategoryModel.load(folder).categorize(
            self.warehouse["bank_transactions"]
        )
        self._deliver("Transactions", categorized, output)

    def export(self, output: str) -> None:
        """Write all trades as CSV files for a portfolio tracker."""
        orders = self.warehouse["securities_orders"]
        trades = self.warehouse["crypto_trades"]
        lines = with_lineage_columns(self.raw["manual_trade_records"])
        self.errors += describe_unreadable_paths(
            "manual", lines.filter("fault IS NOT NULL")
        )
        tracker.write_export(
            tracker.build_tracker_trades(orders, trades, manual_trades(lines)), output
        )

    def maintain(self) -> None:
        """Merge the small writes of all tables, and list the folders that are no longer needed."""
        report = maintain(self.warehouse)
        self._show("Tables", report.drop("left_to_delete"))
        print(
            "\n".join(
                folder for row in report.collect() for folder in row.left_to_delete
            )
        )

    def compact(self, name: str) -> None:
        """Rewrite a table as few files, and list the folders that it no longer needs."""
        table = self.warehouse.table(name)
        table.compact()
        print("\n".join(table.unused_folders()))

    def _accepted(self, channel: Channel) -> DataFrame:
        return accepted(
            channel.check(self.raw, FeedWindow(self.now.date(), self.config.feed_days))
        )

    def _deliver(self, title: str, rows: DataFrame, output: str | None) -> None:
        if output:
            rows.write.parquet(output)
        else:
            self._show(title, rows)

    def _show(self, title: str, rows: DataFrame) -> None:
        print(title)
        rows.show(self.rows, truncate=60)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a part of it failed, and 2 if it was refused."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerflow").setLevel(logging.INFO)
    try:
        config = read_config(options.pop("config"))
        commands = Commands(
            build_session(), config, options.pop("at"), options.pop("rows")
        )
        options.pop("command")(commands, **options)
    except (AnalysisException, ValueError) as error:
        print(f"ledgerflow: {error}", file=sys.stderr)
        return 2
    for line in commands.errors:
        print(line, file=sys.stderr)
    return 1 if commands.errors else 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerflow", description=__doc__)
    parser.add_argument("--config", default="ledgerflow.toml", help="the settings file")
    parser.add_argument(
        "--at",
        type=datetime.fromisoformat,
        default=present(),
        help="the time of the run",
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of a result to show"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def command(method: Callable[..., None]) -> Callable[..., argparse.Action]:
        name = method.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=method.__doc__, description=method.__doc__
        )
        subparser.set_defaults(command=method)
        return subparser.add_argument

    output = {"metavar": "FOLDER", "help": "a new folder for the whole result"}
    option = command(Commands.init)
    option(
        "--take-over",
        metavar="FOLDER",
        help="Parquet tables with the rows stored so far",
    )
    command(Commands.preview)
    command(Commands.sync)
    command(Commands.replay)
    option = command(Commands.stream)
    option("kind", choices=CHANNELS)
    option("landing", help="the folder to watch")
    option("checkpoint", help="the folder that keeps the stream's progress")
    option(
        "--every",
        metavar="INTERVAL",
        help="keep running and look this often, as '5 minutes'",
    )
    command(Commands.order_status)
    command(Commands.snapshot)
    option = command(Commands.backfill)
    option(
        "first",
        type=date.fromisoformat,
        help="any day of the first month, as 2023-01-31",
    )
    option = command(Commands.reports)
    option("--output", **output)
    option = command(Commands.query)
    option("name", choices=get_all_queries(), metavar="name", help="one of %(choices)s")
    option(
        "--data",
        metavar="FOLDER",
        help="Parquet tables to read instead of the warehouse",
    )
    option("--output", **output)
    option = command(Commands.sql)
    option("statement")
    option(
        "--param",
        type=_name_and_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    option("--output", **output)
    option = command(Commands.learn)
    option("folder", help="a new folder for the model")
    option = command(Commands.categorize)
    option("folder", help="the folder of the model")
    option("--output", **output)
    option = command(Commands.export)
    option("output", **output)
    command(Commands.maintain)
    option = command(Commands.compact)
    option("name", choices=TABLES, metavar="table", help="one of %(choices)s")
    return parser


def _name_and_value(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value
