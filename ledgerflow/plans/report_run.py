"""Generate all standard reports in a single run."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.filesystem import literal_path
from ledgerflow.plans.failures import log_failure
from ledgerflow.reports import cash, crypto, securities, wealth
from ledgerflow.schemas import DOUBLE, LONG, TEXT, make_struct
from ledgerflow.session import run_in_parallel, create_local_dataframe
from ledgerflow.sources.dataset import Tables, get_table_or_empty


class ReportSpec(NamedTuple):
    """A report's build function, input tables, and the column summed for its control total."""

    build: Callable[..., DataFrame]
    tables: tuple[str, ...]
    control_column: str


_LEDGER = "bank_transactions"
_ORDERS = "securities_orders"
_WALLETS = "crypto_wallets"
STANDARD_REPORTS = {
    "recent_transactions": ReportSpec(cash.recent_transactions, (_LEDGER,), "amount"),
    "bank_balances": ReportSpec(cash.bank_balances, (_LEDGER,), "balance"),
    "monthly_cashflow": ReportSpec(cash.monthly_cashflow, (_LEDGER,), "net"),
    "top_expenses": ReportSpec(cash.top_expenses, (_LEDGER,), "amount"),
    "recent_executed_orders": ReportSpec(
        securities.recent_executed_orders, (_ORDERS,), "value"
    ),
    "portfolio_valuation": ReportSpec(
        securities.portfolio_valuation, (_ORDERS,), "position_value"
    ),
    "funded_wallets": ReportSpec(crypto.funded_wallets, (_WALLETS,), "balance_eur"),
    "total_wealth": ReportSpec(
        wealth.total_wealth, (_LEDGER, _ORDERS, _WALLETS), "total"
    ),
    "large_credits": ReportSpec(cash.large_credits, (_LEDGER,), "amount"),
}
_CONTROL_TOTALS_SCHEMA = make_struct(report=TEXT, row_count=LONG, total=DOUBLE)


@dataclass(frozen=True)
class ReportResult:
    """A report's rows with the row count and control total of its output files, or its error."""

    report: str
    rows: DataFrame | None = None
    row_count: int | None = None
    total: float | None = None
    error: str | None = None


@dataclass(frozen=True)
class ReportRun:
    """The available input tables, each report's result, and a DataFrame of control totals."""

    tables: list[str]
    deliveries: list[ReportResult]
    control_totals: DataFrame


def run_reports(spark: SparkSession, tables: Tables, output_dir: str) -> ReportRun:
    """Write each of the ``STANDARD_REPORTS`` as Parquet to a new subdirectory of ``output_dir``.

    Missing tables are treated as empty, and a failed report does not stop the others.
    """

    def write_report(name: str) -> ReportResult:
        spec = STANDARD_REPORTS[name]
        path = f"{output_dir}/{name}"
        try:
            report_df = spec.build(
                *(
                    get_table_or_empty(spark, tables, table_name)
                    for table_name in spec.tables
                )
            )
            report_df.write.parquet(path)
            written_df = spark.read.schema(report_df.schema).parquet(literal_path(path))
            row_count, total = written_df.agg(
                F.count("*"), F.sum(spec.control_column)
            ).first()
        except Exception as error:
            return ReportResult(name, error=log_failure(name, error))
        return ReportResult(name, report_df, row_count, float(total or 0))

    results = run_in_parallel(
        spark, [partial(write_report, name) for name in STANDARD_REPORTS]
    )
    return ReportRun(
        list(tables),
        results,
        create_local_dataframe(spark, _CONTROL_TOTALS_SCHEMA, map(vars, results)),
    )
