"""Match full and partial refunds to their original expenses."""

import heapq
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.analytics.merchants import with_merchants
from ledgerflow.functions.dates import truncate_to_month
from ledgerflow.functions.money import sum_or_zero
from ledgerflow.operators.columns import union_all
from ledgerflow.operators.joins import lookup_join
from ledgerflow.operators.tasks import (
    ColumnBatch,
    iter_rows,
    batch_rows,
    map_partitions,
)
from ledgerflow.reports.categories import DEFAULT_RULES, CategoryRules
from ledgerflow.schemas import MONEY
from ledgerflow.sources.bank import UNKNOWN_PAYEE
from ledgerflow.sources.feed import UNKNOWN_FEED_PAYEE

REFUND_WINDOW_DAYS = 90
# Columns that must be equal for a refund to match an expense.
_MATCH_KEY = ("origin", "bank_name", "currency", "merchant")
_MATCH_SCHEMA = (
    "origin string, bank_name string, currency string, merchant string, refund_id string, "
    "refund_day int, cents long, expense_id string, expense_day int, cents_left long"
)


def match_refunds(
    payments: DataFrame, merchant_names: DataFrame, days: int = REFUND_WINDOW_DAYS
) -> DataFrame:
    """Return one row per credit matched to an expense, with the expense's ``remaining`` amount.

    ``payments`` and ``merchant_names`` come from :mod:`ledgerflow.analytics.merchants`. Within each
    origin, account, currency and merchant, credits are processed in date and key order. Each is
    matched to an expense from the same day or the preceding ``days`` days whose remaining amount
    covers it, preferring an exact amount match, then the latest date, then the lowest key.

    Each match depends on the previous ones, so all rows for an account and merchant are processed
    by a single task. Rows are streamed in order with only ``days`` days of expenses in memory, and
    expenses with no credit close enough in time are filtered out beforehand.
    """
    has_known_payee = ~F.col("counterpart").isin("", UNKNOWN_PAYEE, UNKNOWN_FEED_PAYEE)
    valid_df = payments.filter(has_known_payee & (F.col("amount") != 0))
    valid_df = with_merchants(
        valid_df.dropna(subset=["bank_name", "currency", "booking_date"]),
        merchant_names,
    )
    epoch_day = F.unix_date("booking_date")
    events = valid_df.select(
        *_MATCH_KEY,
        epoch_day.alias("day"),
        "payment_id",
        F.coalesce("id", F.col("payment_id").cast("string")).alias("key"),
        (F.col("amount") * 100).cast("long").alias("cents"),
        F.floor(epoch_day / max(days, 1)).alias("period"),
    )
    credits = events.filter("cents > 0")
    lookback_periods = F.explode(F.array(F.col("period") - 1, "period")).alias("period")
    candidate_keys = credits.select(*_MATCH_KEY, lookback_periods).distinct()
    candidate_expenses = lookup_join(
        events.filter("cents < 0"), candidate_keys, [*_MATCH_KEY, "period"], "left_semi"
    )
    sorted_events = (
        candidate_expenses.unionByName(credits)
        .repartition(*_MATCH_KEY)
        .sortWithinPartitions(
            *_MATCH_KEY, "day", F.col("cents") > 0, "payment_id", "key"
        )
        .select(*_MATCH_KEY, "key", "day", "cents")
    )
    return map_partitions(
        sorted_events, partial(_match_sorted_partition, days), _MATCH_SCHEMA
    ).select(
        "origin",
        "refund_id",
        "expense_id",
        "bank_name",
        "merchant",
        F.date_from_unix_date("refund_day").alias("refund_date"),
        F.date_from_unix_date("expense_day").alias("expense_date"),
        (F.col("cents").cast("decimal(12,0)") / 100).cast(MONEY).alias("amount"),
        (F.col("cents_left").cast("decimal(12,0)") / 100)
        .cast(MONEY)
        .alias("remaining"),
    )


def net_spending(
    payments: DataFrame, merchant_names: DataFrame, rules: CategoryRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate ``spent``, ``refunded`` and ``net_spent`` by account, month and category.

    Refunds are attributed to the month and category of the original expense. Categories are
    assigned by merchant.
    """
    expenses = payments.filter("amount < 0").withColumn("spent", F.negative("amount"))
    refunds = match_refunds(payments, merchant_names).select(
        "bank_name",
        F.col("merchant").alias("counterpart"),
        F.col("expense_date").alias("booking_date"),
        F.col("amount").alias("refunded"),
    )
    net_amount = F.coalesce("spent", F.negative("refunded"))
    return (
        with_merchants(union_all([expenses, refunds]), merchant_names, rules)
        .groupBy("bank_name", truncate_to_month("booking_date"), "category")
        .agg(
            sum_or_zero("spent").alias("spent"),
            sum_or_zero("refunded").alias("refunded"),
            sum_or_zero(net_amount).alias("net_spent"),
        )
    )


@dataclass(order=True, slots=True)
class _Expense:
    """An expense with its index within the day (``place``) and its unrefunded cents (``left``)."""

    place: int
    key: str = field(compare=False)
    left: int = field(compare=False)


@dataclass(slots=True)
class _DailyExpenses:
    """One day's expenses, indexed by remaining amount.

    ``by_size`` may contain stale entries, which are removed lazily. ``ceiling`` is an upper bound
    on the largest remaining amount.
    """

    number: int
    expenses: list[_Expense] = field(default_factory=list)
    by_size: defaultdict = field(default_factory=lambda: defaultdict(list))
    ceiling: int = 0

    def add(self, key: str, cents: int) -> None:
        expense = _Expense(len(self.expenses), key, cents)
        self.expenses.append(expense)
        self.by_size[cents].append(expense)
        self.ceiling = max(self.ceiling, cents)

    def with_exactly(self, cents: int) -> _Expense | None:
        heap = self.by_size.get(cents)
        while heap and heap[0].left != cents:
            heapq.heappop(heap)
        return heap[0] if heap else None

    def with_at_least(self, cents: int) -> _Expense | None:
        if cents > self.ceiling:
            return None
        first_match = next(
            (expense for expense in self.expenses if expense.left >= cents), None
        )
        if first_match is None:
            self.ceiling = max(expense.left for expense in self.expenses)
        return first_match

    def refund(self, expense: _Expense, cents: int) -> None:
        expense.left -= cents
        heapq.heappush(self.by_size[expense.left], expense)


def _match_sorted_partition(
    days: int, slices: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    num_key_cols = len(_MATCH_KEY)
    return batch_rows(
        group_key + match
        for group_key, rows in groupby(
            iter_rows(slices), lambda row: row[:num_key_cols]
        )
        for match in _match_group((row[num_key_cols:] for row in rows), days)
    )


def _match_group(events: Iterable[tuple[str, int, int]], days: int) -> Iterator[tuple]:
    # Sliding window of daily expense buckets, newest first.
    window: deque[_DailyExpenses] = deque()
    for key, event_day, cents in events:
        while window and window[-1].number < event_day - days:
            window.pop()
        if cents < 0:
            if not window or window[0].number != event_day:
                window.appendleft(_DailyExpenses(event_day))
            window[0].add(key, -cents)
            continue
        matchers = (_DailyExpenses.with_exactly, _DailyExpenses.with_at_least)
        candidates = (
            (bucket, matcher(bucket, cents))
            for matcher in matchers
            for bucket in window
        )
        for bucket, expense in candidates:
            if expense:
                bucket.refund(expense, cents)
                yield key, event_day, cents, expense.key, bucket.number, expense.left
                break
