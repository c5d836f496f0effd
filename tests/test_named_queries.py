"""Test named queries against their reference SQL on regular, irregular and empty tables."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerflow.named_queries import get_all_queries, has_sql, get_query_sql
from ledgerflow.schemas import INPUT_TABLES
from tests.support import assert_matches_sql, build_frame

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]
# These are tested against brute force, error bounds or held-out data in the other modules.
QUERIES_WITHOUT_SQL = [
    "approx_distinct_payees",
    "approx_expense_quantiles",
    "forecast_monthly_expenses",
    "frequent_payees",
    "learn_transaction_categories",
    "merchant_name_grouping",
    "money_weighted_return",
    "moving_average_cost",
    "net_spending",
    "quarantine_replay",
    "refund_matching",
    "spending_by_merchant",
]
ORDERED_QUERIES = {
    "bank_balances",
    "broker_summary",
    "funded_wallets",
    "large_credits",
    "monthly_cashflow",
    "monthly_cashflow_by_bank",
    "portfolio_valuation",
    "recent_executed_orders",
    "recent_transactions",
    "spending_by_category",
    "top_expenses",
    "top_expenses_this_month",
    "wallet_listing",
}


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty")
    for name, schema in INPUT_TABLES.items():
        build_frame(spark, schema).write.parquet(f"{empty_dir}/{name}.parquet")
    return {
        "regular": f"{data_root}/sf0.01",
        "irregular": f"{data_root}/odd",
        "empty": str(empty_dir),
    }


@pytest.fixture(scope="module")
def comparisons(spark, folders, request):
    """Run the selected comparisons in a thread pool, since small jobs leave most cores idle."""

    def compare_with_sql(name, dataset):
        result_df = QUERIES[name](spark, folders[dataset])
        assert_matches_sql(
            result_df,
            get_query_sql(name),
            folders[dataset],
            ordered=name in ORDERED_QUERIES,
        )

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["dataset"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(compare_with_sql, *case)
        for case in cases
        if os.path.isdir(folders[case[1]])
    }
    pool.shutdown(cancel_futures=True)


def test_every_query_has_sql_or_is_listed_as_exempt():
    assert sorted(set(QUERIES) - set(QUERIES_WITH_SQL)) == QUERIES_WITHOUT_SQL


@pytest.mark.parametrize("dataset", ["regular", "irregular", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name, dataset):
    if dataset == "irregular" and (name, dataset) not in comparisons:
        pytest.skip("the data folder has no irregular tables")
    comparisons[name, dataset].result()


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_handles_empty_tables(spark, folders, name):
    assert QUERIES[name](spark, folders["empty"]).collect() == []
