"""Test the physical plan properties required to run at scale."""

import re

import pytest
from pyspark.sql import functions as F

from ledgerflow.named_queries import get_all_queries
from ledgerflow.operators.joins import lookup_join
from ledgerflow.operators.merge import select_new_rows

QUERIES = get_all_queries()
READ_ONLY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1] in ("sources", "reports", "analytics")
]
# Each refund match depends on the previous matches, which built-in functions cannot express.
QUERIES_WITH_PYTHON_STEP = ("refund_matching", "net_spending")


@pytest.fixture
def explain(settings, capsys):
    settings({"spark.sql.debug.maxToStringFields": "999"})
    settings({"spark.sql.maxMetadataStringLength": "999"})

    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def plan(spark, data_root, explain):
    return lambda name: explain(QUERIES[name](spark, f"{data_root}/sf0.001"))


@pytest.mark.usefixtures("small_partitions")
@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_no_python_udf_cross_join_forced_broadcast_or_global_window(plan, name):
    plan_text = plan(name)
    assert plan_text.count("InArrow") == (name in QUERIES_WITH_PYTHON_STEP)
    assert not re.search("EvalPython|InPandas|CartesianProduct|Broadcast", plan_text)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan_text)


def test_csv_fields_are_split_and_parsed_once(plan):
    plan_text = plan("bank_lookback")
    assert plan_text.count("split(record_text") == 1
    assert not re.search(r"(Filter|Join) .*regexp", plan_text)
    assert "Exchange hashpartitioning" not in plan_text


def test_top_n_uses_pushdown_and_column_pruning_without_global_sort(plan):
    plan_text = plan("top_expenses_this_month")
    assert "TakeOrderedAndProject" in plan_text and "Exchange" not in plan_text
    assert (
        "GreaterThanOrEqual(booking_date,2025-06-01)" in plan_text
        and "LessThan(amount" in plan_text
    )
    assert "description" not in plan_text


@pytest.mark.parametrize("name", ["top_payees_per_bank", "internal_transfers"])
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan(name))


@pytest.mark.usefixtures("small_partitions")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_handles_skew_between_aggregations(spark, settings, explain, how):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) key", "md5(string(id)) v"
    )
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"], how)
    result_df = (
        joined_df.groupBy("key")
        .agg(F.max("v"), F.sum("count").alias("pairs"))
        .where("pairs > 1")
    )
    assert [(row.key, row.pairs) for row in result_df.collect()] == [(0, 30_000**2)]
    assert "skew=true" in explain(result_df)


@pytest.mark.usefixtures("small_partitions")
def test_existing_keys_are_dropped_in_one_join_before_deduplication(
    spark, settings, explain
):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    existing_df = spark.range(100).selectExpr("id key", "id arrival", "string(id) name")
    duplicates_df = spark.range(100, 30_000, 1, 8).withColumn(
        "key", F.least("id", F.lit(100))
    )
    batch_df = existing_df.union(duplicates_df.selectExpr("key", "id", "string(id)"))
    result_df = select_new_rows(batch_df, existing_df, "key", ["arrival"])
    plan_text = explain(result_df)
    assert plan_text.count("Join") == 1 and plan_text.rindex(
        "Aggregate"
    ) < plan_text.index("Join")
    assert result_df.collect() == [(100, "100")]
    assert "skew=true" in explain(result_df)


@pytest.mark.usefixtures("small_partitions")
def test_record_to_file_join_sorts_by_hash_without_shuffling_header_text(
    plan, monkeypatch
):
    monkeypatch.setattr("ledgerflow.sources.exports.LOCATE_PER_FILE_BYTES", 0)
    plan_text = plan("normalize_bank")
    assert re.findall(r"Sort \[(\w+)", plan_text) == ["_lead", "_lead"]
    shuffle_input = re.search(r"Exchange .*\n(.*)", plan_text).group(1)
    assert "_file#" in shuffle_input and "header_text#" not in shuffle_input


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.startswith("normalize_")]
)
def test_codegen_methods_stay_below_jit_size_limit(
    spark, data_root, settings, capsys, name
):
    # The JVM does not JIT-compile methods larger than 8000 bytes, which halves load throughput.
    settings({"spark.sql.adaptive.enabled": "false"})
    QUERIES[name](spark, f"{data_root}/sf0.001").explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out)
    assert method_sizes and all(0 < int(size) < 8000 for size in method_sizes)
