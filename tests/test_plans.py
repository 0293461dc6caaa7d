"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom import session
from starloom.jobs import JOBS
from starloom.operators.joins import lookup, salted_lookup
from starloom.operators.ordered import add_running_totals
from starloom.operators.pairs import generate_tiled_pairs
from starloom.sources.raw import open_raw
from starloom.star.facts import build_fact_order_items, build_fact_orders
from tests.support import settings

ROW_COUNT = 240_000

# Adaptive query execution (AQE) size thresholds, scaled down to match the test data.
LOW_THRESHOLD_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}


@pytest.fixture
def plan_of(spark, sample, capsys):
    def explain_job(job: str) -> str:
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            JOBS[job](spark, sample).explain()
        return capsys.readouterr().out

    return explain_job


@pytest.fixture
def hot_rows(spark):
    """Yield a skewed DataFrame: `key` is 0 in a third of the rows and null in another third."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).when(row_id % 3 == 1, row_id)
    with settings(spark, LOW_THRESHOLD_CONF):
        yield spark.range(0, ROW_COUNT, numPartitions=16).withColumn("key", key)


def get_max_partition_size(df: DataFrame, partition_col) -> int:
    return (
        df.select(partition_col.alias("part"))
        .groupBy("part")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def test_lookup_against_aggregate_mitigates_skew(hot_rows):
    joined = lookup(
        hot_rows, hot_rows.groupBy("key").agg(F.max("id").alias("last")), "key"
    )
    filtered = joined.filter(F.coalesce("last", "id") >= F.col("id"))
    assert (
        filtered.count() == ROW_COUNT
        and get_max_partition_size(filtered, F.spark_partition_id()) < ROW_COUNT / 10
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_lookup_distributes_duplicates_and_matches_unsalted_join(hot_rows, how):
    keys_df = hot_rows.select("key")
    lookup_df = (
        hot_rows.filter("id % 5 < 4").groupBy("key").agg(F.max("id").alias("last"))
    )
    salted = salted_lookup(keys_df, lookup_df, "key", how)
    actual = session.materialize(
        salted.withColumn("task", F.spark_partition_id()), "placed"
    )
    expected = keys_df.join(lookup_df, "key", how)
    assert (
        actual.count() == expected.count()
        and actual.drop("task").exceptAll(expected).isEmpty()
    )
    assert get_max_partition_size(actual, F.col("task")) < ROW_COUNT / 10


def test_running_totals_split_hot_keys_across_partitions(hot_rows):
    result = add_running_totals(hot_rows, ["key"], ["id"])
    materialized = hot_rows.sparkSession.read.parquet(*result.inputFiles())
    assert (
        get_max_partition_size(materialized, F.col("_metadata.file_name"))
        < ROW_COUNT / 10
    )


def test_tiled_pairs_split_single_group_across_partitions(hot_rows):
    pairs = generate_tiled_pairs(
        hot_rows.filter("key = 0 AND id < 3000"), "key", ["id"], tile=50
    )
    assert get_max_partition_size(pairs, F.spark_partition_id()) < pairs.count() / 10


def test_revenue_growth_uses_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("mom_revenue_growth")
    assert [
        len(schema.split(",")) for schema in re.findall("ReadSchema: (.*)", plan)
    ] == [4, 3]
    assert re.search(r"PushedFilters: .*Not\(EqualTo\(order_status,delivered\)\)", plan)


def test_rollup_joins_reuse_aggregation_partitioning(plan_of, spread_out):
    assert plan_of("payment_reconciliation").count("Exchange") == 3


def test_distinct_product_and_seller_counts_avoid_expand(spark, sample, capsys):
    build_fact_orders(open_raw(spark, sample)).explain()
    assert "Expand" not in capsys.readouterr().out


def test_hot_key_sample_is_lazy_and_broadcast_once(spark, sample, spread_out, capsys):
    raw = open_raw(spark, sample)
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    last_job_id = max(get_job_ids(), default=None)
    facts = build_fact_order_items(
        raw.items, raw.products, raw.translations, raw.sellers
    )
    assert max(get_job_ids(), default=None) == last_job_id
    facts.collect()
    facts.explain()
    final_plan = capsys.readouterr().out.partition("\n+- == Initial Plan")[0]
    assert (
        final_plan.count("- BroadcastExchange")
        == 1
        < final_plan.count("BroadcastHashJoin")
    )


def test_top_products_applies_window_group_limit_before_shuffle(
    spark, sample, capsys, monkeypatch
):
    monkeypatch.setattr("starloom.reports.products.materialize", lambda df, _: df)
    JOBS["top_products_per_category"](spark, sample).explain()
    assert re.search("WindowGroupLimit .*Partial", capsys.readouterr().out)


def test_city_name_udf_runs_after_aggregation(plan_of):
    _, udf_input_plan = plan_of("zip_main_city").split("ArrowEvalPython")
    assert "Exchange" in udf_input_plan


def test_shuffle_partitions_scale_with_source_size_unless_configured(
    spark, tmp_path, monkeypatch
):
    conf_key = "spark.sql.shuffle.partitions"
    monkeypatch.setattr(session, "SOURCE_BYTES_PER_PARTITION", 10)
    (tmp_path / "orders.csv").write_bytes(bytes(49_999))
    with settings(spark, {conf_key: "3"}):
        session.configure_shuffle_partitions(spark, tmp_path)
        assert spark.conf.get(conf_key) == "3"
        spark.conf.unset(conf_key)
        session.configure_shuffle_partitions(spark, tmp_path)
        assert spark.conf.get(conf_key) == "5000"
