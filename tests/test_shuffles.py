"""Test that refreshes avoid unnecessary shuffles of large tables."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter

from starloom.functions.orders import PURCHASE
from starloom.operators import joins
from starloom.plans.dashboard import dashboard_refresh
from starloom.plans.incremental import update_customers, update_order_fact
from starloom.plans.rebuild import full_refresh
from starloom.sources.warehouse import Warehouse
from starloom.star.rollups import item_agg
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    assert_same_rows,
    at,
    settings,
    write_source,
)

ORDER_COUNT = 1_000


def order(number: int) -> dict:
    ids = {"order_id": f"o{number}", "customer_id": f"c{number}"}
    return ids | {"order_status": "shipped", PURCHASE: at("2018-01-05")}


@pytest.fixture
def source(tmp_path):
    """Write one month of orders, each with a unique customer and 2 products x 2 sellers."""
    order_keys = [{"order_id": f"o{n}"} for n in range(ORDER_COUNT)]
    amounts = {"price": 10.0, "freight_value": 1.0}
    items = [amounts | {"product_id": p, "seller_id": s} for p in "ab" for s in "xy"]
    customers = [
        {"customer_id": f"c{n}", "customer_unique_id": f"p{n}"}
        for n in range(ORDER_COUNT)
    ]
    return write_source(
        tmp_path,
        raw_orders=map(order, range(ORDER_COUNT)),
        raw_customers=customers,
        raw_order_items=[key | item for key in order_keys for item in items],
        raw_order_payments=order_keys,
        raw_order_reviews=[key | {"review_score": 4} for key in order_keys],
        raw_products=[{"product_id": p, "product_category_name": p} for p in "ab"],
        raw_sellers=[{"seller_id": s, "seller_state": s} for s in "xy"],
    )


def find_shuffles(node) -> Iterator[tuple[str, int]]:
    """Yield the partitioning and row count of each shuffle in an executed plan."""
    node_type = node.getClass().getSimpleName()
    if node_type == "ShuffleExchangeExec":
        records_written = node.metrics().apply("shuffleRecordsWritten").value()
        yield node.outputPartitioning().toString(), records_written
    elif node_type == "AdaptiveSparkPlanExec":
        yield from find_shuffles(node.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from find_shuffles(node.plan())
    for index in range(node.children().size()):
        yield from find_shuffles(node.children().apply(index))


@contextmanager
def large_shuffles(spark):
    """Record the partitioning of each shuffle exceeding ORDER_COUNT / 2 rows in Parquet writes."""
    shuffles = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        writer._df.collect()
        plan = writer._df._jdf.queryExecution().executedPlan()
        shuffles.extend(
            [
                partitioning
                for partitioning, count in find_shuffles(plan)
                if count > ORDER_COUNT / 2
            ]
        )
        original_write(writer, *args, **kwargs)

    auto_broadcast_disabled = settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with auto_broadcast_disabled, pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield shuffles


@pytest.mark.parametrize("words", [1, 16, 4096])
def test_bloom_filter_joins_are_exact_at_any_saturation(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    df = spark.range(2_000).selectExpr(
        "cast(nullif(id % 700, 0) AS string) AS key", "id"
    )
    keys_df = df.filter("id % 7 = 0").select("key")
    prefiltered = joins.bloom_prefilter(df, keys_df, "key")
    assert_same_rows(
        joins.semi_join(prefiltered, keys_df, ["key"]), df.filter("id % 7 = 0")
    )
    unmatched = joins.bloom_anti_join(df, keys_df, "key")
    assert_same_rows(unmatched, df.filter("id % 7 > 0 OR key IS NULL"))


def test_item_aggregation_uses_single_shuffle(spark, source):
    with large_shuffles(spark) as shuffles:
        Warehouse(spark).publish("items", item_agg(spark, source))
    assert len(shuffles) == 1


def test_single_update_limits_large_shuffles_to_rewritten_partition(
    spark, source, tmp_path
):
    warehouse = Warehouse(spark)
    update_order_fact(source, warehouse)
    update_customers(source, warehouse)
    change = {"update_id": 1, "changed_at": at("2018-02-01"), "is_deleted": False}
    append_parquet_file(
        tmp_path, "order_updates", [order(0) | change | {"customer_id": "c1"}]
    )
    with large_shuffles(spark) as shuffles:
        facts = update_order_fact(source, warehouse)
        customers = update_customers(source, warehouse)
    assert len(shuffles) == 1 and "(part#" in shuffles[0]
    assert facts.read().count() == ORDER_COUNT
    assert facts.read().filter("customer_unique_id = 'p1'").count() == 2
    updated = (
        customers.read()
        .filter("total_orders != 1")
        .select("customer_unique_id", "lifetime_value")
    )
    assert dict(updated.collect()) == {"p0": None, "p1": 88.0}


def test_dashboard_reports_share_order_id_joins(spark, source):
    warehouse = Warehouse(spark)
    full_refresh(spark, source, warehouse.path)
    with large_shuffles(spark) as shuffles:
        dashboard_refresh(spark, source, warehouse.path)
    # Two shuffles each for the score, share and seller joins, plus one to aggregate the shares.
    assert sum("order_id" in partitioning for partitioning in shuffles) == 7
    for name in ("orders_by_category", "category_monthly_sales", "state_trade_lanes"):
        assert_matches_sql(warehouse.table(name).read(), name, source)
