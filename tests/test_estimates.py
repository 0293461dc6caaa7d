"""Test that approximate reports match exact results within their error bounds."""

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starloom.reports import estimates
from starloom.sources.warehouse import Warehouse
from tests.support import query_with_shared_sql, assert_same_rows


@pytest.fixture(params=["large_sample", "odd_source"])
def source(request):
    return request.getfixturevalue(request.param)


def test_unique_customers_match_exact_counts_and_stored_sketches(
    spark, source, tmp_path
):
    customers_by_group = defaultdict(list)
    for order in query_with_shared_sql(source, "FROM person_orders WHERE kept"):
        month = order["year_month"]
        state = order["customer_state"]
        group_keys = [
            ("month,state", month, state),
            ("month", month, None),
            ("state", None, state),
        ]
        for group in (*group_keys, ("all", None, None)):
            customers_by_group[group].append(order["customer_unique_id"])
    result_df = estimates.approx_unique_customers(spark, source, tmp_path)
    actual = {row[:3]: row for row in result_df.collect()}
    assert actual.keys() == customers_by_group.keys()
    for group, customers in customers_by_group.items():
        assert actual[group].total_orders == len(customers)
        assert actual[group].approx_customers == pytest.approx(
            len(set(customers)), rel=0.05, abs=2
        )
    sketches_df = Warehouse(spark, tmp_path).table("customer_sketches").read()
    assert_same_rows(estimates.merge_customer_sketches(sketches_df), result_df)


def test_delivery_percentiles_are_observed_values_within_rank_error(spark, source):
    hours_by_group = defaultdict(list)
    query = """SELECT hours, customer_state FROM order_stages LEFT JOIN raw_customers
        USING (customer_id) WHERE delivered AND stage = 'total' AND hours IS NOT NULL"""
    for order in query_with_shared_sql(source, query):
        for group in (("state", order["customer_state"]), ("all", None)):
            hours_by_group[group].append(order["hours"])
    actual = {
        row[:2]: row
        for row in estimates.approx_delivery_percentiles(spark, source).collect()
    }
    assert actual.keys() == hours_by_group.keys()
    for group, values in hours_by_group.items():
        assert actual[group].order_count == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), actual[group][3:]):
            assert estimate in values
            assert sum(value < estimate for value in values) <= (
                quantile + 0.005
            ) * len(values)
            assert sum(value <= estimate for value in values) >= (
                quantile - 0.005
            ) * len(values)


def assert_heavy_hitters(actual: list, kind: str, exact_counts: Counter) -> None:
    total = exact_counts.total()
    reported = {row.id: row for row in actual if row.kind == kind}
    assert {
        key for key, count in exact_counts.items() if count >= 0.002 * total
    } <= reported.keys()
    for key, row in reported.items():
        assert row.total_rows == total and exact_counts[key] >= 0.001 * total
        assert abs(row.approx_rows - exact_counts[key]) <= 0.0005 * total


def test_heavy_hitters(spark, source):
    actual = estimates.approx_heavy_hitters(spark, source).collect()
    for kind in ("seller", "product"):
        ids = query_with_shared_sql(
            source, f"SELECT {kind}_id AS id FROM raw_order_items WHERE id IS NOT NULL"
        )
        assert_heavy_hitters(actual, kind, Counter(row["id"] for row in ids))


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    counts = Counter(f"rare{n}" for n in range(90_000))
    counts.update({f"big{n}": 10 * n for n in range(1, 45)})
    ids = random.Random(0).sample([(key,) for key in counts.elements()], counts.total())
    items_df = spark.createDataFrame(ids, "product_id string")
    result_df = estimates.find_heavy_hitters(
        items_df.withColumn("seller_id", F.lit(None).cast("string"))
    )
    assert_heavy_hitters(result_df.collect(), "product", counts)
    assert result_df.filter("kind = 'seller'").isEmpty()


def test_category_overlap(spark, source):
    buyers = defaultdict(set)
    query = """SELECT product_category, customer_unique_id FROM sold_items JOIN all_orders
        USING (order_id) WHERE customer_unique_id IS NOT NULL"""
    for row in query_with_shared_sql(source, query):
        buyers[row["product_category"]].add(row["customer_unique_id"])
    actual = sorted(estimates.approx_category_overlap(spark, source).collect())
    assert [row[:2] for row in actual] == list(
        itertools.combinations(sorted(buyers), 2)
    )
    for category_a, category_b, approx_union, approx_intersection in actual:
        exact_union = len(buyers[category_a] | buyers[category_b])
        tolerance = max(2, 0.05 * exact_union)
        assert (
            abs(approx_union - exact_union) <= tolerance
            and 0 <= approx_intersection <= approx_union
        )
        assert (
            abs(approx_intersection - len(buyers[category_a] & buyers[category_b]))
            <= tolerance
        )
