"""Reports based on mergeable sketches and histograms, built per task and then combined."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.orders import is_delivered
from starloom.operators.joins import find_hot_keys, lookup, salted_lookup
from starloom.operators.pairs import generate_tiled_pairs
from starloom.reports.delivery import PERCENTILES
from starloom.reports.sales import grouping_label
from starloom.session import materialize
from starloom.sources.raw import RawTables, open_raw
from starloom.sources.warehouse import Warehouse
from starloom.star.categories import with_category
from starloom.star.facts import assemble_order_facts
from starloom.star.monthly import aggregate_by_month
from starloom.star.persons import PERSON

# Sketches with 2^14 entries estimate distinct counts with a standard error of 0.8%.
SKETCH_LG_K = 14

# This many counters keeps a frequent item's count error below 0.04% of all rows. A 0.15% threshold
# therefore includes every ID with at least 0.2% of the rows and none with less than 0.1%.
FREQUENT_ITEM_COUNTERS = 10_000
HEAVY_HITTER_MIN_SHARE = 0.0015

# Each task builds one sketch per group. Pre-merge them into this many buckets so that no single
# task has to read them all.
MERGE_BUCKETS = 256


def _with_merge_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("lane", F.spark_partition_id() % MERGE_BUCKETS)


def sketch_customers(facts: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of person IDs for each purchase month and customer state."""
    partial_sketches = aggregate_by_month(
        _with_merge_bucket(facts.filter(F.isnotnull(PERSON))),
        F.count("*").alias("orders"),
        F.hll_sketch_agg(F.xxhash64(PERSON), SKETCH_LG_K).alias("sketch"),
        by=["customer_state", "lane"],
    )
    return partial_sketches.groupBy("year_month", "customer_state").agg(
        F.sum("orders").alias("total_orders"), F.hll_union_agg("sketch").alias("sketch")
    )


def merge_customer_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate unique customers over a cube of month and state, without rescanning orders."""
    dimensions = {"month": "year_month", "state": "customer_state"}
    cube = sketches.cube(*dimensions.values()).agg(
        grouping_label(dimensions),
        F.sum("total_orders").alias("total_orders"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_customers"),
    )
    return cube.select(
        "grouped_by", *dimensions.values(), "total_orders", "approx_customers"
    )


def estimate_delivery_percentiles(facts: DataFrame) -> DataFrame:
    """Compute percentiles of purchase-to-delivery hours, per customer state and overall.

    Uses a lossless histogram of whole hours, whose size is bounded by the time range.
    """
    hours_col = "total_delivery_hours"
    histogram = (
        facts.filter(is_delivered() & F.isnotnull(hours_col))
        .groupingSets(
            [["customer_state", hours_col], [hours_col]], "customer_state", hours_col
        )
        .agg(grouping_label({"state": "customer_state"}), F.count("*").alias("orders"))
    )
    window = Window.partitionBy("grouped_by", "customer_state")
    cumulative_share = F.sum("orders").over(window.orderBy(hours_col)) / F.sum(
        "orders"
    ).over(window)
    percentiles = (
        F.min(F.when(F.col("reached") >= quantile, F.col(hours_col))).alias(name)
        for name, quantile in PERCENTILES.items()
    )
    return (
        histogram.withColumn("reached", cumulative_share)
        .groupBy("grouped_by", "customer_state")
        .agg(F.sum("orders").alias("order_count"), *percentiles)
    )


def find_heavy_hitters(items: DataFrame) -> DataFrame:
    """Find sellers and products with at least `HEAVY_HITTER_MIN_SHARE` of item rows in one pass."""
    id_cols = [F.col(f"{kind}_id").alias(kind) for kind in ("seller", "product")]
    ids = items.unpivot([], id_cols, "kind", "id").filter(F.isnotnull("id"))
    max_tracked = F.lit(FREQUENT_ITEM_COUNTERS)
    sketch = F.call_function("approx_top_k_accumulate", F.col("id"), max_tracked)
    buckets = _with_merge_bucket(ids).groupBy("kind", "lane")
    buckets = buckets.agg(F.count("*").alias("rows"), sketch.alias("sketch"))
    merged = buckets.groupBy("kind").agg(
        F.sum("rows").alias("total_rows"),
        F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
            "sketch"
        ),
    )
    # Fewer than k IDs can reach the minimum share, so the top-k limit drops no heavy hitters.
    top_k = F.lit(int(2 / HEAVY_HITTER_MIN_SHARE))
    top_ids = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    candidates = merged.select(
        "kind", F.inline(top_ids).alias("id", "approx_rows"), "total_rows"
    )
    return candidates.filter(
        F.col("approx_rows") >= HEAVY_HITTER_MIN_SHARE * F.col("total_rows")
    )


def estimate_category_overlap(raw: RawTables) -> DataFrame:
    """Estimate the size of the union and intersection of buyers for each category pair.

    Each category's buyers are aggregated into one theta sketch, which avoids self-joining purchases.
    """
    persons = raw.customers.filter(F.isnotnull(PERSON))
    buyers = lookup(raw.orders, persons, "customer_id", how="inner")
    buyers = buyers.select("order_id", F.xxhash64(PERSON).alias("buyer"))
    items = with_category(raw.items, raw.products, raw.translations)
    hot_keys = find_hot_keys(raw.items, "order_id")
    sketches = (
        _with_merge_bucket(
            salted_lookup(items, buyers, "order_id", how="inner", hot=hot_keys)
        )
        .groupBy("product_category", "lane")
        .agg(F.theta_sketch_agg("buyer", SKETCH_LG_K).alias("sketch"))
        .groupBy("product_category")
        .agg(F.theta_union_agg("sketch", SKETCH_LG_K).alias("sketch"))
    )
    categories = materialize(
        sketches.withColumn("catalogue", F.lit(0)), "category_buyers"
    )
    pairs = generate_tiled_pairs(
        categories, "catalogue", ["product_category", "sketch"], tile=16
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("a.sketch", "b.sketch", SKETCH_LG_K)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("a.sketch", "b.sketch")
    )
    estimates = pairs.select(
        F.col("a.product_category").alias("category_a"),
        F.col("b.product_category").alias("category_b"),
        union_size.alias("approx_either"),
        intersection_size.alias("approx_both"),
    )
    return estimates.withColumn("approx_both", F.least("approx_both", "approx_either"))


def approx_unique_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Store a sketch per month and state, and estimate unique customers at every grouping level."""
    raw = open_raw(spark, source)
    sketches = sketch_customers(
        assemble_order_facts(raw.orders, customers=raw.customers)
    )
    return merge_customer_sketches(
        Warehouse(spark, target).publish("customer_sketches", sketches)
    )


def approx_delivery_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate median and tail delivery hours per customer state and overall."""
    raw = open_raw(spark, source)
    return estimate_delivery_percentiles(
        assemble_order_facts(raw.orders, customers=raw.customers)
    )


def approx_heavy_hitters(spark: SparkSession, source: str) -> DataFrame:
    """Find sellers and products with a large share of item rows, using fixed memory."""
    return find_heavy_hitters(open_raw(spark, source).items)


def approx_category_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Estimate how many buyers each pair of categories has in common."""
    return estimate_category_overlap(open_raw(spark, source))
