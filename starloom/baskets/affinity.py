"""Products and categories that are frequently bought together."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.baskets.graph import build_basket_graph, find_repeated_pairs
from starloom.operators.joins import lookup
from starloom.session import materialize_with_metrics
from starloom.sources.raw import open_raw
from starloom.star.categories import with_category

# A category set is frequent if it meets both thresholds.
MIN_BASKETS = 3
MIN_SUPPORT = Fraction(1, 1000)


def compute_product_affinities(items: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in two or more baskets, with their lift."""
    graph = build_basket_graph(items)
    pairs = find_repeated_pairs(graph)
    for side in ("a", "b"):
        product_info = F.struct("product_id", "orders").alias(f"about_{side}")
        pairs = lookup(
            pairs,
            graph.products.select(F.col("product").alias(side), product_info),
            side,
        )
    first = F.least("about_a", "about_b")
    second = F.greatest("about_a", "about_b")
    lift = (
        F.col("together")
        * float(graph.basket_count)
        / first["orders"]
        / second["orders"]
    )
    return pairs.select(
        first["product_id"].alias("product_a"),
        second["product_id"].alias("product_b"),
        F.col("together").alias("orders_together"),
        first["orders"].alias("orders_a"),
        second["orders"].alias("orders_b"),
        lift.alias("lift"),
    )


def mine_frequent_category_sets(
    items: DataFrame,
    min_baskets: int = MIN_BASKETS,
    min_support: Fraction = MIN_SUPPORT,
) -> DataFrame:
    """Mine frequent `product_category` itemsets from orders using parallel FP-growth."""
    # Categories are deduplicated per basket, so basket size is bounded by the category count.
    orders = items.groupBy("order_id").agg(
        F.collect_set("product_category").alias("items")
    )
    baskets, metrics = materialize_with_metrics(
        orders.select("items"), "baskets", count=F.count("*")
    )
    total = max(metrics["count"], 1)
    min_count = max(min_baskets, math.ceil(min_support * total))
    # FP-growth converts minSupport back to a count by rounding up. Subtract 0.5 so that
    # floating-point error can't raise the threshold by one.
    itemsets = (
        FPGrowth(minSupport=min(1.0, (min_count - 0.5) / total))
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.filter(F.col("freq") >= min_count).select(
        F.array_join(F.sort_array("items"), "|").alias("categories"),
        F.size("items").cast("bigint").alias("set_size"),
        F.col("freq").alias("order_count"),
        (F.col("freq") / total).alias("support"),
    )


def products_bought_together(spark: SparkSession, source: str) -> DataFrame:
    """Find product pairs that are repeatedly ordered together and compute their lift."""
    return compute_product_affinities(open_raw(spark, source).items)


def frequent_category_sets(spark: SparkSession, source: str) -> DataFrame:
    """Find category sets of any size that frequently appear in the same order."""
    raw = open_raw(spark, source)
    return mine_frequent_category_sets(
        with_category(raw.items, raw.products, raw.translations)
    )
