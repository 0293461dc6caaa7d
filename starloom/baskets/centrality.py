"""Weighted PageRank over the product co-purchase graph.

The scores solve `score - DAMPING * propagate(score) = 1 - DAMPING`, where `propagate` distributes a
product's value to its neighbours by edge weight. Edges are symmetric, so the conjugate gradient
method applies and needs about a quarter as many iterations as power iteration. The Chronopoulos and
Gear (1989) variant computes all inner products in one reduction, so each iteration is one write.
"""

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.baskets.graph import BasketGraph, build_basket_graph, count_neighbours
from starloom.operators.joins import lookup
from starloom.session import RollingCheckpoint, get_shuffle_partitions
from starloom.sources.raw import open_raw

DAMPING = 0.85
TOLERANCE = 0.0009
MAX_PASSES = 100

# Baskets with more products than this are never shuffled into a single task.
MAX_WINDOW_ROWS = 10_000
# Approximate number of a product's baskets per salt bucket (the `lane` column).
LANE_BASKETS = 50_000


def pagerank(graph: BasketGraph, tolerance: float = TOLERANCE) -> DataFrame:
    """Compute the `score` of each non-isolated `product` to within relative error `tolerance`."""
    # Shuffle the members once and persist them. Lost partitions are recomputed from their table.
    members = (
        lookup(graph.members, graph.products.select("product", "shares"), "product")
        .select(
            "basket",
            "size",
            "product",
            F.pmod(F.xxhash64("basket"), _salt_bucket_count()).alias("lane"),
        )
        .repartition(
            get_shuffle_partitions(graph.members.sparkSession), "product", "lane"
        )
        .sortWithinPartitions("product", "lane")
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        return _solve_pagerank(graph, members, tolerance)
    finally:
        members.unpersist()


def _salt_bucket_count() -> Column:
    return F.ceil(F.col("shares") / LANE_BASKETS)


def _solve_pagerank(
    graph: BasketGraph, members: DataFrame, tolerance: float
) -> DataFrame:
    state = graph.products.filter(F.col("strength") > 0).select(
        "product",
        "shares",
        "strength",
        F.lit(0.0).alias("score"),
        F.lit(1 - DAMPING).alias("residual"),
        F.lit(0.0).alias("direction"),
        F.lit(0.0).alias("direction_effect"),
    )
    residual = F.col("residual")
    effect = F.col("effect")
    strength = F.col("strength")
    prev_norm = math.inf
    alpha = 1.0
    checkpoint = RollingCheckpoint("pagerank")
    for _ in range(MAX_PASSES):
        state = checkpoint.store(_apply_operator_to_residual(state, members, graph))
        stats = state.select(
            F.sum(residual * residual / strength).alias("norm"),
            F.sum(effect * residual / strength).alias("curvature"),
            F.max(F.abs(residual) / F.greatest("score", F.lit(1 - DAMPING))).alias(
                "miss"
            ),
            F.max(_error_amplification_bound()).alias("reach"),
        ).first()
        if not stats["norm"] or stats["miss"] * stats["reach"] <= tolerance:
            return state.select("product", "score")
        beta = stats["norm"] / prev_norm
        alpha = stats["norm"] / (stats["curvature"] - beta * stats["norm"] / alpha)
        prev_norm = stats["norm"]
        direction = residual + beta * F.col("direction")
        direction_effect = effect + beta * F.col("direction_effect")
        state = state.withColumns(
            {
                "score": F.col("score") + alpha * direction,
                "residual": residual - alpha * direction_effect,
                "direction": direction,
                "direction_effect": direction_effect,
            }
        )
    raise RuntimeError(f"PageRank did not converge in {MAX_PASSES} passes.")


def _apply_operator_to_residual(
    state: DataFrame, members: DataFrame, graph: BasketGraph
) -> DataFrame:
    """Add `effect`, the equation's left-hand operator applied to the residual.

    Contributions are summed per basket, then per product, excluding the product's own contribution.
    """
    contribution = F.col("residual") / F.col("strength")
    salt = F.explode(F.sequence(F.lit(0), _salt_bucket_count() - 1)).alias("lane")
    salted = state.select("product", salt, contribution.alias("offer"))
    contributions = members.join(salted, ["product", "lane"])
    totals = (
        _with_basket_sum(contributions, graph)
        .groupBy("product")
        .agg(F.sum("pot").alias("taken"))
    )
    neighbour_sum = F.col("taken") - F.col("shares") * contribution
    effect = F.col("residual") - DAMPING * neighbour_sum
    return state.join(totals, "product").withColumn("effect", effect).drop("taken")


def _with_basket_sum(contributions: DataFrame, graph: BasketGraph) -> DataFrame:
    """Add each basket's total contribution.

    A window needs only one shuffle but puts a whole basket in one task, so large baskets are
    aggregated and joined instead.
    """
    is_small = F.col("size") <= MAX_WINDOW_ROWS
    total = F.sum("offer")
    small = contributions.filter(is_small).withColumn(
        "pot", total.over(Window.partitionBy("basket"))
    )
    if graph.largest_basket <= MAX_WINDOW_ROWS:
        return small
    large = contributions.filter(~is_small)
    return small.unionByName(
        lookup(large, large.groupBy("basket").agg(total.alias("pot")), "basket")
    )


def _error_amplification_bound() -> Column:
    """Return an upper bound on the ratio of a score's relative error to the max relative residual.

    The contribution a product receives over k hops is bounded by both its score and DAMPING^k
    times its strength.
    """
    score = F.greatest("score", F.lit(1 - DAMPING))
    undamped_hops = F.greatest(
        F.log(F.col("strength") / score) / -math.log(DAMPING), F.lit(0.0)
    )
    return undamped_hops + 1 + 1 / (1 - DAMPING)


def rank_products(items: DataFrame) -> DataFrame:
    """Return the neighbour count and PageRank of each co-purchased product."""
    graph = build_basket_graph(items)
    return count_neighbours(graph).join(pagerank(graph), "product").drop("product")


def product_copurchase_rank(spark: SparkSession, source: str) -> DataFrame:
    """Rank products by their centrality in the co-purchase graph."""
    return rank_products(open_raw(spark, source).items)
