"""Bipartite graph of products and baskets.

A basket of n products implies n squared product-to-product edges. The graph stores it as n rows,
and the computations here never materialize the full edge list.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.measures import zero_if_null
from starloom.operators.joins import lookup
from starloom.operators.pairs import generate_tiled_pairs
from starloom.session import materialize, materialize_with_metrics


@dataclass(frozen=True)
class BasketGraph:
    """Materialized tables that use numeric surrogate keys instead of long product and order ids.

    `members` has one row per `basket` and `product`, for baskets of `size` two or more. `products`
    has each product's `product_id`, order count (`orders`), multi-product order count (`shares`),
    weighted degree (`strength`) and largest basket (`home`).
    """

    members: DataFrame
    products: DataFrame
    basket_count: int
    largest_basket: int


def build_basket_graph(items: DataFrame) -> BasketGraph:
    """Build the graph from each order's distinct products, regardless of order status."""
    order_products = (
        items.select("order_id", "product_id")
        .filter(F.isnotnull("product_id"))
        .distinct()
    )
    order_products = materialize(order_products, "basket_contents")
    sizes = order_products.groupBy("order_id").agg(F.count("*").alias("size"))
    baskets, metrics = materialize_with_metrics(
        sizes.withColumn("basket", F.monotonically_increasing_id()),
        "baskets",
        basket_count=F.count("*"),
        largest_basket=zero_if_null(F.max("size")),
    )
    basket_products = lookup(order_products, baskets, "order_id", how="inner").drop(
        "order_id"
    )
    products = basket_products.groupBy("product_id").agg(
        F.count("*").alias("orders"),
        F.count_if(F.col("size") > 1).alias("shares"),
        F.sum(F.col("size") - 1).alias("strength"),
        F.max(F.struct("size", "basket")).alias("home"),
    )
    products = materialize(
        products.withColumn("product", F.monotonically_increasing_id()), "sold"
    )
    members = lookup(basket_products.filter(F.col("size") > 1), products, "product_id")
    members = materialize(members.select("basket", "size", "product"), "basket_members")
    return BasketGraph(members, products, **metrics)


def find_repeated_pairs(graph: BasketGraph) -> DataFrame:
    """Return product pairs (`a`, `b`) that share two or more baskets, with the count in `together`.

    The smaller of two shared baskets can't be either product's largest basket (`home`), so it is
    enough to generate candidate pairs from non-`home` memberships. The largest basket overall then
    produces no pairs, and products sold only once are skipped. Only the smaller of a pair's two
    `home` baskets can also be shared, and a single lookup adds it to the count.
    """
    largest_baskets = graph.products.filter(F.col("shares") > 1).select(
        "product", "home"
    )
    members = lookup(graph.members, largest_baskets, "product", how="inner")
    members = members.filter(F.col("basket") != F.col("home.basket"))

    a, b = F.col("a"), F.col("b")
    candidates = (
        generate_tiled_pairs(members, "basket", ["product", "home"], tile=256)
        .groupBy(
            a["product"].alias("a"),
            b["product"].alias("b"),
            F.least(a["home"], b["home"])["basket"].alias("basket"),
            F.when(a["home"] < b["home"], b["product"])
            .otherwise(a["product"])
            .alias("product"),
        )
        .agg(F.count("*").alias("away"))
    )
    pairs = lookup(
        candidates, graph.members.withColumn("at_home", F.lit(1)), "basket", "product"
    )
    shared_count = F.col("away") + zero_if_null("at_home")
    return pairs.select("a", "b", shared_count.alias("together")).filter(
        F.col("together") > 1
    )


def count_neighbours(graph: BasketGraph) -> DataFrame:
    """Compute each non-isolated product's `neighbour_count`: strength minus repeat co-occurrences.

    Products with identical basket sets (`twins`) have the same count, so only one representative
    per group is paired. Two large baskets with the same products therefore produce no pairs.
    """
    # Fingerprint each product's basket set with two 64-bit hashes.
    hashes = (F.bit_xor(F.xxhash64(F.lit(seed), "basket")) for seed in (1, 2))
    fingerprints = graph.members.groupBy("product").agg(
        F.array(*hashes).alias("baskets")
    )
    linked = materialize(
        graph.products.join(fingerprints, "product"), "linked_products"
    )
    groups = linked.groupBy("baskets").agg(
        F.min("product").alias("product"), F.count("*").alias("twins")
    )
    groups = materialize(groups, "twins")

    pairs = find_repeated_pairs(
        replace(graph, products=linked.join(groups, "product", "left_semi"))
    )
    directed_edges = (
        F.named_struct(F.lit("own"), a, F.lit("product"), b) for a, b in ("ab", "ba")
    )
    repeats = (
        lookup(
            pairs.select(F.inline(F.array(*directed_edges)), "together"),
            groups,
            "product",
        )
        .groupBy(F.col("own").alias("product"))
        .agg(F.sum((F.col("together") - 1) * F.col("twins")).alias("repeats"))
    )
    counts = lookup(
        linked, groups.join(repeats, "product", "left").drop("product"), "baskets"
    )
    within_group_repeats = (F.col("twins") - 1) * (F.col("shares") - 1)
    degree = F.col("strength") - within_group_repeats - zero_if_null("repeats")
    return counts.select("product", "product_id", degree.alias("neighbour_count"))
