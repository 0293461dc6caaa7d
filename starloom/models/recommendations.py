"""Recommend products that a person hasn't purchased yet.

Most purchase histories are too sparse for collaborative filtering, but buyers do return to the same
categories. A product's score is the person's category affinity times the product's share of that
category's purchases. Affinity is the person's category mix, smoothed toward the marketplace's.

Product order is therefore the same for everyone within a category, and across all categories that a
person has never bought from. So only the top unpurchased products on the overall bestseller list
and on the lists for the person's own categories need to be scored as candidates.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.joins import lookup, salted_lookup
from starloom.operators.ordered import add_running_totals
from starloom.session import materialize, materialize_with_metrics
from starloom.sources.raw import open_raw
from starloom.star.persons import PERSON, build_person_orders

# Recommendations are based on orders placed before this date.
CUTOFF = date(2018, 6, 1)
RECOMMENDATIONS_PER_PERSON = 10

# Weight of the marketplace prior in category affinity, as a number of purchased products.
PRIOR_PRODUCTS = 5


def get_purchase_history(
    person_orders: DataFrame, items: DataFrame, cutoff: date
) -> DataFrame:
    """Return distinct (person, product) pairs from orders placed before `cutoff`."""
    past_orders = person_orders.filter(F.col("purchase_date") < cutoff)
    purchases = salted_lookup(
        items.filter(F.isnotnull("product_id")), past_orders, "order_id", how="inner"
    )
    return purchases.select(PERSON, "product_id").distinct()


def rank_bestsellers(history: DataFrame, products: DataFrame) -> DataFrame:
    """Rank purchased products by buyer count, both overall and within their category, if any.

    `list` identifies the ranking, and `share` is the product's fraction of the purchases in it.
    """
    buyer_counts = history.groupBy("product_id").agg(F.count("*").alias("buyers"))
    list_names = F.array(F.lit("all"), F.concat(F.lit("in "), "product_category_name"))
    entries = buyer_counts.join(products, "product_id", "left").select(
        F.explode(F.array_compact(list_names)).alias("list"), "product_id", "buyers"
    )
    ranked = add_running_totals(entries, ["list"], [F.desc("buyers"), "product_id"])
    totals = ranked.groupBy("list").agg(F.sum("buyers").alias("total"))
    return lookup(ranked, totals, "list").select(
        "list",
        F.col("position").alias("rank"),
        "product_id",
        "buyers",
        (F.col("buyers") / F.col("total")).alias("share"),
    )


def find_top_unpurchased_ranks(purchased_ranks: DataFrame, top_n: int) -> DataFrame:
    """Return the first `top_n` unpurchased ranks for each person and `list` in `purchased_ranks`.

    The k-th is k plus the number of purchased ranks with fewer than k unpurchased ranks above them.
    """
    numbered = add_running_totals(
        purchased_ranks.select(PERSON, "list", "rank"), [PERSON, "list"], ["rank"]
    )
    unpurchased_above = F.col("rank") - F.col("position")
    unpurchased_ranks = (
        k + F.count_if(unpurchased_above < k) for k in range(1, top_n + 1)
    )
    person_lists = numbered.groupBy(PERSON, "list").agg(
        F.count("*").alias("owned"), F.array(*unpurchased_ranks).alias("ranks")
    )
    return person_lists.withColumn("rank", F.explode("ranks")).drop("ranks")


def recommend(
    history: DataFrame, products: DataFrame, top_n: int = RECOMMENDATIONS_PER_PERSON
) -> DataFrame:
    """Return each person's top-scoring unpurchased products, with a 1-based `position`."""
    history, metrics = materialize_with_metrics(
        history, "history", purchases=F.count("*")
    )
    bestsellers = materialize(rank_bestsellers(history, products), "bestsellers")
    candidates = find_top_unpurchased_ranks(
        lookup(history, bestsellers, "product_id", how="inner"), top_n
    )
    # The top overall ranks are candidates for nearly everyone, which makes them hot join keys.
    join_key = F.struct("list", "rank").alias("place")
    candidates = materialize(
        candidates.select(PERSON, "owned", join_key), "wanted_places"
    )
    # Overall-list scores omit personal affinity, so take the max if a product is on both lists.
    scored = (
        salted_lookup(
            candidates,
            bestsellers.select("*", join_key),
            "place",
            how="inner",
            spread_by=PERSON,
        )
        .groupBy(PERSON, "product_id")
        .agg(F.max(_score(max(metrics["purchases"], 1))).alias("score"))
    )
    score_window = Window.partitionBy(PERSON).orderBy(F.desc("score"), "product_id")
    ranked = scored.withColumn("position", F.row_number().over(score_window))
    top_products = ranked.filter(F.col("position") <= top_n)
    return top_products.select(PERSON, F.col("position").cast("bigint"), "product_id")


def _score(total_purchases: int) -> Column:
    affinity_score = F.when(
        F.col("list") != "all", F.col("owned") * F.col("share")
    ).otherwise(0)
    return affinity_score + PRIOR_PRODUCTS * F.col("buyers") / total_purchases


def product_recommendations(
    spark: SparkSession, source: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend ten unpurchased products to each person with a purchase before `cutoff`."""
    raw = open_raw(spark, source)
    history = get_purchase_history(
        build_person_orders(raw.orders, raw.customers), raw.items, cutoff
    )
    return recommend(history, raw.products)
