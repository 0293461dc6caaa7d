"""Reports by seller and by state-to-state shipping lane."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.measures import item_value, percent, revenue, round_to_cents
from starloom.functions.orders import CARRIER, DELIVERED, has_status
from starloom.operators.joins import (
    find_hot_keys,
    salted_lookup,
    split_by_hot_keys,
    union_all,
)
from starloom.operators.ordered import add_running_totals
from starloom.reports.shares import is_representative_share, build_order_shares
from starloom.sources.raw import open_raw
from starloom.star.facts import assemble_order_facts
from starloom.star.monthly import get_measures


def _aggregate_seller_orders(sold: DataFrame) -> DataFrame:
    return sold.groupBy(
        "seller_id", "order_id", "order_status", "is_late", "avg_review_score"
    ).agg(
        F.count("*").alias("rows"),
        F.sum(item_value()).alias("value"),
        F.count_if(F.col(CARRIER) > F.col("shipping_limit_date")).alias("misses"),
    )


def score_sellers(items: DataFrame, facts: DataFrame, sellers: DataFrame) -> DataFrame:
    """Compute sales, shipping deadline, delivery and review metrics for each seller.

    Sales and missed deadlines count per item row; deliveries and reviews once per seller and order.
    Regular orders are aggregated on the join's partitioning. Only hot keys are salted, which costs
    a second shuffle.
    """
    seller_items = items.filter(F.isnotnull("seller_id"))
    hot_keys = find_hot_keys(seller_items, "order_id")
    hot_items, regular_items = split_by_hot_keys(seller_items, "order_id", hot_keys)
    hot_facts, _ = split_by_hot_keys(facts, "order_id", hot_keys)
    hot_joined = salted_lookup(
        hot_items, hot_facts, "order_id", how="inner", hot=hot_keys
    )
    per_order = union_all(
        map(
            _aggregate_seller_orders,
            (regular_items.join(facts, "order_id"), hot_joined),
        )
    )
    metrics = per_order.groupBy("seller_id").agg(
        F.sum("rows").alias("item_rows"),
        F.sum("value").alias("revenue"),
        F.sum("misses").alias("missed_deadlines"),
        *get_measures("total_orders", "delivered_orders"),
        F.sum("is_late").alias("late_orders"),
        *get_measures("avg_review"),
    )
    enriched = metrics.join(sellers, "seller_id", "left")
    return enriched.select("seller_id", "seller_state", *metrics.columns[1:])


def aggregate_shipping_lanes(shares: DataFrame) -> DataFrame:
    """Aggregate freight and deliveries from `build_order_shares` by seller and customer state."""
    is_representative = is_representative_share("seller_state")
    return shares.groupBy("seller_state", "customer_state").agg(
        F.sum("rows").alias("item_rows"),
        F.sum("freight").alias("total_freight"),
        F.count_if(is_representative).alias("total_orders"),
        F.count_if(is_representative & has_status(DELIVERED)).alias("delivered_orders"),
        F.sum(F.when(is_representative, F.col("is_late"))).alias("late_orders"),
        F.avg(F.when(is_representative, F.col("days_to_deliver_actual"))).alias(
            "avg_days_to_deliver"
        ),
    )


def rank_sellers(items: DataFrame) -> DataFrame:
    """Rank all sellers by descending revenue and add the cumulative revenue at each rank."""
    sellers = (
        items.filter(F.isnotnull("seller_id"))
        .groupBy("seller_id")
        .agg(revenue(item_value()).alias("revenue"))
    )
    ranked = add_running_totals(
        sellers,
        keys=[],
        order=[F.desc("revenue"), "seller_id"],
        totals={"so_far": "revenue"},
    )
    grand_total = ranked.select(revenue("revenue")).scalar()
    return ranked.select(
        "seller_id",
        "revenue",
        "position",
        round_to_cents("so_far").alias("cumulative_revenue"),
        percent(round_to_cents("so_far"), grand_total).alias("cumulative_pct"),
    )


def seller_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Score each seller on sales, shipping deadlines, late deliveries and reviews."""
    raw = open_raw(spark, source)
    return score_sellers(
        raw.items, assemble_order_facts(raw.orders, reviews=raw.reviews), raw.sellers
    )


def state_trade_lanes(spark: SparkSession, source: str) -> DataFrame:
    """Measure volume, freight and delivery speed from each seller state to each customer state."""
    raw = open_raw(spark, source)
    items = salted_lookup(raw.items, raw.sellers, "seller_id")
    facts = assemble_order_facts(raw.orders, customers=raw.customers)
    return aggregate_shipping_lanes(build_order_shares(items, facts, "seller_state"))


def seller_revenue_pareto(spark: SparkSession, source: str) -> DataFrame:
    """Report marketplace concentration as the sellers' cumulative share of total revenue."""
    return rank_sellers(open_raw(spark, source).items)
