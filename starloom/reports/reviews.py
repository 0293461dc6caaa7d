"""Review scores weighted per review, unlike the monthly aggregate, which weights them per order."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.measures import zero_if_null, percent
from starloom.sources.raw import open_raw
from starloom.star.facts import assemble_order_facts
from starloom.star.monthly import aggregate_by_month

# Scores at or below this threshold count as negative reviews.
LOW_SCORE = 2


def with_review_scores(facts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add each order's score count (`scores`), `score_sum` and low score count (`low_scores`)."""
    order_scores = (
        reviews.filter(F.isnotnull("review_score"))
        .groupBy("order_id")
        .agg(
            F.count("*").alias("scores"),
            F.sum("review_score").alias("score_sum"),
            F.count_if(F.col("review_score") <= LOW_SCORE).alias("low_scores"),
        )
    )
    return facts.join(order_scores, "order_id", "left")


def weighted_review_score() -> Column:
    """Return an aggregate expression for the mean of all scores in `with_review_scores` output."""
    return F.try_divide(F.sum("score_sum"), F.sum("scores")).alias("weighted_review")


def compute_monthly_review_means(scored_orders: DataFrame) -> DataFrame:
    """Compute review-weighted and order-weighted monthly means from `with_review_scores` output."""
    return aggregate_by_month(
        scored_orders,
        F.count("scores").alias("reviewed_orders"),
        zero_if_null(F.sum("scores")).alias("scored_reviews"),
        weighted_review_score(),
        F.avg(F.col("score_sum") / F.col("scores")).alias("order_mean_review"),
    ).drop("month_start")


def aggregate_reviews_by_delay(scored_orders: DataFrame) -> DataFrame:
    """Aggregate order counts and scores by delay bucket from `with_review_scores` output."""
    total_orders = F.count("*")
    global_window = Window.partitionBy()
    return scored_orders.groupBy("delay_bucket").agg(
        total_orders.alias("total_orders"),
        percent(total_orders, F.sum(total_orders).over(global_window)).alias(
            "order_share_pct"
        ),
        zero_if_null(F.sum("scores")).alias("scored_reviews"),
        weighted_review_score(),
        percent(F.sum("low_scores"), F.sum("scores")).alias("low_score_pct"),
    )


def weighted_review_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Report the monthly mean of all review scores alongside the mean of per-order averages."""
    raw = open_raw(spark, source)
    return compute_monthly_review_means(
        with_review_scores(assemble_order_facts(raw.orders), raw.reviews)
    )


def delay_bucket_reviews(spark: SparkSession, source: str) -> DataFrame:
    """Report review scores by delay bucket to show the impact of late delivery."""
    raw = open_raw(spark, source)
    return aggregate_reviews_by_delay(
        with_review_scores(assemble_order_facts(raw.orders), raw.reviews)
    )
