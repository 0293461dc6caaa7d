"""Predict which orders will get a low review score, so that support can reach out proactively."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import days_between, utc_date
from starloom.functions.orders import CANCELED, DELIVERY, ESTIMATE, UNAVAILABLE
from starloom.models.linear import DECIMALS, fit_linear, log_scale, tags
from starloom.reports.reviews import LOW_SCORE
from starloom.session import materialize_with_metrics
from starloom.sources.raw import open_raw
from starloom.star.facts import build_fact_orders

# The model trains on orders placed before this date and scores those placed on or after it.
CUTOFF = date(2018, 5, 1)

NUMERIC_FEATURES = (
    "lateness",
    "duration",
    "items",
    "sellers",
    "value",
    "freight",
    "installments",
)


def build_review_features(fact_orders: DataFrame) -> DataFrame:
    """Build features and the `was_low` label for each order with a purchase date."""
    delay_days = days_between(ESTIMATE, utc_date(DELIVERY))
    orders, metrics = materialize_with_metrics(
        fact_orders.filter(F.isnotnull("purchase_date")).select(
            "order_id",
            "purchase_date",
            "customer_state",
            F.lower(F.trim("order_status"))
            .isin(CANCELED, UNAVAILABLE)
            .alias("is_called_off"),
            F.when(F.isnull(DELIVERY), F.unix_date(ESTIMATE)).alias("awaited_by"),
            log_scale(F.greatest(delay_days, F.lit(0))).alias("lateness"),
            log_scale("days_to_deliver_actual").alias("duration"),
            log_scale("item_count").alias("items"),
            log_scale("unique_seller_count").alias("sellers"),
            log_scale("total_order_value").alias("value"),
            log_scale("total_freight").alias("freight"),
            log_scale("max_installments").alias("installments"),
            (F.col("avg_review_score") <= LOW_SCORE).cast("bigint").alias("was_low"),
        ),
        "experiences",
        today=F.max(F.unix_date("purchase_date")),
    )
    # An undelivered order is presumed lost once overdue; until then it may just be in transit.
    delivery_issue = (
        F.when(F.col("is_called_off"), "called_off")
        .when(F.col("awaited_by") < F.lit(metrics["today"]), "overdue")
        .when(F.col("lateness") > 0, "late")
    )
    return orders.withColumn(
        "tags", tags(trouble=delivery_issue, state="customer_state")
    )


def score_review_risk(fact_orders: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Train on reviewed orders placed before `cutoff` and score orders placed on or after it."""
    orders = build_review_features(fact_orders)
    is_before_cutoff = F.col("purchase_date") < cutoff
    train_df = orders.filter(is_before_cutoff)
    scoring_df = orders.filter(~is_before_cutoff)
    model = fit_linear(
        train_df, F.col("was_low"), NUMERIC_FEATURES, "tags", "binomial", "risk"
    )
    return model.transform(scoring_df).select(
        "order_id", F.round("risk", DECIMALS).alias("low_probability"), "was_low"
    )


def low_review_risk(
    spark: SparkSession, source: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability of a review score of 2 or less for orders on or after `cutoff`."""
    return score_review_risk(build_fact_orders(open_raw(spark, source)), cutoff)
