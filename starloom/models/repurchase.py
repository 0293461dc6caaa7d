"""Predict each person's short-term repurchase probability."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import days_between
from starloom.models.linear import DECIMALS, fit_linear, log_scale
from starloom.session import materialize
from starloom.sources.raw import open_raw
from starloom.star.persons import PERSON, build_person_orders

# Features use orders placed before the cutoff; the prediction horizon starts on that date.
CUTOFF = date(2018, 6, 1)
HORIZON_DAYS = 90

# Number of earlier periods to train on. Their labels are fully observed by the cutoff.
TRAINING_PERIODS = 2

NUMERIC_FEATURES = ("recency", "frequency", "tenure", "momentum", "order_value")


def build_feature_snapshots(
    person_orders: DataFrame, snapshot_dates: Sequence[date], horizon_days: int
) -> DataFrame:
    """Build each person's features as of each date, with an `ordered_again` label for the horizon."""
    order_age = days_between("purchase_date", "day") / horizon_days
    past_order_age = F.when(order_age > 0, order_age)
    return (
        person_orders.withColumn("day", F.explode(F.lit(list(snapshot_dates))))
        .groupBy(PERSON, "day")
        .agg(
            F.count(past_order_age).alias("past_orders"),
            F.min(past_order_age).alias("recency"),
            F.log(F.count(past_order_age)).alias("frequency"),
            F.log1p(F.max(past_order_age) - F.min(past_order_age)).alias("tenure"),
            F.log(F.sum(F.exp(-past_order_age))).alias("momentum"),
            log_scale(F.avg(F.when(order_age > 0, F.col("total_order_value")))).alias(
                "order_value"
            ),
            F.max((order_age <= 0) & (order_age > -1))
            .cast("bigint")
            .alias("ordered_again"),
        )
        .filter(F.col("past_orders") > 0)
    )


def score_repurchase(
    person_orders: DataFrame,
    cutoff: date = CUTOFF,
    horizon_days: int = HORIZON_DAYS,
    training_periods: int = TRAINING_PERIODS,
) -> DataFrame:
    """Train on the periods leading up to `cutoff` and predict repurchases in the next period."""
    snapshot_dates = [
        cutoff - timedelta(horizon_days * offset)
        for offset in range(training_periods + 1)
    ]
    snapshots = materialize(
        build_feature_snapshots(person_orders, snapshot_dates, horizon_days),
        "snapshots",
    )
    train_df = snapshots.filter(F.col("day") < cutoff)
    model = fit_linear(
        train_df, F.col("ordered_again"), NUMERIC_FEATURES, None, "binomial", "chance"
    )
    return model.transform(snapshots.filter(F.col("day") == cutoff)).select(
        PERSON,
        "past_orders",
        F.round("chance", DECIMALS).alias("repurchase_probability"),
        "ordered_again",
    )


def repurchase_propensity(
    spark: SparkSession,
    source: str,
    cutoff: date = CUTOFF,
    training_periods: int = TRAINING_PERIODS,
) -> DataFrame:
    """Predict each past buyer's probability of ordering again in the 90 days from `cutoff`."""
    raw = open_raw(spark, source)
    person_orders = build_person_orders(raw.orders, raw.customers, raw.items)
    return score_repurchase(person_orders, cutoff, training_periods=training_periods)
