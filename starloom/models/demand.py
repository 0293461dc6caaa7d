"""Forecast weekly orders by customer state.

State-level weekly counts are too noisy to fit a trend, so the forecast is top-down: a damped trend
is fitted to recent marketplace totals and allocated by each state's longer-term share of orders.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import days_between, utc_date
from starloom.functions.measures import zero_if_null
from starloom.functions.orders import PURCHASE
from starloom.models.linear import DECIMALS
from starloom.operators.joins import lookup
from starloom.session import materialize_with_metrics
from starloom.sources.raw import open_raw

# Forecast start date, a Sunday. All weeks start on the same weekday.
FIRST_WEEK = date(2018, 7, 29)
WEEKS_AHEAD = 4

# Weekly exponential decay of observation weights, for the trend fit and the state shares.
TREND_DAMPING = 0.88
SHARE_DECAY_FACTOR = 0.97

# Fraction of each week's growth that carries over to the next.
DAMPING = 0.8


def count_weekly_orders(
    orders: DataFrame, customers: DataFrame, first_week: date
) -> DataFrame:
    """Count `orders` per state and `week`, omitting empty weeks. Week 0 starts on `first_week`."""
    customers_with_state = customers.filter(F.isnotnull("customer_state"))
    orders_with_state = lookup(
        orders.filter(F.isnotnull(PURCHASE)),
        customers_with_state,
        "customer_id",
        how="inner",
    )
    week = F.floor(days_between(F.lit(first_week), utc_date(PURCHASE)) / 7)
    return orders_with_state.groupBy("customer_state", week.alias("week")).agg(
        F.count("*").alias("orders")
    )


def forecast_totals(history: DataFrame, history_weeks: int, weeks_ahead: int) -> Column:
    """Return an array column with the forecast marketplace order total for each week ahead.

    The trend is fitted by discounted least squares. The weights cover every week since the first
    order, so a missing week counts as 0 orders.
    """
    weights = {week: TREND_DAMPING**-week for week in range(-history_weeks, 0)}
    total_weight = sum(weights.values())
    mean_week = sum(weight * week for week, weight in weights.items()) / total_weight
    sum_of_squares = sum(
        weight * (week - mean_week) ** 2 for week, weight in weights.items()
    )

    weighted_orders = F.pow(TREND_DAMPING, -F.col("week")) * F.col("orders")
    level = F.sum(weighted_orders) / total_weight
    slope = (
        F.sum(weighted_orders * (F.col("week") - mean_week)) / sum_of_squares
        if history_weeks > 1
        else F.lit(0)
    )
    damped_horizons = (
        DAMPING * (1 - DAMPING ** (week - mean_week)) / (1 - DAMPING)
        for week in range(weeks_ahead)
    )
    forecasts = (
        F.greatest(level + slope * horizon, F.lit(0.0)) for horizon in damped_horizons
    )
    return history.select(F.array(*forecasts)).scalar()


def forecast_states(
    weekly_orders: DataFrame, first_week: date, weeks_ahead: int = WEEKS_AHEAD
) -> DataFrame:
    """Return forecast and actual orders for each state with history in `count_weekly_orders` output."""
    week, orders = F.col("week"), F.col("orders")
    weekly_orders, metrics = materialize_with_metrics(
        weekly_orders, "weekly", first=F.least(F.min(week), F.lit(-1))
    )
    history = weekly_orders.filter(week < 0)
    weight = F.sum(F.when(week < 0, F.pow(SHARE_DECAY_FACTOR, -week) * orders))
    actuals = (
        zero_if_null(F.sum(F.when(week == offset, orders)))
        for offset in range(weeks_ahead)
    )
    state_weeks = (
        weekly_orders.groupBy("customer_state")
        .agg(weight.alias("weight"), F.array(*actuals).alias("actuals"))
        .filter(F.isnotnull("weight"))
        .select("*", F.posexplode("actuals").alias("week", "actual_orders"))
    )
    share = zero_if_null(F.try_divide("weight", history.select(weight).scalar()))
    total_forecast = forecast_totals(history, -metrics["first"], weeks_ahead)[week]
    return state_weeks.select(
        "customer_state",
        F.date_add(F.lit(first_week), week * 7).alias("week_start"),
        F.round(share * total_forecast, DECIMALS).alias("forecast_orders"),
        "actual_orders",
    )


def weekly_demand_forecast(
    spark: SparkSession, source: str, first_week: date = FIRST_WEEK
) -> DataFrame:
    """Forecast four weeks of orders per customer state, with actuals for comparison."""
    raw = open_raw(spark, source)
    return forecast_states(
        count_weekly_orders(raw.orders, raw.customers, first_week), first_week
    )
