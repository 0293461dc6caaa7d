"""Metrics joined to a date spine, so that days and months without orders are included.

The unpartitioned windows in this module run over one row per calendar day or month.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import utc_date, year_month
from starloom.functions.measures import zero_if_null, round_to_cents
from starloom.functions.orders import (
    DELIVERY,
    ESTIMATE,
    PURCHASE,
    is_canceled_or_unavailable,
    is_valid_order,
)
from starloom.sources.raw import open_raw
from starloom.star.calendar import FIRST_DAY, LAST_DAY, generate_calendar_days
from starloom.star.facts import assemble_order_facts
from starloom.star.monthly import SALES_MEASURES, get_measures, aggregate_by_month
from starloom.star.persons import PERSON

ACTIVE_DAYS = 28


def fill_missing_months(monthly_sales: DataFrame, days: DataFrame) -> DataFrame:
    """Return one row per month in `days`, left-joined to `monthly_sales`."""
    months = days.groupBy(F.trunc("date", "month").alias("month_start")).agg(
        F.count("*").alias("days_in_month")
    )
    has_orders = F.isnotnull("total_orders")
    trading_month = F.when(has_orders, F.col("month_start"))
    all_months = Window.partitionBy()
    in_trading_period = F.col("month_start").between(
        F.min(trading_month).over(all_months), F.max(trading_month).over(all_months)
    )
    return months.join(monthly_sales, "month_start", "left").select(
        "month_start",
        year_month("month_start").alias("year_month"),
        "days_in_month",
        zero_if_null("total_orders").alias("total_orders"),
        has_orders.alias("has_orders"),
        "gmv",
        F.coalesce(in_trading_period & ~has_orders, F.lit(False)).alias("is_gap"),
    )


def _compute_daily_deltas(
    df: DataFrame, first_day: date, **intervals: tuple[Column, Column]
) -> DataFrame:
    """Compute the net change per `date` in the number of rows active in each named interval.

    Intervals are half-open, [start, end); a null start means empty and a null end means open-ended.
    Each row emits +1 at the start and -1 at the end, so the cost is independent of interval length.
    Events before `first_day` are clamped to that day.
    """
    events = []
    for name, (start, end) in intervals.items():
        is_non_empty = start.isNotNull() & (end.isNull() | (start < end))
        for day, delta in ((start, 1), (end, -1)):
            deltas = (
                F.lit(delta if other == name else 0).alias(other) for other in intervals
            )
            events.append(F.struct(F.when(is_non_empty, day).alias("date"), *deltas))
    return (
        df.select(F.inline(F.array(*events)))
        .filter(F.isnotnull("date"))
        .groupBy(F.greatest("date", F.lit(first_day)).alias("date"))
        .agg(*(F.sum(name).alias(name) for name in intervals))
    )


def _running_count(delta_column: str) -> Column:
    """Return the cumulative sum of the daily deltas."""
    return zero_if_null(F.sum(delta_column).over(Window.orderBy("date"))).alias(
        delta_column
    )


def count_backlog(
    orders: DataFrame, first_day: date = FIRST_DAY, last_day: date = LAST_DAY
) -> DataFrame:
    """Count the orders open at the end of each day, and those past their estimated delivery date."""
    purchase_date = utc_date(PURCHASE)
    delivery_date = utc_date(DELIVERY)
    estimated_date = utc_date(ESTIMATE)
    overdue_from = F.when(
        estimated_date.isNotNull(),
        F.greatest(purchase_date, F.date_add(estimated_date, 1)),
    )
    deltas = _compute_daily_deltas(
        orders.filter(
            is_valid_order() & F.isnotnull(PURCHASE) & ~is_canceled_or_unavailable()
        ),
        first_day,
        open_orders=(purchase_date, delivery_date),
        overdue_orders=(overdue_from, delivery_date),
    )
    days = generate_calendar_days(orders.sparkSession, first_day, last_day).join(
        deltas, "date", "left"
    )
    return days.select(
        "date", _running_count("open_orders"), _running_count("overdue_orders")
    )


def compute_daily_sales(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Compute daily sales, trailing and year-to-date GMV, and an exact active customer count."""
    in_calendar = F.col("purchase_date").between(first_day, last_day)
    sales = (
        assemble_order_facts(orders, items=items)
        .filter(in_calendar)
        .groupBy(F.col("purchase_date").alias("date"))
        .agg(*get_measures(*SALES_MEASURES))
    )
    purchase_days = (
        assemble_order_facts(orders, customers=customers)
        .filter(in_calendar & F.isnotnull(PERSON))
        .select(PERSON, "purchase_date")
        .distinct()
    )
    # An active interval ends after ACTIVE_DAYS or at the person's next purchase, which prevents
    # double counting. Each person's window partition has at most one row per calendar day.
    next_purchase = F.lead("purchase_date").over(
        Window.partitionBy(PERSON).orderBy("purchase_date")
    )
    expiry = F.least(next_purchase, F.date_add("purchase_date", ACTIVE_DAYS))
    customer_deltas = _compute_daily_deltas(
        purchase_days.withColumn("expiry", expiry),
        first_day,
        customers_28d=(F.col("purchase_date"), F.col("expiry")),
    )

    days = generate_calendar_days(orders.sparkSession, first_day, last_day)
    gmv = zero_if_null("gmv")
    trailing_week = Window.orderBy("date").rowsBetween(-6, Window.currentRow)
    year_to_date = Window.partitionBy(F.year("date")).orderBy("date")
    return (
        days.join(sales, "date", "left")
        .join(customer_deltas, "date", "left")
        .select(
            "date",
            zero_if_null("total_orders").alias("total_orders"),
            round_to_cents(gmv).alias("gmv"),
            round_to_cents(F.sum(gmv).over(trailing_week)).alias("gmv_7d"),
            round_to_cents(F.sum(gmv).over(year_to_date)).alias("gmv_ytd"),
            _running_count("customers_28d"),
        )
    )


def month_spine(
    spark: SparkSession,
    source: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Report sales for every calendar month, and flag the gaps between trading months."""
    raw = open_raw(spark, source)
    monthly_sales = aggregate_by_month(
        assemble_order_facts(raw.orders, items=raw.items),
        *get_measures(*SALES_MEASURES)
    )
    return fill_missing_months(
        monthly_sales, generate_calendar_days(spark, first_day, last_day)
    )


def open_order_backlog(
    spark: SparkSession,
    source: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Count open and overdue orders for every calendar day."""
    return count_backlog(open_raw(spark, source).orders, first_day, last_day)


def daily_sales_calendar(
    spark: SparkSession,
    source: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Report sales for every calendar day, with 7-day, 28-day and year-to-date metrics."""
    raw = open_raw(spark, source)
    return compute_daily_sales(
        raw.orders, raw.customers, raw.items, first_day, last_day
    )
