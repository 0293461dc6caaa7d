"""The calendar dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import sunday_week_of_year, utc_date, year_month
from starloom.functions.orders import DELIVERY, ESTIMATE, PURCHASE
from starloom.sources.raw import open_raw
from starloom.sources.warehouse import Warehouse

# Date range of the reporting calendar, inclusive.
FIRST_DAY = date(2016, 1, 1)
LAST_DAY = date(2018, 12, 31)

SUNDAY, SATURDAY = 1, 7


def generate_calendar_days(
    spark: SparkSession, start_date: date = FIRST_DAY, end_date: date = LAST_DAY
) -> DataFrame:
    """Generate one `date` row per day from `start_date` to `end_date`, inclusive."""
    offsets = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("date")
    )


def generate_order_calendar(orders: DataFrame) -> DataFrame:
    """Generate all dates in the reporting calendar and in any other year with an order date."""
    years = [F.year(utc_date(column)) for column in (PURCHASE, DELIVERY, ESTIMATE)]
    order_years = orders.select(F.explode(F.array_distinct(F.array(*years))))
    reporting_years = orders.sparkSession.range(
        FIRST_DAY.year, LAST_DAY.year + 1, numPartitions=1
    )
    year = F.col("id").cast("int")
    year_start = F.make_date(year, F.lit(1), F.lit(1))
    days = F.sequence(year_start, F.make_date(year, F.lit(12), F.lit(31)))
    return (
        reporting_years.union(order_years)
        .distinct()
        .select(F.explode(days).alias("date"))
    )


def build_dim_date(days: DataFrame) -> DataFrame:
    """Derive calendar attributes for each `date`. Weeks start on Sunday (day 1)."""
    return days.select(
        "date",
        F.year("date").cast("bigint").alias("year"),
        F.quarter("date").cast("bigint").alias("quarter"),
        F.month("date").cast("bigint").alias("month"),
        F.date_format("date", "MMM").alias("month_short_name"),
        F.date_format("date", "MMMM").alias("month_name"),
        sunday_week_of_year("date").alias("week_of_year"),
        F.dayofmonth("date").cast("bigint").alias("day_of_month"),
        F.dayofweek("date").cast("bigint").alias("day_of_week"),
        F.date_format("date", "EEEE").alias("day_name"),
        F.dayofweek("date").isin(SUNDAY, SATURDAY).alias("is_weekend"),
        year_month("date").alias("year_month"),
    )


def dim_date(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Write a calendar dimension covering all purchase, estimated and actual delivery dates."""
    days = generate_order_calendar(open_raw(spark, source).orders)
    return Warehouse(spark, target).publish("dim_date", build_dim_date(days))
