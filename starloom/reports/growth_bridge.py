"""Breakdown of month-over-month GMV change by customer segment."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.measures import zero_if_null, revenue, round_to_cents
from starloom.operators.joins import union_all
from starloom.sources.raw import open_raw
from starloom.star.facts import assemble_order_facts
from starloom.star.monthly import get_measures, aggregate_by_month
from starloom.star.persons import PERSON


def build_growth_bridge(facts: DataFrame) -> DataFrame:
    """Compute current and previous month GMV by segment for each month with orders.

    A person is 'retained' if they ordered in both months and 'lapsed' if they ordered only in the
    previous one. Otherwise they are 'new' in their first month and 'returning' after a gap. Orders
    without a person are 'unidentified'. The segment changes sum to the month's total change.
    """
    month = F.col("month_start")
    next_month = F.add_months("month_start", 1)
    # Each person has one row per month, so window partitions are bounded by the number of months.
    person_window = Window.partitionBy(PERSON).orderBy(month)
    prev_active = F.lag(month).over(person_window)
    next_active = F.lead(month).over(person_window)
    unidentified = F.when(F.isnull(PERSON), "unidentified")
    has_gap = F.add_months(prev_active, 1) < month
    current_segment = unidentified.when(prev_active.isNull(), "new").when(
        has_gap, "returning"
    )
    next_segment = unidentified.when(next_active == next_month, "retained").otherwise(
        "lapsed"
    )
    person_months = aggregate_by_month(
        facts, *get_measures("gmv"), by=[PERSON]
    ).withColumns({"came": current_segment.otherwise("retained"), "went": next_segment})

    current_gmv = person_months.select(
        month, F.col("came").alias("segment"), PERSON, "gmv", F.lit(1).alias("own")
    )
    previous_gmv = person_months.select(
        next_month.alias("month_start"),
        F.col("went").alias("segment"),
        F.when(F.col("went") == "lapsed", F.col(PERSON)).alias(PERSON),
        F.col("gmv").alias("prev_gmv"),
    )
    segments = (
        union_all([current_gmv, previous_gmv])
        .groupBy(month, "segment")
        .agg(
            F.count(PERSON).alias("customers"),
            revenue("gmv").alias("gmv"),
            revenue("prev_gmv").alias("prev_gmv"),
            round_to_cents(
                zero_if_null(F.sum("gmv")) - zero_if_null(F.sum("prev_gmv"))
            ).alias("gmv_change"),
            F.count("own").alias("own"),
        )
    )
    has_orders = F.sum("own").over(Window.partitionBy(month)) > 0
    return segments.withColumn("own", has_orders).filter("own").drop("own")


def gmv_growth_bridge(spark: SparkSession, source: str) -> DataFrame:
    """Break down each month's GMV change by new, retained, returning and lapsed customers."""
    raw = open_raw(spark, source)
    return build_growth_bridge(
        assemble_order_facts(raw.orders, customers=raw.customers, items=raw.items)
    )
