"""Reports on delivery durations and the stages that cause delays.

Percentiles are exact. They are computed over whole hours, so the number of distinct values Spark
holds per group is bounded by the time range rather than the number of orders.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import year_month
from starloom.functions.orders import STAGE_COLUMNS, STAGES, is_delivered
from starloom.sources.raw import open_raw
from starloom.star.facts import assemble_order_facts

PERCENTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def _build_histogram(
    facts: DataFrame, stage_cols: Mapping[str, str], *group_by: str
) -> DataFrame:
    """Count orders by the `group_by` columns, stage in `stage_cols` and duration in hours."""
    stages = [F.col(column).alias(stage) for stage, column in stage_cols.items()]
    return (
        facts.unpivot(list(group_by), stages, "stage", "hours")
        .filter(F.isnotnull("hours"))
        .groupBy(*group_by, "stage", "hours")
        .agg(F.count("*").alias("orders"))
    )


def attribute_delays_to_stages(facts: DataFrame) -> DataFrame:
    """Attribute each late order to the stage that most exceeds its median for on-time orders."""
    delivered = facts.filter(is_delivered())
    on_time_histogram = _build_histogram(
        delivered.filter(F.col("is_late") == 0), STAGE_COLUMNS
    )
    median = F.percentile("hours", 0.5, F.col("orders"))
    stage_medians = (
        on_time_histogram.groupBy()
        .pivot("stage", list(STAGES))
        .agg(median)
        .select(F.struct("*"))
    )
    late_orders = delivered.filter(F.col("is_late") == 1).withColumn(
        "usual", stage_medians.scalar()
    )

    excess = {
        stage: F.col(name) - F.col("usual")[stage]
        for stage, name in STAGE_COLUMNS.items()
    }
    max_excess = F.greatest(*excess.values())
    worst_stage = F.coalesce(
        *(F.when(hours == max_excess, stage) for stage, hours in excess.items())
    )
    return late_orders.select(
        "order_id",
        "delay_days",
        worst_stage.alias("blamed_stage"),
        max_excess.alias("excess_hours"),
    )


def compute_stage_percentiles(facts: DataFrame) -> DataFrame:
    """Compute mean and percentile hours per stage and for the whole delivery, by purchase month."""
    stage_cols = {**STAGE_COLUMNS, "total": "total_delivery_hours"}
    delivered = facts.filter(is_delivered() & F.isnotnull("purchase_date"))
    with_month = delivered.withColumn("month", F.trunc("purchase_date", "month"))
    histogram = _build_histogram(with_month, stage_cols, "month")
    order_count = F.col("orders")
    percentiles = F.percentile("hours", list(PERCENTILES.values()), order_count)
    return histogram.groupBy(year_month("month").alias("year_month"), "stage").agg(
        F.sum(order_count).alias("order_count"),
        (F.sum(F.col("hours") * order_count) / F.sum(order_count)).alias("mean_hours"),
        *(percentiles[index].alias(name) for index, name in enumerate(PERCENTILES)),
    )


def delivery_timing(spark: SparkSession, source: str) -> DataFrame:
    """Report promised and actual delivery days and delay per order, using only the orders table."""
    facts = assemble_order_facts(open_raw(spark, source).orders)
    return facts.select(
        "order_id", "days_to_deliver_actual", "days_promised", "delay_days", "is_late"
    )


def delay_bucket(spark: SparkSession, source: str) -> DataFrame:
    """Bucket each order by how early or late it arrived, using only the orders table."""
    facts = assemble_order_facts(open_raw(spark, source).orders)
    return facts.select("order_id", "order_status", "delay_bucket")


def stage_hours(spark: SparkSession, source: str) -> DataFrame:
    """Report each order's stage durations in hours, using only the orders table."""
    facts = assemble_order_facts(open_raw(spark, source).orders)
    return facts.select("order_id", *STAGE_COLUMNS.values(), "total_delivery_hours")


def late_stage_attribution(spark: SparkSession, source: str) -> DataFrame:
    """Identify the stage that contributed most to each late delivery."""
    return attribute_delays_to_stages(
        assemble_order_facts(open_raw(spark, source).orders)
    )


def stage_hours_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Report the mean, median and tail durations of each delivery stage by month."""
    return compute_stage_percentiles(
        assemble_order_facts(open_raw(spark, source).orders)
    )
