"""Order-level reports for the sales dashboard."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import utc_date
from starloom.functions.measures import zero_if_null, percent
from starloom.functions.orders import APPROVAL, CARRIER, DELIVERY, PURCHASE
from starloom.reports.reviews import weighted_review_score, with_review_scores
from starloom.sources.raw import open_raw
from starloom.star.facts import assemble_order_facts
from starloom.star.monthly import get_measures, aggregate_by_month
from starloom.star.persons import PERSON

CUBE_DIMENSIONS = {
    "year": "purchase_year",
    "state": "customer_state",
    "status": "order_status",
}


def grouping_label(dimensions: Mapping[str, str]) -> Column:
    """Build a cube's `grouped_by` column: the labels of each row's grouping set, or 'all'."""
    active_labels = (
        F.when(F.grouping(column) == 0, label) for label, column in dimensions.items()
    )
    labels = F.concat_ws(",", *active_labels)
    return F.when(labels == "", "all").otherwise(labels).alias("grouped_by")


def build_kpi_cube(scored_facts: DataFrame) -> DataFrame:
    """Aggregate `with_review_scores` output into a KPI cube by purchase year, state and status.

    A distinct count would shuffle each person once per grouping set. Most persons fall in a single
    cube cell, where counts are additive, so only the rest need a distinct count.
    """
    year = F.year("purchase_date").cast("bigint")
    cells = (
        scored_facts.withColumn("purchase_year", year)
        .groupBy(PERSON, *CUBE_DIMENSIONS.values())
        .agg(
            *get_measures("total_orders", "delivered_orders", "gmv"),
            *(F.sum(name).alias(name) for name in ("is_late", "scores", "score_sum")),
        )
    )
    # Each person's window partition has at most one row per cell.
    cells = cells.withColumn(
        "is_only_cell", F.count("*").over(Window.partitionBy(PERSON)) == 1
    )
    person = F.col(PERSON)
    is_only_cell = F.col("is_only_cell")
    unique_customers = F.count(F.when(is_only_cell, person))
    unique_customers += F.count_distinct(F.when(~is_only_cell, person))
    delivered = F.sum("delivered_orders")
    cube = cells.cube(*CUBE_DIMENSIONS.values()).agg(
        grouping_label(CUBE_DIMENSIONS),
        F.sum("total_orders").alias("total_orders"),
        unique_customers.alias("unique_customers"),
        F.sum("gmv").alias("gmv"),
        percent(delivered - F.sum("is_late"), delivered).alias("on_time_pct"),
        weighted_review_score(),
    )
    return cube.select("grouped_by", *cube.drop("grouped_by").columns)


def compute_payment_mix(facts: DataFrame) -> DataFrame:
    """Aggregate order counts and paid amounts by month and combination of payment types."""
    mix = aggregate_by_month(
        facts,
        F.count("*").alias("total_orders"),
        zero_if_null(F.sum("payment_count")).alias("payment_rows"),
        F.sum("total_payment_value").alias("paid_value"),
        F.avg("max_installments").alias("avg_max_installments"),
        by=["payment_types"],
    )
    month_orders = F.sum("total_orders").over(Window.partitionBy("year_month"))
    return mix.select(
        "year_month",
        "payment_types",
        "total_orders",
        percent(F.col("total_orders"), month_orders).alias("order_share_pct"),
        "payment_rows",
        "paid_value",
        "avg_max_installments",
    )


def build_order_funnel(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count the orders per month that reached each funnel stage and all preceding stages."""
    reviewed = reviews.select("order_id").distinct().withColumn("review", F.lit(True))
    stage_columns = {
        "purchased": PURCHASE,
        "approved": APPROVAL,
        "handed_over": CARRIER,
        "delivered": DELIVERY,
        "reviewed": "review",
    }
    counts, reached = [], F.lit(True)
    for stage, column in stage_columns.items():
        reached &= F.isnotnull(column)
        counts.append(F.count_if(reached).alias(stage))
    dated_orders = orders.withColumn("purchase_date", utc_date(PURCHASE))
    return aggregate_by_month(
        dated_orders.join(reviewed, "order_id", "left"), *counts
    ).drop("month_start")


def kpi_cube(spark: SparkSession, source: str) -> DataFrame:
    """Precompute dashboard KPIs for each combination of year, state and status, with totals."""
    raw = open_raw(spark, source)
    facts = assemble_order_facts(raw.orders, customers=raw.customers, items=raw.items)
    return build_kpi_cube(with_review_scores(facts, raw.reviews))


def payment_mix_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Report the payment types and installment counts of each month's orders."""
    raw = open_raw(spark, source)
    return compute_payment_mix(assemble_order_facts(raw.orders, payments=raw.payments))


def order_funnel_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Report monthly order funnel drop-off from purchase to review."""
    raw = open_raw(spark, source)
    return build_order_funnel(raw.orders, raw.reviews)
