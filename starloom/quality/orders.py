"""Audits of rows dropped and values nulled in the order fact table, and of the amounts affected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import (
    MICROS_PER_HOUR,
    micros_between,
    utc_date,
    utc_month,
    year_month,
)
from starloom.functions.measures import item_value, round_to_cents
from starloom.functions.orders import PURCHASE, STAGES, is_valid_order
from starloom.operators.joins import lookup
from starloom.sources.raw import open_raw
from starloom.star.rollups import compute_order_values, roll_up_payments


def _aggregate_items_by_order(items: DataFrame) -> DataFrame:
    return items.groupBy("order_id").agg(
        F.count("*").alias("item_rows"),
        F.count_if(item_value().isNull()).alias("unvalued_rows"),
        F.sum(item_value()).alias("item_value"),
    )


def find_orphan_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per order that has items but is missing from the order fact table."""
    order_validity = orders.select("order_id", is_valid_order().alias("is_kept"))
    reason = F.when(F.isnull("is_kept"), "no_order").when(
        ~F.col("is_kept"), "dropped_order"
    )
    return (
        _aggregate_items_by_order(items)
        .join(order_validity, "order_id", "left")
        .select("order_id", reason.alias("reason"), "item_rows", "item_value")
        .filter(F.isnotnull("reason"))
    )


def find_dropped_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the invalid orders, which are exactly those excluded from the order fact table."""
    reason = F.when(F.isnull("order_status"), "null_status").otherwise(
        "delivered_without_time"
    )
    dropped = orders.filter(~is_valid_order()).select(
        "order_id", reason.alias("reason"), utc_date(PURCHASE).alias("purchase_date")
    )
    with_values = dropped.join(compute_order_values(items), "order_id", "left")
    return with_values.withColumnRenamed("total_order_value", "order_value")


def audit_stage_times(orders: DataFrame) -> DataFrame:
    """Count valid orders per purchase month and stage by whether and why the duration is null."""
    stage_counts = []
    for stage, (start, end) in STAGES.items():
        elapsed = micros_between(start, end)
        counts = F.struct(
            F.lit(stage).alias("stage"),
            F.count_if(elapsed.isNull()).alias("missing"),
            F.count_if(elapsed < 0).alias("reversed"),
            F.count_if(elapsed.between(0, MICROS_PER_HOUR - 1)).alias("under_one_hour"),
            F.count_if(elapsed >= MICROS_PER_HOUR).alias("measured"),
        )
        stage_counts.append(counts)
    by_month = orders.filter(is_valid_order()).groupBy(
        utc_month(PURCHASE).alias("month")
    )
    monthly_counts = by_month.agg(F.array(*stage_counts).alias("stages"))
    return monthly_counts.select(
        year_month("month").alias("year_month"), F.inline("stages")
    )


def reconcile_payments(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return valid orders whose payment and item totals differ by at least one cent.

    Orders that have only one of the two totals are also returned.
    """
    amounts = (
        orders.filter(is_valid_order())
        .join(compute_order_values(items), "order_id", "left")
        .join(roll_up_payments(payments), "order_id", "left")
        .select(
            "order_id",
            round_to_cents("total_order_value").alias("order_value"),
            round_to_cents("total_payment_value").alias("paid_value"),
        )
    )
    due = F.col("order_value")
    paid = F.col("paid_value")
    finding = (
        F.when(paid.isNull(), "no_payment")
        .when(due.isNull(), "no_items")
        .when(paid > due, "overpaid")
        .otherwise("underpaid")
    )
    return amounts.filter(~paid.eqNullSafe(due)).select(
        "order_id",
        finding.alias("finding"),
        due,
        paid,
        round_to_cents(paid - due).alias("difference"),
    )


def reconcile_gmv(
    items: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate all item rows by their inclusion status in monthly GMV and in lifetime value."""
    known_customers = customers.select("customer_id", F.lit(True).alias("has_customer"))
    gmv_status = (
        F.when(~is_valid_order(), "dropped_order")
        .when(F.isnull(PURCHASE), "no_purchase_time")
        .otherwise("in_monthly_gmv")
    )
    classified_orders = orders.select(
        "order_id", "customer_id", gmv_status.alias("fate")
    )
    return (
        _aggregate_items_by_order(items)
        .join(
            lookup(classified_orders, known_customers, "customer_id"),
            "order_id",
            "left",
        )
        .groupBy(
            F.coalesce("fate", F.lit("no_order")).alias("fate"),
            F.isnotnull("has_customer").alias("in_lifetime_value"),
        )
        .agg(
            F.sum("item_rows").alias("item_rows"),
            F.count("*").alias("order_count"),
            F.sum("unvalued_rows").alias("unvalued_rows"),
            F.sum("item_value").alias("item_value"),
        )
    )


def orphan_items(spark: SparkSession, source: str) -> DataFrame:
    """Report the count and value of items with no matching order fact row, with the reason."""
    raw = open_raw(spark, source)
    return find_orphan_items(raw.items, raw.orders)


def dropped_orders(spark: SparkSession, source: str) -> DataFrame:
    """List the invalid orders excluded from the order fact table, with their value."""
    raw = open_raw(spark, source)
    return find_dropped_orders(raw.orders, raw.items)


def timestamp_order_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count stage durations nulled because of missing or reversed timestamps or sub-hour gaps."""
    return audit_stage_times(open_raw(spark, source).orders)


def payment_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Find orders whose payment total does not match their item total."""
    raw = open_raw(spark, source)
    return reconcile_payments(raw.orders, raw.items, raw.payments)


def gmv_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile totals across the item and order fact tables, GMV and lifetime value."""
    raw = open_raw(spark, source)
    return reconcile_gmv(raw.items, raw.orders, raw.customers)
