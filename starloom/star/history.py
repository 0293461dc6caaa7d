"""SCD Type 2 history tables, with one row per validity period of a status or address."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.orders import PURCHASE
from starloom.operators.ordered import build_scd2_versions
from starloom.sources.feed import VERSION_COLUMNS, update_status
from starloom.sources.raw import open_raw
from starloom.sources.warehouse import Warehouse
from starloom.star.dimensions import ADDRESS_COLUMNS
from starloom.star.persons import PERSON, build_person_orders


def build_status_history(updates: DataFrame) -> DataFrame:
    """Build each order's status history by event time, deduplicating redelivered updates."""
    deduplicated = updates.select(
        "order_id", *VERSION_COLUMNS, update_status().alias("status")
    ).distinct()
    return build_scd2_versions(
        deduplicated, "order_id", *VERSION_COLUMNS, state=["status"]
    ).select(
        "order_id",
        "version_no",
        "status",
        "valid_from",
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
        F.col("row_count").alias("update_count"),
    )


def build_address_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Build customer address history by purchase time. Moving back starts a new version."""
    versions = build_scd2_versions(
        build_person_orders(orders, customers),
        PERSON,
        PURCHASE,
        "order_id",
        state=ADDRESS_COLUMNS,
    )
    return versions.withColumnRenamed("row_count", "order_count")


def order_status_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the validity period of each order status, derived from the CDC feed."""
    history = build_status_history(open_raw(spark, source).updates)
    return Warehouse(spark, target).publish("order_status_history", history)


def customer_address_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each customer's delivery addresses with their validity periods."""
    raw = open_raw(spark, source)
    history = build_address_history(raw.orders, raw.customers)
    return Warehouse(spark, target).publish("customer_address_history", history)
