"""Reconcile the order export with the change feed to detect drift."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.orders import PURCHASE
from starloom.sources.feed import get_latest_updates
from starloom.sources.raw import open_raw
from starloom.sources.schemas import ORDERS

EXPORTED_AT = datetime(2018, 9, 1, 20, tzinfo=UTC)


def find_drift(
    orders: DataFrame, updates: DataFrame, exported_at: datetime
) -> DataFrame:
    """Return orders that differ between the export and the change feed as of `exported_at`.

    An order is only reported as missing from the feed if it was purchased between the feed's
    first change and `exported_at`.
    """
    updates_as_of = updates.filter(F.col("changed_at") <= F.lit(exported_at))
    fields = sorted(ORDERS.columns.keys() - {"order_id"})
    exported = orders.select("order_id", F.struct(*fields).alias("exported"))
    differing_columns = F.array_compact(
        F.array(
            *(F.when(~F.equal_null(f"exported.{name}", name), name) for name in fields)
        )
    )
    feed_start = updates_as_of.select(F.min("changed_at")).scalar()
    expected_in_feed = F.col(f"exported.{PURCHASE}").between(
        feed_start, F.lit(exported_at)
    )
    finding = (
        F.when(F.isnull("update_id"), F.when(expected_in_feed, "missing_in_feed"))
        .when(F.col("is_deleted"), F.when(F.isnotnull("exported"), "deleted_in_feed"))
        .when(F.isnull("exported"), "missing_in_export")
        .when(F.size(differing_columns) > 0, "differs")
    )
    joined = exported.join(get_latest_updates(updates_as_of), "order_id", "full")
    classified = joined.withColumn("finding", finding)
    column_list = F.when(
        F.col("finding") == "differs", F.array_join(differing_columns, ",")
    )
    return classified.filter(F.isnotnull("finding")).select(
        "order_id",
        "finding",
        F.col("update_id").alias("last_update_id"),
        column_list.alias("differing_columns"),
    )


def export_feed_drift(
    spark: SparkSession, source: str, exported_at: datetime = EXPORTED_AT
) -> DataFrame:
    """Find orders that are missing from the export or the change feed, or differ between them."""
    raw = open_raw(spark, source)
    return find_drift(raw.orders, raw.updates, exported_at)
