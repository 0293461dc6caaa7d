"""Streaming tables maintained from the order change feed.

The stateful aggregations emit the full current value of each key changed in a micro-batch, so
upserting a replayed batch is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starloom.functions.dates import (
    MICROS_PER_HOUR,
    days_between,
    micros_between,
    seconds_between,
    utc_date,
    utc_hour,
)
from starloom.functions.orders import (
    DELIVERED,
    DELIVERY,
    ESTIMATE,
    has_status,
    is_canceled_or_unavailable,
)
from starloom.operators.joins import union_all
from starloom.session import materialize
from starloom.sources.feed import (
    VERSION_COLUMNS,
    deduplicate_updates,
    latest_update_struct,
    update_status,
)
from starloom.sources.schemas import UPDATES
from starloom.sources.tables import KeyedTable
from starloom.sources.warehouse import Warehouse
from starloom.streaming.runner import run_available_now, for_each_batch, read_stream


def _order_state_table(warehouse: Warehouse) -> KeyedTable:
    return warehouse.keyed_table("order_state", "order_id")


def _hourly_status_table(warehouse: Warehouse) -> KeyedTable:
    return warehouse.keyed_table("hourly_status", "hour_start", "status")


def maintain_order_state(updates: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain `order_state`: each order's latest update, update count and first change time."""
    state_columns = ("is_deleted", "order_status", DELIVERY)
    latest = latest_update_struct(*state_columns)
    states = (
        deduplicate_updates(
            updates.select("order_id", *VERSION_COLUMNS, *state_columns)
        )
        .groupBy("order_id")
        .agg(
            latest["update_id"].alias("last_update_id"),
            latest["changed_at"].alias("last_changed_at"),
            *(latest[name].alias(name) for name in state_columns),
            F.count("*").alias("update_count"),
            F.min("changed_at").alias("first_changed_at"),
        )
    )
    table = _order_state_table(warehouse)
    return for_each_batch(
        states, warehouse, "order_state", lambda batch, _: table.upsert(batch)
    )


def maintain_hourly_status(
    updates: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain `hourly_status`. Late updates are counted in their event-time hour."""
    lag_columns = ("changed_at", "received_at")
    hourly = (
        deduplicate_updates(
            updates.select("update_id", *lag_columns, update_status().alias("status"))
        )
        .groupBy(utc_hour("changed_at").alias("hour_start"), "status")
        .agg(
            F.count("*").alias("update_count"),
            F.count_if(micros_between(*lag_columns) > MICROS_PER_HOUR).alias(
                "late_updates"
            ),
            F.max(seconds_between(*lag_columns)).alias("max_lag_seconds"),
        )
    )
    table = _hourly_status_table(warehouse)
    return for_each_batch(
        hourly, warehouse, "hourly_status", lambda batch, _: table.upsert(batch)
    )


def maintain_overdue_orders(
    updates: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain `overdue_orders`: open orders due for delivery before the feed's latest event date.

    Any open order can become overdue as event time advances, so alerts are recomputed after each
    batch from `awaited_orders`, which holds only open orders, and the single-row `feed_clock`.
    """
    latest = updates.groupBy("order_id").agg(
        latest_update_struct("is_deleted", "order_status", DELIVERY, ESTIMATE).alias(
            "latest"
        )
    )
    is_closed = (
        F.col("is_deleted")
        | F.isnotnull(DELIVERY)
        | has_status(DELIVERED)
        | is_canceled_or_unavailable()
    )
    orders = latest.select("order_id", "latest.*").select(
        "order_id",
        "order_status",
        utc_date(ESTIMATE).alias("estimate_date"),
        (is_closed | F.isnull(ESTIMATE)).alias("is_settled"),
        utc_date("changed_at").alias("today"),
    )
    open_orders = warehouse.keyed_table("awaited_orders", "order_id")
    clock = warehouse.table("feed_clock")

    def write_batch(batch: DataFrame, _: str) -> None:
        changes = materialize(batch, "changed_orders")
        open_orders.upsert(changes.drop("today"), removed="is_settled")
        event_dates = union_all([changes, clock.read()]) if clock.exists() else changes
        clock.replace(event_dates.select(F.max("today").alias("today")))
        days_overdue = days_between("estimate_date", clock.read().scalar())
        alerts = open_orders.read().withColumn("days_overdue", days_overdue)
        warehouse.table("overdue_orders").replace(
            alerts.filter(F.col("days_overdue") > 0)
        )

    return for_each_batch(orders, warehouse, "overdue_orders", write_batch)


def stream_order_state(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Process available updates and return each order's current state, including deleted orders."""
    warehouse = Warehouse(spark, target)
    run_available_now(
        maintain_order_state(read_stream(spark, source, UPDATES), warehouse)
    )
    return _order_state_table(warehouse).read()


def stream_hourly_status(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Process available updates and return total and late update counts by hour and status."""
    warehouse = Warehouse(spark, target)
    run_available_now(
        maintain_hourly_status(read_stream(spark, source, UPDATES), warehouse)
    )
    return _hourly_status_table(warehouse).read()


def stream_overdue_orders(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Process available updates and return open orders past their estimated delivery date."""
    warehouse = Warehouse(spark, target)
    run_available_now(
        maintain_overdue_orders(read_stream(spark, source, UPDATES), warehouse)
    )
    return warehouse.table("overdue_orders").read()
