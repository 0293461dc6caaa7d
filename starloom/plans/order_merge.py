"""Merge the change feed into a stored orders table in batches.

Each row records the update that produced it, and deleted orders are kept as tombstones. Only a
newer update can overwrite an order, so merges are idempotent and batches may arrive out of order.
Feed files that have already been merged are not read again.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import materialize
from starloom.sources import schemas
from starloom.sources.feed import VERSION_COLUMNS, get_latest_updates
from starloom.sources.raw import open_raw
from starloom.sources.tables import KeyedTable
from starloom.sources.warehouse import Warehouse
from starloom.streaming.runner import consume_change_feed

BATCHES = 3


def open_orders_table(warehouse: Warehouse, snapshot: DataFrame) -> KeyedTable:
    """Open the orders table, seeded from `snapshot` if missing. Any update supersedes those rows."""
    table = warehouse.keyed_table("orders", "order_id")
    if not table.exists():
        null_version = {
            name: F.lit(None).cast(schemas.UPDATES.columns[name])
            for name in VERSION_COLUMNS
        }
        table.replace(
            snapshot.withColumns({**null_version, "is_deleted": F.lit(False)})
        )
    return table


def merge_batch(table: KeyedTable, updates: DataFrame) -> None:
    """Atomically upsert the `updates` that are newer than the stored rows."""
    version = F.struct(*VERSION_COLUMNS)
    latest = materialize(get_latest_updates(updates), "latest_updates")
    candidates = table.read_partitions(table.partitions_of(latest)).filter(
        F.isnotnull("update_id")
    )
    stored = candidates.join(latest, "order_id", "semi").select(
        "order_id", version.alias("stored")
    )
    joined = latest.join(stored, "order_id", "left")
    table.upsert(
        joined.filter(F.isnull("stored") | (version > F.col("stored"))).drop("stored")
    )


def read_current_orders(table: KeyedTable) -> DataFrame:
    """Return the non-deleted orders, each with the ID of its last applied update."""
    active_orders = table.read().filter(~F.col("is_deleted"))
    return active_orders.select(
        *schemas.ORDERS.columns, F.col("update_id").alias("last_update_id")
    )


def split_into_arrival_batches(updates: DataFrame, count: int) -> list[DataFrame]:
    """Split `updates` into `count` equal intervals of arrival time, earliest first."""
    arrival_micros = F.unix_micros("received_at")
    first, last = updates.select(F.min(arrival_micros), F.max(arrival_micros)).first()
    if first is None:
        return []
    interval_micros = (last - first) // count + 1
    intervals = (
        (
            F.timestamp_micros(F.lit(start)),
            F.timestamp_micros(F.lit(start + interval_micros - 1)),
        )
        for start in range(first, last + 1, interval_micros)
    )
    return [
        updates.filter(F.col("received_at").between(*interval))
        for interval in intervals
    ]


def upsert_orders(
    spark: SparkSession, source: str, target: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Merge the change feed into the orders table in arrival order and return the current orders."""
    table = open_orders_table(Warehouse(spark, target), open_raw(spark, source).orders)

    def merge_updates(updates: DataFrame) -> None:
        for batch in split_into_arrival_batches(updates, batches):
            merge_batch(table, batch)

    consume_change_feed(source, table, merge_updates)
    return read_current_orders(table)
