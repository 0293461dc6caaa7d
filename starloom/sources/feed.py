"""Reading the order change feed, which contains late, out-of-order and duplicate updates."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.sources import schemas

# Sort key for an order's updates: greater values mean a newer update.
VERSION_COLUMNS = ("changed_at", "update_id")


def update_status() -> Column:
    """Return the order's status after an update, or 'deleted' for a delete."""
    return F.when(F.col("is_deleted"), "deleted").otherwise(F.col("order_status"))


def deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Deduplicate a stream of updates by `update_id`, no matter how late duplicates arrive."""

    # Streaming deduplication shuffles all duplicates of a row to one task, so deduplicate each
    # Arrow batch first.
    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch["update_id"], return_index=True)
            yield batch.take(first_indices)

    return updates.mapInArrow(deduplicate_batches, updates.schema).dropDuplicates(
        ["update_id"]
    )


def latest_update_struct(*columns: str) -> Column:
    """Aggregate a group to a struct of `VERSION_COLUMNS` and `columns` from its latest update."""
    return F.max(F.struct(*VERSION_COLUMNS, *columns))


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each order, including deletes. Also works on streams."""
    fields = [name for name in schemas.ORDERS.columns if name != "order_id"]
    latest = updates.groupBy("order_id").agg(
        latest_update_struct("is_deleted", *fields).alias("latest")
    )
    return latest.select("order_id", "latest.*")


def get_upserted_orders(changes: DataFrame) -> DataFrame:
    """Return the orders inserted or updated by `changes`, which must have one row per order."""
    return changes.filter(~F.col("is_deleted")).select(*schemas.ORDERS.columns)
