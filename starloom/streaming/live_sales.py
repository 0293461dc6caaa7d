"""Sales tables maintained from the order and line item streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starloom.functions.dates import utc_date
from starloom.functions.measures import item_value
from starloom.functions.orders import PURCHASE, is_valid_order
from starloom.operators.joins import union_all
from starloom.session import materialize
from starloom.sources.raw import RawTables, open_raw
from starloom.sources.schemas import ITEMS, ORDERS
from starloom.sources.tables import KeyedTable
from starloom.sources.warehouse import Warehouse
from starloom.star.facts import build_fact_order_items
from starloom.star.stored import purchase_month
from starloom.streaming.runner import run_available_now, for_each_batch, read_stream


def _daily_gmv_table(warehouse: Warehouse) -> KeyedTable:
    return warehouse.keyed_table(
        "daily_gmv", "purchase_date", partition=F.year("purchase_date")
    )


def maintain_daily_gmv(
    orders: DataFrame, items: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain `daily_gmv` from two streams, where a line item may arrive long before its order.

    A stream-stream join would keep every item in state indefinitely. Instead, both streams feed one
    aggregation whose state is a date, a count and a sum per order. An order is emitted once its
    purchase date is known.
    """
    dates = orders.filter(is_valid_order()).select(
        "order_id", utc_date(PURCHASE).alias("purchase_date")
    )
    line_items = items.select(
        "order_id", F.lit(True).alias("is_item"), item_value().alias("value")
    )
    per_order = (
        union_all([dates, line_items])
        .groupBy("order_id")
        .agg(
            F.max("purchase_date").alias("purchase_date"),
            F.count("is_item").alias("item_rows"),
            F.sum("value").alias("gmv"),
        )
        .filter(F.isnotnull("purchase_date"))
    )
    totals_table = warehouse.keyed_table(
        "order_totals", "purchase_date", "order_id", partition=purchase_month()
    )

    def write_batch(batch: DataFrame, _: str) -> None:
        changes = materialize(batch, "changed_orders")
        totals_table.upsert(changes)
        # Safe to collect: there is at most one row per calendar day.
        affected_dates = [
            day for (day,) in changes.select("purchase_date").distinct().collect()
        ]
        partition_rows = totals_table.read_partitions(
            totals_table.partitions_of(changes)
        )
        affected_rows = partition_rows.filter(
            F.col("purchase_date").isin(affected_dates)
        )
        daily_totals = affected_rows.groupBy("purchase_date").agg(
            F.count("*").alias("total_orders"),
            F.sum("item_rows").alias("item_rows"),
            F.sum("gmv").alias("gmv"),
        )
        _daily_gmv_table(warehouse).upsert(daily_totals)

    return for_each_batch(per_order, warehouse, "daily_gmv", write_batch)


def maintain_item_fact(
    items: DataFrame, raw: RawTables, warehouse: Warehouse
) -> DataStreamWriter:
    """Append each incoming line item to `fact_order_items` exactly once."""
    table = warehouse.table("fact_order_items")
    stream_name = "item_fact"
    if table.exists() and not (table.commit().label or "").startswith(stream_name):
        raise ValueError(
            f"Another job wrote {table.path}; appending to it would double its rows."
        )

    def write_batch(batch: DataFrame, label: str) -> None:
        facts = build_fact_order_items(
            batch, raw.products, raw.translations, raw.sellers
        )
        table.append(facts, label)

    return for_each_batch(items, warehouse, stream_name, write_batch)


def stream_daily_gmv(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Process available orders and line items, and return order count and GMV per purchase date."""
    warehouse = Warehouse(spark, target)
    orders = read_stream(spark, source, ORDERS)
    items = read_stream(spark, source, ITEMS)
    run_available_now(maintain_daily_gmv(orders, items, warehouse))
    return _daily_gmv_table(warehouse).read()


def stream_item_fact(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Process available line items and return the updated `fact_order_items` table."""
    warehouse = Warehouse(spark, target)
    items = read_stream(spark, source, ITEMS)
    run_available_now(maintain_item_fact(items, open_raw(spark, source), warehouse))
    return warehouse.table("fact_order_items").read()
