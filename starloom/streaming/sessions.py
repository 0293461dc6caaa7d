"""Sessionization of each person's orders by inactivity gap.

Spark's session windows either drop late rows or emit all sessions after every batch. Instead, the
sessions table serves as the state, and a batch rewrites only the sessions of the persons in it. The
table is partitioned by session end month, so a batch can prune partitions that precede its earliest
order by more than the session gap.
"""

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starloom.functions.dates import (
    MICROS_PER_SECOND,
    micros_between,
    utc_date,
    year_month,
)
from starloom.functions.orders import PURCHASE
from starloom.operators.joins import union_all, semi_join
from starloom.session import materialize
from starloom.sources.raw import open_raw
from starloom.sources.schemas import ORDERS
from starloom.sources.tables import KeyedTable
from starloom.sources.warehouse import Warehouse
from starloom.star.persons import PERSON, build_person_orders
from starloom.streaming.runner import run_available_now, for_each_batch, read_stream

SESSION_GAP_SECONDS = 30 * 60


def _sessions_table(warehouse: Warehouse) -> KeyedTable:
    key = (PERSON, "session_start", "session_end")
    month = year_month(utc_date("session_end"))
    return warehouse.keyed_table("purchase_sessions", *key, partition=month)


def _read_candidate_sessions(table: KeyedTable, incoming: DataFrame) -> DataFrame:
    """Read stored sessions for the persons in `incoming`, pruning partitions too old to merge."""
    gap = F.make_dt_interval(secs=F.lit(SESSION_GAP_SECONDS))
    lower_bound = incoming.select((F.min("session_start") - gap).alias("session_end"))
    (earliest_month,) = table.partitions_of(lower_bound)
    months = {
        month
        for month in table.partitions()
        if earliest_month and month >= earliest_month
    }
    return semi_join(
        table.read_partitions(months), incoming.select(PERSON).distinct(), [PERSON]
    )


def _aggregate_sessions(grouped: GroupedData) -> DataFrame:
    return grouped.agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("order_count").alias("order_count"),
    ).drop("span")


def preaggregate_sessions(person_orders: DataFrame) -> DataFrame:
    """Aggregate each person's orders into partial sessions using fixed time buckets.

    Buckets are as wide as the session gap, so orders in one bucket always share a session. This
    leaves at most 48 rows per person per day, regardless of order volume.
    """
    time_bucket = F.floor(F.unix_seconds(PURCHASE) / SESSION_GAP_SECONDS).alias("span")
    purchased_at = F.col(PURCHASE)
    session_columns = {
        "session_start": purchased_at,
        "session_end": purchased_at,
        "order_count": F.lit(1),
    }
    return _aggregate_sessions(
        person_orders.withColumns(session_columns).groupBy(PERSON, time_bucket)
    )


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each person's partial or full sessions that overlap or are within the session gap."""
    window = Window.partitionBy(PERSON).orderBy("session_start", "session_end")
    prev_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_break = (
        micros_between(prev_end, "session_start")
        > SESSION_GAP_SECONDS * MICROS_PER_SECOND
    )
    numbered = sessions.withColumn("is_break", is_break).withColumn(
        "span", F.count_if("is_break").over(window)
    )
    return _aggregate_sessions(numbered.groupBy(PERSON, "span"))


def maintain_sessions(
    orders: DataFrame, customers: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain `purchase_sessions`. A late-arriving order may extend a session or merge two."""
    table = _sessions_table(warehouse)

    def write_batch(batch: DataFrame, label: str) -> None:
        buyers = customers.join(
            batch.select("customer_id").distinct(), "customer_id", "left_semi"
        )
        incoming = preaggregate_sessions(build_person_orders(batch, buyers))
        if not table.exists():
            table.replace(merge_sessions(incoming), label)
        elif not table.has_applied(label):
            incoming = materialize(incoming, "bursts")
            existing = materialize(
                _read_candidate_sessions(table, incoming), "stored_sessions"
            )
            merged = merge_sessions(union_all([existing, incoming]))
            joined = merged.join(existing.select(*table.key), table.key, "full")
            changes = joined.withColumn("is_absorbed", F.isnull("order_count"))
            table.upsert(changes, removed="is_absorbed", label=label)

    return for_each_batch(orders, warehouse, "purchase_sessions", write_batch)


def stream_purchase_sessions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Process available orders and return purchase sessions, which group split checkouts."""
    warehouse = Warehouse(spark, target)
    orders = read_stream(spark, source, ORDERS)
    run_available_now(
        maintain_sessions(orders, open_raw(spark, source).customers, warehouse)
    )
    return _sessions_table(warehouse).read()
