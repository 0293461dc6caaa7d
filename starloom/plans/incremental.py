"""Incrementally refresh the stored star schema tables from the change feed.

Each job first bootstraps its table from the exported orders if it is missing from the target. Spark
tracks which feed files have been processed for the table. Rows affected by new files are recomputed
from the sources, never from deltas, and written in one atomic commit. The result therefore matches
a full rebuild after a restart or further updates, and a rerun without new files writes nothing.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import utc_date, year_month
from starloom.functions.measures import zero_if_null
from starloom.functions.orders import PURCHASE, is_valid_order
from starloom.operators.joins import (
    bloom_prefilter,
    bloom_anti_join,
    union_all,
    semi_join,
)
from starloom.session import materialize, run_concurrently
from starloom.sources.feed import get_latest_updates, get_upserted_orders
from starloom.sources.raw import RawTables, open_raw
from starloom.sources.tables import KeyedTable, PartitionedTable, Table
from starloom.sources.warehouse import Warehouse
from starloom.star.dimensions import ADDRESS_COLUMNS, build_dim_customers
from starloom.star.facts import build_fact_orders, assemble_order_facts
from starloom.star.monthly import (
    build_agg_order_monthly,
    compute_mom_growth,
    rebuild_monthly,
    refresh_monthly,
)
from starloom.star.persons import PERSON
from starloom.star.stored import customer_table, monthly_table, order_fact_table
from starloom.streaming.runner import consume_change_feed

GROWTH_COLUMNS = (
    "growth_status",
    "gmv_mom_growth_pct",
    "orders_mom_growth_pct",
    "gmv_mom_change",
)


@dataclass(frozen=True)
class ChangeBatch:
    """The order changes in one batch of the change feed.

    `latest` holds the latest update for each order in the batch, and `before` their previous state.
    `applied` holds the latest update already applied per order, including orders outside the batch.
    """

    latest: DataFrame
    before: DataFrame
    applied: DataFrame

    def both_sides(self) -> DataFrame:
        """Return the before and after images of the changed orders."""
        return union_all([self.before, get_upserted_orders(self.latest)])


def apply_feed(
    source: str, table: Table, refresh: Callable[[RawTables, ChangeBatch], None]
) -> None:
    """Call `refresh` with each change feed batch not yet applied to `table`.

    The latest applied update per order is stored alongside the table, so no feed file is read
    twice. That state is written after the table, so a replayed batch produces the same changes.
    """
    raw = open_raw(table.spark, source)
    progress = Warehouse(table.spark, f"{table.path}/progress")
    state_table = progress.keyed_table(
        f"applied-since-version-{table.commit().origin}", "order_id"
    )

    def process_batch(updates: DataFrame) -> None:
        latest = materialize(get_latest_updates(updates), "latest_updates")
        applied = previous = latest.limit(0)
        if state_table.exists():
            applied = state_table.read()
            affected = state_table.read_partitions(state_table.partitions_of(latest))
            previous = materialize(
                _filter_changed_orders(affected, latest), "earlier_updates"
            )
            latest = materialize(
                get_latest_updates(union_all([latest, previous])), "latest_updates"
            )
        exported = _filter_changed_orders(raw.orders, latest)
        refresh(raw, ChangeBatch(latest, _apply_changes(exported, previous), applied))
        state_table.upsert(latest)

    consume_change_feed(source, table, process_batch)


def _apply_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the inserts, updates and deletes in `changes` (one per order) to `orders`."""
    return orders.join(changes, "order_id", "anti").unionByName(
        get_upserted_orders(changes)
    )


def _filter_changed_orders(orders: DataFrame, changes: DataFrame) -> DataFrame:
    return bloom_prefilter(orders, changes, "order_id").join(
        changes, "order_id", "left_semi"
    )


def _get_order_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    ids = materialize(orders.select("customer_id").distinct(), "touched_checkouts")
    return bloom_prefilter(customers, ids, "customer_id").join(
        ids, "customer_id", "left_semi"
    )


def refresh_fact_orders(
    table: PartitionedTable, raw: RawTables, change: ChangeBatch
) -> None:
    """Recompute the changed orders and rewrite only their old and new month partitions."""
    valid_orders = change.both_sides().filter(is_valid_order())
    months = table.partitions_of(
        valid_orders.select(utc_date(PURCHASE).alias("purchase_date"))
    )
    if not months:
        return
    orders = get_upserted_orders(change.latest)
    # Bloom filter false positives match no order, so the joins drop them.
    recomputed = assemble_order_facts(
        orders,
        customers=bloom_prefilter(raw.customers, orders, "customer_id"),
        reviews=bloom_prefilter(raw.reviews, change.latest, "order_id"),
        payments=bloom_prefilter(raw.payments, change.latest, "order_id"),
        items=bloom_prefilter(raw.items, change.latest, "order_id"),
    )
    unchanged = bloom_anti_join(
        table.read_partitions(months), change.latest, "order_id"
    )
    table.replace_partitions(months, unchanged.unionByName(recomputed))


def describe_changes(
    updates: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Classify how each order in `updates` changed between two versions of the order fact."""
    in_old = F.isnotnull("was")
    in_new = F.isnotnull("now")
    month = year_month("purchase_date")
    old = before.select("order_id", F.lit(True).alias("was"), month.alias("old_month"))
    new = after.withColumns({"now": F.lit(True), "new_month": month})
    action = (
        F.when(in_old & in_new, "updated")
        .when(in_old, "removed")
        .when(in_new, "inserted")
    )
    return (
        updates.select("order_id")
        .distinct()
        .join(old, "order_id", "left")
        .join(new, "order_id", "left")
        .select(
            "order_id",
            action.otherwise("absent").alias("action"),
            "old_month",
            "new_month",
            "order_status",
            PERSON,
            "delay_days",
            "total_order_value",
        )
    )


def compare_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the key metrics from two versions of the monthly aggregate, side by side."""
    count_cols = {
        "orders": "total_orders",
        "canceled": "canceled_orders",
        "customers": "unique_customers",
    }
    sides = ("old", "new")
    return (
        before.alias("old")
        .join(after.alias("new"), "year_month", "full")
        .select(
            "year_month",
            *(
                zero_if_null(f"{side}.{column}").alias(f"{side}_{name}")
                for name, column in count_cols.items()
                for side in sides
            ),
            *(F.col(f"{side}.gmv").alias(f"{side}_gmv") for side in sides),
        )
    )


def refresh_dim_customers(
    table: KeyedTable, raw: RawTables, change: ChangeBatch
) -> None:
    """Recompute and upsert persons who had or have a changed order, using their current orders."""
    persons = materialize(
        _get_order_persons(raw.customers, change.both_sides()), "touched_persons"
    )
    candidates = bloom_prefilter(raw.customers, persons, PERSON)
    customers = materialize(
        semi_join(candidates, persons, [PERSON]), "touched_customers"
    )

    # Bloom filter false positives match no customer, so the join drops them.
    def prefilter(orders: DataFrame) -> DataFrame:
        return bloom_prefilter(
            orders.select("order_id", "customer_id", PURCHASE), customers, "customer_id"
        )

    exported = prefilter(raw.orders)
    never_updated = exported.join(
        bloom_prefilter(change.applied, exported, "order_id"), "order_id", "anti"
    )
    before = never_updated.unionByName(prefilter(get_upserted_orders(change.applied)))
    unchanged = before.join(change.latest, "order_id", "anti")
    current = unchanged.unionByName(prefilter(get_upserted_orders(change.latest)))
    orders = materialize(current, "their_orders")
    table.upsert(
        build_dim_customers(
            customers, orders, bloom_prefilter(raw.items, orders, "order_id")
        )
    )


def _get_order_persons(customers: DataFrame, orders: DataFrame) -> DataFrame:
    return _get_order_customers(customers, orders).select(PERSON).distinct()


def flag_affected_persons(persons: DataFrame, raw: RawTables) -> DataFrame:
    """Add `was_affected`: whether the person has an updated order, in the export or currently."""
    exported = raw.orders.join(
        raw.updates.select("order_id").distinct(), "order_id", "left_semi"
    )
    changed = union_all(
        [exported, get_upserted_orders(get_latest_updates(raw.updates))]
    )
    affected = (
        _get_order_persons(raw.customers, changed)
        .toDF("owner")
        .withColumn("found", F.lit(True))
    )
    flagged = persons.join(affected, F.equal_null(PERSON, "owner"), "left")
    return flagged.select(*persons.columns, F.isnotnull("found").alias("was_affected"))


def update_order_fact(source: str, warehouse: Warehouse) -> PartitionedTable:
    """Build the order fact table if missing, apply all pending changes, and return it."""
    table = order_fact_table(warehouse)
    if not table.exists():
        table.replace(build_fact_orders(open_raw(warehouse.spark, source)))
    apply_feed(source, table, partial(refresh_fact_orders, table))
    return table


def update_monthly(source: str, warehouse: Warehouse) -> KeyedTable:
    """Update the order fact table, then refresh and return the monthly aggregate built on it."""
    facts = update_order_fact(source, warehouse)
    table = monthly_table(warehouse)
    if not table.exists():
        rebuild_monthly(warehouse, facts.commit().origin)
    refresh_monthly(warehouse)
    return table


def update_customers(source: str, warehouse: Warehouse) -> KeyedTable:
    """Build the customer dimension if missing, apply all pending changes, and return it."""
    raw = open_raw(warehouse.spark, source)
    table = customer_table(warehouse)
    if not table.exists():
        table.replace(build_dim_customers(raw.customers, raw.orders, raw.items))
    apply_feed(source, table, partial(refresh_dim_customers, table))
    return table


def incremental_fact_orders(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Update the order fact table and report the net change for each order in the feed."""
    raw = open_raw(spark, source)
    table = update_order_fact(source, Warehouse(spark, target))
    exported = raw.orders.join(
        raw.updates.select("order_id").distinct(), "order_id", "left_semi"
    )
    return describe_changes(raw.updates, assemble_order_facts(exported), table.read())


def restate_monthly(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Restate the monthly aggregate for late-arriving changes and compare old and new values."""
    warehouse = Warehouse(spark, target)
    table = update_monthly(source, warehouse)
    facts = order_fact_table(warehouse)
    base_commit = table.commit(table.commit().origin)
    base_fact_version = facts.commit().origin
    if base_commit.based_on == base_fact_version:
        return compare_months(table.read(base_commit.version), table.read())
    return compare_months(
        build_agg_order_monthly(facts.read(base_fact_version)), table.read()
    )


def incremental_dim_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Update the customer dimension and flag the persons affected by the change feed."""
    table = update_customers(source, Warehouse(spark, target))
    return flag_affected_persons(
        table.read().drop(*ADDRESS_COLUMNS), open_raw(spark, source)
    )


def feed_to_growth_report(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply the change feed to the stored star schema and report monthly growth."""
    warehouse = Warehouse(spark, target)
    steps = (
        partial(update, source, warehouse)
        for update in (update_monthly, update_customers)
    )
    monthly = run_concurrently(spark, steps)[0].read()
    growth = compute_mom_growth(monthly).select("year_month", *GROWTH_COLUMNS)
    return monthly.join(growth, "year_month").orderBy("month_start")
