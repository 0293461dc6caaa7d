"""Rebuild the full star schema from raw tables, or end to end from landing files.

Each table is replaced in one atomic commit, so an interrupted run never leaves it partially
written, and reruns are idempotent. A rerun with the same `run_id` also skips completed tables.
"""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.ingest.typed_tables import load_typed_tables
from starloom.operators.joins import union_all
from starloom.session import run_concurrently
from starloom.sources.landing import open_landing
from starloom.sources.raw import RawTables, open_loaded, open_raw, get_stored_columns
from starloom.sources.schemas import RAW_TABLE_SPECS, TableSpec
from starloom.sources.warehouse import Warehouse
from starloom.star import dimensions
from starloom.star.calendar import (
    FIRST_DAY,
    LAST_DAY,
    build_dim_date,
    generate_calendar_days,
)
from starloom.star.facts import build_fact_order_items, build_fact_orders
from starloom.star.monthly import mom_revenue_growth, rebuild_monthly
from starloom.star.stored import customer_table, order_fact_table

# Maps each star schema table to its sales value column, if it has one.
STAR_TABLES = {
    "dim_date": None,
    "dim_customers": "lifetime_value",
    "dim_products": None,
    "dim_sellers": None,
    "dim_geolocation": None,
    "fact_orders": "total_order_value",
    "fact_order_items": "total_item_value",
    "agg_order_monthly": "gmv",
}

# Columns declared in the raw schemas but not used by the star schema.
UNUSED_COLUMNS = {
    "payment_sequential",
    "review_id",
    "review_comment_title",
    "review_comment_message",
    "review_creation_date",
    "review_answer_timestamp",
}


class MissingColumnsError(ValueError):
    """Raised when a raw table is missing columns that would otherwise be silently read as null."""


def check_raw_columns(spark: SparkSession, source: str) -> None:
    """Validate the raw tables, raising a single error that lists all missing required columns."""

    def find_missing(spec: TableSpec) -> list[str]:
        present_or_unused = {*get_stored_columns(spark, source, spec), *UNUSED_COLUMNS}
        return [
            f"{spec.name}.{name}"
            for name in spec.columns
            if name not in present_or_unused
        ]

    results = run_concurrently(
        spark, [partial(find_missing, spec) for spec in RAW_TABLE_SPECS]
    )
    missing = [name for names in results for name in names]
    if missing:
        raise MissingColumnsError(f"Missing columns in {source}: {', '.join(missing)}")


def rebuild_star(
    raw: RawTables,
    days: DataFrame,
    warehouse: Warehouse,
    run_id: str | None = None,
    every_record: bool = False,
) -> None:
    """Replace all star schema tables, writing independent tables concurrently."""

    def write_order_tables() -> None:
        facts = order_fact_table(warehouse)
        facts.replace(build_fact_orders(raw, every_record), run_id)
        rebuild_monthly(warehouse, facts.version(), run_id)

    def write_customers() -> None:
        dim_customers = dimensions.build_dim_customers(
            raw.customers, raw.orders, raw.items
        )
        customer_table(warehouse).replace(dim_customers, run_id)

    items = raw.items
    products = raw.products
    translations = raw.translations
    sellers = raw.sellers
    other_tables = {
        "fact_order_items": build_fact_order_items(
            items, products, translations, sellers
        ),
        "dim_geolocation": dimensions.build_dim_geolocation(raw.geolocation),
        "dim_products": dimensions.build_dim_products(products, translations),
        "dim_sellers": dimensions.build_dim_sellers(sellers),
        "dim_date": build_dim_date(days),
    }
    steps = [
        partial(warehouse.table(name).replace, df, run_id)
        for name, df in other_tables.items()
    ]
    run_concurrently(warehouse.spark, [write_order_tables, write_customers, *steps])


def build_manifest(warehouse: Warehouse, tables: Mapping[str, str | None]) -> DataFrame:
    """Return each table's row count and the sum of its value column, if one is given."""
    return union_all(
        warehouse.table(name)
        .read()
        .select(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            (F.sum(value_col) if value_col else F.lit(None).cast("double")).alias(
                "value_total"
            ),
        )
        for name, value_col in tables.items()
    )


def load_or_build_star(source: str, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the star schema tables by name, rebuilding them from `source` if any is missing."""
    if not all(warehouse.table(name).exists() for name in STAR_TABLES):
        full_refresh(warehouse.spark, source, warehouse.path)
    return {name: warehouse.table(name).read() for name in STAR_TABLES}


def full_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_id: str | None = None,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Validate the raw tables, rebuild the star schema, and return a manifest of its tables."""
    check_raw_columns(spark, source)
    warehouse = Warehouse(spark, target)
    days = generate_calendar_days(spark, first_day, last_day)
    rebuild_star(open_raw(spark, source), days, warehouse, run_id)
    return build_manifest(warehouse, STAR_TABLES)


def csv_to_growth_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_id: str | None = None,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load and validate the landing files, rebuild the star schema, and report monthly growth.

    Duplicate orders are kept in the order fact and the report, but deduplicated to the last record
    sent in the customer dimension; `star_integrity` reports such orders. For files that aren't
    named after their raw tables, `mapping` maps each file stem to its table.
    """
    warehouse = Warehouse(spark, target)
    load_typed_tables(
        open_landing(spark, source).mapped(mapping), warehouse, RAW_TABLE_SPECS, run_id
    )
    days = generate_calendar_days(spark, first_day, last_day)
    rebuild_star(open_loaded(warehouse), days, warehouse, run_id, every_record=True)
    return mom_revenue_growth(spark, source, warehouse.path)
