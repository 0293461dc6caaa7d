"""Grain checks, referential integrity checks and column profiling for all raw tables."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.measures import zero_if_null
from starloom.operators.joins import union_all
from starloom.sources import schemas
from starloom.sources.raw import RawTables, open_raw
from starloom.sources.schemas import RAW_TABLE_SPECS, TableSpec


class ForeignKey(NamedTuple):
    """A column in `child` that references the key of `parent`."""

    child: TableSpec
    column: str
    parent: TableSpec


FOREIGN_KEYS = {
    "orders_customers": ForeignKey(schemas.ORDERS, "customer_id", schemas.CUSTOMERS),
    "items_orders": ForeignKey(schemas.ITEMS, "order_id", schemas.ORDERS),
    "payments_orders": ForeignKey(schemas.PAYMENTS, "order_id", schemas.ORDERS),
    "reviews_orders": ForeignKey(schemas.REVIEWS, "order_id", schemas.ORDERS),
    "items_products": ForeignKey(schemas.ITEMS, "product_id", schemas.PRODUCTS),
    "items_sellers": ForeignKey(schemas.ITEMS, "seller_id", schemas.SELLERS),
    "products_translation": ForeignKey(
        schemas.PRODUCTS, "product_category_name", schemas.TRANSLATIONS
    ),
    "customers_geolocation": ForeignKey(
        schemas.CUSTOMERS, "customer_zip_code_prefix", schemas.GEOLOCATION
    ),
    "sellers_geolocation": ForeignKey(
        schemas.SELLERS, "seller_zip_code_prefix", schemas.GEOLOCATION
    ),
}


def _count_rows_where(condition: Column) -> Column:
    """Sum the pre-aggregated `rows` counts where `condition` is true."""
    return zero_if_null(F.sum(F.when(condition, F.col("rows"))))


def audit_grain(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return a one-row summary of a table's duplicate keys and those with conflicting rows.

    Rows are compared by a 64-bit hash to avoid shuffling long strings.
    """
    # xxhash64 skips nulls, so add null flags to distinguish ('a', null) from (null, 'a').
    row_hash = F.xxhash64(*spec.columns, *map(F.isnull, spec.columns))
    key_counts = df.groupBy(*spec.grain).agg(
        F.count("*").alias("rows"), (F.min(row_hash) != F.max(row_hash)).alias("differ")
    )
    return key_counts.select(
        F.lit(spec.name).alias("table_name"),
        zero_if_null(F.sum("rows")).alias("row_count"),
        F.count("*").alias("distinct_keys"),
        F.count_if(F.col("rows") > 1).alias("repeated_keys"),
        F.count_if("differ").alias("conflicting_keys"),
        zero_if_null(F.max("rows")).alias("max_rows_per_key"),
    )


def audit_foreign_key(raw: RawTables, name: str) -> DataFrame:
    """Return a one-row summary of the child rows whose foreign key is null or unmatched."""
    child, column, parent = FOREIGN_KEYS[name]
    (parent_key,) = parent.grain
    # Aggregating both sides together takes a single shuffle and avoids join fan-out.
    tagged_keys = [
        raw.read(child).select(
            F.col(column).alias("key"), F.lit(True).alias("is_child")
        ),
        raw.read(parent).select(
            F.col(parent_key).alias("key"), F.lit(False).alias("is_child")
        ),
    ]
    key_counts = (
        union_all(tagged_keys)
        .groupBy("key")
        .agg(
            F.count_if("is_child").alias("rows"),
            F.every("is_child").alias("lacks_parent"),
        )
    )
    is_unmatched = F.isnotnull("key") & F.col("lacks_parent")
    return key_counts.select(
        F.lit(name).alias("link"),
        zero_if_null(F.sum("rows")).alias("child_rows"),
        _count_rows_where(F.isnull("key")).alias("null_keys"),
        _count_rows_where(is_unmatched).alias("unmatched_rows"),
        F.count_if(is_unmatched).alias("unmatched_keys"),
    )


def _typed_stack_args(position: int, name: str, sql_type: str) -> str:
    """Build `stack` arguments that route a value to its type's column, avoiding a string cast."""
    args_by_type = {
        "string": f"{name}, NULL, NULL",
        "bigint": f"NULL, {name}, NULL",
        "timestamp": f"NULL, unix_micros({name}), NULL",
        "double": f"NULL, NULL, {name}",
    }
    return f"{position}, {args_by_type[sql_type]}"


def profile_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Profile a table in a single scan, returning one row of exact counts per column."""
    stack_args = ", ".join(
        _typed_stack_args(position, name, sql_type)
        for position, (name, sql_type) in enumerate(spec.columns.items())
    )
    value_cols = ("text", "whole", "real")
    value_counts = (
        df.selectExpr(
            f"stack({len(spec.columns)}, {stack_args}) AS (id, {', '.join(value_cols)})"
        )
        .groupBy("id", *value_cols)
        .agg(F.count("*").alias("rows"))
    )
    # Add a placeholder row with no count per column so empty tables still appear in the profile.
    column_ids = df.sparkSession.range(0, len(spec.columns), numPartitions=1)
    is_null = F.isnull("text") & F.isnull("whole") & F.isnull("real")
    metrics = {
        "row_count": zero_if_null(F.sum("rows")),
        "null_count": _count_rows_where(is_null),
        "blank_count": _count_rows_where(F.col("text").rlike(r"\A[ \t\r\n]*+\z")),
        "distinct_count": F.count_if(~is_null),
        "top_count": zero_if_null(F.max(F.when(~is_null, F.col("rows")))),
    }
    profile = (
        union_all([value_counts, column_ids])
        .groupBy("id")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    return profile.select(
        F.lit(spec.name).alias("table_name"),
        F.lit(list(spec.columns))[F.col("id")].alias("column_name"),
        *metrics,
    )


def grain_audit(spark: SparkSession, source: str) -> DataFrame:
    """Check each raw table for duplicate keys, which would cause join fan-out."""
    raw = open_raw(spark, source)
    return union_all(audit_grain(raw.read(spec), spec) for spec in RAW_TABLE_SPECS)


def broken_references(spark: SparkSession, source: str) -> DataFrame:
    """Count the orphan rows for each foreign key between raw tables."""
    raw = open_raw(spark, source)
    return union_all(audit_foreign_key(raw, name) for name in FOREIGN_KEYS)


def raw_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Report null, blank, distinct and most-frequent-value counts for every raw column."""
    raw = open_raw(spark, source)
    return union_all(profile_columns(raw.read(spec), spec) for spec in RAW_TABLE_SPECS)
