"""Read raw tables from a source.

A source is either a directory with one exported `<name>.parquet` per table, or a warehouse whose
tables were ingested from CSV files.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import csv
from starloom.session import SKEW_SETTINGS, set_defaults
from starloom.sources import schemas
from starloom.sources.filesystem import Folder
from starloom.sources.schemas import ARRIVAL, RAW_PREFIX, TableSpec
from starloom.sources.warehouse import Warehouse


def _table_property(export: TableSpec, is_keyed: bool = False) -> property:
    def read_table(raw: "RawTables") -> DataFrame:
        return raw.read_latest(export) if is_keyed else raw.read(export)

    return property(read_table, doc=f"The rows of {export.name}.")


@dataclass(frozen=True)
class RawTables:
    """Lazy accessors for the raw tables. `read` returns all stored rows of a table.

    Jobs expect one row per order, customer, product and seller. Exports are already unique, but
    landed files may contain duplicates, so `read_latest` returns the latest row for each key.
    """

    read: Callable[[TableSpec], DataFrame]
    read_latest: Callable[[TableSpec], DataFrame]

    orders = _table_property(schemas.ORDERS, is_keyed=True)
    customers = _table_property(schemas.CUSTOMERS, is_keyed=True)
    products = _table_property(schemas.PRODUCTS, is_keyed=True)
    sellers = _table_property(schemas.SELLERS, is_keyed=True)
    items = _table_property(schemas.ITEMS)
    payments = _table_property(schemas.PAYMENTS)
    reviews = _table_property(schemas.REVIEWS)
    translations = _table_property(schemas.TRANSLATIONS)
    geolocation = _table_property(schemas.GEOLOCATION)
    updates = _table_property(schemas.UPDATES)


def open_raw(spark: SparkSession, source: str) -> RawTables:
    """Open a source with the declared schemas and apply the session defaults for data skew."""
    set_defaults(spark, SKEW_SETTINGS)
    if _is_warehouse(spark, source):
        return open_loaded(Warehouse(spark, source))
    read = partial(read_export, spark, source)
    return RawTables(read, read)


def open_loaded(warehouse: Warehouse) -> RawTables:
    """Open the raw tables in a warehouse, whether stored as strings or as typed columns."""
    set_defaults(warehouse.spark, SKEW_SETTINGS)

    def read(export: TableSpec) -> DataFrame:
        df = warehouse.table(export.name).read()
        return df.select(
            *(_cast_to_declared_type(df, *column) for column in export.columns.items())
        )

    def read_latest(export: TableSpec) -> DataFrame:
        df = warehouse.table(export.name).read()
        row = F.struct(
            ARRIVAL,
            *(_cast_to_declared_type(df, *column) for column in export.columns.items()),
        )
        grouped = df.select(row.alias("row")).groupBy(
            *(f"row.{name}" for name in export.grain)
        )
        latest = grouped.agg(F.max("row").alias("row"))
        return latest.select(
            *(n if n in export.grain else f"row.{n}" for n in export.columns)
        )

    return RawTables(read, read_latest)


def read_export(spark: SparkSession, source: str, export: TableSpec) -> DataFrame:
    """Read an exported table from a Parquet file or directory."""
    return spark.read.schema(export.ddl).parquet(f"{source}/{export.name}.parquet")


def get_stored_columns(
    spark: SparkSession, source: str, export: TableSpec
) -> list[str]:
    """Return the columns present in storage. Missing declared columns are read as null."""
    if _is_warehouse(spark, source):
        return Warehouse(spark, source).table(export.name).columns()
    return spark.read.parquet(f"{source}/{export.name}.parquet").columns


def _is_warehouse(spark: SparkSession, source: str) -> bool:
    names = Folder(spark, source).matching(f"{RAW_PREFIX}*")
    return bool(names) and not any(name.endswith(".parquet") for name in names)


def _cast_to_declared_type(df: DataFrame, name: str, sql_type: str) -> Column:
    stored_type = dict(df.dtypes).get(name)
    if stored_type == "string" and sql_type != "string":
        return csv.parse_cell(F.col(name), sql_type).alias(name)
    return (F.col(name) if stored_type else F.lit(None)).cast(sql_type).alias(name)
