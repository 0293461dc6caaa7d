"""Load landed files without a declared schema, creating one table per file name."""

import zlib
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import csv
from starloom.functions.measures import zero_if_null
from starloom.ingest import staging
from starloom.ingest.inspection import infer_types
from starloom.session import materialize, run_concurrently
from starloom.sources.landing import open_landing
from starloom.sources.schemas import ARRIVAL, RAW_PREFIX
from starloom.sources.warehouse import Warehouse


def get_columns_by_table(staged: DataFrame) -> dict[str, list[str]]:
    """Map each staged table to all header names in its files, ordered by average position."""
    positions = (
        _header_names(staged)
        .groupBy("table_name", "name")
        .agg(F.avg("place").alias("place"))
    )
    columns_by_table: dict[str, list[str]] = {}
    for stem, _, name in sorted(
        positions.select("table_name", "place", "name").collect()
    ):
        columns_by_table.setdefault(stem, []).append(name)
    return columns_by_table


def column_names(
    header_names: Sequence[str], existing_columns: Sequence[str] = ()
) -> dict[str, str]:
    """Map header names to column names for a table that may already have `existing_columns`.

    Spark column names are case-insensitive, so if two differ only by case, the later gets a suffix.
    """
    canonical_names = {name.lower(): name for name in existing_columns}
    columns = {}
    for name in header_names:
        lower_name = name.lower()
        is_available = (
            lower_name not in ("", ARRIVAL)
            and canonical_names.setdefault(lower_name, name) == name
        )
        columns[name] = (
            name if is_available else f"{name}_{zlib.crc32(name.encode()):08x}"
        )
    return columns


def write_tables(
    staged: DataFrame,
    warehouse: Warehouse,
    column_types: Mapping[tuple[str, str], str] | None = None,
) -> None:
    """Overwrite each stem's raw table with its valid records, and quarantine the rest.

    Columns are strings unless `column_types` maps each (stem, header name) to a type that fits all
    its values. All file names and headers are resolved before any table is written.
    """
    columns_by_table = get_columns_by_table(staged)

    def build_column(stem: str, name: str) -> Column:
        text = csv.filled(csv.cell_named(name))
        return csv.cast_text(text, column_types[stem, name]) if column_types else text

    def load_table(stem: str) -> None:
        table = warehouse.table(RAW_PREFIX + stem)
        columns = column_names(columns_by_table[stem], table.columns())
        exprs = (
            build_column(stem, name).alias(column) for name, column in columns.items()
        )
        table.replace(
            staging.get_accepted_records(staged, stem).select(*exprs, ARRIVAL)
        )

    load_steps = [partial(load_table, stem) for stem in columns_by_table]
    run_concurrently(
        warehouse.spark,
        [
            *staging.build_audit_write_steps(staged, warehouse, columns_by_table),
            *load_steps,
        ],
    )


def report_tables(staged: DataFrame) -> DataFrame:
    """Count the files, columns, loaded rows, rejected rows and null cells of each table."""
    column_counts = _header_names(staged).groupBy("table_name")
    column_counts = column_counts.agg(F.count_distinct("name").alias("column_count"))
    filled_cells = F.size(F.filter("cells", lambda cell: csv.filled(cell).isNotNull()))
    counts = staged.groupBy("table_name").agg(
        F.count_if("is_header").alias("file_count"),
        *staging.outcome_counts(),
        zero_if_null(F.sum(F.when(staging.is_accepted(), filled_cells))).alias(
            "filled_cells"
        ),
    )
    null_cells = F.col("rows_loaded") * F.col("column_count") - F.col("filled_cells")
    return counts.join(column_counts, "table_name").select(
        "table_name",
        "file_count",
        "column_count",
        "rows_loaded",
        "rows_rejected",
        null_cells.alias("null_cells"),
    )


def _header_names(staged: DataFrame) -> DataFrame:
    headers = staged.filter("is_header")
    return headers.select("table_name", F.posexplode("header").alias("place", "name"))


def load_csv_folders(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite one raw table per file name with the landed records, and return a load report."""
    staged = staging.stage_records(open_landing(spark, source).records)
    write_tables(staged, Warehouse(spark, target))
    return report_tables(staged)


def load_detected_tables(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load one raw table per file name with inferred types, and report row counts and schemas."""
    staged = staging.stage_records(open_landing(spark, source).records)
    inferred = materialize(infer_types(staged), "detected_types")
    column_types = {
        (row.table_name, row.column_name): row.inferred_type
        for row in inferred.collect()
    }
    write_tables(staged, Warehouse(spark, target), column_types)
    columns = F.sort_array(
        F.collect_list(F.concat_ws(" ", "column_name", "inferred_type"))
    )
    schemas = inferred.groupBy("table_name").agg(
        F.array_join(columns, ", ").alias("column_types")
    )
    return (
        staged.groupBy("table_name")
        .agg(*staging.outcome_counts())
        .join(schemas, "table_name")
    )
