"""Audit landed files and infer their schemas without loading them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import csv
from starloom.ingest.staging import has_extra_fields
from starloom.sources.landing import open_landing
from starloom.sources.schemas import RAW_TABLE_SPECS

# A leading zero indicates a code, such as a zip prefix, that a numeric cast would corrupt.
INTEGER = r"-?(?:0|[1-9][0-9]{0,17})"

CELL_KINDS = ("integer", "decimal", "timestamp")


def audit_files(files: DataFrame) -> DataFrame:
    """Validate each file's name and header, and list its missing and extra columns."""
    expected_columns = F.coalesce(
        *(
            F.when(F.col("table_name") == spec.stem, F.lit(list(spec.columns)))
            for spec in RAW_TABLE_SPECS
        )
    )
    missing = F.array_except(expected_columns, "header")
    extra = F.array_except("header", expected_columns)
    verdict = (
        F.when(F.isnull("table_name"), "skipped")
        .when(expected_columns.isNull(), "unknown_table")
        .when(F.size(missing) > 0, "missing_columns")
        .otherwise("ok")
    )

    def format_names(names: Column) -> Column:
        return F.when(F.size(names) > 0, F.array_join(F.sort_array(names), ","))

    return files.select(
        "file_id",
        "table_name",
        verdict.alias("verdict"),
        format_names(missing).alias("missing_columns"),
        format_names(extra).alias("extra_columns"),
    )


def infer_types(records: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each column's non-empty cells, with counts per type."""
    named_cells = F.inline(F.arrays_zip("header", "cells")).alias("column_name", "cell")
    cells = records.filter(~has_extra_fields()).select(
        "table_name", "is_header", named_cells
    )
    cell = F.col("cell")
    kind = (
        F.when(F.col("is_header") | csv.filled(cell).isNull(), None)
        .when(cell.rlike(rf"\A{INTEGER}\z"), "integer")
        .when(cell.rlike(rf"\A{INTEGER}\.[0-9]++\z"), "decimal")
        .when(csv.parse_cell(cell, "timestamp").isNotNull(), "timestamp")
        .otherwise("text")
    )
    non_empty_count = F.count("kind")
    kind_counts = {name: F.count_if(F.col("kind") == name) for name in CELL_KINDS}
    inferred_type = (
        F.when(non_empty_count == 0, "string")
        .when(non_empty_count == kind_counts["integer"], "bigint")
        .when(
            non_empty_count == kind_counts["integer"] + kind_counts["decimal"], "double"
        )
        .when(non_empty_count == kind_counts["timestamp"], "timestamp")
        .otherwise("string")
    )
    by_column = cells.withColumn("kind", kind).groupBy("table_name", "column_name")
    return by_column.agg(
        inferred_type.alias("inferred_type"),
        non_empty_count.alias("filled_cells"),
        *(kind_counts[name].alias(f"{name}_cells") for name in CELL_KINDS),
    )


def landing_file_audit(spark: SparkSession, source: str) -> DataFrame:
    """Check each landed file's name and header against the declared schemas without loading it."""
    return audit_files(open_landing(spark, source).files)


def infer_csv_schemas(spark: SparkSession, source: str) -> DataFrame:
    """Infer the column types of the landed files from a full scan rather than a sample."""
    return infer_types(open_landing(spark, source).records)
