"""Shared staging logic: read files once, validate their records and partition them by table."""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import materialize
from starloom.sources.tables import Table
from starloom.sources.warehouse import Warehouse

QUARANTINE = "quarantine"
LOADED_FILES = "loaded_files"


def has_extra_fields() -> Column:
    """Check whether a record has more fields than its header, so they can't be mapped to columns."""
    return F.size("cells") > F.size("header")


def is_accepted() -> Column:
    """Check whether a staged record is a data row that passed validation."""
    return ~F.col("is_header") & F.isnull("reject_reason")


def stage_records(
    records: DataFrame, extra_reject_reason: Column | None = None
) -> DataFrame:
    """Materialize records with a `reject_reason`, partitioned so each table reads only its own."""
    reject_reason = F.when(has_extra_fields(), "surplus_fields").otherwise(
        extra_reject_reason
    )
    validated = records.withColumn(
        "reject_reason", F.when(~F.col("is_header"), reject_reason)
    )
    return materialize(validated, "landed_records", partition_by="table_name")


def get_accepted_records(staged: DataFrame, stem: str) -> DataFrame:
    """Return the valid records for one table."""
    return staged.filter((F.col("table_name") == stem) & is_accepted())


def get_rejected_records(staged: DataFrame) -> DataFrame:
    """Return rejected records with their source file, reject reason, and raw header and cells."""
    return staged.filter(F.isnotnull("reject_reason")).drop("is_header")


def replace_entries(
    log: Table, stems: Collection[str], entries: DataFrame, label: str | None = None
) -> None:
    """Overwrite the quarantine or report entries for `stems`, preserving those of other tables."""
    if log.exists():
        entries = entries.unionByName(
            log.read().filter(~F.col("table_name").isin(list(stems)))
        )
    log.replace(entries, label)


def outcome_counts() -> list[Column]:
    """Return the `rows_loaded` and `rows_rejected` aggregates for staged records."""
    return [
        F.count_if(is_accepted()).alias("rows_loaded"),
        F.count("reject_reason").alias("rows_rejected"),
    ]


def build_loaded_file_entries(staged: DataFrame) -> DataFrame:
    """Build the `loaded_files` entries that streams use to skip files ingested by any load."""
    return staged.groupBy("file_id", "folder", "table_name").agg(*outcome_counts())


def build_audit_write_steps(
    staged: DataFrame, warehouse: Warehouse, stems: Collection[str]
) -> list[Callable[[], None]]:
    """Build the steps that refresh the quarantine and `loaded_files` for overwritten tables."""
    records = staged.filter(F.col("table_name").isin(list(stems)))
    audit_entries = {
        QUARANTINE: get_rejected_records(records),
        LOADED_FILES: build_loaded_file_entries(records),
    }
    return [
        partial(replace_entries, warehouse.table(name), stems, df)
        for name, df in audit_entries.items()
    ]


def table_names(staged: DataFrame) -> set[str | None]:
    """Return the names of the tables that have staged files."""
    return {name for (name,) in staged.select("table_name").distinct().collect()}


def build_table_names_df(spark: SparkSession, stems: list[str]) -> DataFrame:
    """Build one row per `table_name`, so that reports can include tables without files."""
    names = F.explode(F.lit(stems).cast("array<string>")).alias("table_name")
    return spark.range(0, 1, numPartitions=1).select(names)
