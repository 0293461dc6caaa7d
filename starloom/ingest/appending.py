"""Append newly landed files to raw tables, conforming to each table's existing schema."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import csv
from starloom.ingest import staging, typed_tables
from starloom.ingest.text_tables import column_names, get_columns_by_table
from starloom.session import run_concurrently
from starloom.sources.schemas import ARRIVAL, RAW_TABLE_SPECS, RAW_PREFIX
from starloom.sources.tables import Table
from starloom.sources.warehouse import Warehouse


def filter_new_files(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the rows whose `file_id` has not been loaded into the warehouse yet."""
    loaded_files = warehouse.table(staging.LOADED_FILES)
    return (
        files.join(loaded_files.read(), "file_id", "left_anti")
        if loaded_files.exists()
        else files
    )


def append_records(records: DataFrame, warehouse: Warehouse, label: str) -> None:
    """Append records to their raw tables. A rerun with the same `label` skips completed writes.

    Values are cast to the target table's types, and records that fail the cast are quarantined.
    New tables and columns use the string type. The files are recorded in `loaded_files` last.
    """
    staged = staging.stage_records(records)
    columns_by_table = get_columns_by_table(staged)
    tables = {stem: warehouse.table(RAW_PREFIX + stem) for stem in columns_by_table}
    exprs_by_table = {
        stem: _build_row_and_reject_reason(tables[stem], stem, names)
        for stem, names in columns_by_table.items()
    }
    record_stem = F.when(~F.col("is_header"), F.col("table_name"))
    reject_reasons = (
        F.when(record_stem == stem, reason)
        for stem, (_, reason) in exprs_by_table.items()
    )
    validated = staged.withColumn(
        "reject_reason", F.coalesce("reject_reason", *reject_reasons)
    )

    append_steps = [
        partial(
            tables[stem].append,
            staging.get_accepted_records(validated, stem).select(*columns),
            label,
        )
        for stem, (columns, _) in exprs_by_table.items()
    ]
    quarantine_step = partial(
        warehouse.table(staging.QUARANTINE).append,
        staging.get_rejected_records(validated),
        label,
    )
    run_concurrently(warehouse.spark, [quarantine_step, *append_steps])
    warehouse.table(staging.LOADED_FILES).append(
        staging.build_loaded_file_entries(validated), label
    )


def _build_row_and_reject_reason(
    table: Table, stem: str, header_names: list[str]
) -> tuple[list[Column | str], Column]:
    """Build the expressions that cast a record to `table`'s schema and give its reject reason."""
    existing_schema = table.commit().struct if table.exists() else []
    column_types = {
        column.name: column.dataType.simpleString() for column in existing_schema
    }
    for spec in RAW_TABLE_SPECS:
        if spec.stem == stem and list(column_types) == [
            "file_id",
            *spec.columns,
            ARRIVAL,
        ]:
            return typed_tables.typed_row(spec), typed_tables.first_schema_violation(
                spec
            )

    columns, reject_reasons = [], []
    for name, column in column_names(header_names, list(column_types)).items():
        text = csv.filled(csv.cell_named(name))
        sql_type = column_types.get(column, "string")
        value = csv.cast_text(text, sql_type)
        columns.append(value.alias(column))
        if sql_type != "string":
            reject_reasons.append(
                F.when(
                    text.isNotNull() & value.isNull(),
                    typed_tables.REJECT_REASONS_BY_TYPE[sql_type],
                )
            )
    return [*columns, ARRIVAL], F.coalesce(*reject_reasons, F.lit(None))
