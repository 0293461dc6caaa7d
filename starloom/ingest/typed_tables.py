"""Load landed files using their declared schemas, and quarantine invalid records."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import csv
from starloom.ingest import staging
from starloom.operators.joins import union_all
from starloom.session import run_concurrently
from starloom.sources.landing import Landing, open_landing, file_stem
from starloom.sources.schemas import (
    ARRIVAL,
    ORDERS,
    RAW_TABLE_SPECS,
    REVIEWS,
    TableSpec,
)
from starloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

LOAD_REPORT = "load_report"
REJECT_REASONS_BY_TYPE = {
    "timestamp": "bad_timestamp",
    "double": "bad_number",
    "bigint": "bad_integer",
}


class NoKnownFilesError(ValueError):
    """Raised when there are files to load, but no file name matches a declared raw table."""


def typed_columns(spec: TableSpec, strict: bool = False) -> list[Column]:
    """Parse a record's cells into the declared columns, ignoring undeclared ones."""
    return [
        csv.parse_cell(csv.cell_named(name), sql_type, signed=strict).alias(name)
        for name, sql_type in spec.columns.items()
    ]


def typed_row(spec: TableSpec, strict: bool = False) -> list[Column | str]:
    """Return the select expressions that convert a record to a row of its declared table."""
    return ["file_id", *typed_columns(spec, strict), ARRIVAL]


def first_schema_violation(spec: TableSpec, strict: bool = False) -> Column:
    """Return the reject reason for a record's first schema violation, or null if it is valid.

    An unparseable timestamp or amount would silently change lateness or revenue, so it is always
    rejected. An unparseable integer, such as a line number or a score, just becomes null unless
    `strict` is set. Strict mode also requires every column of a required key to be non-empty.
    """
    required_columns = (
        [spec.required, *(spec.grain if strict else ())] if spec.required else []
    )
    violations = {
        f"missing_{name}": csv.filled(csv.cell_named(name)).isNull()
        for name in required_columns
    }
    for sql_type, reason in REJECT_REASONS_BY_TYPE.items():
        names = [
            name
            for name, declared_type in spec.columns.items()
            if declared_type == sql_type
        ]
        if names and (strict or sql_type != "bigint"):
            violations[reason] = _any_unparseable(names, sql_type)
    return F.coalesce(
        *(F.when(condition, reason) for reason, condition in violations.items()),
        F.lit(None),
    )


def _any_unparseable(names: Sequence[str], sql_type: str) -> Column:
    def is_unparseable(cell: Column) -> Column:
        return (
            csv.parse_cell(cell, sql_type, signed=True).isNull()
            & csv.filled(cell).isNotNull()
        )

    return F.exists(F.array(*map(csv.cell_named, names)), is_unparseable)


def stage_typed(
    records: DataFrame, specs: Sequence[TableSpec], strict: bool = False
) -> DataFrame:
    """Validate and stage the records for `specs`, keeping only the headers of other files."""
    table_name = F.col("table_name")
    reject_reasons = (
        F.when(table_name == spec.stem, first_schema_violation(spec, strict))
        for spec in specs
    )
    should_stage = table_name.isin([spec.stem for spec in specs]) | F.col("is_header")
    return staging.stage_records(
        records.filter(should_stage), F.coalesce(*reject_reasons)
    )


def replace_typed_tables(
    staged: DataFrame,
    warehouse: Warehouse,
    specs: Sequence[TableSpec],
    strict: bool = False,
) -> None:
    """Overwrite the tables in `specs` with their valid records, and quarantine the rest."""

    def load_table(spec: TableSpec) -> None:
        valid_df = staging.get_accepted_records(staged, spec.stem).select(
            *typed_row(spec, strict)
        )
        warehouse.table(spec.name).replace(valid_df)

    audit_steps = staging.build_audit_write_steps(
        staged, warehouse, [spec.stem for spec in specs]
    )
    run_concurrently(
        warehouse.spark, [*audit_steps, *(partial(load_table, spec) for spec in specs)]
    )


def load_typed_tables(
    landing: Landing,
    warehouse: Warehouse,
    specs: Sequence[TableSpec],
    run_id: str | None = None,
) -> None:
    """Overwrite the tables in `specs` and their quarantine and load report entries.

    A table without files is left unchanged, or created empty if missing. Stems that match no
    declared table are logged; if all stems are unmatched, the load fails without writing. The
    report is written last, so a restart with the same `run_id` can skip a completed load.
    """
    report = warehouse.table(LOAD_REPORT)
    if report.has_applied(run_id):
        return
    staged = stage_typed(landing.records, specs)
    matched_tables = _declared_tables(staged)
    specs_to_load = [
        spec
        for spec in specs
        if spec.stem in matched_tables or not warehouse.table(spec.name).exists()
    ]
    replace_typed_tables(staged, warehouse, specs_to_load)

    stems = [spec.stem for spec in specs_to_load]
    entries = union_all([staged, staging.build_table_names_df(warehouse.spark, stems)])
    by_table = entries.filter(F.col("table_name").isin(stems)).groupBy("table_name")
    staging.replace_entries(
        report, stems, by_table.agg(*staging.outcome_counts()), run_id
    )


def _declared_tables(staged: DataFrame) -> set[str]:
    headers = staged.filter("is_header").select(file_stem("file_name"), "table_name")
    table_by_stem = dict(headers.distinct().collect())
    matched_tables = {spec.stem for spec in RAW_TABLE_SPECS} & set(
        table_by_stem.values()
    )
    unmatched_stems = ", ".join(
        sorted(
            stem for stem in table_by_stem if table_by_stem[stem] not in matched_tables
        )
    )
    if unmatched_stems and not matched_tables:
        raise NoKnownFilesError(
            f"No raw table takes the stems {unmatched_stems}; pass a mapping."
        )
    if unmatched_stems:
        logger.warning(
            "No raw table takes the files with these stems: %s", unmatched_stems
        )
    return matched_tables


def load_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load all declared raw tables from the landed files, and count loaded and rejected rows."""
    warehouse = Warehouse(spark, target)
    load_typed_tables(
        open_landing(spark, source).mapped(mapping), warehouse, RAW_TABLE_SPECS
    )
    return warehouse.table(LOAD_REPORT).read()


def load_orders_validated(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load valid orders and quarantine invalid ones; return both, with any reject reasons."""
    warehouse = Warehouse(spark, target)
    load_typed_tables(open_landing(spark, source), warehouse, [ORDERS])
    quarantine = warehouse.table(staging.QUARANTINE).read()
    rejected_orders = quarantine.filter(F.col("table_name") == ORDERS.stem)
    return union_all(
        [
            warehouse.table(ORDERS.name).read().drop(ARRIVAL),
            rejected_orders.select("file_id", *typed_columns(ORDERS), "reject_reason"),
        ]
    )


def load_reviews_text(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the landed reviews, preserving their text exactly, including line breaks.

    The text is the priority, so an invalid score or timestamp becomes null and the review is kept.
    """
    records = open_landing(spark, source).records.filter(
        F.col("table_name") == REVIEWS.stem
    )
    warehouse = Warehouse(spark, target)
    replace_typed_tables(staging.stage_records(records), warehouse, [REVIEWS])
    reviews = warehouse.table(REVIEWS.name).read()
    return reviews.drop("review_creation_date", "review_answer_timestamp", ARRIVAL)
