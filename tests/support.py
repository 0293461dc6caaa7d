"""Test helpers for writing source folders and comparing results."""

import math
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from starloom import crosscheck
from starloom.sources import schemas
from starloom.sources.filesystem import Folder

EXPORTS = {
    spec.name: spec
    for spec in (*schemas.RAW_TABLE_SPECS, schemas.UPDATES, schemas.LANDING_FILES)
}
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(text: str | None) -> datetime | None:
    """Parse an ISO 8601 string as a UTC datetime, passing None through."""
    return text and datetime.fromisoformat(text).replace(tzinfo=UTC)


def append_parquet_file(folder: Path, table: str, rows: Iterable[dict]) -> None:
    """Append one Parquet file to a table in a source folder. Omitted columns are null."""
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in EXPORTS[table].columns.items()}
    )
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(list(rows), schema), table_dir / name)


def write_source(folder: Path, **tables: Iterable[dict]) -> str:
    """Write a source folder and return its path. Omitted tables are written empty."""
    for name in EXPORTS:
        append_parquet_file(folder, name, tables.pop(name, []))
    assert not tables
    return str(folder)


def read_source(source: str) -> dict[str, list[dict]]:
    """Read all tables in a source folder, keyed by table name."""
    return {
        name: pq.read_table(f"{source}/{name}.parquet").to_pylist() for name in EXPORTS
    }


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def index_by(key: str, rows: DataFrame | list[dict]) -> dict:
    """Index rows by the `key` column, which must be unique."""
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def run_sql(source: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the tables in a source folder."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for name in EXPORTS:
            connection.register(name, pq.read_table(f"{source}/{name}.parquet"))
        return connection.sql(statement).to_arrow_table()


def query_with_shared_sql(source: str, query: str) -> list[dict]:
    """Run a DuckDB query with the shared cross-check CTEs in scope and return its rows."""
    return run_sql(source, crosscheck.with_shared_ctes(query)).to_pylist()


def assert_matches_sql(result_df: DataFrame, job: str, source: str) -> None:
    expected = run_sql(source, crosscheck.load_job_sql(job))
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected.to_pylist())


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that rows match in any order, allowing floating-point error from summation order."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for row, expected_row in zip(actual, expected):
        matches = row.keys() == expected_row.keys() and all(
            _values_match(row[c], expected_row[c]) for c in expected_row
        )
        assert matches, f"got {row}, expected {expected_row}"


@contextmanager
def settings(spark: SparkSession, chosen: Mapping[str, str]):
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in chosen}
    for name, value in chosen.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopping_at(table: str):
    """Inject a failure after a job writes a table's files but before it commits them."""
    original_publish = Folder.publish_text

    def publish_or_fail(folder: Folder, name: str, text: str) -> None:
        if folder.address().endswith(f"/{table}"):
            raise InterruptedError("stopped on purpose")
        original_publish(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(Folder, "publish_text", publish_or_fail)
        yield


def _sort_key(row: dict) -> tuple:
    fields = [(name, row[name]) for name in sorted(row)]
    non_float_fields = [
        (name, str(value)) for name, value in fields if not isinstance(value, float)
    ]
    return non_float_fields, [
        round(value, 4) for _, value in fields if isinstance(value, float)
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-8)
    return actual == expected
