"""Catalog views that let SQL users and dashboards query warehouse tables by name.

No data is copied, and querying the views does not require this library.
"""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from starloom.sources.tables import Table


def create_database(spark: SparkSession, database: str) -> None:
    """Create the database if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")


def create_or_replace_view(database: str, name: str, table: Table) -> None:
    """Create or replace the view `database.name` over the table's latest version."""
    commit = table.commit()
    columns = ", ".join(map(_quote_identifier, commit.struct.names))
    if commit.folders:
        query = f"SELECT {columns} FROM {_files(table, commit.folders)}"
    else:
        null_struct = f"from_json(NULL, {_quote_literal(commit.struct.json())})"
        query = f"SELECT blank.* FROM (SELECT {null_struct} AS blank) WHERE false"
    if commit.upserts:
        key_columns = [_quote_identifier(column) for column in commit.key]
        changes = _files(table, commit.upserts)
        join_condition = " AND ".join(
            f"stored.{column} <=> changed.{column}" for column in key_columns
        )
        version_rank = f"row_number() OVER (PARTITION BY {', '.join(key_columns)} ORDER BY _version DESC)"
        query = (
            f"SELECT * FROM ({query}) stored ANTI JOIN {changes} changed ON {join_condition} UNION ALL"
            f" SELECT {columns} FROM (SELECT *, {version_rank} AS _age FROM {changes})"
            " WHERE _age = 1 AND NOT _removed"
        )
    create_database(table.spark, database)
    table.spark.sql(
        f"CREATE OR REPLACE VIEW {_quote_identifier(database)}.{_quote_identifier(name)} AS {query}"
    )


def _files(table: Table, folders: Sequence[str]) -> str:
    pattern = _quote_identifier(f"{table.path}/{{{','.join(folders)}}}")
    return f"parquet.{pattern} WITH ('mergeSchema' = 'true', 'recursiveFileLookup' = 'true')"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
