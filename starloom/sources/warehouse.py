"""Manage the tables in a warehouse directory."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import new_shared_path
from starloom.sources.catalog import create_database, create_or_replace_view
from starloom.sources.filesystem import Folder
from starloom.sources.tables import KeyedTable, PartitionedTable, Table

# Number of hash buckets for keyed tables that have no natural partition column.
KEY_BUCKETS = 8
# Directory with an empty marker file for each database that exposes the tables as views.
DATABASES = "databases"


class Warehouse:
    """A directory of tables. `target` defaults to a new path in the cluster's shared storage."""

    def __init__(self, spark: SparkSession, target: str | None = None):
        self.spark = spark
        self._folder = Folder(spark, target or new_shared_path(spark, "warehouse"))
        self.path = self._folder.address()

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return self._open(Table, name)

    def partitioned_table(self, name: str, partition: Column) -> PartitionedTable:
        """Return a handle to the named table, partitioned by `partition`."""
        return self._open(PartitionedTable, name, partition)

    def keyed_table(
        self, name: str, *key: str, partition: Column | None = None
    ) -> KeyedTable:
        """Return a table handle for upserts on `key`. The key must determine `partition`."""
        if partition is None:
            partition = F.pmod(F.xxhash64(*key), F.lit(KEY_BUCKETS))
        return self._open(KeyedTable, name, partition, key)

    def table_names(self) -> list[str]:
        """Return the names of all committed tables."""
        return [
            name for name in self._folder.matching("*") if self.table(name).exists()
        ]

    def publish(self, name: str, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite a table with `df` and return the stored data."""
        table = self.table(name)
        table.replace(df, label)
        return table.read()

    def register_views(self, database: str) -> list[str]:
        """Register each table as a view in `database` and return the qualified view names.

        The registration is persisted in the warehouse. Every later commit, from any job or
        running stream, creates or refreshes the view for its table.
        """
        create_database(self.spark, database)
        if not self._folder.holds(f"{DATABASES}/{database}.views"):
            self._folder.publish_text(f"{DATABASES}/{database}.views", "")
        names = self.table_names()
        for name in names:
            create_or_replace_view(database, name, self.table(name))
        return [f"{database}.{name}" for name in names]

    def _open(self, table_cls: type[Table], name: str, *args):
        return table_cls(
            self.spark, f"{self.path}/{name}", partial(self._renew_views, name), *args
        )

    def _renew_views(self, name: str) -> None:
        for marker in self._folder.matching(f"{DATABASES}/*.views"):
            create_or_replace_view(
                marker.removesuffix(".views"), name, self.table(name)
            )
