"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes a table before writing its replacement, so a job that fails midway
loses the data. Here, each write goes to a new folder and becomes visible only when a small commit
file listing the table's folders is published. Files are never deleted. Each table supports one
writer at a time.
"""

import json
import logging
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.operators.joins import anti_join
from starloom.sources.filesystem import Folder

logger = logging.getLogger(__name__)

# Compact small folders when appends, or one partition's upserts, exceed this many folders.
MAX_FOLDERS = 16
# Rewrite a partition only when its upserts reach this fraction of its base data size.
REWRITE_SHARE = 0.25


@dataclass(frozen=True)
class Commit:
    """Metadata for a table version: base data in `folders`, merged with `upserts` on `key`.

    `origin` is the version of the last full overwrite. `label` identifies the run or micro-batch
    that wrote this commit. For a derived table, `based_on` is the version of the upstream table
    it was built from.
    """

    version: int
    origin: int
    label: str | None
    schema: dict
    folders: list[str]
    upserts: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    based_on: int | None = None

    @property
    def struct(self) -> StructType:
        """The table's schema."""
        return StructType.fromJson(self.schema)


class Table:
    """A versioned table that supports overwrites and appends.

    A write is skipped if its `label` matches the latest commit's, which makes restarted runs
    and replayed micro-batches idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: str, after_commit: Callable[[], None]
    ):
        self.spark = spark
        self.path = path
        self._folder = Folder(spark, path)
        self._after_commit = after_commit
        self._seen = 0

    def version(self) -> int:
        """Return the latest version, or 0. Uses exponential search to avoid listing commits."""
        version, step = self._seen, 1
        while step:
            if self._folder.holds(_commit_file(version + step)):
                version, step = version + step, 2 * step
            else:
                step //= 2
        self._seen = version
        return version

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self.version() > 0

    def commit(self, version: int | None = None) -> Commit:
        """Load the commit metadata for `version`, defaulting to the latest."""
        version = version or self.version()
        if not version:
            raise FileNotFoundError(f"No table has been committed at {self.path}.")
        return Commit(**json.loads(self._folder.read_text(_commit_file(version))))

    def columns(self) -> list[str]:
        """Return the column names, or an empty list if the table has no commits."""
        return self.commit().struct.names if self.exists() else []

    def has_applied(self, label: str | None) -> bool:
        """Return whether the latest commit has the given label."""
        return label is not None and self.exists() and self.commit().label == label

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot at `version`, defaulting to the latest. Later commits don't affect it."""
        commit = self.commit(version)
        return self._overlay(commit, commit.folders, commit.upserts)

    def replace(
        self, df: DataFrame, label: str | None = None, based_on: int | None = None
    ) -> None:
        """Overwrite the table with `df`."""
        if not self.has_applied(label):
            version = self.version() + 1
            schema = df.schema.jsonValue()
            folders = self._write(df)
            self._publish(
                Commit(version, version, label, schema, folders, based_on=based_on)
            )

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append `df` and merge schemas. Columns missing from either side are read as null."""
        if not self.exists():
            self.replace(df, label)
        elif not self.has_applied(label):
            if self.commit().upserts:
                self.compact()
            latest = self.commit()
            schema = _merge_schemas(latest.struct, df.schema).jsonValue()
            folders = latest.folders
            if len(folders) >= MAX_FOLDERS:
                to_compact = self._small_tail(folders)
                folders = folders[: -len(to_compact)] + self._write(
                    self._scan(to_compact, latest.struct)
                )
            self._amend(latest, label, schema=schema, folders=folders + self._write(df))

    def compact(self) -> None:
        """Rewrite the table into a single folder, merging upserts into the base data."""
        latest = self.commit()
        self._amend(latest, latest.label, folders=self._write(self.read()), upserts=[])

    def unused_folders(self) -> list[str]:
        """List folders used only by older versions or aborted writes, for manual cleanup."""
        latest = self.commit()
        used = {folder.split("/")[1] for folder in latest.folders + latest.upserts}
        names = self._folder.matching("data/*")
        return [f"{self.path}/data/{name}" for name in names if name not in used]

    def _write(self, df: DataFrame) -> list[str]:
        folder = _new_folder()
        df.write.parquet(f"{self.path}/{folder}")
        return [folder]

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in folders)
        )

    def _overlay(
        self, commit: Commit, folders: Sequence[str], upserts: Sequence[str]
    ) -> DataFrame:
        base_df = self._scan(folders, commit.struct)
        if not upserts:
            return base_df
        latest_changes_df = self._newest_changes(commit, upserts)
        active_df = latest_changes_df.filter(~F.col("_removed")).drop(
            "_version", "_removed"
        )
        changes_df = self._scan(upserts, commit.struct)
        return anti_join(base_df, changes_df, commit.key).unionByName(active_df)

    def _newest_changes(self, commit: Commit, upserts: Sequence[str]) -> DataFrame:
        upsert_schema = commit.struct.add("_version", "long").add("_removed", "boolean")
        # Each key has at most one row per upsert, so the window partitions stay small.
        row_num = F.row_number().over(
            Window.partitionBy(*commit.key).orderBy(F.desc("_version"))
        )
        return (
            self._scan(upserts, upsert_schema)
            .withColumn("_age", row_num)
            .filter("_age = 1")
            .drop("_age")
        )

    def _sizes(self, folders: Sequence[str]) -> list[int]:
        return [Folder(self.spark, f"{self.path}/{name}").size() for name in folders]

    def _small_tail(self, folders: list[str]) -> list[str]:
        """Select folders to compact, starting at the first no larger than all newer ones combined.

        Merging only these at least doubles the size of a row's folder, limiting write amplification.
        """
        sizes = self._sizes(folders)
        start_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return folders[next(start_indices, -2) :]

    def _amend(self, latest: Commit, label: str | None, **changes) -> None:
        self._publish(
            replace(latest, version=latest.version + 1, label=label, **changes)
        )

    def _publish(self, commit: Commit) -> None:
        self._folder.publish_text(
            _commit_file(commit.version), json.dumps(asdict(commit))
        )
        logger.info("Committed version %d of %s", commit.version, self.path)
        self._after_commit()


class PartitionedTable(Table):
    """A table partitioned by `partition`, whose values must be non-null and path-safe."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        after_commit: Callable[[], None],
        partition: Column,
    ):
        super().__init__(spark, path, after_commit)
        self.partition = partition.cast("string")

    def partitions(self) -> set[str]:
        """Return the partition values that have data files."""
        latest = self._partitioned_commit()
        return set(map(_partition_of, latest.folders + latest.upserts))

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in `df`."""
        return {value for (value,) in df.select(self.partition).distinct().collect()}

    def changed_since(self, version: int) -> set[str]:
        """Return the partitions whose files have changed since `version`."""
        old = self.commit(version)
        new = self._partitioned_commit()
        changed = {*old.folders, *old.upserts} ^ {*new.folders, *new.upserts}
        return set(filter(None, map(_partition_of, changed)))

    def read_partitions(self, values: Collection[str]) -> DataFrame:
        """Read the given partitions without scanning the others."""
        latest = self._partitioned_commit()
        folders = _filter_by_partition(latest.folders, values)
        upserts = _filter_by_partition(latest.upserts, values)
        return self._overlay(latest, folders, upserts)

    def replace_partitions(
        self, values: Collection[str], df: DataFrame, label: str | None = None
    ) -> None:
        """Atomically overwrite the given partitions with `df`, leaving other files in place."""
        latest = self._partitioned_commit()
        retained = self.partitions() - set(values)
        folders = _filter_by_partition(latest.folders, retained) + self._write(df)
        self._amend(
            latest,
            label,
            folders=folders,
            upserts=_filter_by_partition(latest.upserts, retained),
        )

    def _partitioned_commit(self) -> Commit:
        """Return the latest commit, first partitioning any data another job wrote unpartitioned."""
        latest = self.commit()
        if all(map(_partition_of, latest.folders + latest.upserts)):
            return latest
        self.compact()
        return self.commit()

    def _write(self, df: DataFrame) -> list[str]:
        folder = _new_folder()
        # Rebalance so each small partition yields one file and large ones are split across tasks.
        rebalanced_df = df.withColumn("part", self.partition).hint("rebalance", "part")
        rebalanced_df.write.partitionBy("part").parquet(f"{self.path}/{folder}")
        return [
            f"{folder}/{name}" for name in self._folder.matching(f"{folder}/part=*")
        ]


class KeyedTable(PartitionedTable):
    """A merge-on-read table with one row per `key`, using null-safe key comparison.

    An upsert writes only the changed rows, which are merged with the base data on read. Small
    upsert folders are compacted as they accumulate. A partition's base data is rewritten only when
    its upserts are large relative to it, so write cost scales with the volume of changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        after_commit: Callable[[], None],
        partition: Column,
        key: Sequence[str],
    ):
        super().__init__(spark, path, after_commit, partition)
        self.key = list(key)

    def upsert(
        self,
        df: DataFrame,
        removed: str | None = None,
        label: str | None = None,
        based_on: int | None = None,
    ) -> None:
        """Upsert `df`, which must have unique keys. Empty input commits no upserts.

        `removed` names a boolean delete flag column, which is excluded from the table schema.
        """
        if removed:
            df = df.withColumnRenamed(removed, "_removed")
        else:
            df = df.withColumn("_removed", F.lit(False))
        if not self.exists():
            self.replace(
                df.filter(~F.col("_removed")).drop("_removed"), label, based_on
            )
        elif not self.has_applied(label):
            latest = self._partitioned_commit()
            version = F.lit(latest.version + 1).cast("long")
            if new_folders := self._write(df.withColumn("_version", version)):
                upserts = latest.upserts + new_folders
                self._amend(
                    latest, label, upserts=upserts, key=self.key, based_on=based_on
                )
                self._tidy()

    def _tidy(self) -> None:
        latest = self.commit()
        upsert_counts = Counter(map(_partition_of, latest.upserts))
        to_rewrite, to_compact = set(), []
        for value in (
            value for value, count in upsert_counts.items() if count > MAX_FOLDERS
        ):
            base_folders = _filter_by_partition(latest.folders, {value})
            upsert_folders = _filter_by_partition(latest.upserts, {value})
            if sum(self._sizes(upsert_folders)) >= REWRITE_SHARE * sum(
                self._sizes(base_folders)
            ):
                to_rewrite.add(value)
            else:
                to_compact += self._small_tail(upsert_folders)
        if to_compact:
            retained = [folder for folder in latest.upserts if folder not in to_compact]
            compacted = self._write(self._newest_changes(latest, to_compact))
            self._amend(latest, latest.label, upserts=retained + compacted)
        if to_rewrite:
            self.replace_partitions(
                to_rewrite, self.read_partitions(to_rewrite), latest.label
            )


def _merge_schemas(stored: StructType, incoming: StructType) -> StructType:
    columns = {column.name: column for column in stored}
    for column in incoming:
        existing = columns.setdefault(column.name, column)
        if existing.simpleString() != column.simpleString():
            raise TypeError(
                f"Can't append {column.simpleString()} to {existing.simpleString()}."
            )
    return StructType(list(columns.values()))


def _commit_file(version: int) -> str:
    return f"commits/{version:010d}.json"


def _new_folder() -> str:
    return f"data/{uuid.uuid4().hex}"


def _partition_of(folder: str) -> str:
    return folder.partition("/part=")[2]


def _filter_by_partition(folders: Sequence[str], values: Collection[str]) -> list[str]:
    return [folder for folder in folders if _partition_of(folder) in values]
