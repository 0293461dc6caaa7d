"""Spark session configuration, and materialization of intermediate results to shared storage."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from starloom.sources.filesystem import Folder

T = TypeVar("T")

# Have AQE split join partitions over twice the median size, even if that adds a later shuffle.
# Spark's default factor of five can miss a hot key that holds a third of all rows.
SKEW_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
}

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Compressed source bytes per shuffle partition, sized so that a partition fits in task memory.
SOURCE_BYTES_PER_PARTITION = 256 << 20

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library defaults, extended or overridden by `settings`."""
    merged_settings = {**SESSION_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName("starloom")
        .config(map=merged_settings)
        .getOrCreate()
    )
    set_defaults(spark, SKEW_SETTINGS)
    return spark


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply `settings` without overriding values already set on the session."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def configure_shuffle_partitions(spark: SparkSession, source: str) -> None:
    """Set the shuffle partition count from the size of `source`, unless it is already configured.

    AQE coalesces the partitions when a job shuffles less data.
    """
    config_key = "spark.sql.shuffle.partitions"
    if spark.conf.get(config_key, None) is None:
        num_partitions = Folder(spark, source).size() // SOURCE_BYTES_PER_PARTITION + 1
        spark.conf.set(
            config_key, max(num_partitions, spark.sparkContext.defaultParallelism)
        )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def new_shared_path(spark: SparkSession, name: str) -> str:
    """Return an unused path in the shared folder that `spark.checkpoint.dir` names.

    Where that is unset, the folder lies in `spark.sql.warehouse.dir`, unless that is a local disk
    and the session has executors on other machines.
    """
    context = spark.sparkContext
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if shared_dir is None:
        shared_dir = f"{Folder(spark, spark.conf.get('spark.sql.warehouse.dir')).address()}/scratch"
        if (
            shared_dir.startswith("file:")
            and context.master.partition("[")[0] != "local"
        ):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
    return f"{shared_dir.rstrip('/')}/starloom-{context.applicationId}/{name}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, name: str, partition_by: str | None = None
) -> DataFrame:
    """Write `rows` to shared storage and read them back.

    The copy has no lineage, survives executor loss, and has size statistics that Spark checks
    before broadcasting it. It is written to a new folder that is deleted on application exit.
    """
    return _write_copy(rows, name, partition_by)[0]


@contextmanager
def short_lived_copies() -> Iterator[None]:
    """Delete the copies that `materialize` writes within this context when the context exits."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


class RollingCheckpoint:
    """Checkpoints each iteration, deleting the previous checkpoint once the new one is written."""

    def __init__(self, name: str):
        self._name = name
        self._made_last: Folder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows`. The DataFrame returned by the previous call becomes unreadable."""
        materialized, output_folder = _write_copy(rows, self._name)
        if self._made_last:
            self._made_last.remove()
        self._made_last = output_folder
        return materialized


def materialize_with_metrics(
    rows: DataFrame, name: str, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and return the copy along with the `measures` aggregated over it."""
    materialized = materialize(rows, name)
    metrics = materialized.agg(*(value.alias(key) for key, value in measures.items()))
    return materialized, metrics.first().asDict()


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently, so that small jobs don't leave cores idle."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def _write_copy(
    rows: DataFrame, name: str, partition_by: str | None = None
) -> tuple[DataFrame, Folder]:
    path = new_shared_path(rows.sparkSession, name)
    rows.write.parquet(path, mode="errorifexists", partitionBy=partition_by)
    output_folder = Folder(rows.sparkSession, path)
    if cleanup := _cleanup.get():
        cleanup.callback(output_folder.remove)
    else:
        output_folder.remove_at_exit()
    return rows.sparkSession.read.schema(rows.schema).parquet(path), output_folder
