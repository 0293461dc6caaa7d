"""Helpers for reading streaming sources and writing streams to a warehouse.

Each `maintain_` function in this package returns a stream writer. Start it with any trigger to run
continuously, or pass it to `run_available_now`. Checkpoints are stored in the warehouse alongside
the tables, so a restarted query resumes where it stopped.

No job sets a watermark, because late rows must never be dropped. State therefore grows with the
number of distinct keys, and is kept in RocksDB rather than on the heap.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from starloom.session import SKEW_SETTINGS, set_defaults, short_lived_copies
from starloom.sources.schemas import UPDATES, TableSpec
from starloom.sources.tables import Table
from starloom.sources.warehouse import Warehouse

MAX_BYTES_PER_BATCH = 64 << 30

# By default Spark ignores files modified more than a week before the newest file it has seen.
MAX_FILE_AGE = "36500d"

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(spark: SparkSession, source: str, spec: TableSpec) -> DataFrame:
    """Read a source table's existing and newly added Parquet files as a stream."""
    set_defaults(spark, SKEW_SETTINGS)
    reader = spark.readStream.options(
        maxBytesPerTrigger=MAX_BYTES_PER_BATCH, maxFileAge=MAX_FILE_AGE
    )
    # Unlike a plain path, a glob pattern can match a single file as well as a directory.
    return reader.schema(spec.ddl).parquet(f"{source}/{{{spec.name}.parquet}}")


def for_each_batch(
    df: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, str], None],
) -> DataStreamWriter:
    """Return an update-mode writer that calls `write_batch` with each batch and its commit label.

    An interrupted batch is replayed with the same label.
    """
    set_defaults(df.sparkSession, STATE_SETTINGS)

    @short_lived_copies()
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{name}:{batch_id}")

    writer = df.writeStream.outputMode("update").foreachBatch(on_batch)
    return writer.option("checkpointLocation", f"{warehouse.path}/progress/{name}")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop the query."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def consume_change_feed(
    source: str, table: Table, apply_updates: Callable[[DataFrame], None]
) -> None:
    """Call `apply_updates` on each batch from change feed files not yet processed for `table`."""

    @short_lived_copies()
    def on_batch(updates: DataFrame, _: int) -> None:
        apply_updates(updates)

    # A table rebuilt from the export must replay the whole feed, so it gets a new checkpoint.
    checkpoint_path = f"{table.path}/progress/since-version-{table.commit().origin}"
    writer = read_stream(table.spark, source, UPDATES).writeStream.foreachBatch(
        on_batch
    )
    run_available_now(writer.option("checkpointLocation", checkpoint_path))
