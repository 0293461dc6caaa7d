"""Streaming ingestion of CSV files from the landing zone."""

import zlib
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starloom.functions.measures import zero_if_null
from starloom.ingest.appending import append_records, filter_new_files
from starloom.ingest.staging import LOADED_FILES
from starloom.operators.joins import union_all
from starloom.sources import landing
from starloom.sources.schemas import ARRIVAL, LANDING_FILES, RAW_PREFIX
from starloom.sources.warehouse import Warehouse
from starloom.streaming.runner import (
    MAX_FILE_AGE,
    run_available_now,
    for_each_batch,
    read_stream,
)

STREAM = "csv_ingest"
PLANNED_FILES = "planned_files"
BACKFILL_FILES = "backfill_files"
MAX_FILES_PER_BATCH = 10_000
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def maintain_raw_tables(source: str, warehouse: Warehouse) -> DataStreamWriter:
    """Append each new file to its raw table exactly once, and record it in `loaded_files`.

    Files already ingested by a batch load are skipped. Spark's file source ignores names that
    start with '_', so such a file doesn't trigger a micro-batch and is loaded with the next one.
    """
    spark = warehouse.spark

    def write_archive_batch(batch: DataFrame, label: str) -> None:
        records = landing.parse_archive(filter_new_files(batch, warehouse)).records
        append_records(records, warehouse, label)

    def write_file_batch(batch: DataFrame, _: str) -> None:
        append_files(source, warehouse, [uri for (uri,) in batch.collect()])

    if landing.is_archive(spark, source):
        archived_files = read_stream(spark, source, LANDING_FILES)
        return for_each_batch(archived_files, warehouse, STREAM, write_archive_batch)
    # Stream only the file paths, so that a large file can still be split across tasks.
    reader = spark.readStream.format("binaryFile").options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=MAX_FILES_PER_BATCH,
        maxFileAge=MAX_FILE_AGE,
    )
    file_paths = (
        reader.schema(BINARY_FILE_SCHEMA)
        .load(str(source))
        .select("_metadata.file_path")
    )
    return for_each_batch(file_paths, warehouse, STREAM, write_file_batch)


def append_files(
    landing_dir: str, warehouse: Warehouse, uris: Sequence[str] = ()
) -> None:
    """Append the files in `uris` and any files hidden from Spark, skipping those already loaded.

    The load plan is persisted before loading starts, and an interrupted plan is completed first.
    This ensures every table gets the same set of files, even if more have landed since.
    """
    spark = warehouse.spark
    plan = warehouse.table(PLANNED_FILES)

    def load_planned_files() -> None:
        label = f"{STREAM}:{plan.version()}"
        if plan.exists() and not warehouse.table(LOADED_FILES).has_applied(label):
            if pending := [
                row.uri for row in filter_new_files(plan.read(), warehouse).collect()
            ]:
                records = landing.parse_folders(spark, landing_dir, pending).records
                append_records(records, warehouse, label)

    load_planned_files()
    if candidates := [
        (uri,) for uri in (*uris, *landing.find_hidden_files(spark, landing_dir))
    ]:
        files = spark.createDataFrame(candidates, "uri string").select(
            "uri", landing.file_id("uri")
        )
        if not (new_files := filter_new_files(files, warehouse)).isEmpty():
            plan.replace(new_files)
            load_planned_files()


def stream_csv_ingest(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Ingest available files and return loaded and rejected row counts for every file so far."""
    warehouse = Warehouse(spark, target)
    run_available_now(maintain_raw_tables(source, warehouse))
    if not landing.is_archive(spark, source):
        append_files(source, warehouse)
    return warehouse.table(LOADED_FILES).read()


def live_raw_tables(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    view_database: str | None = None,
    hand_over: datetime | None = None,
) -> DataFrame:
    """Backfill the raw tables in one batch, stream later files, and expose the tables as views.

    The backfill runs once per target and loads files that landed up to `hand_over`, which defaults
    to the midpoint of the landing times. Views are registered in `view_database`, whose default
    name is derived from the target path.
    """
    warehouse = Warehouse(spark, target)
    database = view_database or f"landed_{zlib.crc32(warehouse.path.encode()):08x}"
    backfill = warehouse.table(BACKFILL_FILES)
    if not backfill.exists():
        landed = landing.open_landing(spark, source)
        cutoff = F.lit(hand_over) if hand_over else _midpoint_timestamp(landed.files)
        backfill_records = landed.records.filter(F.col(ARRIVAL)["landed_at"] <= cutoff)
        append_records(
            filter_new_files(backfill_records, warehouse), warehouse, "backfill"
        )
        backfill.replace(
            landed.files.filter(F.col("landed_at") <= cutoff).select("file_id")
        )
    warehouse.register_views(database)
    loaded = stream_csv_ingest(spark, source, warehouse.path)

    view_counts = (
        spark.table(f"{database}.{name}").select(
            F.lit(name.removeprefix(RAW_PREFIX)).alias("table_name"),
            F.count("*").alias("visible"),
        )
        for name in warehouse.table_names()
        if name.startswith(RAW_PREFIX)
    )
    tagged = loaded.join(
        backfill.read().withColumn("way", F.lit("backfill")), "file_id", "left"
    )
    file_counts = tagged.fillna("stream", "way").withColumn("visible", F.lit(0))
    return _compare_backfill_and_stream(union_all([file_counts, *view_counts]))


def _midpoint_timestamp(files: DataFrame) -> Column:
    micros = F.unix_micros("landed_at")
    first, last = (
        files.filter(F.isnotnull("table_name"))
        .agg(F.min(micros), F.max(micros))
        .first()
    )
    return F.timestamp_micros(F.lit(((first or 0) + (last or 0)) // 2))


def _compare_backfill_and_stream(counts: DataFrame) -> DataFrame:
    def build_metrics(mode: str) -> list[Column]:
        rows = F.when(F.col("way") == mode, F.col("rows_loaded"))
        return [
            F.count(rows).alias(f"{mode}_files"),
            zero_if_null(F.sum(rows)).alias(f"{mode}_rows"),
        ]

    return counts.groupBy("table_name").agg(
        *build_metrics("backfill"),
        *build_metrics("stream"),
        zero_if_null(F.sum("rows_rejected")).alias("rows_rejected"),
        F.sum("visible").alias("visible_rows"),
    )
