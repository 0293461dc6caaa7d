"""Load arbitrarily named export files into the declared raw tables with strict validation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.ingest import staging
from starloom.ingest.typed_tables import replace_typed_tables, stage_typed
from starloom.operators.joins import union_all
from starloom.sources.landing import Landing, open_landing, file_stem
from starloom.sources.schemas import RAW_TABLE_SPECS, RAW_PREFIX
from starloom.sources.warehouse import Warehouse


def load_through_mapping(
    landing: Landing, warehouse: Warehouse, mapping: Mapping[str, str]
) -> DataFrame:
    """Load files using a `mapping` of file stems to raw tables, and report on each stem and table.

    A record is quarantined if a non-nullable column is null or any value doesn't match its type.
    Tables without files are left unchanged, and nothing is written if no file matches.
    The `status` is 'loaded' or 'unmatched' for a stem, and 'no_file' for a table without files.
    """
    staged = stage_typed(landing.mapped(mapping).records, RAW_TABLE_SPECS, strict=True)
    staged_tables = staging.table_names(staged)
    if matched_specs := [
        spec for spec in RAW_TABLE_SPECS if spec.stem in staged_tables
    ]:
        replace_typed_tables(staged, warehouse, matched_specs, strict=True)

    missing_stems = [
        spec.stem for spec in RAW_TABLE_SPECS if spec.stem not in staged_tables
    ]
    entries = union_all(
        [staged, staging.build_table_names_df(warehouse.spark, missing_stems)]
    )
    status = F.when(F.isnull("stem"), "no_file").when(
        F.isnull("table_name"), "unmatched"
    )
    counts = entries.groupBy(file_stem("file_name").alias("stem"), "table_name").agg(
        F.count_if("is_header").alias("file_count"), *staging.outcome_counts()
    )
    return counts.select(
        "stem",
        F.concat(F.lit(RAW_PREFIX), "table_name").alias("table_name"),
        status.otherwise("loaded").alias("status"),
        *counts.columns[2:],
    )


def load_mapped_exports(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load exports using a file name mapping; report unmatched files and tables without files."""
    default_mapping = {spec.stem: spec.name for spec in RAW_TABLE_SPECS}
    landing = open_landing(spark, source)
    return load_through_mapping(
        landing, Warehouse(spark, target), mapping or default_mapping
    )
