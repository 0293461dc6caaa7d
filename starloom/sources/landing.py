"""Parsing landed CSV files into records with Spark.

Files come from folders (one per delivery) or from an archive table with one row per file. A file
is loadable if it is at the top level of its folder and its name is letters, digits or underscores
followed by a lowercase '.csv'. The lowercased stem is its `table_name`. Folder reads skip empty
files, names that start with '.', and names that start with '_' unless they end in '.csv'.
"""

import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import csv
from starloom.operators.joins import lookup, union_all
from starloom.session import SKEW_SETTINGS, materialize, set_defaults
from starloom.sources.filesystem import Folder
from starloom.sources.lines import get_first_records, assemble_records, number_records
from starloom.sources.raw import read_export
from starloom.sources.schemas import ARRIVAL, LANDING_FILES, RAW_TABLE_SPECS

LOADABLE_NAME = r"\A([A-Za-z0-9_]+)\.csv\z"
FILE_COLUMNS = ("file_id", "folder", "file_name", "landed_at", "table_name", "header")

# File bodies above this size are split into blocks of records that are parsed in parallel.
BLOCK_BYTES = 1 << 20
BLOCK_RECORDS = 2_000

# Files above this size are read line by line across tasks, never loaded into memory whole.
LARGE_FILE_BYTES = 64 << 20


@dataclass(frozen=True)
class Landing:
    """Metadata and parsed records for a set of landed files.

    `files` has the `FILE_COLUMNS` of every file; `table_name` is null unless the file is loadable.

    `records` has those columns, the `cells` array and `ARRIVAL` for each record of the loadable
    files. Headers are included, flagged `is_header`, so a single pass also sees header-only files.
    """

    files: DataFrame
    records: DataFrame

    def mapped(self, mapping: Mapping[str, str] | None) -> "Landing":
        """Route file stems to raw tables using `mapping`. Unmapped stems get a null `table_name`."""
        if mapping is None:
            return self
        stems = {spec.name: spec.stem for spec in RAW_TABLE_SPECS}
        if unknown := set(mapping.values()) - set(stems):
            raise ValueError(f"No raw table is called {', '.join(sorted(unknown))}.")
        pairs = chain.from_iterable(
            (stem.lower(), stems[table]) for stem, table in mapping.items()
        )
        table_name = F.create_map(*map(F.lit, pairs)).cast("map<string, string>")[
            F.col("table_name")
        ]
        dfs = (self.files, self.records)
        return Landing(*(df.withColumn("table_name", table_name) for df in dfs))


def is_archive(spark: SparkSession, source: str) -> bool:
    """Return whether the `source` folder contains the archive table of landed files."""
    return Folder(spark, source).holds(f"{LANDING_FILES.name}.parquet")


def open_landing(spark: SparkSession, source: str) -> Landing:
    """Open a folder with the archive table, one delivery folder, or a glob of delivery folders."""
    if is_archive(spark, source):
        return parse_archive(read_export(spark, source, LANDING_FILES))
    return parse_folders(spark, source)


def parse_archive(archive: DataFrame) -> Landing:
    """Parse files stored as rows of `file_id`, `folder`, `file_name` and the text `body`."""
    body = F.col("body")
    header = F.when(F.isnotnull("table_name"), csv.split_cells(csv.first_record(body)))
    files = (
        archive.withColumn("table_name", file_stem("file_name"))
        .withColumn("body", csv.strip_byte_order_mark(body))
        .withColumn("header", header)
    )
    needs_split = F.octet_length(body) > BLOCK_BYTES
    blocks = F.when(needs_split, csv.split_blocks(body, BLOCK_RECORDS)).otherwise(
        F.array(body)
    )
    record_offset = F.col("block_no").cast("long") * BLOCK_RECORDS
    # Parsing costs far more than shuffling the text, so repartition the blocks evenly first.
    records = (
        files.filter(F.isnotnull("table_name"))
        .select(*FILE_COLUMNS, F.posexplode(blocks).alias("block_no", "block"))
        .repartition("file_id", "block_no")
        .select(
            "*", F.posexplode(csv.split_records("block")).alias("record_no", "record")
        )
        .withColumn("record_no", record_offset + F.col("record_no"))
    )
    return Landing(
        files.select(*FILE_COLUMNS), _parse_fields(records, F.col("record_no") == 0)
    )


def parse_folders(
    spark: SparkSession,
    delivery_glob: str,
    uris: Sequence[str] | None = None,
    large_file_bytes: int = LARGE_FILE_BYTES,
) -> Landing:
    """Parse the UTF-8 files in the folders matching `delivery_glob`, or only those at `uris`."""
    set_defaults(spark, SKEW_SETTINGS)
    if uris is None:
        paths = [str(delivery_glob)]
        hidden_uris = find_hidden_files(spark, delivery_glob)
    else:
        hidden_uris = [uri for uri in uris if _is_hidden(uri)]
        visible_paths = (unquote(uri) for uri in uris if not _is_hidden(uri))
        paths = [re.sub(r"([*?\[\]{}\\])", r"\\\1", path) for path in visible_paths]
    sources = [_Files(paths, {}, F.col("_metadata.file_path"))] if paths else []
    sources += [_mount_with_visible_names(hidden_uris)] if hidden_uris else []
    depth = Folder(spark, delivery_glob).depth()
    parts = [
        part
        for files in sources
        for part in _parse(spark, files, depth, large_file_bytes)
    ]
    return Landing(
        union_all(p.files for p in parts), union_all(p.records for p in parts)
    )


def find_hidden_files(spark: SparkSession, delivery_glob: str) -> list[str]:
    """Return the URIs of CSV files that Spark's readers skip because their names start with '_'."""
    return Folder(spark, delivery_glob).file_uris("_*.csv")


def file_stem(file_name: str) -> Column:
    """Return the file's lowercased stem, or null if the file is not loadable."""
    return F.nullif(F.lower(F.regexp_extract(file_name, LOADABLE_NAME, 1)), F.lit(""))


def file_id(uri: Column | str) -> Column:
    """Derive a file's ID by hashing its decoded path."""
    return F.xxhash64(_decode_path(uri)).alias("file_id")


@dataclass(frozen=True)
class _Files:
    """Reader paths and options for a set of files, and a column with each file's original `uri`."""

    paths: list[str]
    options: dict[str, str]
    uri: Column


def _is_hidden(uri: str) -> bool:
    return uri.rpartition("/")[2].startswith("_")


def _mount_with_visible_names(uris: list[str]) -> _Files:
    """Mount files in Hadoop ViewFs under names that Spark won't skip. Tasks read them in place."""
    mount_table = f"landing-{uuid.uuid4().hex}"
    links = {
        f"fs.viewfs.mounttable.{mount_table}.link./{n}.csv": uri
        for n, uri in enumerate(uris)
    }
    file_index = F.substring_index("_metadata.file_name", ".", 1).cast("int")
    paths = [f"viewfs://{mount_table}/{n}.csv" for n in range(len(uris))]
    return _Files(paths, links, F.lit(uris)[file_index])


def _parse(
    spark: SparkSession, files: _Files, depth: int, large_file_bytes: int
) -> list[Landing]:
    """Parse small files whole and any large files line by line."""
    path_parts = F.split(_decode_path(files.uri), "/", depth + 2)
    metadata_columns = (
        file_id(files.uri),
        path_parts[depth].alias("folder"),
        path_parts[depth + 1].alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )
    is_large = F.col("_metadata.file_size") > large_file_bytes
    options = {**files.options, "recursiveFileLookup": "true"}

    all_files = spark.read.load(files.paths, "binaryFile", **options)
    body = F.col("content").cast("string").alias("body")
    small_landing = parse_archive(
        all_files.filter(~is_large).select(*metadata_columns, body)
    )
    large_files = (
        all_files.filter(is_large)
        .select(*metadata_columns)
        .withColumn("table_name", file_stem("file_name"))
    )
    if large_files.isEmpty():
        return [small_landing]
    text = spark.read.load(
        files.paths, "text", lineSep="\n", pathGlobFilter="*.csv", **options
    )
    lines = text.filter(is_large).select(
        file_id(files.uri), "_metadata.file_block_start", "value"
    )
    return [
        small_landing,
        _parse_lines(large_files, lines.toDF("file_id", "block", "line")),
    ]


def _parse_lines(files: DataFrame, lines: DataFrame) -> Landing:
    numbered_lines = number_records(lines)
    headers = get_first_records(numbered_lines).select(
        "file_id",
        F.col("record_no").alias("header_no"),
        csv.split_cells(F.col("record")).alias("header"),
    )
    files = materialize(files.join(headers, "file_id", "left"), "large_files")
    loadable = files.filter(F.isnotnull("table_name"))
    records = lookup(assemble_records(numbered_lines), loadable, "file_id", how="inner")
    is_header = F.col("record_no") == F.col("header_no")
    return Landing(files.select(*FILE_COLUMNS), _parse_fields(records, is_header))


def _parse_fields(records: DataFrame, is_header: Column) -> DataFrame:
    # The generator blocks predicate pushdown, which would repeat the split for each cell tested.
    cells = F.explode(F.array(csv.split_cells(F.col("record"))))
    arrival = F.struct("landed_at", "folder", "file_id", "record_no").alias(ARRIVAL)
    parsed_columns = (is_header.alias("is_header"), cells.alias("cells"))
    return records.select(*FILE_COLUMNS, arrival, *parsed_columns)


def _decode_path(uri: Column | str) -> Column:
    encoded = F.parse_url(uri, F.lit("PATH"))
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
