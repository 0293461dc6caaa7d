"""Corpus table readers and helpers shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.groups import uniform
from starloom.session import SKEW_SETTINGS, set_defaults, configure_shuffle_partitions

HELD_OUT_FOLDS = 5


def read_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the `source` directory on any Spark-supported file system."""
    set_defaults(spark, SKEW_SETTINGS)
    configure_shuffle_partitions(spark, source)
    return spark.read.parquet(f"{source.rstrip('/')}/{table_name}.parquet")


def text_or_empty(text: Column | str = "text") -> Column:
    """Cast to string, mapping null to empty and invalid UTF-8 bytes to replacement characters."""
    column = F.col(text) if isinstance(text, str) else text
    return F.make_valid_utf8(F.coalesce(column.cast("string"), F.lit("")))


def content_hash(text: Column) -> Column:
    """Return a 128-bit hash, wide enough to make collisions negligible across trillions of texts."""
    return F.struct(
        F.xxhash64(text).alias("high"), F.xxhash64(F.lit(1), text).alias("low")
    )


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% split whose labels are held out for evaluation."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % HELD_OUT_FOLDS == 0


def training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return `doc_id` and the 0/1 `label` from `label_col`, excluding held-out documents.

    Null ids, null labels and documents with conflicting labels are ignored.
    """
    valid_labels = labels.filter(~is_held_out() & F.col(label_col).isin(0, 1))
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min(label_col).alias("label"), F.max(label_col).alias("highest")
    )
    return label_ranges.filter(F.col("label") == F.col("highest")).select(
        "doc_id", "label"
    )


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic uniform sample of at most `max_rows` rows, by hash of `doc_id`."""
    sample_key = uniform(F.lit("sample"), "doc_id")
    # Prefilter so that each task doesn't contribute `max_rows` rows to the global limit.
    prefiltered = df.filter(sample_key < 2 * max_rows / max(df.count(), 1))
    return prefiltered.orderBy(sample_key).limit(max_rows)


def pack_row_struct(df: DataFrame) -> DataFrame:
    """Pack all columns into a `row` struct to avoid name collisions with temporary columns."""
    return df.select(F.struct("*").alias("row"))


def unpack_row_struct(packed: DataFrame, **new_columns: Column) -> DataFrame:
    """Undo `pack_row_struct` and add `new_columns`, replacing any columns with the same names."""
    row = F.col("row")
    for name, value in new_columns.items():
        row = row.withField(name, value)
    return packed.select(row.alias("row")).select("row.*")
