"""Shared join and union helpers."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import get_shuffle_partitions
from starloom.sources.filesystem import Folder

# A key is hot if it reaches both this row count and this fraction of an average shuffle partition.
HOT_ROWS = 1_000
HOT_PARTITION_SHARE = 0.25
# Sample fraction for hot key detection, which is skipped for tables that fit in a single task.
SAMPLED_SHARE = 0.001
SMALL_TABLE_BYTES = 16 << 20
# Maximum Bloom filter size in 64-bit words, and the number of bits each key sets within one word.
FILTER_WORDS = 1 << 19
BLOOM_FILTER_HASHES = 4


def lookup(
    rows: DataFrame, table: DataFrame, *key: str, how: str = "left"
) -> DataFrame:
    """Join `rows`, which may be skewed, to a lookup `table` with one row per join key.

    Spark broadcasts `table` if its runtime size allows. Otherwise adaptive query execution (AQE)
    splits skewed partitions across tasks.
    """
    value_cols = [name for name in table.columns if name not in key]
    join_conditions = [F.col(name) == F.col(_key_alias(name)) for name in key]
    joined = rows.join(
        table.select(*_copy_keys_for_shuffle(key), *value_cols), join_conditions, how
    )
    return joined.drop(*map(_key_alias, key))


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    hot: DataFrame | None = None,
    spread_by: str | None = None,
) -> DataFrame:
    """Join like `lookup`, but salt hot keys and replicate their `table` rows for each salt.

    AQE detects skew by compressed size, so it misses hot keys whose rows are duplicates. `hot`
    comes from `find_hot_keys` or `find_hot_keys_from_counts`, and is optional if `rows` is
    materialized. The salt is derived from the `spread_by` column, or else the input partition ID.
    Unlike a random salt, both are deterministic across task retries.
    """
    hot = F.broadcast(find_hot_keys(rows, key) if hot is None else hot)
    num_salts = get_shuffle_partitions(rows.sparkSession)
    is_hot = F.isnotnull("_hot")

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        flagged_df = df.join(hot, F.xxhash64(key) == F.col("_hot"), "left")
        return flagged_df.withColumn("_salt", salt).drop("_hot")

    row_salt = F.pmod(
        F.hash(spread_by) if spread_by else F.spark_partition_id(), F.lit(num_salts)
    )
    exploded_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    salted_df = with_salt(rows, F.when(is_hot | F.isnull(key), row_salt).otherwise(0))
    return lookup(
        salted_df, with_salt(table, exploded_salts), key, "_salt", how=how
    ).drop("_salt")


def find_hot_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return hashes of the hot values in `keys`, from one seeded sample of a materialized table."""
    hashes = F.explode(F.array(*map(F.xxhash64, keys))).alias("_hot")
    if _is_small(df):
        return df.select(hashes).limit(0)
    sample = df.select(*keys).sample(SAMPLED_SHARE, seed=0).select(hashes)
    key_counts = sample.groupBy("_hot").agg(
        (F.count("*") / SAMPLED_SHARE).alias("_rows")
    )
    return _hot(key_counts, HOT_PARTITION_SHARE / len(keys))


def find_hot_keys_from_counts(counts_df: DataFrame, key: str, size: str) -> DataFrame:
    """Return hot key hashes from `counts_df`, which has one row per key with its count in `size`."""
    key_counts = counts_df.select(
        F.xxhash64(key).alias("_hot"), F.col(size).alias("_rows")
    )
    return _hot(key_counts, HOT_PARTITION_SHARE)


def split_by_hot_keys(
    rows: DataFrame, key: str, hot: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into hot-key rows and all other rows. `hot` comes from `find_hot_keys`."""
    hot = F.broadcast(hot)
    is_hot = F.xxhash64(key) == F.col("_hot")
    return rows.join(hot, is_hot, "left_semi"), rows.join(hot, is_hot, "left_anti")


def semi_join(rows: DataFrame, include_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return rows whose key is in `include_df`, using null-safe equality."""
    return rows.join(
        include_df.select(*_copy_keys_for_shuffle(key)),
        _null_safe_join_condition(key),
        "left_semi",
    )


def anti_join(rows: DataFrame, exclude_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return rows whose key is not in `exclude_df`, using null-safe equality."""
    return rows.join(
        exclude_df.select(*_copy_keys_for_shuffle(key)),
        _null_safe_join_condition(key),
        "left_anti",
    )


def bloom_prefilter(rows: DataFrame, include_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose key is in `include_df`, plus false positives, without shuffling `rows`.

    Use before an exact join. The broadcast Bloom filter has a bounded size, so the false positive
    rate rises once `include_df` has many millions of keys. Null keys match each other.
    """
    return _join_bloom_filter(rows, include_df, key, "left_semi")


def bloom_anti_join(rows: DataFrame, exclude_df: DataFrame, key: str) -> DataFrame:
    """Run an exact anti-join that scans `rows` twice but shuffles only `bloom_prefilter` matches."""
    unmatched_df = _join_bloom_filter(rows, exclude_df, key, "left_anti")
    return unmatched_df.unionByName(
        bloom_prefilter(rows, exclude_df, key).join(exclude_df, key, "left_anti")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _join_bloom_filter(
    rows: DataFrame, keys: DataFrame, key: str, how: str
) -> DataFrame:
    key_hash = F.xxhash64(key)
    word_index = F.pmod(key_hash, F.lit(FILTER_WORDS))
    bit_positions = (
        F.shiftrightunsigned(key_hash, 58 - 6 * n) % 64
        for n in range(BLOOM_FILTER_HASHES)
    )
    one = F.lit(1).cast("long")
    bits = (
        F.call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, how)


def _is_small(df: DataFrame) -> bool:
    files = df.inputFiles()
    file_sizes = (Folder(df.sparkSession, unquote(file)).size() for file in files)
    return bool(files) and all(
        total <= SMALL_TABLE_BYTES for total in accumulate(file_sizes)
    )


def _hot(key_counts: DataFrame, min_share: float) -> DataFrame:
    """Return keys that fill `min_share` of a partition (at most partitions / `min_share` keys)."""
    rows_per_partition = key_counts.select(
        F.sum("_rows")
    ).scalar() / get_shuffle_partitions(key_counts.sparkSession)
    threshold = F.greatest(F.lit(HOT_ROWS), rows_per_partition * min_share)
    return key_counts.filter(F.col("_rows") >= threshold).select("_hot")


def _copy_keys_for_shuffle(key: Sequence[str]) -> list[Column]:
    """Copy the key columns so that Spark doesn't recognise their partitioning, forcing a shuffle.

    AQE splits a skewed join only if both inputs come directly from a shuffle. An input that was
    just grouped or joined on the key would skip its shuffle and disable that optimisation.
    """
    return [F.greatest(name, name).alias(_key_alias(name)) for name in key]


def _null_safe_join_condition(key: Sequence[str]) -> Column:
    return reduce(operator.and_, (F.equal_null(name, _key_alias(name)) for name in key))


def _key_alias(name: str) -> str:
    return f"_key_{name}"
