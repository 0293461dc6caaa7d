"""Skew-safe joins, ranking and pairwise comparison that spread large groups across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.joins import find_hot_keys_from_counts, salted_lookup
from starloom.session import materialize, get_shuffle_partitions

BLOCKS_PER_PARTITION = 16


def join_groups(
    members: DataFrame,
    groups: DataFrame,
    join_key: str,
    salt_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join `members` to the materialized `groups`, which has one row per key with its `size`.

    Hot keys are salted by `salt_col`.
    """
    hot_keys = find_hot_keys_from_counts(groups, join_key, "size")
    return salted_lookup(
        members, groups, join_key, how=how, hot=hot_keys, spread_by=salt_col
    )


def uniform(*cols: Column | str) -> Column:
    """Hash `cols` to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / (1 << 53)


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    tiebreakers: Sequence[Column | str],
) -> DataFrame:
    """Add each row's zero-based `rank` within its group, and the `group_size`.

    Rows are ordered by `order_col`, which must be uniform on [0, 1), and then by `tiebreakers`.
    That range is split into blocks. Each block is sorted independently and offset by the row count
    of the preceding blocks. No sampling is involved, so a retried task produces the same ranks.
    """
    num_blocks = BLOCKS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    with_block = df.withColumn("_block", F.floor(F.col(order_col) * num_blocks))
    block_keys = [*group_cols, "_block"]
    group_window = Window.partitionBy(*group_cols)
    block_counts = with_block.groupBy(*block_keys).count()
    block_offsets = block_counts.select(
        *block_keys,
        (F.sum("count").over(group_window.orderBy("_block")) - F.col("count")).alias(
            "_before"
        ),
        F.sum("count").over(group_window).alias("group_size"),
    )
    rank_in_block = (
        F.row_number().over(
            Window.partitionBy(*block_keys).orderBy(order_col, *tiebreakers)
        )
        - 1
    )
    ranked = with_block.withColumn("rank", rank_in_block).join(
        block_offsets, block_keys
    )
    return ranked.withColumn("rank", F.col("_before") + F.col("rank")).drop(
        "_block", "_before"
    )


def partition_buckets(
    members: DataFrame,
    bucket_col: str,
    member_col: str,
    load: Column,
    is_leading: Column | bool = True,
) -> DataFrame:
    """Split each bucket into `parts` with a total `load` of about 1, and assign members a `part`.

    The first `leading_parts` parts are reserved for members where `is_leading` is true. Buckets
    with a single member or no leading members are dropped.
    """

    def count_parts(condition: Column) -> Column:
        return F.least(
            F.ceil(F.sum(F.when(condition, load))), F.count_if(condition)
        ).cast("int")

    is_leading = F.lit(is_leading)
    leading_parts = F.col("leading_parts")
    bucket_stats = members.groupBy(bucket_col).agg(
        F.count("*").alias("size"),
        count_parts(is_leading).alias("leading_parts"),
        (count_parts(is_leading) + count_parts(~is_leading)).alias("parts"),
    )
    shared_buckets = materialize(
        bucket_stats.filter((F.col("size") > 1) & (leading_parts > 0)), "buckets"
    )
    start_part = F.when(is_leading, 0).otherwise(leading_parts)
    end_part = F.when(is_leading, leading_parts).otherwise(F.col("parts"))
    part = (
        (start_part + F.pmod(F.xxhash64(member_col), end_part - start_part))
        .cast("int")
        .alias("part")
    )
    joined = join_groups(members, shared_buckets, bucket_col, member_col)
    return joined.select(*members.columns, part, "leading_parts", "parts")


def assign_to_tiles(partitioned: DataFrame) -> DataFrame:
    """Replicate members into bounded-size tiles that cover each pair with a leading member once.

    A `tile` is a pair of parts from one bucket. A member gets one row per tile of its `part`, with
    the tile's other part as `partner`. A bucket that fits in one part is a single tile.
    """
    leading_parts = F.col("leading_parts")
    num_partners = F.when(F.col("part") < leading_parts, F.col("parts")).otherwise(
        leading_parts
    )
    replicated = partitioned.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_partners - 1))
    )
    low = F.least("part", "partner")
    high = F.greatest("part", "partner")
    return replicated.withColumn("tile", F.shiftleft(high.cast("long"), 32) + low)
