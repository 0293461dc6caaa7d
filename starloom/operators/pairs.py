"""Generate pairs within each group without sending the whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import lookup


def generate_tiled_pairs(
    df: DataFrame, group_col: str, member_cols: Sequence[str], tile: int
) -> DataFrame:
    """Return all pairs of rows sharing `group_col`, as structs `a` and `b` of `member_cols`.

    The first member column must be unique within its group; `a` has the smaller value. The output
    is quadratic, so callers must first filter `df` to the rows whose pairs they need. Each group is
    hashed into chunks of about `tile` members, and each pair of chunks is processed independently.
    """
    chunk_counts = df.groupBy(group_col).agg(
        F.ceil(F.count("*") / tile).alias("chunks")
    )
    chunks = (
        lookup(df, chunk_counts, group_col, how="inner")
        .groupBy(
            group_col,
            "chunks",
            F.pmod(F.xxhash64(member_cols[0]), "chunks").alias("chunk"),
        )
        .agg(F.collect_list(F.struct(*member_cols)).alias("members"))
    )
    other_chunk = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    tile_id = F.least("chunk", "partner") * F.col("chunks") + F.greatest(
        "chunk", "partner"
    )
    replicated = chunks.withColumn("partner", other_chunk).withColumn(
        "meeting", tile_id
    )
    # Repartition explicitly: the input is small, so Spark would otherwise coalesce a group's tiles.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = replicated.repartition(num_partitions, group_col, "meeting").groupBy(
        group_col, "meeting"
    )
    tiles = grouped.agg(F.collect_list("members").alias("sides")).select(
        F.element_at("sides", 1).alias("these"),
        F.element_at("sides", -1).alias("those"),
        (F.size("sides") == 1).alias("meets_itself"),
    )
    left, right = F.col("this"), F.col("that")
    is_ascending = left[member_cols[0]] < right[member_cols[0]]
    return (
        tiles.select("meets_itself", "those", F.explode("these").alias("this"))
        .select("meets_itself", "this", F.explode("those").alias("that"))
        .filter(is_ascending | ~F.col("meets_itself"))
        .select(
            F.when(is_ascending, left).otherwise(right).alias("a"),
            F.when(is_ascending, right).otherwise(left).alias("b"),
        )
    )
