"""Stratified sharding: interleave sources proportionally so all training shards share one mix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.corpus import unpack_row_struct, pack_row_struct
from starloom.llm.groups import uniform, with_rank
from starloom.session import materialize


def interleave_into_shards(
    df: DataFrame,
    num_shards: int,
    stratum: str = "source",
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Assign each row a `shard` and a contiguous, zero-based `slot` within that shard.

    Each stratum is shuffled by a seeded hash of `key`, and its rows are spaced evenly from 0 to 1
    by fractional rank. A global sort on that fraction interleaves the strata, and the result is
    split into shards whose row counts differ by at most one. Each shard, and each range of slots
    in it, therefore holds every stratum in proportion, regardless of input order or partitioning.

    Null is a valid stratum and key. Ties on the key are broken by the other columns, and each
    duplicate row gets its own slot. Empty input gives empty output. Input columns are preserved,
    except `shard` and `slot`, which are overwritten.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    row = F.col("row")
    keyed = pack_row_struct(df).withColumns(
        {
            "stratum": F.struct(row[stratum].alias("name")),
            "draw": uniform(F.lit(seed), row[key]),
        }
    )
    shuffled = with_rank(keyed, ["stratum"], "draw", [F.xxhash64(row.cast("string"))])
    # Use a random offset per stratum so that single-row strata don't all land at the midpoint.
    fraction = (F.col("rank") + uniform(F.lit(seed), "stratum")) / F.col("group_size")
    spaced = materialize(
        shuffled.select(row, "stratum", fraction.alias("fraction")), "spaced"
    )

    ranked = with_rank(spaced, [], "fraction", ["stratum"])
    sharded = ranked.withColumn("shard", F.expr(f"rank * {num_shards} div group_size"))
    first_rank = F.expr(f"(shard * group_size + {num_shards - 1}) div {num_shards}")
    return unpack_row_struct(
        sharded, shard=F.col("shard").cast("int"), slot=F.col("rank") - first_rank
    )


def write_shards(interleaved: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard and sorted by slot. Fails if `path` already exists."""
    ordered = interleaved.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.parquet(path, mode="errorifexists", partitionBy="shard")
