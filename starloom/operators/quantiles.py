"""Exact order statistics for groups of any size.

Spark's exact `percentile` holds all distinct values of a group in one task. That is fine for whole
hours or days, but not for high-cardinality values such as coordinates or amounts.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import lookup
from starloom.operators.ordered import add_running_totals


def get_values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks_fn: Callable[[Column], Sequence[Column]],
) -> DataFrame:
    """Return each group's values at the requested 1-based ranks, as the array `values`.

    `ranks_fn` computes the ranks from the group's row count. Nulls are not supported.
    """
    value_counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("copies"))
    ranked = add_running_totals(
        value_counts, keys, [value_col], totals={"last_rank": "copies"}
    )
    sizes = ranked.groupBy(*keys).agg(F.sum("copies").alias("size"))
    rank_values = [
        F.min(F.when(F.col("last_rank") >= rank, F.col(value_col)))
        for rank in ranks_fn(F.col("size"))
    ]
    return (
        lookup(ranked, sizes, *keys)
        .groupBy(*keys)
        .agg(F.array(*rank_values).alias("values"))
    )


def compute_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's exact `median`, averaging the two middle values for even counts."""

    def middle_ranks(size: Column) -> list[Column]:
        return [F.ceil(size / 2), F.floor(size / 2) + 1]

    middle_values = get_values_at_ranks(df, keys, value_col, middle_ranks)
    return middle_values.select(
        *keys, ((F.col("values")[0] + F.col("values")[1]) / 2).alias("median")
    )
