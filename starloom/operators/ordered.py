"""Skew-resistant window computations over groups of any size.

A plain window sends all rows of a group to one task. Here the rows are first range partitioned into
evenly sized slices, so a large group spans several of them. Windows run within each slice, and
results that cross a boundary are corrected from a table with at most two rows per slice. That
table's size is bounded by the number of shuffle partitions, so it is safe to broadcast.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import materialize

SLICE = "_slice"


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    totals: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add each row's 1-based `position` in its group, plus running totals and lag columns.

    `totals` maps output columns to the non-null columns to sum up to and including the current row.
    `previous` maps output columns to the columns to lag by one row. `order` must be unique within
    a group. If `keys` is empty, all rows form one group.
    """
    totals, previous = totals or {}, previous or {}
    slice_window = Window.partitionBy(SLICE, *keys).orderBy(*order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_totals = _assign_range_slices(df, keys, order).withColumns(
        {
            "position": F.count("*").over(running_window),
            **{
                name: F.sum(source).over(running_window)
                for name, source in totals.items()
            },
            **{
                name: F.lag(source).over(slice_window)
                for name, source in previous.items()
            },
        }
    )
    local_totals = materialize(local_totals, "running")

    group_key = F.struct(F.lit(0), *keys)
    sum_cols = ["position", *totals]
    lag_cols = (F.col(source).alias(name) for name, source in previous.items())
    last_rows = local_totals.groupBy(SLICE).agg(
        F.max(F.struct(group_key.alias("group"), *sum_cols, *lag_cols)).alias("last")
    )
    carry_window = Window.partitionBy("last.group").orderBy(SLICE)
    carryovers = last_rows.select(
        F.lead(SLICE).over(Window.orderBy(SLICE)).alias("_next"),
        F.struct(
            "last.group",
            *(
                F.sum(f"last.{name}").over(carry_window).alias(name)
                for name in sum_cols
            ),
            *(f"last.{name}" for name in previous),
        ).alias("_carry"),
    )

    carry = F.when(F.col("_carry.group").eqNullSafe(group_key), F.col("_carry"))
    is_first_row = F.col("position") == 1
    adjusted_cols = {
        **{name: F.col(name) + F.coalesce(carry[name], F.lit(0)) for name in sum_cols},
        **{
            name: F.when(is_first_row, carry[name]).otherwise(F.col(name))
            for name in previous
        },
    }
    joined = local_totals.join(
        F.broadcast(carryovers), F.col(SLICE) == F.col("_next"), "left"
    )
    return joined.withColumns(adjusted_cols).drop(SLICE, "_next", "_carry")


def build_scd2_versions(
    df: DataFrame, key: str, time_col: str, tiebreak_col: str, state: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive rows with the same `state` into one SCD Type 2 version.

    Returns the key, `version_no`, the state, `valid_from`, `valid_to` (null for the last version)
    and `row_count`. The key and time columns must be non-null; state comparison is null-safe.
    """
    local_versions = materialize(
        _versions_within_slices(df, key, time_col, tiebreak_col, state), "versions"
    )
    boundary_versions = _resolve_boundary_versions(local_versions, key)

    first_versions = boundary_versions.filter(F.col("local_no") == 1)
    offsets = first_versions.select(
        SLICE, key, (F.col("version_no") - 1).alias("offset")
    )
    interior_versions = (
        local_versions.join(
            F.broadcast(boundary_versions), [SLICE, key, "local_no"], "left_anti"
        )
        .join(F.broadcast(offsets), [SLICE, key], "left")
        .withColumn("version_no", F.col("local_no") + F.coalesce("offset", F.lit(0)))
    )
    merged_versions = boundary_versions.groupBy(key, "version_no", "state").agg(
        F.min("valid_from").alias("valid_from"),
        F.max_by("valid_to", SLICE).alias("valid_to"),
        F.sum("row_count").alias("row_count"),
    )
    columns = (key, "version_no", "state.*", "valid_from", "valid_to", "row_count")
    return interior_versions.select(*columns).unionByName(
        merged_versions.select(*columns)
    )


def _assign_range_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Range partition and add a slice ID. Boundaries are sampled, so materialize before reuse."""
    return df.repartitionByRange(*keys, *order).withColumn(
        SLICE, F.spark_partition_id()
    )


def _versions_within_slices(
    df: DataFrame, key: str, time_col: str, tiebreak_col: str, state: Sequence[str]
) -> DataFrame:
    events = df.select(key, time_col, tiebreak_col, F.struct(*state).alias("state"))
    slice_window = Window.partitionBy(SLICE, key).orderBy(time_col, tiebreak_col)
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = _assign_range_slices(
        events, [key], [time_col, tiebreak_col]
    ).withColumns(
        {
            "row_no": F.row_number().over(slice_window),
            "past_end": F.count("*").over(full_window) + 1,
            "is_change": ~F.col("state").eqNullSafe(F.lag("state").over(slice_window)),
        }
    )
    next_change = F.coalesce(F.lead("row_no").over(slice_window), "past_end")
    return numbered.filter("is_change").select(
        SLICE,
        key,
        F.row_number().over(slice_window).alias("local_no"),
        "state",
        F.col(time_col).alias("valid_from"),
        F.lead(time_col).over(slice_window).alias("valid_to"),
        (next_change - F.col("row_no")).alias("row_count"),
    )


def _resolve_boundary_versions(local_versions: DataFrame, key: str) -> DataFrame:
    """Return each slice's first and last version with their global `version_no` and `valid_to`.

    Parts of a version that spans a slice boundary get the same `version_no`.
    """
    version = F.struct(key, "local_no", "state", "valid_from", "valid_to", "row_count")
    ends = local_versions.groupBy(SLICE).agg(
        F.array(F.min(version), F.max(version)).alias("ends")
    )
    boundary_versions = ends.select(SLICE, F.inline(F.array_distinct("ends")))

    key_window = Window.partitionBy(key).orderBy(SLICE, "local_no")
    version_increment = (
        F.when(
            F.col("local_no") > 1,
            F.col("local_no") - F.lag("local_no", 1, 0).over(key_window),
        )
        .when(F.col("state").eqNullSafe(F.lag("state").over(key_window)), 0)
        .otherwise(1)
    )
    return boundary_versions.withColumn("begun", version_increment).withColumns(
        {
            "version_no": F.sum("begun").over(key_window),
            "valid_to": F.coalesce("valid_to", F.lead("valid_from").over(key_window)),
        }
    )
