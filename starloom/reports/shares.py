"""Order shares: per-order subtotals by item attribute, such as category or seller state."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.measures import item_value


def build_order_shares(
    items: DataFrame, facts: DataFrame, *dimensions: str
) -> DataFrame:
    """Aggregate item `rows`, `value` and `freight` by order and `dimensions`, and join `facts`.

    The dimensions must have low cardinality, which bounds the shares per order regardless of its
    item count. The result can be rolled up by any one dimension: see `is_representative_share`.
    """
    shares = items.groupBy("order_id", *dimensions).agg(
        F.count("*").alias("rows"),
        F.sum(item_value()).alias("value"),
        F.sum("freight_value").alias("freight"),
    )
    flags = {
        _representative_flag_name(name): F.row_number().over(
            Window.partitionBy("order_id", name).orderBy(*dimensions)
        )
        == 1
        for name in dimensions
    }
    # Repartition by order so that all the windows and the join reuse one shuffle.
    return shares.repartition("order_id").withColumns(flags).join(facts, "order_id")


def is_representative_share(dimension: str) -> Column:
    """Return the flag marking exactly one `build_order_shares` row per order and dimension value."""
    return F.col(_representative_flag_name(dimension))


def _representative_flag_name(dimension: str) -> str:
    return f"counts_for_{dimension}"
