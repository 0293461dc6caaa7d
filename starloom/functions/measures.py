"""Column expressions for monetary amounts and ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def item_value() -> Column:
    """Return price plus freight for an order item; null if either is null."""
    return F.col("price") + F.col("freight_value")


def round_to_cents(amount: Column | str) -> Column:
    """Round an amount to cents so that totals compare equal regardless of summation order."""
    return F.round(amount, 2)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def revenue(amount: Column | str) -> Column:
    """Sum an amount and round to cents, returning 0 if there are no non-null values."""
    return round_to_cents(zero_if_null(F.sum(amount)))


def percent(part: Column, total: Column | str) -> Column:
    """Return `part` as a percentage of `total`; null if `total` is 0."""
    return F.try_divide(part * 100.0, total)
