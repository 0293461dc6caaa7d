"""Key measures of the order fact table, their monthly aggregate, and month-over-month growth."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import calendar_months_between, year_month
from starloom.functions.measures import percent, round_to_cents
from starloom.functions.orders import CANCELED, DELIVERED, has_status
from starloom.sources.raw import open_raw
from starloom.sources.warehouse import Warehouse
from starloom.star.facts import assemble_order_facts
from starloom.star.stored import UNDATED, monthly_table, order_fact_table

# Growth between months with fewer orders than this is noise, and isn't reported.
MIN_ORDERS_FOR_GROWTH = 100


def delivered_orders() -> Column:
    """Return an aggregate expression that counts delivered orders in the order fact table."""
    return F.count_if(has_status(DELIVERED))


def on_time_pct() -> Column:
    """Return an aggregate expression for the percentage of delivered orders that weren't late."""
    delivered = delivered_orders()
    return percent(delivered - F.sum("is_late"), delivered)


# GMV includes canceled orders. `avg_review` is a mean of per-order means; for the mean of all
# scores see `weighted_review_monthly`.
MEASURES = {
    "total_orders": lambda: F.count("*"),
    "delivered_orders": delivered_orders,
    "canceled_orders": lambda: F.count_if(has_status(CANCELED)),
    "gmv": lambda: F.sum("total_order_value"),
    "avg_order_value": lambda: F.avg("total_order_value"),
    "on_time_pct": lambda: F.round(on_time_pct(), 2),
    "avg_review": lambda: F.avg("avg_review_score"),
    "unique_customers": lambda: F.count_distinct("customer_unique_id"),
}
SALES_MEASURES = ("total_orders", "gmv")


def get_measures(*names: str) -> list[Column]:
    """Return the requested `MEASURES` expressions, each aliased to its name."""
    return [MEASURES[name]().alias(name) for name in names]


def aggregate_by_month(
    facts: DataFrame, *aggregates: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate by purchase month and the `by` columns, excluding null `purchase_date` rows."""
    month_start = F.trunc("purchase_date", "month").alias("month_start")
    totals = (
        facts.filter(F.isnotnull("purchase_date"))
        .groupBy(month_start, *by)
        .agg(*aggregates)
    )
    return totals.select(year_month("month_start").alias("year_month"), "*")


def build_agg_order_monthly(facts: DataFrame) -> DataFrame:
    """Compute all `MEASURES` for each month that has orders."""
    return aggregate_by_month(facts, *get_measures(*MEASURES))


def compute_mom_growth(
    monthly: DataFrame, by: Sequence[str] = (), min_orders: int = MIN_ORDERS_FOR_GROWTH
) -> DataFrame:
    """Compute month-over-month growth against the previous available month in each `by` group.

    Growth is null where it would mislead, and `growth_status` gives the reason: there is no prior
    month, the months aren't consecutive, or either has fewer than `min_orders` orders.
    """
    # Each group has one row per month, so window partitions stay small.
    month_window = Window.partitionBy(*by).orderBy("month_start")
    lag_columns = ("month_start", *SALES_MEASURES)
    with_previous = monthly.select(
        *by,
        "year_month",
        *lag_columns,
        *(F.lag(name).over(month_window).alias(f"prev_{name}") for name in lag_columns),
    )
    months_apart = calendar_months_between("prev_month_start", "month_start")
    lower_order_count = F.least("total_orders", "prev_total_orders")
    skip_reason = (
        F.when(months_apart.isNull(), "no_prior_month")
        .when(months_apart > 1, "gap_in_months")
        .when(lower_order_count < min_orders, f"below_{min_orders}_order_floor")
    )
    changes = {
        "gmv_mom_growth_pct": _growth_pct("gmv"),
        "orders_mom_growth_pct": _growth_pct("total_orders"),
        "gmv_mom_change": round_to_cents(_change("gmv")),
    }
    return with_previous.select(
        "*",
        F.coalesce(skip_reason, F.lit("calculated")).alias("growth_status"),
        *(
            F.when(skip_reason.isNull(), change).alias(name)
            for name, change in changes.items()
        ),
    )


def compute_growth_by_state(facts: DataFrame) -> DataFrame:
    """Compute month-over-month growth in GMV and orders for each customer state."""
    monthly = aggregate_by_month(
        facts, *get_measures(*SALES_MEASURES), by=["customer_state"]
    )
    growth = compute_mom_growth(monthly, by=["customer_state"])
    return growth.drop("year_month", "prev_total_orders", "prev_gmv", "gmv_mom_change")


def _round_float_error(amount: Column | str) -> Column:
    """Round off floating-point error, which could mask a zero or flip a rounding tie."""
    return F.round(amount, 6)


def _change(measure: str) -> Column:
    return _round_float_error(F.col(measure) - F.col(f"prev_{measure}"))


def _growth_pct(measure: str) -> Column:
    return F.round(
        F.round(percent(_change(measure), _round_float_error(f"prev_{measure}")), 10), 2
    )


def rebuild_monthly(
    warehouse: Warehouse, version: int, label: str | None = None
) -> None:
    """Rebuild the monthly aggregate from the given version of the order fact table."""
    monthly = build_agg_order_monthly(order_fact_table(warehouse).read(version))
    monthly_table(warehouse).replace(monthly, label, based_on=version)


def refresh_monthly(warehouse: Warehouse) -> None:
    """Incrementally refresh the monthly aggregate from the changed order fact partitions."""
    facts = order_fact_table(warehouse)
    table = monthly_table(warehouse)
    if not table.exists() or (table.commit().based_on or 0) < facts.commit().origin:
        rebuild_monthly(warehouse, facts.version())
    elif months := facts.changed_since(table.commit().based_on) - {UNDATED}:
        month_starts = F.lit([f"{month}-01" for month in months]).cast("array<date>")
        one_row = warehouse.spark.range(0, 1, numPartitions=1)
        affected_months = one_row.select(F.explode(month_starts).alias("month_start"))
        recomputed = build_agg_order_monthly(facts.read_partitions(months))
        restated = affected_months.join(recomputed, "month_start", "left")
        changes = restated.withColumn("is_empty", F.isnull("total_orders"))
        table.upsert(changes, removed="is_empty", based_on=facts.version())


def agg_order_monthly(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the monthly aggregate: order volume, GMV, on-time rate, reviews and unique customers.

    If the target already contains the order fact table, it is used and the source isn't read.
    """
    warehouse = Warehouse(spark, target)
    if version := order_fact_table(warehouse).version():
        rebuild_monthly(warehouse, version)
    else:
        raw = open_raw(spark, source)
        related_tables = {
            "customers": raw.customers,
            "reviews": raw.reviews,
            "items": raw.items,
        }
        facts = assemble_order_facts(raw.orders, **related_tables)
        monthly_table(warehouse).replace(build_agg_order_monthly(facts))
    return monthly_table(warehouse).read().orderBy("month_start")


def mom_revenue_growth(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    min_orders: int = MIN_ORDERS_FOR_GROWTH,
) -> DataFrame:
    """Report month-over-month growth in GMV and orders, or the reason it was not calculated.

    Reads the monthly aggregate from `target` if given, otherwise computes it. No table is modified.
    """
    if target:
        monthly = Warehouse(spark, target).table("agg_order_monthly").read()
    else:
        raw = open_raw(spark, source)
        monthly = aggregate_by_month(
            assemble_order_facts(raw.orders, items=raw.items),
            *get_measures(*SALES_MEASURES),
        )
    return compute_mom_growth(monthly, min_orders=min_orders).orderBy("month_start")


def mom_growth_by_state(spark: SparkSession, source: str) -> DataFrame:
    """Report month-over-month growth by customer state, with the checks in `compute_mom_growth`."""
    raw = open_raw(spark, source)
    return compute_growth_by_state(
        assemble_order_facts(raw.orders, customers=raw.customers, items=raw.items)
    )
