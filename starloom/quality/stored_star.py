"""Integrity and cross-table consistency checks for the stored star schema.

Tables are refreshed independently, so an interrupted or skipped job can leave one of them stale.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.orders import STAGE_COLUMNS, is_valid_order
from starloom.operators.joins import union_all
from starloom.plans.rebuild import load_or_build_star
from starloom.sources.warehouse import Warehouse
from starloom.star.monthly import SALES_MEASURES, get_measures, aggregate_by_month
from starloom.star.persons import PERSON

KEYS = {
    "dim_date": "date",
    "dim_customers": PERSON,
    "dim_products": "product_id",
    "dim_sellers": "seller_id",
    "dim_geolocation": "zip_code_prefix",
    "fact_orders": "order_id",
    "agg_order_monthly": "month_start",
}

# Floating-point sums of the same amounts can differ slightly depending on summation order.
ABSOLUTE_TOLERANCE = 0.005
RELATIVE_TOLERANCE = 1e-10


def find_violations(star: dict[str, DataFrame]) -> dict[tuple[str, str], DataFrame]:
    """Return the violating rows or keys for each (table, rule) pair."""
    orders = star["fact_orders"]
    items = star["fact_order_items"]
    violations = {
        (table, "key_is_unique"): star[table].groupBy(key).count().filter("count > 1")
        for table, key in KEYS.items()
    }
    for table in ("dim_products", "fact_order_items"):
        violations[table, "category_is_named"] = star[table].filter(
            F.isnull("product_category")
        )
    order_violations = {
        "status_fits_delivery": orders.filter(~is_valid_order()),
        "stage_hours_are_positive": orders.filter(F.least(*STAGE_COLUMNS.values()) < 1),
        "person_is_listed": _find_orphan_keys(
            orders, PERSON, star["dim_customers"], PERSON
        ),
        "date_is_listed": _find_orphan_keys(
            orders, "purchase_date", star["dim_date"], "date"
        ),
        "value_matches_items": _find_order_total_mismatches(orders, items),
    }
    violations |= {("fact_orders", rule): df for rule, df in order_violations.items()}
    stale_months = _find_monthly_total_mismatches(star["agg_order_monthly"], orders)
    return violations | {("agg_order_monthly", "sales_match_orders"): stale_months}


def _find_orphan_keys(
    facts: DataFrame, column: str, dimension: DataFrame, key: str
) -> DataFrame:
    foreign_keys = facts.select(F.col(column).alias(key)).dropna().distinct()
    return foreign_keys.join(dimension, key, "left_anti")


def _find_order_total_mismatches(orders: DataFrame, items: DataFrame) -> DataFrame:
    item_totals = items.groupBy("order_id").agg(
        F.sum("total_item_value").alias("items_value")
    )
    joined = orders.join(item_totals, "order_id", "left")
    return joined.filter(_amounts_differ("total_order_value", "items_value"))


def _find_monthly_total_mismatches(
    monthly_totals: DataFrame, orders: DataFrame
) -> DataFrame:
    recomputed = aggregate_by_month(orders, *get_measures(*SALES_MEASURES))
    joined = monthly_totals.alias("stored").join(
        recomputed.alias("fresh"), "month_start", "full"
    )
    counts_match = F.equal_null("stored.total_orders", "fresh.total_orders")
    return joined.filter(~counts_match | _amounts_differ("stored.gmv", "fresh.gmv"))


def _amounts_differ(left: str, right: str) -> Column:
    exceeds_tolerance = F.abs(
        F.col(left) - F.col(right)
    ) > ABSOLUTE_TOLERANCE + RELATIVE_TOLERANCE * F.abs(left)
    return exceeds_tolerance | (F.isnull(left) != F.isnull(right))


def star_integrity(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Count violations of each rule in the stored star schema to detect stale or duplicate rows.

    The star schema is built first only if it does not exist in the target.
    """
    violations = find_violations(load_or_build_star(source, Warehouse(spark, target)))
    counts = (
        df.select(*map(F.lit, labels), F.count("*"))
        for labels, df in violations.items()
    )
    return union_all(count.toDF("table_name", "rule", "violations") for count in counts)
