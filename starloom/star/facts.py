"""The order and line item fact tables."""

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.measures import item_value
from starloom.functions.orders import is_valid_order, timing_columns
from starloom.operators.joins import find_hot_keys, lookup, salted_lookup
from starloom.sources import schemas
from starloom.sources.raw import RawTables, open_raw
from starloom.sources.warehouse import Warehouse
from starloom.star.categories import with_category
from starloom.star.rollups import roll_up_items, roll_up_payments, roll_up_reviews
from starloom.star.stored import order_fact_table

CUSTOMER_COLUMNS = ("customer_unique_id", "customer_state", "customer_city")


def assemble_order_facts(
    orders: DataFrame,
    *,
    customers: DataFrame | None = None,
    reviews: DataFrame | None = None,
    payments: DataFrame | None = None,
    items: DataFrame | None = None,
    orders_repeat: bool = False,
) -> DataFrame:
    """Build the order fact with the columns available from the given tables.

    Returns one row per valid order, with delivery timings. Review, payment and item measures are
    null for orders with no matching records. `is_late` is 0 for undelivered orders, so on-time
    delivery rates must be computed over delivered orders only.

    If `orders_repeat` is set, each duplicate order keeps its row and joins are salted for skew.
    """
    facts = orders.select(*schemas.ORDERS.columns).filter(is_valid_order())
    if customers is not None:
        order_columns = facts.columns[1:]
        lookup_fn = salted_lookup if orders_repeat else lookup
        facts = lookup_fn(facts, customers, "customer_id")
        facts = facts.select("order_id", *CUSTOMER_COLUMNS, *order_columns)
    details = (
        (reviews, roll_up_reviews),
        (payments, roll_up_payments),
        (items, roll_up_items),
    )
    for detail_df, roll_up in details:
        if detail_df is not None and orders_repeat:
            hot_keys = find_hot_keys(orders, "order_id")
            facts = salted_lookup(facts, roll_up(detail_df), "order_id", hot=hot_keys)
        elif detail_df is not None:
            # Rollups are already partitioned by order_id, so these joins need only one shuffle.
            facts = facts.join(roll_up(detail_df), "order_id", "left")
    return _with_timings(facts.drop("customer_id"))


def _with_timings(facts: DataFrame) -> DataFrame:
    """Insert the timing columns in place of the raw column that shares the first one's name."""
    timings = timing_columns()
    columns = facts.columns
    index = columns.index(next(iter(timings)))
    timing_exprs = (expr.alias(name) for name, expr in timings.items())
    return facts.select(*columns[:index], *timing_exprs, *columns[index + 1 :])


def build_fact_orders(raw: RawTables, keep_duplicates: bool = False) -> DataFrame:
    """Build the order fact with all columns. `keep_duplicates` skips order deduplication."""
    return assemble_order_facts(
        raw.read(schemas.ORDERS) if keep_duplicates else raw.orders,
        customers=raw.customers,
        reviews=raw.reviews,
        payments=raw.payments,
        items=raw.items,
        orders_repeat=keep_duplicates,
    )


def build_fact_order_items(
    items: DataFrame, products: DataFrame, translations: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Enrich each item row with its product category and seller location.

    Items of missing or invalid orders are retained; `orphan_items` reports them.
    """
    hot_keys = find_hot_keys(items, "product_id", "seller_id")
    categorised = with_category(items, products, translations, hot_keys)
    return salted_lookup(categorised, sellers, "seller_id", hot=hot_keys).select(
        *schemas.ITEMS.columns,
        item_value().alias("total_item_value"),
        "product_category",
        "seller_state",
        "seller_city",
    )


def fact_orders(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the order fact: customer, delivery timings, and review, payment and item totals."""
    table = order_fact_table(Warehouse(spark, target))
    table.replace(build_fact_orders(open_raw(spark, source)))
    return table.read()


def fact_order_items(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the line item fact, the source for all product- and seller-level analysis."""
    raw = open_raw(spark, source)
    facts = build_fact_order_items(
        raw.items, raw.products, raw.translations, raw.sellers
    )
    return Warehouse(spark, target).publish("fact_order_items", facts)
