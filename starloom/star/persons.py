"""Orders joined to the person (unique customer) who placed them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import utc_date
from starloom.functions.orders import PURCHASE
from starloom.operators.joins import lookup
from starloom.star.rollups import compute_order_values

PERSON = "customer_unique_id"


def build_person_orders(
    orders: DataFrame, customers: DataFrame, items: DataFrame | None = None
) -> DataFrame:
    """Return orders of any status that have a purchase timestamp and a `customer_unique_id`.

    Adds the customer columns, `purchase_date` and, if `items` is given, `total_order_value`.
    """
    dated_orders = orders.filter(F.isnotnull(PURCHASE))
    joined = lookup(
        dated_orders, customers.filter(F.isnotnull(PERSON)), "customer_id", how="inner"
    )
    if items is not None:
        joined = joined.join(compute_order_values(items), "order_id", "left")
    return joined.withColumn("purchase_date", utc_date(PURCHASE))
