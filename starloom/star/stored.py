"""Keys and partitioning of the incrementally refreshed star tables, shared by all their writers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.dates import year_month
from starloom.sources.tables import KeyedTable, PartitionedTable
from starloom.sources.warehouse import Warehouse

UNDATED = "undated"


def purchase_month() -> Column:
    """Return the partition expression: the month of `purchase_date`, or `UNDATED` if null."""
    return F.coalesce(year_month("purchase_date"), F.lit(UNDATED))


def order_fact_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the `fact_orders` table, partitioned by purchase month."""
    return warehouse.partitioned_table("fact_orders", purchase_month())


def customer_table(warehouse: Warehouse) -> KeyedTable:
    """Return the `dim_customers` table, keyed by `customer_unique_id`."""
    return warehouse.keyed_table("dim_customers", "customer_unique_id")


def monthly_table(warehouse: Warehouse) -> KeyedTable:
    """Return the `agg_order_monthly` table, keyed by month and partitioned by year."""
    year = F.year("month_start")
    return warehouse.keyed_table("agg_order_monthly", "month_start", partition=year)
