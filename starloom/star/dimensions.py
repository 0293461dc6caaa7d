"""The customer, product, seller and geolocation dimensions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import utc_date
from starloom.functions.measures import zero_if_null
from starloom.functions.orders import PURCHASE
from starloom.sources import schemas
from starloom.sources.raw import open_raw
from starloom.sources.warehouse import Warehouse
from starloom.star.categories import translate_category
from starloom.star.rollups import compute_order_values
from starloom.star.stored import customer_table

ADDRESS_COLUMNS = ("customer_zip_code_prefix", "customer_city", "customer_state")


def build_dim_customers(
    customers: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Build one row per `customer_unique_id`, since `customer_id` usually changes with each order.

    Canceled and invalid orders are included, so lifetime value overstates revenue. The address
    comes from the latest order, with null fields filled from the customer's other addresses.
    """
    order_stats = (
        orders.join(compute_order_values(items), "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("orders"),
            F.min(PURCHASE).alias("first_purchase"),
            F.max(PURCHASE).alias("last_purchase"),
            F.sum("total_order_value").alias("value"),
        )
    )
    latest_address = F.max(F.struct("last_purchase", *ADDRESS_COLUMNS))
    unique_customers = (
        customers.join(order_stats, "customer_id", "left")
        .groupBy("customer_unique_id")
        .agg(
            *(
                F.coalesce(latest_address[name], F.max(name)).alias(name)
                for name in ADDRESS_COLUMNS
            ),
            zero_if_null(F.sum("orders")).alias("total_orders"),
            utc_date(F.min("first_purchase")).alias("first_order_date"),
            utc_date(F.max("last_purchase")).alias("last_order_date"),
            F.sum("value").alias("lifetime_value"),
        )
    )
    return unique_customers.withColumn(
        "is_repeat_customer", (F.col("total_orders") > 1).cast("bigint")
    )


def product_volume() -> Column:
    """Return the volume in cubic centimetres, or null (not 0) if any measurement is missing."""
    return (
        F.col("product_length_cm")
        * F.col("product_height_cm")
        * F.col("product_width_cm")
    )


def build_dim_products(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Build one row per product, with a non-null category and its raw name for traceability."""
    return translate_category(products, translations).select(
        "product_id",
        "product_category",
        F.col("product_category_name").alias("product_category_pt"),
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
        product_volume().alias("product_volume_cm3"),
    )


def build_dim_sellers(sellers: DataFrame) -> DataFrame:
    """Build one row per seller, with the declared columns unchanged."""
    return sellers.select(*schemas.SELLERS.columns)


def build_dim_geolocation(geolocation: DataFrame) -> DataFrame:
    """Build one row per zip prefix, with mean coordinates and the most frequent city and state."""
    location_stats = geolocation.groupBy(
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        F.col("geolocation_city").alias("city"),
        F.col("geolocation_state").alias("state"),
    ).agg(
        F.count("*").alias("rows"),
        *(F.sum(f"geolocation_{axis}").alias(f"{axis}_sum") for axis in ("lat", "lng")),
        *(
            F.count(f"geolocation_{axis}").alias(f"{axis}_count")
            for axis in ("lat", "lng")
        ),
    )

    def mean(axis: str) -> Column:
        return F.try_divide(F.sum(f"{axis}_sum"), F.sum(f"{axis}_count")).alias(axis)

    def mode(name: str) -> Column:
        return F.max_by(
            name, F.struct(F.isnotnull(name), "rows", "city", "state")
        ).alias(name)

    return location_stats.groupBy("zip_code_prefix").agg(
        mean("lat"), mean("lng"), mode("city"), mode("state")
    )


def dim_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the person-level customer dimension, with lifetime value and repeat flag."""
    raw = open_raw(spark, source)
    table = customer_table(Warehouse(spark, target))
    table.replace(build_dim_customers(raw.customers, raw.orders, raw.items))
    return table.read()


def dim_products(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the product dimension, with translated category and volume."""
    raw = open_raw(spark, source)
    products = build_dim_products(raw.products, raw.translations)
    return Warehouse(spark, target).publish("dim_products", products)


def dim_sellers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the seller dimension, so that dashboards never have to read a raw table."""
    sellers = build_dim_sellers(open_raw(spark, source).sellers)
    return Warehouse(spark, target).publish("dim_sellers", sellers)


def dim_geolocation(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the geolocation dimension, with coordinates, city and state for each zip prefix."""
    geolocation = build_dim_geolocation(open_raw(spark, source).geolocation)
    return Warehouse(spark, target).publish("dim_geolocation", geolocation)
