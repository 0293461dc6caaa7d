"""Shipping distance analysis, nearest-seller search and delivery hub placement."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.geo import great_circle_km
from starloom.functions.orders import is_delivered, timing_columns
from starloom.geography.centres import ZIP, with_centre, zip_centres
from starloom.operators.joins import find_hot_keys, lookup, salted_lookup
from starloom.operators.kmeans import assign_clusters, weighted_kmeans
from starloom.operators.nearest import find_nearest_sites
from starloom.session import materialize
from starloom.sources.raw import RawTables, open_raw

BAND_KM = 250
HUBS = 8


def with_shipping_km(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    centres: DataFrame,
) -> DataFrame:
    """Return the items of `orders` with order, customer and seller columns and distance in `km`."""
    destinations = lookup(
        orders, with_centre(customers, centres, "customer"), "customer_id"
    )
    seller_items = salted_lookup(
        items, with_centre(sellers, centres, "seller"), "seller_id"
    )
    km = great_circle_km("seller_lat", "seller_lng", "customer_lat", "customer_lng")
    shipments = salted_lookup(
        seller_items,
        destinations,
        "order_id",
        "inner",
        find_hot_keys(items, "order_id"),
    )
    return shipments.withColumn("km", km)


def summarize_by_distance_band(raw: RawTables, band_km: int = BAND_KM) -> DataFrame:
    """Aggregate freight and delivery time of delivered items by distance band (null if unknown)."""
    delivered = raw.orders.filter(is_delivered()).withColumns(timing_columns())
    centres = materialize(zip_centres(raw.geolocation), "centres")
    shipments = with_shipping_km(
        raw.items, delivered, raw.customers, raw.sellers, centres
    )
    return shipments.groupBy(
        (F.floor(F.col("km") / band_km) * band_km).alias("band_start_km")
    ).agg(
        F.count("*").alias("item_rows"),
        F.avg("km").alias("avg_km"),
        F.avg("freight_value").alias("avg_freight"),
        F.avg("days_to_deliver_actual").alias("avg_days_to_deliver"),
        F.sum("is_late").alias("late_rows"),
    )


def _count_by_zip_with_centre(
    df: DataFrame, role: str, centres: DataFrame, count_col: str
) -> DataFrame:
    """Count rows per zip prefix and add its centre, dropping prefixes without one."""
    counts = df.groupBy(F.col(f"{role}_{ZIP}").alias(ZIP)).agg(
        F.count("*").alias(count_col)
    )
    return centres.join(counts, ZIP)


def find_nearest_sellers(
    customers: DataFrame, sellers: DataFrame, centres: DataFrame
) -> DataFrame:
    """Find the nearest seller prefix for each customer prefix that has a centre."""
    demand = _count_by_zip_with_centre(customers, "customer", centres, "customer_rows")
    supply = _count_by_zip_with_centre(sellers, "seller", centres, "seller_count")
    demand = materialize(demand.withColumnRenamed(ZIP, "point"), "demand")
    supply = materialize(supply.withColumnRenamed(ZIP, "site"), "supply")
    nearest = lookup(
        find_nearest_sites(demand, supply),
        supply.select("site", "seller_count"),
        "site",
    )
    return demand.join(nearest, "point", "left").select(
        F.col("point").alias(f"customer_{ZIP}"),
        "customer_rows",
        F.col("site").alias(f"seller_{ZIP}"),
        F.round("distance_km", 3).alias("distance_km"),
        "seller_count",
    )


def place_hubs(
    orders: DataFrame, customers: DataFrame, centres: DataFrame, hubs: int = HUBS
) -> DataFrame:
    """Cluster customer prefixes into hubs using k-means weighted by order count.

    Hubs are numbered from south to north. The result is never worse than placing the hubs in the
    prefixes with the most orders.
    """
    customer_orders = salted_lookup(orders, customers, "customer_id", how="inner")
    demand = materialize(
        _count_by_zip_with_centre(customer_orders, "customer", centres, "order_count"),
        "demand",
    )
    rank = F.min(F.struct(-F.col("order_count"), ZIP))
    locations = demand.groupBy("lat", "lng").agg(rank.alias("rank"))
    initial_centres = [
        (row.lat, row.lng) for row in locations.orderBy("rank").take(hubs)
    ]
    weighted = demand.withColumnRenamed("order_count", "weight")
    sites = (
        weighted_kmeans(weighted, initial_centres) if initial_centres else [(0.0, 0.0)]
    )

    site = F.lit([list(position) for position in sites])[F.col("centre")]
    return assign_clusters(demand, sites).select(
        *demand.columns,
        (F.col("centre") + 1).cast("bigint").alias("hub_no"),
        site[0].alias("hub_lat"),
        site[1].alias("hub_lng"),
    )


def shipping_distance_bands(spark: SparkSession, source: str) -> DataFrame:
    """Report freight and delivery time by seller-to-customer distance band."""
    return summarize_by_distance_band(open_raw(spark, source))


def nearest_seller_zip(spark: SparkSession, source: str) -> DataFrame:
    """Find the nearest seller prefix for each customer prefix to identify underserved areas."""
    raw = open_raw(spark, source)
    centres = materialize(zip_centres(raw.geolocation), "centres")
    return find_nearest_sellers(raw.customers, raw.sellers, centres)


def delivery_hub_sites(spark: SparkSession, source: str, hubs: int = HUBS) -> DataFrame:
    """Place delivery hubs (default 8) by demand and assign each customer prefix to the nearest."""
    raw = open_raw(spark, source)
    return place_hubs(raw.orders, raw.customers, zip_centres(raw.geolocation), hubs)
