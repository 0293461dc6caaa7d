"""Centre coordinates and order metrics by zip prefix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.geo import great_circle_km
from starloom.functions.orders import is_valid_order
from starloom.operators.joins import lookup, salted_lookup
from starloom.operators.quantiles import compute_medians
from starloom.sources.raw import open_raw
from starloom.star.monthly import get_measures
from starloom.star.rollups import compute_order_values

ZIP = "zip_code_prefix"

# Points further than this from their prefix's centre are treated as mislocated outliers.
OUTLIER_DISTANCE_KM = 50


def zip_points(geolocation: DataFrame) -> DataFrame:
    """Return `zip_code_prefix`, `lat`, `lng`, `city` and `state` for points with a zip prefix."""
    names = (name.removeprefix("geolocation_") for name in geolocation.columns)
    return geolocation.toDF(*names).filter(F.isnotnull(ZIP))


def zip_means(geolocation: DataFrame) -> DataFrame:
    """Average `lat` and `lng` per prefix, as in the geolocation dimension. Either may be null."""
    return (
        zip_points(geolocation)
        .groupBy(ZIP)
        .agg(*(F.avg(c).alias(c) for c in ("lat", "lng")))
    )


def zip_centres(geolocation: DataFrame) -> DataFrame:
    """Return each prefix's centroid, excluding those with a null coordinate."""
    return zip_means(geolocation).filter(F.isnotnull("lat") & F.isnotnull("lng"))


def with_centre(df: DataFrame, centres: DataFrame, role: str) -> DataFrame:
    """Add `<role>_lat` and `<role>_lng` by joining on `<role>_zip_code_prefix`."""
    renamed = centres.toDF(*(f"{role}_{name}" for name in centres.columns))
    return lookup(df, renamed, f"{role}_{ZIP}")


def count_orders_by_zip(
    orders: DataFrame, customers: DataFrame, items: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Aggregate valid orders by customer zip prefix, adding coordinates where available."""
    measure_names = ("total_orders", "unique_customers", "gmv")
    customers_with_zip = customers.withColumnRenamed(f"customer_{ZIP}", ZIP).filter(
        F.isnotnull(ZIP)
    )
    sales = (
        lookup(
            orders.filter(is_valid_order()),
            customers_with_zip,
            "customer_id",
            how="inner",
        )
        .join(compute_order_values(items), "order_id", "left")
        .groupBy(ZIP)
        .agg(*get_measures(*measure_names))
    )
    return sales.join(zip_means(geolocation), ZIP, "left").select(
        ZIP, "lat", "lng", *measure_names
    )


def median_centres(geolocation: DataFrame) -> DataFrame:
    """Compute each prefix's median coordinates, outlier count and median-to-mean distance."""
    has_valid_coords = F.col("lat").between(-90, 90) & F.col("lng").between(-180, 180)
    points = zip_points(geolocation).filter(has_valid_coords).select(ZIP, "lat", "lng")
    medians = compute_medians(
        points.unpivot(ZIP, ["lat", "lng"], "axis", "value"), [ZIP, "axis"], "value"
    )
    centres = medians.groupBy(ZIP).pivot("axis", ["lat", "lng"]).max("median")
    centres = centres.toDF(ZIP, "centre_lat", "centre_lng")

    is_outlier = (
        great_circle_km("lat", "lng", "centre_lat", "centre_lng") > OUTLIER_DISTANCE_KM
    )
    zip_stats = (
        salted_lookup(points, centres, ZIP)
        .groupBy(*centres.columns)
        .agg(
            F.count("*").alias("point_count"),
            F.count_if(is_outlier).alias("stray_points"),
            F.avg("lat").alias("mean_lat"),
            F.avg("lng").alias("mean_lng"),
        )
    )
    mean_shift = great_circle_km("centre_lat", "centre_lng", "mean_lat", "mean_lng")
    return zip_stats.select(
        ZIP,
        "point_count",
        F.col("centre_lat").alias("lat"),
        F.col("centre_lng").alias("lng"),
        "stray_points",
        F.round(mean_shift, 3).alias("mean_shift_km"),
    )


def orders_by_zip_map(spark: SparkSession, source: str) -> DataFrame:
    """Report orders, customers and GMV by customer zip prefix, with coordinates for mapping."""
    raw = open_raw(spark, source)
    return count_orders_by_zip(raw.orders, raw.customers, raw.items, raw.geolocation)


def zip_median_centres(spark: SparkSession, source: str) -> DataFrame:
    """Compute an outlier-resistant centre for each zip prefix from its median coordinates."""
    return median_centres(open_raw(spark, source).geolocation)
