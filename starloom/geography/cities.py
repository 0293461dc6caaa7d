"""Resolve city spelling variants to a canonical name."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import normalize_name
from starloom.geography.centres import ZIP, zip_points
from starloom.operators.components import connected_components
from starloom.operators.joins import lookup
from starloom.session import materialize
from starloom.sources.raw import open_raw


def _most_common_city() -> Column:
    """Aggregate to the city with the highest `row_count`, breaking ties by ascending name."""
    return F.min(F.struct(-F.col("row_count"), "city"))["city"]


def most_common_city_by_zip(geolocation: DataFrame) -> DataFrame:
    """Return the most common city per prefix after normalizing accents, case and whitespace."""
    # Normalize each spelling once per prefix. Empty names get a null count instead of a filter,
    # because Spark would push that predicate down to the scan and normalize every row.
    spellings = (
        zip_points(geolocation).filter(F.isnotnull("city")).groupBy(ZIP, "city").count()
    )
    cities = (
        spellings.withColumn("city", normalize_name("city"))
        .groupBy(ZIP, "city")
        .agg(F.sum(F.when(F.col("city") != "", F.col("count"))).alias("row_count"))
        .filter(F.isnotnull("row_count"))
    )
    return cities.groupBy(ZIP).agg(
        _most_common_city().alias("city"),
        F.max("row_count").alias("city_rows"),
        F.sum("row_count").alias("named_rows"),
        F.count("*").alias("city_count"),
    )


def group_spellings(geolocation: DataFrame) -> DataFrame:
    """Group city spellings within a state that share a zip prefix, directly or transitively."""
    points = zip_points(geolocation).filter(
        F.isnotnull("state") & (F.col("city") != "")
    )
    zip_spellings = materialize(
        points.groupBy("state", "city", ZIP).count(), "spelling_uses"
    )
    spellings = zip_spellings.groupBy("state", "city").agg(
        F.sum("count").alias("row_count")
    )
    spellings = materialize(
        spellings.withColumn("node", F.monotonically_increasing_id()), "cities"
    )

    # Connect each prefix's spellings to a single anchor node to keep the edge count linear.
    members = lookup(zip_spellings, spellings, "state", "city")
    anchors = members.groupBy("state", ZIP).agg(F.min("node").alias("b"))
    edges = lookup(members, anchors, "state", ZIP).select(F.col("node").alias("a"), "b")

    grouped = spellings.join(connected_components(edges), "node", "left")
    component_id = F.coalesce("component", "node")
    grouped = materialize(grouped.withColumn("component", component_id), "groups")
    groups = grouped.groupBy("component").agg(
        _most_common_city().alias("main_city"), F.count("*").alias("group_size")
    )
    return lookup(grouped, groups, "component").drop("node", "component")


def zip_main_city(spark: SparkSession, source: str) -> DataFrame:
    """Find the most common city for each zip prefix, normalizing accents, case and whitespace."""
    return most_common_city_by_zip(open_raw(spark, source).geolocation)


def city_spelling_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group city spellings linked by shared zip prefixes and assign each group a canonical name."""
    return group_spellings(open_raw(spark, source).geolocation)
