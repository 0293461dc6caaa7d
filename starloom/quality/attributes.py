"""Audits of dimension attributes that are resolved from conflicting values or use a fallback."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.measures import item_value, zero_if_null
from starloom.operators.joins import lookup, union_all
from starloom.sources.raw import open_raw


def find_ambiguous_keys(df: DataFrame, source_name: str, key: str) -> DataFrame:
    """Find keys with multiple cities or states. `source_name` is the prefix of those columns."""
    return (
        df.filter(F.isnotnull(key))
        .groupBy(F.lit(source_name).alias("source"), F.col(key).alias("location_key"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(f"{source_name}_city").alias("city_count"),
            F.count_distinct(f"{source_name}_state").alias("state_count"),
        )
        .filter(F.greatest("city_count", "state_count") > 1)
    )


def find_translation_gaps(
    products: DataFrame, translations: DataFrame, items: DataFrame
) -> DataFrame:
    """Find categories without exactly one English name, with their product counts and sales."""
    translation_counts = translations.groupBy("product_category_name").agg(
        F.count_distinct("product_category_name_english").alias("english_names")
    )
    problem = (
        F.when(F.isnull("product_category_name"), "no_category")
        .when(F.isnull("english_names"), "not_listed")
        .when(F.col("english_names") == 0, "no_english_name")
        .when(F.col("english_names") > 1, "several_names")
    )
    sales = items.groupBy("product_id").agg(
        F.count("*").alias("rows"), F.sum(item_value()).alias("value")
    )
    return (
        lookup(products, translation_counts, "product_category_name")
        .withColumn("problem", problem)
        .filter(F.isnotnull("problem"))
        .join(sales, "product_id", "left")
        .groupBy("product_category_name", "problem")
        .agg(
            F.count("*").alias("product_count"),
            zero_if_null(F.sum("rows")).alias("item_rows"),
            F.sum("value").alias("item_value"),
        )
    )


def ambiguous_locations(spark: SparkSession, source: str) -> DataFrame:
    """Find the persons and zip prefixes with conflicting city or state values."""
    raw = open_raw(spark, source)
    persons = find_ambiguous_keys(raw.customers, "customer", "customer_unique_id")
    zip_prefixes = find_ambiguous_keys(
        raw.geolocation, "geolocation", "geolocation_zip_code_prefix"
    )
    return union_all([persons, zip_prefixes])


def translation_gaps(spark: SparkSession, source: str) -> DataFrame:
    """List the categories with missing or conflicting translations, along with their sales."""
    raw = open_raw(spark, source)
    return find_translation_gaps(raw.products, raw.translations, raw.items)
