"""Product category logic shared by the product dimension, the item fact and the reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import lookup, salted_lookup

UNKNOWN_CATEGORY = "unknown"


def translate_category(df: DataFrame, translations: DataFrame) -> DataFrame:
    """Add `product_category` in English, falling back to `product_category_name`, then 'unknown'.

    The translation table is maintained manually and may contain duplicate categories. It is
    deduplicated by taking the minimum English name, which prevents join fan-out.
    """
    english_names = translations.groupBy("product_category_name").agg(
        F.min("product_category_name_english").alias("product_category")
    )
    category = F.coalesce(
        "product_category", "product_category_name", F.lit(UNKNOWN_CATEGORY)
    )
    return lookup(df, english_names, "product_category_name").withColumn(
        "product_category", category
    )


def with_category(
    items: DataFrame,
    products: DataFrame,
    translations: DataFrame,
    hot_keys: DataFrame | None = None,
) -> DataFrame:
    """Add `product_category` to each item, using 'unknown' for unmatched products.

    Pass `hot_keys` to reuse hot keys already computed for `items`.
    """
    categories = translate_category(products, translations).select(
        "product_id", "product_category"
    )
    categorised = salted_lookup(items, categories, "product_id", hot=hot_keys)
    return categorised.fillna(UNKNOWN_CATEGORY, "product_category")
