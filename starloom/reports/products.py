"""Product and category reports.

`shares` arguments are the output of `build_order_shares` grouped by `product_category`.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.measures import item_value, percent, revenue, round_to_cents
from starloom.operators.joins import salted_lookup
from starloom.reports.shares import is_representative_share, build_order_shares
from starloom.session import materialize
from starloom.sources.raw import open_raw
from starloom.star.categories import translate_category, with_category
from starloom.star.dimensions import build_dim_products
from starloom.star.facts import assemble_order_facts
from starloom.star.monthly import get_measures, on_time_pct, aggregate_by_month


def aggregate_orders_by_category(shares: DataFrame) -> DataFrame:
    """Aggregate order-level measures by category.

    An order counts once, at its full value, in each category it has items in.
    """
    return (
        shares.filter(is_representative_share("product_category"))
        .groupBy("product_category")
        .agg(
            *get_measures("total_orders", "delivered_orders"),
            on_time_pct().alias("on_time_pct"),
            *get_measures("avg_review"),
            F.sum("total_order_value").alias("orders_value"),
        )
    )


def rank_categories_by_month(shares: DataFrame) -> DataFrame:
    """Compute each category's revenue, revenue share and rank per purchase month."""
    sales = aggregate_by_month(
        shares,
        F.sum("rows").alias("item_rows"),
        F.count_if(is_representative_share("product_category")).alias("total_orders"),
        revenue("value").alias("revenue"),
        by=["product_category"],
    )
    window = Window.partitionBy("year_month")
    return sales.drop("month_start").withColumns(
        {
            "share_pct": percent(
                F.col("revenue"), round_to_cents(F.sum("revenue").over(window))
            ),
            "revenue_rank": F.rank()
            .over(window.orderBy(F.desc("revenue")))
            .cast("bigint"),
        }
    )


def find_best_sellers(
    items: DataFrame, products: DataFrame, translations: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` products by revenue in each category, computed from raw item rows."""
    sales = (
        items.filter(F.isnotnull("product_id"))
        .groupBy("product_id")
        .agg(revenue(item_value()).alias("revenue"), F.count("*").alias("units"))
    )
    # Spark pushes the row number limit down to each task before shuffling by category.
    rank_window = Window.partitionBy("product_category").orderBy(
        F.desc("revenue"), "product_id"
    )
    categorised = translate_category(
        sales.join(products, "product_id", "left"), translations
    )
    ranked = categorised.select(
        *sales.columns,
        "product_category",
        F.row_number().over(rank_window).alias("position"),
    )
    top_products = materialize(
        ranked.filter(F.col("position") <= top_n), "best_sellers"
    )
    # Distinct counts are expensive, so compute them only for the top products.
    distinct_counts = (
        salted_lookup(items, top_products, "product_id", how="left_semi")
        .groupBy("product_id")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.count_distinct("seller_id").alias("seller_count"),
        )
    )
    return top_products.join(distinct_counts, "product_id").select(
        "product_category",
        F.col("position").cast("bigint"),
        "product_id",
        "revenue",
        "units",
        "order_count",
        "seller_count",
    )


def fit_freight_to_volume(items: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Fit a least-squares linear regression of item freight on product volume per category."""
    volume = "product_volume_cm3"
    freight = "freight_value"
    items_with_volume = salted_lookup(
        items.select("product_id", freight).filter(F.isnotnull(freight)),
        dim_products.filter(F.isnotnull(volume)),
        "product_id",
        how="inner",
    )
    # Compare min and max, as floating-point error can give a constant column a nonzero variance.
    volume_varies = F.min(volume) < F.max(volume)
    both_vary = volume_varies & (F.min(freight) < F.max(freight))
    stddev_product = F.stddev_pop(freight) * F.stddev_pop(volume)
    return items_with_volume.groupBy("product_category").agg(
        F.count("*").alias("item_rows"),
        F.avg(volume).alias("avg_volume_cm3"),
        F.avg(freight).alias("avg_freight"),
        F.when(volume_varies, F.regr_slope(freight, volume)).alias("slope"),
        F.when(volume_varies, F.regr_intercept(freight, volume)).alias("intercept"),
        F.when(
            both_vary, F.try_divide(F.covar_pop(freight, volume), stddev_product)
        ).alias("correlation"),
    )


def orders_by_category(spark: SparkSession, source: str) -> DataFrame:
    """Report on-time rate, reviews and order value, counting each order once per category."""
    raw = open_raw(spark, source)
    items = with_category(raw.items, raw.products, raw.translations)
    facts = assemble_order_facts(raw.orders, reviews=raw.reviews, items=raw.items)
    return aggregate_orders_by_category(
        build_order_shares(items, facts, "product_category")
    )


def category_monthly_sales(spark: SparkSession, source: str) -> DataFrame:
    """Report each category's monthly sales, revenue share and rank."""
    raw = open_raw(spark, source)
    items = with_category(raw.items, raw.products, raw.translations)
    shares = build_order_shares(
        items, assemble_order_facts(raw.orders), "product_category"
    )
    return rank_categories_by_month(shares)


def top_products_per_category(spark: SparkSession, source: str) -> DataFrame:
    """List the top ten products by revenue in each category."""
    raw = open_raw(spark, source)
    return find_best_sellers(raw.items, raw.products, raw.translations)


def freight_by_volume(spark: SparkSession, source: str) -> DataFrame:
    """Measure how freight cost varies with product volume in each category."""
    raw = open_raw(spark, source)
    return fit_freight_to_volume(
        raw.items, build_dim_products(raw.products, raw.translations)
    )
