"""Reviews, payments and items, each aggregated to one row per order.

Joining them to orders without aggregating first would fan out the rows and overcount order values.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.measures import item_value
from starloom.sources.raw import open_raw


def roll_up_reviews(reviews: DataFrame) -> DataFrame:
    """Compute the average score and review count per order. The count includes unscored reviews."""
    return reviews.groupBy("order_id").agg(
        F.avg("review_score").alias("avg_review_score"),
        F.count("*").alias("review_count"),
    )


def roll_up_payments(payments: DataFrame) -> DataFrame:
    """Compute the total paid, payment count, maximum installments and payment types per order."""
    payment_types = F.sort_array(F.collect_set("payment_type"))
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("total_payment_value"),
        F.count("*").alias("payment_count"),
        F.max("payment_installments").alias("max_installments"),
        F.when(F.size(payment_types) > 0, F.array_join(payment_types, ",")).alias(
            "payment_types"
        ),
    )


def roll_up_items(items: DataFrame) -> DataFrame:
    """Compute the item count, distinct product and seller counts, and value totals per order.

    Distinct counts use `collect_set`, where each set holds only one order's IDs. This needs one
    shuffle, whereas each `count_distinct` would need two, or make Spark triple every item row.
    """

    def distinct_count(column: str) -> Column:
        return F.size(F.collect_set(column)).cast("bigint")

    return items.groupBy("order_id").agg(
        F.count("*").alias("item_count"),
        distinct_count("product_id").alias("unique_product_count"),
        distinct_count("seller_id").alias("unique_seller_count"),
        F.sum("price").alias("total_items_price"),
        F.sum("freight_value").alias("total_freight"),
        F.sum(item_value()).alias("total_order_value"),
    )


def compute_order_values(items: DataFrame) -> DataFrame:
    """Compute only `total_order_value` for each order."""
    return items.groupBy("order_id").agg(F.sum(item_value()).alias("total_order_value"))


def review_agg(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate reviews by order ID, including IDs missing from the orders table."""
    return roll_up_reviews(open_raw(spark, source).reviews)


def payment_agg(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate payments by order ID, including IDs missing from the orders table."""
    return roll_up_payments(open_raw(spark, source).payments)


def item_agg(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate line items by order ID, including IDs missing from the orders table."""
    return roll_up_items(open_raw(spark, source).items)
