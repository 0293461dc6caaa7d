"""Person-level customer reports.

`person_orders` arguments are the output of `build_person_orders`, including order values.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import calendar_months_between, days_between
from starloom.functions.measures import zero_if_null, percent, revenue, round_to_cents
from starloom.functions.orders import PURCHASE, is_canceled_or_unavailable
from starloom.operators.ordered import add_running_totals
from starloom.operators.quantiles import get_values_at_ranks
from starloom.session import materialize_with_metrics
from starloom.sources.raw import open_raw
from starloom.star.persons import PERSON, build_person_orders
from starloom.star.rollups import compute_order_values

RFM_GRADES = 5


def compute_realised_values(
    customers: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Compute order count and value per person, with and without canceled or unavailable orders."""
    is_realised = ~is_canceled_or_unavailable()
    order_totals = (
        orders.join(compute_order_values(items), "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("total_orders"),
            F.count_if(is_realised).alias("realised_orders"),
            F.sum("total_order_value").alias("lifetime_value"),
            F.sum(F.when(is_realised, F.col("total_order_value"))).alias(
                "realised_value"
            ),
        )
    )
    counts = (
        zero_if_null(F.sum(name)).alias(name)
        for name in ("total_orders", "realised_orders")
    )
    values = (F.sum(name).alias(name) for name in ("lifetime_value", "realised_value"))
    return (
        customers.join(order_totals, "customer_id", "left")
        .groupBy(PERSON)
        .agg(*counts, *values)
    )


def compute_cohort_retention(person_orders: DataFrame) -> DataFrame:
    """Compute monthly retention and GMV for cohorts defined by first purchase month."""
    person_months = person_orders.groupBy(
        PERSON, F.trunc("purchase_date", "month").alias("month")
    ).agg(F.sum("total_order_value").alias("gmv"))
    # Partitions in both windows hold at most one row per month, regardless of order volume.
    cohort_month = F.min("month").over(Window.partitionBy(PERSON))
    cohorts = (
        person_months.withColumn("cohort_month", cohort_month)
        .withColumn("months_since", calendar_months_between("cohort_month", "month"))
        .groupBy("cohort_month", "months_since")
        .agg(F.count("*").alias("active_customers"), F.sum("gmv").alias("gmv"))
    )
    # Every customer is active in their first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month",
        "months_since",
        "active_customers",
        cohort_size.alias("cohort_size"),
        percent(F.col("active_customers"), cohort_size).alias("retention_pct"),
        "gmv",
    )


def score_rfm(person_orders: DataFrame) -> DataFrame:
    """Assign each person RFM quintile scores from 1 to 5, by the share who rank strictly lower.

    At least k/5 of all persons rank lower if and only if the person's value exceeds the k/5
    quantile. Four thresholds per measure therefore determine every score without sorting persons.
    """
    persons, metrics = materialize_with_metrics(
        person_orders.groupBy(PERSON).agg(
            F.unix_date(F.max("purchase_date")).cast("bigint").alias("last_day"),
            F.count("*").alias("frequency"),
            revenue("total_order_value").alias("monetary"),
        ),
        "rfm",
        last_day=F.max("last_day"),
    )
    score_measures = {
        "r_score": "last_day",
        "f_score": "frequency",
        "m_score": "monetary",
    }
    values = persons.unpivot([], list(score_measures.values()), "measure", "value")

    def get_quintile_ranks(count: Column) -> list[Column]:
        return [
            F.ceil(count * quintile / RFM_GRADES) for quintile in range(1, RFM_GRADES)
        ]

    thresholds = dict(
        get_values_at_ranks(values, ["measure"], "value", get_quintile_ranks).collect()
    )
    scores = (
        sum(
            (F.col(measure) > cutoff).cast("bigint")
            for cutoff in thresholds.get(measure, [])
        )
        for measure in score_measures.values()
    )
    return persons.select(
        PERSON,
        (F.lit(metrics["last_day"]) - F.col("last_day")).alias("recency_days"),
        "frequency",
        "monetary",
        *(
            (F.lit(1).cast("bigint") + score).alias(name)
            for name, score in zip(score_measures, scores)
        ),
    )


def sequence_orders(person_orders: DataFrame) -> DataFrame:
    """Number each person's orders and add the previous order and the running total value."""
    orders = person_orders.select(
        "order_id",
        PERSON,
        PURCHASE,
        "purchase_date",
        zero_if_null("total_order_value").alias("value"),
    )
    return add_running_totals(
        orders,
        keys=[PERSON],
        order=[PURCHASE, "order_id"],
        totals={"value_to_date": "value"},
        previous={"previous_order_id": "order_id", "previous_date": "purchase_date"},
    ).select(
        "order_id",
        PERSON,
        F.col("position").alias("order_no"),
        "previous_order_id",
        days_between("previous_date", "purchase_date").alias("days_since_previous"),
        round_to_cents("value_to_date").alias("value_to_date"),
    )


def realised_ltv(spark: SparkSession, source: str) -> DataFrame:
    """Report each person's lifetime value with and without canceled and unavailable orders."""
    raw = open_raw(spark, source)
    return compute_realised_values(raw.customers, raw.orders, raw.items)


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Report how many of each month's new customers purchase again in each later month."""
    raw = open_raw(spark, source)
    return compute_cohort_retention(
        build_person_orders(raw.orders, raw.customers, raw.items)
    )


def customer_rfm(spark: SparkSession, source: str) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value."""
    raw = open_raw(spark, source)
    return score_rfm(build_person_orders(raw.orders, raw.customers, raw.items))


def customer_order_sequence(spark: SparkSession, source: str) -> DataFrame:
    """Number each person's orders, with days since the previous order and cumulative value."""
    raw = open_raw(spark, source)
    return sequence_orders(build_person_orders(raw.orders, raw.customers, raw.items))
