"""Build and publish the dashboard reports from the stored star schema.

A standalone report joins only the raw tables it needs. When refreshing many reports, it is cheaper
to read the prebuilt fact tables and compute shared joins once.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.rebuild import build_manifest, load_or_build_star
from starloom.reports import delivery, products, reviews, sales, sellers, timeline
from starloom.reports.shares import build_order_shares
from starloom.session import materialize, run_concurrently
from starloom.sources.raw import open_raw
from starloom.sources.warehouse import Warehouse
from starloom.star.monthly import compute_growth_by_state, compute_mom_growth
from starloom.star.persons import PERSON

# Order fact columns used by both the review score reports and the item reports.
ORDER_COLUMNS = (
    "order_id",
    "order_status",
    "purchase_date",
    "customer_state",
    "is_late",
    "total_order_value",
)


def _materialize_shared_joins(
    orders: DataFrame, items: DataFrame, raw_reviews: DataFrame
) -> list[DataFrame]:
    """Materialize the orders with review scores and the order shares, both without `order_id`."""
    scores_input = orders.select(*ORDER_COLUMNS, PERSON, "delay_bucket")
    shares_input = orders.select(
        *ORDER_COLUMNS, "avg_review_score", "days_to_deliver_actual"
    )
    joins = {
        "scored_orders": reviews.with_review_scores(scores_input, raw_reviews),
        "order_shares": build_order_shares(
            items, shares_input, "product_category", "seller_state"
        ),
    }
    steps = [
        partial(materialize, df.drop("order_id"), name) for name, df in joins.items()
    ]
    return run_concurrently(orders.sparkSession, steps)


def build_dashboard_reports(
    star: dict[str, DataFrame], raw_reviews: DataFrame
) -> dict[str, DataFrame]:
    """Return the reports keyed by table name. Those using individual scores need `raw_reviews`."""
    orders = star["fact_orders"]
    items = star["fact_order_items"]
    monthly = star["agg_order_monthly"]
    scored_orders, shares = _materialize_shared_joins(orders, items, raw_reviews)
    return {
        "mom_revenue_growth": compute_mom_growth(monthly),
        "mom_growth_by_state": compute_growth_by_state(orders),
        "month_spine": timeline.fill_missing_months(monthly, star["dim_date"]),
        "kpi_cube": sales.build_kpi_cube(scored_orders),
        "payment_mix_monthly": sales.compute_payment_mix(orders),
        "weighted_review_monthly": reviews.compute_monthly_review_means(scored_orders),
        "delay_bucket_reviews": reviews.aggregate_reviews_by_delay(scored_orders),
        "stage_hours_percentiles": delivery.compute_stage_percentiles(orders),
        "late_stage_attribution": delivery.attribute_delays_to_stages(orders),
        "orders_by_category": products.aggregate_orders_by_category(shares),
        "category_monthly_sales": products.rank_categories_by_month(shares),
        "freight_by_volume": products.fit_freight_to_volume(
            items, star["dim_products"]
        ),
        "seller_scorecard": sellers.score_sellers(items, orders, star["dim_sellers"]),
        "state_trade_lanes": sellers.aggregate_shipping_lanes(shares),
    }


def dashboard_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Publish the dashboard reports alongside the star schema and return their row counts.

    The star schema is built first only if it is missing from the target.
    """
    warehouse = Warehouse(spark, target)
    reports = build_dashboard_reports(
        load_or_build_star(source, warehouse), open_raw(spark, source).reviews
    )
    run_concurrently(
        spark,
        [partial(warehouse.publish, *report, run_id) for report in reports.items()],
    )
    return build_manifest(warehouse, dict.fromkeys(reports)).drop("value_total")
