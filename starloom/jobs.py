"""Job registry. Each job takes a SparkSession and a source folder, and returns a DataFrame."""

from starloom.baskets import affinity, centrality
from starloom.geography import centres, cities, distances
from starloom.ingest import inspection, mapped_exports, text_tables, typed_tables
from starloom.models import (
    anomalies,
    category_guess,
    complaints,
    delivery_time,
    demand,
    recommendations,
    repurchase,
    review_risk,
)
from starloom.plans import dashboard, incremental, order_merge, rebuild
from starloom.quality import attributes, feed_drift, orders, stored_star, tables
from starloom.reports import (
    customers,
    delivery,
    estimates,
    growth_bridge,
    products,
    reviews,
    sales,
    sellers,
    timeline,
)
from starloom.star import calendar, dimensions, facts, history, monthly, rollups
from starloom.streaming import files, live_sales, order_feed, sessions

JOBS_BY_AREA = {
    "Star schema": (
        calendar.dim_date,
        dimensions.dim_customers,
        dimensions.dim_products,
        dimensions.dim_sellers,
        dimensions.dim_geolocation,
        rollups.review_agg,
        rollups.payment_agg,
        rollups.item_agg,
        facts.fact_orders,
        facts.fact_order_items,
        monthly.agg_order_monthly,
        monthly.mom_revenue_growth,
        monthly.mom_growth_by_state,
        history.order_status_history,
        history.customer_address_history,
    ),
    "Loading": (
        inspection.landing_file_audit,
        inspection.infer_csv_schemas,
        text_tables.load_csv_folders,
        text_tables.load_detected_tables,
        typed_tables.load_report,
        typed_tables.load_orders_validated,
        typed_tables.load_reviews_text,
        mapped_exports.load_mapped_exports,
    ),
    "Refreshing": (
        rebuild.full_refresh,
        rebuild.csv_to_growth_report,
        dashboard.dashboard_refresh,
        order_merge.upsert_orders,
        incremental.incremental_fact_orders,
        incremental.restate_monthly,
        incremental.incremental_dim_customers,
        incremental.feed_to_growth_report,
    ),
    "Audits": (
        orders.orphan_items,
        orders.dropped_orders,
        orders.timestamp_order_audit,
        orders.payment_reconciliation,
        orders.gmv_reconciliation,
        feed_drift.export_feed_drift,
        tables.grain_audit,
        tables.broken_references,
        tables.raw_column_profile,
        attributes.ambiguous_locations,
        attributes.translation_gaps,
        stored_star.star_integrity,
    ),
    "Reports": (
        timeline.month_spine,
        timeline.open_order_backlog,
        timeline.daily_sales_calendar,
        customers.realised_ltv,
        customers.cohort_retention,
        growth_bridge.gmv_growth_bridge,
        customers.customer_rfm,
        customers.customer_order_sequence,
        delivery.delivery_timing,
        delivery.delay_bucket,
        delivery.stage_hours,
        delivery.late_stage_attribution,
        delivery.stage_hours_percentiles,
        products.orders_by_category,
        products.category_monthly_sales,
        products.top_products_per_category,
        products.freight_by_volume,
        reviews.weighted_review_monthly,
        reviews.delay_bucket_reviews,
        sales.kpi_cube,
        sales.payment_mix_monthly,
        sales.order_funnel_monthly,
        sellers.seller_scorecard,
        sellers.state_trade_lanes,
        sellers.seller_revenue_pareto,
        estimates.approx_unique_customers,
        estimates.approx_delivery_percentiles,
        estimates.approx_heavy_hitters,
        estimates.approx_category_overlap,
    ),
    "Geography": (
        centres.orders_by_zip_map,
        centres.zip_median_centres,
        cities.zip_main_city,
        cities.city_spelling_groups,
        distances.shipping_distance_bands,
        distances.nearest_seller_zip,
        distances.delivery_hub_sites,
    ),
    "Baskets": (
        affinity.products_bought_together,
        affinity.frequent_category_sets,
        centrality.product_copurchase_rank,
    ),
    "Streams": (
        files.stream_csv_ingest,
        files.live_raw_tables,
        order_feed.stream_order_state,
        order_feed.stream_hourly_status,
        order_feed.stream_overdue_orders,
        live_sales.stream_daily_gmv,
        live_sales.stream_item_fact,
        sessions.stream_purchase_sessions,
    ),
    "Models": (
        delivery_time.delivery_days_estimate,
        delivery_time.late_delivery_risk,
        delivery_time.open_order_risk,
        review_risk.low_review_risk,
        repurchase.repurchase_propensity,
        category_guess.missing_category_guess,
        demand.weekly_demand_forecast,
        recommendations.product_recommendations,
        complaints.review_complaint_topics,
        anomalies.unusual_orders,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_AREA.values() for job in jobs}
