"""Boundary and edge-case tests for the star schema's business rules."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from starloom.functions.orders import APPROVAL, CARRIER, DELIVERY, ESTIMATE, PURCHASE
from starloom.quality.orders import dropped_orders, orphan_items
from starloom.star.calendar import build_dim_date, generate_calendar_days, dim_date
from starloom.star.dimensions import dim_customers, dim_geolocation, dim_products
from starloom.star.facts import fact_order_items, fact_orders
from starloom.star.monthly import (
    agg_order_monthly,
    mom_revenue_growth,
    compute_mom_growth,
)
from starloom.star.rollups import item_agg, payment_agg, review_agg
from tests.support import at, index_by, collect_rows, write_source

# Order ID -> status, then approval, carrier, delivery and estimated delivery timestamps in 2017.
# Every order is purchased on 01-10 at 10:00.
EDGE_CASE_ORDERS = {
    "same_day": ("delivered", "01-10 10:30", "01-10 09:00", "01-20 23:59:59", "01-20"),
    "no_arrival": ("delivered", "01-10 12:00", None, None, "01-20"),
    "no_news": (None, None, None, None, "01-20"),
    "no_status": (None, "01-10 12:59:59", "01-12 12:00", "01-22 10:00", "01-20"),
    "no_promise": ("delivered", "01-10 12:00", "01-12 12:00", "01-22 10:00", None),
    "canceled": ("canceled", "01-10 12:00", "01-12 12:00", "01-30 10:00", "01-20"),
    "week_early": ("delivered", None, "01-12 12:00", "01-13 10:00", "01-20"),
    "day_early": ("delivered", "01-11 10:00", "01-12 12:00", "01-19 10:00", "01-20"),
    "late_3": ("delivered", "01-11 10:00", "01-12 12:00", "01-23", "01-20"),
    "late_4": ("delivered", "01-11 10:00", "01-12 12:00", "01-24", "01-20"),
    "late_14": ("delivered", "01-11 10:00", "01-12 12:00", "02-03", "01-20"),
    "late_15": ("delivered", "01-11 10:00", "01-12 12:00", "02-04", "01-20"),
    "backward": ("delivered", "01-11 10:00", "01-12 12:00", "01-10 08:30", "01-20"),
    "under_way": ("shipped", "01-10 10:00:01", None, None, "01-11"),
}

# Order ID -> actual, estimated and delay days; late flag; delivery bucket;
# hours in each of the three stages; total hours.
EDGE_CASE_TIMINGS = {
    "same_day": (10, 10, 0, 0, "3_on_time", None, None, 254, 253),
    "no_status": (None, 10, None, 0, "4_slightly_late_1to3_days", 2, 47, 238, 288),
    "no_promise": (12, None, None, 0, "6_very_late_15plus_days", 2, 48, 238, 288),
    "canceled": (None, 10, None, 0, "not_delivered", 2, 48, 430, 480),
    "week_early": (3, 10, -7, 0, "1_early_7plus_days", None, None, 22, 72),
    "day_early": (9, 10, -1, 0, "2_early_1to6_days", 24, 26, 166, 216),
    "late_3": (13, 10, 3, 1, "4_slightly_late_1to3_days", 24, 26, 252, 302),
    "late_4": (14, 10, 4, 1, "5_late_4to14_days", 24, 26, 276, 326),
    "late_14": (24, 10, 14, 1, "5_late_4to14_days", 24, 26, 516, 566),
    "late_15": (25, 10, 15, 1, "6_very_late_15plus_days", 24, 26, 540, 590),
    "backward": (0, 10, -10, 0, "1_early_7plus_days", 24, 26, None, -1),
    "under_way": (None, 1, None, 0, "not_delivered", None, None, None, None),
}

# Input: month, order count, GMV. Expected: growth status, GMV growth, order growth, GMV change.
EDGE_CASE_MONTHS = [
    ("2017-01", 100, 1000.0, "no_prior_month", None, None, None),
    ("2017-02", 150, 1500.0, "calculated", 50.0, 50.0, 500.0),
    ("2017-04", 200, 2000.0, "gap_in_months", None, None, None),
    ("2017-05", 99, 900.0, "below_100_order_floor", None, None, None),
    ("2017-06", 100, 1000.0, "below_100_order_floor", None, None, None),
    ("2017-07", 100, 0.0, "calculated", -100.0, 0.0, -1000.0),
    ("2017-08", 100, 500.0, "calculated", None, 0.0, 500.0),
    ("2017-09", 120, None, "calculated", None, 20.0, None),
    ("2017-11", 5, 10.0, "gap_in_months", None, None, None),
    ("2017-12", 130, 1300.0, "below_100_order_floor", None, None, None),
    ("2018-01", 117, 866.6, "calculated", -33.34, -10.0, -433.4),
    ("2018-03", 800, 200.0, "gap_in_months", None, None, None),
    ("2018-04", 799, 202.01, "calculated", 1.01, -0.13, 2.01),
]


def make_order_item(
    order_id: str, price: float | None, freight: float | None = 1.0, **extra
) -> dict:
    return {"order_id": order_id, "price": price, "freight_value": freight, **extra}


@pytest.fixture
def edge_source(tmp_path):
    timestamp_cols = (APPROVAL, CARRIER, DELIVERY, ESTIMATE)
    orders = [
        {
            "order_id": order_id,
            "order_status": status,
            PURCHASE: at("2017-01-10 10:00"),
            **{
                col: at(time and f"2017-{time}")
                for col, time in zip(timestamp_cols, times)
            },
        }
        for order_id, (status, *times) in EDGE_CASE_ORDERS.items()
    ]
    payments = [("voucher", 1, 5.0), ("credit_card", 3, 20.0), ("voucher", None, None)]
    payment_cols = ("payment_type", "payment_installments", "payment_value")
    return write_source(
        tmp_path,
        raw_orders=orders,
        raw_order_items=[
            *[make_order_item("same_day", 10.0, product_id="p", seller_id="s")] * 2,
            make_order_item("same_day", 7.0, None, product_id="q"),
            make_order_item("canceled", 99.0),
            make_order_item("no_arrival", 500.0),
            make_order_item("nowhere", 3.0),
        ],
        raw_order_payments=[
            *(
                {"order_id": "same_day", **dict(zip(payment_cols, payment))}
                for payment in payments
            ),
            {"order_id": "canceled"},
        ],
        raw_order_reviews=[
            {"order_id": "same_day", "review_score": s} for s in (5, 2, None)
        ],
    )


def test_delivery_timings_at_boundaries(spark, edge_source):
    fact_df = fact_orders(spark, edge_source)
    first, last = map(
        fact_df.columns.index, ("days_to_deliver_actual", "total_delivery_hours")
    )
    assert {
        row.order_id: row[first : last + 1] for row in fact_df.collect()
    } == EDGE_CASE_TIMINGS


def test_rollup_joins_do_not_fan_out_orders_or_fill_nulls_with_zero(spark, edge_source):
    fact_df = fact_orders(spark, edge_source)
    first = fact_df.columns.index("avg_review_score")
    metrics = {row.order_id: row[first:] for row in fact_df.collect()}
    assert metrics["same_day"] == (
        3.5,
        3,
        25.0,
        3,
        3,
        "credit_card,voucher",
        3,
        2,
        1,
        27,
        2,
        22,
    )
    assert metrics["canceled"] == (None, None, None, 1, None, None, 1, 0, 0, 99, 1, 100)
    assert metrics["late_3"] == (None,) * 12


def test_monthly_rates_use_delivered_orders_and_gmv_includes_canceled(
    spark, edge_source
):
    (month,) = collect_rows(agg_order_monthly(spark, edge_source))
    assert [month[f"{kind}_orders"] for kind in ("total", "delivered", "canceled")] == [
        12,
        9,
        1,
    ]
    assert (month["gmv"], month["avg_order_value"], month["on_time_pct"]) == (
        122.0,
        61.0,
        55.56,
    )


def test_audits_report_rows_excluded_from_fact_orders(spark, edge_source):
    dropped = {
        row.order_id: row.reason for row in dropped_orders(spark, edge_source).collect()
    }
    assert dropped == {"no_arrival": "delivered_without_time", "no_news": "null_status"}
    orphans = (
        orphan_items(spark, edge_source)
        .select("order_id", "reason", "item_value")
        .collect()
    )
    assert sorted(orphans) == [
        ("no_arrival", "dropped_order", 501.0),
        ("nowhere", "no_order", 4.0),
    ]
    assert (
        fact_order_items(spark, edge_source).agg(F.sum("total_item_value")).first()[0]
        == 627.0
    )


def test_mom_growth_is_null_when_months_are_not_comparable(spark):
    months = [
        (m, date.fromisoformat(f"{m}-01"), orders, gmv)
        for m, orders, gmv, *_ in EDGE_CASE_MONTHS
    ]
    schema = "year_month string, month_start date, total_orders long, gmv double"
    growth_df = compute_mom_growth(spark.createDataFrame(months[::-1], schema))
    actual_df = growth_df.drop(
        "month_start", "prev_month_start", "prev_total_orders", "prev_gmv"
    )
    assert sorted(actual_df.collect()) == EDGE_CASE_MONTHS


@pytest.mark.parametrize("job", [agg_order_monthly, mom_revenue_growth])
def test_monthly_reports_are_sorted_by_month(spark, spread_out, odd_source, job):
    months = [row.month_start for row in job(spark, odd_source).collect()]
    assert len(months) > 5 and months == sorted(months)


def test_mom_growth_applies_custom_min_orders_to_stored_aggregate(
    spark, odd_source, tmp_path
):
    agg_order_monthly(spark, odd_source, tmp_path)
    growth_df = mom_revenue_growth(spark, "never read", tmp_path, min_orders=100_000)
    statuses = {row.growth_status for row in growth_df.collect()}
    assert statuses == {"no_prior_month", "gap_in_months", "below_100000_order_floor"}


def test_calendar_weeks_start_on_sunday(spark):
    days = index_by("date", build_dim_date(generate_calendar_days(spark)))
    assert len(days) == 1096 and sum(day["is_weekend"] for day in days.values()) == 314
    expected_by_date = {
        date(2016, 1, 1): (6, 0, "Friday"),
        date(2016, 1, 3): (1, 1, "Sunday"),
        date(2017, 1, 1): (1, 1, "Sunday"),
        date(2017, 12, 31): (1, 53, "Sunday"),
        date(2018, 12, 31): (2, 52, "Monday"),
    }
    for day, expected in expected_by_date.items():
        row = days[day]
        assert (row["day_of_week"], row["week_of_year"], row["day_name"]) == expected


def test_dim_customers_uses_address_from_latest_order(spark, tmp_path):
    addresses = {"old": ("Zeta", "ZZ"), "new": ("Alfa", None)}
    source = write_source(
        tmp_path,
        raw_customers=[
            {"customer_id": customer_id, "customer_unique_id": "u"}
            | {"customer_city": city, "customer_state": state}
            for customer_id, (city, state) in addresses.items()
        ],
        raw_orders=[
            {"order_id": "1", "customer_id": "old", PURCHASE: at("2017-01-01 23:59")},
            {"order_id": "2", "customer_id": "new", PURCHASE: at("2018-01-01")},
        ],
        raw_order_items=[
            make_order_item("1", 4.0),
            make_order_item("1", 4.0),
            make_order_item("2", None),
        ],
    )
    (customer,) = dim_customers(spark, source).collect()
    assert customer == (
        "u",
        None,
        "Alfa",
        "ZZ",
        2,
        date(2017, 1, 1),
        date(2018, 1, 1),
        10.0,
        1,
    )


def test_category_falls_back_and_duplicate_translations_do_not_fan_out(spark, tmp_path):
    categories = {"twice": "jogos", "unlisted": "casa", "empty": "", "missing": None}
    source = write_source(
        tmp_path,
        raw_products=[
            {"product_id": p, "product_category_name": c} for p, c in categories.items()
        ],
        raw_category_translation=[
            {"product_category_name": "jogos", "product_category_name_english": english}
            for english in ("toys", "games", None)
        ],
    )
    actual = dict(
        dim_products(spark, source).select("product_id", "product_category").collect()
    )
    assert actual == {
        "empty": "",
        "missing": "unknown",
        "twice": "games",
        "unlisted": "casa",
    }


def test_geolocation_averages_coordinates_independently_and_uses_most_common_city(
    spark, tmp_path
):
    columns = [
        f"geolocation_{name}" for name in ("zip_code_prefix", "lat", "lng", "city")
    ]
    points = [
        ("01", 1.0, None, "a"),
        ("01", 3.0, 8.0, "a"),
        ("01", None, None, "b"),
        ("1",),
    ]
    points += [("01", None, None, None)] * 3
    source = write_source(
        tmp_path, raw_geolocation=[dict(zip(columns, point)) for point in points]
    )
    actual = sorted(dim_geolocation(spark, source).collect())
    assert actual == [("01", 2.0, 8.0, "a", None), ("1", None, None, None, None)]


def test_sentinel_date_adds_only_one_year_to_dim_date(spark, tmp_path):
    source = write_source(
        tmp_path, raw_orders=[{"order_id": "o", ESTIMATE: at("9999-12-31")}]
    )
    days_per_year = dict(dim_date(spark, source).groupBy("year").count().collect())
    assert days_per_year == {2016: 366, 2017: 365, 2018: 365, 9999: 365}


def test_review_agg_counts_duplicates_and_nulls_but_averages_non_null_scores(
    spark, tmp_path
):
    scores = [("a", 5), ("a", 5), ("a", 2), ("a", None), ("b", None)]
    reviews = [
        {"order_id": order_id, "review_score": score} for order_id, score in scores
    ]
    actual_df = review_agg(spark, write_source(tmp_path, raw_order_reviews=reviews))
    assert sorted(actual_df.collect()) == [("a", 4.0, 4), ("b", None, 1)]


def test_payment_agg_sums_values_and_lists_distinct_types(spark, tmp_path):
    columns = ("order_id", "payment_type", "payment_installments", "payment_value")
    rows = [("a", "voucher", 1, 10.0)] * 2 + [
        ("a", "card", 6, None),
        ("a", None, None, 2.5),
    ]
    payments = [dict(zip(columns, row)) for row in [*rows, ("b", None, None, None)]]
    a, b = sorted(
        payment_agg(
            spark, write_source(tmp_path, raw_order_payments=payments)
        ).collect()
    )
    assert a == ("a", 22.5, 4, 6, "card,voucher") and b == ("b", None, 1, None, None)


def test_item_with_null_freight_counts_toward_total_price_but_not_total_value(
    spark, tmp_path
):
    items = [
        *[make_order_item("a", 10.0, product_id="p", seller_id="s")] * 2,
        make_order_item("a", 5.0, None, product_id="q", seller_id="s"),
        make_order_item("a", None, 3.0),
        make_order_item("b", None, None),
    ]
    a, b = sorted(
        item_agg(spark, write_source(tmp_path, raw_order_items=items)).collect()
    )
    assert a == ("a", 4, 2, 1, 25.0, 5.0, 22.0) and b == (
        "b",
        1,
        0,
        0,
        None,
        None,
        None,
    )
