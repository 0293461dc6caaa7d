"""Test reports and audits on a small set of orders against hand-calculated values."""

from datetime import date

import pytest

from starloom.functions.orders import APPROVAL, CARRIER, DELIVERY, ESTIMATE, PURCHASE
from starloom.jobs import JOBS
from tests.support import at, write_source

# Customer, status, value, then purchase, approval, carrier, delivery and estimate times in 2018.
ORDERS = {
    "quick": (
        "ann",
        "delivered",
        10,
        "01-01",
        "01-01 02",
        "01-02 02",
        "01-03 02",
        "01-09",
    ),
    "steady": (
        "bob",
        "delivered",
        20,
        "01-02",
        "01-02 04",
        "01-03 04",
        "01-06 04",
        "01-09",
    ),
    "late": (
        "ann",
        "delivered",
        40,
        "02-01",
        "02-01 01",
        "02-06 01",
        "02-09 01",
        "02-05",
    ),
    "canceled": ("cy", "canceled", 80, "02-03", None, None, None, "02-10"),
    "awaited": ("bob", "shipped", 5, "04-01", None, None, None, "04-03"),
    "nameless": (None, "shipped", 1, "04-02", None, None, None, None),
}


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    timestamp_cols = (PURCHASE, APPROVAL, CARRIER, DELIVERY, ESTIMATE)
    orders, customers, items = [], [], []
    for order_id, (customer, status, value, *times) in ORDERS.items():
        timestamps = {
            col: at(time and f"2018-{time}") for col, time in zip(timestamp_cols, times)
        }
        orders.append(
            {
                "order_id": order_id,
                "customer_id": order_id,
                "order_status": status,
                **timestamps,
            }
        )
        state = {"customer_state": "AA" if customer == "ann" else None}
        customers.append(
            {"customer_id": order_id, "customer_unique_id": customer, **state}
        )
        items.append({"order_id": order_id, "price": value - 0.5, "freight_value": 0.5})
    scores = [("quick", 5), ("quick", 5), ("late", 2), ("steady", None)]
    source = write_source(
        tmp_path_factory.mktemp("handful"),
        raw_orders=orders,
        raw_customers=customers,
        raw_order_items=items,
        raw_order_reviews=[
            {"order_id": order, "review_score": score} for order, score in scores
        ],
    )

    def collect_by_key(job: str, num_key_cols: int = 1) -> dict:
        rows = JOBS[job](spark, source).collect()
        return {
            row[:num_key_cols] if num_key_cols > 1 else row[0]: row[num_key_cols:]
            for row in rows
        }

    return collect_by_key


def test_rfm_assigns_equal_scores_to_ties(report):
    assert report("customer_rfm") == {
        "ann": (59, 2, 50.0, 1, 2, 2),
        "bob": (0, 2, 25.0, 4, 2, 1),
        "cy": (57, 1, 80.0, 2, 1, 4),
    }


def test_cube_distinguishes_null_state_from_grand_total(report):
    cube = report("kpi_cube", 4)
    assert cube["all", None, None, None] == (6, 3, 156.0, pytest.approx(200 / 3), 4.0)
    assert cube["state", None, None, None] == (4, 2, 106.0, 100.0, None)
    assert cube["year,state,status", 2018, "AA", "delivered"] == (2, 1, 50.0, 50.0, 4.0)
    assert cube["status", None, None, "shipped"] == (2, 1, 6.0, None, None)
    assert len(cube) == 20


def test_backlog_counts_orders_as_open_until_delivery_date(report):
    backlog = report("open_order_backlog")
    days = [(1, 2), (1, 3), (1, 6), (2, 5), (2, 6), (2, 9), (4, 3), (12, 31)]
    actual = [backlog[date(2018, *day)] for day in days]
    assert actual == [(2, 0), (1, 0), (0, 0), (1, 0), (1, 1), (0, 0), (2, 0), (2, 1)]


def test_rolling_windows_include_days_without_orders(report):
    sales = report("daily_sales_calendar")
    assert sales[date(2018, 1, 7)] == (0, 0.0, 30.0, 30.0, 2)
    assert sales[date(2018, 1, 8)] == (0, 0.0, 20.0, 30.0, 2)
    assert sales[date(2018, 1, 29)] == (0, 0.0, 0.0, 30.0, 1)
    assert sales[date(2018, 2, 3)] == (1, 80.0, 120.0, 150.0, 2)


def test_delay_is_attributed_to_stage_with_largest_overrun(report):
    assert report("late_stage_attribution") == {"late": (4, "carrier_handoff", 96.0)}


def test_gmv_bridge_omits_months_without_orders(report):
    bridge = report("gmv_growth_bridge", 2)
    assert {
        (month.month, segment): row for (month, segment), row in bridge.items()
    } == {
        (1, "new"): (2, 30.0, 0.0, 30.0),
        (2, "retained"): (1, 40.0, 10.0, 30.0),
        (2, "lapsed"): (1, 0.0, 20.0, -20.0),
        (2, "new"): (1, 80.0, 0.0, 80.0),
        (4, "returning"): (1, 5.0, 0.0, 5.0),
        (4, "unidentified"): (0, 1.0, 0.0, 1.0),
    }


def test_drift_ignores_changes_after_export(spark, tmp_path):
    def make_order(order_id: str, day: str = "01-01", **fields) -> dict:
        return {"order_id": order_id, PURCHASE: at(f"2018-{day}"), **fields}

    changes = [
        ("08-01", False, make_order("same")),
        ("08-02", False, make_order("drifted", "01-02", order_status="shipped")),
        ("08-03", True, make_order("deleted")),
        ("08-04", False, make_order("unexported")),
        ("08-05", True, make_order("gone")),
        ("09-02", False, make_order("unfed", "08-01")),
    ]
    updates = [
        {
            "update_id": n,
            "changed_at": at(f"2018-{day}"),
            "is_deleted": is_deleted,
            **order,
        }
        for n, (day, is_deleted, order) in enumerate(changes)
    ]
    exported = [
        *map(make_order, ["same", "drifted", "deleted", "old"]),
        make_order("unfed", "08-01"),
    ]
    source = write_source(tmp_path, raw_orders=exported, order_updates=updates * 2)
    assert sorted(JOBS["export_feed_drift"](spark, source).collect()) == [
        ("deleted", "deleted_in_feed", 2, None),
        ("drifted", "differs", 1, "order_purchase_timestamp,order_status"),
        ("unexported", "missing_in_export", 3, None),
        ("unfed", "missing_in_feed", None, None),
    ]
