"""Test that full and incremental refreshes produce the same tables despite failures and reruns."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starloom.functions.orders import PURCHASE
from starloom.plans import incremental, order_merge
from starloom.plans.dashboard import dashboard_refresh
from starloom.plans.rebuild import (
    STAR_TABLES,
    MissingColumnsError,
    csv_to_growth_report,
    full_refresh,
)
from starloom.quality.stored_star import star_integrity
from starloom.sources.raw import open_raw
from starloom.sources.warehouse import Warehouse
from starloom.star.monthly import agg_order_monthly, mom_revenue_growth
from tests.marketplace import generate_edge_case_tables
from tests.support import (
    append_parquet_file,
    query_with_shared_sql,
    assert_matches_sql,
    assert_same_rows,
    at,
    stopping_at,
    write_source,
)

INCREMENTAL_JOBS = {
    "fact_orders": incremental.incremental_fact_orders,
    "agg_order_monthly": incremental.restate_monthly,
    "dim_customers": incremental.incremental_dim_customers,
}


@pytest.fixture(scope="module")
def rebuilt(spark, odd_source, tmp_path_factory):
    """Build the star schema from scratch, using orders with the entire change feed applied."""
    tables = generate_edge_case_tables() | {
        "raw_orders": query_with_shared_sql(odd_source, "FROM merged_orders")
    }
    target = tmp_path_factory.mktemp("rebuilt")
    full_refresh(
        spark, write_source(tmp_path_factory.mktemp("merged"), **tables), target
    )
    return Warehouse(spark, target)


def test_missing_columns_are_reported_before_any_write(spark, tmp_path):
    source = write_source(tmp_path / "source")
    (path,) = (tmp_path / "source" / "raw_order_items.parquet").iterdir()
    pq.write_table(pq.read_table(path).drop_columns(["price"]), path)
    with pytest.raises(MissingColumnsError, match="raw_order_items.price"):
        full_refresh(spark, source, tmp_path / "target")
    assert not (tmp_path / "target").exists()


def test_restarted_refresh_writes_only_missing_tables(spark, odd_source, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    with stopping_at("fact_orders"):
        full_refresh(spark, odd_source, tmp_path, run_id="monday")
    assert set(STAR_TABLES) - set(warehouse.table_names()) == {
        "fact_orders",
        "agg_order_monthly",
    }

    manifest = full_refresh(spark, odd_source, tmp_path, run_id="monday")
    assert_matches_sql(manifest, "full_refresh", odd_source)
    assert {warehouse.table(name).version() for name in STAR_TABLES} == {1}
    for name in set(STAR_TABLES) - {"dim_date"}:
        assert_matches_sql(warehouse.table(name).read(), name, odd_source)


def test_restarted_csv_pipeline_matches_uninterrupted_run(spark, odd_source, tmp_path):
    baseline = Warehouse(spark, tmp_path / "smooth")
    restarted = Warehouse(spark, tmp_path / "bumpy")
    csv_to_growth_report(spark, odd_source, baseline.path)
    for table in ("raw_order_items", "agg_order_monthly"):
        with stopping_at(table):
            csv_to_growth_report(spark, odd_source, restarted.path, run_id="monday")
    csv_to_growth_report(spark, odd_source, restarted.path, run_id="monday")
    assert (
        set(restarted.table_names()) == set(baseline.table_names()) > set(STAR_TABLES)
    )
    for name in baseline.table_names():
        assert_same_rows(restarted.table(name).read(), baseline.table(name).read())


@pytest.mark.parametrize("table", INCREMENTAL_JOBS)
def test_restarted_incremental_job_matches_full_refresh(
    spark, rebuilt, tmp_path, table
):
    job = INCREMENTAL_JOBS[table]
    tables = generate_edge_case_tables()
    target = tmp_path / "target"
    updates = tables["order_updates"]
    source = write_source(
        tmp_path / "source", **(tables | {"order_updates": updates[:200]})
    )
    job(spark, source, target)
    append_parquet_file(tmp_path / "source", "order_updates", updates[200:])
    with stopping_at(table):
        job(spark, source, target)
    target_table = Warehouse(spark, target).table(table)
    versions = set()
    for _ in range(2):
        assert_matches_sql(job(spark, source, target), job.__name__, source)
        assert_same_rows(target_table.read(), rebuilt.table(table).read())
        versions.add(target_table.version())
    assert len(versions) == 1


def test_incremental_jobs_resume_after_full_refresh(
    spark, odd_source, rebuilt, tmp_path
):
    incremental.restate_monthly(spark, odd_source, tmp_path)
    full_refresh(spark, odd_source, tmp_path)
    for table, job in INCREMENTAL_JOBS.items():
        job(spark, odd_source, tmp_path)
        target_table = Warehouse(spark, tmp_path).table(table)
        assert_same_rows(target_table.read(), rebuilt.table(table).read())


def test_integrity_checks_detect_corrupted_order(spark, sample, tmp_path):
    def get_violations() -> dict[str, int]:
        rows = star_integrity(spark, sample, tmp_path).collect()
        return {row.rule: row.violations for row in rows if row.violations}

    assert get_violations() == {}
    orders = Warehouse(spark, tmp_path).table("fact_orders")
    corruptions = {
        "status_fits_delivery": (
            "order_delivered_customer_date",
            F.lit(None).cast("timestamp"),
        ),
        "stage_hours_are_positive": ("approve_stage_hours", F.lit(0).cast("bigint")),
        "person_is_listed": ("customer_unique_id", F.lit("stranger")),
        "date_is_listed": ("purchase_date", F.lit("1999-01-01").cast("date")),
        "value_matches_items": ("total_order_value", F.lit(-1.0)),
    }
    orders.append(
        orders.read()
        .filter("is_late = 1")
        .limit(1)
        .withColumns(dict(corruptions.values()))
    )
    assert get_violations() == dict.fromkeys(
        [*corruptions, "key_is_unique", "sales_match_orders"], 1
    )


def test_order_month_change_rewrites_only_affected_partitions(spark, tmp_path):
    def make_order(order_id: str, day: str) -> dict:
        return {"order_id": order_id, "order_status": "shipped", PURCHASE: at(day)}

    orders = [make_order("stays", "2018-01-05"), make_order("moves", "2018-02-05")]
    source = write_source(tmp_path, raw_orders=orders)
    warehouse = Warehouse(spark, tmp_path / "w")
    full_refresh(spark, source, warehouse.path)
    files_before = set(warehouse.table("fact_orders").read().inputFiles())

    change = {"update_id": 1, "changed_at": at("2018-04-01"), "is_deleted": False}
    append_parquet_file(
        tmp_path, "order_updates", [change | make_order("moves", "2018-03-05")]
    )
    (moved_order,) = incremental.incremental_fact_orders(
        spark, source, warehouse.path
    ).collect()
    assert moved_order[:4] == ("moves", "updated", "2018-02", "2018-03")
    (unchanged_file,) = files_before & set(
        warehouse.table("fact_orders").read().inputFiles()
    )
    assert "2018-01" in unchanged_file

    # Corrupt the unaffected partition's file so that any attempt to read it fails.
    path = Path(urlparse(unchanged_file).path)
    contents = path.read_bytes()
    path.write_bytes(b"unreadable")
    incremental.restate_monthly(spark, source, warehouse.path)
    path.write_bytes(contents)
    months = warehouse.table("agg_order_monthly").read().collect()
    assert sorted(month.year_month for month in months) == ["2018-01", "2018-03"]
    assert agg_order_monthly(
        spark, "no-such-source", warehouse.path
    ).collect() == sorted(months)
    restated = incremental.restate_monthly(spark, source, warehouse.path).collect()
    assert [row[1:3] for row in sorted(restated)] == [(1, 1), (1, 0), (0, 1)]


def test_restarted_feed_to_growth_report_matches_full_refresh(
    spark, odd_source, rebuilt, tmp_path
):
    with stopping_at("agg_order_monthly"):
        incremental.feed_to_growth_report(spark, odd_source, tmp_path)
    report = incremental.feed_to_growth_report(spark, odd_source, tmp_path)
    for name in INCREMENTAL_JOBS:
        assert_same_rows(
            Warehouse(spark, tmp_path).table(name).read(), rebuilt.table(name).read()
        )
    common_cols = ("year_month", "gmv", *incremental.GROWTH_COLUMNS)
    expected = mom_revenue_growth(spark, odd_source, rebuilt.path)
    assert_same_rows(report.select(*common_cols), expected.select(*common_cols))


def test_upsert_resumes_between_batches_and_is_idempotent(
    spark, odd_source, tmp_path, monkeypatch
):
    table = Warehouse(spark, tmp_path).table("orders")
    original_merge = order_merge.merge_batch

    def fail_after_first_batch(*args) -> None:
        original_merge(*args)
        raise InterruptedError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="on purpose"):
        patch.setattr(order_merge, "merge_batch", fail_after_first_batch)
        order_merge.upsert_orders(spark, odd_source, tmp_path)
    assert table.version() == 2
    for _ in range(2):
        merged = order_merge.upsert_orders(spark, odd_source, tmp_path)
        assert_matches_sql(merged, "upsert_orders", odd_source)
        assert table.version() == 1 + order_merge.BATCHES


def test_merge_handles_out_of_order_and_replayed_batches(spark, odd_source, tmp_path):
    raw = open_raw(spark, odd_source)
    table = order_merge.open_orders_table(Warehouse(spark, tmp_path), raw.orders)
    early, middle, late = order_merge.split_into_arrival_batches(raw.updates, 3)
    for batch in (late, early, middle, early):
        order_merge.merge_batch(table, batch)
    assert_matches_sql(
        order_merge.read_current_orders(table), "upsert_orders", odd_source
    )
