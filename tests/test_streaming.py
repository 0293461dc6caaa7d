"""Tests that streaming results match batch results across micro-batch splits and restarts."""

import random
from pathlib import Path

import pytest

from starloom.functions.orders import ESTIMATE, PURCHASE
from starloom.ingest.text_tables import load_csv_folders
from starloom.jobs import JOBS
from starloom.sources.warehouse import Warehouse
from starloom.streaming.files import (
    live_raw_tables,
    maintain_raw_tables,
    stream_csv_ingest,
)
from starloom.streaming.order_feed import stream_overdue_orders
from starloom.streaming.sessions import stream_purchase_sessions
from tests.marketplace import generate_edge_case_tables
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    at,
    stopping_at,
    write_source,
)

# Job name -> (streaming input tables, last table committed in each micro-batch).
STREAMS = {
    "stream_order_state": (["order_updates"], "order_state"),
    "stream_hourly_status": (["order_updates"], "hourly_status"),
    "stream_overdue_orders": (["order_updates"], "overdue_orders"),
    "stream_daily_gmv": (["raw_orders", "raw_order_items"], "daily_gmv"),
    "stream_item_fact": (["raw_order_items"], "fact_order_items"),
    "stream_purchase_sessions": (["raw_orders"], "purchase_sessions"),
}


def remove_last_checkpoint_commit(target) -> None:
    """Delete the last checkpoint commit to simulate a crash between the writes and the commit."""
    (commits_dir,) = target.glob("progress/*/commits")
    last_commit = max(commits_dir.glob("[0-9]*"))
    for commit_file in commits_dir.glob(f"*{last_commit.name}*"):
        commit_file.unlink()


def run_with_injected_failures(spark, job, inputs, last_table, base_dir):
    """Run the job on three shuffled batches, failing the second midway and replaying the third."""
    tables = generate_edge_case_tables()
    source = base_dir / "source"
    target = base_dir / "target"
    shuffled = {
        name: random.Random(0).sample(tables[name], len(tables[name]))
        for name in inputs
    }
    write_source(
        source, **(tables | {name: rows[::3] for name, rows in shuffled.items()})
    )
    job(spark, str(source), target)

    for name, rows in shuffled.items():
        append_parquet_file(source, name, rows[1::3])
    with stopping_at(last_table):
        job(spark, str(source), target)

    for name, rows in shuffled.items():
        append_parquet_file(source, name, rows[2::3])
    job(spark, str(source), target)
    remove_last_checkpoint_commit(target)
    return job(spark, str(source), target)


def test_each_landed_file_is_appended_exactly_once(spark, odd_source, tmp_path):
    job = stream_csv_ingest
    loaded_df = run_with_injected_failures(
        spark, job, ["landing_files"], "loaded_files", tmp_path
    )
    assert_same_rows(loaded_df, stream_csv_ingest(spark, odd_source))
    streaming = Warehouse(spark, tmp_path / "target")
    batch = Warehouse(spark, tmp_path / "whole")
    load_csv_folders(spark, odd_source, batch.path)
    for name in batch.table_names():
        assert_same_rows(streaming.table(name).read(), batch.table(name).read())


def test_stream_resumes_after_backfill_and_keeps_tables_updated(spark, tmp_path):
    def make_file(day: int, name: str, body: str) -> dict:
        ts = at(f"2018-01-0{day}")
        return {
            "file_id": day,
            "folder": "f",
            "file_name": name,
            "landed_at": ts,
            "body": body,
        }

    files = [make_file(day, "a.csv", "x\n1\n1\n1,2") for day in (1, 2, 3)] + [
        make_file(9, "a.txt", "")
    ]
    source = write_source(tmp_path / "source", landing_files=files)
    target = tmp_path / "target"
    with stopping_at("backfill_files"):
        live_raw_tables(spark, source, target, "live")
    assert live_raw_tables(spark, source, target, "live").collect() == [
        ("a", 2, 4, 1, 2, 3, 6)
    ]

    new_files = [make_file(4, "A.csv", "y\n2"), make_file(5, "b.csv", "z")]
    append_parquet_file(tmp_path / "source", "landing_files", new_files)
    report = sorted(live_raw_tables(spark, source, target, "live").collect())
    assert report == [("a", 2, 4, 2, 3, 3, 7), ("b", 0, 0, 1, 0, 0, 0)]
    assert spark.table("live.raw_a").filter("y = '2'").count() == 1


def test_stream_item_fact_rejects_table_populated_by_batch_job(
    spark, odd_source, tmp_path
):
    JOBS["fact_order_items"](spark, odd_source, tmp_path)
    with pytest.raises(ValueError, match="double its rows"):
        JOBS["stream_item_fact"](spark, odd_source, tmp_path)


def test_csv_ingest_discovers_files_in_new_folders(spark, tmp_path):
    for file_count, folder in enumerate(["day 1", "day [2]"], 1):
        (tmp_path / "in" / folder).mkdir(parents=True)
        (tmp_path / "in" / folder / "sellers.csv").write_text(
            'seller_id\n"a\nb"\nc,d\n'
        )
        (tmp_path / "in" / folder / "notes.txt").write_text("not a table")
        loaded_df = stream_csv_ingest(spark, f"{tmp_path}/in/*", tmp_path / "target")
        assert (
            Warehouse(spark, tmp_path / "target").table("raw_sellers").read().count()
            == file_count
        )
    actual = sorted(loaded_df.drop("file_id").collect())
    assert actual == [("day 1", "sellers", 1, 1), ("day [2]", "sellers", 1, 1)]


def test_running_stream_cleans_up_staging_files(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "mart")
    landing_dir = tmp_path / "in"
    landing_dir.mkdir()
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.glob("*/*"))
    warehouse.register_views("running")
    query = maintain_raw_tables(str(landing_dir), warehouse).start()
    try:
        for file_count, name in enumerate(["first.csv", "second.csv"], 1):
            (tmp_path / name).write_text("id\n1\n")
            (tmp_path / name).rename(landing_dir / name)
            # Wait twice: the first call may return on a listing started before the file arrived.
            for _ in range(2):
                query.processAllAvailable()
            assert spark.table("running.loaded_files").count() == file_count
            assert set(checkpoint_dir.glob("*/*")) == initial_paths
    finally:
        query.stop()


def test_late_arriving_order_merges_two_sessions(spark, tmp_path):
    source = write_source(
        tmp_path, raw_customers=[{"customer_id": "c", "customer_unique_id": "u"}]
    )

    def process_orders(*times: str) -> list[int]:
        orders = [
            {"order_id": time, "customer_id": "c", PURCHASE: at(f"2018-01-01 {time}")}
            for time in times
        ]
        append_parquet_file(tmp_path, "raw_orders", orders)
        sessions_df = stream_purchase_sessions(spark, source, tmp_path / "target")
        return [
            row.order_count for row in sessions_df.orderBy("session_start").collect()
        ]

    assert process_orders("10:00", "11:00", "11:30:01") == [1, 1, 1]
    assert process_orders("10:30", "09:45") == [4, 1]


def test_overdue_alerts_fire_as_event_time_advances_and_clear_on_delivery(
    spark, tmp_path
):
    source = write_source(tmp_path)

    def process_update(day: int, order_id: str, status: str) -> list[tuple]:
        change = {
            "update_id": day,
            "changed_at": at(f"2018-01-{day}"),
            "is_deleted": False,
        }
        state = {
            "order_id": order_id,
            "order_status": status,
            ESTIMATE: at("2018-01-15"),
        }
        append_parquet_file(tmp_path, "order_updates", [change | state])
        alerts_df = stream_overdue_orders(spark, source, tmp_path / "target")
        return alerts_df.select("order_id", "days_overdue").collect()

    assert process_update(15, "slow", "shipped") == []
    assert process_update(18, "other", "canceled") == [("slow", 3)]
    assert process_update(16, "slow", "delivered") == []
