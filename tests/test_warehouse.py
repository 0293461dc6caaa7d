"""Tests for warehouse tables: atomic commits, upserts, partitions and catalog views."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starloom.session import RollingCheckpoint, materialize, new_shared_path
from starloom.sources import tables
from starloom.sources.warehouse import Warehouse
from tests.support import stopping_at


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path)


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "key string, value long")


def read_sorted_rows(table) -> list:
    return sorted(map(tuple, table.read().collect()), key=str)


def test_failed_or_interrupted_write_preserves_existing_rows(warehouse, frame):
    table = warehouse.table("t")
    table.replace(frame(("old", 1)))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(frame(("a", 1), ("b", 0)).withColumn("value", 1 / F.col("value")))
    with stopping_at("t"):
        table.replace(frame(("new", 2)))
    assert read_sorted_rows(table) == [("old", 1)]


def test_unused_folders_excludes_folders_referenced_by_latest_version(warehouse, frame):
    table = warehouse.partitioned_table("t", F.col("key"))
    table.replace(frame(("a", 1)))
    (stale_folder,) = table.commit().folders
    table.replace(frame(("a", 1), ("b", 2)))
    table.replace_partitions({"b"}, frame(("b", 3)))
    assert table.unused_folders() == [
        f"{table.path}/{stale_folder.removesuffix('/part=a')}"
    ]


def test_readers_have_snapshot_isolation(warehouse, frame):
    snapshot_df = warehouse.publish("t", frame(("old", 1)))
    assert warehouse.publish("t", frame(("new", 2))).collect() == [("new", 2)]
    assert snapshot_df.collect() == [("old", 1)]


def test_append_is_idempotent_and_allows_new_columns(warehouse, frame):
    table = warehouse.table("t")
    for _ in range(2):
        table.append(frame(("a", 1)), label="batch:0")
    table.compact()
    table.append(frame(("a", 1)), label="batch:0")
    table.append(frame(("b", 2)).withColumnRenamed("value", "other"), label="batch:1")
    assert read_sorted_rows(table) == [("a", 1, None), ("b", None, 2)]
    with pytest.raises(TypeError, match="value:string to value:bigint"):
        table.append(frame(("c", 3)).withColumn("value", F.lit("text")))


def test_upserts_update_delete_and_reinsert_across_compactions(
    warehouse, frame, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 2)
    table, expected = warehouse.keyed_table("t", "key", partition=F.lit(0)), {}
    batches = [
        {"a": 1, None: 2, "x": None},
        {"a": None, "b": 3},
        {None: 4},
        {"a": 5},
        {None: None},
    ]
    for batch in batches:
        table.upsert(
            frame(*batch.items()).withColumn("gone", F.isnull("value")), removed="gone"
        )
        expected = {key: value for key, value in (expected | batch).items() if value}
        assert read_sorted_rows(warehouse.table("t")) == sorted(
            expected.items(), key=str
        )
        assert len(table.commit().upserts) <= 2


def test_many_small_upserts_do_not_rewrite_base_files(spark, warehouse):
    def make_df(start: int, end: int, value_expr: str):
        return spark.range(start, end, numPartitions=1).selectExpr(
            "id", f"{value_expr} AS value"
        )

    table = warehouse.keyed_table("t", "id", partition=F.col("id") % 2)
    table.replace(make_df(0, 60_000, "xxhash64(id)"))
    base = table.commit().folders
    for batch in range(40):
        table.upsert(make_df(2 * (batch % 30), 2 * (batch % 30) + 1, f"{batch}L"))
    assert (
        table.commit().folders == base
        and len(table.commit().upserts) <= tables.MAX_FOLDERS
    )
    updated_df = table.read().filter("value BETWEEN 0 AND 39")
    assert sorted(row.value for row in updated_df.collect()) == list(range(10, 40))
    assert table.read().count() == 60_000


def test_large_upserts_rewrite_only_affected_partition(warehouse, frame, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 1)
    table = warehouse.keyed_table("t", "key", partition=F.col("key"))
    table.replace(frame(("a", 0), ("b", 0)))
    for value in (1, 2):
        table.upsert(frame(("b", value)))
    assert table.changed_since(1) == {"b"} and not table.commit().upserts
    assert read_sorted_rows(table) == [("a", 0), ("b", 2)]


def test_appends_are_compacted_when_folder_limit_is_exceeded(
    warehouse, frame, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 3)
    table = warehouse.table("t")
    for value in range(7):
        table.append(frame(("a", value)))
    assert read_sorted_rows(table) == [("a", value) for value in range(7)]
    assert len(table.commit().folders) <= 3 and warehouse.table("t").version() == 7


def test_replace_partitions_does_not_rewrite_other_partitions(warehouse, frame):
    table = warehouse.partitioned_table("t", F.col("key"))
    table.replace(frame(("a", 1), ("b", 2), ("c", 3)))
    original_files = table.read_partitions({"a"}).inputFiles()
    table.replace_partitions({"b", "c", "d"}, frame(("b", 20), ("d", 40)))
    assert read_sorted_rows(table) == [("a", 1), ("b", 20), ("d", 40)]
    assert table.read_partitions({"a"}).inputFiles() == original_files


def test_unpartitioned_table_is_partitioned_on_first_use(warehouse, frame):
    warehouse.publish("t", frame(("a", 1), ("b", 2)))
    warehouse.partitioned_table("t", F.col("key")).replace_partitions(
        {"b"}, frame(("b", 20))
    )
    assert read_sorted_rows(warehouse.table("t")) == [("a", 1), ("b", 20)]


def test_views_support_all_table_types_and_refresh_on_commit(spark, warehouse, frame):
    warehouse.table("grown").append(frame(("a", 1)))
    warehouse.table("grown").append(
        frame(("b", 2)).withColumnRenamed("value", "odd `name`")
    )
    warehouse.partitioned_table("parts", F.col("key")).replace(
        frame(("a", 1), ("b", 2))
    )
    warehouse.partitioned_table("void", F.col("key")).replace(frame())
    for value in (1, 2):
        warehouse.keyed_table("keyed", "key").upsert(frame(("a", value)))
    views = warehouse.register_views("mart")
    assert views == ["mart.grown", "mart.keyed", "mart.parts", "mart.void"]
    for name in warehouse.table_names():
        assert sorted(spark.table(f"mart.{name}").collect()) == read_sorted_rows(
            warehouse.table(name)
        )

    for name in ("keyed", "later"):
        Warehouse(spark, warehouse.path).publish(name, frame(("z", 9)))
        assert spark.table(f"mart.{name}").collect() == [("z", 9)]


def test_rolling_checkpoint_retains_only_latest_state(spark, frame):
    checkpoint = RollingCheckpoint("counting")
    state_df = frame(("a", 0))
    for _ in range(3):
        state_df = checkpoint.store(state_df.withColumn("value", F.col("value") + 1))
    assert state_df.collect() == [("a", 3)]
    assert (
        len(list(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/counting-*")))
        == 1
    )


def test_materialize_writes_to_checkpoint_dir(spark, frame):
    files = materialize(frame(("a", 1)), "rows").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_shared_path_falls_back_to_warehouse_dir_unless_local_on_cluster(
    spark, monkeypatch
):
    original_get = spark.conf.get
    warehouse_dir = original_get("spark.sql.warehouse.dir")

    def get_without_checkpoint_dir(_, key, *default):
        return None if key == "spark.checkpoint.dir" else original_get(key, *default)

    monkeypatch.setattr(type(spark.conf), "get", get_without_checkpoint_dir)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert new_shared_path(spark, "rows").startswith(f"{warehouse_dir}/scratch/")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_shared_path(spark, "rows")
