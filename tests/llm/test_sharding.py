"""Tests that shards are balanced and each shard and its prefixes preserve source proportions."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from starloom.llm import jobs
from starloom.llm.sharding import interleave_into_shards, write_shards
from tests.llm.prose import (
    CLASHING_COLUMNS,
    make_documents,
    make_edge_case_rows,
    read_arrow_table,
)
from tests.support import assert_same_rows, index_by, collect_rows, settings


@pytest.fixture
def mixed(spark):
    source_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 > 0 THEN concat('small', id % 5) END"
    return spark.range(2_003).selectExpr("id AS doc_id", f"{source_expr} AS source")


def assert_slots_have_no_gaps(rows: list[dict], num_shards: int) -> None:
    slots_by_shard = [
        sorted(row["slot"] for row in rows if row["shard"] == n)
        for n in range(num_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


def test_shards_and_prefixes_preserve_source_proportions(mixed):
    rows = collect_rows(interleave_into_shards(mixed, 8))
    assert len(index_by("doc_id", rows)) == 2_003
    assert_slots_have_no_gaps(rows, 8)
    source_totals = Counter(row["source"] for row in rows)
    for shard in range(8):
        for prefix_length in (40, 251):
            prefix_counts = Counter(
                r["source"]
                for r in rows
                if r["shard"] == shard and r["slot"] < prefix_length
            )
            for source, total in source_totals.items():
                assert (
                    abs(prefix_counts[source] - prefix_counts.total() * total / 2_003)
                    < 2.5
                )


def test_shard_assignment_depends_on_seed_but_not_partitioning(spark, mixed):
    baseline = collect_rows(interleave_into_shards(mixed, 3))
    with settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        assert_same_rows(interleave_into_shards(mixed.repartition(5), 3), baseline)
    reseeded = index_by("doc_id", interleave_into_shards(mixed, 3, seed=1))
    assert (
        0.25
        < sum(r["shard"] == reseeded[r["doc_id"]]["shard"] for r in baseline) / 2_003
        < 0.42
    )


def test_assigns_slots_to_all_edge_case_rows_and_preserves_columns(spark):
    rows = collect_rows(
        interleave_into_shards(
            make_documents(spark, make_edge_case_rows(), clashing=True), 20
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(
        make_edge_case_rows()
    )
    assert {row[name] for row in rows for name in CLASHING_COLUMNS} == {"own"}
    assert_slots_have_no_gaps(rows, 20)
    assert interleave_into_shards(make_documents(spark, []), 8).count() == 0


def test_written_shards_are_sorted_by_slot(mixed, tmp_path):
    write_shards(interleave_into_shards(mixed, 2), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards/shard=1").glob("*.parquet"))
    assert [s for file in files for s in pq.read_table(file)["slot"].to_pylist()] == [
        *range(1_001)
    ]


def test_job_reports_slot_size_and_checksum_for_every_document(spark, sample):
    assignments = index_by("doc_id", jobs.training_shards(spark, sample))
    assert_slots_have_no_gaps(list(assignments.values()), jobs.SHARDS)
    for document in read_arrow_table(sample, "documents").to_pylist():
        utf8 = document["text"].encode()
        row = assignments[document["doc_id"]]
        assert (row["size"], row["text_crc32"]) == (len(utf8) + 1, zlib.crc32(utf8))
