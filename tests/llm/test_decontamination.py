"""Tests that containment search matches a brute-force comparison of items and documents."""

from collections import Counter
from unittest.mock import Mock

import pytest

from starloom.llm import decontamination, jobs
from starloom.llm.containment import ContainmentIndex, choose_bin_width
from starloom.llm.decontamination import contained_items, drop_contaminated, find_leaks
from tests.llm.prose import (
    make_documents,
    replace_words,
    make_edge_case_rows,
    plain_shingles,
    make_prose,
    read_arrow_table,
)
from tests.support import assert_same_rows, collect_rows

BENCHMARK_ITEMS = [
    (n, make_prose(size, f"item {n}"))
    for n, size in enumerate([5, 6, 9, 14, 30, 60, 300] * 3)
]


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def reference_leaks(texts, items, threshold: float) -> set[tuple]:
    shingled_items = [(item_id, plain_shingles(text)) for item_id, text in items]
    shingled_docs = ((doc_id, plain_shingles(text)) for doc_id, text in texts)
    containments = (
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in shingled_docs
        for item_id, item_shingles in shingled_items
    )
    return {leak for leak in containments if leak[2] >= threshold}


def as_tuples(leaks_df) -> list[tuple]:
    return sorted(
        map(tuple, leaks_df.select("doc_id", "item_id", "containment").collect())
    )


@pytest.mark.parametrize(
    "threshold, block_bytes", [(0.3, 10**6), (0.5, 3_000), (1.0, 10**6)]
)
def test_finds_leaks_across_item_and_document_sizes(spark, threshold, block_bytes):
    texts = [
        (
            n,
            f"{make_prose(4 ** (n % 8), n)} {replace_words(BENCHMARK_ITEMS[n % 21][1], n % 5, n).upper()} {make_prose(9, -n)}",
        )
        for n in range(168)
    ]
    corpus_df = make_documents(spark, texts)
    benchmark_df = make_benchmark(spark, BENCHMARK_ITEMS)
    options = {"threshold": threshold, "block_bytes": block_bytes}
    expected = reference_leaks(texts, BENCHMARK_ITEMS, threshold)
    assert as_tuples(find_leaks(corpus_df, benchmark_df, **options)) == sorted(expected)
    clean_ids = {
        row["doc_id"]
        for row in collect_rows(drop_contaminated(corpus_df, benchmark_df, **options))
    }
    assert 0 < len(clean_ids) < 168 and clean_ids == set(range(168)) - {
        leak[0] for leak in expected
    }


@pytest.mark.parametrize("block_bytes", [10**6, 30_000])
def test_item_is_reported_once_when_any_passage_matches(spark, block_bytes):
    def slice_words(text: str, start: int, count: int) -> str:
        return " ".join(text.split()[start : start + count])

    quotes = (
        slice_words(BENCHMARK_ITEMS[n % 21][1], n % 11, 5 + n % 16) for n in range(200)
    )
    texts = [
        (n, f"{make_prose(4 ** (n % 6), n)} {quote}") for n, quote in enumerate(quotes)
    ]
    shingled_docs = [(n, plain_shingles(text)) for n, text in texts]
    expected = set()
    for item_id, item in BENCHMARK_ITEMS:
        item_shingles, starts = plain_shingles(item), range(len(item.split()) - 12)
        passages = [
            item_shingles,
            *(plain_shingles(slice_words(item, start, 13)) for start in starts),
        ]
        for n, doc_shingles in shingled_docs:
            if any(
                2 * len(passage & doc_shingles) >= len(passage) for passage in passages
            ):
                expected.add(
                    (n, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
                )

    corpus_df = make_documents(spark, texts)
    benchmark_df = make_benchmark(spark, [*BENCHMARK_ITEMS, (30, None)])
    leaks_df = find_leaks(
        corpus_df, benchmark_df, passage_words=13, block_bytes=block_bytes
    )
    assert as_tuples(leaks_df) == sorted(expected) and expected > reference_leaks(
        texts, BENCHMARK_ITEMS, 0.5
    )
    assert (
        find_leaks(corpus_df, make_benchmark(spark, []), passage_words=13).count() == 0
    )


def test_large_benchmark_is_indexed_one_block_at_a_time(spark, monkeypatch):
    index_spy = Mock(wraps=ContainmentIndex)
    monkeypatch.setattr(decontamination, "ContainmentIndex", index_spy)
    searches = contained_items(
        make_benchmark(spark, BENCHMARK_ITEMS), block_bytes=3_000
    )
    call_counts = [index_spy.call_count for _ in searches]
    assert len(call_counts) > 1 and call_counts == list(range(1, len(call_counts) + 1))


def test_bin_width_decreases_for_longer_documents_and_shorter_items():
    baseline_width = choose_bin_width(512, 32, 0.5, 1e-6)
    assert (
        choose_bin_width(16_384, 32, 0.5, 1e-6)
        < baseline_width
        < choose_bin_width(512, 256, 0.5, 1e-6)
    )


def test_handles_edge_case_documents_and_items(spark):
    duplicate_item = (1, make_prose(60, "repeated"))
    items = [
        duplicate_item,
        duplicate_item,
        (None, make_prose(20, "no id")),
        (2, None),
        (3, "?!"),
        (4, "ba"),
    ]
    corpus_df = make_documents(spark, make_edge_case_rows(), clashing=True)
    leaks = (
        find_leaks(corpus_df, make_benchmark(spark, items))
        .select("doc_id", "item_id")
        .collect()
    )
    assert Counter(map(tuple, leaks)) == {(6, 1): 2, (7, 1): 1, (None, None): 1}
    clean_df = drop_contaminated(corpus_df, make_benchmark(spark, items))
    assert (
        clean_df.columns == corpus_df.columns
        and clean_df.count() == len(make_edge_case_rows()) - 4
    )


def test_empty_tables_have_no_leaks(spark):
    assert (
        find_leaks(
            make_documents(spark, make_edge_case_rows()), make_benchmark(spark, [])
        ).count()
        == 0
    )
    assert (
        find_leaks(
            make_documents(spark, []), make_benchmark(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )


def test_job_matches_brute_force_on_sample(spark, sample):
    texts = [
        (row["doc_id"], row["text"])
        for row in read_arrow_table(sample, "documents").to_pylist()
    ]
    items = [
        (row["item_id"], row["text"])
        for row in read_arrow_table(sample, "benchmark").to_pylist()
    ]
    assert as_tuples(jobs.benchmark_leaks(spark, sample)) == sorted(
        reference_leaks(texts, items, 0.5)
    )


def test_every_block_drops_contaminated_rows_regardless_of_id(spark):
    items = [(n, make_prose(20, f"item {n}")) for n in range(12)]
    contaminated_rows = [
        (None if n % 2 else 1, f"{make_prose(50, n)} {item}") for n, item in items
    ]
    clean_rows = [
        (1, make_prose(50, "same id")),
        (None, make_prose(50, "no id")),
        (2, None),
        (2, None),
    ]
    corpus_df = make_documents(spark, contaminated_rows + clean_rows, clashing=True)
    clean_df = drop_contaminated(
        corpus_df, make_benchmark(spark, items), block_bytes=600
    )
    assert_same_rows(
        clean_df, collect_rows(make_documents(spark, clean_rows, clashing=True))
    )
