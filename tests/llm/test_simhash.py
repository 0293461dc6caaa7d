"""Tests for weighted SimHash fingerprints and exact near-pair search using block tables."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starloom.llm import jobs
from starloom.llm import simhash as module
from starloom.llm.simhash import (
    block_masks,
    count_near_documents,
    hamming_distance,
    find_near_fingerprints,
    simhash,
)
from starloom.llm.words import find_words, shingles
from tests.llm.prose import (
    make_documents,
    replace_words,
    make_edge_case_rows,
    plain_shingles,
    make_prose,
)
from tests.support import collect_rows


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    term_counts = Counter(
        shingles(find_words(pa.array([text or ""])).hashes, 2).values.tolist()
    )
    weights = {
        term: round(64 * (1 + math.log(count))) for term, count in term_counts.items()
    }
    bit_sums = (
        sum(w if term >> bit & 1 else -w for term, w in weights.items())
        for bit in range(64)
    )
    return sum(1 << bit for bit, bit_sum in enumerate(bit_sums) if bit_sum > 0)


def make_clustered_fingerprints() -> list[int]:
    """Generate one large fingerprint cluster and many small ones, including exact duplicates."""
    rng = random.Random(0)
    centres = [rng.getrandbits(64)] * 200 + [rng.getrandbits(64) for _ in range(50)] * 4
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), n % 5)) for n in range(400)
    )
    return (
        np.array([a ^ b for a, b in zip(centres, flip_masks)], np.uint64)
        .view(np.int64)
        .tolist()
    )


def test_fingerprints_match_reference_simhash(spark):
    corpus_df = make_documents(
        spark,
        [*make_edge_case_rows(), (20, "a b " * 50 + make_prose(20, 1))],
        clashing=True,
    )
    for text, fingerprint in corpus_df.select("text", simhash("text")).collect():
        assert fingerprint % 2**64 == reference_simhash(text)


def test_mean_hamming_distance_increases_with_edit_count(spark):
    texts = [make_prose(1_000, n) for n in range(30)]
    rows = [
        (n, text, replace_words(text, n, text).upper())
        for text in texts
        for n in (0, 1, 100, 10_000)
    ]
    pairs_df = spark.createDataFrame(rows, "edits long, text string, edited string")
    distances_df = pairs_df.select(
        "edits", hamming_distance(simhash("text"), simhash("edited")).alias("bits")
    )
    mean = dict(distances_df.groupBy("edits").avg("bits").collect())
    assert 0 == mean[0] < mean[1] < 2 and 10 < mean[100] < 15 and 29 < mean[10_000] < 34


@pytest.mark.parametrize(
    "radius, chance_rows",
    [(0, 16), (3, 16), (3, 1e-6), (3, 1e-7), (5, 16), (8, 16), (8, 1e-3)],
)
def test_every_pair_within_radius_is_listed_once(
    spark, monkeypatch, radius, chance_rows
):
    monkeypatch.setattr(module, "PART_ROWS", 20)
    monkeypatch.setattr(module, "CHANCE_BUCKET_ROWS", chance_rows)
    fingerprints = sorted(set(make_clustered_fingerprints()))
    neighbours_df = find_near_fingerprints(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})), radius
    )
    pairs = neighbours_df.select("fingerprint", F.explode("near.fingerprint")).collect()
    expected = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if 0 < distance(a, b) <= radius
    ]
    assert sorted(map(tuple, pairs)) == expected


def test_neighbour_counts_include_exact_duplicates(spark, spread_out):
    rows = [
        *enumerate(make_clustered_fingerprints()),
        (500, None),
        (501, 7),
        (501, 7),
        (None, 6),
    ]
    fingerprints_df = spark.createDataFrame(rows, "doc_id long, fingerprint long")
    results = collect_rows(
        count_near_documents(fingerprints_df.withColumn("size", F.lit("own")), radius=3)
    )
    assert len(results) == len(rows) and {row["size"] for row in results} == {"own"}
    for row in results:
        fingerprint = row["fingerprint"]
        neighbour_ids = [
            n
            for n, other in rows
            if None not in (fingerprint, other) and distance(fingerprint, other) <= 3
        ]
        expected = (
            (len(neighbour_ids) - 1, min(set(neighbour_ids) - {None}))
            if neighbour_ids
            else (None, None)
        )
        assert (row["n_near"], row["first_near_id"]) == expected
    assert count_near_documents(fingerprints_df.limit(0)).count() == 0


def test_near_duplicate_recall_is_at_least_90_percent(spark):
    originals = [make_prose(500, n) for n in range(100)]
    near_duplicates = [replace_words(text, 9, text) for text in originals]
    for left, right in zip(
        map(plain_shingles, originals), map(plain_shingles, near_duplicates)
    ):
        assert 0.8 <= len(left & right) / len(left | right) < 0.9
    corpus_df = make_documents(spark, enumerate(originals + near_duplicates))
    rows = collect_rows(
        count_near_documents(corpus_df.withColumn("fingerprint", simhash("text")))
    )
    matched_rows = [row for row in rows if row["n_near"]]
    assert len(matched_rows) >= 0.9 * len(rows)
    assert all(
        (row["n_near"], row["first_near_id"]) == (1, row["doc_id"] % 100)
        for row in matched_rows
    )


def test_block_mask_count_increases_with_corpus_size():
    assert [
        len(block_masks(3, count)) for count in (10**5, 10**8, 3 * 10**10)
    ] == [4, 10, 20]


def test_job_neighbour_counts_match_brute_force(spark, sample):
    rows = collect_rows(jobs.document_fingerprints(spark, sample))
    fingerprints = np.array([row["fingerprint"] for row in rows]).view(np.uint64)
    expected_counts = (np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 8).sum(
        axis=1
    ) - 1
    assert [
        row["n_near"] for row in rows
    ] == expected_counts.tolist() and expected_counts.any()
