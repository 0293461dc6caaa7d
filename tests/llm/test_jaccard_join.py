"""Tests that the Jaccard join finds the same links and classes as a brute-force comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import cells, crowds, jobs
from starloom.llm.groups import assign_to_tiles
from starloom.llm.jaccard_join import drop_near_duplicates, jaccard_classes
from starloom.llm.minhash import JaccardSearch, prune_candidate_pairs
from starloom.llm.words import shingle_sets
from tests.llm.prose import (
    make_documents,
    replace_words,
    make_edge_case_rows,
    plain_shingles,
    make_prose,
    read_arrow_table,
    make_words,
)
from tests.support import assert_same_rows, collect_rows


def reference_classes(texts: dict[int, str], threshold: float = 0.8) -> list[dict]:
    shingles = {
        doc_id: set(map(hash, plain_shingles(text))) for doc_id, text in texts.items()
    }
    classes = {doc_id: {doc_id} for doc_id in texts}
    link_counts = Counter()
    for a, b in combinations(texts, 2):
        overlap = len(shingles[a] & shingles[b])
        similarity = overlap and overlap / (
            len(shingles[a]) + len(shingles[b]) - overlap
        )
        if texts[a] == texts[b] or similarity >= threshold:
            link_counts.update((a, b))
            if classes[a] is not classes[b]:
                merged = classes[a] | classes[b]
                classes.update(dict.fromkeys(merged, merged))
    return [
        {"doc_id": n, "class_id": min(classes[n]), "n_links": link_counts[n]}
        for n in texts
    ]


def make_edge_case_corpus() -> dict[int, str]:
    """Build a corpus of Jaccard similarity edge cases.

    Includes a large cluster near the threshold, exact duplicates, a transitive chain,
    documents sharing a passage, and a pair exactly at the threshold.
    """
    cluster = [replace_words(make_prose(150, "crowd"), n % 5, n) for n in range(200)]
    chain = [
        " ".join(make_words(500, "chain")[start : start + 100])
        for start in range(0, 400, 8)
    ]
    overlapping = [
        f"{make_prose(80, 'passage')} {make_prose(5 + n, n)}" for n in range(60)
    ]
    boundary_cases = [" ".join(make_words(54, "tie")[:count]) for count in (54, 44, 35)]
    texts = [
        *cluster,
        *chain,
        *overlapping,
        *boundary_cases,
        "One two",
        "one, TWO!",
        "one two three",
    ]
    return {n * 7_919 % 1_009: text for n, text in enumerate(texts)}


def test_links_and_classes_are_exact_when_cells_are_tiled(
    spark, spread_out, monkeypatch
):
    monkeypatch.setattr(cells, "PART_ROWS", 25)
    assert_same_rows(
        jaccard_classes(make_documents(spark, make_edge_case_corpus())),
        reference_classes(make_edge_case_corpus()),
    )


@pytest.fixture
def crowd_seats(monkeypatch):
    """Use small partitions and record the tile assignment count per large-cluster comparison."""
    assignment_counts = []

    def compare_cells_spy(partitioned_df, *args):
        assignment_counts.append(assign_to_tiles(partitioned_df).count())
        return cells.compare_cells(partitioned_df, *args)

    monkeypatch.setattr(cells, "PART_ROWS", 10)
    monkeypatch.setattr(crowds, "compare_cells", compare_cells_spy)
    return assignment_counts


def test_texts_that_only_share_a_template_are_not_compared(spark, crowd_seats):
    texts = {n: f"{make_prose(80, 'template')} {make_prose(21, n)}" for n in range(700)}
    texts |= {
        700: make_prose(80, "template"),
        701: f"{make_prose(80, 'template')} {make_prose(19, 701)}",
    }
    texts |= {702: f"{texts[0]} more"}
    assert_same_rows(
        jaccard_classes(make_documents(spark, texts)), reference_classes(texts)
    )
    assert 0 < sum(crowd_seats) < len(texts)


def test_deduplicates_large_cluster_without_comparing_all_pairs(spark, crowd_seats):
    words = make_words(400, "original")
    near_duplicates = [replace_words(" ".join(words[:300]), 1, n) for n in range(500)]
    # Each text is too dissimilar to the near-duplicates to be linked, except via its predecessor.
    chain = [" ".join(words[start : start + 300]) for start in (25, 50, 75)]
    separate_cluster = [
        " ".join(make_words(36, "apart") + words[:end]) for end in (263, 264)
    ]
    texts = dict(
        enumerate([" ".join(words[:300]), *near_duplicates, *chain, *separate_cluster])
    )

    retained_ids = {
        row["doc_id"]
        for row in collect_rows(drop_near_duplicates(make_documents(spark, texts)))
    }
    assert (
        retained_ids
        == {row["class_id"] for row in reference_classes(texts)}
        == {0, 504}
    )
    all_pairs_assignments = len(near_duplicates) ** 2 / cells.PART_ROWS
    assert 0 < min(crowd_seats) and sum(crowd_seats) < all_pairs_assignments / 10


def test_supports_custom_threshold(spark):
    classes_df = jaccard_classes(
        make_documents(spark, make_edge_case_corpus()), JaccardSearch(threshold=0.9)
    )
    assert_same_rows(classes_df, reference_classes(make_edge_case_corpus(), 0.9))


def test_posterior_matches_beta_distribution_tail():
    similarity = (np.arange(100_000) + 0.5) / 100_000
    for matches in (10, 24, 30):
        density = similarity**matches * (1 - similarity) ** (30 - matches)
        tail = density[similarity >= 0.8].sum() / density.sum()
        assert JaccardSearch().posterior(30)[matches] == pytest.approx(tail, rel=1e-3)


def test_pruning_drops_dissimilar_pairs_early_and_keeps_similar_pairs():
    search, text = JaccardSearch(), make_prose(500, 1)
    texts = pa.array(
        [
            text,
            replace_words(text, 8, 1),
            replace_words(text, 45, 1),
            replace_words(text, 200, 1),
        ]
    )
    signatures = search.signatures(shingle_sets(texts, 5))
    pairs = np.array([[0, 1], [0, 2], [0, 3]])
    assert prune_candidate_pairs(
        signatures, pairs, search.pruning_schedule()[:1]
    ).tolist() == [[0, 1], [0, 2]]
    assert prune_candidate_pairs(
        signatures, pairs, search.pruning_schedule()
    ).tolist() == [[0, 1]]


def test_edge_case_rows_produce_one_row_per_id(spark):
    classes_df = jaccard_classes(
        make_documents(spark, make_edge_case_rows(), clashing=True)
    )
    texts = {
        doc_id: text or ""
        for doc_id, text in make_edge_case_rows()
        if doc_id is not None
    }
    assert_same_rows(classes_df, reference_classes(texts))


def test_deduplication_keeps_one_row_per_class_and_preserves_columns(spark):
    corpus_df = make_documents(spark, make_edge_case_rows(), clashing=True)
    deduplicated = collect_rows(drop_near_duplicates(corpus_df))
    assert sorted(row["doc_id"] for row in deduplicated) == [-(2**62), 1, 3, 4, 5, 6, 8]
    assert all(row in collect_rows(corpus_df) for row in deduplicated)


def test_empty_corpus_has_no_classes(spark):
    assert jaccard_classes(make_documents(spark, [])).count() == 0


def test_job_matches_brute_force_on_sample(spark, sample):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_arrow_table(sample, "documents").to_pylist()
    }
    assert_same_rows(
        jobs.near_duplicate_classes(spark, sample), reference_classes(texts)
    )
