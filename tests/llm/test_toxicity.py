"""Tests that toxicity scoring locates toxic passages without flagging clean text of any length."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import jobs
from starloom.llm.segments import maximal_segments
from starloom.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.prose import (
    make_documents,
    replace_words,
    make_edge_case_rows,
    make_prose,
    read_arrow_table,
)
from tests.support import index_by, collect_rows

# Nonsense words used as placeholders for real insults.
INSULTS = ["zorgle", "zorgling", "quaxer", "jyxbrain", "xulch"]


def make_toxic_text(seed: int) -> str:
    return " you ".join(random.Random(seed).sample(INSULTS, 3))


def reference_maximal_segments(
    scores: list[float], offset: int = 0
) -> list[tuple[int, int]]:
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    spans = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    a, b = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[a:b]) <= 0:
        return []
    best = (offset + a, offset + b - 1)
    return [
        *reference_maximal_segments(scores[:a], offset),
        best,
        *reference_maximal_segments(scores[b:], offset + b),
    ]


@pytest.fixture(scope="module")
def model(spark):
    insertions = {n: "" if n % 5 else make_toxic_text(n) for n in range(600)}
    texts = {
        n: f"{make_prose(80, n)} {insertion} you {make_prose(40, -n)}"
        for n, insertion in insertions.items()
    }
    duplicated_text = (
        f"{make_prose(200, 'viral')} harmless lighthouse {make_toxic_text(0)}"
    )
    texts |= {5 * n: replace_words(duplicated_text, n % 2, n) for n in range(200, 300)}
    corpus_df = make_documents(spark, texts)
    return fit_toxicity_model(
        corpus_df, corpus_df.selectExpr("doc_id", "int(doc_id % 5 = 0) AS label")
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from([-1, -1, -1, -1, 1, 2, 3]), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    segments = maximal_segments(
        [(index, score) for index, score in enumerate(scores) if score > 0], -1
    )
    assert [(first, last) for first, last, _ in segments] == reference_maximal_segments(
        scores
    )
    assert all(
        score == sum(scores[first : last + 1]) for first, last, score in segments
    )


def test_locates_toxic_passages_in_long_document(spark, model):
    clean_text = make_prose(15_000, "clean")
    text = f"İ😀 {clean_text} {make_toxic_text(1).upper()}, {clean_text} {make_toxic_text(2)}"
    scored = index_by(
        "doc_id",
        score_toxicity(make_documents(spark, {1: text, 2: clean_text * 2}), model),
    )
    passages = [
        text[span["start"] : span["end"]] for span in scored[1]["toxic_passages"]
    ]
    assert passages == [make_toxic_text(1).upper(), make_toxic_text(2)]
    assert scored[1]["toxicity"] > 0.5 > scored[2]["toxicity"]
    assert scored[2]["toxic_passages"] == []


def test_flags_unseen_variants_but_not_benign_words_from_duplicated_text(spark, model):
    texts = {1: "you zorgs and quaxes", 2: "a harmless lighthouse"}
    scored = index_by("doc_id", score_toxicity(make_documents(spark, texts), model))
    assert scored[1]["toxicity"] > 0.5 > scored[2]["toxicity"]


def test_learns_rare_insult_from_two_documents(spark):
    # Nonsense words that simulate inflections of one insult in a low-resource language.
    rare_insults = {1: "wyxqzato wyxqzati wyxqzatum", 2: "wyxqzates wyxqzatu wyxqzaten"}
    suffixes = {
        n: rare_insults.get(n, "") if n % 10 else make_toxic_text(n) for n in range(300)
    }
    corpus_df = make_documents(
        spark,
        {n: f"{make_prose(80, n)} you {suffix}" for n, suffix in suffixes.items()},
    )
    labels_df = corpus_df.selectExpr(
        "doc_id", "int(doc_id % 10 = 0 OR doc_id < 3) AS label"
    )
    unseen_texts = {n: make_prose(80, -n) for n in range(1, 50)} | {
        0: f"{make_prose(80, 'new')} wyxqzats wyxqzatl"
    }
    scored_df = score_toxicity(
        make_documents(spark, unseen_texts), fit_toxicity_model(corpus_df, labels_df)
    )
    assert list(index_by("doc_id", scored_df.filter("toxicity >= 0.5"))) == [0]


def test_edge_case_rows_get_minimum_score(spark, model):
    scored = collect_rows(
        score_toxicity(
            make_documents(spark, make_edge_case_rows(), clashing=True), model
        )
    )
    assert len(scored) == len(make_edge_case_rows()) and {
        row["scan"] for row in scored
    } == {"own"}
    (min_score,) = {row["toxicity"] for row in scored}
    assert 0 <= min_score < 0.1


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, rows):
    corpus_df = make_documents(spark, rows, clashing=True)
    labels_df = corpus_df.selectExpr("doc_id", "nullif(doc_id % 2, 1) AS label")
    untrained_model = fit_toxicity_model(corpus_df, labels_df)
    assert (
        score_toxicity(
            make_documents(spark, {1: make_toxic_text(1)}), untrained_model
        ).first()["toxicity"]
        < 0.1
    )


def test_held_out_accuracy_on_sample(spark, large_sample):
    scored = index_by("doc_id", jobs.toxicity_scores(spark, large_sample))
    assert len(scored) == len(read_arrow_table(large_sample, "documents"))
    labels = read_arrow_table(large_sample, "labels").to_pylist()
    held_out = [r for r in labels if scored[r["doc_id"]]["held_out"]]

    def compute_flag_rate(**label_filters: int) -> float:
        matching_rows = (
            row for row in held_out if label_filters.items() <= row.items()
        )
        return np.mean([scored[row["doc_id"]]["predicted"] for row in matching_rows])

    assert (
        compute_flag_rate(toxic=0) <= 0.03
        and compute_flag_rate(toxic=1, quality=1) >= 0.97
    )
    # Some low-quality excerpts inherit the source text's label but contain none of its toxic words.
    assert compute_flag_rate(toxic=1) >= 0.9
