"""Tests for the quality model, which is trained with positive-unlabelled (PU) learning."""

import zlib

import numpy as np
import pytest

from starloom.llm import jobs, quality
from starloom.llm.corpus import bounded_sample, training_labels
from starloom.llm.pu_learning import estimate_best_bin_prior, minimise_risk, sigmoid
from starloom.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    compute_corpus_signals,
    quality_score,
)
from tests.llm.prose import (
    make_documents,
    make_edge_case_rows,
    make_prose,
    read_arrow_table,
    make_words,
)
from tests.support import index_by, collect_rows


def make_corrupted_text(seed: int) -> str:
    """Generate deliberately corrupted text for testing."""
    words = make_words(150, seed)
    return ["!! ".join(words).upper(), " $$$ ".join(words), " ".join(words[:2] * 70)][
        seed % 3
    ]


@pytest.fixture(scope="module")
def corpus(spark):
    return make_documents(
        spark,
        {
            n: make_prose(60 + n % 200, n) if n % 4 else make_corrupted_text(n)
            for n in range(1_200)
        },
    )


@pytest.fixture(scope="module")
def model(corpus):
    trusted_df = corpus.union(corpus).filter("doc_id % 4 = 1")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(quality, "BLOCK_ROWS", 400)
        return fit_quality_model(
            compute_corpus_signals(corpus), trusted_df, max_trusted_rows=200
        )


def test_estimates_prior_and_drops_only_corrupted_documents(corpus, model):
    assert model.prior == pytest.approx(0.75, abs=0.03)
    assert set(index_by("doc_id", drop_low_quality(corpus, model))) == {
        n for n in range(1_200) if n % 4
    }


def test_drops_long_document_with_corrupted_suffix(spark, model):
    texts = {
        1: make_prose(3_000, 1),
        2: make_prose(3_000, 1)
        + "".join(make_corrupted_text(3 * n) for n in range(100)),
    }
    assert set(
        index_by("doc_id", drop_low_quality(make_documents(spark, texts), model))
    ) == {1}


def test_edge_case_rows_get_valid_scores(spark, model):
    edge_case_df = make_documents(spark, make_edge_case_rows(), clashing=True)
    scored = collect_rows(
        compute_corpus_signals(edge_case_df).select(
            "doc_id", quality_score(model).alias("score")
        )
    )
    assert len(scored) == len(make_edge_case_rows()) and all(
        0 <= row["score"] <= 1 for row in scored
    )
    assert len({row["score"] for row in scored if row["doc_id"] in (1, 2)}) == 1
    filtered_df = drop_low_quality(edge_case_df, model)
    assert (
        filtered_df.columns == edge_case_df.columns
        and filtered_df.filter("doc_id = 6").count() == 2
    )


def test_keeps_all_documents_without_training_examples(spark, corpus):
    empty_df = make_documents(spark, [])
    untrained_model = fit_quality_model(compute_corpus_signals(empty_df), corpus)
    assert drop_low_quality(corpus, untrained_model).count() == 1_200
    assert fit_quality_model(compute_corpus_signals(corpus), empty_df).weights is None


def test_negative_class_risk_stays_near_zero_when_model_can_overfit():
    rng = np.random.default_rng(0)
    positives, unlabelled = (
        np.c_[np.ones(60), rng.normal(size=(60, 300))] for _ in range(2)
    )
    weights = minimise_risk(positives, unlabelled, prior=0.8)
    assert (
        sigmoid(unlabelled @ weights).mean() - 0.8 * sigmoid(positives @ weights).mean()
        > -0.05
    )


def test_best_bin_prior_uses_bins_above_negatives():
    positives = np.array([0, 100, 900, 9_000])
    negatives = np.array([3_000, 1_000, 0, 0])
    assert estimate_best_bin_prior(
        positives, 0.6 * positives + negatives
    ) == pytest.approx(0.6)


def test_training_labels_exclude_held_out_null_and_conflicting_rows(spark):
    rows = [(n, n % 2) for n in range(50)] + [(None, 1), (60, None), (61, 0), (61, 1)]
    labels_df = training_labels(
        spark.createDataFrame(rows, "doc_id long, good int"), "good"
    )
    assert dict(labels_df.collect()) == {
        n: n % 2 for n in range(50) if zlib.crc32(b"%d" % n) % 5
    }
    assert bounded_sample(labels_df, 10).count() == 10


def test_held_out_accuracy_on_sample(spark, large_sample):
    scored = index_by("doc_id", jobs.quality_scores(spark, large_sample))
    assert len(scored) == len(read_arrow_table(large_sample, "documents"))
    labels = read_arrow_table(large_sample, "labels").to_pylist()
    held_out = [r for r in labels if scored[r["doc_id"]]["held_out"]]
    for label in (0, 1):
        predictions = [
            scored[r["doc_id"]]["predicted"] for r in held_out if r["quality"] == label
        ]
        assert predictions.count(label) / len(predictions) >= 0.97
