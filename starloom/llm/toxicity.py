"""Detect toxic passages as maximal scoring segments, tested for significance against clean text.

In clean text of `n` words, the number of passages scoring at least `S` is approximately Poisson
with mean `rate * n * exp(-decay * S)`, so the top score follows an extreme value distribution. See
Karlin and Altschul, "Applications and statistics for multiple high-scoring segments in molecular
sequences", PNAS 1993. This avoids flagging long documents for length alone, without diluting short
toxic passages within them.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.corpus import (
    bounded_sample,
    text_or_empty,
    unpack_row_struct,
    pack_row_struct,
)
from starloom.llm.lexicon import Lexicon, count_tokens, fit_lexicon, scan_passages
from starloom.llm.words import RaggedArray, find_words, shingles, slice_batch
from starloom.operators.joins import union_all
from starloom.session import materialize, materialize_with_metrics

MAX_LABELLED_ROWS = 50_000
# Maximum p-value: the probability that clean text of equal length has a passage scoring as high.
SIGNIFICANCE = 0.05
# Calibration uses out-of-fold scores: each fold is scanned with a lexicon fitted on the others.
CALIBRATION_FOLDS = 4
# Shingle widths for near-duplicate detection, with one MinHash value per width.
FAMILY_SHINGLE_WORDS = (3, 5)


@dataclass(frozen=True)
class ToxicityModel:
    """Word weights, the null distribution of passage scores, and a logistic calibration curve."""

    lexicon: Lexicon
    rate: float
    decay: float
    intercept: float = -4.0
    slope: float = 2.0


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, max_labelled_rows: int = MAX_LABELLED_ROWS
) -> ToxicityModel:
    """Fit a model on the documents that `labels` (`doc_id`, `label`) marks toxic (1) or clean (0).

    At most `max_labelled_rows` labels are used, sampled by hash. Exact and near duplicates count
    once; otherwise every word of a heavily duplicated toxic text would look toxic. Null labels and
    unknown ids are ignored. Without examples of both classes, the model detects no passages.
    """
    sampled_labels = bounded_sample(
        labels.filter(F.col("label").isin(0, 1)), max_labelled_rows
    )
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    labelled = texts.join(
        F.broadcast(sampled_labels.select("doc_id", "label")), "doc_id"
    )
    examples = _deduplicate_examples(labelled).withColumn(
        "fold", F.pmod(F.xxhash64("families"), F.lit(CALIBRATION_FOLDS))
    )
    counts = materialize(count_tokens(examples, CALIBRATION_FOLDS), "token-counts")
    folds = set(range(CALIBRATION_FOLDS))

    def scan_held_out_fold(fold: int) -> DataFrame:
        scan = scan_passages(fit_lexicon(counts, folds - {fold}), "text")
        return examples.filter(F.col("fold") == fold).select(
            "label", scan.alias("scan")
        )

    return _calibrate(
        fit_lexicon(counts, folds), union_all(map(scan_held_out_fold, folds))
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Scan each `text` in full and add its significant `toxic_passages` and `toxicity` (0 to 1).

    Each passage has `start` and `end` (code point offsets, end exclusive), `log_odds` and
    `p_value`. Scores depend only on the text, so null ids and duplicate rows have no effect. A null
    or empty text gets no passages and the minimum score. Existing columns with the output names are
    overwritten.
    """
    scanned = pack_row_struct(documents).withColumn(
        "scan", scan_passages(model.lexicon, "row.text")
    )
    scored = scanned.withColumn("passages", _significant_passages(model))
    logit = model.intercept + model.slope * _evidence(F.col("passages"))
    return unpack_row_struct(
        scored, toxicity=1 / (1 + F.exp(-logit)), toxic_passages=F.col("passages")
    )


def _deduplicate_examples(labelled: DataFrame) -> DataFrame:
    """Drop texts that share a MinHash value with an earlier text of the same label.

    At most one row per labelled id is kept, which bounds the broadcast size.
    """
    row_key = F.struct("doc_id", F.monotonically_increasing_id()).alias("row")
    examples = materialize(
        labelled.select(row_key, "label", "text", _minhash_keys("text")), "examples"
    )
    exploded = examples.select("row", "label", F.posexplode("families"))
    first_per_bucket = exploded.groupBy("label", "pos", "col").agg(
        F.min("row").alias("row")
    )
    unique_rows = (
        first_per_bucket.groupBy("row")
        .count()
        .filter(F.col("count") == len(FAMILY_SHINGLE_WORDS))
    )
    first_per_doc = unique_rows.groupBy("row.doc_id").agg(F.min("row").alias("row"))
    return examples.join(F.broadcast(first_per_doc), "row", "semi")


def _minhash_keys(text_col: str) -> Column:
    def minhash(hashes: RaggedArray) -> np.ndarray:
        min_hashes = np.full(len(hashes.sizes()), np.iinfo(np.int64).max)
        np.minimum.at(min_hashes, hashes.owners(), hashes.values.view(np.int64))
        return min_hashes

    @F.arrow_udf("array<long>")
    def compute_signatures(texts: pa.Array) -> pa.Array:
        rows = []
        for row_slice in slice_batch(texts):
            words = find_words(texts[row_slice]).hashes
            rows += zip(
                *(minhash(shingles(words, width)) for width in FAMILY_SHINGLE_WORDS)
            )
        return pa.array(rows, pa.list_(pa.int64()))

    return compute_signatures(text_col).alias("families")


def _calibrate(lexicon: Lexicon, scans: DataFrame) -> ToxicityModel:
    """Fit the extreme value distribution on clean examples, then the calibration curve on all."""
    clean_scan = F.when(F.col("label") == 0, F.col("scan"))
    log_odds_sum = F.aggregate(
        clean_scan["passages"]["log_odds"], F.lit(0.0), lambda acc, x: acc + x
    )
    scanned, metrics = materialize_with_metrics(
        scans,
        "calibration",
        words=F.sum(clean_scan["words"]),
        passages=F.sum(F.array_size(clean_scan["passages"])),
        log_odds=F.sum(log_odds_sum),
    )
    # Smooth with one extra passage at the theoretical mean score of 1 to keep both estimates finite.
    num_words, num_passages, log_odds = ((total or 0) + 1 for total in metrics.values())
    model = ToxicityModel(
        lexicon, rate=num_passages / num_words, decay=num_passages / log_odds
    )

    evidence = F.round(_evidence(_significant_passages(model)), 2).alias("evidence")
    bins = scanned.groupBy(evidence, "label").count().toArrow()
    return _fit_calibration_curve(
        model, *(bins[name].to_numpy() for name in ("evidence", "label", "count"))
    )


def _fit_calibration_curve(
    model: ToxicityModel, evidence: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> ToxicityModel:
    """Fit a logistic regression of labels on evidence, regularised toward the current curve."""
    design = np.column_stack([np.ones(len(evidence)), evidence])
    prior = np.array([model.intercept, model.slope])
    # An upper bound on the Hessian prevents overshooting, even if the classes are separable.
    inv_hessian_bound = np.linalg.inv((design.T * counts / 4) @ design + np.eye(2))
    coefs = prior.copy()
    for _ in range(5_000):
        errors = 0.5 + 0.5 * np.tanh(design @ coefs / 2) - labels
        coefs -= inv_hessian_bound @ (design.T @ (counts * errors) + coefs - prior)
    return replace(model, intercept=float(coefs[0]), slope=float(coefs[1]))


def _significant_passages(model: ToxicityModel) -> Column:
    def with_p_value(passage: Column) -> Column:
        expected = (
            model.rate * F.col("scan.words") * F.exp(-model.decay * passage["log_odds"])
        )
        return passage.withField("p_value", -F.expm1(-expected))

    passages = F.transform("scan.passages", with_p_value)
    return F.filter(passages, lambda passage: passage["p_value"] <= SIGNIFICANCE)


def _evidence(passages: Column) -> Column:
    """Sum the passages' negative log p-values, as in Fisher's method, and apply `log1p`."""
    surprisals = F.transform(
        passages["p_value"], lambda p: -F.log(F.greatest(p, F.lit(1e-300)))
    )
    return F.log1p(F.aggregate(surprisals, F.lit(0.0), lambda acc, x: acc + x))
