"""A quality classifier trained only on trusted documents and unlabelled web text."""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.corpus import bounded_sample
from starloom.llm.pu_learning import estimate_best_bin_prior, minimise_risk, sigmoid
from starloom.llm.signals import text_signals
from starloom.session import materialize

MAX_TRUSTED_ROWS = 20_000
MIN_QUALITY_SCORE = 0.3
# Approximate number of unlabelled documents per training block.
BLOCK_ROWS = 20_000
SCORE_BINS = 1_000
# Each feature ramps from 0 to 1 between this many and twice this many standard deviations.
DEVIATIONS = (1.5, 3, 6, 12)


@dataclass(frozen=True)
class QualityModel:
    """A linear classifier on how far a text's signals deviate from those of trusted texts."""

    centre: np.ndarray
    spread: np.ndarray
    prior: float
    weights: np.ndarray | None = None

    def features(self, signals: np.ndarray) -> np.ndarray:
        """Build an intercept and one ramp feature per signal, direction and deviation threshold."""
        z_scores = (signals - self.centre) / self.spread
        ramps = (
            np.clip(sign * z_scores / k - 1, 0, 1)
            for sign in (1, -1)
            for k in DEVIATIONS
        )
        return np.column_stack([np.ones(len(signals), np.float32), *ramps])


def compute_corpus_signals(documents: DataFrame) -> DataFrame:
    """Materialize `doc_id`, `text_hash` and `signals`, so training scans the texts only once."""
    text_hash = F.xxhash64("text").alias("text_hash")
    signals = text_signals("text")
    return materialize(
        documents.select("doc_id", text_hash, signals.alias("signals")), "signals"
    )


def fit_quality_model(
    corpus_signals: DataFrame,
    trusted: DataFrame,
    max_trusted_rows: int = MAX_TRUSTED_ROWS,
) -> QualityModel:
    """Fit a quality classifier on `corpus_signals`, using the `trusted` ids as positive examples.

    At most `max_trusted_rows` trusted documents are sampled by hash. The unlabelled examples are
    all texts in the corpus, deduplicated. An initial fit with a prior of 0.5 is used only to rank
    the texts. The class prior is estimated from that ranking, and a second fit minimises the
    non-negative risk under it.

    Null, duplicate and unknown trusted ids are ignored. With fewer than two trusted documents,
    training is skipped and the model gives every text a score of 1.
    """
    sampled_ids = bounded_sample(trusted.select("doc_id").distinct(), max_trusted_rows)
    grouped = corpus_signals.join(F.broadcast(sampled_ids), "doc_id").groupBy("doc_id")
    trusted_signals = (
        grouped.agg(F.min("signals").alias("signals")).toArrow().sort_by("doc_id")
    )
    if len(trusted_signals) < 2:
        return QualityModel(np.zeros(0), np.zeros(0), prior=1.0)
    positives = _to_matrix(trusted_signals["signals"])
    base_model = QualityModel(
        np.median(positives, axis=0), positives.std(axis=0) + 0.01, prior=0.5
    )
    texts = materialize(
        corpus_signals.select("text_hash", "signals").distinct(), "unlabelled"
    )
    ranking_model = _fit(base_model, positives[::2], texts)
    prior = _estimate_prior(ranking_model, positives[1::2], texts)
    return _fit(replace(base_model, prior=prior), positives, texts)


def quality_score(model: QualityModel, signals: Column | str = "signals") -> Column:
    """Return a score from 0 to 1, where higher means more likely to resemble the trusted texts."""
    if model.weights is None:
        return F.lit(1.0)

    @F.arrow_udf("double")
    def score(rows: pa.Array) -> pa.Array:
        return pa.array(_predict_scores(model, _to_matrix(rows)))

    return score(signals)


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Filter to rows whose full `text` scores at least `min_score`, preserving all columns.

    The score depends only on the text, so duplicate rows are kept or dropped together and null ids
    have no effect. A null text is scored as an empty string. Does not shuffle.
    """
    return documents.filter(quality_score(model, text_signals("text")) >= min_score)


def _fit(model: QualityModel, positives: np.ndarray, texts: DataFrame) -> QualityModel:
    """Minimise the risk on each hash-partitioned block of texts and average the fitted weights."""

    def fit_block(block: pa.Table) -> pa.Table:
        unlabelled = model.features(_to_matrix(block.sort_by("text_hash")["signals"]))
        weights = minimise_risk(model.features(positives), unlabelled, model.prior)
        return pa.table({"feature": np.arange(len(weights)), "weight": weights})

    num_blocks = math.ceil(texts.count() / BLOCK_ROWS)
    blocks = texts.withColumn("block", F.pmod("text_hash", F.lit(num_blocks))).groupBy(
        "block"
    )
    block_weights = blocks.applyInArrow(fit_block, "feature long, weight float")
    mean_weights = (
        block_weights.groupBy("feature").agg(F.avg("weight").alias("weight")).toArrow()
    )
    return replace(model, weights=mean_weights.sort_by("feature")["weight"].to_numpy())


def _estimate_prior(
    ranking_model: QualityModel, positives: np.ndarray, texts: DataFrame
) -> float:
    scored = texts.select(quality_score(ranking_model).alias("score"))
    counts = (
        scored.groupBy(F.floor(F.col("score") * SCORE_BINS).alias("bin"))
        .count()
        .toArrow()
    )
    unlabelled_hist = np.bincount(counts["bin"], counts["count"], SCORE_BINS + 1)
    bins = (_predict_scores(ranking_model, positives) * SCORE_BINS).astype(int)
    return estimate_best_bin_prior(
        np.bincount(bins, minlength=SCORE_BINS + 1), unlabelled_hist
    )


def _predict_scores(model: QualityModel, signals: np.ndarray) -> np.ndarray:
    return sigmoid((model.features(signals) * model.weights).sum(axis=1))


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), -1)
