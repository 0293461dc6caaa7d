"""A topic mixture model for short texts, fitted by expectation-maximisation (EM) on DataFrames.

Each text is assumed to have one topic. Word-topic weights are stored in a table with one row per
word, so the vocabulary size is unbounded. Several random restarts run in parallel, using arrays
with one element per restart and topic.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import find_hot_keys, salted_lookup
from starloom.session import RollingCheckpoint, materialize

# EM can converge to a poor local optimum, so keep the best of several restarts.
NUM_RESTARTS = 6
NUM_ITERATIONS = 10
# Effective word count of every text. This keeps long texts from dominating short ones, and keeps
# topic assignments soft in early iterations.
TEXT_WEIGHT = 5
# Fraction of a word's overall probability added to every topic to avoid zero probabilities.
SMOOTHING = 0.01


def fit_topics(text_words: DataFrame, num_topics: int) -> tuple[DataFrame, DataFrame]:
    """Fit `num_topics` topics to materialized pairs of `text` ID and `word`.

    Returns the most likely `topic` for each `text`, and the per-topic `weights` for each `word`.
    """
    hot_keys = find_hot_keys(text_words, "word")
    checkpoint = RollingCheckpoint("topic_weights")
    indices = F.sequence(F.lit(0), F.lit(NUM_RESTARTS * num_topics - 1))
    noise = F.transform(indices, lambda index: F.hash("words", index) / 2**31 / 100)
    topic_scores = _aggregate_by_text(text_words).withColumn("fits", noise)
    for _ in range(NUM_ITERATIONS):
        weights = checkpoint.store(_update_word_weights(topic_scores, num_topics))
        topic_scores = _score_text_topics(
            salted_lookup(
                text_words,
                _compute_log_probabilities(weights, num_topics),
                "word",
                hot=hot_keys,
            ),
            num_topics,
        )

    topic_scores = materialize(topic_scores.drop("words"), "topic_fits")
    log_likelihoods = (
        F.sum(F.array_max(_slice_for_restart("fits", restart, num_topics)))
        for restart in range(NUM_RESTARTS)
    )
    restart_totals = [
        round(total or 0, 6) for total in topic_scores.select(*log_likelihoods).first()
    ]
    best_restart = restart_totals.index(max(restart_totals))
    best_scores = _slice_for_restart("fits", best_restart, num_topics)
    return (
        topic_scores.select(
            "text",
            (F.array_position(best_scores, F.array_max(best_scores)) - 1).alias(
                "topic"
            ),
        ),
        weights.select(
            "word",
            _slice_for_restart("weights", best_restart, num_topics).alias("weights"),
        ),
    )


def _update_word_weights(topic_scores: DataFrame, num_topics: int) -> DataFrame:
    """Split each text's topic responsibilities evenly across its words, then sum them per word."""

    def compute_responsibilities(restart: int) -> Column:
        likelihoods = _slice_for_restart("odds", restart, num_topics)
        normaliser = F.aggregate(
            likelihoods, F.lit(0.0), lambda acc, x: acc + x
        ) * F.size("words")
        return F.zip_with(
            likelihoods,
            F.array_repeat(normaliser, num_topics),
            lambda likelihood, total: likelihood / total,
        )

    text_likelihoods = topic_scores.withColumn(
        "odds", F.transform("fits", lambda score: F.exp(TEXT_WEIGHT * score))
    )
    responsibilities = text_likelihoods.select(
        "words",
        F.concat(*map(compute_responsibilities, range(NUM_RESTARTS))).alias("shares"),
    )
    word_responsibilities = responsibilities.select(
        F.explode("words").alias("word"), "shares"
    )
    return word_responsibilities.groupBy("word").agg(
        _aggregate_elementwise(F.sum, "shares", num_topics).alias("weights")
    )


def _compute_log_probabilities(weights: DataFrame, num_topics: int) -> DataFrame:
    (topic_totals,) = weights.select(
        _aggregate_elementwise(F.sum, "weights", num_topics)
    ).first()
    topic_totals = [total or 1.0 for total in topic_totals]
    overall_prob = F.aggregate("weights", F.lit(0.0), lambda acc, x: acc + x) / sum(
        topic_totals
    )
    word_probs = F.zip_with(
        "weights", F.lit(topic_totals), lambda weight, total: weight / total
    )
    smoothing_terms = F.array_repeat(SMOOTHING * overall_prob, len(topic_totals))
    log_probs = F.zip_with(
        word_probs, smoothing_terms, lambda prob, smoothing: F.log(prob + smoothing)
    )
    return weights.select("word", log_probs.alias("logs"))


def _score_text_topics(word_log_probs: DataFrame, num_topics: int) -> DataFrame:
    return _aggregate_by_text(
        word_log_probs, _aggregate_elementwise(F.avg, "logs", num_topics).alias("fits")
    )


def _aggregate_by_text(text_words: DataFrame, *aggregates: Column) -> DataFrame:
    words = F.sort_array(F.collect_list("word"))
    return text_words.groupBy("text").agg(words.alias("words"), *aggregates)


def _aggregate_elementwise(
    agg_func: Callable[[Column], Column], array_col: str, num_topics: int
) -> Column:
    return F.array(
        *(
            agg_func(F.col(array_col)[index])
            for index in range(NUM_RESTARTS * num_topics)
        )
    )


def _slice_for_restart(array_col: str, restart: int, num_topics: int) -> Column:
    return F.slice(array_col, restart * num_topics + 1, num_topics)
