"""Estimate the log-odds of words in toxic versus clean documents, and find high-scoring passages.

A word's tokens are the word itself and its stems, so unseen forms of a known word still count.

Each token's class distribution has a mixture prior: almost always the corpus-wide distribution,
and otherwise a Dirichlet distribution skewed toward toxic. A token's weight thus grows smoothly
with the evidence, and a low-resource language needs few labels. See Sjolander et al., "Dirichlet
mixtures", CABIOS 1996.
"""

import math
from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.corpus import text_or_empty
from starloom.llm.segments import maximal_segments
from starloom.llm.words import (
    RaggedArray,
    Words,
    sizes_to_bounds,
    find_words,
    hash_spans,
    splitmix64,
    slice_batch,
    count_distinct_values,
)

STEM_BYTES = (4, 6)
# Within a text, a stem is counted once per distinct word form, up to this limit.
FORMS_PER_TEXT = 3
# Prior odds of the toxic mixture component, and its Dirichlet toxic pseudocount (clean is 1).
TOXIC_PRIOR_ODDS = 1e-3
TOXIC_PRIOR_COUNT = 4
# Minimum observed and posterior log-odds for a token to get its own weight.
MIN_LOG_ODDS = 2.0
MIN_WEIGHT = 0.5
# All other words share one negative weight, which is never closer to zero than this.
WEAKEST_DRIFT = -0.01
SLOT_BITS = 20
TABLE_ROWS = 2

PASSAGES_SCHEMA = "array<struct<start: long, end: long, log_odds: double>>"


@dataclass(frozen=True)
class Lexicon:
    """Token weights stored in a fixed-size table, independent of vocabulary size.

    Each token hashes to one slot per row, and each slot holds the maximum weight of its tokens. As
    in a count-min sketch, a token's weight is the minimum across its slots.
    """

    table: np.ndarray
    drift: float

    def scan(self, texts: pa.Array) -> list[dict]:
        """Return each text's word count (`words`) and all its maximal scoring `passages`."""
        words = find_words(texts)
        weights = self._weights(_hash_tokens(words)).max(axis=0)
        hit_indices = np.flatnonzero(weights)
        hits_by_text = RaggedArray(
            hit_indices, np.searchsorted(hit_indices, words.hashes.bounds)
        )
        results = [
            {"words": count, "passages": []} for count in words.hashes.sizes().tolist()
        ]
        for text_index in np.flatnonzero(hits_by_text.sizes()):
            positions = hits_by_text.run(text_index)
            scores = zip(positions.tolist(), weights[positions].tolist())
            char_offsets = np.cumsum(words.utf8.run(text_index) & 0xC0 != 0x80) - 1
            text_start = words.utf8.bounds[text_index]
            results[text_index]["passages"] = [
                {
                    "start": char_offsets[words.starts[first] - text_start],
                    "end": char_offsets[words.ends[last] - text_start],
                    "log_odds": score,
                }
                for first, last, score in maximal_segments(scores, self.drift)
            ]
        return results

    def _weights(self, tokens: np.ndarray) -> np.ndarray:
        slots = (
            (tokens >> row * SLOT_BITS) & (1 << SLOT_BITS) - 1
            for row in range(TABLE_ROWS)
        )
        return np.min(
            [row[indices.view(np.int64)] for row, indices in zip(self.table, slots)],
            axis=0,
        )


def count_tokens(examples: DataFrame, num_folds: int) -> DataFrame:
    """Count each `token` in `examples` (`text`, `label`, `fold`) by class and fold."""
    tokens = examples.select(
        "fold", "label", F.explode(_counted_tokens("text")).alias("token")
    )
    count_exprs = (
        F.count_if((F.col("label") == label) & (F.col("fold") == fold)).alias(
            f"{name}_{fold}"
        )
        for label, name in enumerate(("clean", "toxic"))
        for fold in range(num_folds)
    )
    return tokens.groupBy("token").agg(*count_exprs)


def fit_lexicon(token_counts: DataFrame, folds: Collection[int]) -> Lexicon:
    """Fit token weights on the given `folds` of the materialized output of `count_tokens`."""
    class_counts = {
        name: sum(F.col(f"{name}_{fold}") for fold in folds)
        for name in ("toxic", "clean")
    }
    counts = token_counts.withColumns(class_counts)
    sum_exprs = [F.sum(name).alias(name) for name in class_counts]
    totals = counts.agg(*sum_exprs).first().asDict()
    table = np.zeros((TABLE_ROWS, 1 << SLOT_BITS), np.float32)
    if not (totals["toxic"] and totals["clean"]):
        return Lexicon(table, WEAKEST_DRIFT)

    toxic_tokens = _select_toxic_tokens(counts, totals["toxic"] / sum(totals.values()))
    shifted_hashes = (
        F.shiftrightunsigned("token", row * SLOT_BITS) for row in range(TABLE_ROWS)
    )
    slots = F.array(*(F.pmod(bits, F.lit(1 << SLOT_BITS)) for bits in shifted_hashes))
    token_slots = toxic_tokens.select(
        "weight", *class_counts, F.posexplode(slots).alias("row", "slot")
    )
    slot_stats = (
        token_slots.groupBy("row", "slot")
        .agg(F.max("weight").alias("weight"), *sum_exprs)
        .toArrow()
    )
    table[slot_stats["row"].to_numpy(), slot_stats["slot"].to_numpy()] = slot_stats[
        "weight"
    ].to_numpy()

    lexicon_totals = {
        name: slot_stats[name].to_numpy().sum() / TABLE_ROWS for name in class_counts
    }
    remaining_mass = {
        name: 1 - lexicon_totals[name] / (totals[name] + 1) for name in class_counts
    }
    return Lexicon(
        table,
        min(math.log(remaining_mass["toxic"] / remaining_mass["clean"]), WEAKEST_DRIFT),
    )


def scan_passages(lexicon: Lexicon, text: Column | str) -> Column:
    """Return a struct of the full text's word count (`words`) and `passages`, in code point offsets."""
    passage_type = pa.struct(
        {"start": pa.int64(), "end": pa.int64(), "log_odds": pa.float64()}
    )
    arrow_type = pa.struct({"words": pa.int64(), "passages": pa.list_(passage_type)})

    @F.arrow_udf(f"struct<words: long, passages: {PASSAGES_SCHEMA}>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row for chunk in slice_batch(texts) for row in lexicon.scan(texts[chunk])],
            arrow_type,
        )

    return scan(text_or_empty(text))


def _hash_tokens(words: Words) -> np.ndarray:
    """Return a matrix with one row of word hashes and one row of hashes per stem length."""
    stem_ends = (np.minimum(words.ends, words.starts + size) for size in STEM_BYTES)
    stem_hashes = (
        hash_spans(words.utf8.values, words.starts, end) for end in stem_ends
    )
    return np.stack(
        [
            words.hashes.values,
            *(splitmix64(stem + n) for stem, n in zip(stem_hashes, STEM_BYTES)),
        ]
    )


def _counted_tokens(text_col: str) -> Column:
    """Return a text's tokens, each repeated once per distinct word form, up to `FORMS_PER_TEXT`."""

    def process_chunk(texts: pa.Array) -> pa.Array:
        words = find_words(texts)
        text_word_keys = words.hashes.values + words.hashes.owners().astype(np.uint64)
        first_indices = np.sort(np.unique(text_word_keys, return_index=True)[1])
        tokens = _hash_tokens(words)[:, first_indices]
        bounds = np.searchsorted(first_indices, words.hashes.bounds)
        distinct_tokens, form_counts = count_distinct_values(
            RaggedArray(tokens.T.ravel(), len(tokens) * bounds)
        )
        capped_counts = np.minimum(form_counts, FORMS_PER_TEXT)
        repeated_tokens = np.repeat(
            distinct_tokens.values.view(np.int64), capped_counts
        )
        return pa.ListArray.from_arrays(
            sizes_to_bounds(capped_counts)[distinct_tokens.bounds], repeated_tokens
        )

    @F.arrow_udf("array<long>")
    def extract_tokens(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [process_chunk(texts[chunk]) for chunk in slice_batch(texts)]
        )

    return extract_tokens(text_or_empty(text_col))


def _select_toxic_tokens(counts: DataFrame, base_rate: float) -> DataFrame:
    """Select tokens that indicate toxicity. `weight` is the log-odds that a new occurrence adds."""
    toxic, clean = F.col("toxic"), F.col("clean")

    def log_odds_ratio(rate: Column) -> Column:
        return F.log(rate) - F.log1p(-rate) - math.log(base_rate / (1 - base_rate))

    toxic_log_likelihood = math.log(TOXIC_PRIOR_COUNT) + _log_beta(
        toxic + TOXIC_PRIOR_COUNT, clean + 1
    )
    neutral_log_likelihood = toxic * math.log(base_rate) + clean * math.log1p(
        -base_rate
    )
    toxic_posterior = 0.5 + 0.5 * F.tanh(
        (math.log(TOXIC_PRIOR_ODDS) + toxic_log_likelihood - neutral_log_likelihood) / 2
    )
    smoothed_rate = (toxic + TOXIC_PRIOR_COUNT) / (
        toxic + clean + TOXIC_PRIOR_COUNT + 1
    )
    weight = log_odds_ratio(base_rate + toxic_posterior * (smoothed_rate - base_rate))
    observed_log_odds = log_odds_ratio((toxic + base_rate) / (toxic + clean + 1))
    candidates = counts.filter((toxic > 1) & (observed_log_odds >= MIN_LOG_ODDS))
    return candidates.withColumn("weight", weight).filter(F.col("weight") >= MIN_WEIGHT)


def _log_beta(a: Column, b: Column) -> Column:
    """Approximate the log-beta function with Stirling's series, to within 0.005 for inputs >= 1."""

    def log_gamma(x: Column) -> Column:
        return (x - 0.5) * F.log(x) - x + math.log(math.tau) / 2 + 1 / (12 * x)

    return log_gamma(a) + log_gamma(b) - log_gamma(a + b)
