"""Language-agnostic quality signals that distinguish prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.llm.corpus import text_or_empty
from starloom.llm.words import (
    RaggedArray,
    find_words,
    shingles,
    slice_batch,
    count_distinct_values,
    utf8_bytes,
)

CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t",
    "line_breaks": "\n",
    "sentence_marks": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
}


def text_signals(text: Column | str) -> Column:
    """Return a fixed-length array of signals for the full text. Null is treated as empty."""

    @F.arrow_udf("array<float>")
    def measure_texts(texts: pa.Array) -> pa.Array:
        rows = np.concatenate(
            [compute_signals(texts[part]) for part in slice_batch(texts)]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(rows) + 1) * rows.shape[1], rows.ravel()
        )

    return measure_texts(text_or_empty(text))


def compute_signals(texts: pa.Array) -> np.ndarray:
    """Compute one row of signals per text: character classes, word lengths and repetition.

    Ratios are square-root transformed so that small and large values have similar variance.
    """
    utf8, words = utf8_bytes(texts), find_words(texts)
    lengths = words.ends - words.starts
    word_bounds = words.hashes.bounds
    word_count = np.maximum(words.hashes.sizes(), 1)
    distinct_words, counts = count_distinct_values(words.hashes)
    repeats_previous = np.zeros(len(lengths) + 1, bool)
    repeats_previous[1:-1] = words.hashes.values[1:] == words.hashes.values[:-1]
    repeats_previous[word_bounds] = False

    raw = utf8.values.tobytes()
    char_masks = (
        _character_class_mask(raw, chars) for chars in CHARACTER_CLASSES.values()
    )
    word_masks = (
        lengths <= 2,
        lengths <= 4,
        lengths >= 8,
        lengths >= 16,
        repeats_previous[:-1],
    )
    ratios = [
        *(
            _count_per_text(mask, utf8.bounds) / np.maximum(utf8.sizes(), 1)
            for mask in char_masks
        ),
        *(_count_per_text(mask, word_bounds) / word_count for mask in word_masks),
        *(_duplicate_fraction(shingles(words.hashes, width)) for width in (2, 5)),
        _sum_per_text(counts * (counts - 1), distinct_words.bounds) / word_count**2,
    ]
    log_signals = [
        np.log1p(_sum_per_text(lengths, word_bounds) / word_count),
        np.log1p(distinct_words.sizes()) / np.log1p(word_count),
        np.log1p(words.hashes.sizes()),
    ]
    return np.column_stack([*np.sqrt(ratios), *log_signals]).astype(np.float32)


def _character_class_mask(raw: bytes, chars: str) -> np.ndarray:
    return np.frombuffer(
        raw.translate(bytes(chr(code) in chars for code in range(256))), bool
    )


def _count_per_text(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def _sum_per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


def _duplicate_fraction(ngrams: RaggedArray) -> np.ndarray:
    return (ngrams.sizes() - count_distinct_values(ngrams)[0].sizes()) / np.maximum(
        ngrams.sizes(), 1
    )
