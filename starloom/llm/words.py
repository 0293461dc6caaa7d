"""Extract words and word shingles from a batch of texts as flat arrays of 64-bit hashes.

A word is a lowercased sequence of letters, digits and combining marks. Chinese and Japanese are
written without spaces, so each of their characters is treated as a word.
"""

import unicodedata
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in slices of about this size to bound each task's temporary arrays.
SLICE_BYTES = 1 << 19

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_UNSPACED_SCRIPTS = ("CJK UNIFIED", "HIRAGANA LETTER", "KATAKANA LETTER")


class RaggedArray(NamedTuple):
    """One variable-length row of values per text: row `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the number of values in each row."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes())

    def run(self, index: int) -> np.ndarray:
        """Return the values of the row at `index`."""
        return self.values[self.bounds[index] : self.bounds[index + 1]]


class Words(NamedTuple):
    """Word hashes for a batch of texts, with byte offsets into the lowercased `utf8` buffer."""

    hashes: RaggedArray
    starts: np.ndarray
    ends: np.ndarray
    utf8: RaggedArray


def slice_batch(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of whole texts, each at most `target_bytes` plus its last text."""
    offsets = utf8_bytes(texts).bounds[:-1]
    starts = np.flatnonzero(np.diff(offsets // target_bytes, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy view of the texts' UTF-8 bytes. Texts must be non-null."""
    large_texts = texts.cast(pa.large_string())
    _, offsets, data = large_texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        large_texts.offset : large_texts.offset + len(large_texts) + 1
    ]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def find_words(texts: pa.Array) -> Words:
    """Find and hash the words in each text. Texts must be non-null."""
    # Padding separates the texts and makes an 8-byte load safe from any position in a word.
    utf8 = utf8_bytes(
        pc.binary_join_element_wise(pc.utf8_lower(texts.cast("string")), " " * 8, "")
    )
    data = utf8.values
    in_word = (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    separators, word_breaks = _classify_non_ascii(data)
    in_word[separators] = False
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    inner_breaks = word_breaks[in_word[word_breaks] & in_word[word_breaks - 1]]
    if len(inner_breaks):
        boundaries = np.sort(np.concatenate([boundaries, inner_breaks, inner_breaks]))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    hashes = RaggedArray(
        hash_spans(data, starts, ends), np.searchsorted(starts, utf8.bounds)
    )
    return Words(hashes, starts, ends, utf8)


def shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each window of `width` words. Shorter texts yield one shingle, or none if empty."""
    sizes = words.sizes()
    pad_sizes = np.where(sizes > 0, np.maximum(width - sizes, 0), 0)
    padded = np.insert(words.values, np.repeat(words.bounds[1:], pad_sizes), 0)
    num_windows = max(len(padded) - width + 1, 0)
    hashes = padded[:num_windows].copy()
    for offset in range(1, width):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += padded[offset : offset + num_windows]
    counts = np.maximum(sizes + pad_sizes - width + 1, 0)
    starts = sizes_to_bounds(sizes + pad_sizes)[:-1]
    return RaggedArray(
        splitmix64(hashes[concat_ranges(starts, counts)]), sizes_to_bounds(counts)
    )


def count_distinct_values(rows: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return each row's distinct values in ascending order, and their counts within the row."""
    values = rows.values.copy()
    for start, end in pairwise(rows.bounds.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[rows.bounds] = True
    starts = np.flatnonzero(is_first)
    return RaggedArray(
        values[starts[:-1]], np.searchsorted(starts, rows.bounds)
    ), np.diff(starts)


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return each text's distinct shingles of `width` words, in ascending hash order."""
    return count_distinct_values(shingles(find_words(texts).hashes, width))[0]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte spans of any length, eight bytes at a time."""
    lengths = ends - starts
    hashes = splitmix64(_load_uint64(data, starts, lengths))
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, extra_chunk_counts)
    offsets = 8 * concat_ranges(np.ones_like(extra_chunk_counts), extra_chunk_counts)
    chunks = splitmix64(
        _load_uint64(
            data, starts[span_indices] + offsets, lengths[span_indices] - offsets
        )
    )
    np.add.at(hashes, span_indices, splitmix64(chunks + offsets.astype(np.uint64)))
    return hashes


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to cumulative offsets, starting at zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def _load_uint64(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Load up to eight bytes from each start offset as a little-endian integer."""
    strided_view = np.ndarray((max(len(data) - 7, 0),), "<u8", data, strides=(1,))
    return strided_view[starts] & _LOW_BYTES[np.minimum(lengths, 8)]


def _classify_non_ascii(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of non-ASCII separator bytes and of single-character word boundaries."""
    starts = np.flatnonzero(data >= 0xC0)
    lengths = 2 + (data[starts] >= 0xE0) + (data[starts] >= 0xF0).astype(np.int64)
    codes = _load_uint64(data, starts, lengths)
    separator_codes, cjk_codes = [], []
    for code in np.unique(codes):
        character = int(code).to_bytes(4, "little").rstrip(b"\0").decode()
        if unicodedata.category(character)[0] not in "LNM":
            separator_codes.append(code)
        elif unicodedata.name(character, "").startswith(_UNSPACED_SCRIPTS):
            cjk_codes.append(code)
    is_separator = np.isin(codes, separator_codes)
    is_cjk = np.isin(codes, cjk_codes)
    word_breaks = np.union1d(starts[is_cjk], starts[is_cjk] + lengths[is_cjk])
    return concat_ranges(starts[is_separator], lengths[is_separator]), word_breaks
