"""A size-partitioned MinHash index that finds small shingle sets contained in larger ones.

A short item in a long document has a Jaccard similarity near zero, so no single signature length
suits all sizes. As in Zhu et al., "LSH Ensemble", VLDB 2016, sets are partitioned by size, and the
search is tuned to each partition's bounds. Signatures use one-permutation hashing (Li, Owen and
Zhang, NeurIPS 2012): the hash range is split into bins, and a set keeps its minimum hash per bin.
"""

import math
from dataclasses import dataclass

import numpy as np

from starloom.llm.words import (
    RaggedArray,
    sizes_to_bounds,
    concat_ranges,
    count_distinct_values,
)


@dataclass(frozen=True)
class _Partition:
    """The hashes of the items with `least` to `2 * least` shingles, in ascending order."""

    least: int
    hashes: np.ndarray
    clearances: np.ndarray
    items: np.ndarray
    # Bitmap indexed by the hashes' low bits, which lets most probes skip the binary search.
    occupied: np.ndarray


class ContainmentIndex:
    """Finds items that have at least a `threshold` fraction of their shingles in a document."""

    def __init__(
        self, items: RaggedArray, threshold: float, false_negative_rate: float
    ):
        self.items = items
        self.threshold = threshold
        self.miss_chance = false_negative_rate
        self.sizes = items.sizes()
        item_ids = items.owners()
        max_widths = _max_bin_widths(items)
        size_classes = size_class(self.sizes)[item_ids]
        self.partitions = []
        for min_size in np.unique(size_classes).tolist():
            indices = np.flatnonzero(size_classes == min_size)
            indices = indices[np.argsort(items.values[indices])]
            occupied = np.zeros(1 << max(len(indices).bit_length() + 3, 18), bool)
            occupied[items.values[indices] % len(occupied)] = True
            entries = (
                items.values[indices],
                max_widths[indices],
                item_ids[indices].astype(np.int32),
            )
            self.partitions.append(_Partition(min_size, *entries, occupied))

    def search(self, documents: RaggedArray) -> list[list[tuple[int, int]]]:
        """Return the items contained in each document, with exact counts of shared shingles."""
        candidates: dict[int, list[np.ndarray]] = {}
        max_widths = _max_bin_widths(documents)
        for partition in self.partitions:
            for doc_index, items in self._collisions(partition, documents, max_widths):
                candidates.setdefault(doc_index, []).append(items)
        matches = [[] for _ in documents.sizes()]
        for doc_index, items in candidates.items():
            matches[doc_index] = self._verify(
                documents.run(doc_index), np.concatenate(items)
            )
        return matches

    def _collisions(
        self, partition: _Partition, documents: RaggedArray, max_widths: np.ndarray
    ):
        """Yield (document index, candidate items) for signatures that collide in any bin."""
        size_classes, class_indices = np.unique(
            size_class(documents.sizes()), return_inverse=True
        )
        tuning_args = (partition.least, self.threshold, self.miss_chance)
        width_by_class = np.array(
            [choose_bin_width(size, *tuning_args) for size in size_classes.tolist()],
            np.uint64,
        )
        widths = width_by_class[class_indices]
        minhash_indices = np.flatnonzero(
            max_widths >= np.repeat(widths, documents.sizes())
        )
        slots = documents.values[minhash_indices] & np.uint64(
            len(partition.occupied) - 1
        )
        probe_indices = minhash_indices[partition.occupied[slots.view(np.int64)]]
        starts = np.searchsorted(partition.hashes, documents.values[probe_indices])
        counts = (
            np.searchsorted(partition.hashes, documents.values[probe_indices], "right")
            - starts
        )
        hits = np.flatnonzero(counts)
        hits_by_document = RaggedArray(
            hits, np.searchsorted(probe_indices[hits], documents.bounds)
        )
        for doc_index in np.flatnonzero(hits_by_document.sizes()).tolist():
            probes = hits_by_document.run(doc_index)
            entries = concat_ranges(starts[probes], counts[probes])
            collisions = entries[partition.clearances[entries] >= widths[doc_index]]
            yield doc_index, np.unique(partition.items[collisions])

    def _verify(self, document: np.ndarray, items: np.ndarray) -> list[tuple[int, int]]:
        sizes = self.sizes[items]
        item_hashes = self.items.values[concat_ranges(self.items.bounds[items], sizes)]
        is_present = (
            document.take(np.searchsorted(document, item_hashes), mode="clip")
            == item_hashes
        )
        shared_counts = np.diff(sizes_to_bounds(is_present)[sizes_to_bounds(sizes)])
        is_contained = shared_counts / sizes >= self.threshold
        return list(
            zip(items[is_contained].tolist(), shared_counts[is_contained].tolist())
        )


class PassageIndex(ContainmentIndex):
    """Also matches an item on any of its passages, which are sliding windows of `length` shingles.

    `shingles` holds each item's shingles in text order. Passages are indexed as additional sets
    after the items. Each item is reported once, with the shared shingle count of the whole item.
    """

    def __init__(
        self,
        shingles: RaggedArray,
        length: int,
        threshold: float,
        false_negative_rate: float,
    ):
        sizes = shingles.sizes()
        item_starts = shingles.bounds[:-1]
        passage_counts = np.where(sizes > length, sizes - length + 1, 0)
        starts = np.concatenate(
            [item_starts, concat_ranges(item_starts, passage_counts)]
        )
        lengths = np.concatenate([sizes, np.full(passage_counts.sum(), length)])
        sets, _ = count_distinct_values(
            RaggedArray(
                shingles.values[concat_ranges(starts, lengths)],
                sizes_to_bounds(lengths),
            )
        )
        super().__init__(sets, threshold, false_negative_rate)
        items = np.arange(len(sizes))
        self.item_of = np.concatenate([items, np.repeat(items, passage_counts)])

    def _verify(self, document: np.ndarray, items: np.ndarray) -> list[tuple[int, int]]:
        matched_items = {
            int(self.item_of[entry]) for entry, _ in super()._verify(document, items)
        }
        return [
            (item, int(np.isin(self.items.run(item), document).sum()))
            for item in matched_items
        ]


def size_class(sizes: np.ndarray) -> np.ndarray:
    """Round each size down to a power of two, which is the lower bound of its partition."""
    return 1 << np.log2(np.maximum(sizes, 1)).astype(np.int64)


def choose_bin_width(
    document_class: int, item_class: int, threshold: float, false_negative_rate: float
) -> int:
    """Return the largest bin width (shortest signature) that stays within `false_negative_rate`.

    A shared shingle makes two signatures collide unless either set has a smaller hash in its bin.
    The worst case is the partitions' largest sets with the minimum overlap that meets `threshold`.
    """
    min_shared = max(math.floor(threshold * item_class), 1)
    for bits in range(1, 64):
        load_factor = 2 * (document_class + item_class) / 2**bits
        if (
            1 + math.expm1(-load_factor) / load_factor
        ) ** min_shared <= false_negative_rate:
            return 1 << 64 - bits
    return 1


def _max_bin_widths(sets: RaggedArray) -> np.ndarray:
    """Return a bound per hash: it is its set's minimum in a bin iff the bin width <= that bound."""
    max_widths = sets.values ^ np.roll(sets.values, 1)
    max_widths[sets.bounds[:-1][sets.sizes() > 0]] = np.iinfo(np.uint64).max
    return max_widths
