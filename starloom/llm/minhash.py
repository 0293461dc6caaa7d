"""MinHash signatures, Bayesian pruning of candidate pairs, and exact Jaccard verification.

See Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search",
VLDB 2012. This variant prunes by posterior probability and verifies the remaining pairs exactly.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

from starloom.llm.words import RaggedArray, splitmix64, concat_ranges

# The bands shared by two signatures are stored as a bitmask in a long.
MAX_BANDS = 63
# Number of MinHash values compared between posterior checks.
VALUES_PER_PRUNE_STEP = 30
# Batch sizes that bound temporary arrays: shingles hashed at once, and incidence matrix columns.
SHINGLE_BATCH_SIZE = 512
COLUMN_BATCH_SIZE = 4_096


@dataclass(frozen=True)
class JaccardSearch:
    """Similarity threshold and error bounds for a MinHash LSH search.

    A pair exactly at the threshold shares no band with probability at most `miss_chance`. A pair is
    pruned once the posterior probability that it reaches the threshold falls below `tolerance`.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-6
    miss_chance: float = 1e-5

    def __post_init__(self):
        if not 0 < self.threshold < 1 or self._bands_needed(1) > MAX_BANDS:
            raise ValueError(
                f"{MAX_BANDS} bands can't search for a threshold of {self.threshold}."
            )

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows per band), using the longest bands that satisfy `miss_chance`."""
        rows = max(
            rows for rows in range(1, 9) if self._bands_needed(rows) <= MAX_BANDS
        )
        return self._bands_needed(rows), rows

    def signatures(self, sets: RaggedArray) -> np.ndarray:
        """Compute each set's MinHash signature. Multiplying by an odd number permutes hashes."""
        seeds = np.arange(1, math.prod(self.banding()) + 1, dtype=np.uint64)
        multipliers = splitmix64(seeds).astype(np.uint32) | 1
        shingles = sets.values.astype(np.uint32)
        bounds = sets.bounds.tolist()
        signatures = np.full((len(bounds) - 1, len(seeds)), 2**32 - 1, np.uint32)
        for signature, start, end in zip(signatures, bounds, bounds[1:]):
            for offset in range(start, end, SHINGLE_BATCH_SIZE):
                batch = shingles[offset : min(offset + SHINGLE_BATCH_SIZE, end)]
                np.minimum(
                    signature, np.outer(multipliers, batch).min(axis=1), out=signature
                )
        return signatures

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature to an LSH bucket key."""
        bands, rows = self.banding()
        keys = splitmix64(np.arange(1, bands + 1, dtype=np.uint64))
        for row in range(rows):
            keys = splitmix64(keys + signatures[:, row::rows])
        return keys.view(np.int64)

    def posterior(self, num_compared: int) -> list[float]:
        """Return P(similarity >= threshold) for each possible number of matches.

        Under a uniform prior the similarity has a Beta posterior, whose tail is a binomial sum.
        """
        trials, p = num_compared + 1, self.threshold
        terms = (
            math.comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in range(trials)
        )
        return list(accumulate(terms))

    def pruning_schedule(self) -> list[int]:
        """Return the minimum number of matches a pair needs to pass each pruning step."""
        steps = range(
            VALUES_PER_PRUNE_STEP, math.prod(self.banding()) + 1, VALUES_PER_PRUNE_STEP
        )
        return [int(np.searchsorted(self.posterior(n), self.tolerance)) for n in steps]

    def _bands_needed(self, rows: int) -> int:
        return math.ceil(
            math.log(self.miss_chance) / math.log1p(-(self.threshold**rows))
        )


def prune_candidate_pairs(
    signatures: np.ndarray, pairs: np.ndarray, schedule: list[int]
) -> np.ndarray:
    """Compare signatures incrementally and return the `pairs` that pass every pruning step."""
    matches = np.zeros(len(pairs), np.int64)
    for step, min_matches in enumerate(schedule):
        values = signatures[
            :, step * VALUES_PER_PRUNE_STEP : (step + 1) * VALUES_PER_PRUNE_STEP
        ]
        matches += (values[pairs[:, 0]] == values[pairs[:, 1]]).sum(axis=1)
        keep_mask = matches >= min_matches
        pairs = pairs[keep_mask]
        matches = matches[keep_mask]
    return pairs


def exact_jaccard(sets: RaggedArray, pairs: np.ndarray) -> np.ndarray:
    """Compute the exact Jaccard similarity for `pairs` of non-empty sets.

    Intersection sizes are products of an incidence matrix restricted to shared shingles, so
    verifying a large cluster of near-duplicates costs about as much as reading it.
    """
    set_ids, local_pairs = np.unique(pairs, return_inverse=True)
    sizes = sets.sizes()[set_ids]
    shingles = sets.values[concat_ranges(sets.bounds[set_ids], sizes)]
    order = np.argsort(shingles)
    row_indices = np.repeat(np.arange(len(set_ids)), sizes)[order]
    _, starts, counts = np.unique(
        shingles[order], return_index=True, return_counts=True
    )
    starts = starts[counts > 1]
    counts = counts[counts > 1]

    intersections = np.zeros(len(pairs))
    for offset in range(0, len(starts), COLUMN_BATCH_SIZE):
        batch = slice(offset, offset + COLUMN_BATCH_SIZE)
        columns = np.repeat(np.arange(len(counts[batch])), counts[batch])
        incidence = np.zeros((len(set_ids), len(counts[batch])), np.float32)
        incidence[row_indices[concat_ranges(starts[batch], counts[batch])], columns] = 1
        intersections += (incidence @ incidence.T)[local_pairs[:, 0], local_pairs[:, 1]]
    return intersections / (sizes[local_pairs].sum(axis=1) - intersections)
