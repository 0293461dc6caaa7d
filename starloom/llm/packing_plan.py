"""Sequence packing plans, computed from the histogram of piece lengths alone.

See Krell et al., "Efficient Sequence Packing without Cross-contamination", 2021. The problem size
depends on the context window, not on the corpus.
"""

import bisect
import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Lengths are rounded up into this many size classes for least squares. For a window of 4,096, this
# cuts three-piece combinations from 1.4 million to 22 thousand and wastes under 8 tokens per piece.
SIZE_CLASSES = 512


class PackingPattern(NamedTuple):
    """A layout of (length, piece count) runs shared by `repeats` sequences."""

    runs: tuple[tuple[int, int], ...]
    repeats: int

    def filled(self) -> int:
        """Return the number of tokens in one sequence with this pattern."""
        return sum(length * count for length, count in self.runs)


def plan_packing(histogram: np.ndarray, depth: int = 3) -> list[PackingPattern]:
    """Return patterns packing exactly `histogram[n]` pieces of each length `n` up to the window."""
    remaining = histogram.copy()
    return _pack_greedily(remaining, list(least_squares_patterns(remaining, depth)))


def least_squares_patterns(
    remaining: np.ndarray, depth: int
) -> Iterator[PackingPattern]:
    """Cover the `remaining` histogram with combinations of up to `depth` pieces that fill a window.

    Repeat counts are solved for, rounded, and capped by the available pieces. Packed pieces are
    subtracted from `remaining` in place.
    """
    window = len(remaining) - 1
    step = math.ceil(window / SIZE_CLASSES)
    capacity = window // step
    by_size = remaining[1 : capacity * step + 1].reshape(capacity, step)
    demand = np.append(0, by_size.sum(axis=1))
    combinations = np.array(list(integer_partitions(capacity, depth, capacity)))
    combinations = combinations[
        ((combinations == 0) | (demand[combinations] > 0)).all(axis=1)
    ]
    repeats = np.rint(solve_repeats(combinations, demand)).astype(np.int64)

    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        sizes = [size for size in combinations[index].tolist() if size]
        pending = int(repeats[index])
        while pending and (runs := _longest_lengths(remaining, sizes, step)):
            count = min(
                pending, *(int(remaining[length]) // n for length, n in runs.items())
            )
            for length, n in runs.items():
                remaining[length] -= count * n
            pending -= count
            yield PackingPattern(tuple(runs.items()), count)


def integer_partitions(
    total: int, depth: int, max_size: int
) -> Iterator[tuple[int, ...]]:
    """Yield all partitions of `total` into `depth` non-increasing parts from 0 to `max_size`."""
    if depth == 1:
        yield (total,)
        return
    for size in range(min(total, max_size), math.ceil(total / depth) - 1, -1):
        for rest in integer_partitions(total - size, depth - 1, size):
            yield (size, *rest)


def solve_repeats(combinations: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """Solve for the non-negative repeat counts that best match `demand`, the piece count per size.

    Squared errors are weighted by size, since short leftovers are easy to pack and size 0 means no
    piece. Uses the Lawson-Hanson active-set method. The inverse Gram matrix of the selected columns
    is updated incrementally as columns enter and leave, so no step solves a system from scratch.
    """
    weights = np.arange(len(demand)) / len(demand)
    target = (weights * demand)[combinations].sum(axis=1)
    basis = np.zeros(0, np.int64)
    repeats = np.zeros(0)
    inverse = np.zeros((0, 0))
    for _ in range(20 * len(demand) if len(combinations) else 0):
        sizes = combinations[basis]
        fitted = np.bincount(
            sizes.ravel(), np.repeat(repeats, sizes.shape[1]), len(demand)
        )
        gains = (weights * (demand - fitted))[combinations.T].sum(axis=0)
        entering = gains.argmax()
        column = weights * np.bincount(combinations[entering], minlength=len(demand))
        inner_products = column[sizes].sum(axis=1)
        border = np.append(-inverse @ inner_products, 1)
        schur_complement = (
            column[combinations[entering]].sum() + border[:-1] @ inner_products
        )
        if gains[entering] <= 1e-7 * demand.max() or schur_complement <= 1e-9:
            break
        inverse = np.pad(inverse, (0, 1)) + np.outer(border, border / schur_complement)
        basis = np.append(basis, entering)
        repeats = np.append(repeats, 0)

        while (unconstrained := inverse @ target[basis]).min(initial=0) < 0:
            step_sizes = np.full(len(unconstrained), np.inf)
            np.divide(
                repeats,
                repeats - unconstrained,
                out=step_sizes,
                where=unconstrained < 0,
            )
            leaving = step_sizes.argmin()
            mask = np.arange(len(basis)) != leaving
            inverse -= np.outer(
                inverse[leaving], inverse[leaving] / inverse[leaving, leaving]
            )
            repeats += step_sizes[leaving] * (unconstrained - repeats)
            basis = basis[mask]
            repeats = repeats[mask]
            inverse = inverse[mask][:, mask]
        repeats = unconstrained
    return np.bincount(basis, repeats, len(combinations))


def _longest_lengths(
    remaining: np.ndarray, sizes: list[int], step: int
) -> dict[int, int]:
    """Return counts by length of the longest available piece per size, or {} if any runs out."""
    runs: dict[int, int] = {}
    for size in sizes:
        lengths = range(size * step, (size - 1) * step, -1)
        length = next((n for n in lengths if remaining[n] > runs.get(n, 0)), None)
        if length is None:
            return {}
        runs[length] = runs.get(length, 0) + 1
    return runs


def _pack_greedily(
    remaining: np.ndarray, patterns: list[PackingPattern]
) -> list[PackingPattern]:
    """Pack the remaining pieces using best-fit decreasing, opening new sequences as needed."""
    window = len(remaining) - 1
    by_gap: dict[int, list[PackingPattern]] = defaultdict(list)
    gaps: list[int] = []

    def add_pattern(pattern: PackingPattern) -> None:
        gap = window - pattern.filled()
        if pattern.repeats:
            by_gap[gap].append(pattern)
            bisect.insort(gaps, gap)

    for pattern in patterns:
        add_pattern(pattern)
    for length in np.flatnonzero(remaining)[::-1].tolist():
        count = int(remaining[length])
        while count:
            idx = bisect.bisect_left(gaps, length)
            best_fit = (
                by_gap[gaps.pop(idx)].pop()
                if idx < len(gaps)
                else PackingPattern((), count)
            )
            per_sequence = min((window - best_fit.filled()) // length, count)
            repeats = min(best_fit.repeats, count // per_sequence)
            add_pattern(
                PackingPattern((*best_fit.runs, (length, per_sequence)), repeats)
            )
            add_pattern(
                best_fit._replace(
                    repeats=best_fit.repeats - repeats if best_fit.runs else 0
                )
            )
            count -= repeats * per_sequence
    return [pattern for gap in sorted(by_gap) for pattern in by_gap[gap]]
