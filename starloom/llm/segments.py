"""Linear-time search for all maximal scoring segments of a sequence.

See Ruzzo and Tompa, "A Linear Time Algorithm for Finding All Maximal Scoring Subsequences",
ISMB 1999.
"""

from collections.abc import Iterable
from typing import NamedTuple


class Segment(NamedTuple):
    """An inclusive range of positions from `first` to `last`, with its total score."""

    first: int
    last: int
    score: float


class _Candidate(NamedTuple):
    first: int
    last: int
    before: float
    after: float
    # Stack index of the nearest earlier candidate that starts at a lower cumulative score, or -1.
    lower: int


def maximal_segments(
    scores: Iterable[tuple[int, float]], gap_score: float
) -> list[Segment]:
    """Return the disjoint segments that trimming or extending cannot improve, from left to right.

    `scores` holds (position, score) pairs for the positive scores, in ascending position order.
    Every other position scores `gap_score`, which is negative, so only `scores` needs scanning.
    """
    stack: list[_Candidate] = []
    total, prev_position = 0.0, -1
    for position, score in scores:
        start_total = total + gap_score * (position - prev_position - 1)
        total = start_total + score
        prev_position = position
        first, lower_idx = position, len(stack) - 1
        while True:
            while lower_idx >= 0 and stack[lower_idx].before >= start_total:
                lower_idx = stack[lower_idx].lower
            if lower_idx < 0 or stack[lower_idx].after >= total:
                break
            merged = stack[lower_idx]
            del stack[lower_idx:]
            first = merged.first
            start_total = merged.before
            lower_idx = merged.lower
        stack.append(_Candidate(first, position, start_total, total, lower_idx))
    return [
        Segment(entry.first, entry.last, entry.after - entry.before) for entry in stack
    ]
