"""Find maximal scoring segments of a sequence in linear time."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple


class Segment(NamedTuple):
    """A half-open index range ``[start, end)`` and the sum of its scores."""

    start: int
    end: int
    score: float


class _Candidate(NamedTuple):
    start: int
    end: int
    total_before: float
    total_after: float
    # Index of the nearest preceding candidate with a lower ``total_before``, or -1 if none.
    lower: int


def find_best_segment(scores: Iterable[float]) -> Segment:
    """Return the maximum-sum segment using Kadane's algorithm.

    Ties go to the earliest segment. The segment is empty if no score is positive.
    """
    best, start, total = Segment(0, 0, 0.0), 0, 0.0
    for end, score in enumerate(scores, 1):
        total += score
        if total <= 0:
            start, total = end, 0.0
        elif total > best.score:
            best = Segment(start, end, total)
    return best


def find_maximal_segments(scores: Iterable[float]) -> list[Segment]:
    """Return all maximal scoring segments in sequence order (Ruzzo and Tompa, 1999).

    These are the maximum-sum segment and, recursively, the maximal segments on either side of it.
    """
    candidates: list[_Candidate] = []
    total = 0.0
    for position, score in enumerate(scores):
        start, total_before = position, total
        total += score
        if score <= 0:
            continue
        index = len(candidates) - 1
        while True:
            while index >= 0 and candidates[index].total_before >= total_before:
                index = candidates[index].lower
            if index < 0 or candidates[index].total_after >= total:
                break
            previous = candidates[index]
            del candidates[index:]
            start = previous.start
            total_before = previous.total_before
            index = previous.lower
        candidates.append(_Candidate(start, position + 1, total_before, total, index))
    return [Segment(c.start, c.end, c.total_after - c.total_before) for c in candidates]


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def replace_spans(text: str, spans: Iterable[tuple[int, int]], replacement: str) -> str:
    """Merge ``spans`` and replace each merged span of ``text`` with ``replacement``."""
    parts, position = [], 0
    for start, end in merge_spans(spans):
        parts.append(text[position:start])
        position = end
    return replacement.join([*parts, text[position:]])
