"""NumPy helpers for ragged arrays: many short lists stored in one flat array."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length lists, where list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the list containing each given position in ``values``."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def sums(self) -> np.ndarray:
        """Return the sum of each list. Unsigned sums wrap around on overflow."""
        return np.diff(
            np.cumulative_sum(self.values, include_initial=True)[self.bounds]
        )

    def distinct(self) -> tuple[RaggedArray, np.ndarray]:
        """Return each list sorted and deduplicated, with the count of each distinct value."""
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        is_run_start = np.ones(len(values) + 1, dtype=bool)
        is_run_start[1:-1] = values[1:] != values[:-1]
        is_run_start[self.bounds] = True
        run_starts = np.flatnonzero(is_run_start)
        return RaggedArray(
            values[run_starts[:-1]], np.searchsorted(run_starts, self.bounds)
        ), np.diff(run_starts)
