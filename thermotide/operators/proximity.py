"""Fixed-radius neighbour queries for the cities of one grid cell, run locally within a task.

The query points are split in half recursively. Candidates in range of all points in a subset, or of
none, are resolved once for that subset, and only the unresolved candidates are passed down. These
shrink with the subset, so ``n`` densely clustered cities need about ``n ** 1.5`` distance
computations instead of ``n ** 2``. Positions are (x, y, z) rows, and ``chord`` is the search radius
as a straight-line distance.
"""

from __future__ import annotations

import numpy as np

# Leaf size: up to this many query points are compared with their candidates by brute force.
_FEW = 16
# Floating-point tolerance in kilometres. Borderline candidates are left unresolved.
_MARGIN = 1e-7


def squared_distances(these: np.ndarray, those: np.ndarray) -> np.ndarray:
    return np.square(these[:, None] - those).sum(axis=2)


def _classify_by_range(
    queries: np.ndarray, candidates: np.ndarray, chord: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return two candidate masks: definitely in range of all queries, and possibly of some."""
    centre = (
        queries.min(axis=0, keepdims=True) + queries.max(axis=0, keepdims=True)
    ) / 2
    radius = np.sqrt(squared_distances(centre, queries).max()) + _MARGIN
    distances = np.sqrt(squared_distances(centre, candidates)[0])
    in_range_of_all = distances + radius <= chord
    return in_range_of_all, ~in_range_of_all & (distances - radius <= chord)


def _split_on_widest_axis(points: np.ndarray) -> list[np.ndarray]:
    widest_axis = np.ptp(points, axis=0).argmax()
    return np.array_split(points[:, widest_axis].argsort(), 2)


def find_middle_values_in_range(
    queries: np.ndarray, candidates: np.ndarray, values: np.ndarray, chord: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query point's neighbour count ``n`` and the three middle neighbour values.

    The values have 1-based ranks ``n // 2`` to ``n // 2 + 2``. Ranks below 1 give the first value,
    and ranks above ``n`` give infinity.
    """
    counts = np.zeros(len(queries), dtype=np.int64)
    middle_values = np.zeros((len(queries), 3))
    stack = [(np.arange(len(queries)), np.arange(len(candidates)), np.empty(0), 0)]
    while stack:
        query_idx, candidate_idx, shared_values, num_trimmed = stack.pop()
        if len(query_idx) > _FEW:
            in_range_of_all, unresolved = _classify_by_range(
                queries[query_idx], candidates[candidate_idx], chord
            )
            shared_values, candidate_idx = (
                np.sort(
                    np.append(shared_values, values[candidate_idx[in_range_of_all]])
                ),
                candidate_idx[unresolved],
            )
            # Symmetrically trim values that the remaining candidates cannot shift into the middle ranks.
            trim = max(0, (len(shared_values) - len(candidate_idx) - 4) // 2)
            shared_values, num_trimmed = (
                shared_values[trim : len(shared_values) - trim],
                num_trimmed + 2 * trim,
            )
            stack += [
                (query_idx[half], candidate_idx, shared_values, num_trimmed)
                for half in _split_on_widest_axis(queries[query_idx])
            ]
            continue
        in_range = (
            squared_distances(queries[query_idx], candidates[candidate_idx]) <= chord**2
        )
        padded_values = np.tile(
            np.append(shared_values, [np.inf, np.inf]), (len(query_idx), 1)
        )
        sorted_values = np.sort(
            np.hstack(
                [np.where(in_range, values[candidate_idx], np.inf), padded_values]
            )
        )
        count = in_range.sum(axis=1) + len(shared_values)
        middle_idx = np.maximum(count[:, None] // 2 + np.arange(-1, 2), 0)
        counts[query_idx], middle_values[query_idx] = (
            count + num_trimmed,
            np.take_along_axis(sorted_values, middle_idx, axis=1),
        )
    return counts, middle_values


def find_groups_in_range(
    queries: np.ndarray, candidates: np.ndarray, groups: np.ndarray, chord: float
) -> np.ndarray:
    """Return the distinct groups that have a candidate in range of any query point."""
    unique_groups, group_idx = np.unique(groups, return_inverse=True)
    group_in_range = np.zeros(len(unique_groups), dtype=bool)
    stack = [(queries, np.arange(len(candidates)))]
    while stack:
        query_subset, candidate_idx = stack.pop()
        candidate_idx = candidate_idx[~group_in_range[group_idx[candidate_idx]]]
        if len(query_subset) <= _FEW or not len(candidate_idx):
            in_range = (
                squared_distances(query_subset, candidates[candidate_idx]) <= chord**2
            ).any(axis=0)
        else:
            in_range, unresolved = _classify_by_range(
                query_subset, candidates[candidate_idx], chord
            )
            stack += [
                (query_subset[half], candidate_idx[unresolved])
                for half in _split_on_widest_axis(query_subset)
            ]
        group_in_range[group_idx[candidate_idx[in_range]]] = True
    return unique_groups[group_in_range]
