"""Vectorised SuperMinHash signatures (Ertl, 2017) for batches of sets.

Each element defines a pseudo-random permutation of the slots and generates the candidate value
``j + r`` for the slot at rank ``j``, with ``r`` uniform in [0, 1). Each slot stores its minimum
candidate. As with MinHash, two sets match in a slot with probability equal to their Jaccard
similarity. However, an element cannot generate low values for many slots, so slots are negatively
correlated, which roughly halves the variance for sets that are small relative to the signature.
Once all of a set's slots are filled, higher ranks cannot lower any minimum, so a large set costs
one step per element rather than one per element and slot.
"""

from __future__ import annotations

import numpy as np

from thermotide.llm.arrays import RaggedArray, mix64, concat_ranges

SLOTS = 256

_EMPTY = np.iinfo(np.uint64).max
_RANDOM = mix64(np.arange(1, SLOTS + 1, dtype=np.uint64))
_SHUFFLED = np.argsort(_RANDOM).astype(np.uint8)
_ODD_MULTIPLIERS_BY_RANK = (_RANDOM | np.uint64(1)).astype(np.uint32)


def _permute_slots(elements: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the slot index for each rank (rows) and element (columns).

    The rank is passed through a small cipher keyed by four bytes of the element. Unlike a shuffle,
    this produces a permutation without any per-element state.
    """
    slots = ranks.astype(np.uint8)[:, None]
    for shift in range(0, 32, 8):
        slots = _SHUFFLED.take(slots ^ (elements >> np.uint64(shift)).astype(np.uint8))
    return slots


def _compute_candidate_hashes(elements: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return ``j + r`` as fixed-point numbers, in the same layout as ``_permute_slots``."""
    fractions = _ODD_MULTIPLIERS_BY_RANK[ranks][:, None] * (
        elements >> np.uint64(32)
    ).astype(np.uint32)
    return ranks.astype(np.uint64)[:, None] << np.uint64(32) | fractions


def compute_signatures(sets: RaggedArray) -> np.ndarray:
    """Return one row of ``SLOTS`` hashes for each set of random 64-bit elements."""
    min_hashes = np.full((len(sets), SLOTS), _EMPTY)
    sizes = sets.sizes
    unfilled, rank = np.flatnonzero(sizes), 0
    while len(unfilled):
        elements = sets.values[concat_ranges(sets.bounds[unfilled], sizes[unfilled])]
        row_offsets = np.repeat(unfilled * SLOTS, sizes[unfilled])
        ranks = np.arange(rank, min(SLOTS, rank + 1 + rank // 3))
        indices = row_offsets + _permute_slots(elements, ranks)
        np.minimum.at(
            min_hashes.reshape(-1),
            indices.ravel(),
            _compute_candidate_hashes(elements, ranks).ravel(),
        )
        unfilled = unfilled[min_hashes[unfilled].max(axis=1) == _EMPTY]
        rank = rank + len(ranks)
    return mix64(min_hashes ^ _RANDOM)


def compute_band_keys(
    signatures: np.ndarray, bands: int, slots_per_band: int
) -> np.ndarray:
    """Return one signed hash per LSH band, equal for signatures that match in all its slots."""
    banded = signatures[:, : bands * slots_per_band].reshape(-1, bands, slots_per_band)
    return banded.sum(axis=2).view(np.int64)


def compute_sketches(signatures: np.ndarray) -> np.ndarray:
    """Pack the two low bits of every slot into eight 64-bit words per signature."""
    low_bytes = signatures.astype(np.uint8)
    return np.packbits(np.hstack([low_bytes & 1, low_bytes & 2]), axis=1).view(
        np.uint64
    )


def count_differing_slots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the slots in which each pair of sketches differs.

    The expected count is ``SLOTS * (1 - similarity) * 3 / 4``.
    """
    first_bits, second_bits = np.hsplit(left ^ right, 2)
    return np.bitwise_count(first_bits | second_bits).sum(axis=1)
