"""Test embedding deduplication against a double-precision all-pairs comparison."""

import math

import numpy as np
import pytest

from tests.building import collect_sorted_rows
from tests.comparing import reference_connected_components
from tests.llm.corpus import table, with_conflicting_columns
from thermotide.llm import embedding_dedup
from thermotide.llm.embedding_dedup import (
    QuantisedVectors,
    near_duplicate_vectors,
    find_similar_pairs,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def generate_clustered_vectors(count, dimensions):
    """Generate clustered vectors with many cosine similarities just above or below 0.98."""
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, dimensions))[
        rng.integers(12, size=count) * (np.arange(count) % 2)
    ]
    noise = rng.normal(size=centres.shape) * rng.choice(
        [0, 0.1, 0.14, 0.2, 1], size=(count, 1)
    )
    return (centres + noise) * rng.choice([1, 1, 1e-3, 50], size=(count, 1))


def cosine_similarity_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


@pytest.mark.parametrize("block_rows", [4096, 25])
def test_link_counts_and_components_match_brute_force(spark, block_rows):
    vectors = generate_clustered_vectors(700, 24)
    labels = np.minimum(np.arange(700) % 5, 2)
    adjacency = (
        (cosine_similarity_matrix(vectors) >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(700, dtype=bool)
    )
    component_ids = reference_connected_components(
        range(700), np.argwhere(adjacency).tolist()
    )
    embeddings_df = table(spark, VECTORS_SCHEMA, zip(range(700), vectors, labels))
    assert collect_sorted_rows(
        near_duplicate_vectors(embeddings_df, block_rows=block_rows)
    ) == [
        (id, adjacency[id].sum(), component_ids[id], component_ids[id] == id)
        for id in range(700)
    ]


@pytest.mark.parametrize("dimensions", [2, 64, 2000])
def test_quantisation_error_bound_holds_for_every_pair(dimensions):
    vectors = generate_clustered_vectors(300, dimensions) ** 3
    quantised = QuantisedVectors.of(vectors)
    dequantised = quantised.codes * quantised.scale[:, None]
    error = quantised.error
    bound = error[:, None] + error + error[:, None] * error
    assert quantised.codes.dtype == np.int8
    assert (
        np.abs(dequantised @ dequantised.T - cosine_similarity_matrix(vectors))
        <= bound + 1e-12
    ).all()
    num_pairs = sum(len(left) for left, _ in find_similar_pairs(quantised, 300, 0.9))
    assert num_pairs == np.triu(cosine_similarity_matrix(vectors) >= 0.9, 1).sum()


def test_only_borderline_pairs_are_recomputed_at_full_precision(monkeypatch):
    recomputed = []
    original_cosines = embedding_dedup._cosines

    def cosines_spy(unit_vectors, left, right):
        recomputed.extend(zip(left, right))
        return original_cosines(unit_vectors, left, right)

    monkeypatch.setattr(embedding_dedup, "_cosines", cosines_spy)
    rng = np.random.default_rng(0)
    e1, e2, e3 = np.linalg.qr(rng.normal(size=(64, 3)))[0].T
    angles = math.acos(0.98 + 1e-12), math.acos(0.98 - 1e-12)
    rotated = [
        math.cos(a) * e1 + math.sin(a) * direction
        for a, direction in zip(angles, (e2, e3))
    ]
    vectors = QuantisedVectors.of(
        np.vstack([e1, *rotated, rng.normal(size=(2000, 64))])
    )
    pairs = [
        pair
        for batch in find_similar_pairs(vectors, 2003, 0.98)
        for pair in zip(*batch)
    ]
    assert (pairs, recomputed) == ([(0, 1)], [(0, 1), (0, 2)])


def test_invalid_vectors_have_no_links_and_duplicate_rows_are_linked(spark):
    invalid_vectors = [None, [], [0, -0.0], [1, None], [1, math.nan], [math.inf, 1]]
    rows = [(id, vector, 1) for id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (12, [1, 1], None),
        (13, [1, 1], None),
        (14, [1, 1, 0], 1),
        (None, [1, 1], 1),
    ]
    rows += [
        (20, [1e300, 1e300], 1),
        (21, [5e-324, 5e-324], 1),
        (22, [1, 1], 1),
        (22, [1, 1], 1),
    ]
    embeddings_df = with_conflicting_columns(
        table(spark, VECTORS_SCHEMA, rows), "vector", "n_links"
    )
    assert collect_sorted_rows(near_duplicate_vectors(embeddings_df, block_rows=1)) == [
        *((id, 0, id, True) for id in range(15)),
        *((id, 3, 20, id == 20) for id in (20, 21, 22, 22)),
        (None, 0, None, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(table(spark, VECTORS_SCHEMA)).collect() == []


def test_identical_vectors_split_across_tasks_form_one_component(spark, as_if_huge):
    vectors = [[0.0, 1.0], [0.1, 0.0], [0.1, -0.0]]
    rows = [(id, vectors[id % 3], 1) for id in range(90)]
    result_df = near_duplicate_vectors(
        table(spark, "vec_id long, embedding array<float>, label int", rows)
    )
    assert collect_sorted_rows(result_df, "vec_id", "n_links", "component_id") == [
        (id, 59, 1) if id % 3 else (id, 29, 0) for id in range(90)
    ]
