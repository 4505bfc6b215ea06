"""Tests for Hilbert curve indexing, shard balancing and data skipping on read."""

import math
import random
from collections import defaultdict
from datetime import date
from itertools import product

import numpy as np
import pytest

from tests.building import collect_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import table
from thermotide.llm.sharding import (
    hilbert_index,
    read_shards,
    with_shards,
    write_shards,
)

METADATA_SCHEMA = "doc_id long, source string, quality double, size long"
DIMENSIONS = ["source", "quality", "size"]


def generate_skewed_rows(count):
    """Generate rows of which one third have identical values in every dimension."""
    rng = random.Random(0)
    return [
        (
            (
                doc_id,
                f"s{rng.randrange(30):02d}",
                rng.random(),
                int(rng.lognormvariate(6, 1)),
            )
            if doc_id % 3
            else (doc_id, "s15", 0.5, 400)
        )
        for doc_id in range(count)
    ]


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (5, 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    path = cells[np.argsort(index)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
    # Unlike a zigzag scan, the curve covers each subcube of side 2 before entering the next.
    assert (np.ptp(path.reshape(-1, 1 << dimensions, dimensions), axis=1) == 1).all()


@pytest.mark.parametrize("size", ["size", None])
def test_shards_are_balanced_contiguous_hilbert_ranges(spark, as_if_huge, size):
    rows = generate_skewed_rows(1500) + [(7, "s01", 0.1, 90)] * 80
    sharded_df = with_shards(table(spark, METADATA_SCHEMA, rows), DIMENSIONS, 7, size)
    actual = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    assert sorted(row[:4] for row in actual) == sorted(rows)
    assert [row.curve_index for row in actual] == sorted(
        row.curve_index for row in actual
    )
    weights_by_shard = defaultdict(list)
    for row in actual:
        assert row.slot == len(weights_by_shard[row.shard])
        weights_by_shard[row.shard].append(row.size if size else 1)
    weights = sum(weights_by_shard.values(), [])
    assert list(weights_by_shard) == list(range(7))
    assert all(
        abs(sum(shard_weights) - sum(weights) / 7) < max(weights)
        for shard_weights in weights_by_shard.values()
    )


def test_range_filter_on_any_dimension_prunes_most_shards(spark, tmp_path):
    documents_df = table(spark, METADATA_SCHEMA, generate_skewed_rows(6000))
    path = str(tmp_path / "shards")
    manifest = write_shards(
        with_shards(documents_df, DIMENSIONS, 48), DIMENSIONS, path
    ).collect()
    assert sum(shard.rows for shard in manifest) == 6000
    for column, (low, high) in {
        "source": ("s02", "s03"),
        "quality": (0.9, 1),
        "size": (0, 90),
    }.items():
        matching_shards = [
            s for s in manifest if s.lowest[column] <= high and s.highest[column] >= low
        ]
        assert len(matching_shards) <= 20
        result_df = read_shards(spark, path, {column: (low, high)})
        assert collect_sorted_rows(
            result_df, *documents_df.columns
        ) == collect_sorted_rows(
            documents_df.filter(documents_df[column].between(low, high))
        )


def test_handles_nulls_extreme_values_and_conflicting_columns(spark):
    rows = [(None, None, None, None, None), (1, "", math.nan, -5, date(1, 1, 1))]
    rows += [(2, "\N{CYCLONE}", -math.inf, 2**60, None), (3, "\uffff", -0.0, 0, None)]
    documents_df = corpus.with_conflicting_columns(
        table(spark, f"{METADATA_SCHEMA}, day date", rows), "shard", "SLOT"
    )
    sharded_df = with_shards(documents_df, [*DIMENSIONS, "day"], 24, "size")
    assignments = collect_sorted_rows(sharded_df, "shard", "slot")
    assert len(set(assignments)) == 4 and all(
        0 <= shard < 24 for shard, _ in assignments
    )
    corpus.assert_conflicting_columns_preserved(sharded_df)


def test_empty_input_returns_no_rows_and_too_many_index_bits_raise(spark, tmp_path):
    sharded_df = with_shards(table(spark, METADATA_SCHEMA), DIMENSIONS, 3)
    path = str(tmp_path / "shards")
    assert write_shards(sharded_df, DIMENSIONS, path).collect() == []
    assert read_shards(spark, path, {}).collect() == []
    with pytest.raises(ValueError):
        with_shards(sharded_df, DIMENSIONS * 3, 3)
