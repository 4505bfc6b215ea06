"""Link similar members within groups of any size, without materializing all pairs.

A group too large for one task is hash-partitioned into blocks. Each block is first linked
independently, together with a few *anchor* rows replicated to every block of the group. The anchors
merge a large set of near-duplicates into one *core* component in linear time. Only members outside
the core are then compared with the other blocks, tile by tile. A pair is skipped only if its rows
are already connected, so the connected components match those of an all-pairs comparison exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from thermotide.llm.arrays import concat_ranges
from thermotide.operators.components import union_sets
from thermotide.operators.tiles import ColumnBatch, map_tiles
from thermotide.sources.files import materialize

# Returns whether the rows at indices ``left[i]`` and ``right[i]`` are similar; ``left`` is sorted.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Builds the predicate from a batch's ``payload`` column.
PairPredicateFactory = Callable[[pa.Array], PairPredicate]

_ANCHORS = 16


def _union_similar_rows(
    batch: pa.RecordBatch, bounds: np.ndarray, compare: PairPredicateFactory
) -> Iterator[ColumnBatch]:
    """Link each row to the first row of its connected component within the tile.

    Comparisons are vectorised across tiles: each tile's first row is compared with its remaining
    rows, then its second row, and so on. Two-block tiles only compare non-``far`` rows with ``far``
    rows.
    """
    is_similar = compare(batch["payload"])
    starts, ends = bounds[:-1], bounds[1:]
    is_right, in_core = (
        batch[name].to_numpy(zero_copy_only=False) for name in ("far", "in_core")
    )
    left_ends = ends - np.add.reduceat(is_right, starts, dtype=np.int64)
    right_starts = np.where(left_ends < ends, left_ends, starts)
    row_indices = np.arange(len(batch))
    roots = np.where(in_core, np.repeat(right_starts, ends - starts), row_indices)
    initial_roots = roots.copy()

    tiles, step = np.arange(len(starts)), 0
    while len(tiles := tiles[starts[tiles] + step < left_ends[tiles]]):
        pivots = starts[tiles] + step
        offsets = np.maximum(pivots + 1, right_starts[tiles])
        left = np.repeat(pivots, ends[tiles] - offsets)
        right = concat_ranges(offsets, ends[tiles] - offsets)
        if (disconnected := roots[left] != roots[right]).any():
            left = left[disconnected]
            right = right[disconnected]
            is_match = is_similar(left, right)
            union_sets(roots, left[is_match], right[is_match])
        step += 1

    merged = np.flatnonzero((roots != row_indices) & (initial_roots == row_indices))
    ids = batch["id"].to_numpy()
    yield {
        "group": batch["group"].take(merged),
        "id": ids[merged],
        "root": ids[roots[merged]],
    }


def _link_tiles(
    tiles: DataFrame, order_by: list[Column | str], compare: PairPredicateFactory
) -> DataFrame:
    link_batch = partial(_union_similar_rows, compare=compare)
    return map_tiles(tiles, order_by, link_batch, "group long, id long, root long")


def _link_within_blocks(members: DataFrame, compare: PairPredicateFactory) -> DataFrame:
    is_anchor = pmod(xxhash64("id", "group"), "group_rows") < _ANCHORS
    n_blocks = ceil("group_load")
    block_ids = when(is_anchor, sequence(lit(0), n_blocks - 1)).otherwise(
        array(pmod(xxhash64("id"), n_blocks))
    )
    tiles = members.withColumn("block", explode(block_ids)).select(
        xxhash64("group", "block").alias("tile"),
        "group",
        "id",
        "payload",
        is_anchor.alias("is_anchor"),
        lit(False).alias("far"),
        lit(False).alias("in_core"),
    )
    return _link_tiles(tiles, [desc("is_anchor"), "id"], compare)


def _link_across_blocks(
    members: DataFrame, links: DataFrame, compare: PairPredicateFactory
) -> DataFrame:
    core_roots = (
        links.join(members.select("group").distinct(), "group", "semi")
        .groupBy("group", "root")
        .count()
        .groupBy("group")
        .agg(F.max(struct("count", "root"))["root"].alias("root"))
    )
    endpoints = explode(array("id", "root")).alias("id")
    core_ids = (
        links.join(core_roots, ["group", "root"]).select("group", endpoints).distinct()
    )
    members = materialize(
        members.join(
            core_ids.withColumn("in_core", lit(True)), ["group", "id"], "left"
        ).select(
            "group", "id", "payload", "load", isnotnull("in_core").alias("in_core")
        ),
        "crowded-groups",
    )
    block_counts = members.groupBy("group").agg(
        ceil(F.sum(when(col("in_core"), 0).otherwise(col("load")))).alias("loose"),
        ceil(F.sum(when(col("in_core"), col("load")).otherwise(0))).alias("core"),
    )

    # Non-core blocks are numbered first and pair with all blocks; core blocks only with non-core.
    n_noncore = col("loose")
    n_core = col("core")
    id_hash = xxhash64("id")
    block = when(col("in_core"), n_noncore + pmod(id_hash, n_core)).otherwise(
        pmod(id_hash, n_noncore)
    )
    n_paired_blocks = when(col("in_core"), n_noncore).otherwise(n_noncore + n_core)
    tiles = (
        members.join(materialize(block_counts.filter(n_noncore > 0), "blocks"), "group")
        .withColumn("other", explode(sequence(lit(0), n_paired_blocks - 1)))
        .select(
            xxhash64("group", least(block, "other"), greatest(block, "other")).alias(
                "tile"
            ),
            "group",
            "id",
            "payload",
            (block > col("other")).alias("far"),
            "in_core",
        )
    )
    return _link_tiles(tiles, ["far", "id"], compare)


def spanning_links(members: DataFrame, compare: PairPredicateFactory) -> DataFrame:
    """Return edges (``id``, ``root``) that span the components of each group's similarity graph.

    ``members`` must be materialized, with one row per ``group`` and ``id``, both of type long.
    ``payload`` is the input to ``compare``, and ``load`` is the row's size as a positive fraction
    of block capacity. ``group_rows`` and ``group_load`` are its group's row count and total load.
    """
    # Materialize so that no task needs separate Python workers for its tiles and its links.
    links = materialize(_link_within_blocks(members, compare), "links")
    oversized = members.filter(col("group_load") > 1)
    if not oversized.isEmpty():
        links = links.union(
            materialize(_link_across_blocks(oversized, links, compare), "links")
        )
    return links.select("id", "root")
