"""Deduplicate embeddings by exact cosine similarity, using int8 quantisation to filter pairs.

The label is the blocking key: only vectors with the same label (such as a cluster id) are compared.
Identical vectors are counted and compared once. Each label's distinct vectors are hash-partitioned
into blocks, and each pair of blocks is a tile for one task, which spreads skewed labels over the
cluster.

Within a tile, unit vectors are quantised to int8. If ``e`` is the norm of the quantisation error,
then by Cauchy-Schwarz the dot product of two quantised vectors is within ``e_x + e_y + e_x * e_y``
of the cosine. Only pairs that this bound cannot decide are recomputed in double precision. A tile
emits one row per linked vector rather than one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from thermotide.operators.components import connected_components, union_sets
from thermotide.operators.lookup import salted_join
from thermotide.operators.tiles import ColumnBatch, map_tiles
from thermotide.sources.files import materialize

_LEVELS = 127
# Tolerance for rounding error, since the bounds are applied in single precision.
_SLACK = 1e-5
# Elements per chunk of a tile's matrix product. Limits memory use per task.
_STRIP_CELLS = 1 << 20


@dataclass(frozen=True)
class QuantisedVectors:
    """Unit vectors and their int8 codes. ``error`` is the L2 norm of ``unit - codes * scale``."""

    unit: np.ndarray
    codes: np.ndarray
    scale: np.ndarray
    error: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantisedVectors:
        # Scaling by a power of two is exact and prevents overflow when squaring extreme values.
        unit = vectors.astype(np.float64)
        unit = np.ldexp(unit, -np.frexp(np.abs(unit).max(axis=1, keepdims=True))[1])
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        scale = np.abs(unit).max(axis=1) / _LEVELS
        codes = np.rint(unit / scale[:, None]).astype(np.int8)
        return cls(
            unit, codes, scale, np.linalg.norm(unit - codes * scale[:, None], axis=1)
        )


def _cosines(unit: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    chunk_size = max(1, _STRIP_CELLS // unit.shape[1])
    cosines = np.empty(len(left))
    for start in range(0, len(left), chunk_size):
        chunk = slice(start, start + chunk_size)
        cosines[chunk] = np.vecdot(unit[left[chunk]], unit[right[chunk]])
    return cosines


def find_similar_pairs(
    vectors: QuantisedVectors, n_left: int, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in chunks, the row indices of pairs with cosine similarity of at least ``threshold``.

    The first ``n_left`` rows are compared with the remaining rows, or with each other if no rows
    remain.
    """
    n_rows, dimensions = vectors.codes.shape
    # BLAS has no integer matmul, but floats are exact on integers while the sums fit the mantissa.
    codes = vectors.codes.astype(
        np.float32 if dimensions * _LEVELS**2 < 2**24 else np.float64
    )
    scale, error = vectors.scale, vectors.error
    max_error = error.max()
    cutoffs = ((threshold - _SLACK - error - max_error * (1 + error)) / scale).astype(
        codes.dtype
    )
    step = max(1, _STRIP_CELLS // n_rows)
    for start in range(0, n_left, step):
        chunk = slice(start, min(start + step, n_left))
        offset = start if n_left == n_rows else n_left
        products = codes[chunk] @ codes[offset:].T
        products *= scale[offset:].astype(codes.dtype)
        left, right = np.nonzero(products >= cutoffs[chunk, None])
        estimate = products[left, right] * scale[left + start]
        left, right = left + start, right + offset

        error_bound = error[left] + error[right] + error[left] * error[right] + _SLACK
        is_match = (left < right) & (estimate + error_bound >= threshold)
        uncertain = is_match & (estimate - error_bound < threshold)
        is_match[uncertain] = (
            _cosines(vectors.unit, left[uncertain], right[uncertain]) >= threshold
        )
        yield left[is_match], right[is_match]


def _link_tiles(
    batch: pa.RecordBatch, bounds: np.ndarray, threshold: float
) -> Iterator[ColumnBatch]:
    for start, end in pairwise(bounds):
        tile, n_rows = batch[start:end], end - start
        vectors = QuantisedVectors.of(
            tile["vector"].flatten().to_numpy().reshape(n_rows, -1)
        )
        ids = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        roots = np.arange(n_rows)
        link_counts = np.zeros(n_rows, dtype=np.int64)
        # A two-block tile has no pairs if either block is empty.
        if tile["two_blocks"][0].as_py() and not tile["far"].true_count:
            continue
        for left, right in find_similar_pairs(
            vectors, tile["far"].false_count, threshold
        ):
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            union_sets(roots, left, right)
        linked = np.flatnonzero(link_counts)
        yield {
            "node": ids[linked],
            "root": ids[roots[linked]],
            "links": link_counts[linked],
        }


def _build_tiles(classes: DataFrame, block_rows: int, block_values: int) -> DataFrame:
    """Replicate each distinct vector into one tile per block with the same label and length."""
    classes = classes.withColumn("length", size("vector"))
    rows_per_block = least(lit(block_rows), ceil(block_values / col("length")))
    block_counts = classes.groupBy("label", "length").agg(
        ceil(count("*") / rows_per_block).alias("blocks")
    )
    block = pmod(xxhash64("node"), "blocks")
    other_block = col("other")
    tile = xxhash64(
        "label", "length", least(block, other_block), greatest(block, other_block)
    )
    return (
        classes.join(materialize(block_counts, "blocks"), ["label", "length"])
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .select(
            tile.alias("tile"),
            (block != other_block).alias("two_blocks"),
            (block > other_block).alias("far"),
            "node",
            "copies",
            "vector",
        )
    )


def _is_finite_nonzero(vector_column: str) -> Column:
    is_finite = forall(vector_column, lambda value: F.abs(value) < float("inf"))
    return coalesce(
        is_finite & exists(vector_column, lambda value: value != 0), lit(False)
    )


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    block_rows: int = 4_096,
    block_values: int = 2 << 20,
) -> DataFrame:
    """Return the id, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if they have the same label and vector length and a cosine similarity of at
    least ``threshold``. ``n_links`` counts a row's direct links. ``component_id`` is the smallest
    id in its connected component, and only the row with that id is marked ``kept``. A block holds
    about ``block_rows`` vectors, capped at about ``block_values`` elements; neither setting
    affects the result.

    A row has no links and is kept if its id or label is null, or if its vector is null, empty, all
    zeros or contains a null or non-finite value. Ids must be integers. Duplicate rows are linked to
    each other. Other columns are ignored, and empty input produces empty output.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine threshold lies between -1 and 1")
    vectors = embeddings.select(
        col(id_column).cast("long").alias("id"),
        col(label_column).alias("label"),
        col(vector_column).alias("vector"),
    )
    is_valid = isnotnull("id") & isnotnull("label") & _is_finite_nonzero("vector")
    distinct_vectors = materialize(
        vectors.filter(is_valid)
        .groupBy("label", "vector")
        .agg(F.min("id").alias("node"), count("*").alias("copies")),
        "distinct-vectors",
    )
    links = map_tiles(
        _build_tiles(distinct_vectors, block_rows, block_values),
        ["far", "node"],
        partial(_link_tiles, threshold=threshold),
        "node long, root long, links long",
    )
    links = materialize(links, "tile-links")

    vector_components = (
        distinct_vectors.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(connected_components(links.select("node", "root")), "node", "left")
        .select(
            "label",
            "vector",
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("component", "node").alias("component_id"),
        )
    )
    invalid = vectors.filter(~is_valid).withColumns(
        {"n_links": lit(0), "component_id": col("id")}
    )
    return (
        salted_join(
            vectors.filter(is_valid), vector_components, ["label", "vector"], "inner"
        )
        .unionByName(invalid)
        .select(
            col("id").alias(id_column),
            "n_links",
            "component_id",
            col("id").eqNullSafe(col("component_id")).alias("kept"),
        )
    )
