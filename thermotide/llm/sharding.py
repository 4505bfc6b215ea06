"""Partition a table into balanced shards by Hilbert curve clustering on multiple columns.

Each column is quantised by its exact quantiles, so skewed values and strings are distributed evenly
over the grid. Rows that are close on the curve are close in every column. Each shard therefore has
a narrow min/max range per column, and a filter on any of them can prune most shards.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from thermotide.functions.columns import ColumnLike, as_column, trunc_div
from thermotide.llm.rows import unwrap_rows, wrap_rows
from thermotide.llm.tasks import make_batch_udf
from thermotide.operators.ordered import row_count, with_running_aggregates, total
from thermotide.operators.tiles import ColumnBatch
from thermotide.sources.files import materialize


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each point in ``cells``, which has shape (dimensions, points).

    Uses the transform from Skilling (2004). Dimensions times ``bits`` must not exceed 63.
    """
    axes = cells.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    index = np.zeros(axes.shape[1], dtype=np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | axis >> level & 1
    # Convert the interleaved bits from Gray code to binary.
    for shift in (1, 2, 4, 8, 16, 32):
        index ^= index >> shift
    return index


@dataclass(frozen=True)
class _Axis:
    """A column's non-empty quantile ``cells`` and the ``lowest`` value in each, both ascending."""

    lowest: np.ndarray
    cells: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, column: str, bits: int) -> _Axis:
        """Compute quantile boundaries, assigning each value to a cell by its midpoint rank."""
        values = df.select(col(column).alias("value")).filter(isnotnull("value"))
        counts = materialize(values.groupBy("value").count(), "value-counts")
        total_count = counts.agg(F.sum("count")).scalar()
        quantile = (col("through") - col("count") / 2) / total_count
        boundaries = (
            with_running_aggregates(
                counts, [], ["value"], through={"through": total("count")}
            )
            .groupBy(floor(quantile * (1 << bits)).alias("cell"))
            .agg(F.min("value").alias("lowest"))
            .toArrow()
            .sort_by("cell")
        )
        return cls(boundaries["lowest"].to_numpy(), boundaries["cell"].to_numpy())

    def quantise(self, values: pa.Array) -> np.ndarray:
        cells = np.zeros(len(values), dtype=np.int64)
        non_null = values.drop_null().to_numpy(zero_copy_only=False)
        indices = np.searchsorted(self.lowest, non_null, side="right") - 1
        cells[values.is_valid().to_numpy(zero_copy_only=False)] = self.cells[indices]
        return cells


def _build_hilbert_index_column(
    df: DataFrame, dimensions: Sequence[str], bits: int
) -> Column:
    axes = [_Axis.fit(df, name, bits) for name in dimensions]

    def compute_index(*columns: pa.Array) -> Iterator[ColumnBatch]:
        cells = np.stack([axis.quantise(values) for axis, values in zip(axes, columns)])
        yield {"index": hilbert_index(cells, bits)}

    return make_batch_udf(df.sparkSession, compute_index, "index long")(*dimensions)[
        "index"
    ]


def with_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    size: ColumnLike | None = None,
    id_column: str = "doc_id",
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, a zero-based ``shard`` and a zero-based position within it (``slot``).

    If ``size`` is given, each shard's total size is within one row's size of the mean. Sizes that
    are null or below 1 count as 1. Without ``size``, row counts differ by at most one. Dimensions
    can be of any orderable primitive type and get ``2 ** bits`` cells each, with nulls in the first.

    Rows within a cell are ordered by a hash of their id, so skewed cells can be split across shards
    and no task has to process a whole shard. Duplicate rows get distinct slots. Some shards stay
    empty if rows are too few or too large. The three output columns replace input columns with the
    same name, and empty input returns an empty result.
    """
    if num_shards < 1 or not 1 <= bits <= 16 or not 1 <= len(dimensions) * bits <= 63:
        raise ValueError(
            "need a shard, a dimension, 1 to 16 bits each and at most 63 in all"
        )
    weight = lit(1) if size is None else greatest(as_column(size), lit(1))
    indexed = wrap_rows(
        df,
        curve_index=_build_hilbert_index_column(df, dimensions, bits),
        draw=xxhash64(id_column),
        copy=monotonically_increasing_id(),
        weight=weight.cast("long"),
    )
    indexed = materialize(indexed, "curve")
    aggregates = {"filled": total("weight"), "rank": row_count()}
    # Assign each row to the shard containing the midpoint of its cumulative weight range.
    twice_midpoint = (2 * col("filled") - col("weight")).cast("decimal(28,0)")
    total_weight = indexed.agg(F.sum("weight")).first()[0] or 1
    sharded = with_running_aggregates(
        indexed, [], ["curve_index", "draw", "copy"], through=aggregates
    ).withColumn(
        "shard", trunc_div(twice_midpoint * num_shards, 2 * total_weight).cast("int")
    )
    min_ranks = broadcast(sharded.groupBy("shard").agg(F.min("rank").alias("first")))
    numbered = sharded.join(min_ranks, "shard").withColumn(
        "slot", col("rank") - col("first")
    )
    return unwrap_rows(
        numbered, {name: col(name) for name in ("curve_index", "shard", "slot")}
    )


def write_shards(sharded: DataFrame, dimensions: Sequence[str], path: str) -> DataFrame:
    """Write the output of ``with_shards`` to a new directory and return its manifest.

    Rows are written as Parquet, partitioned by shard and in curve order. The manifest is stored
    alongside them and records each shard's row count (``rows``) and min/max statistics for every
    dimension (``lowest`` and ``highest``).
    """
    spark = sharded.sparkSession
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        f"{path}/rows"
    )
    written = spark.read.schema(sharded.schema).parquet(f"{path}/rows")
    manifest = written.groupBy("shard").agg(
        count("*").alias("rows"),
        struct(*(F.min(name).alias(name) for name in dimensions)).alias("lowest"),
        struct(*(F.max(name).alias(name) for name in dimensions)).alias("highest"),
    )
    manifest.write.parquet(f"{path}/manifest")
    written.limit(0).write.parquet(f"{path}/schema")
    return spark.read.parquet(f"{path}/manifest")


def read_shards(
    spark: SparkSession, path: str, ranges: Mapping[str, tuple[object, object]]
) -> DataFrame:
    """Read the rows within the inclusive ``ranges``, using the manifest to prune shards."""
    manifest = spark.read.parquet(f"{path}/manifest")
    df = spark.read.schema(spark.read.parquet(f"{path}/schema").schema).parquet(
        f"{path}/rows"
    )
    for name, (low, high) in ranges.items():
        manifest = manifest.filter(
            (manifest.lowest[name] <= high) & (manifest.highest[name] >= low)
        )
        df = df.filter(col(name).between(low, high))
    matching_shards = [row.shard for row in manifest.select("shard").collect()]
    return df.filter(col("shard").isin(matching_shards))
