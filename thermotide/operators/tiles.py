"""Run NumPy and Arrow code on co-located rows inside Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from thermotide.functions.columns import ColumnLike
from thermotide.sources.files import is_local_mode

# Maps each column name to an Arrow array, a NumPy array or a list.
ColumnBatch = Mapping[str, Any]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches and return a DataFrame with ``schema``."""
    ensure_package_on_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(dict(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_tiles(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Repartition by ``tile`` (a long column) and apply ``func`` to batches of complete tiles.

    ``func`` receives a batch and its bounds: tile ``i`` spans rows ``bounds[i]:bounds[i + 1]``,
    sorted by ``order_by``. Each tile is held in memory, so the caller must keep tiles small.
    """

    def process_complete_tiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[ColumnBatch]:
        pending_tile = None
        for batch in batches:
            batch = (
                batch
                if pending_tile is None
                else pa.concat_batches([pending_tile, batch])
            )
            tile_ids = batch["tile"].to_numpy()
            tile_starts = np.flatnonzero(np.r_[True, tile_ids[1:] != tile_ids[:-1]])
            pending_tile = batch[tile_starts[-1] :]
            if len(tile_starts) > 1:
                yield from func(batch[: tile_starts[-1]], tile_starts)
        if pending_tile is not None:
            yield from func(pending_tile, np.array([0, len(pending_tile)]))

    sorted_df = df.repartition("tile").sortWithinPartitions("tile", *order_by)
    return map_batches(sorted_df, process_complete_tiles, schema)


def ensure_package_on_workers(spark: SparkSession) -> None:
    """Add this package to the workers' PYTHONPATH in local mode. Clusters need it installed."""
    if is_local_mode(spark):
        environment = spark.sparkContext.environment
        paths = [str(Path(__file__).resolve().parents[2])]
        paths += environment.get("PYTHONPATH", "").split(os.pathsep)
        environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))
