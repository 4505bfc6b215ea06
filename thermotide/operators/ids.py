"""Deterministic row ids that depend only on the data, so task and batch retries reproduce them."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from thermotide.operators.ordered import number_rows
from thermotide.schemas import POSITION_COLUMNS
from thermotide.sources.frames import create_local_dataframe

_ARRIVAL_ORDER = ("origin", "msg_offset")


def highest_id(df: DataFrame) -> int:
    """Return the highest ``id``, or 0 if there are no rows."""
    return df.agg(F.max("id")).first()[0] or 0


def assign_ids(
    df: DataFrame, base: int = 0, order_by: Sequence[str] = tuple(POSITION_COLUMNS)
) -> DataFrame:
    """Add a consecutive ``id`` starting at base + 1, ordered by the unique key ``order_by``."""
    return number_rows(df, order_by, "id").withColumn("id", col("id") + base)


def number_rows_in_runs(df: DataFrame, needs_id: Column) -> DataFrame:
    """Number the rows within each partition by ``origin`` and ``msg_offset``.

    A *run* is the rows of one ``task`` and origin that need an id. Callers must cache the result.
    """
    ordered = df.withColumn("needs_id", needs_id).sortWithinPartitions(
        "needs_id", *_ARRIVAL_ORDER
    )
    return ordered.withColumns(
        {"task": spark_partition_id(), "place": monotonically_increasing_id()}
    )


def collect_run_stats(df: DataFrame, *extra_aggs: Column) -> list[Row]:
    """Collect stats and ``extra_aggs`` per run of ``number_rows_in_runs``; a few rows per task."""
    offset_aggs = F.min("msg_offset").alias("low"), F.max("msg_offset").alias("high")
    position_aggs = F.min("place").alias("place"), count("*").alias("rows")
    return (
        df.groupBy("needs_id", "origin", "task")
        .agg(*offset_aggs, *position_aggs, *extra_aggs)
        .collect()
    )


def assign_ids_from_runs(df: DataFrame, runs: Sequence[Row], base: int) -> DataFrame:
    """Return the rows that need an id, numbered by origin and offset as ``assign_ids`` would.

    Tasks usually read disjoint offset ranges. In that case each run's row numbers are shifted by a
    constant, which avoids a shuffle; the broadcast table has one row per run.
    """
    df = df.filter("needs_id")
    runs = sorted(
        (run for run in runs if run.needs_id), key=lambda run: (run.origin, run.low)
    )
    if any(a.origin == b.origin and a.high >= b.low for a, b in pairwise(runs)):
        return assign_ids(df, base, (*_ARRIVAL_ORDER, "place"))
    first_ids = accumulate((run.rows for run in runs), initial=base + 1)
    shifts = create_local_dataframe(
        df.sparkSession,
        [
            (run.origin, run.task, first_id - run.place)
            for run, first_id in zip(runs, first_ids)
        ],
        {"origin": dict(df.dtypes)["origin"], "task": "int", "shift": "bigint"},
    )
    with_shifts = df.join(broadcast(shifts), ["origin", "task"])
    return with_shifts.select(*df.columns, expr("place + shift").alias("id"))
