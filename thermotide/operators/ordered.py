"""Skew-tolerant running aggregates over ordered groups.

A window partitioned by city sends all rows for a hot key to one task. This module samples the input
to find oversized groups and range-partitions them into evenly sized slices. Windows run per slice,
and each result is merged with the aggregate of the preceding or following slices. Sampling affects
only how work is distributed; results are exact for any choice of slice boundaries.

Rows are shuffled once, and the partition count scales with the row count, so memory per task does
not grow with the data. The boundaries and per-slice aggregates are broadcast, as there are only a
few per task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from thermotide.functions.columns import ColumnLike, as_column
from thermotide.session import SHUFFLE_PARTITIONS_KEY

# Session config for the rows per slice. Overrides the size derived from the input.
SLICE_ROWS_KEY = "spark.thermotide.sliceRows"
# Session config that caps the average rows sorted per task by increasing the partition count.
TASK_ROWS_KEY = "spark.thermotide.taskRows"

SLICE_COLUMN = "_slice"

_DEFAULT_TASK_ROWS = 500_000
_SLICES_PER_PARTITION = 4
_MIN_SLICE_ROWS = 10_000
_SAMPLES_PER_SLICE = 24


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate whose partial results can be merged. Evaluates to null on empty input."""

    value: Column
    aggregate: Callable[[ColumnLike], Column]
    combine: Callable[[Column, Column], Column]


def highest(value: ColumnLike) -> MergeableAggregate:
    return MergeableAggregate(as_column(value), F.max, greatest)


def lowest(value: ColumnLike) -> MergeableAggregate:
    return MergeableAggregate(as_column(value), F.min, least)


def total(value: ColumnLike) -> MergeableAggregate:
    return MergeableAggregate(
        as_column(value), F.sum, lambda a, b: coalesce(a + b, a, b)
    )


def row_count() -> MergeableAggregate:
    return total(lit(1))


@dataclass(frozen=True)
class _OutputSpec:
    """An output column's name, aggregate and window frame."""

    name: str
    fold: MergeableAggregate
    backwards: bool
    inclusive: bool


def _get_rows_per_task(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(TASK_ROWS_KEY, None) or _DEFAULT_TASK_ROWS)


def _get_num_partitions(rows: DataFrame, num_rows: int) -> int:
    shuffle_partitions = int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))
    return max(shuffle_partitions, math.ceil(num_rows / _get_rows_per_task(rows)))


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[ColumnLike], about_rows: int
) -> DataFrame:
    """Repartition moderately sized groups so that each task can sort its rows in memory.

    By default Spark relies on a fixed partition count and on compressed partition sizes, but every
    downstream sort and window holds an uncompressed copy.
    """
    if about_rows <= _get_rows_per_task(rows):
        return rows.repartition(*keys)
    return rows.repartition(_get_num_partitions(rows, about_rows), *keys)


def _filter_and_repartition_groups(
    rows: DataFrame, keys: Sequence[ColumnLike], predicate: Column, about_rows: int
) -> DataFrame:
    """Repartition by the key hash ``_group`` and drop groups with no row matching ``predicate``.

    Unlike the keys, the hash is never null, and a collision only retains an extra group. The join
    sides are co-partitioned, so each task's hash table holds only its own groups.
    """
    group_hash = xxhash64(*keys)
    matching_groups = (
        rows.filter(predicate).select(group_hash.alias("_group")).distinct()
    )
    return repartition_by_keys(rows, [group_hash], about_rows).join(
        repartition_by_keys(matching_groups, ["_group"], about_rows).hint(
            "shuffle_hash"
        ),
        group_hash == col("_group"),
    )


def sample_slice_boundaries(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    about_rows: int | None = None,
) -> DataFrame | None:
    """Sample about one boundary row per full slice of each group.

    Returns None if the entire input fits in one slice.
    """
    conf = rows.sparkSession.conf
    num_rows = rows.count() if about_rows is None else about_rows
    num_slices = _SLICES_PER_PARTITION * _get_num_partitions(rows, num_rows)
    rows_per_slice = int(
        conf.get(SLICE_ROWS_KEY, None) or max(_MIN_SLICE_ROWS, num_rows // num_slices)
    )
    if num_rows <= rows_per_slice:
        return None
    samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*(order or keys)))
    return (
        rows.select(*keys, *order)
        .sample(samples_per_slice / rows_per_slice, seed=0)
        .withColumn("_rank", rank)
        .filter(col("_rank") % samples_per_slice == 0)
        .drop("_rank")
    )


def _split_large_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    boundaries: DataFrame | None,
) -> DataFrame | None:
    """Add ``SLICE_COLUMN`` and the group's boundary count, ``_cuts``, to each row.

    Rows between boundaries get an even slice number and rows exactly on a boundary get an odd one.
    Returns None if no group is split.
    """
    if boundaries is None:
        return None
    sort_key = struct(*order) if len(order) > 1 else col(order[0])
    group_boundaries = boundaries.groupBy(*keys).agg(
        sort_array(collect_list(sort_key)).alias("_cuts")
    )
    # Collect once so that every branch of the plan and every task retry uses the same boundaries.
    arrow_table = group_boundaries.toArrow()
    max_boundaries = max(map(len, arrow_table["_cuts"]), default=0)
    if not max_boundaries:
        return None
    materialized_boundaries = rows.sparkSession.createDataFrame(
        arrow_table, group_boundaries.schema
    )
    if keys:
        rows = rows.join(broadcast(materialized_boundaries), list(keys), "left")
    else:
        rows = rows.withColumn("_cuts", materialized_boundaries.scalar())

    # Binary search for the number of boundaries below the row's sort key.
    num_below = col(SLICE_COLUMN)
    rows = rows.withColumns({SLICE_COLUMN: lit(0), "_place": sort_key})
    for bit in reversed(range(max_boundaries.bit_length())):
        step = 1 << bit
        is_past_boundary = get("_cuts", num_below + (step - 1)) < col("_place")
        rows = rows.withColumn(
            SLICE_COLUMN, num_below + when(is_past_boundary, step).otherwise(0)
        )
    on_boundary = when(get("_cuts", num_below) == col("_place"), 1).otherwise(0)
    return rows.withColumns(
        {SLICE_COLUMN: num_below * 2 + on_boundary, "_cuts": array_size("_cuts")}
    ).drop("_place")


def with_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a ``SLICE_COLUMN`` that increases with ``order``, which must be unique within a group.

    The result is repartitioned for a window over each group and slice.
    """
    num_rows = rows.count()
    sliced_df = _split_large_groups(
        rows, keys, order, sample_slice_boundaries(rows, keys, order, num_rows)
    )
    if sliced_df is None:
        return (repartition_by_keys(rows, keys, num_rows) if keys else rows).withColumn(
            SLICE_COLUMN, lit(0)
        )
    return repartition_by_keys(sliced_df.drop("_cuts"), [*keys, SLICE_COLUMN], num_rows)


def _build_window(
    partition_cols: Sequence[ColumnLike],
    order: Sequence[str],
    descending: bool,
    inclusive: bool,
    ties: bool,
) -> WindowSpec:
    # Sort in descending order to aggregate the following rows, because an unbounded following
    # frame takes quadratic time in Spark.
    window = Window.partitionBy(*partition_cols).orderBy(
        *map(desc if descending else asc, order)
    )
    frame_between = window.rangeBetween if ties else window.rowsBetween
    return frame_between(Window.unboundedPreceding, 0 if inclusive else -1)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    before: Mapping[str, MergeableAggregate] | None = None,
    through: Mapping[str, MergeableAggregate] | None = None,
    after: Mapping[str, MergeableAggregate] | None = None,
    onward: Mapping[str, MergeableAggregate] | None = None,
    ties: bool = False,
    only: Column | None = None,
    sample_from: DataFrame | None = None,
    about_rows: int | None = None,
) -> DataFrame:
    """Add named running aggregates, computed within each row's group.

    ``before`` and ``after`` aggregate the strictly preceding and following rows; ``through`` and
    ``onward`` also include the current row. Key and order columns must not be null.

    ``order`` must be unique within a group unless ``ties`` is set. In that case it must be a single
    integer column, and rows with equal values are treated as peers. Even a very large set of peers
    is distributed across tasks, provided that they differ in some other column.

    ``only`` is a predicate on ``rows`` that filters the output. Non-matching rows still contribute
    to the aggregates, but window partitions with no matching row are not sorted.

    ``sample_from`` is a cheaper DataFrame with a similar distribution of keys and order values to
    sample instead of ``rows``. ``about_rows`` is its estimated row count, which avoids a count job.
    """
    output_specs = [
        _OutputSpec(name, aggregate, descending, inclusive)
        for aggregates, descending, inclusive in (
            (before, False, False),
            (through, False, True),
            (after, True, False),
            (onward, True, True),
        )
        for name, aggregate in (aggregates or {}).items()
    ]
    sample_source = rows if sample_from is None else sample_from
    num_rows = sample_source.count() if about_rows is None else about_rows

    def build_window_columns(
        specs: Sequence[_OutputSpec], partition_cols: Sequence[ColumnLike]
    ) -> dict[str, Column]:
        return {
            spec.name: spec.fold.aggregate(spec.fold.value).over(
                _build_window(
                    partition_cols, order, spec.backwards, spec.inclusive, ties
                )
            )
            for spec in specs
        }

    def apply_windows(df: DataFrame, partition_cols: Sequence[ColumnLike]) -> DataFrame:
        if only is None:
            # Repartition explicitly, or Spark computes the aggregate inputs first and shuffles them too.
            return repartition_by_keys(df, partition_cols, num_rows).withColumns(
                build_window_columns(output_specs, partition_cols)
            )
        ascending_specs = [spec for spec in output_specs if not spec.backwards]
        descending_specs = [spec for spec in output_specs if spec.backwards]
        # Each direction sorts its own copy of the data, so drop unneeded rows before the second sort.
        still_needed = reduce(
            or_, (spec.fold.value.isNotNull() for spec in descending_specs), only
        )
        return (
            _filter_and_repartition_groups(df, partition_cols, only, num_rows)
            .withColumns(
                build_window_columns(ascending_specs, ["_group", *partition_cols])
            )
            .filter(still_needed)
            .withColumns(
                build_window_columns(descending_specs, ["_group", *partition_cols])
            )
            .filter(only)
            .drop("_group")
        )

    sliced_df = _split_large_groups(
        rows, keys, order, sample_slice_boundaries(sample_source, keys, order, num_rows)
    )
    if sliced_df is None:
        # Every group fits in one slice. A constant key avoids Spark's unpartitioned window warning.
        return apply_windows(rows, keys or [isnull(order[0])])

    # Rows on a boundary are all peers. Their results come entirely from the per-slice aggregates,
    # so they do not need to be in the same partition.
    on_boundary = col(SLICE_COLUMN) % 2 == 1
    partition_cols = [*keys, SLICE_COLUMN]
    if ties:
        salt = when(on_boundary, pmod(F.hash(*rows.columns), "_cuts"))
        sliced_df = sliced_df.withColumn("_lane", salt)
        partition_cols.append("_lane")

    return (
        apply_windows(sliced_df, partition_cols)
        .join(
            broadcast(_compute_slice_carryover(sliced_df, keys, output_specs)),
            [*keys, SLICE_COLUMN],
            "left",
        )
        .select(
            *rows.columns,
            *(
                spec.fold.combine(
                    when(~on_boundary, col(spec.name)), col(f"_carried_{spec.name}")
                ).alias(spec.name)
                for spec in output_specs
            ),
        )
    )


def _compute_slice_carryover(
    sliced_df: DataFrame, keys: Sequence[str], output_specs: Sequence[_OutputSpec]
) -> DataFrame:
    """For each slice of a split group, aggregate the rows that its local window does not cover."""

    def build_carryover(spec: _OutputSpec) -> Column:
        def aggregate_slices(inclusive: bool) -> Column:
            window = _build_window(
                keys, [SLICE_COLUMN], spec.backwards, inclusive, ties=False
            )
            return spec.fold.aggregate(spec.name).over(window)

        if not spec.inclusive:
            return aggregate_slices(False)
        return when(col(SLICE_COLUMN) % 2 == 1, aggregate_slices(True)).otherwise(
            aggregate_slices(False)
        )

    return (
        sliced_df.filter(col("_cuts") > 0)
        .groupBy(*keys, SLICE_COLUMN)
        .agg(
            *(
                spec.fold.aggregate(spec.fold.value).alias(spec.name)
                for spec in output_specs
            )
        )
        .select(
            *keys,
            SLICE_COLUMN,
            *(
                build_carryover(spec).alias(f"_carried_{spec.name}")
                for spec in output_specs
            ),
        )
    )


def number_rows(
    rows: DataFrame, order: Sequence[str], name: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number by a unique ``order``, per group or globally if there are no keys."""
    return with_running_aggregates(rows, keys, order, through={name: row_count()})
