"""Per-city time series operators: rolling statistics, EWMA, resampling and time-weighted averages.

Apart from sorting, all run in linear time and spread a skewed city across multiple tasks.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    date_from_unix_date,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
)

from thermotide.functions.columns import clamp, floor_div
from thermotide.functions.temperature import to_hundredths, is_freeze, is_heat
from thermotide.functions.time import (
    DAY,
    SECOND,
    from_micros,
    timedelta_to_micros,
    to_micros,
)
from thermotide.operators.ordered import (
    MergeableAggregate,
    highest,
    lowest,
    with_running_aggregates,
    total,
)
from thermotide.settings import DEFAULT_LIMITS, AlertLimits

# Over this many half-lives, weights fit in a double; older weights fall far below its precision.
_HALF_LIVES_PER_BLOCK = 256


def to_time_series(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``city``, ``id``, the event time as ``micros`` and any extra ``columns``."""
    return df.select("city", "id", to_micros("event_time").alias("micros"), *columns)


def with_rolling_stats(
    df: DataFrame, span: timedelta, include_own_time: bool, only: Column | None = None
) -> DataFrame:
    """Add per-city ``readings``, ``mean``, ``low`` and ``high`` over a trailing ``span`` window.

    ``df`` must come from ``to_time_series`` and have a ``value`` in hundredths. Rows with a null
    value receive statistics but do not contribute to them. ``only`` selects the rows to return,
    which is much cheaper than filtering the result.

    Time is bucketed into blocks of length ``span``, so each window covers a suffix of one block and
    a prefix of the next. Each value is replicated into the following block, and both parts are
    computed as running aggregates over the offset within the block. A sliding window frame would
    instead rescan the whole window for every row.
    """
    block_micros = timedelta_to_micros(span)
    value, lag = col("value"), col("lag")
    replicated = (
        df.withColumn("lag", explode(lit([0, 1])))
        .filter((lag == 0) | value.isNotNull())
        .withColumns(
            {
                "block": floor_div("micros", block_micros) + lag,
                "phase": pmod("micros", lit(block_micros)),
            }
        )
        .drop("micros")
    )

    def build_aggregates(prefix: str, column: Column) -> dict[str, MergeableAggregate]:
        return {
            f"{prefix}_count": total(when(column.isNotNull(), 1)),
            f"{prefix}_sum": total(column),
            f"{prefix}_low": lowest(column),
            f"{prefix}_high": highest(column),
        }

    current_block_kwargs = {
        "through" if include_own_time else "before": build_aggregates(
            "new", when(lag == 0, value)
        )
    }
    previous_block_aggs = build_aggregates("old", when(lag == 1, value))
    count = expr("coalesce(new_count, 0) + coalesce(old_count, 0)")
    value_sum = expr("coalesce(new_sum, 0) + coalesce(old_sum, 0)")
    # Sample the replicated rows, since a burst of readings also skews the following block.
    aggregated = with_running_aggregates(
        replicated,
        ["city", "block"],
        ["phase"],
        ties=True,
        only=only,
        about_rows=2 * df.count(),
        onward=previous_block_aggs,
        **current_block_kwargs,
    )
    return (
        aggregated.filter(lag == 0)
        .withColumn("micros", col("block") * block_micros + col("phase"))
        .select(
            *df.columns,
            count.alias("readings"),
            try_divide(value_sum, count * 100).alias("mean"),
            (least("new_low", "old_low") / 100).alias("low"),
            (greatest("new_high", "old_high") / 100).alias("high"),
        )
    )


def compute_rolling_average(
    readings: DataFrame, span: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Return the city's rolling count, mean, min and max at each reading (bounds inclusive)."""
    series = to_time_series(readings, to_hundredths("temperature").alias("value"))
    return with_rolling_stats(series, span, include_own_time=True).select(
        "id",
        "city",
        from_micros("micros").alias("event_time"),
        "readings",
        col("mean").alias("avg_temperature"),
        col("low").alias("min_temperature"),
        col("high").alias("max_temperature"),
    )


def compute_ewma(
    readings: DataFrame, half_life: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Compute the exponentially weighted moving average per city and distinct event time.

    Weights are relative to a fixed origin rather than the current row, so the average is a ratio of
    running sums. To prevent overflow, the origin resets at the start of each time block, and each
    block is seeded with a carry-over row that summarizes the previous block.
    """
    half_life_micros = timedelta_to_micros(half_life)
    block_micros = half_life_micros * _HALF_LIVES_PER_BLOCK

    def assign_blocks(df: DataFrame) -> DataFrame:
        return to_time_series(df, "temperature").select(
            "city",
            floor_div("micros", block_micros).alias("block"),
            pmod("micros", lit(block_micros)).alias("phase"),
            "id",
            col("temperature").cast("double").alias("value"),
            lit(None).cast("double").alias("opening_weight"),
        )

    weight = coalesce(
        "opening_weight", exp(col("phase") * (math.log(2) / half_life_micros))
    )
    weighted_value = weight * col("value")
    # The last block has no successor, so it needs no carry-over row.
    last_block = (
        readings.agg(floor_div(to_micros(F.max("event_time")), block_micros)).first()[0]
        or 0
    )
    earlier_readings = readings.filter(
        col("event_time") < from_micros(lit(last_block * block_micros))
    )
    block_rows = assign_blocks(readings)
    earlier_block_rows = assign_blocks(earlier_readings)
    carryover_rows = earlier_block_rows.groupBy(
        "city", (col("block") + 1).alias("block")
    ).agg(
        lit(-1).alias("phase"),
        lit(None).alias("id"),
        clamp(
            F.sum(weighted_value) / F.sum(weight), F.min("value"), F.max("value")
        ).alias("value"),
        (F.sum(weight) * 0.5**_HALF_LIVES_PER_BLOCK).alias("opening_weight"),
    )
    running_aggs = {
        "weighted_sum": total(weighted_value),
        "weight_sum": total(weight),
        "low": lowest("value"),
        "high": highest("value"),
        "last": highest(struct("phase", "id")),
    }
    # Clamping only corrects floating-point error, so a constant series stays exactly constant.
    mean = clamp(col("weighted_sum") / col("weight_sum"), col("low"), col("high"))
    return (
        with_running_aggregates(
            block_rows.unionByName(carryover_rows),
            ["city", "block"],
            ["phase"],
            through=running_aggs,
            ties=True,
            sample_from=block_rows,
        )
        .filter(col("id") == col("last.id"))
        .select(
            "city",
            from_micros(col("block") * block_micros + col("phase")).alias("event_time"),
            mean.alias("smoothed"),
        )
    )


def _with_next_reading(readings: DataFrame) -> DataFrame:
    """Deduplicate by city and time, keeping the highest id, and add the next row as ``next``."""
    next_reading = lowest(struct("micros", bitwise_not("id"), "temperature"))
    return with_running_aggregates(
        to_time_series(readings, "temperature"),
        ["city"],
        ["micros", "id"],
        after={"next": next_reading},
    ).filter("next IS NULL OR next.micros > micros")


def compute_time_weighted_average(
    readings: DataFrame,
    max_duration: timedelta = timedelta(hours=3),
    limits: AlertLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Compute the time-weighted mean and the heat and freeze durations per city and UTC date.

    Each reading is carried forward until the next one, for at most ``max_duration``.
    """
    start, end, day, duration = map(col, ("micros", "end", "day", "held"))
    weighted_sum = F.sum(duration * to_hundredths("temperature"))

    def sum_seconds_if(condition: Column) -> Column:
        return F.sum(when(condition, duration).otherwise(0)) / SECOND

    return (
        _with_next_reading(readings)
        .withColumn(
            "end", least("next.micros", start + timedelta_to_micros(max_duration))
        )
        .withColumn(
            "day", explode(sequence(floor_div(start, DAY), floor_div(end - 1, DAY)))
        )
        .withColumn("held", least(end, (day + 1) * DAY) - greatest(start, day * DAY))
        .groupBy("city", date_from_unix_date(day.cast("int")).alias("event_date"))
        .agg(
            (F.sum(duration) / SECOND).alias("covered_seconds"),
            (weighted_sum / (F.sum(duration) * 100)).alias("avg_temperature"),
            sum_seconds_if(is_heat("temperature", limits)).alias("heat_seconds"),
            sum_seconds_if(is_freeze("temperature", limits)).alias("freeze_seconds"),
        )
    )


def resample(
    readings: DataFrame,
    step: timedelta = timedelta(hours=1),
    max_gap: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Resample each city to a regular time grid, linearly interpolating gaps up to ``max_gap``."""
    step_micros = timedelta_to_micros(step)
    start = col("micros")
    end = col("next.micros")
    grid_time = col("tick") * step_micros
    first_tick = floor_div(start + (step_micros - 1), step_micros)
    last_tick = floor_div(
        when(end - start <= timedelta_to_micros(max_gap), end - 1).otherwise(start),
        step_micros,
    )
    current_temp, next_temp = (
        col(name).cast("double") for name in ("temperature", "next.temperature")
    )
    interpolated_temp = current_temp + (next_temp - current_temp) * (
        (grid_time - start) / (end - start)
    )
    return (
        _with_next_reading(readings)
        .filter(first_tick <= last_tick)
        .withColumn("tick", explode(sequence(first_tick, last_tick)))
        .select(
            "city",
            from_micros(grid_time).alias("grid_time"),
            when(grid_time == start, current_temp)
            .otherwise(interpolated_temp)
            .alias("temperature"),
            (grid_time != start).alias("interpolated"),
        )
    )
