"""Detect sensor and connectivity faults in the reading log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    expr,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    row_number,
    struct,
    when,
)

from thermotide.functions.columns import floor_div, trunc_div
from thermotide.functions.temperature import degrees, is_extreme
from thermotide.functions.time import (
    HOUR,
    SECOND,
    from_micros,
    timedelta_to_micros,
    to_micros,
)
from thermotide.operators.ordered import (
    SLICE_COLUMN,
    highest,
    lowest,
    with_running_aggregates,
    with_slices,
)
from thermotide.operators.quantiles import compute_daily_medians
from thermotide.operators.series import to_time_series
from thermotide.settings import DEFAULT_LIMITS, AlertLimits


def summarize_out_of_order_arrivals(readings: DataFrame) -> DataFrame:
    """Summarize how many readings arrived out of event-time order per city, and how late."""
    lateness = greatest(col("newest") - col("micros"), lit(0))
    return (
        with_running_aggregates(
            to_time_series(readings),
            ["city"],
            ["id"],
            before={"newest": highest("micros")},
        )
        .groupBy("city")
        .agg(
            count("*").alias("readings"),
            count_if(lateness > 0).alias("out_of_order"),
            count_if(lateness > HOUR).alias("over_one_hour"),
            (F.max(lateness) / SECOND).alias("max_seconds_behind"),
        )
    )


def reporting_gaps(
    readings: DataFrame, longer_than: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Find gaps between a city's consecutive readings that exceed ``longer_than``.

    Readings are grouped into time buckets of that width. No such gap fits inside a bucket, so only
    each bucket's first and last timestamps are shuffled and compared.
    """
    threshold_micros = timedelta_to_micros(longer_than)
    gap_micros = col("first") - col("previous")
    return (
        to_time_series(readings)
        .groupBy("city", floor_div("micros", threshold_micros))
        .agg(F.min("micros").alias("first"), F.max("micros").alias("last"))
        .withColumn(
            "previous", lag("last").over(Window.partitionBy("city").orderBy("first"))
        )
        .filter(gap_micros > threshold_micros)
        .select(
            "city",
            from_micros("previous").alias("gap_start"),
            from_micros("first").alias("gap_end"),
            (gap_micros / SECOND).alias("gap_seconds"),
        )
    )


def find_stuck_sensor_runs(
    readings: DataFrame,
    min_readings: int = 6,
    min_duration: timedelta = timedelta(hours=3),
) -> DataFrame:
    """Find long runs of consecutive readings with the same temperature in each city.

    Runs are first detected within each slice of a city's rows. Only the few that already meet the
    thresholds or touch a slice boundary are kept for merging across slices.
    """
    order = ["event_time", "id"]
    slice_window = Window.partitionBy("city", SLICE_COLUMN).orderBy(*order)
    prev_temp, next_temp = (
        shift("temperature").over(slice_window) for shift in (lag, lead)
    )
    duration = to_micros("ended_at") - to_micros("started_at")
    is_long_run = (col("readings") >= min_readings) & (
        duration >= timedelta_to_micros(min_duration)
    )

    run_endpoints = (
        with_slices(readings.select("city", "temperature", *order), ["city"], order)
        .withColumns(
            {
                "position": row_number().over(slice_window),
                "starts": ~prev_temp.eqNullSafe(col("temperature")),
                "ends": ~next_temp.eqNullSafe(col("temperature")),
                "opens_slice": prev_temp.isNull(),
                "closes_slice": next_temp.isNull(),
            }
        )
        .filter("starts != ends OR opens_slice OR closes_slice")
    )
    endpoint = struct("position", "opens_slice", *order)
    partial_runs = (
        run_endpoints.withColumn(
            "head",
            when(col("starts"), endpoint).otherwise(lag(endpoint).over(slice_window)),
        )
        .filter("ends")
        .selectExpr(
            "city",
            "temperature",
            "head.id AS first_id",
            "head.event_time AS started_at",
            "event_time AS ended_at",
            "position - head.position + 1 AS readings",
            "head.opens_slice",
            "closes_slice",
        )
        .filter(is_long_run | col("opens_slice") | col("closes_slice"))
    )

    city_window = Window.partitionBy("city").orderBy("started_at", "first_id")
    is_continuation = col("opens_slice") & (
        lag("temperature").over(city_window) == col("temperature")
    )
    run_start_id = when(is_continuation, None).otherwise(col("first_id"))
    return (
        partial_runs.withColumn("own_id", run_start_id)
        .withColumn("run_id", last("own_id", ignorenulls=True).over(city_window))
        .groupBy(col("run_id").alias("first_id"), "city", "temperature")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("readings").alias("readings"),
        )
        .filter(is_long_run)
    )


def find_temperature_spikes(
    readings: DataFrame,
    threshold: float = 10.0,
    max_gap: timedelta = timedelta(hours=6),
    limits: AlertLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Find readings more than ``threshold`` above or below both the previous and next reading.

    Both neighbours must be within ``max_gap``. If several readings share a neighbouring timestamp,
    the one with the highest id is used. ``false_alert`` flags a spike that breaches the alert
    limits while neither neighbour does.
    """
    neighbours_df = with_running_aggregates(
        to_time_series(readings, "temperature"),
        ["city"],
        ["micros"],
        before={"previous": highest(struct("micros", "id", "temperature"))},
        after={"next": lowest(struct("micros", bitwise_not("id"), "temperature"))},
        ties=True,
    )
    current_temp = col("temperature")
    prev_temp = col("previous.temperature")
    next_temp = col("next.temperature")
    max_gap_micros = timedelta_to_micros(max_gap)
    has_close_neighbours = (expr("micros - previous.micros") <= max_gap_micros) & (
        expr("next.micros - micros") <= max_gap_micros
    )
    exceeds_threshold = (
        current_temp - greatest(prev_temp, next_temp) > degrees(threshold)
    ) | (least(prev_temp, next_temp) - current_temp > degrees(threshold))
    is_false_alert = (
        is_extreme(current_temp, limits)
        & ~is_extreme(prev_temp, limits)
        & ~is_extreme(next_temp, limits)
    )
    return neighbours_df.filter(has_close_neighbours & exceeds_threshold).select(
        "id",
        "city",
        from_micros("micros").alias("event_time"),
        "temperature",
        prev_temp.alias("previous_temperature"),
        next_temp.alias("next_temperature"),
        is_false_alert.alias("false_alert"),
    )


def find_record_highs_and_lows(readings: DataFrame) -> DataFrame:
    """Find readings that set a new record high or low for their city."""
    columns = ["id", "city", "event_time", "temperature"]
    running_extremes = {"high": highest("temperature"), "low": lowest("temperature")}
    is_record_high = col("temperature") > col("high")
    return (
        with_running_aggregates(
            readings.select(columns),
            ["city"],
            ["event_time", "id"],
            before=running_extremes,
        )
        .filter(is_record_high | (col("temperature") < col("low")))
        .select(
            *columns,
            when(is_record_high, "high").otherwise("low").alias("record_type"),
            when(is_record_high, col("high"))
            .otherwise(col("low"))
            .alias("previous_record"),
        )
    )


def detect_calibration_shift(readings: DataFrame, min_days: int = 3) -> DataFrame:
    """Find the change point that best splits each city's daily medians into two mean levels.

    If k of the n days precede the split and contribute s of the total sum S, the squared error is
    minimized where (n * s - k * S)^2 / (k * (n - k)) is maximized. This fraction is compared
    exactly, by quotient and remainder, so that ties resolve to the earliest date.
    """
    date_window = Window.partitionBy("city").orderBy("event_date")
    preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # A median in hundredths is a multiple of 0.5, so doubling it gives an integer.
    scaled_median = (col("median") * 2).cast("bigint")
    units_per_degree = 200

    n, k, s, total_sum = map(col, ("dates", "days_before", "sum_before", "sum"))
    contrast = (n * s - k * total_sum).cast("decimal(18,0)")
    numerator = contrast * contrast
    denominator = k * (n - k)
    ranking_window = Window.partitionBy("city").orderBy(
        trunc_div(numerator, denominator).desc(),
        ((numerator % denominator).cast("double") / denominator).desc(),
        "event_date",
    )
    return (
        compute_daily_medians(readings)
        .withColumns(
            {
                "dates": count("*").over(full_window),
                "sum": F.sum(scaled_median).over(full_window),
                "days_before": count("*").over(preceding_window),
                "sum_before": F.sum(scaled_median).over(preceding_window),
            }
        )
        .filter((k >= min_days) & (n - k >= min_days))
        .withColumn("choice", row_number().over(ranking_window))
        .filter("choice = 1")
        .select(
            "city",
            "dates",
            col("event_date").alias("shift_date"),
            (s / (k * units_per_degree)).alias("mean_before"),
            ((total_sum - s) / ((n - k) * units_per_degree)).alias("mean_after"),
        )
    )
