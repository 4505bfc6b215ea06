"""Backtest alternative alert limits against the readings log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    when,
)

from thermotide.functions.columns import clamp
from thermotide.functions.temperature import degrees
from thermotide.operators.lookup import LookupTable
from thermotide.schemas import (
    FREEZE_ALERT,
    HEAT_ALERT,
    READINGS,
    TEMPERATURE_TYPE,
    TableSpec,
)
from thermotide.settings import DEFAULT_LIMITS, AlertLimits

BAND_ALERTS = TableSpec(
    "territory_alerts",
    {
        **READINGS.columns,
        "alert_type": "string",
        "band_id": "bigint",
        "crossed_limit": TEMPERATURE_TYPE,
    },
    key=("id",),
)


def threshold_sweep(
    readings: DataFrame,
    low_range: tuple[int, int] = (-10, 5),
    high_range: tuple[int, int] = (30, 45),
) -> DataFrame:
    """Count alerts and alerting cities for every pair of integer limits in two inclusive ranges.

    With integer limits, only a temperature's floor and ceiling matter. One pass aggregates readings
    and cities into counts per (floor, ceiling) bucket, and only those few hundred rows are compared
    with the candidate limits.
    """
    temperature = col("temperature")
    buckets = (
        readings.filter((temperature < low_range[1]) | (temperature > high_range[0]))
        .groupBy(
            "city",
            clamp(floor(temperature).cast("int"), low_range[0] - 1, low_range[1]).alias(
                "floor"
            ),
            clamp(
                ceil(temperature).cast("int"), high_range[0], high_range[1] + 1
            ).alias("ceiling"),
        )
        .count()
    )
    # The collected list is bounded: a city has at most one bucket per candidate limit.
    per_city = buckets.groupBy("city").agg(
        expr(
            "collect_list(struct(floor, ceiling, count AS readings, 0L AS cities)) AS rows"
        ),
        expr(
            "struct(min(floor) AS floor, max(ceiling) AS ceiling, 0L AS readings, 1L AS cities)"
        ).alias("extremes"),
    )
    counts = (
        per_city.select(inline(array_append("rows", col("extremes"))))
        .groupBy("floor", "ceiling")
        .agg(F.sum("readings").alias("readings"), F.sum("cities").alias("cities"))
    )
    # A zero-count bucket ensures every pair of limits gets a row, even if the log is empty.
    empty_bucket = readings.sparkSession.range(1).select(
        *(lit(0) for _ in counts.columns)
    )

    def sum_if(condition: Column, name: str) -> Column:
        return F.sum(when(condition, col(name)).otherwise(0))

    above_high = expr("ceiling > high_limit")
    below_low = expr("floor < low_limit")
    return (
        counts.union(empty_bucket)
        .withColumn("low_limit", explode(sequence(*map(lit, low_range))))
        .withColumn("high_limit", explode(sequence(*map(lit, high_range))))
        .groupBy("low_limit", "high_limit")
        .agg(
            sum_if(above_high, "readings").alias("heat_alerts"),
            sum_if(below_low, "readings").alias("freeze_alerts"),
            sum_if(above_high | below_low, "cities").alias("cities"),
        )
    )


def _build_band_intervals(bands: DataFrame) -> DataFrame:
    """Build non-overlapping validity intervals per territory; the first interval has no band."""
    initial_intervals = bands.select("territory").distinct()
    window = Window.partitionBy("territory").orderBy(
        asc_nulls_first("valid_from"), "band_id"
    )
    return (
        bands.unionByName(initial_intervals, allowMissingColumns=True)
        .withColumn("valid_until", lead("valid_from").over(window))
        .filter("valid_from IS DISTINCT FROM valid_until")
    )


def relabel_by_bands(
    readings: DataFrame,
    catalog: DataFrame,
    bands: DataFrame,
    limits: AlertLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return alerts using the limits in effect for each reading's territory at its event time.

    Falls back to ``limits`` where no band applies. Readings that are normal under every band are
    filtered out at the scan.
    """
    temperature = col("temperature")
    low = coalesce("low_limit", degrees(limits.low))
    high = coalesce("high_limit", degrees(limits.high))
    max_low, min_high = bands.agg(
        greatest(F.max("low_limit"), degrees(limits.low)),
        least(F.min("high_limit"), degrees(limits.high)),
    ).first()
    candidates = readings.filter((temperature < max_low) | (temperature > min_high))
    with_territory = LookupTable(
        catalog.select("city", "territory"), ["city"]
    ).attach_to(candidates)
    return (
        LookupTable(_build_band_intervals(bands), ["territory"])
        .attach_to(with_territory)
        .filter("valid_from IS NULL OR event_time >= valid_from")
        .filter("valid_until IS NULL OR event_time < valid_until")
        .filter((temperature > high) | (temperature < low))
        .withColumns(
            {
                "alert_type": when(temperature > high, HEAT_ALERT).otherwise(
                    FREEZE_ALERT
                ),
                "crossed_limit": when(temperature > high, high).otherwise(low),
            }
        )
        .select(*BAND_ALERTS.columns)
    )
