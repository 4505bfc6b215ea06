"""Mergeable sketches for approximate percentiles, distinct counts and frequent items."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lag,
    lit,
    sequence,
    when,
    xxhash64,
)

from thermotide.functions.columns import trunc_div
from thermotide.functions.time import epoch_hour, hour_start, utc_date
from thermotide.operators.quantiles import (
    percentile,
    percentile_name,
    value_counts,
    with_cumulative_weights,
)
from thermotide.operators.summaries import TOTAL_LABEL
from thermotide.operators.top import top_list
from thermotide.schemas import TEMPERATURE_TYPE, TableSpec

DAILY_SKETCHES = TableSpec(
    "daily_temperature_sketches",
    {"event_date": "date", "temperature": TEMPERATURE_TYPE, "weight": "bigint"},
)

# 2**14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14


def daily_sketches(readings: DataFrame, points: int = 400) -> DataFrame:
    """Build a quantile sketch of at most ``points`` weighted temperatures for each UTC date.

    A value is retained each time the cumulative count crosses another 1/``points`` of the daily
    total, and absorbs the weight of the values dropped before it. The rank error of any union of
    sketches is therefore deterministically below 1/``points``, and the weights sum to the exact
    row count.
    """
    keys = ["event_date"]
    dated_readings = readings.withColumn("event_date", utc_date("event_time"))
    rank = col("at_or_below")
    bucket, previous_bucket = (
        trunc_div(count * points, col("readings"))
        for count in (rank, rank - col("weight"))
    )
    previous_rank = lag(rank, 1, 0).over(
        Window.partitionBy(*keys).orderBy("temperature")
    )
    return (
        with_cumulative_weights(value_counts(dated_readings, keys), keys)
        .filter(bucket > previous_bucket)
        .select(*keys, "temperature", (rank - previous_rank).alias("weight"))
    )


def estimate_percentiles(
    sketches: DataFrame, percents: Sequence[int] = (5, 50, 95)
) -> DataFrame:
    """Estimate per-date and overall percentiles using only the sketches."""
    labels = array(col("event_date").cast("string"), lit(TOTAL_LABEL))
    merged = (
        sketches.withColumn("day_label", explode(labels))
        .groupBy("day_label", "temperature")
        .agg(F.sum("weight").alias("weight"))
    )
    return (
        with_cumulative_weights(merged, ["day_label"])
        .groupBy("day_label", "readings")
        .agg(
            *(
                percentile(percent).alias(percentile_name(percent))
                for percent in percents
            )
        )
    )


def estimate_reporting_cities(readings: DataFrame) -> DataFrame:
    """Estimate the distinct city count for each hour and for its trailing 24-hour window.

    Readings are pre-aggregated into one HyperLogLog sketch per hour, so only the sketches are
    replicated into their 24 overlapping windows.
    """
    # Hash the city first, because the sketch ignores empty strings.
    hourly_sketches = readings.groupBy(epoch_hour("event_time").alias("hour")).agg(
        F.count("*").alias("readings"),
        hll_sketch_agg(xxhash64("city"), _HLL_PRECISION).alias("sketch"),
    )
    is_last_hour = col("hour") == col("last_hour")
    return (
        hourly_sketches.withColumn(
            "last_hour", explode(sequence("hour", col("hour") + 23))
        )
        .groupBy(hour_start("last_hour").alias("hour_start"))
        .agg(
            F.max(when(is_last_hour, col("readings"))).alias("readings"),
            F.max(when(is_last_hour, hll_sketch_estimate("sketch"))).alias(
                "cities_hour"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("cities_24h"),
        )
        .filter(isnotnull("readings"))
    )


def update_frequent_cities(
    summary: DataFrame, batch_df: DataFrame, num_counters: int
) -> DataFrame:
    """Merge a batch into a Misra-Gries summary with columns ``city`` and ``estimate``.

    The summary holds at most ``num_counters`` cities, plus a null-city row with the exact total N.
    Estimates never overcount, and undercount by at most N / (``num_counters`` + 1), regardless of
    how the input was batched (Agarwal et al., "Mergeable Summaries", 2012).
    """
    counts = (
        batch_df.filter(isnotnull("city"))
        .rollup("city")
        .agg(F.count("*").alias("estimate"))
    )
    merged = (
        counts.unionByName(summary)
        .groupBy("city")
        .agg(F.sum("estimate").alias("estimate"))
    )
    # The total sorts first, then the retained cities, then the most frequent evicted city.
    max_evicted_count = coalesce(get("rows", num_counters + 1)["estimate"], lit(0))
    return (
        top_list(merged, [-col("estimate"), "city"], num_counters + 2)
        .select(inline("rows"), max_evicted_count.alias("dropped"))
        .selectExpr("city", "estimate - if(city IS NULL, 0, dropped) AS estimate")
        .filter("estimate > 0")
    )
