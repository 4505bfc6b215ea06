"""Summaries of readings by city, day and territory.

Each starts with an aggregation that is combined map-side before the shuffle. Later steps, including
window functions, process at most one row per city and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from thermotide.functions.temperature import is_freeze, is_heat
from thermotide.functions.time import utc_date
from thermotide.operators.lookup import LookupTable
from thermotide.operators.metrics import total_columns
from thermotide.operators.quantiles import compute_daily_medians
from thermotide.schemas import READINGS, TEMPERATURE_TYPE, TIME_TYPE, TableSpec
from thermotide.settings import DEFAULT_LIMITS, AlertLimits

UNKNOWN_TERRITORY = "(unknown)"
TOTAL_LABEL = "(all)"

DAILY_SUMMARY = TableSpec(
    "daily_city_summary",
    {
        "city": "string",
        "local_date": "date",
        "readings": "bigint",
        "min_temperature": TEMPERATURE_TYPE,
        "max_temperature": TEMPERATURE_TYPE,
        "avg_temperature": "double",
        "warmest_at": TIME_TYPE,
        "heat_readings": "bigint",
        "freeze_readings": "bigint",
    },
    key=("city", "local_date"),
)

DISTINCT_READINGS = TableSpec(
    "distinct_readings", {**READINGS.columns, "copies": "bigint"}, key=("id",)
)


def with_territory(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add each city's ``territory`` to rows that are already aggregated by city."""
    joined = df.join(catalog.select("city", "territory"), "city", "left")
    return joined.fillna({"territory": UNKNOWN_TERRITORY})


def compute_daily_city_summary(
    readings: DataFrame, catalog: DataFrame, limits: AlertLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute min, max and mean per city and local date, using UTC if the offset is unknown."""
    utc_offsets = LookupTable(catalog.select("city", "utc_offset_minutes"), ["city"])
    local_time = expr(
        "event_time + INTERVAL '1' MINUTE * coalesce(utc_offset_minutes, 0)"
    )
    return (
        utc_offsets.attach_to(readings)
        .groupBy("city", local_time.cast("date").alias("local_date"))
        .agg(
            *total_columns(),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            F.min(struct(-col("temperature"), "event_time"))["event_time"].alias(
                "warmest_at"
            ),
            count_if(is_heat("temperature", limits)).alias("heat_readings"),
            count_if(is_freeze("temperature", limits)).alias("freeze_readings"),
        )
        .withColumn("avg_temperature", expr("hundredths / (readings * 100)"))
        .select(*DAILY_SUMMARY.columns)
    )


def rollup_by_territory(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute reading-weighted and city-weighted means by territory and UTC date, with totals."""

    def explode_with_total(label: Column) -> Column:
        return explode(array(label, lit(None)))

    daily_city_totals = readings.groupBy(
        "city", utc_date("event_time").alias("day")
    ).agg(*total_columns())
    city_rollup = (
        with_territory(daily_city_totals, catalog)
        .withColumn("day_label", explode_with_total(col("day").cast("string")))
        .groupBy("city", "territory", "day_label")
        .agg(
            F.sum("readings").alias("readings"), F.sum("hundredths").alias("hundredths")
        )
    )
    return (
        city_rollup.withColumn("territory", explode_with_total(col("territory")))
        .groupBy("territory", "day_label")
        .agg(
            F.sum("readings").alias("readings"),
            count("*").alias("cities"),
            expr("sum(hundredths) / (sum(readings) * 100)").alias("reading_mean"),
            expr("avg(hundredths / (readings * 100))").alias("mean_of_city_means"),
        )
        .fillna(TOTAL_LABEL, ["territory", "day_label"])
    )


def daily_extreme_cities(
    readings: DataFrame, top_n: int = 5, min_readings: int = 6
) -> DataFrame:
    """Rank the hottest and coldest cities per UTC date by median, breaking ties by city name.

    Spark applies the rank filter before the shuffle, so no task receives all cities for a date.
    """
    sort_key = when(col("ranking") == "hottest", -col("median")).otherwise(
        col("median")
    )
    rank_window = Window.partitionBy("event_date", "ranking").orderBy(sort_key, "city")
    return (
        compute_daily_medians(readings)
        .filter(col("readings") >= min_readings)
        .withColumn("ranking", explode(lit(["hottest", "coldest"])))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .selectExpr(
            "event_date",
            "ranking",
            "place",
            "city",
            "median / 100 AS median_temperature",
        )
    )


def downsample_for_trend_chart(readings: DataFrame) -> DataFrame:
    """Select and flag the first, last, minimum and maximum readings per city and UTC date."""
    point = struct("event_time", "id", "temperature").alias("point")
    aggs_by_flag = {
        "is_first": F.min(point),
        "is_last": F.max(point),
        "is_min": F.min(struct("temperature", point))["point"],
        "is_max": F.min(struct(-col("temperature"), point))["point"],
    }
    return (
        readings.groupBy("city", utc_date("event_time"))
        .agg(*(agg.alias(flag) for flag, agg in aggs_by_flag.items()))
        .withColumn("point", explode(array_distinct(array(*aggs_by_flag))))
        .select(
            "point.id",
            "city",
            "point.event_time",
            "point.temperature",
            *(
                (col(flag)["id"] == col("point.id")).alias(flag)
                for flag in aggs_by_flag
            ),
        )
    )


def distinct_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate resent readings, keeping the lowest ``id`` and the row count as ``copies``."""
    return (
        readings.groupBy("city", "temperature", "event_time")
        .agg(F.min("id").alias("id"), count("*").alias("copies"))
        .select(*DISTINCT_READINGS.columns)
    )


def sample_per_city(readings: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Sample uniformly within each city, weighting each row by the number of rows it represents.

    Rows with the lowest id hashes are selected, so the sample is independent of input order and
    partitioning. Each task shuffles only its local top ``size`` rows per city.
    """
    sample_window = Window.partitionBy("city").orderBy(xxhash64("id", lit(seed)), "id")
    weights = readings.groupBy("city").agg(
        greatest(count("*") / size, lit(1.0)).alias("sample_weight")
    )
    return (
        readings.withColumn("draw", row_number().over(sample_window))
        .filter(col("draw") <= size)
        .join(weights, "city")
        .select(*READINGS.columns, "sample_weight")
    )
