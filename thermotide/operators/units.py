"""Detect readings that were sent in Fahrenheit and propose corrections."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from thermotide.functions.temperature import to_hundredths, to_stored_temperature
from thermotide.functions.time import time_or_now
from thermotide.operators.lookup import LookupTable
from thermotide.operators.ordered import with_running_aggregates, total
from thermotide.operators.quantiles import median_hundredths
from thermotide.schemas import CORRECTIONS, TableSpec
from thermotide.sources.files import materialize

PROPOSED_CORRECTIONS = TableSpec("proposed_corrections", CORRECTIONS.columns)


def find_fahrenheit_runs(readings: DataFrame, tolerance: float = 20.0) -> DataFrame:
    """Return the readings in each run where a city appears to have reported in Fahrenheit.

    A reading is suspect if it is more than ``tolerance`` degrees from its city's median but within
    tolerance once converted to Celsius. A run consists of consecutive suspect readings, ordered by
    time and then id, spanning at least two distinct timestamps. Readings are sorted only for cities
    with suspect readings at two or more timestamps.
    """
    celsius = to_stored_temperature(expr("(temperature - 32) / 1.8BD"))
    is_suspect = (
        F.abs(to_hundredths("temperature") - col("level")) > tolerance * 100
    ) & (F.abs(to_hundredths(celsius) - col("level")) <= tolerance * 100)
    time_bounds = F.min("event_time").alias("spell_start"), F.max("event_time").alias(
        "spell_end"
    )
    has_duration = col("spell_start") < col("spell_end")

    city_medians = readings.groupBy("city").agg(median_hundredths().alias("level"))
    readings_with_median = LookupTable(
        materialize(city_medians, "levels"), ["city"]
    ).attach_to(readings, "inner")
    suspect_cities = (
        readings_with_median.filter(is_suspect)
        .groupBy("city", "level")
        .agg(*time_bounds)
        .filter(has_duration)
    )
    candidates = (
        LookupTable(materialize(suspect_cities, "suspect-cities"), ["city"])
        .attach_to(readings, "inner")
        .filter(col("event_time").between(col("spell_start"), col("spell_end")))
        .select(
            "id",
            "city",
            "event_time",
            "temperature",
            (~is_suspect).cast("int").alias("sound"),
        )
    )
    # Gaps and islands: all readings in a run share the same running count of non-suspect readings.
    readings_with_run_id = with_running_aggregates(
        candidates, ["city"], ["event_time", "id"], through={"run": total("sound")}
    )
    suspect_readings = materialize(readings_with_run_id.filter("sound = 0"), "suspects")
    runs = suspect_readings.groupBy("city", "run").agg(
        *time_bounds, count("*").alias("spell_readings")
    )
    return (
        LookupTable(runs.filter(has_duration), ["city", "run"])
        .attach_to(suspect_readings, "inner")
        .select(
            *("id", "city", "event_time", "temperature"),
            celsius.alias("corrected_temperature"),
            *("spell_start", "spell_end", "spell_readings"),
        )
    )


def to_corrections(
    fahrenheit_readings: DataFrame, issued_at: datetime | None = None
) -> DataFrame:
    """Build one correction per row of ``find_fahrenheit_runs``, reusing the reading's id."""
    return fahrenheit_readings.select(
        col("id").alias("correction_id"),
        col("id").alias("reading_id"),
        lit(False).alias("is_removal"),
        col("corrected_temperature").alias("temperature"),
        time_or_now(issued_at).alias("issued_at"),
    )
