"""All-time city averages and summary metrics for the dashboard cards.

Averages are stored as totals: a count and an exact sum per city. Totals are additive, so a new
batch can be merged incrementally without rescanning the history. Partial aggregation limits the
shuffle to one row per city and task, regardless of skew.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, col, format_number, lit, try_divide

from thermotide.functions.temperature import (
    format_celsius,
    exact_average,
    to_hundredths,
)
from thermotide.functions.time import time_or_now

# Maximum length of the dashboard's alert list, which also caps the count shown on its card.
ACTIVE_ALERT_CAP = 20


def total_columns() -> list[Column]:
    """Return aggregates for the row count (``readings``) and temperature sum (``hundredths``)."""
    return [
        F.count("*").alias("readings"),
        F.sum(to_hundredths("temperature")).alias("hundredths"),
    ]


def average_of_totals() -> Column:
    return exact_average("hundredths", "readings").alias("avg_temperature")


def compute_city_totals(readings: DataFrame) -> DataFrame:
    return readings.groupBy("city").agg(*total_columns())


def merge_totals(*totals: DataFrame) -> DataFrame:
    """Union the totals and sum them by city, using the columns of the first DataFrame."""
    columns = totals[0].columns
    union_df = reduce(DataFrame.union, (df.select(*columns) for df in totals))
    return union_df.groupBy("city").agg(
        *(F.sum(c).alias(c) for c in columns if c != "city")
    )


def build_metrics_from_totals(
    totals: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Build the metrics table rows, with the same ``last_updated`` for every city."""
    return totals.select(
        "city", average_of_totals(), time_or_now(as_of).alias("last_updated")
    )


def compute_city_averages(
    readings: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Compute each city's mean stored temperature over all of ``readings``."""
    return build_metrics_from_totals(compute_city_totals(readings), as_of)


def mean_of_averages(average: Column) -> Column:
    """Return an aggregate for the unweighted mean, rounded half-even to one decimal; 0 if empty."""
    mean = try_divide(F.sum(average), F.count(average))
    return coalesce(bround(mean, 1).cast("double"), lit(0.0))


def compute_total_readings(counts: DataFrame) -> DataFrame:
    """Return one row with the sum of ``readings``, both raw and with thousands separators."""
    count = coalesce(F.sum("readings"), lit(0))
    formatted_count = format_number(count, 0)
    return counts.agg(
        count.alias("total_readings"), formatted_count.alias("total_text")
    )


def compute_global_average(metrics: DataFrame) -> DataFrame:
    """Return one row with the mean of the city averages, not weighted by reading count."""
    mean = mean_of_averages(col("avg_temperature"))
    return metrics.agg(
        mean.alias("global_average"), format_celsius(mean).alias("average_text")
    )


def count_active_alerts(
    alerts: DataFrame, cap: int | None = ACTIVE_ALERT_CAP
) -> DataFrame:
    """Return one row with the dashboard's alert count, limited to ``cap`` unless it is None."""
    count = F.count("*")
    capped_alerts = alerts if cap is None else alerts.limit(cap)
    return capped_alerts.agg(
        count.alias("active_alerts"), (count > 0).alias("has_alerts")
    )


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    return union_df.agg(*(F.max(name).alias(name) for name in union_df.columns))
