"""Exact medians and percentiles of stored temperatures.

A stored temperature has one of 199,999 possible values. Quantiles are computed from value counts,
which are partially aggregated before the shuffle, so memory per group is bounded regardless of its
row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, median, when

from thermotide.functions.temperature import to_hundredths
from thermotide.functions.time import utc_date


def median_hundredths() -> Column:
    """Return an aggregate for the median temperature in hundredths (a multiple of 0.5, so exact)."""
    return median(to_hundredths("temperature"))


def compute_daily_medians(readings: DataFrame) -> DataFrame:
    """Compute the ``readings`` count and ``median`` in hundredths per city and UTC ``event_date``."""
    return readings.groupBy("city", utc_date("event_time").alias("event_date")).agg(
        count("*").alias("readings"), median_hundredths().alias("median")
    )


def value_counts(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's distinct temperatures with their row counts as ``weight``."""
    return readings.groupBy(*keys, "temperature").agg(count("*").alias("weight"))


def with_cumulative_weights(weighted_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each temperature's cumulative weight (``at_or_below``) and group total (``readings``)."""
    cumulative_window = Window.partitionBy(*keys).orderBy("temperature")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return weighted_df.withColumns(
        {
            "at_or_below": F.sum("weight").over(cumulative_window),
            "readings": F.sum("weight").over(full_window),
        }
    )


def percentile(percent: int, value_col: str = "temperature") -> Column:
    """Return an aggregate for the nearest-rank percentile of rows with cumulative weights."""
    meets_rank = col("at_or_below") * 100 >= col("readings") * percent
    return F.min(when(meets_rank, col(value_col)))


def percentile_name(percent: int) -> str:
    return f"p{percent:02d}"


def compute_city_percentiles(readings: DataFrame) -> DataFrame:
    """Compute five percentiles per city and count outliers over 1.5 IQR beyond the quartiles."""
    percentile_cols = {
        percentile_name(percent): percentile(percent).over(Window.partitionBy("city"))
        for percent in (5, 25, 50, 75, 95)
    }
    iqr_margin = expr("1.5BD * (p75 - p25)")
    is_outlier = ~col("temperature").between(
        col("p25") - iqr_margin, col("p75") + iqr_margin
    )
    return (
        with_cumulative_weights(value_counts(readings, ["city"]), ["city"])
        .withColumns(percentile_cols)
        .groupBy("city", "readings", *percentile_cols)
        .agg(F.sum(when(is_outlier, col("weight")).otherwise(0)).alias("outliers"))
    )
