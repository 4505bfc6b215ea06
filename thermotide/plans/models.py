"""Jobs that fit models on the readings; predictive models hold out the most recent days."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from thermotide.models import (
    climate,
    daily_curve,
    faults,
    forecast,
    freeze,
    network_index,
)
from thermotide.plans.common import read_input_table
from thermotide.schemas import READINGS, REVIEWS

TRAINING_END = datetime(2024, 3, 8)


def network_temperature_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily global average that does not depend on which cities reported."""
    return network_index.compute_network_temperature_index(
        read_input_table(spark, data_dir, READINGS)
    )


def climate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the cities into five climate groups."""
    return climate.cluster_cities_by_climate(
        read_input_table(spark, data_dir, READINGS)
    )


def daily_cycle_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each city's daily temperature cycle with intercept, cosine and sine terms."""
    return daily_curve.fit_daily_cycle(read_input_table(spark, data_dir, READINGS))


# Each coefficient is the regression slope on its term after partialling out the other term.
DAILY_CYCLE_FIT_SQL = """
WITH terms AS (
    SELECT city, temperature::DOUBLE AS t, 2 * pi() * epoch_us(event_time::TIME) / 86400e6 AS x,
           cos(x) AS c, sin(x) AS s
    FROM raw_weather QUALIFY count(DISTINCT hour(event_time)) OVER (PARTITION BY city) >= 6
),
separated AS (
    SELECT *, c - s * regr_slope(c, s) OVER (PARTITION BY city) AS c_alone,
           s - c * regr_slope(s, c) OVER (PARTITION BY city) AS s_alone
    FROM terms
),
fitted AS (
    SELECT *, regr_slope(t, c_alone) OVER (PARTITION BY city) AS cos_term,
           regr_slope(t, s_alone) OVER (PARTITION BY city) AS sin_term
    FROM separated
)
SELECT city, count(*) AS readings, avg(t - cos_term * c - sin_term * s) AS base_level,
       cos_term, sin_term, stddev_pop(t - cos_term * c - sin_term * s) AS rmse
FROM fitted GROUP BY city, cos_term, sin_term
"""


def unusual_city_days(
    spark: SparkSession, data_dir: str, places: int | None = None
) -> DataFrame:
    """Rank city-days by how anomalous their temperature curve is; keep the top ``places`` if set."""
    return daily_curve.rank_anomalous_city_days(
        read_input_table(spark, data_dir, READINGS), places
    )


def forecast_three_hours_ahead(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAINING_END
) -> DataFrame:
    """Return three-hour-ahead temperature forecasts per city alongside the actual values."""
    return forecast.forecast_hourly_medians(
        read_input_table(spark, data_dir, READINGS), train_before
    )


# Covers every column except the prediction.
FORECAST_HOURS_SQL = """
WITH hourly AS (
    SELECT city, date_trunc('hour', event_time) AS hour_start, median(temperature::DOUBLE) AS value
    FROM raw_weather GROUP BY ALL
)
SELECT city, a.hour_start, a.value AS actual, b.value AS last_known
FROM hourly a JOIN hourly b USING (city)
WHERE a.hour_start = b.hour_start + INTERVAL 3 HOUR AND a.hour_start >= TIMESTAMP '2024-03-08'
"""


def freeze_risk_next_day(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAINING_END
) -> DataFrame:
    """Return each city's next-day freeze probability alongside the actual outcome."""
    return freeze.predict_freeze_risk(
        read_input_table(spark, data_dir, READINGS), train_before.date()
    )


# Covers every column except the prediction.
FREEZE_DAYS_SQL = """
WITH daily AS (
    SELECT city, event_time::DATE AS event_date, min(temperature) < 0 AS froze
    FROM raw_weather GROUP BY ALL
)
SELECT city, a.event_date, a.froze, b.froze AS froze_before FROM daily a JOIN daily b USING (city)
WHERE a.event_date = b.event_date + 1 AND a.event_date >= DATE '2024-03-08'
"""


def faulty_reading_scores(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAINING_END
) -> DataFrame:
    """Predict the sensor fault probability of newer readings, training on reviews of older ones."""
    readings, reviews = (
        read_input_table(spark, data_dir, spec) for spec in (READINGS, REVIEWS)
    )
    return faults.score_faults(readings, reviews, train_before)


# Covers every column except the prediction.
SCORED_READINGS_SQL = """
SELECT id, faulty FROM raw_weather LEFT JOIN reading_reviews ON id = reading_id
WHERE event_time >= TIMESTAMP '2024-03-08'
"""
