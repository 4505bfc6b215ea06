"""Weather statistics computed from the readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermotide.maintenance import derived
from thermotide.operators import (
    interpolation,
    quantiles,
    sensor_health,
    series,
    sketches,
    summaries,
)
from thermotide.plans.common import (
    read_input_table,
    create_store,
    cast_decimals_to_double,
)
from thermotide.plans.shared_sql import DAILY_MEDIANS_SQL
from thermotide.schemas import CITY_CATALOG, READINGS


def daily_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily summary table: min, max and mean temperature per city and local date."""
    return cast_decimals_to_double(
        derived.rebuild_daily_summary(create_store(spark, history=data_dir))
    )


DAILY_CITY_SUMMARY_SQL = """
SELECT city, (event_time + to_minutes(coalesce(utc_offset_minutes, 0)))::DATE AS local_date,
       count(*) AS readings, min(temperature)::DOUBLE AS min_temperature,
       max(temperature)::DOUBLE AS max_temperature, avg(temperature)::DOUBLE AS avg_temperature,
       first(event_time ORDER BY temperature DESC, event_time) AS warmest_at,
       count(*) FILTER (temperature > 35) AS heat_readings,
       count(*) FILTER (temperature < 0) AS freeze_readings
FROM raw_weather LEFT JOIN city_catalog USING (city) GROUP BY ALL
"""


def rolling_24h_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its city's rolling 24-hour mean, min and max temperature."""
    return series.compute_rolling_average(read_input_table(spark, data_dir, READINGS))


ROLLING_24H_AVERAGE_SQL = """
SELECT id, city, event_time, count(*) OVER span AS readings,
       (avg(temperature) OVER span)::DOUBLE AS avg_temperature,
       (min(temperature) OVER span)::DOUBLE AS min_temperature,
       (max(temperature) OVER span)::DOUBLE AS max_temperature
FROM raw_weather
WINDOW span AS (PARTITION BY city ORDER BY event_time RANGE INTERVAL 24 HOUR PRECEDING)
"""

_STEPS_SQL = """
moments AS (
    SELECT city, event_time, arg_max(temperature, id)::DOUBLE AS value FROM raw_weather GROUP BY ALL
),
steps AS (
    SELECT *, lead(event_time) OVER by_time AS next_time, lead(value) OVER by_time AS next_value
    FROM moments WINDOW by_time AS (PARTITION BY city ORDER BY event_time)
)"""


def time_weighted_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted mean and the heat and freeze durations per city and day."""
    return series.compute_time_weighted_average(
        read_input_table(spark, data_dir, READINGS)
    )


TIME_WEIGHTED_AVERAGE_SQL = f"""
WITH {_STEPS_SQL},
holds AS (
    SELECT city, value, event_time::DATE + later::INT AS event_date,
           (epoch_us(least(next_time, event_time + INTERVAL 3 HOUR, (event_date + 1)::TIMESTAMP))
            - epoch_us(greatest(event_time, event_date::TIMESTAMP))) / 1e6 AS held
    FROM steps, range(2) ahead (later)
)
SELECT city, event_date, sum(held) AS covered_seconds,
       sum(held * value) / sum(held) AS avg_temperature,
       coalesce(sum(held) FILTER (value > 35), 0) AS heat_seconds,
       coalesce(sum(held) FILTER (value < 0), 0) AS freeze_seconds
FROM holds WHERE held > 0 GROUP BY ALL
"""


def hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each city's temperature hourly, interpolating gaps of up to six hours."""
    return series.resample(read_input_table(spark, data_dir, READINGS))


HOURLY_RESAMPLE_SQL = f"""
WITH {_STEPS_SQL},
ticks AS (
    SELECT *, date_trunc('hour', event_time) + to_hours(later) AS grid_time
    FROM steps, range(7) ahead (later)
)
SELECT city, grid_time,
       CASE WHEN grid_time = event_time THEN value
            ELSE value + (next_value - value) * (epoch_us(grid_time) - epoch_us(event_time))
                         / (epoch_us(next_time) - epoch_us(event_time)) END AS temperature,
       grid_time != event_time AS interpolated
FROM ticks
WHERE grid_time = event_time OR (
    grid_time > event_time AND grid_time < next_time AND next_time <= event_time + INTERVAL 6 HOUR
)
"""


def smoothed_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's exponentially weighted moving average with a six-hour half-life."""
    return series.compute_ewma(read_input_table(spark, data_dir, READINGS))


SMOOTHED_TEMPERATURE_SQL = """
WITH weighted AS (
    SELECT now.city, now.event_time, temperature::DOUBLE AS value,
           0.5 ^ ((epoch_us(now.event_time) - epoch_us(past.event_time)) / 21600e6) AS weight
    FROM (SELECT DISTINCT city, event_time FROM raw_weather) now
    JOIN raw_weather past ON past.city = now.city AND past.event_time <= now.event_time
)
SELECT city, event_time, sum(weight * value) / sum(weight) AS smoothed FROM weighted GROUP BY ALL
"""


def city_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact temperature percentiles and the outlier count for each city."""
    return cast_decimals_to_double(
        quantiles.compute_city_percentiles(read_input_table(spark, data_dir, READINGS))
    )


CITY_PERCENTILES_SQL = """
WITH listed AS (
    SELECT city, count(*) AS n, list(temperature ORDER BY temperature) AS v
    FROM raw_weather GROUP BY city
),
marks AS (
    SELECT city, v[(n * 5 + 99) // 100] AS p05, v[(n * 25 + 99) // 100] AS p25,
           v[(n * 50 + 99) // 100] AS p50, v[(n * 75 + 99) // 100] AS p75,
           v[(n * 95 + 99) // 100] AS p95
    FROM listed
)
SELECT city, count(*) AS readings, p05::DOUBLE AS p05, p25::DOUBLE AS p25, p50::DOUBLE AS p50,
       p75::DOUBLE AS p75, p95::DOUBLE AS p95,
       count(*) FILTER (greatest(p25 - temperature, temperature - p75) > 1.5 * (p75 - p25))
           AS outliers
FROM raw_weather JOIN marks USING (city) GROUP BY ALL
"""


def territory_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean temperature by territory and day, with subtotals and a grand total."""
    readings_df, catalog_df = (
        read_input_table(spark, data_dir, spec) for spec in (READINGS, CITY_CATALOG)
    )
    return summaries.rollup_by_territory(readings_df, catalog_df)


TERRITORY_ROLLUP_SQL = """
WITH placed AS (
    SELECT city, temperature, coalesce(territory, '(unknown)') AS area,
           event_time::DATE::VARCHAR AS day
    FROM raw_weather LEFT JOIN city_catalog USING (city)
),
cities AS (
    SELECT area, day, count(*) AS n, sum(temperature)::DOUBLE AS total
    FROM placed GROUP BY city, CUBE (area, day)
)
SELECT coalesce(area, '(all)') AS territory, coalesce(day, '(all)') AS day_label,
       sum(n)::BIGINT AS readings, count(*) AS cities, sum(total) / sum(n) AS reading_mean,
       avg(total / n) AS mean_of_city_means
FROM cities GROUP BY area, day
"""


def daily_extreme_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five hottest and five coldest cities per day, ranked by median temperature."""
    return summaries.daily_extreme_cities(read_input_table(spark, data_dir, READINGS))


DAILY_EXTREME_CITIES_SQL = f"""
WITH {DAILY_MEDIANS_SQL}
SELECT event_date, ranking,
       (row_number() OVER (PARTITION BY event_date, ranking ORDER BY direction * median, city))::INT
           AS place,
       city, median AS median_temperature
FROM medians, (VALUES ('hottest', -1), ('coldest', 1)) rankings (ranking, direction)
WHERE readings >= 6 QUALIFY place <= 5
"""


def record_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that set a new all-time high or low for their city."""
    return cast_decimals_to_double(
        sensor_health.find_record_highs_and_lows(
            read_input_table(spark, data_dir, READINGS)
        )
    )


RECORD_READINGS_SQL = """
WITH so_far AS (
    SELECT *, max(temperature) OVER earlier AS high, min(temperature) OVER earlier AS low
    FROM raw_weather WINDOW earlier AS (
        PARTITION BY city ORDER BY event_time, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT id, city, event_time, temperature::DOUBLE AS temperature,
       if(temperature > high, 'high', 'low') AS record_type,
       if(temperature > high, high, low)::DOUBLE AS previous_record
FROM so_far WHERE temperature > high OR temperature < low
"""


def trend_chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the history to the first, last, min and max readings per city and day."""
    return cast_decimals_to_double(
        summaries.downsample_for_trend_chart(
            read_input_table(spark, data_dir, READINGS)
        )
    )


TREND_CHART_POINTS_SQL = """
SELECT id, city, event_time, temperature::DOUBLE AS temperature,
       row_number() OVER (same_day ORDER BY event_time, id) = 1 AS is_first,
       row_number() OVER (same_day ORDER BY event_time DESC, id DESC) = 1 AS is_last,
       row_number() OVER (same_day ORDER BY temperature, event_time, id) = 1 AS is_min,
       row_number() OVER (same_day ORDER BY temperature DESC, event_time, id) = 1 AS is_max
FROM raw_weather WINDOW same_day AS (PARTITION BY city, event_time::DATE)
QUALIFY is_first OR is_last OR is_min OR is_max
"""


def approx_daily_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily quantile sketches and use them to estimate daily and overall percentiles."""
    sketches_df = derived.rebuild_daily_sketches(create_store(spark, history=data_dir))
    return cast_decimals_to_double(sketches.estimate_percentiles(sketches_df))


def approx_reporting_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of reporting cities per hour and trailing 24-hour window."""
    return sketches.estimate_reporting_cities(
        read_input_table(spark, data_dir, READINGS)
    )


def sample_readings_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 20 readings per city."""
    return cast_decimals_to_double(
        summaries.sample_per_city(read_input_table(spark, data_dir, READINGS))
    )


def daily_temperature_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate daily temperatures onto a half-degree grid from cities within 50 km."""
    readings_df, catalog_df = (
        read_input_table(spark, data_dir, spec) for spec in (READINGS, CITY_CATALOG)
    )
    return interpolation.daily_temperature_map(readings_df, catalog_df)


DAILY_TEMPERATURE_MAP_SQL = f"""
WITH {DAILY_MEDIANS_SQL},
bands AS MATERIALIZED (
    SELECT city, radians(latitude) AS north, longitude, grid_row::INT AS grid_row,
           radians(grid_row / 2 - 89.75) AS grid_north
    FROM city_catalog JOIN range(360) lines (grid_row) ON abs(grid_row / 2 - 89.75 - latitude) < 1
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
sources AS MATERIALIZED (
    SELECT city, grid_row, grid_column::INT AS grid_column,
           2 * 6371 * asin(sqrt(least(1, sin((north - grid_north) / 2) ^ 2 + cos(north)
               * cos(grid_north) * sin(radians(grid_column / 2 - 179.75 - longitude) / 2) ^ 2
           ))) AS km
    FROM bands, range(720) lines (grid_column) WHERE km <= 50
)
SELECT event_date, grid_row, grid_column, count(*) AS cities,
       sum(median / greatest(km, 1) ^ 2) / sum(1 / greatest(km, 1) ^ 2) AS temperature
FROM medians JOIN sources USING (city) GROUP BY ALL
"""
