"""Sensor health and data quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermotide.operators import interpolation, names, sensor_health, spatial, units
from thermotide.plans.common import (
    read_input_table,
    create_store,
    cast_decimals_to_double,
)
from thermotide.plans.shared_sql import DAILY_MEDIANS_SQL, NEIGHBOURS_SQL
from thermotide.schemas import CITY_CATALOG, READINGS
from thermotide.sources.files import materialize


def out_of_order_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the count and lateness of out-of-order readings per city."""
    return sensor_health.summarize_out_of_order_arrivals(
        read_input_table(spark, data_dir, READINGS)
    )


OUT_OF_ORDER_ARRIVALS_SQL = """
WITH arrivals AS (
    SELECT city, greatest(max(epoch_us(event_time)) OVER (PARTITION BY city ORDER BY id)
                          - epoch_us(event_time), 0) / 1e6 AS behind
    FROM raw_weather
)
SELECT city, count(*) AS readings, count(*) FILTER (behind > 0) AS out_of_order,
       count(*) FILTER (behind > 3600) AS over_one_hour, max(behind) AS max_seconds_behind
FROM arrivals GROUP BY city
"""


def match_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match unrecognized city names in the readings table to the city catalog."""
    readings, catalog = (
        read_input_table(spark, data_dir, spec) for spec in (READINGS, CITY_CATALOG)
    )
    return names.match_city_names(readings, catalog)


# DuckDB's built-in edit distance counts bytes, so the single-edit check is written explicitly.
MATCH_CITY_NAMES_SQL = """
WITH strays AS (
    SELECT city, count(*) AS readings, lower(trim(nfc_normalize(city), ' ')) AS a
    FROM raw_weather ANTI JOIN city_catalog USING (city) GROUP BY city
),
listed AS (
    SELECT city AS catalog_city, lower(trim(nfc_normalize(city), ' ')) AS b FROM city_catalog
),
near AS (
    SELECT city, catalog_city, (a != b)::INT AS edits
    FROM strays JOIN listed ON abs(length(a) - length(b)) <= 1, range(length(a) + 1) places (i)
    WHERE left(a, i) = left(b, i)
      AND (substr(a, i + 2) IN (substr(b, i + 1), substr(b, i + 2))
           OR substr(a, i + 1) = substr(b, i + 2))
)
SELECT city, readings, catalog_city, edits FROM strays LEFT JOIN near USING (city)
QUALIFY row_number() OVER (PARTITION BY city ORDER BY edits, catalog_city) = 1
"""


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages: gaps of more than six hours between a city's consecutive readings."""
    return sensor_health.reporting_gaps(read_input_table(spark, data_dir, READINGS))


REPORTING_GAPS_SQL = """
SELECT city, lag(event_time) OVER (PARTITION BY city ORDER BY event_time) AS gap_start,
       event_time AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM raw_weather QUALIFY gap_seconds > 6 * 3600
"""


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of at least six identical temperatures that last three hours or more."""
    return cast_decimals_to_double(
        sensor_health.find_stuck_sensor_runs(
            read_input_table(spark, data_dir, READINGS)
        )
    )


STUCK_SENSOR_RUNS_SQL = """
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY event_time, id)
              - row_number() OVER (PARTITION BY city, temperature ORDER BY event_time, id) AS run
    FROM raw_weather
)
SELECT first(id ORDER BY event_time, id) AS first_id, city, temperature::DOUBLE AS temperature,
       min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS readings
FROM runs GROUP BY city, runs.temperature, run
HAVING readings >= 6 AND ended_at >= started_at + INTERVAL 3 HOUR
"""


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find isolated spikes relative to the previous and next readings, and flag false alerts."""
    return cast_decimals_to_double(
        sensor_health.find_temperature_spikes(
            read_input_table(spark, data_dir, READINGS)
        )
    )


TEMPERATURE_SPIKES_SQL = """
WITH moments AS (
    SELECT city, event_time, arg_max(temperature, id) AS value FROM raw_weather GROUP BY ALL
),
flanked AS (
    SELECT city, event_time, lag(value) OVER by_time AS earlier, lead(value) OVER by_time AS later
    FROM moments WINDOW by_time AS (PARTITION BY city ORDER BY event_time)
    QUALIFY lag(event_time) OVER by_time >= event_time - INTERVAL 6 HOUR
        AND lead(event_time) OVER by_time <= event_time + INTERVAL 6 HOUR
)
SELECT id, city, event_time, temperature::DOUBLE AS temperature,
       earlier::DOUBLE AS previous_temperature, later::DOUBLE AS next_temperature,
       temperature NOT BETWEEN 0 AND 35 AND earlier BETWEEN 0 AND 35 AND later BETWEEN 0 AND 35
           AS false_alert
FROM raw_weather JOIN flanked USING (city, event_time)
WHERE (temperature > earlier + 10 AND temperature > later + 10)
   OR (temperature < earlier - 10 AND temperature < later - 10)
"""


def neighbour_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's daily median with those of the cities within 50 km."""
    readings, catalog = (
        read_input_table(spark, data_dir, spec) for spec in (READINGS, CITY_CATALOG)
    )
    return spatial.neighbour_deviation(readings, catalog)


NEIGHBOUR_DEVIATION_SQL = f"""
WITH {DAILY_MEDIANS_SQL}, {NEIGHBOURS_SQL}
SELECT own.city, own.event_date, count(*) AS neighbours, own.median AS city_median,
       median(other.median) AS neighbour_median, city_median - neighbour_median AS deviation
FROM medians own JOIN near USING (city)
JOIN medians other ON other.city = near.neighbour AND other.event_date = own.event_date
GROUP BY own.city, own.event_date, own.median HAVING count(*) >= 2
"""


def calibration_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the strongest change point in each city's daily median temperature."""
    return sensor_health.detect_calibration_shift(
        read_input_table(spark, data_dir, READINGS)
    )


CALIBRATION_SHIFT_SQL = f"""
WITH {DAILY_MEDIANS_SQL},
sides AS (
    SELECT city, cut.event_date AS shift_date, d.event_date < cut.event_date AS is_before,
           count(*) AS n, avg(d.median) AS mean, var_pop(d.median) * count(*) AS error
    FROM medians cut JOIN medians d USING (city) GROUP BY ALL
)
SELECT city, a.n + b.n AS dates, shift_date, a.mean AS mean_before, b.mean AS mean_after
FROM sides a JOIN sides b USING (city, shift_date)
WHERE a.is_before AND NOT b.is_before AND a.n >= 3 AND b.n >= 3
QUALIFY row_number() OVER (PARTITION BY city ORDER BY round(a.error + b.error, 8), shift_date) = 1
"""


def fahrenheit_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings reported in Fahrenheit and write proposed corrections for them."""
    fahrenheit_runs = materialize(
        units.find_fahrenheit_runs(read_input_table(spark, data_dir, READINGS)),
        "spells",
    )
    corrections_table = create_store(spark).table(units.PROPOSED_CORRECTIONS)
    corrections_table.replace(units.to_corrections(fahrenheit_runs), "fahrenheit")
    return cast_decimals_to_double(fahrenheit_runs)


FAHRENHEIT_SPELLS_SQL = """
WITH judged AS (
    SELECT *, (temperature * 100)::INT AS sent, round((sent - 3200) / 1.8) AS meant,
           median(sent) OVER (PARTITION BY city) AS level,
           abs(sent - level) > 2000 AND abs(meant - level) <= 2000 AS suspect
    FROM raw_weather
),
runs AS (
    SELECT *, count(*) FILTER (NOT suspect) OVER (PARTITION BY city ORDER BY event_time, id) AS run
    FROM judged QUALIFY suspect
)
SELECT id, city, event_time, temperature::DOUBLE AS temperature,
       meant / 100 AS corrected_temperature,
       min(event_time) OVER spell AS spell_start, max(event_time) OVER spell AS spell_end,
       count(*) OVER spell AS spell_readings
FROM runs WINDOW spell AS (PARTITION BY city, run) QUALIFY spell_start < spell_end
"""


def fill_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each city's missing hours from the readings of cities within 50 km."""
    readings, catalog = (
        read_input_table(spark, data_dir, spec) for spec in (READINGS, CITY_CATALOG)
    )
    return interpolation.fill_outages(readings, catalog)


FILL_OUTAGES_SQL = f"""
WITH {NEIGHBOURS_SQL},
hourly AS MATERIALIZED (
    SELECT city, date_trunc('hour', event_time) AS hour_start,
           median((temperature * 100)::INT) AS value
    FROM raw_weather GROUP BY ALL
),
offers AS MATERIALIZED (
    SELECT near.city, neighbour, donor.hour_start, donor.value AS offered, own.value AS measured
    FROM near JOIN hourly donor ON donor.city = neighbour
    LEFT JOIN hourly own ON own.city = near.city AND own.hour_start = donor.hour_start
),
offsets AS (
    SELECT city, neighbour, median(measured - offered) AS shift FROM offers
    GROUP BY ALL HAVING count(measured) >= 24
),
spans AS (
    SELECT city, min(hour_start) AS opens, max(hour_start) AS closes FROM hourly GROUP BY city
)
SELECT city, hour_start, count(*) AS donors, median(offered + shift) / 100 AS estimate
FROM offers JOIN offsets USING (city, neighbour) JOIN spans USING (city)
WHERE measured IS NULL AND hour_start > opens AND hour_start < closes GROUP BY ALL
"""
