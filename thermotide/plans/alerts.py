"""Reporting jobs for alerts and alert thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermotide.maintenance.derived import rebuild_territory_alerts
from thermotide.operators import alert_history, alert_rules, cooldown, spatial
from thermotide.plans.common import (
    read_input_table,
    create_store,
    cast_decimals_to_double,
)
from thermotide.plans.shared_sql import NEIGHBOURS_SQL
from thermotide.schemas import ALERTS, CITY_CATALOG, READINGS


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts and alerting cities that each candidate threshold pair would produce."""
    return alert_rules.threshold_sweep(read_input_table(spark, data_dir, READINGS))


THRESHOLD_SWEEP_SQL = """
SELECT low::INT AS low_limit, high::INT AS high_limit,
       count(*) FILTER (temperature > high) AS heat_alerts,
       count(*) FILTER (temperature < low) AS freeze_alerts, count(DISTINCT city) AS cities
FROM (FROM generate_series(-10, 5) lows (low), generate_series(30, 45) highs (high))
LEFT JOIN raw_weather ON temperature > high OR temperature < low
GROUP BY ALL
"""


def relabel_by_territory_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new alert table from the readings using each territory's effective thresholds."""
    return cast_decimals_to_double(
        rebuild_territory_alerts(create_store(spark, history=data_dir))
    )


RELABEL_BY_TERRITORY_BANDS_SQL = """
WITH banded AS (
    SELECT r.*, band_id, coalesce(low_limit, 0) AS low, coalesce(high_limit, 35) AS high
    FROM raw_weather r LEFT JOIN city_catalog c USING (city)
    LEFT JOIN alert_bands b ON b.territory = c.territory AND valid_from <= event_time
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY valid_from DESC, band_id DESC) = 1
)
SELECT id, city, temperature::DOUBLE AS temperature, event_time,
       if(temperature > high, 'Extreme Heat Alert', 'Freeze Alert') AS alert_type, band_id,
       if(temperature > high, high, low)::DOUBLE AS crossed_limit
FROM banded WHERE temperature > high OR temperature < low
"""


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alert episodes, using hysteresis to prevent flapping; open episodes are still active."""
    return cast_decimals_to_double(
        alert_history.find_alert_episodes(read_input_table(spark, data_dir, READINGS))
    )


ALERT_EPISODES_SQL = """
WITH signals AS (
    SELECT *, 'Extreme Heat Alert' AS alert_type, 1 AS direction,
           CASE WHEN temperature > 35 THEN true WHEN temperature <= 34 THEN false END AS signal
    FROM raw_weather
    UNION ALL
    SELECT *, 'Freeze Alert', -1,
           CASE WHEN temperature < 0 THEN true WHEN temperature >= 1 THEN false END
    FROM raw_weather
),
states AS (
    SELECT *, last_value(signal IGNORE NULLS) OVER so_far AS is_open,
           count(*) FILTER (NOT signal) OVER so_far AS clearings,
           lead(event_time) OVER so_far AS next_time
    FROM signals WINDOW so_far AS (PARTITION BY city, alert_type ORDER BY event_time, id)
)
SELECT first(id ORDER BY event_time, id) AS first_id, city, alert_type,
       min(event_time) AS opened_at, last(next_time ORDER BY event_time, id) AS cleared_at,
       count(*) AS readings,
       arg_max(temperature, direction * temperature)::DOUBLE AS peak_temperature
FROM states WHERE is_open GROUP BY city, alert_type, clearings
"""


def alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notifications sent under a six-hour cooldown per city and alert type."""
    return cooldown.alert_cooldown(read_input_table(spark, data_dir, ALERTS))


ALERT_COOLDOWN_SQL = """
WITH RECURSIVE sent AS (
    SELECT city, alert_type, min(event_time) AS sent_at
    FROM weather_alerts GROUP BY city, alert_type
    UNION ALL
    SELECT city, alert_type, min(event_time) FROM sent JOIN weather_alerts USING (city, alert_type)
    WHERE event_time >= sent_at + INTERVAL 6 HOUR GROUP BY city, alert_type
)
SELECT first(id ORDER BY a.event_time, id) AS id, city, alert_type, sent_at AS event_time,
       count(*) - 1 AS suppressed
FROM sent JOIN weather_alerts a USING (city, alert_type)
WHERE a.event_time >= sent_at AND a.event_time < sent_at + INTERVAL 6 HOUR
GROUP BY city, alert_type, sent_at
"""


def alert_lead_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the city's readings in the three hours before each alert."""
    alerts, readings = (
        read_input_table(spark, data_dir, spec) for spec in (ALERTS, READINGS)
    )
    return cast_decimals_to_double(alert_history.alert_lead_up(alerts, readings))


ALERT_LEAD_UP_SQL = """
SELECT a.id, a.city, a.temperature::DOUBLE AS temperature, count(r.id) AS readings,
       avg(r.temperature)::DOUBLE AS avg_before, min(r.temperature)::DOUBLE AS min_before,
       max(r.temperature)::DOUBLE AS max_before
FROM weather_alerts a LEFT JOIN raw_weather r ON r.city = a.city
    AND r.event_time >= a.event_time - INTERVAL 3 HOUR AND r.event_time < a.event_time
GROUP BY a.id, a.city, a.temperature
"""


def heat_and_frost_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heat waves and frost spells: three or more consecutive days beyond a threshold."""
    return cast_decimals_to_double(
        alert_history.heat_and_frost_spells(read_input_table(spark, data_dir, READINGS))
    )


HEAT_AND_FROST_SPELLS_SQL = """
WITH extreme AS (
    SELECT city, temperature, event_time::DATE AS day,
           if(temperature > 35, 'heat', 'frost') AS spell_type,
           day - (dense_rank() OVER (PARTITION BY city, spell_type ORDER BY day))::INT AS spell
    FROM raw_weather WHERE temperature NOT BETWEEN 0 AND 35
)
SELECT city, spell_type, min(day) AS first_date, max(day) AS last_date,
       count(DISTINCT day)::INT AS spell_days,
       arg_max(temperature, abs(temperature))::DOUBLE AS peak_temperature
FROM extreme GROUP BY city, spell_type, spell HAVING spell_days >= 3
"""


def alert_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each day's alerting cities into connected areas so each event is reported once."""
    alerts, catalog = (
        read_input_table(spark, data_dir, spec) for spec in (ALERTS, CITY_CATALOG)
    )
    return spatial.alert_areas(alerts, catalog)


ALERT_AREAS_SQL = f"""
WITH RECURSIVE {NEIGHBOURS_SQL},
alerting AS (
    SELECT DISTINCT event_time::DATE AS event_date, alert_type, city
    FROM weather_alerts SEMI JOIN sites USING (city)
),
reached AS (
    SELECT *, city AS member FROM alerting
    UNION
    SELECT r.event_date, r.alert_type, r.city, a.city
    FROM reached r JOIN near ON near.city = r.member JOIN alerting a
      ON a.city = neighbour AND a.event_date = r.event_date AND a.alert_type = r.alert_type
)
SELECT event_date, alert_type, city, min(member) AS area_name, count(*) AS area_cities
FROM reached GROUP BY ALL
"""
