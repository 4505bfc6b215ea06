"""Live views maintained by streaming queries over the exported tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from thermotide.operators.codec import decode_readings, with_event_time
from thermotide.plans.common import (
    drain_settings,
    create_store,
    cast_decimals_to_double,
    create_sensor_replay,
    read_sensor_stream,
    stateful_settings,
    unthrottled_settings,
)
from thermotide.plans.shared_sql import (
    CHECKED_MESSAGES_SQL,
    CHECKED_SENSORS_SQL,
    one_decimal_mean_sql,
    six_decimal_mean_sql,
)
from thermotide.schemas import ALERTS, CITY_CATALOG, MESSAGES, READINGS
from thermotide.settings import (
    DEFAULT_TRIGGER_SECONDS,
    Settings,
    StoreSettings,
    TopicSettings,
)
from thermotide.sources.frames import read_table, stream_table
from thermotide.sources.replay import Replay
from thermotide.streaming import alerting, freshness, health, totals, windows
from thermotide.streaming.ingest import start_ingest


def stream_dashboard_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard cards published after each batch."""
    store = create_store(spark)
    replay = create_sensor_replay(store, data_dir)
    replay.feed(
        totals.start_live_cards(
            with_event_time(replay.stream()), store, unthrottled_settings(store)
        )
    )
    return store.read(totals.LIVE_CARDS)


STREAM_DASHBOARD_CARDS_SQL = f"""
WITH {CHECKED_SENSORS_SQL},
cities AS (
    SELECT upto.batch_id, city, count(*) AS readings, count(alert_type) AS alerts,
           {six_decimal_mean_sql("stored")} AS average
    FROM (SELECT DISTINCT batch_id FROM valid) upto JOIN valid ON valid.batch_id <= upto.batch_id
    GROUP BY ALL
)
SELECT batch_id, sum(readings)::BIGINT AS total_readings,
       {one_decimal_mean_sql("average")} AS global_average,
       sum(alerts)::BIGINT AS all_alerts, least(all_alerts, 20) AS active_alerts
FROM cities GROUP BY batch_id
"""


def stream_hourly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the topic into hourly windows per city; late readings update their window."""
    store = create_store(spark)
    readings = decode_readings(stream_table(spark, data_dir, MESSAGES))
    windows.start_hourly_table(
        readings, store, drain_settings(store)
    ).awaitTermination()
    return store.keyed_table(windows.HOURLY_READINGS).read()


STREAM_HOURLY_WINDOWS_SQL = f"""
WITH {CHECKED_MESSAGES_SQL}
SELECT city, date_trunc('hour', event_time) AS hour_start, count(*) AS readings,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(temperature) AS avg_temperature
FROM valid GROUP BY ALL
"""

# The maximum valid event time seen before and after each batch.
_CLOCKS_SQL = """
clocks AS (
    SELECT batch_id, max(max(event_time)) OVER (ORDER BY batch_id) AS clock_after,
           max(max(event_time)) OVER (
               ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS clock_before
    FROM valid GROUP BY batch_id
)"""


def stream_final_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each city's hourly windows once, when they close, using bounded state."""
    store = create_store(spark)
    replay = create_sensor_replay(store, data_dir)
    replay.feed(
        windows.start_final_hours(
            with_event_time(replay.stream()), store, unthrottled_settings(store)
        )
    )
    return store.read(windows.FINAL_HOURS)


STREAM_FINAL_HOURS_SQL = f"""
WITH {CHECKED_SENSORS_SQL}, {_CLOCKS_SQL}
SELECT city, date_trunc('hour', event_time) AS hour_start, count(*) AS readings,
       avg(temperature) AS avg_temperature
FROM valid JOIN clocks USING (batch_id)
WHERE (clock_before IS NULL OR hour_start + INTERVAL 2 HOUR > clock_before)
  AND hour_start + INTERVAL 2 HOUR <= (SELECT max(clock_after) FROM clocks)
GROUP BY ALL
"""


def stream_sliding_alert_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the alert rate per territory over a six-hour window that slides hourly."""
    store = create_store(spark)
    readings = read_sensor_stream(spark, data_dir)
    catalog = read_table(spark, data_dir, CITY_CATALOG)
    windows.start_alert_rates(
        readings, catalog, store, drain_settings(store)
    ).awaitTermination()
    return store.keyed_table(windows.ALERT_RATES).read()


STREAM_SLIDING_ALERT_RATE_SQL = f"""
WITH {CHECKED_SENSORS_SQL}
SELECT coalesce(territory, '(unknown)') AS territory,
       date_trunc('hour', event_time) - to_hours(back) AS window_start, count(*) AS readings,
       count(alert_type) AS alerts, count(alert_type) / count(*) AS alert_share
FROM valid LEFT JOIN city_catalog USING (city), range(6) spans (back)
GROUP BY ALL
"""


def stream_alert_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the alert stream into incidents using a two-hour inactivity gap."""
    store = create_store(spark)
    alerts = stream_table(spark, data_dir, ALERTS)
    alerting.start_incidents(alerts, store, drain_settings(store)).awaitTermination()
    return cast_decimals_to_double(store.keyed_table(alerting.INCIDENTS).read())


STREAM_ALERT_SESSIONS_SQL = """
WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY city, alert_type ORDER BY event_time)
                           + INTERVAL 2 HOUR AS opens
    FROM weather_alerts
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY city, alert_type ORDER BY event_time)
                  AS incident
    FROM marked
)
SELECT city, alert_type, min(event_time) AS started_at, max(event_time) AS ended_at,
       count(*) AS alerts, min(temperature)::DOUBLE AS min_temperature,
       max(temperature)::DOUBLE AS max_temperature
FROM numbered GROUP BY city, alert_type, incident
"""


def stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading and alert state for each city."""
    store = create_store(spark)
    readings = read_sensor_stream(spark, data_dir)
    settings = stateful_settings(spark, drain_settings(store))
    freshness.start_current_conditions(readings, store, settings).awaitTermination()
    return store.keyed_table(freshness.CURRENT_CONDITIONS).read()


STREAM_CURRENT_CONDITIONS_SQL = f"""
WITH {CHECKED_SENSORS_SQL}
SELECT DISTINCT ON (city) city, event_time, batch_id, temperature, alert_type
FROM valid ORDER BY city, event_time DESC, batch_id DESC, temperature DESC
"""


def stream_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the stream into on-time and late readings and return the late ones."""
    store = create_store(spark)
    replay = create_sensor_replay(store, data_dir)
    replay.feed(
        freshness.start_late_split(
            with_event_time(replay.stream()), store, unthrottled_settings(store)
        )
    )
    return store.read(freshness.LATE_READINGS)


STREAM_LATE_READINGS_SQL = f"""
WITH {CHECKED_SENSORS_SQL}, {_CLOCKS_SQL}
SELECT batch_id, city, temperature, event_time,
       (epoch_us(clock_before) - epoch_us(event_time)) / 1e6 AS seconds_behind
FROM valid JOIN clocks USING (batch_id) WHERE seconds_behind > 3600
"""


def stream_silent_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notices emitted after each batch for monitored cities that are not reporting."""
    store = create_store(spark)
    replay = create_sensor_replay(store, data_dir)
    readings = with_event_time(replay.stream())
    catalog = read_table(spark, data_dir, CITY_CATALOG)
    replay.feed(
        freshness.start_silence_notices(
            readings, catalog, store, unthrottled_settings(store)
        )
    )
    return store.read(freshness.SILENCE_NOTICES)


STREAM_SILENT_CITIES_SQL = f"""
WITH {CHECKED_SENSORS_SQL}, {_CLOCKS_SQL}
SELECT clocks.batch_id, listed.city, max(event_time) AS last_seen,
       (epoch_us(clock_after) - epoch_us(last_seen)) / 1e6 AS silent_seconds
FROM (clocks JOIN city_catalog listed ON true)
LEFT JOIN valid ON valid.city = listed.city AND valid.batch_id <= clocks.batch_id
GROUP BY clocks.batch_id, clock_after, listed.city
HAVING last_seen IS NULL OR silent_seconds > 6 * 3600
"""


def stream_baseline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect live readings that deviate from the baseline for their city and hour of day."""
    store = create_store(spark)
    readings = read_sensor_stream(spark, data_dir)
    history = read_table(spark, data_dir, READINGS)
    alerting.start_baseline_anomalies(
        readings, history, store, drain_settings(store)
    ).awaitTermination()
    return store.read(alerting.BASELINE_ANOMALIES)


STREAM_BASELINE_ANOMALIES_SQL = f"""
WITH {CHECKED_SENSORS_SQL},
baselines AS (
    SELECT city, hour(event_time) AS hour, avg(temperature)::DOUBLE AS baseline_mean,
           stddev_samp(temperature) AS deviation
    FROM raw_weather GROUP BY ALL HAVING count(*) >= 10 AND count(DISTINCT temperature) > 1
)
SELECT batch_id, valid.city, temperature, event_time, baseline_mean,
       (temperature - baseline_mean) / deviation AS z_score
FROM valid JOIN baselines ON baselines.city = valid.city AND hour = hour(event_time)
WHERE abs(z_score) > 3
"""


def stream_alert_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the alert and reading streams to find when each alert's city returned to normal."""
    store = create_store(spark)
    alerts, readings = (
        stream_table(spark, data_dir, spec) for spec in (ALERTS, READINGS)
    )
    alerting.start_recoveries(
        alerts, readings, store, drain_settings(store)
    ).awaitTermination()
    return alerting.read_recoveries(store)


STREAM_ALERT_RECOVERY_SQL = """
SELECT a.id, a.city, a.event_time, first(r.id ORDER BY r.event_time, r.id) AS reading_id,
       min(r.event_time) AS recovered_at
FROM weather_alerts a
LEFT JOIN (FROM raw_weather WHERE temperature BETWEEN 0 AND 35) r ON r.city = a.city
    AND r.event_time > a.event_time AND r.event_time <= a.event_time + INTERVAL 6 HOUR
GROUP BY a.id, a.city, a.event_time
"""


def stream_health_report(
    spark: SparkSession,
    data_dir: str,
    deliveries: int = 8,
    delivery_seconds: float = 2.0,
    trigger_seconds: float = DEFAULT_TRIGGER_SECONDS,
) -> DataFrame:
    """Ingest a fixed-rate topic replay on top of the history; return per-trigger health metrics."""
    store = create_store(spark, history=data_dir)
    messages = read_table(spark, data_dir, MESSAGES)
    replay = Replay.of_topic(messages, deliveries, f"{store.folder}/replay")
    settings = Settings(
        TopicSettings(folder=replay.inbox, start="earliest"),
        StoreSettings(store.folder, history=data_dir),
        replace(unthrottled_settings(store), trigger_seconds=trigger_seconds),
    )
    with health.HealthRecorder(store, trigger_seconds, replay.delivered_by) as recorder:
        query = start_ingest(spark, settings)
        replay.pace(query, delivery_seconds)
        recorder.record(query)
    return store.read(health.STREAM_HEALTH).drop("query_id")


def approx_busiest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the stream's most frequent cities (heavy hitters) with a fixed number of counters."""
    store = create_store(spark)
    readings = read_sensor_stream(spark, data_dir)
    totals.start_frequent_cities(
        readings, store, drain_settings(store)
    ).awaitTermination()
    return totals.get_busiest_cities(store)
