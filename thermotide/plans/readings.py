"""Jobs that run the individual ingestion steps on decoded sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from thermotide.functions.temperature import to_hundredths
from thermotide.functions.time import utc_date
from thermotide.operators import alerts, codec, validation
from thermotide.plans.common import (
    drain_settings,
    create_store,
    cast_decimals_to_double,
    create_sensor_replay,
    read_sensor_stream,
    unthrottled_settings,
)
from thermotide.plans.shared_sql import CHECKED_SENSORS_SQL, six_decimal_mean_sql
from thermotide.schemas import ALERTS, READINGS, SENSOR_READINGS
from thermotide.sources.frames import read_table, stream_table
from thermotide.streaming import totals
from thermotide.streaming.alerting import start_alerts
from thermotide.streaming.batches import Batch
from thermotide.streaming.ingest import StoreWriter, validate_sensor_files


def with_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sensor readings, replacing epoch seconds with a UTC event time."""
    return codec.with_event_time(read_table(spark, data_dir, SENSOR_READINGS))


WITH_EVENT_TIME_SQL = f"""
WITH {CHECKED_SENSORS_SQL}
SELECT batch_id, city, temperature, event_time FROM checked
"""


def to_storage_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid sensor readings as they would be stored in the readings table."""
    valid_readings = validation.filter_valid_readings(with_event_time(spark, data_dir))
    return cast_decimals_to_double(validation.to_storage_types(valid_readings))


TO_STORAGE_TYPES_SQL = f"""
WITH {CHECKED_SENSORS_SQL}
SELECT batch_id, city, stored::DOUBLE AS temperature, event_time FROM valid
"""


def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sensor reading cast to the storage types, with its reject reason if invalid."""
    validated_readings = validation.validate_readings(with_event_time(spark, data_dir))
    typed_readings = validation.to_storage_types(validated_readings)
    return cast_decimals_to_double(
        typed_readings.withColumnRenamed("temperature", "stored_temperature")
    )


VALIDATE_READINGS_SQL = f"""
WITH {CHECKED_SENSORS_SQL}
SELECT batch_id, city, stored::DOUBLE AS stored_temperature, event_time, reject_reason FROM checked
"""


def filter_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid sensor readings that fall outside the alert thresholds."""
    return alerts.filter_anomalies(
        validation.filter_valid_readings(with_event_time(spark, data_dir))
    )


FILTER_ANOMALIES_SQL = f"""
WITH {CHECKED_SENSORS_SQL}
SELECT batch_id, city, temperature, event_time FROM valid WHERE temperature NOT BETWEEN 0 AND 35
"""


def label_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise heat and freeze alerts from the reading stream and return the alert table."""
    store = create_store(spark)
    validated_readings = validate_sensor_files(
        stream_table(spark, data_dir, SENSOR_READINGS)
    )
    start_alerts(validated_readings, store, drain_settings(store)).awaitTermination()
    return cast_decimals_to_double(store.read(ALERTS).drop("id"))


LABEL_ALERTS_SQL = f"""
WITH {CHECKED_SENSORS_SQL}
SELECT city, stored::DOUBLE AS temperature, alert_type, event_time
FROM valid WHERE alert_type IS NOT NULL
"""


def _summarize_by_date(table: DataFrame, *keys: str) -> DataFrame:
    return table.groupBy(utc_date("event_time").alias("event_date"), *keys).agg(
        count("*").alias("stored_rows"),
        (F.sum(to_hundredths("temperature")) / 100).alias("temperature_sum"),
    )


def append_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the sensor readings to the history in one batch and summarize the table by date."""
    store = create_store(spark, history=data_dir)
    validated_readings = validate_sensor_files(
        read_table(spark, data_dir, SENSOR_READINGS)
    )
    StoreWriter(store)(Batch(validated_readings, 0, SENSOR_READINGS.name))
    return _summarize_by_date(store.read(READINGS))


APPEND_READINGS_SQL = f"""
WITH {CHECKED_SENSORS_SQL}
SELECT event_time::DATE AS event_date, count(*) AS stored_rows,
       sum(temperature)::DOUBLE AS temperature_sum
FROM (
    SELECT event_time, temperature FROM raw_weather UNION ALL SELECT event_time, stored FROM valid
)
GROUP BY ALL
"""


def append_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the sensor readings' alerts to the alert table and summarize it by date and type."""
    store = create_store(spark, history=data_dir)
    validated_readings = validate_sensor_files(
        stream_table(spark, data_dir, SENSOR_READINGS)
    )
    start_alerts(validated_readings, store, drain_settings(store)).awaitTermination()
    return _summarize_by_date(store.read(ALERTS), "alert_type")


APPEND_ALERTS_SQL = f"""
WITH {CHECKED_SENSORS_SQL}
SELECT event_time::DATE AS event_date, alert_type, count(*) AS stored_rows,
       sum(temperature)::DOUBLE AS temperature_sum
FROM (
    SELECT event_time, alert_type, temperature FROM weather_alerts
    UNION ALL SELECT event_time, alert_type, stored FROM valid WHERE alert_type IS NOT NULL
)
GROUP BY ALL
"""


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings, rejected rows and alerts in each batch of the stream."""
    store = create_store(spark)
    readings = read_sensor_stream(spark, data_dir)
    totals.start_batch_counts(readings, store, drain_settings(store)).awaitTermination()
    return totals.read_batch_counts(store)


BATCH_COUNTS_SQL = f"""
WITH {CHECKED_SENSORS_SQL}
SELECT batch_id, count(*) AS received, count(*) - count(reject_reason) AS readings,
       count(reject_reason) AS rejected,
       count(*) FILTER (reject_reason IS NULL AND temperature > 35) AS heat_alerts,
       count(*) FILTER (reject_reason IS NULL AND temperature < 0) AS freeze_alerts
FROM checked GROUP BY batch_id
"""


def running_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's all-time average after every batch, starting from the stored history."""
    store = create_store(spark)
    replay = create_sensor_replay(store, data_dir)
    readings = codec.with_event_time(replay.stream())
    history = read_table(spark, data_dir, READINGS)
    replay.feed(
        totals.start_running_averages(
            readings, history, store, unthrottled_settings(store)
        )
    )
    return cast_decimals_to_double(
        store.read(totals.AVERAGE_SNAPSHOTS).drop("hundredths")
    )


RUNNING_AVERAGES_SQL = f"""
WITH {CHECKED_SENSORS_SQL},
logged AS (
    SELECT batch_id AS arrival, city, stored FROM valid
    UNION ALL SELECT NULL, city, temperature FROM raw_weather
)
SELECT batch_id, city, count(*) AS readings,
       ({six_decimal_mean_sql("stored")})::DOUBLE AS avg_temperature
FROM (SELECT DISTINCT batch_id FROM valid) JOIN logged ON arrival IS NULL OR arrival <= batch_id
GROUP BY batch_id, city
"""
