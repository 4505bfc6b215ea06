"""Maintenance jobs for a store seeded with the exported tables."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from thermotide.functions.temperature import to_hundredths
from thermotide.maintenance import (
    backfill,
    corrections,
    derived,
    load,
    reconcile,
    retention,
)
from thermotide.maintenance.upkeep import audit_metrics, run_maintenance
from thermotide.operators.audits import drop_boundary_alerts
from thermotide.operators.metrics import average_of_totals
from thermotide.plans.common import (
    create_store,
    cast_decimals_to_double,
    open_store_with_table,
)
from thermotide.plans.shared_sql import (
    ALERT_TYPE_SQL,
    CHECKED_MESSAGES_SQL,
    six_decimal_mean_sql,
)
from thermotide.schemas import (
    ALERTS,
    CITY_TOTALS,
    CORRECTIONS,
    MESSAGES,
    METRICS,
    POSITION_COLUMNS,
    READINGS,
    TableSpec,
)
from thermotide.sources.frames import read_table
from thermotide.sources.store import Store
from thermotide.streaming.averages import Averages


def _summarize_table(store: Store, spec: TableSpec, value: str, time: str) -> DataFrame:
    rejected_rows = store.read(load.REFUSED_ROWS).filter(col("table_name") == spec.name)
    return store.read(spec).agg(
        lit(spec.name).alias("table_name"),
        count("*").alias("stored_rows"),
        rejected_rows.agg(count("*")).scalar().alias("refused_rows"),
        count_distinct("city").alias("cities"),
        F.sum(col(value).cast("decimal(18,6)")).alias("temperature_sum"),
        F.max(time).alias("newest_time"),
    )


def create_and_load_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the three tables, load the history twice and summarize each table."""
    store = create_store(spark)
    for _ in range(2):
        load.create_and_load(store, data_dir)
    summaries = [
        _summarize_table(store, READINGS, "temperature", "event_time"),
        _summarize_table(store, ALERTS, "temperature", "event_time"),
        _summarize_table(store, METRICS, "avg_temperature", "last_updated"),
    ]
    return cast_decimals_to_double(reduce(DataFrame.union, summaries))


CREATE_AND_LOAD_STORE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) FILTER (fits) AS stored_rows,
           count(*) FILTER (NOT fits) AS refused_rows, count(DISTINCT city) FILTER (fits) AS cities,
           (sum({value}) FILTER (fits))::DOUBLE AS temperature_sum,
           max({time}) FILTER (fits) AS newest_time
    FROM (SELECT *, greatest({lengths}) <= 50 AS fits FROM {table})
    """
    for table, value, time, lengths in (
        ("raw_weather", "temperature", "event_time", "length(city)"),
        (
            "weather_alerts",
            "temperature",
            "event_time",
            "length(city), length(alert_type)",
        ),
        ("weather_metrics", "avg_temperature", "last_updated", "length(city)"),
    )
)


def replace_metrics(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2024, 3, 14)
) -> DataFrame:
    """Overwrite the stale metrics table with averages recomputed from all stored readings."""
    store = create_store(spark, history=data_dir)
    Averages(store).recompute(as_of)
    return cast_decimals_to_double(store.read(METRICS))


REPLACE_METRICS_SQL = f"""
SELECT city, ({six_decimal_mean_sql("temperature")})::DOUBLE AS avg_temperature,
       TIMESTAMP '2024-03-14' AS last_updated
FROM raw_weather GROUP BY city
"""


def audit_metrics_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift between the published city averages and the readings table."""
    return cast_decimals_to_double(
        audit_metrics(open_store_with_table(spark, data_dir, READINGS))
    )


AUDIT_METRICS_DRIFT_SQL = f"""
WITH compared AS (
    SELECT city, avg_temperature AS published, {six_decimal_mean_sql("temperature")} AS actual,
           count(id) FILTER (last_updated IS NULL OR event_time > last_updated) AS readings_since
    FROM raw_weather FULL JOIN weather_metrics USING (city) GROUP BY ALL
)
SELECT city, published::DOUBLE AS stored_average, actual::DOUBLE AS log_average, readings_since,
       CASE WHEN published IS NULL THEN 'missing' WHEN actual IS NULL THEN 'orphan'
            WHEN abs(published - actual) > 0.005 THEN 'drifted' ELSE 'current' END AS finding
FROM compared
"""


def backfill_missed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the store from the topic and return the newly inserted readings."""
    store = create_store(spark, history=data_dir)
    label = backfill.backfill(store, read_table(spark, data_dir, MESSAGES))
    inserted, alerts = (
        store.table(spec).read_label(label) for spec in (READINGS, ALERTS)
    )
    return cast_decimals_to_double(
        inserted.join(alerts.select("id", "alert_type"), "id", "left").select(
            *POSITION_COLUMNS, "city", "temperature", "event_time", "alert_type"
        )
    )


BACKFILL_MISSED_MESSAGES_SQL = f"""
WITH {CHECKED_MESSAGES_SQL}
SELECT msg_partition, msg_offset, city, stored::DOUBLE AS temperature, event_time, alert_type
FROM valid ANTI JOIN (SELECT city, temperature AS stored, event_time FROM raw_weather)
USING (city, stored, event_time)
"""


def reconcile_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the alert table and return the missing, duplicate and orphaned alerts found."""
    return cast_decimals_to_double(
        reconcile.reconcile_alerts(create_store(spark, history=data_dir))
    )


RECONCILE_ALERTS_SQL = f"""
WITH due AS (
    SELECT city, event_time, temperature, {ALERT_TYPE_SQL} AS alert_type, count(*) AS due_rows
    FROM raw_weather WHERE temperature NOT BETWEEN 0 AND 35 GROUP BY ALL
),
kept AS (
    SELECT city, event_time, temperature, alert_type, count(*) AS kept_rows
    FROM weather_alerts WHERE temperature NOT IN (0, 35) GROUP BY ALL
)
SELECT city, event_time, temperature::DOUBLE AS temperature, alert_type,
       coalesce(due_rows, 0) AS expected, coalesce(kept_rows, 0) AS stored
FROM due FULL JOIN kept USING (city, event_time, temperature, alert_type)
WHERE due_rows IS DISTINCT FROM kept_rows
"""


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending updates and deletes into the readings table and report the effect per city."""
    store = create_store(spark, history=data_dir)
    applied = corrections.apply_corrections(
        store, read_table(spark, data_dir, CORRECTIONS)
    )
    correction_counts = applied.groupBy("city").agg(
        count_if("is_removal").alias("removed"),
        count_if(~col("is_removal")).alias("updated"),
    )
    count_columns = ["readings", "removed", "updated"]
    city_stats = store.read(CITY_TOTALS).join(correction_counts, "city", "full")
    return cast_decimals_to_double(
        city_stats.select("city", *count_columns, average_of_totals()).fillna(
            0, count_columns
        )
    )


_LAST_EDITS_SQL = """
last_edits AS (
    SELECT DISTINCT ON (reading_id) reading_id AS id, is_removal, temperature AS edited
    FROM reading_corrections WHERE is_removal OR temperature IS NOT NULL
    ORDER BY reading_id, issued_at DESC, correction_id DESC
)"""

APPLY_CORRECTIONS_SQL = f"""
WITH {_LAST_EDITS_SQL},
corrected AS (
    SELECT city, is_removal,
           CASE WHEN is_removal IS NOT TRUE THEN coalesce(edited, temperature) END AS kept
    FROM raw_weather LEFT JOIN last_edits USING (id)
)
SELECT city, count(kept) AS readings, count(*) FILTER (is_removal) AS removed,
       count(*) FILTER (NOT is_removal) AS updated,
       ({six_decimal_mean_sql("kept")})::DOUBLE AS avg_temperature
FROM corrected GROUP BY city
"""


def dedupe_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated copy of the readings table."""
    return cast_decimals_to_double(
        derived.rebuild_distinct_readings(create_store(spark, history=data_dir))
    )


DEDUPE_LOG_SQL = """
SELECT min(id) AS id, city, temperature::DOUBLE AS temperature, event_time, count(*) AS copies
FROM raw_weather GROUP BY ALL
"""


def compact_log_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive readings by event date in two passes, lower IDs first, and summarize each date."""
    readings = read_table(spark, data_dir, READINGS)
    archive = create_store(spark).dated_table(retention.ARCHIVE)
    midpoint_id = (
        sum(bound or 0 for bound in readings.agg(F.min("id"), F.max("id")).first()) // 2
    )
    archive.add_missing(readings.filter(col("id") <= midpoint_id))
    archive.add_missing(readings.filter(col("id") > midpoint_id))
    return (
        archive.read()
        .groupBy("event_date")
        .agg(
            count("*").alias("readings"),
            count_distinct("city").alias("cities"),
            F.min("id").alias("lowest_id"),
            F.max("id").alias("highest_id"),
            (F.sum(to_hundredths("temperature")) / 100).alias("temperature_sum"),
        )
    )


COMPACT_LOG_BY_DAY_SQL = """
SELECT event_time::DATE AS event_date, count(*) AS readings, count(DISTINCT city) AS cities,
       min(id) AS lowest_id, max(id) AS highest_id, sum(temperature)::DOUBLE AS temperature_sum
FROM raw_weather GROUP BY ALL
"""


def expire_old_readings(
    spark: SparkSession, data_dir: str, before: datetime = datetime(2024, 3, 7)
) -> DataFrame:
    """Roll up old readings into daily summaries and return the (unchanged) all-time statistics."""
    store = create_store(spark, history=data_dir)
    retention.expire_readings(store, before)
    return cast_decimals_to_double(retention.compute_all_time_stats(store))


EXPIRE_OLD_READINGS_SQL = f"""
SELECT city, count(DISTINCT event_time::DATE) FILTER (is_old) AS summary_days,
       count(*) FILTER (is_old) AS folded_readings, count(*) FILTER (NOT is_old) AS kept_readings,
       min(temperature)::DOUBLE AS min_temperature, max(temperature)::DOUBLE AS max_temperature,
       ({six_decimal_mean_sql("temperature")})::DOUBLE AS avg_temperature
FROM (SELECT *, event_time < TIMESTAMP '2024-03-07' AS is_old FROM raw_weather) GROUP BY city
"""


def store_upkeep_cycle(
    spark: SparkSession, data_dir: str, expire_before: datetime = datetime(2024, 3, 13)
) -> DataFrame:
    """Correct, expire, backfill, reconcile and audit one store, then return per-city statistics."""
    store = create_store(spark, history=data_dir)
    pending_corrections, messages = (
        read_table(spark, data_dir, spec) for spec in (CORRECTIONS, MESSAGES)
    )
    run_maintenance(store, pending_corrections, messages, expire_before)
    alert_counts = drop_boundary_alerts(store.read(ALERTS)).groupBy("city").count()
    return cast_decimals_to_double(
        retention.compute_all_time_stats(store)
        .drop("avg_temperature")
        .join(alert_counts, "city", "left")
        .join(store.read(METRICS), "city", "left")
        .selectExpr(
            "city",
            "folded_readings AS expired_readings",
            "kept_readings",
            "coalesce(count, 0) AS alerts",
            "avg_temperature",
        )
    )


STORE_UPKEEP_CYCLE_SQL = f"""
WITH {CHECKED_MESSAGES_SQL}, {_LAST_EDITS_SQL},
readings AS (
    SELECT city, coalesce(edited, temperature) AS value, event_time < '2024-03-13' AS is_old
    FROM raw_weather LEFT JOIN last_edits USING (id) WHERE is_removal IS NOT TRUE
    UNION ALL
    SELECT city, stored, false
    FROM valid ANTI JOIN (SELECT city, temperature AS stored, event_time FROM raw_weather)
    USING (city, stored, event_time) WHERE event_time >= '2024-03-13'
),
old_alerts AS (
    SELECT city, count(*) AS kept FROM weather_alerts
    WHERE event_time < '2024-03-13' AND temperature NOT IN (0, 35) GROUP BY city
)
SELECT city, count(*) FILTER (is_old) AS expired_readings,
       count(*) FILTER (NOT is_old) AS kept_readings,
       count(*) FILTER (NOT is_old AND value NOT BETWEEN 0 AND 35) + coalesce(kept, 0) AS alerts,
       ({six_decimal_mean_sql("value")})::DOUBLE AS avg_temperature
FROM readings LEFT JOIN old_alerts USING (city) GROUP BY city, kept
"""
