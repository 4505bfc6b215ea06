"""Reconcile the store's derived tables with the readings log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, isnull, lit, when

from thermotide.functions.temperature import degrees, exact_average
from thermotide.operators.alerts import label_alerts
from thermotide.operators.lookup import LookupTable
from thermotide.operators.metrics import merge_totals, total_columns
from thermotide.settings import DEFAULT_LIMITS, AlertLimits

ALERT_KEY_COLUMNS = ["city", "event_time", "temperature", "alert_type"]


def compute_metrics_drift(
    readings: DataFrame,
    metrics: DataFrame,
    expired_totals: DataFrame,
    tolerance: float = 0.005,
) -> DataFrame:
    """Compare the published average with the average of the readings for each city in any input.

    ``expired_totals`` holds the totals of the readings that have expired from the log.
    """
    published_at = LookupTable(metrics.select("city", "last_updated"), ["city"])
    is_new = expr("last_updated IS NULL OR event_time > last_updated")
    log_totals = (
        published_at.attach_to(readings)
        .groupBy("city")
        .agg(*total_columns(), count_if(is_new).alias("readings_since"))
    )
    log_totals = merge_totals(
        log_totals, expired_totals.withColumn("readings_since", lit(0))
    )
    stored_avg = col("avg_temperature")
    log_avg = exact_average("hundredths", "readings")
    finding = (
        when(stored_avg.isNull(), "missing")
        .when(isnull("readings"), "orphan")
        .when(F.abs(stored_avg - log_avg) > degrees(tolerance), "drifted")
        .otherwise("current")
    )
    return log_totals.join(metrics, "city", "full").select(
        "city",
        stored_avg.alias("stored_average"),
        log_avg.alias("log_average"),
        coalesce("readings_since", lit(0)).alias("readings_since"),
        finding.alias("finding"),
    )


def drop_boundary_alerts(
    alerts: DataFrame, limits: AlertLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Drop alerts stored exactly at a limit, since they cannot be verified after rounding."""
    return alerts.filter(
        ~col("temperature").isin(degrees(limits.low), degrees(limits.high))
    )


def union_expected_and_stored_alerts(
    readings: DataFrame, alerts: DataFrame, limits: AlertLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Union alerts expected from the log (``is_due``) with verifiable stored ones, keeping ids."""
    verifiable = drop_boundary_alerts(alerts, limits)
    expected = label_alerts(readings, limits).select(
        *ALERT_KEY_COLUMNS, "id", lit(True).alias("is_due")
    )
    return expected.union(verifiable.select(*ALERT_KEY_COLUMNS, "id", lit(False)))


def find_alert_mismatches(expected_and_stored: DataFrame) -> DataFrame:
    """Return the alerts whose ``stored`` count differs from their ``expected`` count."""
    return (
        expected_and_stored.groupBy(*ALERT_KEY_COLUMNS)
        .agg(
            count_if("is_due").alias("expected"),
            count_if(~col("is_due")).alias("stored"),
        )
        .filter("expected != stored")
    )
