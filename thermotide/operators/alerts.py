"""Heat and freeze alerts. All functions support both batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from thermotide.functions.temperature import alert_type, is_extreme, is_freeze, is_heat
from thermotide.operators.validation import is_accepted
from thermotide.settings import DEFAULT_LIMITS, AlertLimits

COUNT_NAMES = ("received", "readings", "rejected", "heat_alerts", "freeze_alerts")


def filter_anomalies(
    readings: DataFrame, limits: AlertLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Keep the readings strictly outside the limits."""
    return readings.filter(is_extreme("temperature", limits))


def label_alerts(
    readings: DataFrame, limits: AlertLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return anomalies with their ``alert_type``. Apply before rounding: 35.004 is an alert."""
    label = alert_type("temperature", limits)
    return filter_anomalies(readings, limits).withColumn("alert_type", label)


def count_columns(limits: AlertLimits = DEFAULT_LIMITS) -> list[Column]:
    """Return the aggregates named in ``COUNT_NAMES``. They require a ``reject_reason`` column."""
    accepted = is_accepted()
    counts = (
        F.count("*"),
        count_if(accepted),
        count_if(~accepted),
        count_if(accepted & is_heat("temperature", limits)),
        count_if(accepted & is_freeze("temperature", limits)),
    )
    return [count.alias(name) for name, count in zip(COUNT_NAMES, counts, strict=True)]


def count_by_batch(
    validated: DataFrame, limits: AlertLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Count the received rows, accepted readings, rejected rows and alerts per ``batch_id``."""
    return validated.groupBy("batch_id").agg(*count_columns(limits))
