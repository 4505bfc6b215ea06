"""Run a full maintenance cycle on a store."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from thermotide.functions.time import time_or_now
from thermotide.maintenance.backfill import (
    BACKFILLED_MESSAGES,
    backfill,
    decode_replayed_readings,
)
from thermotide.maintenance.corrections import apply_corrections
from thermotide.maintenance.reconcile import reconcile_alerts
from thermotide.maintenance.retention import expire_readings, is_expired
from thermotide.operators.audits import compute_metrics_drift
from thermotide.operators.codec import decode_readings
from thermotide.operators.metrics import combine_single_rows
from thermotide.operators.validation import filter_valid_readings
from thermotide.schemas import ALERTS, METRICS, READINGS, TIME_TYPE, TableSpec
from thermotide.settings import DEFAULT_LIMITS, AlertLimits
from thermotide.sources.store import Store


@dataclass(frozen=True)
class MaintenanceReport:
    """Results of a maintenance cycle: changed rows, rows skipped as expired, and metrics drift."""

    corrected_readings: DataFrame
    inserted_readings: DataFrame
    alert_differences: DataFrame
    expired_messages: DataFrame
    expired_alerts: DataFrame
    drifted_cities: DataFrame


# One row per maintenance cycle, with the row count of each report field.
UPKEEP_RUNS = TableSpec(
    "upkeep_runs",
    {"finished_at": TIME_TYPE}
    | dict.fromkeys(MaintenanceReport.__annotations__, "bigint"),
)


def audit_metrics(store: Store) -> DataFrame:
    """Check each city's published average against all its readings, including expired ones."""
    log_table = store.table(READINGS)
    return compute_metrics_drift(
        log_table.read(), store.read(METRICS), store.expired_days(log_table)
    )


def run_maintenance(
    store: Store,
    corrections: DataFrame,
    messages: DataFrame,
    expire_before: datetime,
    limits: AlertLimits = DEFAULT_LIMITS,
) -> MaintenanceReport:
    """Correct, expire, backfill, reconcile and audit, then record row counts in ``upkeep_runs``.

    No stage undoes another, and rerunning with the same input leaves the serving tables unchanged.
    """
    corrected_df = apply_corrections(store, corrections)
    expire_readings(store, expire_before)
    replayed_df = decode_replayed_readings(messages)
    backfill_label = backfill(store, replayed_df, limits)
    mismatches = reconcile_alerts(store, limits)
    is_before_cutoff = is_expired(store)
    report = MaintenanceReport(
        corrected_readings=corrected_df,
        inserted_readings=store.table(BACKFILLED_MESSAGES).read_label(backfill_label),
        alert_differences=mismatches,
        expired_messages=filter_valid_readings(decode_readings(messages)).filter(
            is_before_cutoff
        ),
        expired_alerts=store.read(ALERTS).filter(is_before_cutoff),
        drifted_cities=audit_metrics(store).filter("finding != 'current'"),
    )
    # The replay has one row per valid message, so count from it to avoid decoding again.
    dfs_to_count = vars(report) | {
        "expired_messages": replayed_df.filter(is_before_cutoff)
    }
    counts = combine_single_rows(
        *(df.agg(count("*").alias(name)) for name, df in dfs_to_count.items())
    )
    runs_table = store.table(UPKEEP_RUNS)
    runs_table.append(
        counts.withColumn("finished_at", time_or_now(None)),
        f"cycle-{runs_table.version + 1}",
    )
    return report
