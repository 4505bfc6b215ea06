"""Retention and compaction: roll up old readings into summaries and compact small batches."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, greatest, lit

from thermotide.functions.temperature import to_hundredths
from thermotide.functions.time import time_literal, utc_date
from thermotide.operators.metrics import average_of_totals
from thermotide.schemas import (
    EXPIRED_DAYS,
    METRICS,
    READINGS,
    SERVING_TABLES,
    TIME_TYPE,
    TableSpec,
)
from thermotide.sources.files import Folder
from thermotide.sources.parts import HISTORY_PART_NUMBER
from thermotide.sources.store import Store, get_unfinished_batches

# The reading log partitioned by event date; see ``Store.dated_table``.
ARCHIVE = TableSpec("reading_archive", READINGS.columns, READINGS.key)

# Single-row table holding the cutoff before which individual readings are no longer retained.
EXPIRY_CUTOFF = TableSpec("expiry_cutoff", {"before": TIME_TYPE})


def _to_summary_rows(readings: DataFrame) -> DataFrame:
    """Convert each reading to a summary row with a count of one."""
    return readings.select(
        "city",
        utc_date("event_time").alias("event_date"),
        lit(1).alias("readings"),
        to_hundredths("temperature").alias("hundredths"),
        col("temperature").alias("min_temperature"),
        col("temperature").alias("max_temperature"),
    )


def _summary_aggregates() -> list[Column]:
    return [
        F.sum("readings").alias("readings"),
        F.sum("hundredths").alias("hundredths"),
        F.min("min_temperature").alias("min_temperature"),
        F.max("max_temperature").alias("max_temperature"),
    ]


def is_expired(store: Store) -> Column:
    """Return a predicate for whether ``event_time`` is before the store's retention cutoff."""
    cutoff_table = store.table(EXPIRY_CUTOFF)
    if not cutoff_table.exists():
        return lit(False)
    return col("event_time") < time_literal(cutoff_table.read().first().before)


def expire_readings(store: Store, cutoff: datetime) -> None:
    """Roll up readings before ``cutoff`` into one summary per city and UTC date, then delete them.

    All-time averages still include them. Only files containing expired readings are rewritten, and
    that rewrite commits the new summaries. The cutoff is persisted first so that other jobs never
    treat an expired reading as missing.
    """
    log_table, cutoff_table = map(store.parquet_table, (READINGS, EXPIRY_CUTOFF))
    latest_cutoff = greatest(F.max("before"), time_literal(cutoff)).alias("before")
    cutoff_table.replace(cutoff_table.read().agg(latest_cutoff), "expired")
    is_before_cutoff = col("event_time") < time_literal(cutoff)
    if not (files := log_table.files_with(is_before_cutoff)):
        return
    readings = log_table.read_files(files)
    label = f"expired-{uuid.uuid4().hex}"
    summaries = (
        _to_summary_rows(readings.filter(is_before_cutoff))
        .unionByName(store.expired_days(log_table))
        .groupBy(*EXPIRED_DAYS.key)
        .agg(*_summary_aggregates())
    )
    store.parquet_table(EXPIRED_DAYS).replace(summaries, label)
    log_table.rewrite(
        files, readings.filter(~is_before_cutoff), label, changes_totals=False
    )


def compute_all_time_stats(store: Store) -> DataFrame:
    """Compute each city's min, max and mean across expired summaries and retained readings."""
    log_table = store.table(READINGS)
    is_rollup = col("folded")
    return (
        store.expired_days(log_table)
        .withColumn("folded", lit(True))
        .unionByName(
            _to_summary_rows(log_table.read()).withColumn("folded", lit(False))
        )
        .groupBy("city")
        .agg(
            count_if(is_rollup).alias("summary_days"),
            count_if(~is_rollup).alias("kept_readings"),
            *_summary_aggregates(),
        )
        .select(
            "city",
            "summary_days",
            expr("readings - kept_readings").alias("folded_readings"),
            "kept_readings",
            "min_temperature",
            "max_temperature",
            average_of_totals(),
        )
    )


def compact_batches(store: Store, spec: TableSpec) -> None:
    """Compact all of a table's small micro-batches into one part with appropriately sized files.

    A running stream does this automatically, a few batches at a time. Large parts are skipped.
    """
    table = store.parquet_table(spec)
    parts = table.small_batches()
    if spec in SERVING_TABLES:
        # Exclude interrupted batches; compacting them would expose partial writes to readers.
        unfinished_labels = get_unfinished_batches(
            store.parquet_table(READINGS), store.table(METRICS)
        )
        parts = [part for part in parts if part.label not in unfinished_labels]
    table.merge(parts)


def list_obsolete_paths(store: Store) -> list[str]:
    """List the directories and files superseded by compactions, rewrites and newer snapshots.

    Nothing is deleted here. The paths are safe to delete once all readers that started before those
    writes have finished. Each table's latest batch is excluded, since a restart may need it.
    """
    paths = []
    # The log determines which version of the summaries is current, so retain all versions.
    for table_name in sorted(
        set(Folder(store.spark, store.folder).names()) - {EXPIRED_DAYS.name}
    ):
        table = store.parquet_table(TableSpec(table_name, {}))
        committed_parts = list(table.finished_writes())
        active_parts = [
            part for part in table.live_parts() if part.number != HISTORY_PART_NUMBER
        ]
        retained_part_numbers = {
            part.number
            for part in active_parts
            + [part for part in committed_parts if part.is_batch][:1]
        }
        paths += [
            table.path_of(part)
            for part in committed_parts
            if part.number not in retained_part_numbers
        ]
        paths += [
            f"{table.path_of(part)}/{file}"
            for part in active_parts
            for file in part.dropped
        ]
    return sorted(paths)
