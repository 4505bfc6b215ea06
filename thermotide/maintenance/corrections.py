"""Merge updates and deletes into the reading log."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from thermotide.functions.time import utc_now
from thermotide.schemas import CORRECTIONS, READINGS, TableSpec
from thermotide.sources.files import materialize
from thermotide.sources.frames import create_local_dataframe
from thermotide.sources.parquet_table import get_distinct_files
from thermotide.sources.store import Store
from thermotide.streaming.averages import Averages

# Original versions of updated and deleted readings.
CORRECTED_ORIGINALS = TableSpec("corrected_originals", READINGS.columns)

# No id sequence reaches this bound, so corrections at or above it are invalid and reserve no ids.
_ID_UPPER_BOUND = 1 << 62


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return each reading's latest complete correction: ``id``, ``is_removal``, ``new_temperature``."""
    correction = struct("issued_at", "correction_id", "is_removal", "temperature")
    return (
        corrections.filter("is_removal OR temperature IS NOT NULL")
        .groupBy(col("reading_id").alias("id"))
        .agg(F.max(correction).alias("last"))
        .selectExpr("id", "last.is_removal", "last.temperature AS new_temperature")
    )


def _apply_changes(readings: DataFrame, changes: DataFrame) -> DataFrame:
    return (
        readings.join(
            changes.select("id", "is_removal", "new_temperature"), "id", "left"
        )
        .filter("is_removal IS NOT TRUE")
        .withColumn("temperature", coalesce("new_temperature", "temperature"))
    )


def apply_corrections(store: Store, corrections: DataFrame) -> DataFrame:
    """Apply corrections to the log, refresh the averages and return the matched corrections.

    Ids are preserved, and only files containing a changed reading are rewritten. Corrections that
    are already applied cause no write. An id referenced by a correction is never assigned to a
    later reading, even if it is no longer in the log.
    """
    log_table, originals_table = map(
        store.parquet_table, (READINGS, CORRECTED_ORIGINALS)
    )
    averages = Averages(store, log_table)
    reading_id = col("reading_id")
    min_id, max_id, max_valid_id = corrections.agg(
        F.min(reading_id),
        F.max(reading_id),
        F.max(when(reading_id < _ID_UPPER_BOUND, reading_id)),
    ).first()
    log_table.reserve_ids(max_valid_id or 0)
    matched_df = materialize(
        log_table.read_with_files()
        # Unlike the join, this range filter enables data skipping based on file statistics.
        .filter(col("id").between(lit(min_id), lit(max_id)))
        .join(get_latest_corrections(corrections), "id")
        .select(*READINGS.columns, "new_temperature", "is_removal", "file"),
        "applied-corrections",
    )
    changes = matched_df.filter("is_removal OR new_temperature != temperature")
    if files := get_distinct_files(changes):
        originals_table.append(
            changes.join(originals_table.read(), "id", "anti"), uuid.uuid4().hex
        )
        previous_version = log_table.version
        previous_df = matched_df.filter(col("file").isin(files))
        log_table.rewrite(
            files, _apply_changes(log_table.read_files(files), changes), "corrected"
        )
        averages.follow_rewrite(
            previous_version,
            previous_df,
            _apply_changes(previous_df.select(*READINGS.columns), changes),
        )
    averages.catch_up()
    return matched_df.drop("file")


def remove_readings(store: Store, ids: Iterable[int]) -> DataFrame:
    """Delete a small number of readings by id using ``apply_corrections``."""
    removals = [
        (correction_id, reading_id, True, None, utc_now())
        for correction_id, reading_id in enumerate(ids)
    ]
    return apply_corrections(
        store, create_local_dataframe(store.spark, removals, CORRECTIONS.columns)
    )


def get_uncorrected_readings(store: Store) -> DataFrame:
    """Return the log with updated and deleted readings restored to their original versions."""
    log_df = store.read(READINGS)
    originals_table = store.table(CORRECTED_ORIGINALS)
    if not originals_table.exists():
        return log_df
    return log_df.join(originals_table.read(), "id", "anti").unionByName(
        originals_table.read()
    )
