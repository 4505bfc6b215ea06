"""Replay a topic and backfill the readings missing from the store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from thermotide.functions.temperature import to_stored_temperature
from thermotide.maintenance.corrections import get_uncorrected_readings
from thermotide.maintenance.retention import is_expired
from thermotide.operators.codec import decode_readings
from thermotide.operators.days import collect_epoch_days, overlaps_days
from thermotide.operators.lookup import salted_join
from thermotide.operators.validation import filter_valid_readings, validate_readings
from thermotide.schemas import POSITION_COLUMNS, TableSpec
from thermotide.settings import DEFAULT_LIMITS, AlertLimits
from thermotide.sources.files import materialize
from thermotide.sources.parts import BATCH_LABEL_PREFIX
from thermotide.sources.store import Store
from thermotide.streaming.batches import Batch
from thermotide.streaming.ingest import StoreWriter
from thermotide.streaming.quarantine import ACCEPTED_READINGS

BACKFILLED_MESSAGES = TableSpec("backfilled_messages", ACCEPTED_READINGS.columns)


def decode_replayed_readings(messages: DataFrame) -> DataFrame:
    """Return the positions and readings of valid messages, materialized to avoid decoding again."""
    return materialize(
        filter_valid_readings(decode_readings(messages)).select(
            *BACKFILLED_MESSAGES.columns
        ),
        "replayed-readings",
    )


def find_missing_readings(messages: DataFrame, log_df: DataFrame) -> DataFrame:
    """Return valid messages with no match in the log on city, event time and stored temperature.

    ``messages`` can be raw topic messages or the output of ``decode_replayed_readings``.
    """
    readings = (
        decode_replayed_readings(messages)
        if "msg_value" in messages.columns
        else messages
    )
    stored_temperature = to_stored_temperature("temperature").alias("stored")
    existing_keys = (
        log_df.filter(overlaps_days(collect_epoch_days(readings)))
        .select("city", "event_time", stored_temperature)
        .distinct()
    )
    missing_df = salted_join(
        readings.select("*", stored_temperature),
        existing_keys,
        existing_keys.columns,
        "anti",
    )
    return missing_df.select(*BACKFILLED_MESSAGES.columns)


def backfill(
    store: Store, messages: DataFrame, limits: AlertLimits = DEFAULT_LIMITS
) -> str:
    """Merge missing readings into the log, alerts and averages, and return the batch label.

    Readings that were corrected or deleted, or that predate the retention cutoff, are skipped.
    ``messages`` can be raw topic messages or the output of ``decode_replayed_readings``.

    Missing readings are staged in ``backfilled_messages`` first. If a run fails after writing to
    the log, the next run finds nothing missing but can still add the alerts from the staged batch.
    """
    staging_table = store.parquet_table(BACKFILLED_MESSAGES)
    write_batch = StoreWriter(store, limits)

    def merge_staged_batch(label: str) -> None:
        # Range-partition by offset so that rows can be numbered without further shuffles.
        validated_df = validate_readings(
            staging_table.read_label(label).repartitionByRange(*POSITION_COLUMNS)
        )
        write_batch(
            Batch(
                validated_df.withColumn("origin", col("msg_partition")),
                staging_table.version,
                label,
            )
        )

    if staging_table.exists():
        merge_staged_batch(staging_table.newest_label())
    label = f"{BATCH_LABEL_PREFIX}backfill-{staging_table.version + 1}"
    missing_df = find_missing_readings(messages, get_uncorrected_readings(store))
    staging_table.append(missing_df.filter(~is_expired(store)), label)
    merge_staged_batch(label)
    # Mark completion with an empty batch so that the next run has nothing to recover.
    staging_table.append(staging_table.read([]), f"{label}-merged")
    return label
