"""Main ingest job: stream readings into the log, the alert table and the all-time city averages.

Late and duplicate readings are logged like any others. Each batch is decoded once, and typically
only one partial sum per city and task is shuffled. Batch duration does not grow with the log, and
small batches are compacted incrementally, so the job can run unattended.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from thermotide.functions.time import utc_now
from thermotide.operators.alerts import COUNT_NAMES, count_columns, label_alerts
from thermotide.operators.codec import (
    decode_readings,
    serialize_payload,
    with_event_time,
)
from thermotide.operators.ids import (
    collect_run_stats,
    assign_ids_from_runs,
    number_rows_in_runs,
)
from thermotide.operators.validation import (
    is_accepted,
    to_storage_types,
    validate_readings,
)
from thermotide.schemas import (
    ALERTS,
    METRICS,
    POSITION_COLUMNS,
    READINGS,
    REJECTS,
    TIME_TYPE,
    TableSpec,
)
from thermotide.settings import DEFAULT_LIMITS, AlertLimits, Settings
from thermotide.sources.frames import create_local_dataframe, persisted
from thermotide.sources.store import Store, Table, open_store
from thermotide.sources.topics import open_topic
from thermotide.streaming.averages import Averages
from thermotide.streaming.batches import (
    Batch,
    Handler,
    for_each_batch,
    isolate_failures,
)

logger = logging.getLogger(__name__)

FAILED_BATCHES = TableSpec(
    "failed_batches", {"batch_id": "bigint", "error": "string", "failed_at": TIME_TYPE}
)

# Name of the observation that holds the count of valid ``readings`` in each progress report.
OBSERVATION_NAME = "ingest"

WriteListener = Callable[[Batch, TableSpec], None]


def validate_messages(messages: DataFrame) -> DataFrame:
    """Decode and validate a topic's messages for a ``StoreWriter``."""
    decoded_df = decode_readings(messages.select(*POSITION_COLUMNS, "msg_value"))
    # Keep the raw payload only for rejected rows to reduce the size of the cached batch.
    return validate_readings(decoded_df).withColumns(
        {
            "origin": col("msg_partition"),
            "msg_value": when(~is_accepted(), col("msg_value")),
        }
    )


def validate_sensor_files(readings: DataFrame) -> DataFrame:
    """Validate readings loaded directly from Parquet files for a ``StoreWriter``.

    These rows have no key, so the file path and row index replace the partition and offset.
    """
    with_metadata_df = readings.select(
        "*",
        col("epoch_seconds").alias("sent_time"),
        col("_metadata.file_path").alias("origin"),
        lit(None).cast("int").alias("msg_partition"),
        col("_metadata.row_index").alias("msg_offset"),
    )
    return (
        validate_readings(with_event_time(with_metadata_df))
        .withColumn(
            "msg_value", when(~is_accepted(), serialize_payload(col("sent_time")))
        )
        .drop("sent_time")
    )


class StoreWriter:
    """Writes a validated batch to the rejects, log, alerts and metrics tables, in that order.

    A table is written only if the batch has rows for it. On replay, only the missing writes are
    performed, and a batch already committed to the first three tables is not read at all.
    ``after_write`` is called after each table. Once the metrics include a batch, it is compacted
    with earlier batches when compaction is due.
    """

    def __init__(
        self,
        store: Store,
        limits: AlertLimits = DEFAULT_LIMITS,
        after_write: WriteListener | None = None,
    ):
        self._store = store
        self._limits = limits
        self._after_write = after_write or (lambda batch, spec: None)
        self._rejects, self._log, self._alerts = map(
            store.table, (REJECTS, READINGS, ALERTS)
        )
        self._averages = Averages(store, self._log)
        self._last_id: int | None = None
        self._counts = count_columns(limits)

    def __call__(self, batch: Batch) -> None:
        if all(
            table.holds(batch.label)
            for table in (self._rejects, self._log, self._alerts)
        ):
            self._rejects.merge_due()
            self._finish(batch)
            return
        with persisted(number_rows_in_runs(batch.rows, is_accepted())) as numbered_df:
            self._write(
                batch, numbered_df, collect_run_stats(numbered_df, *self._counts)
            )

    def _write(self, batch: Batch, df: DataFrame, run_stats: list[Row]) -> None:
        counts = {name: sum(run[name] for run in run_stats) for name in COUNT_NAMES}
        logger.info("batch %d: %s", batch.id, counts)
        if counts["rejected"]:
            self._append(self._rejects, df.filter(~is_accepted()), batch)
            self._rejects.merge_due()
        if not counts["readings"]:
            return
        is_new = not self._log.holds(batch.label)
        if (id_offset := self._id_before(batch, counts["readings"])) is not None:
            readings = assign_ids_from_runs(df, run_stats, id_offset)
            self._append(self._log, to_storage_types(readings), batch)
            if counts["heat_alerts"] or counts["freeze_alerts"]:
                alerts = label_alerts(readings, self._limits)
                self._append(self._alerts, to_storage_types(alerts), batch)
        self._finish(
            batch, to_storage_types(df.filter(is_accepted())) if is_new else None
        )

    def _finish(self, batch: Batch, new_readings: DataFrame | None = None) -> None:
        self._averages.catch_up(just_logged=new_readings)
        self._after_write(batch, METRICS)
        self._log.merge_due()
        self._alerts.merge_due()

    def _append(self, table: Table, df: DataFrame, batch: Batch) -> None:
        table.append(df, batch.label)
        self._after_write(batch, table.spec)

    def _id_before(self, batch: Batch, reading_count: int) -> int | None:
        """Return the ID preceding the batch's first ID, or None if already logged and compacted."""
        if self._log.holds(batch.label):
            # On replay, alerts must reuse the IDs already assigned to the logged readings.
            return self._log.read_label(batch.label).agg(F.min("id") - 1).first()[0]
        id_offset = self._store.highest_id() if self._last_id is None else self._last_id
        self._last_id = id_offset + reading_count
        return id_offset


def make_ingest_handler(
    store: Store,
    limits: AlertLimits = DEFAULT_LIMITS,
    on_error: str = "stop",
    after_write: WriteListener | None = None,
) -> Handler:
    """Create a ``StoreWriter`` handler with the given error policy.

    With ``"skip"``, a failed batch is recorded in ``failed_batches``. Its alerts may be lost, but
    any readings it already logged are included in the averages with the next batch.
    """
    writer = StoreWriter(store, limits, after_write)
    if on_error == "stop":
        return writer
    failures_table = store.table(FAILED_BATCHES)

    def record_failure(batch: Batch, error: Exception) -> None:
        row = (batch.id, f"{type(error).__name__}: {error}", utc_now())
        failures_table.append(
            create_local_dataframe(store.spark, [row], FAILED_BATCHES.columns),
            batch.label,
        )

    return isolate_failures(writer, record_failure)


def start_ingest(
    spark: SparkSession, settings: Settings, after_write: WriteListener | None = None
) -> StreamingQuery:
    """Start ingesting the topic into the store, or resume from the checkpoint."""
    stream_settings = settings.stream.for_job("ingest")
    messages = open_topic(spark, settings.topic).subscribe(stream_settings.checkpoint)
    store = open_store(spark, settings.store)
    handler = make_ingest_handler(
        store, settings.limits, stream_settings.on_error, after_write
    )
    validated_df = validate_messages(messages).observe(
        OBSERVATION_NAME, count_if(is_accepted()).alias("readings")
    )
    return for_each_batch(validated_df, handler, stream_settings)
