"""Helpers for starting streaming queries and composing micro-batch handlers."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from thermotide.session import SHUFFLE_PARTITIONS_KEY
from thermotide.settings import StreamSettings
from thermotide.sources.frames import persisted
from thermotide.sources.keyed_table import KeyedTable
from thermotide.sources.parts import BATCH_LABEL_PREFIX
from thermotide.sources.store import Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Batch:
    """The rows and metadata of one micro-batch.

    ``label`` is an idempotency key. It is stable when a batch is replayed after a restart, and
    unique across checkpoints, whose batch IDs all start at 0. Tables commit each label once, which
    turns Spark's at-least-once delivery into exactly-once results.
    """

    rows: DataFrame
    id: int
    label: str
    is_stopping: Callable[[], bool] = lambda: False


Handler = Callable[[Batch], None]


def make_batch_label(query_id: str, batch_id: int) -> str:
    return f"{BATCH_LABEL_PREFIX}{query_id}-{batch_id}"


def start_query(
    spark: SparkSession, writer: DataStreamWriter, settings: StreamSettings
) -> StreamingQuery:
    writer = writer.option("checkpointLocation", settings.checkpoint)
    if settings.drain:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{settings.trigger_seconds:.3f} seconds"
        )
    if settings.partitions is None:
        return writer.start()
    # A query copies the session config on start, so the original value can be restored afterwards.
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    spark.conf.set(SHUFFLE_PARTITIONS_KEY, settings.partitions)
    try:
        return writer.start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, original_partitions)


def for_each_batch(
    stream: DataFrame,
    handler: Handler,
    settings: StreamSettings,
    output_mode: str = "append",
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so it is stable across restarts.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if query_id is None:
            raise RuntimeError(
                "cannot tell which stream is running; leave PYSPARK_PIN_THREAD on"
            )

        def is_stopping() -> bool:
            query = stream.sparkSession.streams.get(query_id)
            return query is None or not query.isActive

        handler(
            Batch(batch_df, batch_id, make_batch_label(query_id, batch_id), is_stopping)
        )

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return start_query(stream.sparkSession, writer, settings)


def with_cached_batch(handler: Handler) -> Handler:
    """Cache each batch while the handler runs, so it is read and decoded only once."""

    def process_batch(batch: Batch) -> None:
        with persisted(batch.rows):
            handler(batch)

    return process_batch


def skip_empty(handler: Handler) -> Handler:
    """Wrap a handler to skip empty batches."""

    def process_batch(batch: Batch) -> None:
        if not batch.rows.isEmpty():
            handler(batch)

    return process_batch


def split_by_delivery(handler: Handler) -> Handler:
    """Split a batch by its ``batch_id`` column and process each delivery in ascending order.

    Deliveries must arrive complete and in order. A trigger that reads several at once, such as
    after a restart, then produces the same results as one trigger per delivery.
    """

    def process_batch(batch: Batch) -> None:
        for (delivery_id,) in sorted(
            batch.rows.select("batch_id").distinct().collect()
        ):
            delivery_df = batch.rows.filter(col("batch_id") == delivery_id)
            handler(
                replace(
                    batch,
                    rows=delivery_df,
                    id=delivery_id,
                    label=f"{batch.label}.{delivery_id}",
                )
            )

    return with_cached_batch(process_batch)


def isolate_failures(
    handler: Handler, on_failure: Callable[[Batch, Exception], None]
) -> Handler:
    """Report a failed batch to ``on_failure``, skip its remaining work and keep the query running."""

    def process_batch(batch: Batch) -> None:
        try:
            handler(batch)
        except Exception as error:
            if batch.is_stopping():
                # Stopping the query cancels its jobs. Re-raise so the batch is replayed, not lost.
                raise
            logger.error("skipping the rest of batch %d: %s", batch.id, error)
            on_failure(batch, error)

    return process_batch


def _make_sink(
    table: Table | KeyedTable, write: Callable[[DataFrame, str], None]
) -> Handler:
    def process_batch(batch: Batch) -> None:
        if table.holds(batch.label):
            # Force evaluation: a stateful query commits a batch's state only if its rows are computed.
            batch.rows.write.format("noop").mode("append").save()
        else:
            write(batch.rows, batch.label)

    return process_batch


def append_to(table: Table) -> Handler:
    """Return a handler that appends each batch idempotently."""
    return _make_sink(table, table.append_batch)


def upsert_into(table: KeyedTable) -> Handler:
    """Return a handler that upserts each batch idempotently, for aggregations in update mode."""
    return _make_sink(table, table.upsert)
