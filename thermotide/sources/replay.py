"""Replay a stored table as a live file stream, one batch per trigger."""

from __future__ import annotations

import time
from collections import deque

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, percentile_approx, size
from pyspark.sql.streaming import StreamingQuery

from thermotide.sources.files import Folder
from thermotide.sources.frames import stream_files

_FILES_PER_CORE = 10
_MIN_FILE_ROWS = 12_000


class Replay:
    """Stages rows by ``batch_id`` and moves the batches to ``inbox`` in ascending order.

    Staging is a single write with no shuffle. Each batch is split into many files so that every
    micro-batch uses the whole cluster. Requires a file system with atomic directory renames.
    """

    def __init__(self, rows: DataFrame, folder: str):
        self._spark = rows.sparkSession
        self._schema = rows.schema.toDDL()
        self._folder = Folder(self._spark, folder)
        self.inbox = self._folder.claim("inbox")
        staging_path = self._folder.claim("waiting")
        Folder(self._spark, self.inbox).create()
        num_files = _FILES_PER_CORE * self._spark.sparkContext.defaultParallelism
        self._sizes: dict[int, int] = dict(rows.groupBy("batch_id").count().collect())
        self._delivered_at: dict[int, float] = {}
        rows_per_file = max(_MIN_FILE_ROWS, sum(self._sizes.values()) // num_files)
        (
            rows.withColumn("delivery", col("batch_id"))
            .write.option("maxRecordsPerFile", rows_per_file)
            .partitionBy("delivery")
            .parquet(staging_path)
        )
        self.waiting = deque(sorted(self._sizes))

    @classmethod
    def of_topic(cls, messages_df: DataFrame, num_batches: int, folder: str) -> Replay:
        """Replay each topic partition's messages in offset order, in roughly equal batches."""
        quantiles = [i / num_batches for i in range(1, num_batches + 1)]
        # One row per topic partition, so it is small enough to broadcast.
        end_offsets_df = messages_df.groupBy("msg_partition").agg(
            percentile_approx("msg_offset", quantiles, 1000).alias("ends")
        )
        batch_id = size(
            F.filter("ends", lambda end_offset: end_offset < col("msg_offset"))
        )
        batched_df = messages_df.join(
            broadcast(end_offsets_df), "msg_partition"
        ).select(*messages_df.columns, batch_id.alias("batch_id"))
        return cls(batched_df, folder)

    def stream(self) -> DataFrame:
        return stream_files(self._spark, self.inbox, self._schema)

    def deliver(self) -> None:
        """Make the next batch visible to the stream."""
        batch_id = self.waiting.popleft()
        self._delivered_at[batch_id] = time.time()
        self._folder.rename(
            f"waiting/delivery={batch_id}", f"inbox/delivery-{batch_id}"
        )

    def delivered_by(self, as_of: float) -> int:
        """Return the number of rows delivered as of the given time, in epoch seconds."""
        return sum(
            self._sizes[batch]
            for batch, ts in self._delivered_at.items()
            if ts <= as_of
        )

    def feed(self, query: StreamingQuery, max_batches: int | None = None) -> None:
        """Process pending batches one at a time, up to ``max_batches``, then stop the query."""
        count = (
            len(self.waiting)
            if max_batches is None
            else min(max_batches, len(self.waiting))
        )
        try:
            query.processAllAvailable()
            for _ in range(count):
                self.deliver()
                query.processAllAvailable()
        finally:
            query.stop()

    def pace(self, query: StreamingQuery, interval_seconds: float) -> None:
        """Deliver batches at a fixed interval with no backpressure, then stop the query."""
        try:
            while self.waiting:
                self.deliver()
                time.sleep(interval_seconds)
            query.processAllAvailable()
        finally:
            query.stop()
