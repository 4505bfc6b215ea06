"""Record per-trigger throughput, duration and backlog metrics for the ingest query."""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable
from datetime import datetime
from typing import Any

from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from thermotide.schemas import TIME_TYPE, TableSpec
from thermotide.settings import DEFAULT_TRIGGER_SECONDS
from thermotide.sources.frames import create_local_dataframe
from thermotide.sources.store import Store
from thermotide.streaming.batches import make_batch_label
from thermotide.streaming.ingest import OBSERVATION_NAME

STREAM_HEALTH = TableSpec(
    "stream_health",
    {
        "query_id": "string",
        "batch_id": "bigint",
        "triggered_at": TIME_TYPE,
        "input_rows": "bigint",
        "rows_so_far": "bigint",
        "backlog_rows": "bigint",
        "log_rows": "bigint",
        "input_rows_per_second": "double",
        "processed_rows_per_second": "double",
        "duration_seconds": "double",
        "write_seconds": "double",
        "keeps_up": "boolean",
    },
)


def get_offset_lag(progress: dict[str, Any]) -> int | None:
    """Return the total Kafka offset lag after a trigger, or None for other sources."""
    lags = [
        latest_offset - source["endOffset"][topic].get(partition, 0)
        for source in progress["sources"]
        if source["description"].startswith("Kafka") and source.get("latestOffset")
        for topic, partitions in source["latestOffset"].items()
        for partition, latest_offset in partitions.items()
    ]
    return sum(lags) if lags else None


class _ProgressListener(StreamingQueryListener):
    """Buffers all of the session's progress reports in ``waiting`` until they are consumed."""

    def __init__(self) -> None:
        self.waiting: deque[str] = deque()

    def onQueryStarted(self, event) -> None:
        """Ignore query start events."""

    def onQueryProgress(self, event) -> None:
        self.waiting.append(event.progress.json)

    def onQueryTerminated(self, event) -> None:
        """Ignore query termination events."""


class HealthRecorder:
    """Writes one row to ``stream_health`` per trigger with input.

    Use as a context manager and start the ingest query inside the ``with`` block.

    ``log_rows`` is the log's row count after the trigger, and ``backlog_rows`` is the number of
    messages still unprocessed at that point. Kafka sources report their own backlog. File sources
    need ``delivered_by``, which returns the number of messages that had reached the topic by a
    given time in epoch seconds.
    """

    def __init__(
        self,
        store: Store,
        trigger_seconds: float = DEFAULT_TRIGGER_SECONDS,
        delivered_by: Callable[[float], int] | None = None,
    ):
        self._store = store
        self._table = store.table(STREAM_HEALTH)
        self._trigger_seconds = trigger_seconds
        self._delivered_by = delivered_by
        self._reports = _ProgressListener()
        self._last_batch: int | None = None
        self._rows_so_far = 0
        self._log_rows = (
            store.snapshot().log_size().agg(F.sum("readings")).first()[0] or 0
        )

    def __enter__(self) -> HealthRecorder:
        self._store.spark.streams.addListener(self._reports)
        return self

    def __exit__(self, *error: object) -> None:
        self._store.spark.streams.removeListener(self._reports)

    def record(self, query: StreamingQuery) -> None:
        """Append metrics for all triggers completed since the last call."""
        if self._last_batch is None:
            self._last_batch, self._rows_so_far = (
                self._table.read()
                .filter(col("query_id") == query.id)
                .selectExpr(
                    "coalesce(max(batch_id), -1)", "coalesce(max(rows_so_far), 0)"
                )
                .first()
            )
        # The listener is notified asynchronously, so read the latest reports from the query.
        json_reports, queue = [
            progress.json for progress in query.recentProgress
        ], self._reports.waiting
        json_reports += [queue.popleft() for _ in range(len(queue))]
        new_reports = {
            report["batchId"]: report
            for report in map(json.loads, json_reports)
            if report["id"] == query.id and "addBatch" in report["durationMs"]
            if report["batchId"] > self._last_batch
        }
        if new_reports:
            rows = [
                self._take(new_reports[batch_id]) for batch_id in sorted(new_reports)
            ]
            health_df = create_local_dataframe(
                self._table.spark, rows, STREAM_HEALTH.columns
            )
            self._table.append_batch(
                health_df.coalesce(1), make_batch_label(query.id, self._last_batch)
            )

    def _take(self, report: dict[str, Any]) -> tuple:
        self._last_batch = report["batchId"]
        self._rows_so_far += report["numInputRows"]
        self._log_rows += (
            report.get("observedMetrics", {})
            .get(OBSERVATION_NAME, {})
            .get("readings", 0)
        )
        triggered_at = datetime.fromisoformat(report["timestamp"])
        duration_seconds = report["durationMs"]["triggerExecution"] / 1000
        backlog = get_offset_lag(report)
        if backlog is None and self._delivered_by:
            backlog = (
                self._delivered_by(triggered_at.timestamp() + duration_seconds)
                - self._rows_so_far
            )
        return (
            report["id"],
            report["batchId"],
            triggered_at.replace(tzinfo=None),
            report["numInputRows"],
            self._rows_so_far,
            backlog,
            self._log_rows,
            float(report.get("inputRowsPerSecond", 0)),
            float(report.get("processedRowsPerSecond", 0)),
            duration_seconds,
            report["durationMs"]["addBatch"] / 1000,
            duration_seconds <= self._trigger_seconds,
        )
