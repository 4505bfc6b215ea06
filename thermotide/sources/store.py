"""Storage for the readings log, alerts, city averages and auxiliary tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import accumulate, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from thermotide.schemas import (
    ALERTS,
    CITY_TOTALS,
    EXPIRED_DAYS,
    METRICS,
    READINGS,
    SERVING_TABLES,
    TableSpec,
)
from thermotide.settings import DEFAULT_KEEP_MINUTES, DatabaseSettings, StoreSettings
from thermotide.sources.database import Database, DatabaseTable
from thermotide.sources.dated_table import DatePartitionedTable
from thermotide.sources.files import Folder
from thermotide.sources.frames import materialize, create_local_dataframe, table_path
from thermotide.sources.keyed_table import KeyedTable
from thermotide.sources.parquet_table import ParquetTable
from thermotide.sources.parts import BATCH_LABEL_PREFIX, Part
from thermotide.sources.snapshot import Snapshot, prune_old_rows

Table = ParquetTable | DatabaseTable

# Enough batches to fill the dashboard's lists.
RECENT_BATCHES = 30

_LOG_VERSION_LABEL_PREFIX = "log-"
_SNAPSHOT_ATTEMPTS = 10


def make_log_version_label(log_version: int) -> str:
    """Return the write label for a table derived from the given log version."""
    return f"{_LOG_VERSION_LABEL_PREFIX}{log_version}"


def get_source_log_version(table: Table) -> int | None:
    """Return the log version that ``table`` was last derived from, if any."""
    label = table.newest_label(_LOG_VERSION_LABEL_PREFIX)
    return None if label is None else int(label.removeprefix(_LOG_VERSION_LABEL_PREFIX))


def get_unfinished_batches(log: ParquetTable, metrics: Table) -> set[str]:
    """Return the labels of logged batches that are not yet included in the metrics."""
    log_version = get_source_log_version(metrics) or 0
    return {
        part.label
        for part in log.live_parts()
        if part.is_batch and part.number > log_version
    }


class Store:
    """A collection of Parquet tables under one folder.

    Each table is seeded from ``<name>.parquet`` in ``history``, if present. ``history`` defaults
    to the store's own folder, so a folder of exported tables can be opened as a store.
    It may also be a mapping from table names to Parquet paths. Raises ``FileNotFoundError`` if
    ``history`` is given but does not exist.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: str | Mapping[str, str] | None = None,
        keep_minutes: float = DEFAULT_KEEP_MINUTES,
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._history = history or folder
        self._keep_minutes = keep_minutes
        if isinstance(history, str):
            found = any(
                name.endswith(".parquet") for name in Folder(spark, history).names()
            )
        else:
            found = all(
                Folder(spark, path).exists() for path in (history or {}).values()
            )
        if not found:
            raise FileNotFoundError(f"there are no exported tables in {history}")

    def path(self, spec: TableSpec) -> str:
        return f"{self.folder}/{spec.name}"

    def table(self, spec: TableSpec) -> Table:
        return self.parquet_table(spec)

    def parquet_table(self, spec: TableSpec) -> ParquetTable:
        history = self._history
        path = (
            table_path(history, spec)
            if isinstance(history, str)
            else history.get(spec.name)
        )
        return ParquetTable(self.spark, self.path(spec), spec, path, self._keep_minutes)

    def keyed_table(self, spec: TableSpec) -> KeyedTable:
        return KeyedTable(self.spark, self.path(spec), spec, self._keep_minutes)

    def dated_table(self, spec: TableSpec) -> DatePartitionedTable:
        return DatePartitionedTable(self.spark, self.path(spec), spec)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table's declared columns. A missing table reads as empty; other errors raise."""
        return self.table(spec).read().select(*spec.columns)

    def create(self) -> None:
        """Create any missing serving tables."""
        for spec in SERVING_TABLES:
            self.table(spec).create()

    def highest_id(self) -> int:
        """Return the highest id ever assigned to a reading or alert, including deleted rows."""
        return max(self.table(spec).highest_id() for spec in (READINGS, ALERTS))

    def expired_days(self, log: Table) -> DataFrame:
        """Return the daily summaries of readings that have expired from ``log``.

        A summary version takes effect only once the log commits the write with the same label,
        which deletes those readings. This prevents double counting if a job stops in between.
        """
        summaries = self.parquet_table(EXPIRED_DAYS)
        committed_parts = (
            part for part in summaries.finished_writes() if log.holds(part.label)
        )
        return summaries.read(islice(committed_parts, 1))

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the serving tables, excluding batches not yet in the metrics."""
        for _ in range(_SNAPSHOT_ATTEMPTS):
            metrics = self.table(METRICS)
            version = metrics.version
            snapshot = self._snapshot_at(metrics)
            if self.table(METRICS).version == version:
                return snapshot
        raise TimeoutError(
            "batches keep finishing faster than the store's tables can be opened"
        )

    def _snapshot_at(self, metrics: ParquetTable) -> Snapshot:
        # Open tables in reverse write order so any batch visible in one is visible in the next.
        alerts, log = map(self.parquet_table, (ALERTS, READINGS))
        pending_labels = get_unfinished_batches(log, metrics)
        log_parts, alert_parts = (
            [part for part in table.live_parts() if part.label not in pending_labels]
            for table in (log, alerts)
        )
        log_df = log.read(log_parts).select(*READINGS.columns)
        alerts_df = alerts.read(alert_parts)
        return Snapshot(
            log_df,
            alerts_df,
            metrics.read(),
            partial(self._log_size, log, log_df, get_source_log_version(metrics)),
            partial(_get_latest_candidates, log, log_parts, log_df),
            partial(_get_latest_candidates, alerts, alert_parts, alerts_df),
        )

    def _log_size(
        self, log: ParquetTable, log_df: DataFrame, log_version: int | None
    ) -> DataFrame:
        """Return reading counts from city totals if they match the snapshot, else count the log."""
        if log_version is not None:
            totals = self.parquet_table(CITY_TOTALS)
            appends = log.appends_since(log_version)
            only_pending_batches = appends is not None and all(
                part.is_batch for part in appends
            )
            if only_pending_batches and get_source_log_version(totals) == log_version:
                expired_df = self.expired_days(log).select(-col("readings"))
                return totals.read().select("readings").union(expired_df)
        return log_df.agg(F.count("*").alias("readings"))


def _get_latest_candidates(
    table: ParquetTable, parts: Sequence[Part], rows: DataFrame, count: int
) -> DataFrame:
    batch_parts = [part for part in reversed(parts) if part.batches]
    newer_batch_counts = accumulate((part.batches for part in batch_parts), initial=0)
    recent = [
        part for part, n in zip(batch_parts, newer_batch_counts) if n < RECENT_BATCHES
    ]
    return (
        prune_old_rows(rows, table.read(recent), count)
        if 0 < len(recent) < len(parts)
        else rows
    )


class DatabaseStore(Store):
    """A store with serving tables in a relational database and auxiliary tables in a folder."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: DatabaseSettings,
        keep_minutes: float = DEFAULT_KEEP_MINUTES,
    ):
        super().__init__(spark, folder, keep_minutes=keep_minutes)
        self.database = Database(spark, settings)

    def table(self, spec: TableSpec) -> Table:
        return (
            DatabaseTable(self.database, spec)
            if spec in SERVING_TABLES
            else super().table(spec)
        )

    def parquet_table(self, spec: TableSpec) -> ParquetTable:
        if spec in SERVING_TABLES:
            raise TypeError(
                f"this job rewrites Parquet files, but {spec.name} is in a database"
            )
        return super().parquet_table(spec)

    def _snapshot_at(self, metrics: DatabaseTable) -> Snapshot:
        """Build a snapshot with the log and alerts bounded by the last id the metrics cover.

        Counts and latest-row queries are pushed down to the database. The metrics (one row per
        city) are materialized eagerly because the next batch overwrites them.
        """
        log, alerts = map(self.table, (READINGS, ALERTS))
        metrics_df = materialize(metrics.read())
        log_version = get_source_log_version(metrics) or 0
        last_id = self.highest_id()
        if (
            first_pending_id := log.first_id_since(log_version, BATCH_LABEL_PREFIX)
        ) is not None:
            last_id = min(last_id, first_pending_id - 1)
        return Snapshot(
            log.read(last_id=last_id),
            alerts.read(last_id=last_id),
            metrics_df,
            lambda: create_local_dataframe(
                self.spark, [[log.count(last_id)]], {"readings": "bigint"}
            ),
            partial(log.newest, last_id=last_id),
            partial(alerts.newest, last_id=last_id),
        )


def open_store(spark: SparkSession, settings: StoreSettings) -> Store:
    if settings.database is None:
        return Store(spark, settings.folder, settings.history, settings.keep_minutes)
    if settings.history is not None:
        raise ValueError("a database cannot read history in place; load it instead")
    return DatabaseStore(
        spark, settings.folder, settings.database, settings.keep_minutes
    )
