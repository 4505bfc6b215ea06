"""Registry of named streaming views and their inputs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from thermotide.operators.codec import decode_readings, with_event_time
from thermotide.schemas import (
    ALERTS,
    CITY_CATALOG,
    READINGS,
    SENSOR_READINGS,
    TableSpec,
    to_ddl,
)
from thermotide.settings import AlertLimits, Settings, StreamSettings
from thermotide.sources.frames import read_table, stream_files, stream_table, table_path
from thermotide.sources.store import Store, open_store
from thermotide.sources.topics import Topic, open_topic
from thermotide.streaming import alerting, freshness, quarantine, totals, windows
from thermotide.streaming.ingest import validate_messages


@dataclass(frozen=True)
class _ViewInputs:
    topic: Topic
    store: Store
    stream: StreamSettings
    limits: AlertLimits
    data_dir: str

    def messages(self) -> DataFrame:
        return self.topic.subscribe(self.stream.checkpoint)

    def readings(self) -> DataFrame:
        return decode_readings(self.messages())

    def files(self, spec: TableSpec) -> DataFrame:
        return stream_table(self.store.spark, self.data_dir, spec)

    def deliveries(self) -> DataFrame:
        """Stream sensor files with no rate limit, to avoid splitting a delivery across triggers."""
        path = table_path(self.data_dir, SENSOR_READINGS)
        schema = to_ddl(SENSOR_READINGS.columns)
        return with_event_time(stream_files(self.store.spark, path, schema))

    def catalog(self) -> DataFrame:
        return read_table(self.store.spark, self.data_dir, CITY_CATALOG)

    def history(self) -> DataFrame:
        return self.store.read(READINGS)


VIEWS: dict[str, Callable[[_ViewInputs], StreamingQuery]] = {
    # Views over the topic.
    "quarantine": lambda ctx: quarantine.start_quarantine(
        ctx.messages(), ctx.store, ctx.stream
    ),
    "unique-readings": lambda ctx: quarantine.start_dropping_resends(
        ctx.messages(), ctx.store, ctx.stream
    ),
    "alerts": lambda ctx: alerting.start_alerts(
        validate_messages(ctx.messages()), ctx.store, ctx.stream, ctx.limits
    ),
    "hourly": lambda ctx: windows.start_hourly_table(
        ctx.readings(), ctx.store, ctx.stream
    ),
    "alert-rates": lambda ctx: windows.start_alert_rates(
        ctx.readings(), ctx.catalog(), ctx.store, ctx.stream, limits=ctx.limits
    ),
    "busiest-cities": lambda ctx: totals.start_frequent_cities(
        ctx.readings(), ctx.store, ctx.stream
    ),
    # Views over numbered deliveries of sensor readings.
    "batch-counts": lambda ctx: totals.start_batch_counts(
        ctx.deliveries(), ctx.store, ctx.stream, ctx.limits
    ),
    "running-averages": lambda ctx: totals.start_running_averages(
        ctx.deliveries(), ctx.history(), ctx.store, ctx.stream
    ),
    "cards": lambda ctx: totals.start_live_cards(
        ctx.deliveries(), ctx.store, ctx.stream, ctx.limits
    ),
    "current-conditions": lambda ctx: freshness.start_current_conditions(
        ctx.deliveries(), ctx.store, ctx.stream, ctx.limits
    ),
    "final-hours": lambda ctx: windows.start_final_hours(
        ctx.deliveries(), ctx.store, ctx.stream
    ),
    "late-readings": lambda ctx: freshness.start_late_split(
        ctx.deliveries(), ctx.store, ctx.stream
    ),
    "silent-cities": lambda ctx: freshness.start_silence_notices(
        ctx.deliveries(), ctx.catalog(), ctx.store, ctx.stream
    ),
    "baseline-anomalies": lambda ctx: alerting.start_baseline_anomalies(
        ctx.deliveries(), ctx.history(), ctx.store, ctx.stream
    ),
    # Views over exports of the alert table and the readings log.
    "incidents": lambda ctx: alerting.start_incidents(
        ctx.files(ALERTS), ctx.store, ctx.stream
    ),
    "recoveries": lambda ctx: alerting.start_recoveries(
        ctx.files(ALERTS), ctx.files(READINGS), ctx.store, ctx.stream, limits=ctx.limits
    ),
}


def start_view(
    spark: SparkSession, name: str, settings: Settings, data_dir: str | None = None
) -> StreamingQuery:
    """Start or resume the named view from ``VIEWS``, writing its tables to the store.

    ``data_dir`` contains the catalog and the tables read as file streams. It defaults to the
    store's directory.
    """
    topic = open_topic(spark, settings.topic)
    store = open_store(spark, settings.store)
    stream_settings = settings.stream.for_job(name)
    return VIEWS[name](
        _ViewInputs(
            topic, store, stream_settings, settings.limits, data_dir or store.folder
        )
    )
