"""Streaming aggregations over event-time windows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, expr, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from thermotide.functions.temperature import is_extreme
from thermotide.functions.time import (
    HOUR,
    epoch_hour,
    hour_start,
    timedelta_to_micros,
    to_micros,
)
from thermotide.operators.days import collect_epoch_days
from thermotide.operators.summaries import with_territory
from thermotide.operators.validation import filter_valid_readings
from thermotide.schemas import TIME_TYPE, TableSpec
from thermotide.settings import DEFAULT_LIMITS, AlertLimits, StreamSettings
from thermotide.sources.frames import persisted
from thermotide.sources.keyed_table import KeyedTable
from thermotide.sources.store import Store
from thermotide.streaming.batches import Batch, for_each_batch, split_by_delivery

_CITY_HOUR_COLUMNS = {"city": "string", "hour_start": TIME_TYPE, "readings": "bigint"}

HOURLY_READINGS = TableSpec(
    "hourly_readings",
    _CITY_HOUR_COLUMNS
    | dict.fromkeys(
        ("min_temperature", "max_temperature", "avg_temperature"), "double"
    ),
    key=("city", "hour_start"),
    dated_by="hour_start",
)

FINAL_HOURS = TableSpec(
    "final_hours", _CITY_HOUR_COLUMNS | {"avg_temperature": "double"}
)

# State for open hourly windows, including each window's latest delivery ID and maximum event time.
OPEN_HOURS = TableSpec(
    "open_hours",
    _CITY_HOUR_COLUMNS
    | {"sum": "double", "batch_id": "bigint", "newest_micros": "bigint"},
)

ALERT_RATES = TableSpec(
    "alert_rates",
    {
        "territory": "string",
        "window_start": TIME_TYPE,
        "readings": "bigint",
        "alerts": "bigint",
        "alert_share": "double",
    },
    key=("territory", "window_start"),
    dated_by="window_start",
)


def _upsert_aggregates(
    table: KeyedTable, updates_df: DataFrame, batch_label: str, *merge_exprs: Column
) -> None:
    """Upsert a batch's aggregates, merging them with existing rows by key using ``merge_exprs``.

    Only the days present in the batch are read, so the cost does not grow with table size.
    """
    if table.holds(batch_label):
        return
    if not table.exists():
        table.upsert(updates_df, batch_label)
        return
    key_columns = list(table.spec.key)
    with persisted(updates_df):
        existing_df = table.read(
            collect_epoch_days(updates_df, table.spec.dated_by)
        ).join(updates_df, key_columns, "semi")
        table.upsert(
            updates_df.unionByName(existing_df).groupBy(key_columns).agg(*merge_exprs),
            batch_label,
        )


def start_hourly_table(
    readings_df: DataFrame, store: Store, settings: StreamSettings
) -> StreamingQuery:
    """Start a query that upserts temperature aggregates per city and UTC hour.

    Late readings are always included. The query is stateless; running aggregates are stored in the
    target table.
    """
    table = store.keyed_table(HOURLY_READINGS)
    hour_start_expr = hour_start(epoch_hour("event_time")).alias("hour_start")
    agg_exprs = [
        count("*").alias("readings"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        avg("temperature").alias("avg_temperature"),
    ]
    merge_exprs = [
        F.sum("readings").alias("readings"),
        F.min("min_temperature").alias("min_temperature"),
        F.max("max_temperature").alias("max_temperature"),
        expr("sum(avg_temperature * readings) / sum(readings) AS avg_temperature"),
    ]

    def process_batch(batch: Batch) -> None:
        updates_df = batch.rows.groupBy("city", "hour_start").agg(*agg_exprs)
        _upsert_aggregates(table, updates_df, batch.label, *merge_exprs)

    stream_df = filter_valid_readings(readings_df).select(
        "city", hour_start_expr, "temperature"
    )
    return for_each_batch(stream_df, process_batch, settings)


def start_final_hours(
    readings_df: DataFrame,
    store: Store,
    settings: StreamSettings,
    allowed_lateness: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Start a query that appends each city's hourly aggregate once, when its window closes.

    A window closes when the maximum event time reaches the window end plus ``allowed_lateness``.
    The maximum is taken over completed deliveries, so results do not depend on the number of
    deliveries per trigger. Readings whose window closed before their delivery began are dropped.
    The state table holds only open windows. A delivery that is split across micro-batches or
    arrives out of order fails the query, since on-time readings would otherwise be dropped as late.
    """
    final_table, state_table = store.table(FINAL_HOURS), store.table(OPEN_HOURS)
    sum_exprs = [F.sum(name).alias(name) for name in ("readings", "sum")]
    max_exprs = [F.max(name).alias(name) for name in ("batch_id", "newest_micros")]
    last_delivery_id, max_event_micros = state_table.read().agg(*max_exprs).first()

    def is_window_closed(as_of_micros: int | None) -> Column:
        closes_at = to_micros("hour_start") + (
            HOUR + timedelta_to_micros(allowed_lateness)
        )
        return lit(False) if as_of_micros is None else closes_at <= as_of_micros

    def process_delivery(batch: Batch) -> None:
        nonlocal last_delivery_id, max_event_micros
        if state_table.holds(batch.label):
            return
        if last_delivery_id is not None and batch.id <= last_delivery_id:
            raise ValueError(
                f"rows of delivery {batch.id} came after delivery {last_delivery_id} ended"
            )
        combined_df = batch.rows.filter(
            ~is_window_closed(max_event_micros)
        ).unionByName(state_table.read())
        with persisted(
            combined_df.groupBy("city", "hour_start").agg(*sum_exprs, *max_exprs)
        ) as hourly_df:
            last_delivery_id, max_event_micros = hourly_df.agg(*max_exprs).first()
            hourly_avg_df = hourly_df.withColumn(
                "avg_temperature", expr("sum / readings")
            )
            final_table.append_batch(
                hourly_avg_df.filter(is_window_closed(max_event_micros)), batch.label
            )
            state_table.replace(
                hourly_df.filter(~is_window_closed(max_event_micros)), batch.label
            )

    stream_df = filter_valid_readings(readings_df).select(
        "city",
        hour_start(epoch_hour("event_time")).alias("hour_start"),
        lit(1).alias("readings"),
        col("temperature").alias("sum"),
        "batch_id",
        to_micros("event_time").alias("newest_micros"),
    )
    return for_each_batch(stream_df, split_by_delivery(process_delivery), settings)


def start_alert_rates(
    readings_df: DataFrame,
    catalog_df: DataFrame,
    store: Store,
    settings: StreamSettings,
    window_hours: int = 6,
    limits: AlertLimits = DEFAULT_LIMITS,
) -> StreamingQuery:
    """Start a query that upserts the share of extreme readings per territory and sliding window.

    Windows are ``window_hours`` long and slide by one hour. Each batch is pre-aggregated by city
    and hour before the catalog join, then by territory and hour before being exploded into
    overlapping windows. The resulting counts are added to those in the target table.
    """
    table = store.keyed_table(ALERT_RATES)
    sum_exprs = [F.sum("readings").alias("readings"), F.sum("alerts").alias("alerts")]
    alert_share_expr = (F.sum("alerts") / F.sum("readings")).alias("alert_share")
    stream_df = filter_valid_readings(readings_df).select(
        "city",
        epoch_hour("event_time").alias("hour"),
        lit(1).alias("readings"),
        is_extreme("temperature", limits).cast("int").alias("alerts"),
    )

    def process_batch(batch: Batch) -> None:
        updates_df = (
            with_territory(
                batch.rows.groupBy("city", "hour").agg(*sum_exprs), catalog_df
            )
            .groupBy("territory", "hour")
            .agg(*sum_exprs)
            .withColumn(
                "first", explode(sequence(col("hour") - (window_hours - 1), "hour"))
            )
            .groupBy("territory", hour_start("first").alias("window_start"))
            .agg(*sum_exprs, alert_share_expr)
        )
        _upsert_aggregates(table, updates_df, batch.label, *sum_exprs, alert_share_expr)

    return for_each_batch(stream_df, process_batch, settings)
