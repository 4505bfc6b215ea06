"""Monitor data freshness: current conditions, late readings and inactive cities."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, isnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from thermotide.functions.temperature import alert_type
from thermotide.functions.time import SECOND, timedelta_to_micros, to_micros
from thermotide.operators.validation import filter_valid_readings
from thermotide.schemas import TIME_TYPE, TableSpec
from thermotide.settings import DEFAULT_LIMITS, AlertLimits, StreamSettings
from thermotide.sources.store import Store
from thermotide.streaming.batches import (
    Batch,
    for_each_batch,
    split_by_delivery,
    upsert_into,
)

CURRENT_CONDITIONS = TableSpec(
    "current_conditions",
    {
        "city": "string",
        "event_time": TIME_TYPE,
        "batch_id": "bigint",
        "temperature": "double",
        "alert_type": "string",
    },
    key=("city",),
)

ON_TIME_READINGS = TableSpec(
    "on_time_readings",
    {
        "batch_id": "bigint",
        "city": "string",
        "temperature": "double",
        "event_time": TIME_TYPE,
    },
)

LATE_READINGS = TableSpec(
    "late_readings", {**ON_TIME_READINGS.columns, "seconds_behind": "double"}
)

LAST_SEEN = TableSpec(
    "last_seen", {"city": "string", "last_seen": TIME_TYPE}, key=("city",)
)

SILENCE_NOTICES = TableSpec(
    "silence_notices",
    {"batch_id": "bigint", **LAST_SEEN.columns, "silent_seconds": "double"},
)


def start_current_conditions(
    readings: DataFrame,
    store: Store,
    settings: StreamSettings,
    limits: AlertLimits = DEFAULT_LIMITS,
) -> StreamingQuery:
    """Upsert each city's latest reading and alert type. Streaming state is one row per city."""
    latest_readings = (
        filter_valid_readings(readings)
        .groupBy("city")
        .agg(F.max(struct("event_time", "batch_id", "temperature")).alias("newest"))
        .select(
            "city",
            "newest.*",
            alert_type("newest.temperature", limits).alias("alert_type"),
        )
    )
    table = store.keyed_table(CURRENT_CONDITIONS)
    return for_each_batch(latest_readings, upsert_into(table), settings, "update")


def start_late_split(
    readings: DataFrame,
    store: Store,
    settings: StreamSettings,
    allowed_lateness: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Route each valid reading to ``on_time_readings`` or ``late_readings``.

    A reading is late if it is more than ``allowed_lateness`` behind the maximum event time of all
    earlier deliveries. The reading that sets this maximum is always on time, so the maximum can be
    recovered from ``on_time_readings`` after a restart.
    """
    on_time_table, late_table = store.table(ON_TIME_READINGS), store.table(
        LATE_READINGS
    )
    event_micros = to_micros("event_time")
    max_event_micros: int | None = None

    def process_batch(batch: Batch) -> None:
        nonlocal max_event_micros
        if max_event_micros is None:
            max_event_micros = (
                on_time_table.read()
                .filter(col("batch_id") < batch.id)
                .agg(F.max(event_micros))
                .first()[0]
            )
        previous_max = lit(max_event_micros).cast("bigint")
        is_late = (
            previous_max - event_micros > timedelta_to_micros(allowed_lateness)
        ).eqNullSafe(True)
        running_max = greatest(F.max(event_micros), previous_max)
        next_max_micros, has_late_rows = batch.rows.agg(
            running_max, bool_or(is_late)
        ).first()
        on_time_table.append_batch(batch.rows.filter(~is_late), batch.label)
        if has_late_rows:
            late_df = batch.rows.filter(is_late).withColumn(
                "seconds_behind", (previous_max - event_micros) / SECOND
            )
            late_table.append_batch(late_df, batch.label)
        max_event_micros = next_max_micros

    return for_each_batch(
        filter_valid_readings(readings), split_by_delivery(process_batch), settings
    )


def start_silence_notices(
    readings: DataFrame,
    catalog: DataFrame,
    store: Store,
    settings: StreamSettings,
    idle_timeout: timedelta = timedelta(hours=6),
) -> StreamingQuery:
    """Append a notice for every inactive catalog city after each delivery with a valid row.

    A city is inactive if it has never reported, or its last reading is more than ``idle_timeout``
    behind the maximum event time across all cities.
    """
    last_seen_table = store.table(LAST_SEEN)
    notices_table = store.table(SILENCE_NOTICES)

    def process_batch(batch: Batch) -> None:
        if not last_seen_table.holds(batch.label):
            event_times = last_seen_table.read().union(
                batch.rows.select("city", "event_time")
            )
            latest_times = event_times.groupBy("city").agg(
                F.max("last_seen").alias("last_seen")
            )
            last_seen_table.replace(latest_times, batch.label)
        last_seen_df = last_seen_table.read()
        idle_micros = lit(
            last_seen_df.agg(to_micros(F.max("last_seen"))).first()[0]
        ) - to_micros("last_seen")
        inactive_cities = (
            catalog.select("city")
            .join(last_seen_df, "city", "left")
            .filter(
                isnull("last_seen") | (idle_micros > timedelta_to_micros(idle_timeout))
            )
            .withColumns(
                {"batch_id": lit(batch.id), "silent_seconds": idle_micros / SECOND}
            )
        )
        notices_table.append_batch(inactive_cities, batch.label)

    return for_each_batch(
        filter_valid_readings(readings), split_by_delivery(process_batch), settings
    )
