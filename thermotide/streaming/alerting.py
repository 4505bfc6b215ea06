"""Generate alerts from the reading stream and track anomalies, incidents and recoveries."""

from __future__ import annotations

import sys
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    expr,
    hour,
    lit,
    stddev_samp,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from thermotide.functions.columns import floor_div
from thermotide.functions.temperature import to_hundredths, is_extreme
from thermotide.functions.time import timedelta_to_micros, to_micros
from thermotide.operators.alert_history import (
    find_first_recoveries,
    build_partial_incidents,
    merge_incidents,
)
from thermotide.operators.alerts import label_alerts
from thermotide.operators.days import collect_epoch_days, overlaps_days
from thermotide.operators.ids import (
    collect_run_stats,
    assign_ids_from_runs,
    number_rows_in_runs,
)
from thermotide.operators.lookup import LookupTable, salted_join
from thermotide.operators.validation import (
    is_accepted,
    to_storage_types,
    filter_valid_readings,
)
from thermotide.schemas import ALERTS, TEMPERATURE_TYPE, TIME_TYPE, TableSpec
from thermotide.settings import DEFAULT_LIMITS, AlertLimits, StreamSettings
from thermotide.sources.frames import persisted
from thermotide.sources.store import Store
from thermotide.streaming.batches import (
    Batch,
    with_cached_batch,
    for_each_batch,
    skip_empty,
)

BASELINES = TableSpec(
    "baselines",
    {"city": "string", "hour": "int", "baseline_mean": "double", "deviation": "double"},
    key=("city", "hour"),
)

BASELINE_ANOMALIES = TableSpec(
    "baseline_anomalies",
    {
        "batch_id": "bigint",
        "city": "string",
        "temperature": "double",
        "event_time": TIME_TYPE,
        "baseline_mean": "double",
        "z_score": "double",
    },
)

INCIDENTS = TableSpec(
    "alert_incidents",
    {
        "city": "string",
        "alert_type": "string",
        "started_at": TIME_TYPE,
        "ended_at": TIME_TYPE,
        "alerts": "bigint",
        "min_temperature": TEMPERATURE_TYPE,
        "max_temperature": TEMPERATURE_TYPE,
    },
    key=("city", "alert_type", "started_at"),
    dated_by="ended_at",
)

_EVENT_COLUMNS = {"id": "bigint", "city": "string", "event_time": TIME_TYPE}

RECOVERY_EVENTS = TableSpec(
    "recovery_events",
    _EVENT_COLUMNS | {"block": "bigint", "is_alert": "boolean"},
    dated_by="event_time",
)

RECOVERIES = TableSpec(
    "alert_recoveries",
    _EVENT_COLUMNS
    | {"reading_id": "bigint", "recovered_at": TIME_TYPE, "block": "bigint"},
    key=("block", "id"),
    dated_by="event_time",
)


def start_alerts(
    validated_df: DataFrame,
    store: Store,
    settings: StreamSettings,
    limits: AlertLimits = DEFAULT_LIMITS,
) -> StreamingQuery:
    """Append a validated stream's alerts to the alert table, for a store without a readings log.

    ``validated_df`` comes from ``validate_messages`` or ``validate_sensor_files``.
    """
    table = store.table(ALERTS)
    last_id = store.highest_id()
    alerts = to_storage_types(label_alerts(validated_df.filter(is_accepted()), limits))

    def process_batch(batch: Batch) -> None:
        nonlocal last_id
        with persisted(number_rows_in_runs(batch.rows, lit(True))) as numbered_df:
            run_stats = collect_run_stats(numbered_df)
            table.append_batch(
                assign_ids_from_runs(numbered_df, run_stats, last_id), batch.label
            )
        last_id += sum(run.rows for run in run_stats)

    return for_each_batch(
        alerts.drop("msg_value"), with_cached_batch(skip_empty(process_batch)), settings
    )


def compute_hourly_baselines(history: DataFrame, min_readings: int = 10) -> DataFrame:
    """Compute the temperature mean and standard deviation per city and UTC hour of day.

    Groups with fewer than ``min_readings`` readings or zero variance are dropped.
    """
    hundredths = to_hundredths("temperature")
    return (
        history.groupBy("city", hour("event_time").alias("hour"))
        .agg(
            (F.sum(hundredths) / (count("*") * 100)).alias("baseline_mean"),
            (stddev_samp(hundredths) / 100).alias("deviation"),
            (
                (count("*") >= min_readings) & (F.min(hundredths) < F.max(hundredths))
            ).alias("usable"),
        )
        .filter("usable")
        .drop("usable")
    )


def start_baseline_anomalies(
    readings: DataFrame,
    history: DataFrame,
    store: Store,
    settings: StreamSettings,
    z_threshold: float = 3.0,
) -> StreamingQuery:
    """Append valid readings whose absolute z-score for their city and hour exceeds ``z_threshold``.

    Baselines are computed from ``history`` on the first start and reused afterwards.
    """
    baselines_table = store.table(BASELINES)
    anomalies_table = store.table(BASELINE_ANOMALIES)
    if not baselines_table.exists():
        baselines_table.replace(compute_hourly_baselines(history), "from-history")
    baseline_lookup = LookupTable(baselines_table.read(), BASELINES.key)

    def process_batch(batch: Batch) -> None:
        scored_df = baseline_lookup.attach_to(batch.rows, "inner").withColumn(
            "z_score", expr("(temperature - baseline_mean) / deviation")
        )
        anomalies_table.append_batch(
            scored_df.filter(F.abs("z_score") > z_threshold), batch.label
        )

    valid_readings = filter_valid_readings(readings).withColumn(
        "hour", hour("event_time")
    )
    return for_each_batch(valid_readings, process_batch, settings)


def start_incidents(
    alerts: DataFrame,
    store: Store,
    settings: StreamSettings,
    gap: timedelta = timedelta(hours=2),
) -> StreamingQuery:
    """Sessionize alerts into incidents that close after ``gap`` of inactivity.

    An alert can arrive arbitrarily late and merge two incidents. Spark's session windows support
    that only by emitting all sessions on every trigger. Instead, each batch is merged with the
    stored incidents for its cities and days, and only changed or superseded ones are written.
    """
    table = store.keyed_table(INCIDENTS)
    is_stored = col("is_stored")

    def process_batch(batch: Batch) -> None:
        partial_incidents = build_partial_incidents(batch.rows, gap)
        days = (
            collect_epoch_days(batch.rows, back=gap, ahead=gap)
            if table.exists()
            else set()
        )
        # Incidents are partitioned by end day and never shrink, so scan all later days too.
        partition_days = range(min(days, default=0), sys.maxsize)
        stored_incidents = table.read(
            partition_days, overlaps_days(days, "started_at", "ended_at")
        )
        stored_incidents = stored_incidents.join(
            partial_incidents, ["city", "alert_type"], "semi"
        )
        merged_incidents = merge_incidents(
            partial_incidents.withColumn("is_stored", lit(False)).unionByName(
                stored_incidents.withColumn("is_stored", lit(True))
            ),
            gap,
            bool_or(~is_stored).alias("changed"),
            # Stored incidents are more than one session gap apart, so this list stays small.
            collect_list(when(is_stored, col("started_at"))).alias("old_starts"),
        )
        changes = (
            merged_incidents.filter("changed")
            .withColumn(
                "start", explode(array_union(array("started_at"), "old_starts"))
            )
            .withColumns(
                {"deleted": expr("start != started_at"), "started_at": col("start")}
            )
        )
        table.upsert(changes, batch.label)

    return for_each_batch(alerts, process_batch, settings)


def _filter_nearby_blocks(
    stored_df: DataFrame, new_df: DataFrame, block_offset: int
) -> DataFrame:
    """Return stored rows in a new row's city, in the same time block or ``block_offset`` from it."""
    block = explode(array("block", col("block") + block_offset)).alias("block")
    join_keys = new_df.select("city", block).distinct()
    return salted_join(stored_df, join_keys, join_keys.columns, "semi")


def start_recoveries(
    alerts: DataFrame,
    readings: DataFrame,
    store: Store,
    settings: StreamSettings,
    lookahead: timedelta = timedelta(hours=6),
    limits: AlertLimits = DEFAULT_LIMITS,
) -> StreamingQuery:
    """Match each alert to the next normal reading in its city within ``lookahead``.

    A stream-stream join would pair every alert with every reading in range and require a watermark
    that drops late rows. Instead, new rows from either stream are matched only against nearby
    stored rows from the other, in one sorted pass. Both are partitioned by day, and only the
    partitions around a batch are read.
    """
    recoveries_table = store.keyed_table(RECOVERIES)
    events_table = store.parquet_table(RECOVERY_EVENTS)
    block = floor_div(to_micros("event_time"), timedelta_to_micros(lookahead)).alias(
        "block"
    )
    events = alerts.select(*_EVENT_COLUMNS, block, lit(True).alias("is_alert")).union(
        readings.filter(~is_extreme("temperature", limits)).select(
            *_EVENT_COLUMNS, block, lit(False)
        )
    )

    def process_batch(batch: Batch) -> None:
        if recoveries_table.holds(batch.label):
            return
        events_table.append(batch.rows, batch.label)
        new_events = events_table.read_label(batch.label)
        alert_events = new_events.filter("is_alert")
        normal_events = new_events.filter("NOT is_alert")
        if recoveries_table.exists():
            stored_alerts = _filter_nearby_blocks(
                recoveries_table.read(
                    collect_epoch_days(normal_events, back=lookahead)
                ),
                normal_events,
                -1,
            )
            lookahead_events = events_table.read(
                days=collect_epoch_days(alert_events, ahead=lookahead)
            )
            stored_readings = _filter_nearby_blocks(
                lookahead_events.filter("NOT is_alert"), alert_events, 1
            )
            alert_events = alert_events.unionByName(
                stored_alerts, allowMissingColumns=True
            )
            normal_events = normal_events.unionByName(stored_readings)
        recoveries = find_first_recoveries(alert_events, normal_events, lookahead)
        recoveries_table.upsert(recoveries.select("*", block), batch.label)
        events_table.merge_due()

    return for_each_batch(events, process_batch, settings)


def read_recoveries(store: Store) -> DataFrame:
    return store.keyed_table(RECOVERIES).read().drop("block")
