"""Counts, averages and dashboard cards, updated incrementally with each delivery of readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, least, lit
from pyspark.sql.streaming import StreamingQuery

from thermotide.functions.temperature import is_extreme
from thermotide.operators.alerts import COUNT_NAMES, count_by_batch
from thermotide.operators.metrics import (
    ACTIVE_ALERT_CAP,
    merge_totals,
    average_of_totals,
    compute_city_totals,
    mean_of_averages,
    total_columns,
)
from thermotide.operators.sketches import update_frequent_cities
from thermotide.operators.validation import filter_valid_readings, validate_readings
from thermotide.schemas import AVERAGE_TYPE, CITY_TOTALS, TableSpec
from thermotide.settings import DEFAULT_LIMITS, AlertLimits, StreamSettings
from thermotide.sources.store import Store
from thermotide.streaming.batches import Batch, for_each_batch, split_by_delivery

BATCH_COUNTS = TableSpec(
    "batch_counts", dict.fromkeys(("batch_id", *COUNT_NAMES), "bigint")
)

AVERAGE_SNAPSHOTS = TableSpec(
    "average_snapshots",
    {"batch_id": "bigint", **CITY_TOTALS.columns, "avg_temperature": AVERAGE_TYPE},
)

CARD_TOTALS = TableSpec("card_totals", {**CITY_TOTALS.columns, "alerts": "bigint"})

LIVE_CARDS = TableSpec(
    "live_cards",
    {
        "batch_id": "bigint",
        "total_readings": "bigint",
        "global_average": "double",
        "all_alerts": "bigint",
        "active_alerts": "bigint",
    },
)

FREQUENT_CITIES = TableSpec("frequent_cities", {"city": "string", "estimate": "bigint"})


def start_batch_counts(
    readings: DataFrame,
    store: Store,
    settings: StreamSettings,
    limits: AlertLimits = DEFAULT_LIMITS,
) -> StreamingQuery:
    """Append each trigger's row counts, grouped by ``batch_id``."""
    table = store.table(BATCH_COUNTS)

    def process_batch(batch: Batch) -> None:
        table.append_batch(count_by_batch(batch.rows, limits), batch.label)

    return for_each_batch(validate_readings(readings), process_batch, settings)


def read_batch_counts(store: Store) -> DataFrame:
    """Return one row per ``batch_id``, summing its counts across triggers."""
    sums = (F.sum(name).alias(name) for name in COUNT_NAMES)
    return store.read(BATCH_COUNTS).groupBy("batch_id").agg(*sums)


def start_running_averages(
    readings: DataFrame, history: DataFrame, store: Store, settings: StreamSettings
) -> StreamingQuery:
    """Append a snapshot of every city's all-time average after each delivery with a valid row.

    ``history`` is read only for the first snapshot; each later one builds on the previous snapshot.
    """
    snapshots_table = store.parquet_table(AVERAGE_SNAPSHOTS)

    def process_batch(batch: Batch) -> None:
        latest_parts = snapshots_table.live_parts()[-1:]
        previous_totals = (
            snapshots_table.read(latest_parts)
            if latest_parts
            else compute_city_totals(history)
        )
        totals = merge_totals(compute_city_totals(batch.rows), previous_totals)
        snapshot = totals.select(
            lit(batch.id).alias("batch_id"), "*", average_of_totals()
        )
        snapshots_table.append(snapshot, batch.label)

    return for_each_batch(
        filter_valid_readings(readings), split_by_delivery(process_batch), settings
    )


def start_live_cards(
    readings: DataFrame,
    store: Store,
    settings: StreamSettings,
    limits: AlertLimits = DEFAULT_LIMITS,
) -> StreamingQuery:
    """Append one row of dashboard card metrics after each delivery with a valid row."""
    totals_table = store.table(CARD_TOTALS)
    cards_table = store.table(LIVE_CARDS)
    city_aggs = [
        *total_columns(),
        count_if(is_extreme("temperature", limits)).alias("alerts"),
    ]
    card_aggs = [
        F.sum("readings").alias("total_readings"),
        mean_of_averages(average_of_totals()).alias("global_average"),
        F.sum("alerts").alias("all_alerts"),
        least(F.sum("alerts"), lit(ACTIVE_ALERT_CAP)).alias("active_alerts"),
    ]

    def process_batch(batch: Batch) -> None:
        if not totals_table.holds(batch.label):
            batch_totals = batch.rows.groupBy("city").agg(*city_aggs)
            totals_table.replace(
                merge_totals(batch_totals, totals_table.read()), batch.label
            )
        cards_df = totals_table.read().agg(lit(batch.id).alias("batch_id"), *card_aggs)
        cards_table.append_batch(cards_df, batch.label)

    return for_each_batch(
        filter_valid_readings(readings), split_by_delivery(process_batch), settings
    )


def start_frequent_cities(
    readings: DataFrame,
    store: Store,
    settings: StreamSettings,
    num_counters: int = 2000,
) -> StreamingQuery:
    """Track the cities with the most rows, valid or not, in a fixed-size heavy-hitters sketch."""
    sketch_table = store.table(FREQUENT_CITIES)

    def process_batch(batch: Batch) -> None:
        if not sketch_table.holds(batch.label):
            updated_sketch = update_frequent_cities(
                sketch_table.read(), batch.rows, num_counters
            )
            sketch_table.replace(updated_sketch, batch.label)

    return for_each_batch(readings.select("city"), process_batch, settings)


def get_busiest_cities(store: Store, one_in: int = 1000) -> DataFrame:
    """Return tracked cities whose estimated share of all rows is at least ``1 / one_in``."""
    sketch = store.read(FREQUENT_CITIES)
    total_df = sketch.filter(isnull("city")).select("estimate")
    return (
        sketch.withColumn("all_readings", total_df.scalar())
        .filter(isnotnull("city") & (col("estimate") * one_in >= col("all_readings")))
        .withColumnRenamed("estimate", "estimated_readings")
    )
