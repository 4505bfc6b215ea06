"""Shared helpers for the built-in jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from thermotide.operators.codec import with_event_time
from thermotide.schemas import MESSAGES, SENSOR_READINGS, TableSpec
from thermotide.settings import DatabaseSettings, StreamSettings, TopicSettings
from thermotide.sources.database import create_embedded_database
from thermotide.sources.files import is_local_mode, new_scratch_path
from thermotide.sources.frames import read_table, stream_table, table_path
from thermotide.sources.replay import Replay
from thermotide.sources.store import DatabaseStore, Store


def open_store_with_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> Store:
    """Open an export directory or live store, raising if the required table is missing."""
    store = Store(spark, data_dir)
    if not store.table(spec).exists():
        raise FileNotFoundError(f"there is no table {spec.name} in {data_dir}")
    return store


def read_input_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    return open_store_with_table(spark, data_dir, spec).read(spec)


def create_store(
    spark: SparkSession, history: str | Mapping[str, str] | None = None
) -> Store:
    """Create a store, either empty or seeded with the exported tables in ``history``."""
    return Store(spark, new_scratch_path(spark, "store"), history)


def create_database_store(
    spark: SparkSession, database: DatabaseSettings | None
) -> DatabaseStore:
    """Create a store backed by ``database``, or by a new embedded database (local mode only)."""
    store_path = new_scratch_path(spark, "store")
    return DatabaseStore(
        spark,
        store_path,
        database or create_embedded_database(spark, f"{store_path}-database"),
    )


def drain_settings(store: Store) -> StreamSettings:
    """Return settings for a stream that processes all available input and then stops."""
    return StreamSettings(f"{store.folder}/checkpoints", drain=True)


def unthrottled_settings(store: Store) -> StreamSettings:
    """Return settings for a stream that processes each replayed batch as soon as it arrives."""
    return StreamSettings(f"{store.folder}/checkpoints", trigger_seconds=0)


def stateful_settings(spark: SparkSession, settings: StreamSettings) -> StreamSettings:
    """Use one state partition per core in local mode, where more only add per-trigger overhead."""
    if not is_local_mode(spark):
        return settings
    return replace(settings, partitions=spark.sparkContext.defaultParallelism)


def exported_topic_settings(data_dir: str) -> TopicSettings:
    return TopicSettings(folder=table_path(data_dir, MESSAGES), start="earliest")


def read_sensor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sensor readings in place, for jobs that don't depend on ordering or batching."""
    return with_event_time(stream_table(spark, data_dir, SENSOR_READINGS))


def create_sensor_replay(store: Store, data_dir: str) -> Replay:
    """Create a replay that delivers the sensor readings one ``batch_id`` at a time."""
    return Replay(
        read_table(store.spark, data_dir, SENSOR_READINGS), f"{store.folder}/replay"
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double, as charting and notebook tools expect."""
    decimal_columns = [name for name, dtype in df.dtypes if dtype.startswith("decimal")]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})
