"""Run the publisher, ingest and dashboard end to end with shared settings."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from thermotide.operators.dashboard import cards
from thermotide.operators.metrics import combine_single_rows
from thermotide.schemas import REJECTS
from thermotide.settings import Settings
from thermotide.sources.store import open_store
from thermotide.sources.topics import open_topic
from thermotide.streaming.feeds import publish_readings
from thermotide.streaming.ingest import start_ingest


def run_end_to_end(readings: DataFrame, settings: Settings) -> DataFrame:
    """Publish readings, ingest the backlog, and return the dashboard cards and reject count."""
    spark = readings.sparkSession
    settings = replace(
        settings,
        topic=replace(settings.topic, start="earliest"),
        stream=replace(settings.stream, drain=True),
    )
    publish_readings(readings, open_topic(spark, settings.topic))
    start_ingest(spark, settings).awaitTermination()
    store = open_store(spark, settings.store)
    reject_count_df = store.read(REJECTS).agg(count("*").alias("rejected"))
    return combine_single_rows(reject_count_df, cards(store.snapshot()))
