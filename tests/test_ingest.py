"""Tests for ingestion into Parquet and database stores: results, stops, replays and failures."""

import threading
import time
from dataclasses import replace

import pytest
from pyspark.sql.functions import raise_error

from tests.building import (
    add_parquet_file,
    time_at,
    failing_write,
    make_df,
    make_message,
    make_payload,
    collect_sorted_rows,
    rows_opened,
    session_conf,
    write_tables,
)
from thermotide.plans.live import stream_health_report
from thermotide.schemas import (
    ALERTS,
    HEAT_ALERT,
    MESSAGES,
    METRICS,
    READINGS,
    REJECTS,
    SERVING_TABLES,
)
from thermotide.settings import AlertLimits, Settings, StoreSettings, TopicSettings
from thermotide.sources import parquet_table
from thermotide.sources.database import create_embedded_database
from thermotide.sources.frames import read_table, table_path
from thermotide.sources.store import open_store
from thermotide.streaming.batches import Batch, make_batch_label
from thermotide.streaming.health import STREAM_HEALTH, HealthRecorder, get_offset_lag
from thermotide.streaming.ingest import (
    FAILED_BATCHES,
    StoreWriter,
    validate_messages,
    start_ingest,
)

FIRST_PAYLOADS = [
    make_payload("Nairobi", 20.0),
    make_payload("Nairobi", 35.0, time_at(1)),
    make_payload("London", 0.0, time_at(2)),
]
SECOND_PAYLOADS = [
    make_payload("Nairobi", 35.1, time_at(3)),
    make_payload("London", -0.1, time_at(4)),
    make_payload("New York", 40.0, time_at(4)),
    "made-up damage",
]
THIRD_PAYLOADS = [
    make_payload("Nairobi", -5.0, time_at(-1)),
    make_payload("London", 35.004, time_at(5)),
]


class IngestHarness:
    """Test harness that ingests from a file-backed topic into a store on demand."""

    def __init__(self, spark, folder, stream, database=None):
        self.spark = spark
        self.folder = folder
        self.sent = 0
        topic_settings = TopicSettings(
            folder=table_path(str(folder), MESSAGES), start="earliest"
        )
        store_settings = StoreSettings(str(folder / "store"), database=database)
        self.settings = Settings(topic_settings, store_settings, stream)

    @property
    def store(self):
        return open_store(self.spark, self.settings.store)

    def ingest(self, payloads=(), fail_after=None):
        def after_write(batch, table):
            if table == fail_after:
                raise OSError("made-up outage")

        add_parquet_file(
            self.folder,
            MESSAGES,
            [make_message(self.sent + n, v) for n, v in enumerate(payloads)],
        )
        self.sent += len(payloads)
        start_ingest(self.spark, self.settings, after_write).awaitTermination()

    def averages(self):
        return dict(
            collect_sorted_rows(self.store.read(METRICS), "city", "avg_temperature")
        )

    def versions(self):
        return [self.store.table(spec).version for spec in SERVING_TABLES]


@pytest.fixture(params=["parquet", "database"])
def site(request, spark, tmp_path, drain):
    use_database = request.param == "database"
    database = (
        create_embedded_database(spark, str(tmp_path / "db")) if use_database else None
    )
    return IngestHarness(spark, tmp_path, drain, database)


def test_batches_without_valid_messages_leave_serving_tables_unchanged(site):
    site.ingest(FIRST_PAYLOADS)
    versions_before = site.versions()
    site.ingest([])
    site.ingest([None])
    assert site.versions() == versions_before


def test_skipped_batch_is_recorded_and_included_in_next_averages(site):
    site.settings = replace(
        site.settings, stream=replace(site.settings.stream, on_error="skip")
    )
    site.ingest(FIRST_PAYLOADS)
    site.ingest(SECOND_PAYLOADS, fail_after=READINGS)
    assert "New York" not in site.averages()
    site.ingest(THIRD_PAYLOADS)
    failures = collect_sorted_rows(site.store.read(FAILED_BATCHES), "batch_id", "error")
    assert failures == [(1, "OSError: made-up outage")]
    assert collect_sorted_rows(site.store.read(ALERTS), "id") == [(7,), (8,)]
    assert site.averages() == {"London": 11.633333, "Nairobi": 21.275, "New York": 40.0}


def test_batch_interrupted_by_query_stop_is_not_skipped(spark, tmp_path, drain):
    harness = IngestHarness(spark, tmp_path, replace(drain, on_error="skip"))
    add_parquet_file(tmp_path, MESSAGES, [make_message(0, make_payload("A", 40))])
    write_completed = threading.Event()

    def block_until_cancelled(batch, table):
        write_completed.set()
        spark.range(1).selectExpr(
            "java_method('java.lang.Thread', 'sleep', 60000L)"
        ).collect()

    query = start_ingest(spark, harness.settings, block_until_cancelled)
    assert write_completed.wait(timeout=60)
    time.sleep(1)
    query.stop()
    harness.ingest()
    assert (
        harness.store.read(FAILED_BATCHES).count(),
        harness.store.read(ALERTS).count(),
    ) == (0, 1)


def test_new_checkpoint_is_not_treated_as_batch_replay(site):
    site.ingest(FIRST_PAYLOADS)
    site.settings = replace(site.settings, stream=site.settings.stream.for_job("anew"))
    site.ingest()
    assert collect_sorted_rows(site.store.read(READINGS), "id") == [
        (id,) for id in range(1, 7)
    ]


def test_preserves_history_and_assigns_ids_above_existing_readings_and_alerts(
    spark, tmp_path, drain
):
    history_tables = {
        READINGS.name: [(40, "London", 10, time_at(-9))],
        ALERTS.name: [(70, "Gone", 50, HEAT_ALERT, time_at(-9))],
        METRICS.name: [("Gone", 50, time_at(-9)), ("London", 99, time_at(-9))],
    }
    harness = IngestHarness(spark, tmp_path, drain)
    store_settings = replace(
        harness.settings.store,
        history=write_tables(tmp_path / "history", history_tables),
    )
    harness.settings = replace(
        harness.settings, store=store_settings, limits=AlertLimits(low=-10, high=30)
    )
    harness.ingest(FIRST_PAYLOADS)
    assert collect_sorted_rows(harness.store.read(READINGS), "id") == [
        (40,),
        (71,),
        (72,),
        (73,),
    ]
    assert collect_sorted_rows(harness.store.read(ALERTS), "id") == [(70,), (72,)]
    assert harness.averages() == {"London": 5.0, "Nairobi": 27.5}


def test_averages_update_incrementally_without_scanning_history(site, monkeypatch):
    site.ingest(FIRST_PAYLOADS)
    monkeypatch.delattr("thermotide.streaming.averages.Averages._all_time_totals")
    site.ingest(SECOND_PAYLOADS)
    assert site.averages()["Nairobi"] == 30.033333


def test_averages_include_rows_loaded_with_out_of_order_ids(site):
    site.store.table(READINGS).append(
        make_df(site.spark, READINGS, [(9, "A", 1, time_at())]), "one"
    )
    site.ingest([make_payload("A", 2)])
    site.store.table(READINGS).append(
        make_df(site.spark, READINGS, [(5, "A", 3, time_at())]), "two"
    )
    site.ingest([make_payload("A", 10)])
    assert site.averages() == {"A": 4.0}


def make_batch(spark, batch_id):
    payloads = [
        make_payload("A", 10, time_at(batch_id)),
        make_payload("A", 40, time_at(batch_id)),
        "made-up damage",
    ]
    messages_df = make_df(
        spark,
        MESSAGES,
        [make_message(3 * batch_id + n, v) for n, v in enumerate(payloads)],
    )
    return Batch(
        validate_messages(messages_df.coalesce(1)),
        batch_id,
        make_batch_label("stream", batch_id),
    )


def test_health_report_accounts_for_every_message(spark, awkward_dir):
    report_df = stream_health_report(
        spark, awkward_dir, 3, delivery_seconds=1, trigger_seconds=1
    )
    triggers = sorted(report_df.collect())
    messages_df, history_df = (
        read_table(spark, awkward_dir, spec) for spec in (MESSAGES, READINGS)
    )
    remaining = messages_df.count()
    valid_df = validate_messages(messages_df).filter("reject_reason IS NULL")
    for trigger in triggers:
        remaining -= trigger.input_rows
        assert 0 <= trigger.backlog_rows <= remaining
        assert 0 < trigger.write_seconds <= trigger.duration_seconds
        assert trigger.keeps_up == (trigger.duration_seconds <= 1)
    assert (remaining, triggers[-1].log_rows) == (
        0,
        history_df.count() + valid_df.count(),
    )


def test_health_records_triggers_beyond_recent_progress_limit(spark, tmp_path, drain):
    harness = IngestHarness(spark, tmp_path, drain)
    for offset, payload in enumerate(SECOND_PAYLOADS):
        add_parquet_file(tmp_path, MESSAGES, [make_message(offset, payload)])
    topic_settings = replace(
        harness.settings.topic, options={"maxFilesPerTrigger": "1"}
    )
    with (
        session_conf(spark, {"spark.sql.streaming.numRecentProgressUpdates": "2"}),
        HealthRecorder(harness.store, delivered_by=lambda timestamp: 4) as recorder,
    ):
        query = start_ingest(spark, replace(harness.settings, topic=topic_settings))
        query.awaitTermination()
        recorder.record(query)
    health_df = harness.store.read(STREAM_HEALTH)
    assert len(query.recentProgress) <= 2 and max(
        collect_sorted_rows(health_df, "log_rows")
    ) == (3,)
    assert collect_sorted_rows(health_df, "batch_id", "backlog_rows") == [
        (0, 3),
        (1, 2),
        (2, 1),
        (3, 0),
    ]


def test_kafka_lag_is_computed_from_offsets():
    source = {
        "description": "KafkaV2[Subscribe[t]]",
        "endOffset": {"t": {"0": 10, "1": 4}},
        "latestOffset": {"t": {"0": 15, "1": 4, "2": 2}},
    }
    assert get_offset_lag({"sources": [source]}) == 7
    assert get_offset_lag({"sources": [{"description": "FileStreamSource[x]"}]}) is None


def test_averages_update_without_rereading_written_batch(spark, store):
    write_batch = StoreWriter(store)
    write_batch(make_batch(spark, 0))
    # Synthetic edge cases: a duplicate delivery, nulls and an empty message.
    payloads = [
        *[make_payload("B", 1.005)] * 2,
        make_payload(None, 5),
        make_payload("B", None),
        None,
        "",
    ]
    messages_df = make_df(
        spark, MESSAGES, [make_message(3, payload) for payload in payloads]
    )
    with rows_opened() as read_counts:
        write_batch(
            Batch(
                validate_messages(messages_df.coalesce(1)),
                1,
                make_batch_label("stream", 1),
            )
        )
    assert read_counts[READINGS.name] == 0
    assert collect_sorted_rows(store.read(METRICS), "city", "avg_temperature") == [
        ("A", 25),
        ("B", 1.01),
    ]


def test_retry_completes_stored_batch_without_decoding_again(spark, store):
    batch = make_batch(spark, 0)
    with failing_write(METRICS):
        StoreWriter(store)(batch)
    unreadable_df = batch.rows.filter(raise_error("made-up fault").cast("boolean"))
    StoreWriter(store)(replace(batch, rows=unreadable_df))
    assert [store.read(spec).count() for spec in (READINGS, ALERTS, REJECTS)] == [
        2,
        1,
        1,
    ]
    assert collect_sorted_rows(store.read(METRICS), "avg_temperature") == [(25,)]
