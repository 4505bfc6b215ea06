"""Tests for the store state after maintenance jobs, including retries after partial failures."""

import shutil
from collections import Counter

import pytest
from pyspark.sql.functions import col, udf

from tests.building import (
    time_at,
    failing_write,
    get_file_mtimes,
    make_df,
    make_readings_df,
    make_message,
    make_payload,
    collect_sorted_rows,
    rows_opened,
    write_tables,
)
from thermotide.maintenance import derived, retention
from thermotide.maintenance.backfill import backfill, find_missing_readings
from thermotide.maintenance.corrections import apply_corrections, remove_readings
from thermotide.maintenance.reconcile import reconcile_alerts
from thermotide.maintenance.upkeep import UPKEEP_RUNS, run_maintenance
from thermotide.operators.audits import ALERT_KEY_COLUMNS
from thermotide.schemas import (
    ALERTS,
    CORRECTIONS,
    HEAT_ALERT,
    MESSAGES,
    METRICS,
    READINGS,
    SERVING_TABLES,
)
from thermotide.sources.files import materialize
from thermotide.sources.store import Store


def averages(store):
    return dict(collect_sorted_rows(store.read(METRICS), "city", "avg_temperature"))


def versions(store):
    return [store.table(spec).version for spec in SERVING_TABLES]


def test_backfill_retry_adds_alerts_after_partial_failure(spark, store):
    store.table(READINGS).append(
        make_readings_df(spark, [("A", 1.01, time_at())]), "old"
    )
    payloads = [
        make_payload("A", 1.005),
        make_payload("A", 35.004, time_at(1)),
        make_payload("A", 35.004, time_at(1)),
        None,
    ]
    messages_df = make_df(
        spark,
        MESSAGES,
        [
            make_message(*offset_and_payload)
            for offset_and_payload in enumerate(payloads)
        ],
    )
    with failing_write(ALERTS):
        backfill(store, messages_df)
    assert collect_sorted_rows(store.snapshot().readings, "id") == [(1,)]
    backfill(store, messages_df)
    assert collect_sorted_rows(store.read(READINGS), "id", "temperature") == [
        (1, 1.01),
        (2, 35),
        (3, 35),
    ]
    assert collect_sorted_rows(store.read(ALERTS), "id", "alert_type") == [
        (2, HEAT_ALERT),
        (3, HEAT_ALERT),
    ]
    assert averages(store) == {"A": 23.67}
    versions_before = versions(store)
    backfill(store, messages_df)
    assert versions(store) == versions_before


@pytest.mark.parametrize("days", [3, 40])
def test_backfill_matches_existing_readings_at_boundaries_of_sparse_days(spark, days):
    times = [time_at(48 * day) for day in range(days)]
    times += [time_at(48 * day + 24, microseconds=-1) for day in range(days)]
    messages_df = make_df(
        spark,
        MESSAGES,
        [make_message(n, make_payload("A", 1, t)) for n, t in enumerate(times)],
    )
    readings_df = make_readings_df(
        spark, [("A", 1, time) for time in times if time != times[2]]
    )
    assert collect_sorted_rows(
        find_missing_readings(messages_df, readings_df), "event_time"
    ) == [(times[2],)]


def test_reconciliation_changes_only_mismatched_alerts(
    spark, tmp_path, awkward_dir, as_if_huge
):
    store = Store(spark, str(tmp_path), history=awkward_dir)
    before = set(collect_sorted_rows(store.read(ALERTS), *ALERT_KEY_COLUMNS, "id"))
    count_deltas = {
        row[:4]: row[4] - row[5] for row in collect_sorted_rows(reconcile_alerts(store))
    }
    after = collect_sorted_rows(store.read(ALERTS), *ALERT_KEY_COLUMNS, "id")

    assert len({row[4] for row in after}) == len(after)
    assert Counter(row[:4] for row in set(after) - before) == +Counter(count_deltas)
    assert Counter(row[:4] for row in before - set(after)) == -Counter(count_deltas)
    assert reconcile_alerts(store).collect() == []


def test_rerun_overwrites_daily_summary(spark, store):
    for run_number in (1, 2):
        store.table(READINGS).append(
            make_df(spark, READINGS, [(run_number, "A", 1, time_at())]), str(run_number)
        )
        summary_df = derived.rebuild_daily_summary(store)
        assert collect_sorted_rows(summary_df, "city", "readings") == [
            ("A", run_number)
        ]


def test_maintenance_rewrites_only_affected_files(spark, tmp_path):
    readings = [(id, "A", 40, time_at(id)) for id in range(100)]
    alerts = [(id, "A", 40, HEAT_ALERT, time_at(id)) for id in range(100)]
    history = write_tables(
        tmp_path / "old", {READINGS.name: readings, ALERTS.name: alerts}, files=20
    )
    mtimes_before = get_file_mtimes(history)
    store = Store(spark, str(tmp_path / "store"), history)

    def count_rows_in_latest_part(spec):
        return store.table(spec).read(store.table(spec).live_parts()[-1:]).count()

    apply_corrections(
        store, make_df(spark, CORRECTIONS, [(1, 7, False, 20, time_at())])
    )
    assert count_rows_in_latest_part(READINGS) == 5
    retention.expire_readings(store, time_at(1))
    assert count_rows_in_latest_part(READINGS) == 4
    reconcile_alerts(store)
    assert count_rows_in_latest_part(ALERTS) == 4
    assert [store.read(spec).count() for spec in (READINGS, ALERTS)] == [99, 99]
    assert get_file_mtimes(history) == mtimes_before


def test_maintenance_run_decodes_each_message_once(spark, store):
    read_count = spark.sparkContext.accumulator(0)

    @udf("binary")
    def count_reads(value):
        read_count.add(1)
        return value

    messages = [
        make_message(hour, make_payload("A", 20, time_at(hour))) for hour in (1, 2, 30)
    ]
    messages_df = make_df(spark, MESSAGES, messages).withColumn(
        "msg_value", count_reads("msg_value")
    )
    report = run_maintenance(
        store, make_df(spark, CORRECTIONS, []), messages_df, expire_before=time_at(24)
    )
    assert read_count.value == len(messages)
    assert collect_sorted_rows(
        store.read(UPKEEP_RUNS), "inserted_readings", "expired_messages"
    ) == [(1, 2)]
    assert (
        collect_sorted_rows(report.expired_messages, *MESSAGES.columns) == messages[:2]
    )


def test_retention_removes_single_expired_reading_at_any_file_position(spark, tmp_path):
    # Of the three files, one starts with an expired row, one ends with one, and one has none.
    rows = [(id, "A", 20, time_at(0 if id in (1, 8) else 30)) for id in range(1, 10)]
    history = write_tables(tmp_path / "history", {READINGS.name: rows}, files=3)
    store = Store(spark, str(tmp_path / "store"), history)
    assert len(store.table(READINGS).files_with(col("id").isin(1, 8))) == 2
    retention.expire_readings(store, time_at(24))
    assert [id for (id,) in collect_sorted_rows(store.read(READINGS), "id")] == [
        2,
        3,
        4,
        5,
        6,
        7,
        9,
    ]


def test_delete_pushes_id_filter_down_to_history_scan(
    spark, tmp_path, monkeypatch, capsys
):
    history_tables = {READINGS.name: [(id, "A", 1, time_at()) for id in range(1, 1001)]}
    store = Store(
        spark, str(tmp_path / "store"), write_tables(tmp_path / "old", history_tables)
    )
    new_df = make_df(
        spark, READINGS, [(id, "B", id - 1000, time_at()) for id in (1001, 1002, 1003)]
    )
    store.table(READINGS).append(new_df, "later")
    remove_readings(store, [1003])

    def explain_and_materialize(df, purpose):
        df.explain("formatted")
        return materialize(df, purpose)

    monkeypatch.setattr(
        "thermotide.maintenance.corrections.materialize", explain_and_materialize
    )
    with rows_opened() as opened_row_counts:
        remove_readings(store, [1002])
        assert store.highest_id() == 1003
    assert opened_row_counts[READINGS.name] < 2000
    assert (
        "GreaterThanOrEqual(id,1002), LessThanOrEqual(id,1002)"
        in capsys.readouterr().out
    )
    assert averages(store) == {"A": 1.0, "B": 1.0}
