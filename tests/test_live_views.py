"""Test that streaming views produce the same result with incremental input and restarts.

The input arrives in three chunks, with a restart before each. The second run fails right after
writing the view's table, so Spark replays that batch.
"""

import random
from collections import Counter
from dataclasses import replace

import pytest

from tests import awkward_data
from tests.building import (
    add_parquet_file,
    time_at,
    to_epoch_seconds,
    failing_write,
    make_message,
    make_payload,
    collect_sorted_rows,
    rows_opened,
)
from tests.comparing import assert_matches_sql, connect_duckdb, get_reference_sql
from thermotide.operators.codec import with_event_time
from thermotide.plans.common import exported_topic_settings
from thermotide.plans.live import approx_busiest_cities
from thermotide.plans.shared_sql import CHECKED_MESSAGES_SQL
from thermotide.schemas import (
    ALERTS,
    CITY_CATALOG,
    HEAT_ALERT,
    MESSAGES,
    POSITION_COLUMNS,
    READINGS,
    REJECTS,
    SENSOR_READINGS,
)
from thermotide.settings import Settings, StoreSettings
from thermotide.sources import parquet_table
from thermotide.sources.frames import read_table, stream_table
from thermotide.streaming import freshness, totals, windows
from thermotide.streaming.views import start_view

TABLES = awkward_data.generate_tables()


def plain_table_output(spec, *excluded_columns, stop_after=None):
    return stop_after or spec, lambda store: store.read(spec).drop(*excluded_columns)


def keyed_table_output(spec):
    return spec, lambda store: store.keyed_table(spec).read()


def read_rejects(store):
    columns = (
        *POSITION_COLUMNS,
        "octet_length(msg_value) AS value_bytes",
        "reject_reason",
    )
    return store.read(REJECTS).selectExpr(*columns)


def send_chunk(input_dir, chunk_index):
    """Write one input chunk. Sensor deliveries stay complete and ordered; other rows are unordered."""
    for spec in (MESSAGES, ALERTS, READINGS):
        add_parquet_file(input_dir, spec, TABLES[spec.name][chunk_index::3])
    delivery_ids = [(-1,), (3, 4), (5, 6)][chunk_index]
    add_parquet_file(
        input_dir,
        SENSOR_READINGS,
        [r for r in TABLES[SENSOR_READINGS.name] if r[0] in delivery_ids],
    )


def run_incrementally(input_dir, start_query, stop_after):
    add_parquet_file(input_dir, CITY_CATALOG, TABLES[CITY_CATALOG.name])
    for chunk_index in range(3):
        send_chunk(input_dir, chunk_index)
        if chunk_index == 1 and stop_after:
            with failing_write(stop_after, when_done=True):
                start_query().awaitTermination()
        else:
            start_query().awaitTermination()


@pytest.fixture
def run_view(spark, store, drain, tmp_path, monkeypatch):
    monkeypatch.setattr(parquet_table, "MERGE_FAN_IN", 2)
    input_dir = tmp_path / "input"
    settings = Settings(
        exported_topic_settings(str(input_dir)), StoreSettings(store.folder), drain
    )

    def run(view, stop_after=None):
        run_incrementally(
            input_dir,
            lambda: start_view(spark, view, settings, str(input_dir)),
            stop_after,
        )

    return run


def test_batch_without_alerts_writes_nothing(spark, store, drain, tmp_path):
    add_parquet_file(tmp_path, MESSAGES, [make_message(0, make_payload("A", 20))])
    settings = Settings(
        exported_topic_settings(str(tmp_path)), StoreSettings(store.folder), drain
    )
    start_view(spark, "alerts", settings).awaitTermination()
    assert not store.table(ALERTS).exists()


def test_rate_limit_does_not_drop_rows(spark, store, drain, awkward_dir):
    topic_settings = replace(
        exported_topic_settings(awkward_dir), options={"maxBytesPerTrigger": "1"}
    )
    for view in ("final-hours", "alert-rates", "busiest-cities"):
        query = start_view(
            spark,
            view,
            Settings(topic_settings, StoreSettings(store.folder), drain),
            awkward_dir,
        )
        query.awaitTermination()
    assert query.lastProgress.batchId == 2
    assert_matches_sql(
        store.read(windows.FINAL_HOURS),
        get_reference_sql("stream_final_hours"),
        awkward_dir,
    )
    counts_sql = f"""WITH {CHECKED_MESSAGES_SQL}
                 SELECT count(*) - count(reject_reason), count(city) FROM checked"""
    [(valid_count, non_null_city_count)] = (
        connect_duckdb(awkward_dir).sql(counts_sql).fetchall()
    )
    assert collect_sorted_rows(
        store.keyed_table(windows.ALERT_RATES).read().groupBy().sum("readings")
    ) == [(6 * valid_count,)]
    assert totals.get_busiest_cities(store).first().all_readings == non_null_city_count


@pytest.mark.parametrize("view", ["hourly", "incidents", "recoveries"])
def test_rows_read_by_small_batch_do_not_grow_with_history(
    spark, drain, tmp_path, view
):
    def count_rows_read(days):
        data_dir = tmp_path / str(days)
        settings = Settings(
            exported_topic_settings(str(data_dir)),
            StoreSettings(f"{data_dir}/store"),
            drain.for_job(days),
        )

        def run_batch(hours):
            add_parquet_file(
                data_dir,
                MESSAGES,
                [
                    make_message(hour, make_payload("A", 1, time_at(hour)))
                    for hour in hours
                ],
            )
            add_parquet_file(
                data_dir,
                ALERTS,
                [(hour, "A", 40, HEAT_ALERT, time_at(hour)) for hour in hours],
            )
            add_parquet_file(
                data_dir, READINGS, [(hour, "A", 20, time_at(hour)) for hour in hours]
            )
            start_view(spark, view, settings, str(data_dir)).awaitTermination()

        run_batch(range(-24 * days, 0, 3))
        with rows_opened() as read_counts:
            run_batch([-1, 1])
        return read_counts.total()

    assert 0 < count_rows_read(days=3) == count_rows_read(days=30)


def test_alert_rates_accumulate_across_batches(
    spark, store, drain, tmp_path, awkward_dir
):
    def start_query():
        readings_df = with_event_time(
            stream_table(spark, str(tmp_path), SENSOR_READINGS)
        )
        catalog_df = read_table(spark, str(tmp_path), CITY_CATALOG)
        return windows.start_alert_rates(readings_df, catalog_df, store, drain)

    run_incrementally(tmp_path, start_query, stop_after=windows.ALERT_RATES)
    rates_df = store.keyed_table(windows.ALERT_RATES).read()
    assert_matches_sql(
        rates_df, get_reference_sql("stream_sliding_alert_rate"), awkward_dir
    )


@pytest.mark.parametrize("at_once", [1, 3])
def test_closed_hourly_window_is_final_and_evicted_from_state(
    spark, store, drain, tmp_path, at_once
):
    deliveries = [
        [(10, time_at(0.5)), (0, time_at(2, microseconds=-1))],
        [(20, time_at(0.9)), (0, time_at(2))],
        [(99, time_at(0.9)), (0, time_at(1))],
    ]

    def process_deliveries(*delivery_ids):
        rows = [
            (n, "A", value, to_epoch_seconds(time))
            for n in delivery_ids
            for value, time in deliveries[n]
        ]
        add_parquet_file(tmp_path, SENSOR_READINGS, rows)
        readings_df = with_event_time(
            stream_table(spark, str(tmp_path), SENSOR_READINGS)
        )
        windows.start_final_hours(readings_df, store, drain).awaitTermination()

    for first_id in range(0, 3, at_once):
        process_deliveries(*range(first_id, first_id + at_once))
        expected = [("A", time_at(0), 2, 15.0)] if first_id + at_once > 1 else []
        assert collect_sorted_rows(store.read(windows.FINAL_HOURS)) == expected
    assert collect_sorted_rows(
        store.read(windows.OPEN_HOURS), "hour_start", "readings"
    ) == [(time_at(1), 2), (time_at(2), 1)]
    with pytest.raises(Exception, match="came after delivery 2"):
        process_deliveries(2)


def test_stream_overrides_shuffle_partitions_without_changing_session(
    spark, store, drain, awkward_dir
):
    readings_df = with_event_time(stream_table(spark, awkward_dir, SENSOR_READINGS))
    query = freshness.start_current_conditions(
        readings_df, store, replace(drain, partitions=3)
    )
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_finds_heavy_hitter_cities_with_bounded_counters(spark, store, drain, tmp_path):
    rng = random.Random(0)
    num_counters = 20
    exact_counts = Counter()
    for burst_city in ("early", "middle", None):
        cities = (
            ["steady"] * 200
            + [burst_city] * 400
            + [f"c{rng.randrange(500)}" for _ in range(900)]
        )
        exact_counts.update(filter(None, cities))
        add_parquet_file(
            tmp_path, SENSOR_READINGS, [(0, city, None, None) for city in cities]
        )
        readings_df = stream_table(spark, str(tmp_path), SENSOR_READINGS)
        totals.start_frequent_cities(
            readings_df, store, drain, num_counters
        ).awaitTermination()
        assert store.read(totals.FREQUENT_CITIES).count() <= num_counters + 1
    actual = collect_sorted_rows(totals.get_busiest_cities(store, one_in=num_counters))
    assert [city for city, *_ in actual] == ["early", "middle", "steady"]
    for city, estimate, all_readings in actual:
        assert all_readings == exact_counts.total()
        assert 0 <= exact_counts[city] - estimate <= all_readings / (num_counters + 1)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_busiest_city_estimates_are_within_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    counts_sql = "SELECT city, count(*) FROM sensor_readings WHERE city IS NOT NULL GROUP BY city"
    exact_counts = Counter(dict(connect_duckdb(data_dir).sql(counts_sql).fetchall()))
    actual = {row.city: row for row in approx_busiest_cities(spark, data_dir).collect()}
    assert {
        city
        for city, count in exact_counts.items()
        if count * 500 >= exact_counts.total()
    } <= actual.keys()
    for city, row in actual.items():
        assert row.all_readings == exact_counts.total() <= exact_counts[city] * 1000
        assert (
            abs(row.estimated_readings - exact_counts[city]) * 1000
            <= exact_counts.total()
        )
