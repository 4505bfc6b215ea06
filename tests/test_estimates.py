"""Test sketches and sampling against exact results."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest

from tests.building import time_at, make_readings_df, collect_sorted_rows
from thermotide.operators import sketches, summaries
from thermotide.plans import weather
from thermotide.schemas import READINGS
from thermotide.sources.frames import read_table


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_percentile_rank_error_is_within_one_percentage_point(spark, data_dir):
    readings = collect_sorted_rows(
        read_table(spark, data_dir, READINGS), "temperature", "event_time"
    )
    values_by_day = group_by_key(
        (time.date().isoformat(), value) for value, time in readings
    )
    values_by_day["(all)"] = [value for value, _ in readings]
    actual = weather.approx_daily_percentiles(spark, data_dir).collect()
    assert {row.day_label: row.readings for row in actual} == {
        d: len(v) for d, v in values_by_day.items()
    }
    for row in actual:
        values = values_by_day[row.day_label]
        for percentile, estimate in ((5, row.p05), (50, row.p50), (95, row.p95)):
            assert bisect_right(values, estimate) * 100 >= (percentile - 1) * len(
                values
            )
            assert bisect_left(values, estimate) * 100 <= (percentile + 1) * len(values)


def test_daily_sketch_size_is_bounded(spark):
    rng = random.Random(0)
    readings_df = make_readings_df(
        spark, [("A", rng.randrange(-9000, 9000) / 100, time_at()) for _ in range(5000)]
    )
    weights = collect_sorted_rows(
        sketches.daily_sketches(readings_df, points=50), "weight"
    )
    assert len(weights) <= 50 and sum(weight for (weight,) in weights) == 5000


def test_distinct_city_estimates_are_within_five_percent(spark, data_dir):
    readings = collect_sorted_rows(
        read_table(spark, data_dir, READINGS), "city", "event_time"
    )
    cities_by_hour = group_by_key(
        (time.replace(minute=0, second=0, microsecond=0), city)
        for city, time in readings
    )
    actual = weather.approx_reporting_cities(spark, data_dir).collect()
    assert {row.hour_start: row.readings for row in actual} == {
        h: len(c) for h, c in cities_by_hour.items()
    }
    for row in actual:
        for estimate, window_hours in ((row.cities_hour, 1), (row.cities_24h, 24)):
            window_cities = (
                cities_by_hour.get(row.hour_start - timedelta(hours=lag), ())
                for lag in range(window_hours)
            )
            exact_count = len(set().union(*window_cities))
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_distinct_city_error_bound_holds_at_high_cardinality(spark):
    readings_df = spark.range(600_000).selectExpr(
        "string(id % 400000) AS city",
        "TIMESTAMP_NTZ '2024-03-01 00:00:00' + INTERVAL '1' HOUR * (id div 300000) AS event_time",
    )
    actual = collect_sorted_rows(sketches.estimate_reporting_cities(readings_df))
    assert actual[1][2:] == pytest.approx((300_000, 400_000), rel=0.05)


def test_sample_is_uniform_and_independent_of_partitioning(spark, data_dir):
    readings_df = read_table(spark, data_dir, READINGS)
    readings_by_city = group_by_key(
        (row[1], row) for row in collect_sorted_rows(readings_df)
    )
    sample = collect_sorted_rows(weather.sample_readings_per_city(spark, data_dir))
    assert sample == collect_sorted_rows(
        summaries.sample_per_city(readings_df.repartition(7, "temperature"))
    )

    sample_by_city = group_by_key((row[1], row) for row in sample)
    relative_ranks = []
    for city, rows in readings_by_city.items():
        assert (
            len(set(sample_by_city[city]))
            == len(sample_by_city[city])
            == min(20, len(rows))
        )
        assert {row[4] for row in sample_by_city[city]} == {
            len(rows) / len(sample_by_city[city])
        }
        relative_ranks += [
            (rows.index(row[:4]) + 0.5) / len(rows) for row in sample_by_city[city]
        ]
    assert abs(sum(relative_ranks) / len(relative_ranks) - 0.5) <= 1.5 / math.sqrt(
        len(relative_ranks)
    )
