"""Tests for alert operator code paths that require very large groups or long chains."""

import random
from datetime import timedelta

import pytest

from tests.building import (
    time_at,
    make_df,
    make_readings_df,
    collect_sorted_rows,
    write_tables,
)
from tests.comparing import assert_matches_sql, get_reference_sql
from thermotide.operators.alert_history import alert_lead_up
from thermotide.operators.cooldown import alert_cooldown
from thermotide.operators.series import compute_ewma
from thermotide.operators.spatial import alert_areas
from thermotide.plans.catalog import JOBS
from thermotide.schemas import ALERTS, CITY_CATALOG, HEAT_ALERT
from thermotide.sources.frames import read_table


@pytest.mark.parametrize("max_walked", [0, 30])
def test_cooldown_matches_sql_for_large_groups(
    spark, awkward_dir, as_if_huge, max_walked
):
    sent_df = alert_cooldown(
        read_table(spark, awkward_dir, ALERTS), max_walked=max_walked
    )
    assert_matches_sql(sent_df, get_reference_sql("alert_cooldown"), awkward_dir)


def test_global_ring_of_cities_splits_into_areas_only_after_two_gaps(spark):
    names = [f"{number:04d}" for number in random.Random(0).sample(range(1000), 1000)]
    cities = [
        (name, None, 0.0, index * 0.36 - 180, None) for index, name in enumerate(names)
    ]
    gaps_by_hour = {0: {100}, 24: {100, 400}}
    alerts = [
        (0, name, 40, HEAT_ALERT, time_at(hour))
        for hour, gap_indices in gaps_by_hour.items()
        for index, name in enumerate(names)
        if index not in gap_indices
    ]
    areas_df = alert_areas(
        make_df(spark, ALERTS, alerts), make_df(spark, CITY_CATALOG, cities)
    )
    assert set(
        collect_sorted_rows(areas_df, "event_date", "area_name", "area_cities")
    ) == {
        (time_at(0).date(), min(names[:100] + names[101:]), 999),
        (time_at(24).date(), min(names[101:400]), 299),
        (time_at(24).date(), min(names[:100] + names[401:]), 699),
    }


@pytest.mark.parametrize("name", ["alert_areas", "neighbour_deviation"])
def test_spatial_jobs_match_sql_with_skewed_city_density(spark, tmp_path, name):
    rng = random.Random(0)
    coords = [(rng.gauss(60, 0.1), rng.gauss(179.9, 0.2)) for _ in range(100)]
    coords += [(rng.gauss(10, 0.03), rng.gauss(10, 0.03)) for _ in range(30)] + coords[
        :10
    ]
    coords += [(rng.uniform(57, 63), rng.uniform(174, 186)) for _ in range(200)]
    cities = [
        (f"c{index}", None, lat, (lon + 180) % 360 - 180, 0)
        for index, (lat, lon) in enumerate(coords)
    ]
    readings = [
        (n, rng.choice(cities)[0], rng.randrange(36, 46), time_at(24 * (n % 2)))
        for n in range(700)
    ]
    tables = {
        "city_catalog": cities,
        "raw_weather": readings,
        "weather_alerts": [(*row[:3], HEAT_ALERT, row[3]) for row in readings],
    }
    data_dir = write_tables(tmp_path, tables)
    assert_matches_sql(JOBS[name](spark, data_dir), get_reference_sql(name), data_dir)


def test_ewma_is_exact_across_many_time_blocks(spark, as_if_huge):
    rng = random.Random(0)
    half_life = timedelta(minutes=1)
    readings = [
        ("A", rng.randrange(-50, 50), time_at(minutes=rng.randrange(1500)))
        for _ in range(600)
    ]
    for _, time, ewma in collect_sorted_rows(
        compute_ewma(make_readings_df(spark, readings), half_life)
    ):
        history = [
            (0.5 ** ((time - ts) / half_life), v) for _, v, ts in readings if ts <= time
        ]
        expected = sum(weight * value for weight, value in history) / sum(
            weight for weight, _ in history
        )
        assert ewma == pytest.approx(expected, abs=1e-10)


@pytest.mark.parametrize("sliced", [False, True])
def test_pre_alert_summary_handles_duplicates_nulls_and_tied_timestamps(
    spark, request, sliced
):
    if sliced:
        request.getfixturevalue("as_if_huge")
    readings = [
        ("A", 1, time_at(1)),
        ("A", 9, time_at(1, microseconds=-1)),
        ("A", 3, time_at(3.5)),
        ("A", 7, time_at(30)),
    ]
    readings += [
        (None, 5, time_at(2)),
        ("A", None, time_at(2)),
        ("A", 8, None),
        *[("A", 2, time_at(4))] * 40,
    ]
    alerts = [(1, "A", time_at(4))] * 2 + [
        (2, "A", time_at(7)),
        (3, None, time_at(4)),
        (4, "B", time_at(4)),
    ]
    alerts += [(None, "A", time_at(20)), (5, "A", None)]
    alerts_df = make_df(
        spark, ALERTS, [(id, city, 40, HEAT_ALERT, time) for id, city, time in alerts]
    )
    assert collect_sorted_rows(
        alert_lead_up(alerts_df, make_readings_df(spark, readings))
    ) == [
        (1, "A", 40, 2, 2, 1, 3),
        (1, "A", 40, 2, 2, 1, 3),
        (2, "A", 40, 40, 2, 2, 2),
        (3, None, 40, 1, 5, 5, 5),
        (4, "B", 40, 0, None, None, None),
        # A reading with a null timestamp matches both halves of a null-timestamp alert's lookback window.
        (5, "A", 40, 2, 8, 8, 8),
        (6, "A", None, 2, 5, 1, 9),
        (None, "A", 40, 0, None, None, None),
    ]
