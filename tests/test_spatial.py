"""Tests that neighbour search in dense areas is exact and far cheaper than comparing all pairs."""

import random

import numpy as np
import pytest

from tests.building import time_at, write_tables
from tests.comparing import assert_matches_sql, get_reference_sql
from thermotide.operators import proximity, spatial
from thermotide.plans.catalog import JOBS
from thermotide.schemas import ALERTS, CITY_CATALOG, HEAT_ALERT, READINGS


@pytest.fixture
def distances(monkeypatch):
    """Record the number of distances computed by each ``squared_distances`` call."""
    counts, original = [], proximity.squared_distances

    def spy_squared_distances(left, right):
        counts.append(len(left) * len(right))
        return original(left, right)

    monkeypatch.setattr(proximity, "squared_distances", spy_squared_distances)
    return counts


def random_points_in_square(num_points, side=200):
    return np.random.default_rng(num_points).uniform(0, side, (num_points, 3)) * [
        1,
        1,
        0,
    ]


def test_middle_values_are_exact_at_subquadratic_cost(distances):
    costs = []
    for num_cities in (1000, 2000, 4000):
        points = random_points_in_square(num_cities)
        values = np.random.default_rng(0).integers(300, size=num_cities) / 2
        points[:100] = points[0]
        distances.clear()
        counts, middle_values = proximity.find_middle_values_in_range(
            points, points, values, 50
        )
        costs.append(sum(distances))
        for city in range(0, num_cities, 7):
            nearby_values = np.sort(
                values[np.linalg.norm(points - points[city], axis=1) <= 50]
            )
            assert [counts[city], *middle_values[city]] == [
                len(nearby_values),
                *nearby_values[len(nearby_values) // 2 - 1 :][:3],
            ]
    assert costs[1] < 3.2 * costs[0] and costs[2] < 3.2 * costs[1]


@pytest.mark.parametrize(("gap", "reached"), [(50.01, []), (49.9, [7])])
def test_dense_clusters_at_radius_boundary_avoid_all_pairs_comparison(
    distances, gap, reached
):
    query_points = random_points_in_square(3000, side=25)
    candidate_points = random_points_in_square(3001, side=25) + [25 + gap, 0, 0]
    assert (
        proximity.find_groups_in_range(
            query_points, candidate_points, np.full(3001, 7), 50
        ).tolist()
        == reached
    )
    assert sum(distances) < 0.02 * len(query_points) * len(candidate_points)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write dense city clusters at the antimeridian and the North Pole, with some hours missing."""
    rng = random.Random(0)
    coordinates = [
        (rng.uniform(0, 1), (rng.uniform(179.5, 180.5) + 180) % 360 - 180)
        for _ in range(400)
    ]
    coordinates += [
        (rng.uniform(89.2, 90), rng.uniform(-180, 180)) for _ in range(30)
    ] + [(0.25, 179.75)] * 40
    catalog = [
        (f"c{index}", None, *lat_lon, None) for index, lat_lon in enumerate(coordinates)
    ]
    readings = [
        (city, rng.randrange(400) / 10, time_at(hour))
        for city, *_ in catalog
        for hour in range(30)
        if rng.random() < 0.9
    ]
    readings_with_ids = [(id, *reading) for id, reading in enumerate(readings)]
    alerts = [
        (
            id,
            rng.choice(catalog)[0],
            40,
            HEAT_ALERT,
            time_at(24 * (id % 30) * (id % 3 == 0)),
        )
        for id in range(150)
    ]
    tables = {
        CITY_CATALOG.name: catalog,
        READINGS.name: readings_with_ids,
        ALERTS.name: alerts,
    }
    return write_tables(tmp_path_factory.mktemp("crowded"), tables)


@pytest.mark.parametrize(
    "name",
    ["neighbour_deviation", "alert_areas", "fill_outages", "daily_temperature_map"],
)
def test_split_dense_cells_match_all_pairs_reference(
    spark, crowded_dir, monkeypatch, name
):
    monkeypatch.setattr(spatial, "LANE_CITIES", 25)
    result_df = JOBS[name](spark, crowded_dir).cache()
    assert result_df.count() > 20
    assert_matches_sql(result_df, get_reference_sql(name), crowded_dir)
