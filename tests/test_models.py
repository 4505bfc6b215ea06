"""Tests of model fits against NumPy least squares and of predictions against held-out days."""

import math
import random
import statistics
from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, input_file_name

from tests.building import time_at, make_readings_df, collect_sorted_rows, session_conf
from tests.comparing import assert_matches_sql
from thermotide.models import (
    climate,
    daily_curve,
    faults,
    forecast,
    freeze,
    network_index,
)
from thermotide.models.linear import LinearModel, fit_linear, fit_logistic
from thermotide.operators.ordered import SLICE_ROWS_KEY
from thermotide.plans import models
from thermotide.plans.common import cast_decimals_to_double
from thermotide.plans.models import TRAINING_END
from thermotide.schemas import READINGS, REVIEWS
from thermotide.session import SHUFFLE_PARTITIONS_KEY
from thermotide.sources.frames import read_table


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def report_to_pandas(df):
    return cast_decimals_to_double(df).toArrow().to_pandas()


def lower_temperatures_from(readings_df, start_time):
    """Set the temperature of every reading at or after ``start_time`` to -20."""
    temperature_expr = (
        f"if(event_time >= TIMESTAMP_NTZ '{start_time}', -20, temperature)"
    )
    return readings_df.withColumn(
        "temperature", expr(temperature_expr).cast("decimal(5,2)")
    )


def assert_index_is_the_least_squares_fit(readings_df):
    means = report_to_pandas(
        readings_df.selectExpr("city", "date(event_time) AS day", "temperature")
    )
    means = means.groupby(["day", "city"], as_index=False).temperature.mean()
    days, cities = (
        pd.get_dummies(means[name]).to_numpy(float) for name in ("day", "city")
    )
    day_effects = np.linalg.lstsq(np.hstack([days, cities]), means.temperature)[0][
        : days.shape[1]
    ]
    connected = days.T @ cities @ cities.T @ days > 0
    for _ in range(10):
        connected = connected @ connected
    daily_stats = means.groupby("day").temperature.agg(["size", "mean"])
    expected = day_effects + connected @ (
        daily_stats["mean"] - day_effects
    ) / connected.sum(axis=1)

    actual = report_to_pandas(
        network_index.compute_network_temperature_index(readings_df).orderBy(
            "event_date"
        )
    )
    assert [*zip(actual.event_date, actual.cities)] == [*daily_stats["size"].items()]
    assert actual.plain_mean.to_numpy() == pytest.approx(
        daily_stats["mean"].to_numpy(), abs=1e-9
    )
    assert actual.adjusted_mean.to_numpy() == pytest.approx(expected, abs=1e-8)


def test_network_index(spark, data_dir):
    assert_index_is_the_least_squares_fit(read_table(spark, data_dir, READINGS))


def test_network_index_with_chained_dates_and_disconnected_components(spark):
    rng = random.Random(0)
    days = rng.sample(range(8), 8)
    city_days = [(f"link {n}", days[n + step]) for n in range(7) for step in (0, 1)]
    city_days += [("alone", 20), ("x", 30), ("x", 31), ("y", 30), ("y", 31), ("z", 31)]
    readings = [(city, rng.randrange(40), time_at(24 * day)) for city, day in city_days]
    assert_index_is_the_least_squares_fit(make_readings_df(spark, readings))


def test_daily_cycle_matches_least_squares_fit(spark, data_dir):
    fits_by_city = {
        row.city: row[1:] for row in models.daily_cycle_fit(spark, data_dir).collect()
    }
    for city, rows in report_to_pandas(read_table(spark, data_dir, READINGS)).groupby(
        "city"
    ):
        day_fraction = (
            rows.event_time.to_numpy("datetime64[us]").astype(int)
            % 86_400_000_000
            / 86.4e9
        )
        if len(set((day_fraction * 24 + 1e-12).astype(int))) >= 6:
            angle = 2 * np.pi * day_fraction
            design_matrix = np.column_stack(
                [np.ones(len(rows)), np.cos(angle), np.sin(angle)]
            )
            coefficients = np.linalg.lstsq(design_matrix, rows.temperature)[0]
            rmse = math.sqrt(
                np.mean((design_matrix @ coefficients - rows.temperature) ** 2)
            )
            assert fits_by_city.pop(city) == pytest.approx(
                (len(rows), *coefficients, rmse), abs=1e-8
            )
    assert fits_by_city == {}


def test_climate_clustering_converges_deterministically_and_beats_quantile_split(
    spark, data_dir
):
    readings_df = read_table(spark, data_dir, READINGS)
    clusters_df = models.climate_groups(spark, data_dir)
    assert collect_sorted_rows(clusters_df) == collect_sorted_rows(
        climate.cluster_cities_by_climate(readings_df.repartition(3, "id"))
    )

    actual = report_to_pandas(clusters_df).sort_values(["p50", "city"])
    temps_by_city = {
        c: np.sort(v)
        for c, v in report_to_pandas(readings_df).groupby("city").temperature
        if len(v) >= 24
    }
    assert {row[1]: row[2:5] for row in actual.itertuples()} == {
        city: tuple(
            v[-(-len(v) * percentile // 100) - 1] for percentile in (10, 50, 90)
        )
        for city, v in temps_by_city.items()
    }
    points = actual[["p10", "p50", "p90"]]
    centroids = points.groupby(actual.climate).mean()
    assert list(centroids.index) == list(range(min(5, len(points.drop_duplicates()))))
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(actual)), actual.climate]
    assert actual.centre_distance.to_numpy() == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert np.mean(assigned_distances - distances.min(axis=1) <= 0.01) >= 0.99
    baseline_clusters = np.array_split(points.to_numpy(), 5)
    assert (assigned_distances**2).sum() <= sum(
        ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in baseline_clusters
    )


@pytest.mark.parametrize(
    ("levels", "groups"),
    [([5] * 9, 1), ([1] * 12 + [2, 30], 3), ([1] * 30 + [2, 3, 4, 5, 6], 5)],
)
def test_no_empty_clusters_when_cities_have_identical_features(spark, levels, groups):
    readings_df = make_readings_df(
        spark, [(f"c{n}", level, time_at()) for n, level in enumerate(levels)]
    )
    actual = climate.cluster_cities_by_climate(readings_df, min_readings=1).collect()
    assert {row.climate for row in actual} == set(range(groups))


def test_anomalous_daily_curves_rank_above_uniformly_warm_days(spark):
    rng = random.Random(0)
    readings = []
    for city in range(10):
        for day in range(14):
            daily_offset = 6 if (city, day) == (1, 3) else rng.gauss(0, 3)
            amplitude = {(2, 5): -4, (7, 9): 0}.get((city, day), 4)
            for hour in range(24):
                cycle = amplitude * math.sin(hour / 24 * math.tau)
                temperature = 2 * city + daily_offset + cycle + rng.gauss(0, 0.3)
                readings.append(
                    (f"c{city}", round(temperature, 2), time_at(24 * day + hour))
                )
    actual = collect_sorted_rows(
        daily_curve.rank_anomalous_city_days(
            make_readings_df(spark, readings), places=5
        )
    )
    assert [row[:3] for row in actual[:2]] == [
        (1, "c2", time_at(120).date()),
        (2, "c7", time_at(216).date()),
    ]
    assert len(actual) == 5 and actual[1][4] > 3 * actual[2][4]


def test_forecasts_beat_last_known_value_baseline(spark, data_dir, medium_dir):
    result_df = models.forecast_three_hours_ahead(spark, data_dir)
    assert_matches_sql(result_df.drop("forecast"), models.FORECAST_HOURS_SQL, data_dir)
    predictions = report_to_pandas(result_df)
    assert np.isfinite(predictions.forecast).all()
    if data_dir == medium_dir:
        median_errors = (
            predictions[["forecast", "last_known"]]
            .sub(predictions.actual, axis=0)
            .abs()
            .median()
        )
        assert median_errors.forecast <= 0.4 * median_errors.last_known


def test_large_forecast_uses_more_tasks_than_shuffle_partitions(spark):
    readings_df = spark.range(1_200_000).selectExpr(
        "string(id % 500) AS city",
        "CAST(id % 31 AS decimal(5,2)) AS temperature",
        "TIMESTAMP_NTZ '2024-03-08' + INTERVAL 1 HOUR * (id div 200000) AS event_time",
    )
    with session_conf(spark, {SHUFFLE_PARTITIONS_KEY: "1"}):
        forecasts_df = forecast.forecast_hourly_medians(readings_df, TRAINING_END)
    # Each task writes its examples to a separate file.
    rows_per_task = [
        size for _, size in forecasts_df.groupBy(input_file_name()).count().collect()
    ]
    assert sum(rows_per_task) == 500 * 3 and max(rows_per_task) < sum(rows_per_task) / 2


@pytest.mark.parametrize(
    "slice_rows", [2, 60, 10_000], ids=["all busy", "one busy", "none busy"]
)
def test_hourly_medians_are_exact_for_high_and_low_volume_cities(spark, slice_rows):
    rng = random.Random(0)
    hourly_values = {
        (city, hour): [rng.randrange(-300, 300) for _ in range(min_count + hour)]
        for city, min_count in (("busy", 40), ("quiet", 1))
        for hour in range(6)
    }
    readings = [
        (city, x / 100, time_at(hour))
        for (city, hour), xs in hourly_values.items()
        for x in xs
    ]
    with session_conf(spark, {SLICE_ROWS_KEY: str(slice_rows)}):
        result_df = forecast.forecast_hourly_medians(
            make_readings_df(spark, [*readings, ("quiet", None, time_at(3))]), time_at()
        )
    medians = {
        key: statistics.median(values) / 100 for key, values in hourly_values.items()
    }
    assert collect_sorted_rows(result_df.drop("forecast")) == [
        (city, time_at(hour), median, medians[city, hour - 3])
        for (city, hour), median in medians.items()
        if hour >= 3
    ]


def test_freeze_risk_beats_constant_and_previous_day_baselines(
    spark, data_dir, medium_dir
):
    result_df = models.freeze_risk_next_day(spark, data_dir)
    assert_matches_sql(result_df.drop("risk"), models.FREEZE_DAYS_SQL, data_dir)
    predictions = report_to_pandas(result_df)
    assert predictions.risk.between(0, 1).all()
    if data_dir == medium_dir:
        brier_score = ((predictions.risk - predictions.froze) ** 2).mean()
        assert brier_score <= predictions.froze.var(ddof=0) / 2
        assert brier_score < (predictions.froze != predictions.froze_before).mean()


def test_faulty_readings_score_higher_than_valid_readings(spark, data_dir, medium_dir):
    result_df = models.faulty_reading_scores(spark, data_dir)
    assert_matches_sql(
        result_df.drop("fault_score"), models.SCORED_READINGS_SQL, data_dir
    )
    predictions = report_to_pandas(result_df)
    assert predictions.fault_score.between(0, 1).all()
    if data_dir == medium_dir:
        faulty_scores, valid_scores = (
            predictions.fault_score[predictions.faulty == label].to_numpy()
            for label in (True, False)
        )
        assert np.mean((np.sign(faulty_scores[:, None] - valid_scores) + 1) / 2) >= 0.9


def test_forecast_ignores_readings_after_last_known_hour(spark, small_dir):
    def get_first_forecasts(readings_df):
        forecasts_df = forecast.forecast_hourly_medians(readings_df, TRAINING_END)
        first_hour_df = forecasts_df.where(
            f"hour_start = TIMESTAMP_NTZ '{TRAINING_END}'"
        )
        return collect_sorted_rows(first_hour_df, "city", "forecast")

    readings_df = read_table(spark, small_dir, READINGS)
    modified_df = lower_temperatures_from(
        readings_df, datetime(2024, 3, 7, 22)
    ).repartition(5)
    assert get_first_forecasts(modified_df) == get_first_forecasts(readings_df) != []


def test_freeze_risk_ignores_readings_from_target_day(spark, medium_dir):
    def get_first_risks(readings_df):
        risks_df = freeze.predict_freeze_risk(readings_df, TRAINING_END.date())
        return collect_sorted_rows(
            risks_df.where(f"event_date = '{TRAINING_END.date()}'"), "city", "risk"
        )

    readings_df = read_table(spark, medium_dir, READINGS)
    assert (
        get_first_risks(
            lower_temperatures_from(readings_df, TRAINING_END).repartition(5)
        )
        == get_first_risks(readings_df)
        != []
    )


def test_fault_scores_ignore_reviews_of_held_out_readings(spark, medium_dir):
    readings_df, reviews_df = (
        read_table(spark, medium_dir, spec) for spec in (READINGS, REVIEWS)
    )
    training_ids_df = readings_df.where(
        f"event_time < TIMESTAMP_NTZ '{TRAINING_END}'"
    ).selectExpr("id reading_id")
    scores = [
        collect_sorted_rows(
            faults.score_faults(readings_df, labels_df, TRAINING_END),
            "id",
            "fault_score",
        )
        for labels_df in (reviews_df, reviews_df.join(training_ids_df, "reading_id"))
    ]
    assert scores[0] == scores[1]


def test_single_class_training_data_still_produces_predictions(spark, small_dir):
    readings_df, reviews_df = (
        read_table(spark, small_dir, spec) for spec in (READINGS, REVIEWS)
    )
    risks_df = freeze.predict_freeze_risk(
        readings_df.where("temperature > 5"), TRAINING_END.date()
    )
    assert report_to_pandas(risks_df).risk.between(0, 0.5).all()
    scores = report_to_pandas(
        faults.score_faults(readings_df, reviews_df.where("NOT faulty"), TRAINING_END)
    )
    assert scores.fault_score.between(0, 1).all() and scores.fault_score.nunique() > 1


def test_regularized_fits_reach_optimum_with_few_labels(spark):
    rng = np.random.default_rng(0)
    prior = LinearModel({"x": 1.0}, intercept=-1.0)
    x, fits = rng.normal(size=50), []
    for y in (x > 1.2, x <= 1.2, np.zeros(50, dtype=bool)):
        training_df = spark.createDataFrame(
            pa.table({"x": x, "y": y, "value": y * 1.0})
        )
        fits.append(fit_logistic(training_df, "y", prior).coefficients)
        residuals = y - 1 / (1 + np.exp(-fits[-1][0] * x - fits[-1][1]))
        penalty_gradient = 0.3 * (fits[-1] - prior.coefficients)
        assert [residuals @ x, residuals.sum()] == pytest.approx(
            penalty_gradient, abs=1e-3
        )
        design_matrix = np.vstack(
            [np.column_stack([x, np.ones(50)]), np.sqrt(10) * np.eye(2)]
        )
        ridge = np.linalg.lstsq(design_matrix, [*y, *np.sqrt(10) * prior.coefficients])[
            0
        ]
        assert fit_linear(training_df, "value", prior).coefficients == pytest.approx(
            ridge, abs=1e-4
        )
    assert fits[0][0] > 1 > 0 > fits[1][0]
    assert fit_logistic(training_df.limit(0), "y", prior) == prior
    assert fit_linear(training_df.limit(0), "value", prior) == prior


def test_every_city_day_is_ranked(spark, data_dir):
    result_df = models.unusual_city_days(spark, data_dir).cache()
    city_days_sql = """SELECT city, event_time::DATE AS event_date, count(*) AS readings,
                     count(DISTINCT hour(event_time) // 3) AS slots FROM raw_weather GROUP BY ALL"""
    assert_matches_sql(
        result_df.select("city", "event_date", "readings", "slots"),
        city_days_sql,
        data_dir,
    )
    ranks, scores = zip(*collect_sorted_rows(result_df, "place", "score"))
    assert ranks == tuple(range(1, len(ranks) + 1)) and (np.diff(scores) <= 0).all()


def test_day_with_mostly_missing_readings_can_rank_first(spark):
    rng = random.Random(0)
    readings = [
        ("A", round(rng.gauss(10, 1), 2), time_at(hour)) for hour in range(24 * 20)
    ]
    result_df = daily_curve.rank_anomalous_city_days(
        make_readings_df(spark, [*readings, ("A", 24, time_at(24 * 20))]), places=1
    )
    assert collect_sorted_rows(result_df, "event_date", "slots") == [
        (time_at(24 * 20).date(), 1)
    ]
