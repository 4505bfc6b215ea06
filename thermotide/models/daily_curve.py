"""Fit each city's daily temperature cycle and detect anomalous days."""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    broadcast,
    col,
    cos,
    count,
    covar_pop,
    expr,
    greatest,
    hour,
    lit,
    median,
    pmod,
    sin,
    sqrt,
    transform,
)

from thermotide.functions.columns import clamp, trunc_div
from thermotide.functions.time import DAY, to_micros, utc_date
from thermotide.operators.ordered import number_rows
from thermotide.operators.quantiles import median_hundredths
from thermotide.sources.files import materialize
from thermotide.sources.frames import create_local_dataframe

_SLOT_HOURS = 3
_SLOTS_PER_DAY = 24 // _SLOT_HOURS
_SLOT_PAIRS = list(combinations_with_replacement(range(_SLOTS_PER_DAY), 2))
# Clamp deviations to this many degrees so that a single error code does not outrank a day that is
# anomalous throughout.
_MAX_DEVIATION = 15.0
# 99.9th percentile of the Mahalanobis distance for an eight-dimensional normal distribution.
_MAX_INLIER_DISTANCE = 5.11
# Variance added to every slot so that noise-free data does not give tiny deviations infinite scores.
_NOISE_FLOOR = 0.01


def fit_daily_cycle(readings: DataFrame, min_hours: int = 6) -> DataFrame:
    """Fit an intercept plus cosine and sine terms of the UTC time of day for each city.

    A single aggregation computes the means and covariances for the closed-form least-squares fit.
    Cities with readings in fewer than ``min_hours`` distinct hours of the day are excluded.
    """
    angle = pmod(to_micros("event_time"), lit(DAY)) * (2 * math.pi / DAY)
    terms = readings.select(
        "city",
        cos(angle).alias("c"),
        sin(angle).alias("s"),
        col("temperature").cast("double").alias("t"),
        expr("shiftleft(1, hour(event_time))").alias("hour_bit"),
    )
    moments = terms.groupBy("city").agg(
        count("*").alias("readings"),
        bit_count(bit_or("hour_bit")).alias("hours"),
        *(avg(name).alias(name) for name in "cst"),
        *(
            covar_pop(a, b).alias(a + b)
            for a, b in combinations_with_replacement("cst", 2)
        ),
    )
    return (
        moments.filter(col("hours") >= min_hours)
        .withColumns(
            {
                "cos_term": expr("(ct * ss - st * cs) / (cc * ss - cs * cs)"),
                "sin_term": expr("(st * cc - ct * cs) / (cc * ss - cs * cs)"),
            }
        )
        .selectExpr(
            "city",
            "readings",
            "t - cos_term * c - sin_term * s AS base_level",
            "cos_term",
            "sin_term",
            "sqrt(greatest(tt - cos_term * ct - sin_term * st, 0D)) AS rmse",
        )
    )


def _build_deviation_curves(readings: DataFrame) -> DataFrame:
    """Build a ``curve`` of deviations from the city's baseline for each city and date.

    ``covered`` is a bitmask of slots with readings. Missing slots are imputed with the day's mean
    deviation.
    """
    slot = trunc_div(hour("event_time"), _SLOT_HOURS).alias("slot")
    slot_window = Window.partitionBy("city", "slot")
    deviation = (col("median") - median("median").over(slot_window)) / 100
    slot_deviations = (
        expr(f"coalesce(max(if(slot = {index}, departure, NULL)), avg(departure))")
        for index in range(_SLOTS_PER_DAY)
    )
    curve = transform("departures", lambda d: clamp(d, -_MAX_DEVIATION, _MAX_DEVIATION))
    return (
        readings.groupBy("city", utc_date("event_time").alias("event_date"), slot)
        .agg(median_hundredths().alias("median"), count("*").alias("readings"))
        .repartition("city")
        .withColumns({"departure": deviation, "days": count("*").over(slot_window)})
        .groupBy("city", "event_date")
        .agg(
            F.sum("readings").alias("readings"),
            count("*").alias("slots"),
            F.min("days").alias("usual_days"),
            expr("bit_or(shiftleft(1, int(slot))) AS covered"),
            array(*slot_deviations).alias("departures"),
            expr("max(struct(abs(departure) AS size, slot, departure)) AS worst"),
        )
        .withColumn("curve", curve)
        .drop("departures")
    )


def _estimate_covariance(curves: DataFrame) -> np.ndarray:
    """Estimate the slot covariance matrix, down-weighting sparse days and short histories."""
    weight_sql = f"pow(slots / {_SLOTS_PER_DAY}, 2) * (1 - 1 / usual_days)"
    covariance_exprs = (
        f"try_divide(sum({weight_sql} * curve[{i}] * curve[{j}]), sum({weight_sql}))"
        for i, j in _SLOT_PAIRS
    )
    covariance = np.zeros((_SLOTS_PER_DAY, _SLOTS_PER_DAY))
    for (i, j), value in zip(
        _SLOT_PAIRS, curves.selectExpr(*covariance_exprs).first(), strict=True
    ):
        covariance[i, j] = covariance[j, i] = round(value or 0.0, 6)
    return covariance + _NOISE_FLOOR * np.eye(_SLOTS_PER_DAY)


def _with_anomaly_scores(curves: DataFrame, covariance: np.ndarray) -> DataFrame:
    """Score each curve by its Mahalanobis distance over the observed slots.

    ``score`` is the full-day distance with the same tail probability, using the Wilson-Hilferty
    approximation. The broadcast lookup has one row for each of the 255 non-empty sets of slots.
    """
    quadratic_forms = []
    for slot_mask in range(1, 1 << _SLOTS_PER_DAY):
        slots = [slot for slot in range(_SLOTS_PER_DAY) if slot_mask >> slot & 1]
        precision, submatrix_index = np.zeros_like(covariance), np.ix_(slots, slots)
        precision[submatrix_index] = np.linalg.inv(covariance[submatrix_index])
        quadratic_forms.append(
            (slot_mask, [precision[i, j] * (1 + (i != j)) for i, j in _SLOT_PAIRS])
        )
    lookup_df = create_local_dataframe(
        curves.sparkSession,
        quadratic_forms,
        {"covered": "int", "form": "array<double>"},
    )
    squared_distance_sql = " + ".join(
        f"form[{n}] * curve[{i}] * curve[{j}]" for n, (i, j) in enumerate(_SLOT_PAIRS)
    )
    normal_deviate = expr(
        f"(cbrt(({squared_distance_sql}) / slots) - 1 + 2 / (9 * slots)) * sqrt(slots)"
    )
    cube_root = (
        normal_deviate / math.sqrt(_SLOTS_PER_DAY) + 1 - 2 / (9 * _SLOTS_PER_DAY)
    )
    score = sqrt(_SLOTS_PER_DAY * greatest(cube_root, lit(0.0)) ** 3)
    return curves.join(broadcast(lookup_df), "covered").withColumn("score", score)


def rank_anomalous_city_days(
    readings: DataFrame, places: int | None = None
) -> DataFrame:
    """Rank city-days by anomaly score, returning only the top ``places`` if given.

    Each day is represented by the deviations of its eight three-hour medians from the city's
    baseline. The covariance across all days captures common patterns, such as a slightly warmer day
    overall, and each day is scored on its observed ``slots``. The covariance is re-estimated twice
    without outliers, which would otherwise inflate it.

    ``odd_hour`` is the UTC start hour of the slot with the largest deviation. ``usual_days`` is the
    smallest sample size, in days, among the day's slot baselines. A slot observed on only one day
    is its own baseline, so its deviation is zero.
    """
    curves = materialize(_build_deviation_curves(readings), "day-curves")
    scored_df = _with_anomaly_scores(curves, _estimate_covariance(curves))
    for _ in range(2):
        scored_df = _with_anomaly_scores(
            curves,
            _estimate_covariance(
                scored_df.filter(col("score") <= _MAX_INLIER_DISTANCE)
            ),
        )
    daily_scores = scored_df.select(
        *("city", "event_date", "readings", "score", "slots", "usual_days"),
        (col("worst.slot") * _SLOT_HOURS).cast("int").alias("odd_hour"),
        "worst.departure",
    )
    sort_columns = ["calmness", "city", "event_date"]
    ranked_df = daily_scores.withColumn("calmness", -col("score"))
    ranked_df = (
        ranked_df if places is None else ranked_df.orderBy(sort_columns).limit(places)
    )
    return number_rows(ranked_df, sort_columns, "place").select(
        "place", *daily_scores.columns
    )
