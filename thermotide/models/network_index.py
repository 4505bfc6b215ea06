"""A network-wide daily mean temperature, adjusted for which cities reported on each date.

Each city's daily mean is modeled as a city effect plus a date effect. With the city effects
eliminated, the normal equations have one unknown per date and are solved by conjugate gradients.
Each iteration is one Spark pass over the distinct sets of dates on which cities report. Only
vectors with one entry per date are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    collect_list,
    count,
    date_from_unix_date,
    explode,
    expr,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    unix_date,
)

from thermotide.functions.time import utc_date
from thermotide.operators.metrics import total_columns
from thermotide.sources.files import materialize
from thermotide.sources.frames import create_local_dataframe

# The fit has converged when no date's mean residual exceeds this many degrees.
_TOLERANCE = 1e-11


class _ReportingPatterns:
    """The distinct sets of dates on which cities report, with the number of cities per set."""

    def __init__(self, cities: DataFrame, days: np.ndarray):
        self._count = len(days)
        indexes = transform("days", lambda day: array_position(lit(days), day) - 1)
        patterns = cities.groupBy(col("days.day").alias("days")).agg(
            count("*").alias("cities")
        )
        self._patterns = materialize(
            patterns.select(indexes.cast("array<int>").alias("dates"), "cities"),
            "date-sets",
        )

    def _per_date(
        self, vector: np.ndarray, pattern_expr: str, date_agg: Column
    ) -> np.ndarray:
        """Reduce each pattern's ``entries`` of ``vector`` to a ``value``, then aggregate by date."""
        entries = transform("dates", lambda date: get(lit(vector), date))
        rows = (
            self._patterns.withColumn("entries", entries)
            .withColumn("value", expr(pattern_expr))
            .select(explode("dates").alias("date"), "cities", "value")
            .groupBy("date")
            .agg(date_agg)
            .collect()
        )
        return np.array([value for _, value in sorted(rows)])

    def sum_of_city_means(self, effects: np.ndarray) -> np.ndarray:
        """Average the date effects per city, then sum these means over each date's cities."""
        mean_expr = (
            "aggregate(entries, 0D, (sum, entry) -> sum + entry) / size(entries)"
        )
        return self._per_date(effects, mean_expr, expr("sum(value * cities)"))

    def groups(self) -> np.ndarray:
        """Return each date's zero-based connected component; dates sharing a city are connected."""
        roots = np.arange(self._count)
        while roots.any():
            neighbor_roots = self._per_date(roots, "array_min(entries)", F.min("value"))
            if (neighbor_roots == roots).all():
                break
            np.minimum.at(roots, roots.copy(), neighbor_roots)
            while (roots != roots[roots]).any():
                roots = roots[roots]
        return np.unique(roots, return_inverse=True)[1]


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve the positive semidefinite system ``matvec(x) = rhs``, preconditioned by ``diagonal``."""
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = residual / diagonal
    for _ in range(10 * len(rhs) + 100):
        if np.abs(residual / diagonal).max() <= _TOLERANCE:
            return solution
        norm_sq = residual @ (residual / diagonal)
        product = matvec(direction)
        step = norm_sq / (direction @ product)
        solution += step * direction
        residual -= step * product
        direction = (
            residual / diagonal
            + (residual @ (residual / diagonal) / norm_sq) * direction
        )
    raise RuntimeError("the date effects did not converge")


def _compute_adjusted_means(
    cities: DataFrame, daily_stats: list[Row]
) -> list[tuple[int, float]]:
    if not daily_stats:
        return []
    days, counts, plain_means, excess = map(
        np.array, zip(*sorted(daily_stats), strict=True)
    )
    patterns = _ReportingPatterns(cities, days)
    group_ids = patterns.groups()

    def group_mean(values: np.ndarray) -> np.ndarray:
        return (np.bincount(group_ids, values) / np.bincount(group_ids))[group_ids]

    # Each group's excess must sum to zero for a solution to exist, so remove floating-point error.
    effects = _solve_conjugate_gradient(
        lambda vector: counts * vector - patterns.sum_of_city_means(vector),
        excess - counts * group_mean(excess) / group_mean(counts),
        counts,
    )
    adjusted_means = effects + group_mean(plain_means - effects)
    return list(zip(days.tolist(), adjusted_means.tolist(), strict=True))


def compute_network_temperature_index(readings: DataFrame) -> DataFrame:
    """Return the number of ``cities`` and the plain and adjusted mean of city means per UTC date.

    Within each connected component of dates, the adjusted and plain means have the same average.
    """
    cities = materialize(
        readings.groupBy("city", unix_date(utc_date("event_time")).alias("day"))
        .agg(*total_columns())
        .withColumn("mean", expr("hundredths / (readings * 100)"))
        .groupBy("city")
        .agg(
            # The array is bounded: one entry per calendar day.
            sort_array(collect_list(struct("day", "mean"))).alias("days"),
            avg("mean").alias("level"),
        ),
        "city-days",
    )
    daily_stats = (
        cities.select("level", inline("days"))
        .groupBy("day")
        .agg(
            count("*").alias("cities"),
            avg("mean").alias("plain_mean"),
            expr("sum(mean - level)").alias("excess"),
        )
    )
    adjusted_means = create_local_dataframe(
        readings.sparkSession,
        _compute_adjusted_means(cities, daily_stats.collect()),
        {"day": "int", "adjusted_mean": "double"},
    )
    return daily_stats.join(adjusted_means, "day").select(
        date_from_unix_date("day").alias("event_date"),
        "cities",
        "plain_mean",
        "adjusted_mean",
    )
