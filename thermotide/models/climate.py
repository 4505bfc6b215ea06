"""Cluster cities into climates using k-means on three temperature percentiles.

MLlib's k-means initialization depends on how the data is partitioned. This implementation starts
from equal-sized buckets ordered by median and uses integer sums, so the clusters are deterministic
and never worse than the initial bucketing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    greatest,
    lit,
    struct,
)

from thermotide.functions.columns import trunc_div
from thermotide.functions.temperature import to_hundredths
from thermotide.operators.ordered import number_rows
from thermotide.operators.quantiles import (
    percentile,
    percentile_name,
    value_counts,
    with_cumulative_weights,
)
from thermotide.sources.files import materialize

_PERCENTILES = (10, 50, 90)
_FEATURE_COLUMNS = tuple(map(percentile_name, _PERCENTILES))

# Convergence criterion: at most this fraction of cities is closer to another cluster's centroid
# by more than the margin, in hundredths of a degree.
_MISASSIGNED_FRACTION = 0.005
_MISASSIGNED_MARGIN = 0.5
_MAX_ITERATIONS = 500

Point = tuple[float, ...]
Centroids = list[Point]


def _build_city_features(readings: DataFrame, min_readings: int) -> DataFrame:
    return (
        with_cumulative_weights(value_counts(readings, ["city"]), ["city"])
        .filter(col("readings") >= min_readings)
        .groupBy("city")
        .agg(
            *(
                to_hundredths(percentile(p)).alias(percentile_name(p))
                for p in _PERCENTILES
            )
        )
    )


def _bucket_by_rank(rank: Column, num_rows: int, num_buckets: int) -> Column:
    """Split zero-based ranks into near-equal buckets, with the larger buckets first."""
    bucket_size, remainder = divmod(num_rows, num_buckets)
    return greatest(
        trunc_div(rank, bucket_size + 1), trunc_div(rank - remainder, bucket_size)
    )


def _centroid_distances(centroids: Centroids) -> Column:
    """Return an array of the row's Euclidean distance to each centroid."""
    centroids_sql = ", ".join(
        f"array({', '.join(f'{x!r}D' for x in centroid)})" for centroid in centroids
    )
    squared_distance_sql = " + ".join(
        f"pow({feature} - centre[{i}], 2)" for i, feature in enumerate(_FEATURE_COLUMNS)
    )
    return expr(
        f"transform(array({centroids_sql}), centre -> sqrt({squared_distance_sql}))"
    )


def _nearest(distances: Column) -> Column:
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _collect_cluster_stats(
    features: DataFrame, cluster_id: Column, *extra_aggs: Column
) -> list[Row]:
    """Collect one row of aggregates per non-empty cluster, sorted by cluster id."""
    feature_sums = (F.sum(feature).alias(feature) for feature in _FEATURE_COLUMNS)
    cluster_stats = features.groupBy(cluster_id.alias("group")).agg(
        count("*").alias("cities"), *feature_sums, *extra_aggs
    )
    return sorted(cluster_stats.collect())


def _compute_centroid(stats: Row) -> Point:
    return tuple(stats[feature] / stats.cities for feature in _FEATURE_COLUMNS)


def _run_kmeans(
    features: DataFrame, centroids: Centroids, num_cities: int
) -> tuple[Centroids, Centroids]:
    """Run Lloyd's algorithm. Return the centroids used for assignment and the cluster means."""
    num_clusters = len(centroids)
    prev_centroids: Centroids | None = None
    distances = col("distances")
    farthest_point = F.max(struct(array_min(distances), *_FEATURE_COLUMNS)).alias(
        "farthest"
    )
    for _ in range(_MAX_ITERATIONS):
        # When `centroids` are the means of the clusters assigned by `prev_centroids`, this pass
        # also checks those clusters for convergence.
        assigned_distance = (
            get(distances, _nearest(_centroid_distances(prev_centroids)))
            if prev_centroids
            else lit(math.inf)
        )
        misassigned_count = count_if(
            assigned_distance - array_min(distances) > _MISASSIGNED_MARGIN
        ).alias("misplaced")
        distances_df = features.withColumn("distances", _centroid_distances(centroids))
        cluster_stats = _collect_cluster_stats(
            distances_df, _nearest(distances), misassigned_count, farthest_point
        )
        if (
            prev_centroids
            and sum(row.misplaced for row in cluster_stats)
            <= _MISASSIGNED_FRACTION * num_cities
        ):
            return prev_centroids, centroids
        prev_centroids = centroids
        centroids = [_compute_centroid(row) for row in cluster_stats]
        if len(centroids) < num_clusters:
            prev_centroids = None
            centroids.append(max(row.farthest for row in cluster_stats)[1:])
    raise RuntimeError(f"the climate groups did not settle in {_MAX_ITERATIONS} steps")


def cluster_cities_by_climate(
    readings: DataFrame, num_clusters: int = 5, min_readings: int = 24
) -> DataFrame:
    """Return the ``climate`` cluster and centroid distance of each city with enough readings."""
    features = materialize(
        _build_city_features(readings, min_readings), "climate-points"
    )
    num_cities, num_distinct_points = features.agg(
        count("*"), count_distinct(*_FEATURE_COLUMNS)
    ).first()
    assignment_centroids = cluster_means = [(0.0,) * len(_FEATURE_COLUMNS)]
    if num_cities:
        initial_cluster = _bucket_by_rank(
            col("rank") - 1, num_cities, min(num_clusters, num_distinct_points)
        )
        ranked_df = number_rows(features, ["p50", "city"], "rank")
        assignment_centroids, cluster_means = _run_kmeans(
            features,
            [
                _compute_centroid(row)
                for row in _collect_cluster_stats(ranked_df, initial_cluster)
            ],
            num_cities,
        )
    return features.withColumn(
        "climate", _nearest(_centroid_distances(assignment_centroids))
    ).select(
        "city",
        *((col(feature) / 100).alias(feature) for feature in _FEATURE_COLUMNS),
        "climate",
        (get(_centroid_distances(cluster_means), "climate") / 100).alias(
            "centre_distance"
        ),
    )
