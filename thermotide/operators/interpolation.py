"""Interpolate missing temperatures from the readings of nearby cities."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    ceil,
    col,
    collect_list,
    cos,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    sin,
    sqrt,
    struct,
    when,
)

from thermotide.functions.columns import clamp
from thermotide.functions.time import epoch_hour, hour_start
from thermotide.operators.proximity import squared_distances
from thermotide.operators.quantiles import compute_daily_medians, median_hundredths
from thermotide.operators.spatial import (
    EARTH_RADIUS_KM,
    HAS_POSITION,
    NEIGHBOUR_RANGE_KM,
    Grid,
    iter_tile_slices,
    replicate_to_tiles,
    extract_positions,
)
from thermotide.operators.tiles import ColumnBatch, map_tiles


def _row_medians(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the count and median of the non-NaN values in each row."""
    counts = np.count_nonzero(~np.isnan(values), axis=1)
    middle_idx = np.column_stack([(counts - 1) // 2, counts // 2])
    return counts, np.take_along_axis(np.sort(values), middle_idx, axis=1).mean(axis=1)


def _pivot_by_hour(series: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hours and a series-by-hour matrix, with NaN for missing values."""
    entries = series.flatten()
    hours, col_idx = np.unique(entries.field("hour").to_numpy(), return_inverse=True)
    values = np.full((len(series), len(hours)), np.nan)
    row_idx = np.repeat(np.arange(len(series)), pc.list_value_length(series).to_numpy())
    values[row_idx, col_idx] = entries.field("value").to_numpy()
    return hours, values


def _estimate_missing_hours(
    batch: pa.RecordBatch, bounds: np.ndarray, chord: float, min_shared_hours: int
) -> Iterator[ColumnBatch]:
    positions = extract_positions(batch)
    for query_slice, tile_slice in iter_tile_slices(batch, bounds):
        hours, values = _pivot_by_hour(batch["series"][tile_slice])
        for row, city_values in zip(range(query_slice.start, query_slice.stop), values):
            first, last = np.flatnonzero(~np.isnan(city_values))[[0, -1]]
            missing_idx = first + np.flatnonzero(np.isnan(city_values[first:last]))
            if not len(missing_idx):
                continue
            # This includes the city itself, which is harmless because its missing hours are NaN.
            neighbours = values[
                squared_distances(positions[[row]], positions[tile_slice])[0]
                <= chord**2
            ]
            shared_hours, offsets = _row_medians(city_values - neighbours)
            offsets[shared_hours < min_shared_hours] = np.nan
            donor_counts, estimates = _row_medians(
                (neighbours[:, missing_idx] + offsets[:, None]).T
            )
            if len(imputed_idx := np.flatnonzero(donor_counts)):
                yield {
                    "city": pa.repeat(batch["city"][row], len(imputed_idx)),
                    "hour": hours[missing_idx[imputed_idx]],
                    "donors": donor_counts[imputed_idx],
                    "estimate": estimates[imputed_idx] / 100,
                }


def fill_outages(
    readings: DataFrame,
    catalog: DataFrame,
    range_km: float = NEIGHBOUR_RANGE_KM,
    min_shared_hours: int = 24,
) -> DataFrame:
    """Impute an ``estimate`` for each missing hour between a city's first and last reading.

    A donor is a city within ``range_km`` that has at least ``min_shared_hours`` overlapping hours.
    Its offset is the median difference over those hours. The estimate is the median of the
    offset-adjusted values of the ``donors`` that reported in the missing hour. Hours with no donors
    are omitted, and imputed values are never reused as input.

    Each city's hourly medians are shuffled as one array, bounded in length by the log's time span.
    """
    grid = Grid(range_km)
    hourly_series = (
        readings.groupBy("city", epoch_hour("event_time").alias("hour"))
        .agg(median_hundredths().alias("value"))
        .groupBy("city")
        .agg(collect_list(struct("hour", "value")).alias("series"))
    )
    return map_tiles(
        replicate_to_tiles(hourly_series.join(grid.sites(catalog), "city")),
        [desc("asks")],
        partial(
            _estimate_missing_hours, chord=grid.chord, min_shared_hours=min_shared_hours
        ),
        "city string, hour long, donors long, estimate double",
    ).select("city", hour_start("hour").alias("hour_start"), "donors", "estimate")


def _compute_idw_weights(catalog: DataFrame, step: float, range_km: float) -> DataFrame:
    """Return the inverse squared distance weight for each city and grid point within range."""
    num_rows = round(180 / step)
    range_rad = range_km / EARTH_RADIUS_KM
    city_lat = radians("latitude")

    def get_index_bounds(
        degrees: Column, radius: Column | float
    ) -> tuple[Column, Column]:
        """Return the first and last grid index whose cell centre may be within ``radius``."""
        return floor((degrees - radius) / step - 0.5), ceil(
            (degrees + radius) / step - 0.5
        )

    min_row, max_row = get_index_bounds(col("latitude") + 90, math.degrees(range_rad))
    # A search area that contains a pole spans all longitudes.
    lon_radius = when(
        F.abs(city_lat) + range_rad < math.pi / 2,
        asin(math.sin(range_rad) / cos(city_lat)),
    )
    min_col, max_col = get_index_bounds(
        col("longitude") + 180, F.degrees(lon_radius.otherwise(math.pi))
    )
    grid_rows = sequence(greatest(min_row, lit(0)), least(max_row, lit(num_rows - 1)))

    point_lat = radians((col("grid_row") + 0.5) * step - 90)
    delta_lon = radians((col("grid_column") + 0.5) * step - 180 - col("longitude"))
    haversine = sin((point_lat - city_lat) / 2) ** 2
    haversine += cos(city_lat) * cos(point_lat) * sin(delta_lon / 2) ** 2
    return (
        catalog.filter(HAS_POSITION)
        .withColumn("grid_row", explode(grid_rows))
        .withColumn(
            "line",
            explode(sequence(min_col, least(max_col, min_col + (2 * num_rows - 1)))),
        )
        .withColumn("grid_column", pmod("line", lit(2 * num_rows)))
        .withColumn("km", 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0)))))
        .filter(col("km") <= range_km)
        .selectExpr(
            "city",
            "int(grid_row)",
            "int(grid_column)",
            "pow(greatest(km, 1D), -2) AS weight",
        )
    )


def daily_temperature_map(
    readings: DataFrame,
    catalog: DataFrame,
    step_degrees: float = 0.5,
    range_km: float = NEIGHBOUR_RANGE_KM,
) -> DataFrame:
    """Interpolate a ``temperature`` per UTC date at grid points with reporting ``cities`` in range.

    Applies inverse distance weighting (IDW) to the cities' daily medians, with a power of 2 and a
    minimum distance of 1 km. Grid points are cell centres, indexed from the South Pole and from
    longitude -180. Partial aggregation before the shuffle avoids skew at points with many cities.
    """
    weighted_mean = F.sum(col("median") * col("weight")) / F.sum("weight")
    return (
        compute_daily_medians(readings)
        .join(_compute_idw_weights(catalog, step_degrees, range_km), "city")
        .groupBy("event_date", "grid_row", "grid_column")
        .agg(
            count("*").alias("cities"),
            (clamp(weighted_mean, F.min("median"), F.max("median")) / 100).alias(
                "temperature"
            ),
        )
    )
