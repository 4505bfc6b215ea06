"""Spatial neighbour queries over cities.

Cities are represented as 3D Cartesian points, so the poles and the antimeridian need no special
handling. Space is partitioned into cubic cells small enough that any two cities in a cell are
neighbours. Each cell's cities are sent to one task along with the surrounding cities, so city pairs
are never materialized as rows. Dense cells are salted into several buckets (``lanes``).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    cos,
    desc,
    explode,
    expr,
    floor,
    get,
    inline,
    lit,
    pmod,
    radians,
    sequence,
    sin,
    struct,
    when,
    xxhash64,
)

from thermotide.functions.time import utc_date
from thermotide.operators import proximity
from thermotide.operators.components import connected_components
from thermotide.operators.lookup import LookupTable
from thermotide.operators.quantiles import compute_daily_medians
from thermotide.operators.tiles import ColumnBatch, map_tiles
from thermotide.sources.files import materialize

EARTH_RADIUS_KM = 6371.0
NEIGHBOUR_RANGE_KM = 50.0
HAS_POSITION = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"

# Target number of query cities per tile.
LANE_CITIES = 2_048

# Per-axis strides for packing 3D cell coordinates into a single cell id.
_STRIDES = {"x": 1 << 42, "y": 1 << 21, "z": 1}


@dataclass(frozen=True)
class Grid:
    """A spatial grid index for a search radius given as a great-circle distance."""

    range_km: float

    def __post_init__(self) -> None:
        if not 0.1 <= self.range_km <= math.pi * EARTH_RADIUS_KM:
            raise ValueError(f"a range of {self.range_km} km is not supported")

    @property
    def chord(self) -> float:
        """The search radius as a straight-line (chord) distance in km."""
        return 2 * EARTH_RADIUS_KM * math.sin(self.range_km / (2 * EARTH_RADIUS_KM))

    def _positions(self, catalog: DataFrame) -> DataFrame:
        lat = radians("latitude")
        lon = radians("longitude")
        cell_size = self.chord / math.sqrt(3) * (1 - 1e-9)
        cell_id = sum(
            floor(col(axis) / cell_size) * stride for axis, stride in _STRIDES.items()
        )
        return (
            catalog.filter(HAS_POSITION)
            .select(
                "city",
                (EARTH_RADIUS_KM * cos(lat) * cos(lon)).alias("x"),
                (EARTH_RADIUS_KM * cos(lat) * sin(lon)).alias("y"),
                (EARTH_RADIUS_KM * sin(lat)).alias("z"),
            )
            .withColumn("cell", cell_id)
        )

    def sites(self, catalog: DataFrame) -> DataFrame:
        """Return ``x``, ``y``, ``z`` and ``cell`` for each city with valid coordinates.

        ``reach`` lists the cells that may contain a neighbour: at most 125, including its own.
        """
        positions = self._positions(catalog)
        cell_offsets = [
            sum(
                step * stride
                for step, stride in zip(steps, _STRIDES.values(), strict=True)
            )
            for steps in product(range(-2, 3), repeat=3)
        ]
        bounding_boxes = positions.groupBy(col("cell").alias("other_cell")).agg(
            ceil(F.count("*") / LANE_CITIES).alias("lanes"),
            *(F.min(axis).alias(f"min_{axis}") for axis in _STRIDES),
            *(F.max(axis).alias(f"max_{axis}") for axis in _STRIDES),
        )
        candidate_cells = bounding_boxes.withColumn(
            "shift", explode(lit(np.array(cell_offsets)))
        ).withColumn("cell", expr("other_cell + shift"))
        axis_distances = (
            expr(f"greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0D)")
            for axis in _STRIDES
        )
        return (
            LookupTable(candidate_cells, ["cell"])
            .attach_to(positions, "inner")
            .filter(
                sum(distance * distance for distance in axis_distances) <= self.chord**2
            )
            .groupBy(*positions.columns)
            .agg(collect_list(struct("other_cell", "lanes")).alias("reach"))
        )


def replicate_to_tiles(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Replicate each site row to one ``tile`` per salt bucket of every cell in its ``reach``.

    ``asks`` marks one replica as the query row. Only rows with equal ``keys`` share a tile.
    """
    is_own_bucket = pmod(xxhash64("city"), "lanes") == col("lane")
    return (
        rows.select("*", inline("reach"))
        .withColumn("lane", explode(sequence(lit(0), col("lanes") - 1)))
        .withColumn("tile", xxhash64("other_cell", "lane", *keys))
        .withColumn("asks", is_own_bucket & (col("other_cell") == col("cell")))
        .drop("reach", "lanes", "lane")
    )


def extract_positions(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch[axis].to_numpy() for axis in _STRIDES])


def iter_tile_slices(
    batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[tuple[slice, slice]]:
    """Yield (query rows, all rows) slices for each tile with query rows, which must sort first."""
    is_query = batch["asks"].to_numpy(zero_copy_only=False)
    query_counts = np.add.reduceat(is_query, bounds[:-1], dtype=np.int64).tolist()
    for (start, end), count in zip(pairwise(bounds.tolist()), query_counts):
        if count:
            yield slice(start, start + count), slice(start, end)


def _compute_neighbour_middle_values(
    batch: pa.RecordBatch, bounds: np.ndarray, chord: float
) -> Iterator[ColumnBatch]:
    positions = extract_positions(batch)
    values = batch["median"].to_numpy()
    counts = np.zeros(len(batch), dtype=np.int64)
    middle_values = np.zeros((len(batch), 3))
    for query_slice, tile_slice in iter_tile_slices(batch, bounds):
        counts[query_slice], middle_values[query_slice] = (
            proximity.find_middle_values_in_range(
                positions[query_slice], positions[tile_slice], values[tile_slice], chord
            )
        )
    query_indices = np.flatnonzero(counts)
    query_columns = {
        name: batch[name].take(query_indices)
        for name in ("city", "event_date", "median")
    }
    yield query_columns | {
        "neighbours": counts[query_indices] - 1,
        "middles": list(middle_values[query_indices]),
    }


def neighbour_deviation(
    readings: DataFrame,
    catalog: DataFrame,
    range_km: float = NEIGHBOUR_RANGE_KM,
    min_neighbours: int = 2,
) -> DataFrame:
    """Compute the deviation of each city's daily median from the median of its neighbours' medians.

    The three middle values of all cities in range are computed first. Excluding one city shifts the
    median by at most one position, so these are enough to derive each leave-one-out median.
    """
    grid = Grid(range_km)
    medians = (
        compute_daily_medians(readings)
        .drop("readings")
        .join(grid.sites(catalog), "city")
    )
    neighbour_stats = map_tiles(
        replicate_to_tiles(medians, ["event_date"]).drop("cell", "other_cell"),
        [desc("asks")],
        partial(_compute_neighbour_middle_values, chord=grid.chord),
        "city string, event_date date, median double, neighbours long, middles array<double>",
    )
    city_median = col("median")

    def get_value_excluding_city(index: Column) -> Column:
        value = get("middles", index)
        return when(value < city_median, value).otherwise(get("middles", index + 1))

    upper_index = (1 - col("neighbours") % 2).cast("int")
    neighbour_median = (
        get_value_excluding_city(lit(0)) + get_value_excluding_city(upper_index)
    ) / 2
    return neighbour_stats.filter(col("neighbours") >= min_neighbours).select(
        "city",
        "event_date",
        "neighbours",
        (city_median / 100).alias("city_median"),
        (neighbour_median / 100).alias("neighbour_median"),
        ((city_median - neighbour_median) / 100).alias("deviation"),
    )


def _find_cell_edges(
    batch: pa.RecordBatch, bounds: np.ndarray, chord: float
) -> Iterator[ColumnBatch]:
    positions = extract_positions(batch)
    nodes = batch["node"].to_numpy()
    edges = {"node": [], "other": []}
    for query_slice, tile_slice in iter_tile_slices(batch, bounds):
        adjacent_nodes = proximity.find_groups_in_range(
            positions[query_slice], positions[tile_slice], nodes[tile_slice], chord
        )
        edges["node"] += [nodes[query_slice.start]] * len(adjacent_nodes)
        edges["other"] += adjacent_nodes.tolist()
    yield edges


def alert_areas(
    alerts: DataFrame, catalog: DataFrame, range_km: float = NEIGHBOUR_RANGE_KM
) -> DataFrame:
    """Cluster neighbouring cities with the same alert type and UTC date into connected areas.

    Each area is named after the city that sorts first. Two cells share an edge if any pair of their
    alerting cities is in range. Each task finds connected components locally, and the component
    labels are then merged.
    """
    grid = Grid(range_km)
    event_keys = ["event_date", "alert_type"]
    alerting_cities = materialize(
        alerts.select(utc_date("event_time").alias("event_date"), "alert_type", "city")
        .distinct()
        .join(grid.sites(catalog), "city")
        .withColumn("node", xxhash64(*event_keys, "cell")),
        "alerting-cities",
    )
    tiles = replicate_to_tiles(alerting_cities, event_keys).filter("other_cell <= cell")
    edges = map_tiles(
        tiles.select("tile", "asks", "node", *_STRIDES),
        [desc("asks")],
        partial(_find_cell_edges, chord=grid.chord),
        "node long, other long",
    )
    labelled_cities = LookupTable(connected_components(edges), ["node"]).attach_to(
        alerting_cities.select(*event_keys, "city", "node")
    )
    areas = labelled_cities.groupBy("component").agg(
        F.min("city").alias("area_name"), F.count("*").alias("area_cities")
    )
    cities_with_area = LookupTable(
        materialize(areas, "areas"), ["component"]
    ).attach_to(labelled_cities)
    return cities_with_area.select(*event_keys, "city", "area_name", "area_cities")
