"""Tests for per-tile processing and distributed connected components."""

import random

import numpy as np
from pyspark.sql.functions import floor, sqrt

from tests.building import collect_sorted_rows, session_conf
from tests.comparing import reference_connected_components
from thermotide.operators.components import connected_components
from thermotide.operators.tiles import map_tiles
from thermotide.sources.frames import create_local_dataframe


def test_multilevel_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path_nodes = rng.sample(range(-200, 200), 400)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((2**62, leaf) for leaf in range(1000, 1300)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)
    ] * 2
    rng.shuffle(edges)
    with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        edges_df = create_local_dataframe(spark, edges, {"a": "bigint", "b": "bigint"})
        components_df = connected_components(edges_df, links_per_task=150)
    nodes = {node for edge in edges for node in edge}
    assert collect_sorted_rows(components_df) == sorted(
        reference_connected_components(nodes, edges).items()
    )


def test_tiles_are_not_split_across_arrow_batches(spark):
    def count_tile_rows(batch, bounds):
        yield {"tile": batch["tile"].take(bounds[:-1]), "rows": np.diff(bounds)}

    df = spark.range(400).withColumn("tile", floor(sqrt("id")))
    with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = collect_sorted_rows(
            map_tiles(df, ["id"], count_tile_rows, "tile long, rows long")
        )
    assert actual == [(tile, 2 * tile + 1) for tile in range(20)]
