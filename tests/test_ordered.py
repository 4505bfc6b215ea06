"""Sliced running aggregates and salted joins against brute force, and how evenly they spread."""

import random
from operator import ge, gt, le, lt

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.building import collect_sorted_rows, session_conf
from thermotide.operators.ids import (
    collect_run_stats,
    assign_ids_from_runs,
    number_rows_in_runs,
)
from thermotide.operators.lookup import LookupTable
from thermotide.operators.ordered import (
    SLICE_ROWS_KEY,
    highest,
    lowest,
    number_rows,
    with_running_aggregates,
    total,
    with_slices,
)
from thermotide.session import SHUFFLE_PARTITIONS_KEY
from thermotide.sources.frames import create_local_dataframe

COLUMNS = {"key": "string", "time": "bigint", "id": "bigint", "value": "bigint"}
RANGES = {"before": lt, "through": le, "after": gt, "onward": ge}
AGGREGATES = {total: sum, highest: max, lowest: min}


@pytest.fixture(scope="module")
def rows():
    """One key has most rows, and one moment of it a third of all."""
    rng = random.Random(1)
    return [
        (
            rng.choice(["hot"] * 8 + ["a", "b"]),
            7 if rng.random() < 0.4 else rng.randrange(-40, 40),
            number,
            rng.choice([None, rng.randrange(-50, 50)]),
        )
        for number in range(400)
    ]


def largest_partition_fraction(table):
    """The share of the rows in the fullest task."""
    with session_conf(table.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        sizes = [
            size for _, size in table.groupBy(spark_partition_id()).count().collect()
        ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("ties", [False, True])
@pytest.mark.parametrize("slice_rows", [1, 7, 60, 10_000])
def test_running_aggregates_are_exact_wherever_the_cuts_fall(
    spark, rows, ties, slice_rows
):
    def place(row):
        return row[1] if ties else row[1:3]

    def expected(row):
        for covers in RANGES.values():
            peers = [
                other for other in rows if other[0] == row[0] and other[3] is not None
            ]
            values = [other[3] for other in peers if covers(place(other), place(row))]
            yield from (
                plain(values) if values else None for plain in AGGREGATES.values()
            )

    asked = {
        part: {f"{part}_{fold.__name__}": fold("value") for fold in AGGREGATES}
        for part in RANGES
    }
    order = ["time"] if ties else ["time", "id"]
    with session_conf(spark, {SLICE_ROWS_KEY: str(slice_rows)}):
        found = with_running_aggregates(
            create_local_dataframe(spark, rows, COLUMNS),
            ["key"],
            order,
            ties=ties,
            **asked,
        )
    assert {tuple(row) for row in found.collect()} == {
        (*row, *expected(row)) for row in rows
    }


def test_a_whole_table_is_numbered_in_slices(spark, rows, as_if_huge):
    numbered = number_rows(
        create_local_dataframe(spark, rows, COLUMNS), ["key", "id"], "n"
    )
    in_order = sorted((key, number) for key, _, number, _ in rows)
    assert collect_sorted_rows(numbered, "n", "key", "id") == [
        (n, *row) for n, row in enumerate(in_order, 1)
    ]


@pytest.mark.parametrize(
    "time", ["id", "0L"], ids=["one busy key", "one crowded moment"]
)
def test_no_task_gets_a_whole_hot_group(spark, time):
    key = "if(id % 2 = 0, -1, id % 1000) AS key"
    table = spark.range(400_000).selectExpr(key, f"{time} AS t", "id")
    counted = with_running_aggregates(
        table, ["key"], ["t"], through={"n": total("id")}, ties=True
    )
    assert largest_partition_fraction(counted.filter("n >= 0")) < 0.3


@pytest.mark.parametrize("key", ["id % 1000", "if(id % 10 = 0, -1, id % 1000)"])
def test_many_rows_get_more_tasks_than_the_session_has_partitions(spark, key):
    table = spark.range(2_000_000).selectExpr(f"{key} AS key", "id")
    with session_conf(spark, {SHUFFLE_PARTITIONS_KEY: "2"}):
        assert (
            largest_partition_fraction(
                number_rows(table, ["id"], "n", ["key"]).filter("n > 0")
            )
            < 0.4
        )
        assert (
            largest_partition_fraction(with_slices(table.coalesce(2), ["key"], ["id"]))
            < 0.4
        )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_and_broadcast_lookups_equal_a_plain_join(spark, rows, how):
    facts = create_local_dataframe(
        spark, [*rows, *[(None, 0, -n, 0) for n in range(1, 40)]], COLUMNS
    )
    entries = [("hot", 1), ("hot", 2), ("a", 3), ("c", 4)]
    table = create_local_dataframe(spark, entries, {"key": "string", "x": "int"})
    expected = collect_sorted_rows(facts.join(table, "key", how))
    for limit in ("10MB", "20b", "-1"):
        with session_conf(
            spark, {SLICE_ROWS_KEY: "12", "spark.sql.autoBroadcastJoinThreshold": limit}
        ):
            assert (
                collect_sorted_rows(LookupTable(table, ["key"]).attach_to(facts, how))
                == expected
            )


def test_a_lookup_that_is_too_large_to_broadcast_spreads_the_hot_key(spark):
    facts = spark.range(400_000).selectExpr("if(id % 2 = 0, 0, id % 1000) AS key", "id")
    table = spark.range(1000).selectExpr("id AS key", "id AS x")
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert (
            largest_partition_fraction(
                LookupTable(table, ["key"]).attach_to(facts, "inner")
            )
            < 0.3
        )


@pytest.mark.parametrize(
    "offsets", [[10, 11, 12, 14], [10, 11, 2**40, 2**62]], ids=["dense", "sparse"]
)
@pytest.mark.parametrize(
    "order", [[1, 0, 3, 2], [0, 3, 1, 2]], ids=["apart", "interleaved"]
)
def test_ids_follow_origin_and_offset_without_gaps(spark, offsets, order):
    positions = [(0, offsets[index]) for index in order] + [(3, 0), (3, 1)]
    table = create_local_dataframe(
        spark, positions, {"origin": "int", "msg_offset": "bigint"}
    ).coalesce(3)
    rows = number_rows_in_runs(table, col("msg_offset") != 0)
    numbered = assign_ids_from_runs(rows, collect_run_stats(rows), base=100)
    assert [
        row[2] for row in collect_sorted_rows(numbered, "origin", "msg_offset", "id")
    ] == [*range(101, 106)]
