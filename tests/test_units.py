"""Tests for detecting and correcting readings reported in Fahrenheit."""

from tests.building import time_at, make_readings_df, collect_sorted_rows
from thermotide.maintenance.corrections import apply_corrections
from thermotide.maintenance.derived import rebuild_proposed_corrections
from thermotide.operators.units import find_fahrenheit_runs
from thermotide.schemas import READINGS


def test_fahrenheit_runs_are_detected_and_fixed_by_proposed_corrections(
    spark, store, as_if_huge
):
    # Cases: a run with a gap and a duplicate, an isolated outlier sent twice, and a run ended by an error code.
    edge_cases = [
        (68, 0),
        (69.8, 90),
        (69.8, 90),
        (20, 91),
        (70, 92),
        (70, 92),
        (40, 93),
    ]
    edge_cases += [(50, 94), (104, 95), (104.1, 96)]
    valid_readings = [(20, hour) for hour in range(100, 130)]
    readings_df = make_readings_df(
        spark,
        [("A", value, time_at(hour)) for value, hour in edge_cases + valid_readings],
    )
    assert collect_sorted_rows(
        find_fahrenheit_runs(readings_df),
        "id",
        "spell_start",
        "spell_end",
        "spell_readings",
    ) == [
        *((id, time_at(0), time_at(90), 3) for id in (1, 2, 3)),
        *((id, time_at(94), time_at(95), 2) for id in (8, 9)),
    ]
    store.table(READINGS).append(readings_df, "one")
    corrections_df = rebuild_proposed_corrections(store)
    assert collect_sorted_rows(store.read(READINGS)) == collect_sorted_rows(readings_df)
    apply_corrections(store, corrections_df)
    temperatures = [
        value
        for _, value in collect_sorted_rows(store.read(READINGS), "id", "temperature")
    ]
    assert temperatures[:10] == [20, 21, 21, 20, 70, 70, 40, 10, 40, 104.1]
