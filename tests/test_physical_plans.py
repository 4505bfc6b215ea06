"""Tests for physical plan properties that keep jobs fast on large datasets."""

import contextlib
import io
import re

import pytest

from thermotide.operators.codec import decode_readings
from thermotide.operators.validation import filter_valid_readings
from thermotide.plans import alerts
from thermotide.plans.catalog import JOBS
from thermotide.schemas import MESSAGES
from thermotide.sources.frames import read_table


def get_physical_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@pytest.fixture
def plan(spark, small_dir):
    return lambda name: get_physical_plan(JOBS[name](spark, small_dir))


@pytest.mark.parametrize("name", ["sample_readings_per_city", "daily_extreme_cities"])
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan(name))


@pytest.mark.parametrize("name", ["heat_and_frost_spells", "threshold_sweep"])
def test_temperature_filters_are_pushed_down_to_scan(plan, name):
    assert re.search(r"PushedFilters: \[.*GreaterThan\(temperature", plan(name))


def test_filters_do_not_duplicate_json_parsing(spark, small_dir):
    readings_df = filter_valid_readings(
        decode_readings(read_table(spark, small_dir, MESSAGES))
    )
    assert get_physical_plan(readings_df).count("from_json(StructField(city") == 1


def test_pre_alert_summary_filters_readings_before_each_sort(plan):
    plan_text = plan("alert_lead_up")
    plan_tree = plan_text.partition("\n\n")[0]
    operators = re.findall(r"- (Sort|Filter|Exchange|ShuffledHashJoin)\b", plan_tree)
    assert operators[:6] == [
        "Filter",
        "Sort",
        "Filter",
        "Sort",
        "ShuffledHashJoin",
        "Exchange",
    ]
    # One shuffle for the readings and one for the hashes of blocks that contain an alert.
    assert operators.count("Exchange") == 2
    assert "PushedFilters: [IsNull(temperature)]" in plan_text
