"""Test column expressions against exact arithmetic in Python."""

import math
import random
from datetime import UTC, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

from tests.building import EPOCH
from thermotide.functions import temperature, time
from thermotide.functions.columns import floor_div
from thermotide.schemas import FREEZE_ALERT, HEAT_ALERT
from thermotide.settings import AlertLimits
from thermotide.sources.frames import create_local_dataframe


def evaluate(spark, expression, values, data_type="double"):
    df = create_local_dataframe(spark, [(value,) for value in values], {"x": data_type})
    return [result for (result,) in df.select(expression).collect()]


def test_floor_div_rounds_down_for_negative_numbers(spark):
    values = [-7, -6, -1, 0, 5, 6, 2**62 + 1]
    assert evaluate(spark, floor_div("x", 6), values, "bigint") == [
        x // 6 for x in values
    ]


def test_timestamp_conversions_ignore_session_timezone_dst_gap(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime.min,
        datetime.max,
        datetime(1582, 10, 9),
    ]
    micros = [(ts - EPOCH) // timedelta(microseconds=1) for ts in timestamps]
    assert evaluate(spark, time.to_micros("x"), timestamps, "timestamp_ntz") == micros
    assert evaluate(spark, time.from_micros("x"), micros, "bigint") == timestamps
    formatted = [ts.isoformat(" ", "seconds") for ts in timestamps]
    assert (
        evaluate(spark, time.format_timestamp("x"), timestamps, "timestamp_ntz")
        == formatted
    )


def test_from_epoch_truncates_to_microseconds_within_years_1_to_9999(spark):
    cases = {
        1710201600.25: datetime(2024, 3, 12, 0, 0, 0, 250000),
        0.0000019: datetime(1970, 1, 1, 0, 0, 0, 1),
        -1.0: datetime(1969, 12, 31, 23, 59, 59),
        -62135596800.0: datetime(1, 1, 1),
        -62135596801.0: None,
        253402300800.0: None,
        1710201600250.0: None,
        1e300: None,
        math.inf: None,
        math.nan: None,
    }
    assert evaluate(spark, time.from_epoch("x"), cases) == list(cases.values())


def test_time_or_now_returns_utc(spark):
    noon_in_india = datetime(2024, 3, 10, 12, tzinfo=timezone(timedelta(hours=5.5)))
    fixed_time, now = (
        spark.range(1).select(*map(time.time_or_now, (noon_in_india, None))).first()
    )
    assert fixed_time == datetime(2024, 3, 10, 6, 30)
    assert abs(now.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(minutes=1)


def test_temperatures_are_rounded_from_shortest_decimal_representation(spark):
    rng = random.Random(0)
    values = [1.005, -2.675, -0.004, 999.994, 0.005, 1e-300]
    values += [rng.randrange(-999_994, 999_995) / 1000 for _ in range(5000)]
    midpoints = [rng.randrange(-9999, 9999) / 10 + 0.005 for _ in range(500)]
    values += [
        math.nextafter(midpoint, towards)
        for midpoint in midpoints
        for towards in (-1e3, 1e3)
    ]
    expected = [
        Decimal(repr(x)).quantize(Decimal("0.01"), ROUND_HALF_UP) for x in values
    ]
    assert evaluate(spark, temperature.to_stored_temperature("x"), values) == expected
    assert evaluate(spark, temperature.to_hundredths("x"), values) == [
        x * 100 for x in expected
    ]


def test_out_of_range_temperatures_become_null(spark):
    values = [999.995, -999.995, 3.4e38, math.inf, math.nan, None]
    assert evaluate(spark, temperature.to_stored_temperature("x"), values) == [None] * 6


def test_averages_are_exact_for_rounding_ties_and_large_totals(spark):
    cases = [
        (1, 20_000),
        (-1, 20_000),
        (1, 20_001),
        (9011, 3),
        (9 * 10**18 + 1, 10**14),
        (0, 5),
    ]
    df = create_local_dataframe(
        spark, [*cases, (0, 0)], {"total": "bigint", "n": "bigint"}
    )
    actual = [
        mean for (mean,) in df.select(temperature.exact_average("total", "n")).collect()
    ]
    expected = [
        (Decimal(t) / (100 * n)).quantize(Decimal("1e-6"), ROUND_HALF_UP)
        for t, n in cases
    ]
    assert actual == [*expected, None]


def test_alert_thresholds_are_exclusive_and_configurable(spark):
    values = [35.0, 35.004, 0.0, -0.0, -0.001]
    expected = [None, HEAT_ALERT, None, None, FREEZE_ALERT]
    assert evaluate(spark, temperature.alert_type("x"), values) == expected
    custom_alert_type = temperature.alert_type("x", AlertLimits(low=0.1, high=20.3))
    expected = [None, None, FREEZE_ALERT, HEAT_ALERT]
    assert evaluate(spark, custom_alert_type, [0.1, 20.3, 0.0, 20.31]) == expected


def test_format_celsius_uses_shortest_round_trip_representation(spark):
    rng = random.Random(0)
    values = [21.0, 35.004, -0.0, 0.001, 9999999.0]
    values += [round(rng.uniform(1, 1000), rng.randrange(16)) for _ in range(3000)]
    assert evaluate(spark, temperature.format_celsius("x"), values) == [
        f"{x!r} C" for x in values
    ]
    special_results = evaluate(
        spark, temperature.format_celsius("x"), [math.nan, -math.inf, None]
    )
    assert special_results == ["NaN C", "-Infinity C", None]
