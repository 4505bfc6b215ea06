"""Test decoding and encoding against Python's JSON parser. Malformed messages are synthetic."""

import json
import math
import random
from datetime import datetime

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from tests.building import make_df, make_readings_df, make_message, collect_sorted_rows
from tests.comparing import assert_same_rows
from thermotide.operators import codec
from thermotide.operators.validation import validate_readings
from thermotide.schemas import MESSAGES


def make_messages_df(spark, payloads):
    return make_df(
        spark,
        MESSAGES,
        [make_message(offset, payload) for offset, payload in enumerate(payloads)],
    )


def parse_with_python(payload):
    try:
        fields = json.loads(payload)
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return None, None, None
    city = fields.get("city")
    if city is not None and not isinstance(city, str):
        city = json.dumps(city, separators=(",", ":"), ensure_ascii=False)
    numbers = (fields.get(name) for name in ("temperature", "timestamp"))
    return city, *(float(n) if type(n) in (int, float) else None for n in numbers)


def assert_parsed_like_python(spark, payloads):
    parsed_df = codec.parse_payloads(make_messages_df(spark, payloads))
    rows = parsed_df.select(
        "msg_offset", "city", "temperature", "epoch_seconds"
    ).collect()
    for offset, *fields in rows:
        assert repr(tuple(fields)) == repr(
            parse_with_python(payloads[offset])
        ), payloads[offset]
    assert len(rows) == len(payloads)


@pytest.mark.parametrize(
    ("text", "reason"),
    [
        ('{"city":"A","temperature":21,"timestamp":1704067200,"x":1}', None),
        ('{"city":7,"temperature":999.994,"timestamp":1704067200}', None),
        ('{"city":"","temperature":1,"timestamp":-1}', None),
        (
            json.dumps({"city": "\N{CYCLONE}" * 50, "temperature": 1, "timestamp": 1}),
            None,
        ),
        (json.dumps({"city": "A" + " " * 50, "temperature": None}), "city_too_long"),
        ('{"City":"A","temperature":21.5,"timestamp":1}', "missing_city"),
        ('[{"city":"A","temperature":21.5,"timestamp":1}]', "missing_city"),
        (None, "missing_city"),
        ('{"city":"A","temperature":"21.5"}', "missing_temperature"),
        ('{"city":"A","temperature":"NaN","timestamp":1}', "missing_temperature"),
        ('{"city":"A","temperature":NaN}', "temperature_out_of_range"),
        (
            '{"city":"A","temperature":-999.995,"timestamp":1}',
            "temperature_out_of_range",
        ),
        ('{"city":"A","temperature":1,"timestamp":1704067200000}', "missing_timestamp"),
    ],
)
def test_reject_reason_is_first_failed_validation_rule(spark, text, reason):
    validated_df = validate_readings(
        codec.decode_readings(make_messages_df(spark, [text]))
    )
    assert validated_df.first().reject_reason == reason


def test_preserves_numeric_city_text_and_rejects_nonstandard_infinities(spark):
    all_null = (None, None, None)
    expected = {
        '{"city":1.50,"temperature":1}': ("1.50", 1.0, None),
        '{"city" : 1e3 ,"timestamp":2}': ("1e3", None, 2.0),
        '{"city":NaN}': ("NaN", None, None),
        '{"\\u0063ity":-0}': ("-0", None, None),
        '{"a":"{\\"city\\":3","city":12345678.90,"b":[{"city":4.0}]}': (
            "12345678.90",
            None,
            None,
        ),
        '{"city":"1.50","b":{"city":1.5}}': ("1.50", None, None),
        '{"city":"+INF","temperature":-Infinity}': ("+INF", -math.inf, None),
        '{"city":"A","temperature":+INF,"timestamp":1}': all_null,
        '{"city":"A","temperature":1,"timestamp":+Infinity}': all_null,
        '{"city":"A","temperature":1,"timestamp":1,"b":[-INF]}': all_null,
    }
    parsed_df = codec.parse_payloads(make_messages_df(spark, expected))
    actual = collect_sorted_rows(
        parsed_df, "msg_offset", "city", "temperature", "epoch_seconds"
    )
    assert [row[1:] for row in actual] == list(expected.values())


def test_parsing_matches_python_across_field_types_and_json_formats(spark):
    rng = random.Random(0)
    values = [
        None,
        True,
        7,
        -3,
        21.5,
        0.001,
        1710201600.123456,
        [1, "a"],
        {"city": "inner"},
    ]
    values += ["", "Ashby", "21.5", "NaN", "-Infinity", 'q"\\/\n\t']
    values += ["Сосна é\N{CYCLONE}", "\x7f\u2028"]
    dump_options = [
        {},
        {},
        {"separators": (",", ":")},
        {"indent": 2},
        {"ensure_ascii": False},
    ]
    payloads = []
    for _ in range(3000):
        numbers = [*values, math.nan, math.inf, -math.inf, 1e300, -0.0, 10**30]
        numbers += [rng.uniform(-99, 99), rng.uniform(0, 2e9)] * 10
        fields = [("city", rng.choice(values))]
        fields += [(name, rng.choice(numbers)) for name in ("temperature", "timestamp")]
        if rng.random() < 0.4:
            fields = rng.sample(
                [*fields, ("City", "other"), ("_corrupt_record", "x")], 3
            )
        payloads.append(json.dumps(dict(fields), **rng.choice(dump_options)))
    assert_parsed_like_python(spark, payloads)


def test_parsing_matches_python_for_truncations_and_single_character_edits(spark):
    payloads = []
    for payload in (
        '{"city": "Ashby", "temperature": -21.5, "timestamp": 1710201600.25}',
        '{"timestamp":17e8,"temperature":10.5,"city":"B\\u00e9\\"y"}',
    ):
        for pos in range(1, len(payload) - 1):
            payloads += [payload[:pos], payload[:pos] + payload[pos + 1 :]]
            payloads += [
                payload[:pos] + char + payload[pos:] for char in '"\\,:0.-+ \n\x01['
            ]
    assert_parsed_like_python(spark, payloads)


@settings(max_examples=8, deadline=None, derandomize=True, phases=[Phase.generate])
@given(
    st.lists(
        st.tuples(
            st.text(max_size=50),
            st.decimals("-999.99", "999.99", places=2),
            st.datetimes(datetime(2010, 1, 1), datetime(2035, 1, 1)),
        ),
        min_size=20,
    )
)
def test_encode_decode_round_trip_preserves_readings(spark, readings):
    decoded_df = codec.decode_readings(
        codec.encode_readings(make_readings_df(spark, readings))
    )
    expected = [(city, float(value), time) for city, value, time in readings]
    assert_same_rows(
        collect_sorted_rows(decoded_df, "city", "temperature", "event_time"), expected
    )


def test_display_format_handles_incomplete_and_malformed_messages(spark):
    payloads = [
        '{"city":" A","temperature":21,"timestamp":1710230709.9}',
        '{"temperature":NaN}',
        "?",
    ]
    display_df = codec.format_messages_for_display(
        make_messages_df(spark, payloads), now=datetime(2024, 3, 16)
    )
    assert collect_sorted_rows(display_df) == [
        (0, 0, " A", "21.0 C", "2024-03-12 08:05:09"),
        (0, 1, None, "NaN C", "2024-03-16 00:00:00"),
        (0, 2, None, None, "2024-03-16 00:00:00"),
    ]
