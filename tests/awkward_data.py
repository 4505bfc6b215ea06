"""Small synthetic test tables covering ties, boundary values, skew and malformed records."""

from __future__ import annotations

import json
import math
import random
import unicodedata
from datetime import datetime, timedelta

from tests.building import to_epoch_seconds, make_message
from thermotide.schemas import FREEZE_ALERT, HEAT_ALERT

HOT_KEY_CITY = "Ashby"
LONGEST_NAME = "\N{SNOWMAN}" * 49 + "\N{CYCLONE}"

CATALOG_CITIES = [
    HOT_KEY_CITY,
    "Ashbx",
    "Brück",
    'Quay "\\ ,',
    "Сосна",
    LONGEST_NAME,
    "Z",
]
UNMATCHED_CITIES = [
    "ashby",
    "Ashby ",
    "Ashb",
    "Ashbyy",
    "Ashbz",
    "Ahsby",
    "",
    "Сосн",
    "Bruck",
    "Unheard-of",
]
UNMATCHED_CITIES.append(unicodedata.normalize("NFD", "BRÜCK"))
NEIGHBOURS = [f"Site {number}" for number in range(36)]

STORED_VALUES = [
    -127,
    -5,
    -0.01,
    0,
    0.5,
    1,
    17.25,
    20,
    34,
    34.5,
    35,
    35.01,
    40,
    45.5,
    999.9,
]
SENT_VALUES = [
    1.005,
    -2.675,
    -0.004,
    -0.0,
    0.0,
    35.0,
    35.004,
    999.994,
    -999.994,
    21.0,
    38.5,
    -7.25,
]
BAD_VALUES = [None, math.nan, math.inf, -math.inf, 999.995, -1000.0]
BAD_TIMES = [
    None,
    math.nan,
    math.inf,
    1e300,
    253402300800.0,
    -62135596801.0,
    1710201600250.0,
]

MALFORMED_PAYLOADS = [
    None,
    b"",
    b"ping",
    b"null",
    b"{}",
    b"[]",
    b"\xff\xfe\x00",
    b'{"city": "Z", "temperature": 2',
    b'{"city": "Z", "temperature": "2',
    b'{"temperature": 2, "timestamp": 1710201600, "city": "bad \\q escape"}',
    b'{"city": "Z", "temperature": "NaN", "timestamp": 1710201600}',
    b'{"city": "Z", "temperature": "21.5", "timestamp": 1710201600}',
    b'{"city": "Z", "temperature": "21.5 C", "timestamp": 1710201600}',
    b'{"city": "Z", "temperature": "21.5\\n", "timestamp": 1710201600}',
    b'{"city": "Z", "temperature": true, "timestamp": [1], "note": {"city": "x", "city": 1}}',
    b'{"city": "Z", "temperature": 3, "timestamp": "2024-03-10T02:30:00"}',
    b'{"city": "Z", "temperature": 3, "timestamp": "2024-02-30T02:30:00"}',
    b'{"city": "Z", "temperature": 3, "timestamp": "1710201600"}',
    b'{"CITY": "Z", "Temperature": "-3", "TimeStamp": 1710201600123}',
    b'{"city": null, "City": "Z", "temperature": 3, "timestamp": 1710201600}',
    b'{"City": "no", "city": "Z", "temperature": "4", "timestamp": 1710201600}',
    b'{"city": 7, "temperature": 3.6e1, "timestamp": 1710201600, "extra": 1, "extra": "last"}',
    b'{"city": true, "temperature": 3, "timestamp": 1710201600, "": null}',
    b' [ {"city": "Z \\" ]", "temperature": 3.25, "timestamp": 1710201600.000001} ] ',
    b'[{"city": "Z", "temperature": 3, "timestamp": 1}, {"city": "Z"}]',
    b'[[{"city": "Z", "temperature": 3, "timestamp": 1}]]',
    b'["{\\"city\\": \\"Z\\", \\"temperature\\": 3, \\"timestamp\\": 1}"]',
]


def _random_city(rng: random.Random) -> str:
    return (
        HOT_KEY_CITY
        if rng.random() < 0.4
        else rng.choice(CATALOG_CITIES + UNMATCHED_CITIES[:3] + [""])
    )


def _log(rng: random.Random) -> list[tuple]:
    readings = []
    gap_seconds = [
        0,
        0,
        1e-6,
        1800 - 1e-6,
        1800,
        1800,
        3600,
        3 * 3600,
        6 * 3600,
        6 * 3600 + 1e-6,
    ]
    for city, num_rows, day_gap_weight in [
        (HOT_KEY_CITY, 300, 0),
        *((name, 45, 3) for name in CATALOG_CITIES[1:]),
    ]:
        time, value = datetime(2024, 3, 1), 20
        for _ in range(num_rows):
            time += timedelta(
                seconds=rng.choice(gap_seconds + [86400] * day_gap_weight)
            )
            value = value if rng.random() < 0.6 else rng.choice(STORED_VALUES)
            readings.append((city, value, time))
    readings += [(HOT_KEY_CITY, 40, datetime(2024, 3, 10, 2, 30))] * 120
    readings += [
        (HOT_KEY_CITY, 20, datetime(2024, 2, 1) + timedelta(hours=h)) for h in range(50)
    ]
    just_before_epoch = datetime(1969, 12, 31, 23, 59, 59, 5)
    for time in (just_before_epoch, datetime(1970, 1, 1, 1), datetime(1500, 3, 1)):
        readings += [(HOT_KEY_CITY, -5, time), ("Z", 36, time)]
    readings += [(name, 12, datetime(2024, 3, 7)) for name in UNMATCHED_CITIES]
    readings += [("x" * 51, 1, datetime(2024, 3, 7))]
    for name in NEIGHBOURS:
        for day in rng.choices(range(4, 8), k=6):
            readings.append(
                (name, rng.choice(STORED_VALUES), datetime(2024, 3, day, 12))
            )
    rng.shuffle(readings)
    return [
        (5_000_000_000 + 3 * index, *reading) for index, reading in enumerate(readings)
    ]


def _alerts(rng: random.Random, readings: list[tuple]) -> list[tuple]:
    alerts = [
        (city, value, HEAT_ALERT if value >= 35 else FREEZE_ALERT, time)
        for _, city, value, time in readings
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2]))
        if not 0 < value < 35
    ]
    alerts += [("Gone", 50, HEAT_ALERT, datetime(2024, 3, 2))] * 30
    alerts += [("Z", 20, "y" * 51, datetime(2024, 3, 2))]
    rng.shuffle(alerts)
    return [(2 * index, *alert) for index, alert in enumerate(alerts)]


def _generate_catalog(rng: random.Random) -> list[tuple]:
    locations = [(0.0, (179 + 0.4 * step + 180) % 360 - 180) for step in range(10)]
    locations += [(50 + rng.random() * 0.8, 8 + rng.random() * 1.2) for _ in range(16)]
    locations += [(50.4, 8.6)] * 3 + [
        (90.0, 0.0),
        (89.8, 90.0),
        (89.8, -90.0),
        (89.7, 180.0),
    ]
    locations += [(91.0, 0.0), (None, 8.6), (math.nan, 8.6)]
    locations += [(50.1, 8.1 + 0.2 * step) for step in range(len(CATALOG_CITIES) + 1)]
    territories = ["North", "South", "Bandless", None]
    utc_offsets = [None, -570, 0, 345, 840]
    return [
        (name, territories[index % 4], *location, rng.choice(utc_offsets))
        for index, (name, location) in enumerate(
            zip([*NEIGHBOURS, *CATALOG_CITIES, "Mute"], locations)
        )
    ]


def _generate_sensor_reading(rng: random.Random, now: datetime) -> tuple:
    city = rng.choice([None, "x" * 51]) if rng.random() < 0.05 else _random_city(rng)
    value = rng.choice(BAD_VALUES if rng.random() < 0.08 else SENT_VALUES)
    lag_seconds = rng.choice(
        [0, 0, 0.25, 1800, 3600, 3600.5, 7200, 9000, 30_000, 200_000]
    )
    time = to_epoch_seconds(now) - lag_seconds
    if rng.random() < 0.1:
        time = rng.choice([*BAD_TIMES, -1.0, -0.5, 0.0, -62135596800.0])
    return city, value, time


def _generate_sensor_readings(rng: random.Random) -> list[tuple]:
    rows = [(-1, "Z", 5.0, -1.0), (5, None, 1.0, 0.0)]
    for batch_id, hour in [(-1, 0), (3, 2), (4, 11), (6, 10)]:
        now = datetime(2024, 3, 10, hour)
        rows += [(batch_id, *_generate_sensor_reading(rng, now)) for _ in range(60)]
    return rows + rows[::7]


def _generate_messages(rng: random.Random, readings: list[tuple]) -> list[tuple]:
    def encode_reading(reading: tuple) -> bytes:
        fields = dict(zip(("city", "temperature", "timestamp"), reading, strict=True))
        return json.dumps(fields, ensure_ascii=rng.random() < 0.5).encode()

    payloads = MALFORMED_PAYLOADS * 2
    payloads += [
        encode_reading(_generate_sensor_reading(rng, datetime(2024, 3, 14)))
        for _ in range(200)
    ]
    payloads += [
        encode_reading((city, value, to_epoch_seconds(time)))
        for _, city, value, time in readings[:60]
    ]
    rng.shuffle(payloads)
    offsets = {0: 5_000_000_000, 1: 0, 7: 0}
    messages = []
    for index, payload in enumerate(payloads):
        partition = rng.choice([0, 0, 0, 1, 7])
        offsets[partition] += rng.choice([1, 1, 1, 2, 9])
        seconds = index * 30 + rng.choice([0, 0, -60, 1])
        sent_at = datetime(2024, 3, 13, 23) + timedelta(seconds=seconds)
        messages.append(make_message(offsets[partition], payload, partition, sent_at))
    return messages


def _generate_corrections(rng: random.Random, readings: list[tuple]) -> list[tuple]:
    target_ids = [row[0] for row in readings[:25]] + [1]
    rows = [
        (
            correction_id,
            rng.choice(target_ids),
            rng.random() < 0.3,
            rng.choice([None, 20, 21.5]),
            datetime(2024, 3, rng.choice([14, 15])),
        )
        for correction_id in rng.sample(range(100), 60)
    ]
    only_reading_id = next(row[0] for row in readings if row[1] == "Unheard-of")
    return [*rows, *rows[:5], (100, only_reading_id, True, None, datetime(2024, 3, 14))]


def generate_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    readings = _log(rng)
    return {
        "raw_weather": readings,
        "weather_alerts": _alerts(rng, readings),
        "weather_metrics": [
            (HOT_KEY_CITY, 1.2, datetime(2024, 3, 10, 2, 30)),
            ("Ashb", 12.005, datetime(2024, 3, 7)),
            ("Ashby ", 12.005001, datetime(2024, 3, 1)),
            ("Gone", -0.210001, datetime(2024, 3, 1)),
        ],
        "city_catalog": _generate_catalog(rng),
        "alert_bands": [
            (4, "North", datetime(2024, 3, 5), 1, 34),
            (2, "North", datetime(2024, 3, 10, 2, 30), None, 45),
            (3, "North", datetime(2024, 3, 10, 2, 30), -6, None),
            (1, "South", datetime(2024, 1, 1), 25, 18),
        ],
        "sensor_readings": _generate_sensor_readings(rng),
        "weather_messages": _generate_messages(rng, readings),
        "reading_corrections": _generate_corrections(rng, readings),
        "reading_reviews": [
            (row[0], rng.choice([True, False, None])) for row in readings[::9]
        ],
    }
