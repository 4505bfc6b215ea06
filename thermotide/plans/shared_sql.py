"""DuckDB SQL fragments shared by the reference queries of multiple jobs."""


def _epoch_time_sql(micros: str) -> str:
    return f"""CASE WHEN {micros} >= -62135596800e6 AND {micros} < 253402300800e6
        THEN make_timestamp(trunc({micros})::BIGINT) END"""


EPOCH_TIME_SQL = _epoch_time_sql("epoch_seconds * 1e6")

MILLISECOND_TIME_SQL = _epoch_time_sql("epoch_seconds * 1e3")

STORED_SQL = "TRY_CAST(temperature::VARCHAR AS DECIMAL(5, 2))"

ALERT_TYPE_SQL = """CASE WHEN temperature > 35 THEN 'Extreme Heat Alert'
    WHEN temperature < 0 THEN 'Freeze Alert' END"""

REJECT_REASON_SQL = f"""CASE
    WHEN city IS NULL THEN 'missing_city'
    WHEN length(city) > 50 THEN 'city_too_long'
    WHEN temperature IS NULL THEN 'missing_temperature'
    WHEN {STORED_SQL} IS NULL THEN 'temperature_out_of_range'
    WHEN event_time IS NULL THEN 'missing_timestamp' END"""

_CHECKED_SQL = f"""
timed AS (SELECT *, {EPOCH_TIME_SQL} AS event_time FROM decoded),
checked AS MATERIALIZED (
    SELECT *, {STORED_SQL} AS stored, {ALERT_TYPE_SQL} AS alert_type,
           {REJECT_REASON_SQL} AS reject_reason
    FROM timed
),
valid AS (SELECT * FROM checked WHERE reject_reason IS NULL)"""


def json_number_sql(json_expr: str) -> str:
    return f"""CASE WHEN json_type({json_expr}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN ({json_expr})::VARCHAR::DOUBLE END"""


# Both fragments define the CTEs `checked` (all rows with their reject_reason) and `valid`.
CHECKED_SENSORS_SQL = f"decoded AS (FROM sensor_readings), {_CHECKED_SQL}"

CHECKED_MESSAGES_SQL = f"""
payloads AS MATERIALIZED (
    SELECT *, TRY_CAST(TRY(decode(msg_value)) AS JSON) AS doc FROM weather_messages
),
decoded AS MATERIALIZED (
    SELECT *, doc ->> '$.city' AS city,
           {json_number_sql("json_extract(doc, '$.temperature')")} AS temperature,
           {json_number_sql("json_extract(doc, '$.timestamp')")} AS epoch_seconds
    FROM payloads
), {_CHECKED_SQL}"""


def six_decimal_mean_sql(column: str) -> str:
    """Build SQL for a decimal column's exact mean, rounded half away from zero to six places."""
    total = f"(sum({column}) * 1000000)::HUGEINT"
    count = f"nullif(count({column}), 0)"
    return f"(sign({total}) * ((2 * abs({total}) + {count}) // (2 * {count})))::BIGINT * 0.000001"


def one_decimal_mean_sql(column: str) -> str:
    """Build SQL for a scale-6 column's mean, rounded half to even to one place (0 if empty)."""
    tenths = f"(sum({column}) * 1000000)::HUGEINT / (count({column}) * 100000)"
    return f"coalesce(round_even({tenths}, 0) / 10, 0)"


DAILY_MEDIANS_SQL = """
medians AS (
    SELECT city, event_time::DATE AS event_date, count(*) AS readings,
           median((temperature * 100)::INT) / 100 AS median
    FROM raw_weather GROUP BY ALL
)"""

# Defines the CTEs `sites` (cities with valid coordinates) and `near` (city pairs within 50 km).
NEIGHBOURS_SQL = """
sites AS (
    SELECT city, radians(latitude) AS north, radians(longitude) AS east FROM city_catalog
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
near AS MATERIALIZED (
    SELECT a.city, b.city AS neighbour FROM sites a JOIN sites b ON a.city != b.city
    WHERE 2 * 6371 * asin(sqrt(least(1, sin((a.north - b.north) / 2) ^ 2
          + cos(a.north) * cos(b.north) * sin((a.east - b.east) / 2) ^ 2))) <= 50
)"""
