"""Schemas of the tables shared by multiple jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

MAX_TEXT_LENGTH = 50
TEMPERATURE_TYPE = "decimal(5,2)"
AVERAGE_TYPE = "decimal(9,6)"
TIME_TYPE = "timestamp_ntz"

# Valid values of the alerts table's alert_type column.
HEAT_ALERT = "Extreme Heat Alert"
FREEZE_ALERT = "Freeze Alert"


@dataclass(frozen=True)
class TableSpec:
    """A table's name, its columns with their Spark types, and its unique key.

    ``lineage`` defines optional columns that identify a row's source. Parquet tables store them
    when the writer provides them; reads of the business columns exclude them. ``dated_by`` names
    the timestamp column used to partition the table by date, which enables partition pruning.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    lineage: Mapping[str, str] = field(default_factory=dict)
    dated_by: str | None = None

    @property
    def stored_columns(self) -> dict[str, str]:
        return {**self.columns, **self.lineage}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


POSITION_COLUMNS = {"msg_partition": "int", "msg_offset": "bigint"}

# Schema of the JSON payload that producers publish to the topic; timestamp is in epoch seconds.
PAYLOAD_FIELDS = {"city": "string", "temperature": "double", "timestamp": "double"}

MESSAGES = TableSpec(
    "weather_messages",
    {
        "msg_offset": "bigint",
        "msg_partition": "int",
        "topic": "string",
        "msg_key": "binary",
        "msg_value": "binary",
        "msg_time": TIME_TYPE,
        "msg_time_type": "int",
    },
    key=tuple(POSITION_COLUMNS),
)

SENSOR_READINGS = TableSpec(
    "sensor_readings",
    {
        "batch_id": "bigint",
        "city": "string",
        "temperature": "double",
        "epoch_seconds": "double",
    },
)

READINGS = TableSpec(
    "raw_weather",
    {
        "id": "bigint",
        "city": "string",
        "temperature": TEMPERATURE_TYPE,
        "event_time": TIME_TYPE,
    },
    key=("id",),
    lineage=POSITION_COLUMNS,
)

ALERTS = TableSpec(
    "weather_alerts",
    {
        "id": "bigint",
        "city": "string",
        "temperature": TEMPERATURE_TYPE,
        "alert_type": "string",
        "event_time": TIME_TYPE,
    },
    key=("id",),
)

METRICS = TableSpec(
    "weather_metrics",
    {"city": "string", "avg_temperature": AVERAGE_TYPE, "last_updated": TIME_TYPE},
    key=("city",),
)

# Tables read by the dashboard, in the order each batch writes them.
SERVING_TABLES = (READINGS, ALERTS, METRICS)

REJECTS = TableSpec(
    "rejected_messages",
    {**POSITION_COLUMNS, "msg_value": "binary", "reject_reason": "string"},
)

CITY_TOTALS = TableSpec(
    "city_totals",
    {"city": "string", "readings": "bigint", "hundredths": "bigint"},
    key=("city",),
)

EXPIRED_DAYS = TableSpec(
    "expired_days",
    {
        "city": "string",
        "event_date": "date",
        "readings": "bigint",
        "hundredths": "bigint",
        "min_temperature": TEMPERATURE_TYPE,
        "max_temperature": TEMPERATURE_TYPE,
    },
    key=("city", "event_date"),
)

CITY_CATALOG = TableSpec(
    "city_catalog",
    {
        "city": "string",
        "territory": "string",
        "latitude": "double",
        "longitude": "double",
        "utc_offset_minutes": "int",
    },
    key=("city",),
)

ALERT_BANDS = TableSpec(
    "alert_bands",
    {
        "band_id": "bigint",
        "territory": "string",
        "valid_from": TIME_TYPE,
        "low_limit": TEMPERATURE_TYPE,
        "high_limit": TEMPERATURE_TYPE,
    },
    key=("band_id",),
)

CORRECTIONS = TableSpec(
    "reading_corrections",
    {
        "correction_id": "bigint",
        "reading_id": "bigint",
        "is_removal": "boolean",
        "temperature": TEMPERATURE_TYPE,
        "issued_at": TIME_TYPE,
    },
)

REVIEWS = TableSpec(
    "reading_reviews",
    {"reading_id": "bigint", "faulty": "boolean"},
    key=("reading_id",),
)
