"""Arithmetic on event timestamps.

Timestamps are UTC and stored without a time zone. Spark's standard date functions first convert
such values through the session time zone, which shifts those in a daylight-saving gap. These
functions use interval arithmetic instead, so results do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_timestamp,
    expr,
    lit,
    substring_index,
    unix_date,
    unix_micros,
    when,
)

from thermotide.functions.columns import ColumnLike, as_column, floor_div, trunc_div
from thermotide.schemas import TIME_TYPE

# Durations in microseconds.
MILLISECOND = 1_000
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Epoch seconds at which the years 1 and 10000 begin.
FIRST_EPOCH_SECOND = -62_135_596_800
END_EPOCH_SECOND = 253_402_300_800


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _microsecond() -> Column:
    return expr("INTERVAL '0.000001' SECOND")


def timedelta_to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def time_literal(moment: datetime) -> Column:
    """Return a timestamp literal, treating a naive datetime as UTC."""
    if moment.tzinfo is not None:
        moment = moment.astimezone(UTC).replace(tzinfo=None)
    return lit(moment.isoformat()).cast(TIME_TYPE)


def time_or_now(moment: datetime | None) -> Column:
    """Return ``moment`` as a literal, defaulting to the start time of the query or micro-batch."""
    if moment is None:
        return from_micros(unix_micros(current_timestamp()))
    return time_literal(moment)


def to_micros(timestamp: ColumnLike) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return trunc_div(as_column(timestamp) - _epoch(), _microsecond())


def from_micros(micros: ColumnLike) -> Column:
    return _epoch() + _microsecond() * as_column(micros)


def from_epoch(value: ColumnLike, unit: int = SECOND) -> Column:
    """Convert a fractional epoch value to a timestamp, truncated to microseconds.

    Returns null outside the years 1-9999.
    """
    micros = as_column(value) * float(unit)
    in_range = (micros >= float(FIRST_EPOCH_SECOND * SECOND)) & (
        micros < float(END_EPOCH_SECOND * SECOND)
    )
    return when(in_range, from_micros(micros.cast("bigint")))


def utc_date(timestamp: ColumnLike) -> Column:
    return as_column(timestamp).cast("date")


def epoch_day(timestamp: ColumnLike) -> Column:
    """Return the number of whole days since the Unix epoch."""
    return unix_date(utc_date(timestamp))


def epoch_hour(timestamp: ColumnLike) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return floor_div(to_micros(timestamp), HOUR)


def hour_start(hour: ColumnLike) -> Column:
    """Convert an ``epoch_hour`` value to the timestamp at the start of that hour."""
    return from_micros(as_column(hour) * HOUR)


def format_timestamp(timestamp: ColumnLike) -> Column:
    """A time cut to seconds, like ``2024-03-12 08:05:09``."""
    return substring_index(as_column(timestamp).cast("string"), ".", 1)
