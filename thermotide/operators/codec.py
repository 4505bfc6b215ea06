"""Encode and decode reading messages. All functions support both batch and streaming DataFrames."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    lit,
    struct,
    substring,
    to_json,
    when,
)

from thermotide.functions import json_fields
from thermotide.functions.columns import evaluate_once
from thermotide.functions.temperature import format_celsius
from thermotide.functions.time import (
    END_EPOCH_SECOND,
    MILLISECOND,
    from_epoch,
    time_or_now,
    format_timestamp,
    to_micros,
)
from thermotide.schemas import PAYLOAD_FIELDS, POSITION_COLUMNS, TIME_TYPE, to_ddl

_CORRUPT_RECORD_COLUMN = "_corrupt_record"
_QUOTED_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_ISO_TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def payload_text() -> Column:
    return col("msg_value").cast("string")


def _may_be_number(city: Column) -> Column:
    """Check for a number that Spark may have reformatted: 1.50 as 1.5, or a bare NaN with quotes."""
    return lit('0123456789-"').contains(substring(city, 1, 1))


def parse_payloads(messages: DataFrame) -> DataFrame:
    """Add ``city``, ``temperature`` and ``epoch_seconds`` from each message's JSON object.

    A field that is missing or of the wrong type is null without affecting the others. A message
    that is not a JSON object yields three nulls. Invalid payloads never raise.

    Spark's parser is lenient: it accepts a quoted ``"NaN"`` and a bare ``+INF`` as numbers,
    reformats a numeric city, and can keep fields that precede a syntax error. The few messages that
    may be affected are reparsed strictly; all others are parsed once.
    """
    text = payload_text()
    options = json_fields.STRICT_JSON | {
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN
    }
    lenient = from_json(
        text, to_ddl(PAYLOAD_FIELDS | {_CORRUPT_RECORD_COLUMN: "string"}), options
    )
    parsed = col("_parsed")
    strict = col("_strict")

    def is_non_finite(name: str) -> Column:
        """Check for NaN or infinity; Spark orders NaN above infinity."""
        return (F.abs(parsed[name]) >= float("inf")).eqNullSafe(True)

    def get_number(name: str) -> Column:
        return when(
            ~is_non_finite(name) | ~json_fields.is_string_field(strict, name),
            parsed[name],
        )

    needs_reparse = (
        parsed[_CORRUPT_RECORD_COLUMN].isNotNull()
        | is_non_finite("temperature")
        | is_non_finite("timestamp")
    )
    needs_reparse |= json_fields.may_have_nonstandard_infinity(text)
    raw_city = when(
        _may_be_number(parsed["city"]), json_fields.get_raw_scalar(text, "city")
    )
    reading = struct(
        coalesce("_city", parsed["city"]).alias("city"),
        get_number("temperature").alias("temperature"),
        get_number("timestamp").alias("epoch_seconds"),
    )
    return (
        messages.withColumn("_parsed", evaluate_once(lenient))
        .withColumns(
            {
                "_strict": when(needs_reparse, json_fields.parse_tagged_object(text)),
                "_city": raw_city,
            }
        )
        .withColumn(
            "_reading",
            evaluate_once(when(~needs_reparse | strict.isNotNull(), reading)),
        )
        .select(*messages.columns, "_reading.*")
    )


def with_event_time(readings: DataFrame) -> DataFrame:
    """Replace ``epoch_seconds`` with ``event_time``, which is null outside the years 1-9999."""
    return readings.withColumn("event_time", from_epoch("epoch_seconds")).drop(
        "epoch_seconds"
    )


def decode_readings(messages: DataFrame) -> DataFrame:
    """Add each message's ``city``, unrounded ``temperature`` and ``event_time``."""
    return with_event_time(parse_payloads(messages))


def serialize_payload(epoch_seconds: Column) -> Column:
    """Serialize the row's city and temperature with the given timestamp as JSON bytes."""
    payload = struct("city", "temperature", epoch_seconds.alias("timestamp"))
    return to_json(payload, {"ignoreNullFields": "false"}).cast("binary")


def encode_readings(readings: DataFrame) -> DataFrame:
    """Encode readings as ``msg_value``, using ``epoch_seconds`` if present, else ``event_time``."""
    if "epoch_seconds" in readings.columns:
        seconds = col("epoch_seconds")
    else:
        seconds = to_micros("event_time") * expr("0.000001BD")
    return readings.select(serialize_payload(seconds).alias("msg_value"))


def format_messages_for_display(
    messages: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Format messages as human-readable strings, using ``now`` for missing or invalid times."""
    return decode_readings(messages).select(
        *POSITION_COLUMNS,
        "city",
        format_celsius("temperature").alias("temperature_text"),
        format_timestamp(coalesce("event_time", time_or_now(now))).alias("time_text"),
    )


def decode_with_repairs(messages: DataFrame) -> DataFrame:
    """Decode like ``decode_readings``, but repair known producer formatting errors.

    Handles an object wrapped in an array, field names in a different case, a quoted temperature,
    an ISO timestamp like ``2024-03-12T08:05:09``, and epoch milliseconds. Malformed JSON is not
    repaired.
    """
    fields = col("_fields")

    def get_field(name: str) -> Column:
        return coalesce(
            json_fields.get_last_field(fields, name),
            json_fields.get_last_field(fields, name, ignore_case=True),
        ).alias(name)

    def get_number(field: Column) -> Column:
        return when(field["type"] == "number", field["value"].try_cast("double"))

    def get_matching_string(field: Column, pattern: str) -> Column:
        return when(
            (field["type"] == "string") & field["value"].rlike(pattern), field["value"]
        )

    city, temperature, timestamp = (col("_found")[name] for name in PAYLOAD_FIELDS)
    epoch = get_number(timestamp)
    text = json_fields.unwrap_single_object(payload_text())
    return (
        messages.withColumn("_text", evaluate_once(text))
        .withColumn("_fields", json_fields.parse_typed_fields(col("_text")))
        .withColumn("_found", evaluate_once(struct(*map(get_field, PAYLOAD_FIELDS))))
        .select(
            *messages.columns,
            city["value"].alias("city"),
            coalesce(
                get_number(temperature),
                get_matching_string(temperature, _QUOTED_NUMBER_PATTERN).cast("double"),
            ).alias("temperature"),
            coalesce(
                from_epoch(epoch),
                when(epoch >= END_EPOCH_SECOND, from_epoch(epoch, MILLISECOND)),
                get_matching_string(timestamp, _ISO_TIME_PATTERN).try_cast(TIME_TYPE),
            ).alias("event_time"),
        )
    )
