"""Row-level validation rules for the store. All support both batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, length, when

from thermotide.functions.temperature import to_stored_temperature
from thermotide.schemas import MAX_TEXT_LENGTH, TableSpec

# The smallest magnitude that rounds above 999.99, the maximum the tables can store.
TEMPERATURE_BOUND = 999.995


def reject_reason() -> Column:
    """Return the first rule a decoded reading violates, or null. NaN counts as out of range."""
    return (
        when(isnull("city"), "missing_city")
        .when(length("city") > MAX_TEXT_LENGTH, "city_too_long")
        .when(isnull("temperature"), "missing_temperature")
        .when(F.abs("temperature") >= TEMPERATURE_BOUND, "temperature_out_of_range")
        .when(isnull("event_time"), "missing_timestamp")
    )


def is_accepted() -> Column:
    """Return whether a row from ``validate_readings`` passed all validation rules."""
    return isnull("reject_reason")


def validate_readings(readings: DataFrame) -> DataFrame:
    """Add a ``reject_reason`` column, which is null for valid readings."""
    return readings.withColumn("reject_reason", reject_reason())


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Return only the readings that pass validation."""
    return readings.filter(reject_reason().isNull())


def to_storage_types(readings: DataFrame) -> DataFrame:
    """Convert ``temperature`` to its two-decimal storage type."""
    return readings.withColumn("temperature", to_stored_temperature("temperature"))


def schema_violation_reason(spec: TableSpec) -> Column:
    """Return a row's first schema violation, or null. All columns are treated as non-nullable."""
    violations = []
    for name, data_type in spec.columns.items():
        null_check = when(isnull(name), f"missing_{name}")
        if data_type == "string":
            violations.append(
                null_check.when(length(name) > MAX_TEXT_LENGTH, f"{name}_too_long")
            )
        else:
            violations.append(
                null_check.when(
                    col(name).try_cast(data_type).isNull(), f"{name}_out_of_range"
                )
            )
    return coalesce(*violations)
