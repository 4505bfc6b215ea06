"""Rounding, exact averaging and classification of temperatures."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, nullif, when

from thermotide.functions.columns import ColumnLike, as_column, trunc_div
from thermotide.schemas import AVERAGE_TYPE, FREEZE_ALERT, HEAT_ALERT, TEMPERATURE_TYPE
from thermotide.settings import DEFAULT_LIMITS, AlertLimits

# Covers all air temperatures recorded on Earth; values outside this range indicate sensor errors.
PLAUSIBLE_RANGE = (-90, 60)


def to_stored_temperature(temperature: ColumnLike) -> Column:
    """Round to two decimals, half away from zero; return null if non-finite or beyond +/-999.99."""
    return as_column(temperature).try_cast(TEMPERATURE_TYPE)


def to_hundredths(temperature: ColumnLike) -> Column:
    """Convert the stored temperature to integer hundredths of a degree.

    Integer sums are exact in any order and cannot overflow below 9e13 rows, whereas a sum of
    the decimal column can overflow at about 5e11 rows.
    """
    return (to_stored_temperature(temperature) * 100).cast("int")


def exact_average(total_hundredths: ColumnLike, count: ColumnLike) -> Column:
    """Compute the mean to six decimals using integer arithmetic, rounding half away from zero.

    Returns null if ``count`` is zero.
    """
    total = as_column(total_hundredths).cast("decimal(19,0)")
    count = nullif(as_column(count), lit(0))
    rounding_offset = when(total < 0, -count).otherwise(count)
    millionths = trunc_div(total * 20_000 + rounding_offset, count * 2)
    return (millionths * lit(Decimal("0.000001"))).cast(AVERAGE_TYPE)


def degrees(value: float) -> Column:
    """Return a decimal literal, which unlike a float allows predicate pushdown on stored values."""
    return lit(Decimal(str(value)))


def is_heat(temperature: ColumnLike, limits: AlertLimits = DEFAULT_LIMITS) -> Column:
    return as_column(temperature) > degrees(limits.high)


def is_freeze(temperature: ColumnLike, limits: AlertLimits = DEFAULT_LIMITS) -> Column:
    return as_column(temperature) < degrees(limits.low)


def is_extreme(temperature: ColumnLike, limits: AlertLimits = DEFAULT_LIMITS) -> Column:
    return is_heat(temperature, limits) | is_freeze(temperature, limits)


def alert_type(temperature: ColumnLike, limits: AlertLimits = DEFAULT_LIMITS) -> Column:
    """Return the alert type that a temperature triggers, or null if there is none."""
    return when(is_heat(temperature, limits), HEAT_ALERT).when(
        is_freeze(temperature, limits), FREEZE_ALERT
    )


def is_plausible(temperature: ColumnLike) -> Column:
    return as_column(temperature).between(*map(degrees, PLAUSIBLE_RANGE))


def format_celsius(temperature: ColumnLike) -> Column:
    """Format a temperature for display, e.g. ``21.0 C``."""
    return concat(as_column(temperature).cast("double").cast("string"), lit(" C"))
