"""Small general-purpose column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, col, explode, lit, pmod, when

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    return col(value) if isinstance(value, str) else value


def trunc_div(dividend: ColumnLike, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return call_function("div", as_column(dividend), lit(divisor))


def floor_div(dividend: ColumnLike, divisor: int) -> Column:
    """Perform exact floor division, so that timestamps before 1970 are bucketed correctly."""
    dividend = as_column(dividend)
    return trunc_div(dividend - pmod(dividend, lit(divisor)), divisor)


def clamp(value: ColumnLike, low: Column | float, high: Column | float) -> Column:
    """Clamp ``value`` to the inclusive range ``[low, high]``, preserving nulls."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator so that it is evaluated once per row.

    The optimizer inlines a regular column's expression into every downstream filter that uses it.
    It never inlines a generator, so an expensive parse is not repeated.
    """
    return explode(array(value))
