"""Wrap input columns in a struct to avoid name collisions with an operator's temporary columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from thermotide.functions.columns import ColumnLike, as_column

_ROW_COLUMN = "row"


def wrap_rows(df: DataFrame, **temp_columns: ColumnLike) -> DataFrame:
    """Nest all columns of ``df`` in a single struct and add the given temporary columns."""
    aliased = (as_column(value).alias(name) for name, value in temp_columns.items())
    return df.select(struct("*").alias(_ROW_COLUMN), *aliased)


def unwrap_rows(
    wrapped: DataFrame, results: Mapping[str, Column] | None = None
) -> DataFrame:
    """Restore the original columns and add ``results``, replacing columns with the same name."""
    names = wrapped.schema[_ROW_COLUMN].dataType.names
    columns = {name.lower(): col(_ROW_COLUMN)[name].alias(name) for name in names}
    columns |= {
        name.lower(): value.alias(name) for name, value in (results or {}).items()
    }
    return wrapped.select(*columns.values())
