"""Helpers for creating DataFrames from exported tables and small local datasets."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from thermotide.schemas import TableSpec, to_ddl

# Caps the micro-batch size when processing a backlog of files.
FILE_RATE_LIMIT = {"maxBytesPerTrigger": str(64 << 30)}


def table_path(folder: str, spec: TableSpec) -> str:
    """Return the path of an exported table in ``folder``, either a file or a directory."""
    return f"{folder.rstrip('/')}/{spec.name}.parquet"


def read_table(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    return spark.read.schema(to_ddl(spec.columns)).parquet(table_path(folder, spec))


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream the Parquet file or directory tree at ``path`` in place, picking up new files."""
    options = {"recursiveFileLookup": "true", **(options or {})}
    parent, name = posixpath.split(path.rstrip("/"))
    # Spark can only stream a single file if the path is a glob pattern, hence the braces.
    glob_pattern = posixpath.join(parent, f"{{{name}}}")
    return spark.readStream.schema(schema).options(**options).parquet(glob_pattern)


def stream_table(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    return stream_files(
        spark, table_path(folder, spec), to_ddl(spec.columns), FILE_RATE_LIMIT
    )


def create_empty_dataframe(
    spark: SparkSession, columns: Mapping[str, str]
) -> DataFrame:
    null_columns = [
        lit(None).cast(dtype).alias(name) for name, dtype in columns.items()
    ]
    return spark.range(1).select(*null_columns).limit(0)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[object]], columns: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    if not rows:
        return create_empty_dataframe(spark, columns)
    column_data = {
        name: list(values) for name, values in zip(columns, zip(*rows), strict=True)
    }
    return spark.createDataFrame(pa.table(column_data), to_ddl(columns))


def materialize(rows: DataFrame) -> DataFrame:
    """Collect a small DataFrame into memory so later changes to its source do not affect it."""
    return rows.sparkSession.createDataFrame(rows.toArrow(), rows.schema)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block to avoid recomputation."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
