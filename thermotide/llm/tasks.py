"""Compute columns from text with NumPy and Arrow UDFs, in chunks of bounded size."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from thermotide.functions.columns import ColumnLike, as_column, evaluate_once
from thermotide.operators.tiles import ColumnBatch, ensure_package_on_workers

# Process texts in chunks of about this size so that temporary arrays stay in the CPU cache.
CHUNK_BYTES = 1 << 20
_MAX_CHUNK_TEXTS = 2_048

# Spark's default is 64 MB, but each task holds several copies of a batch in both the JVM and Python.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * CHUNK_BYTES


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def text_or_empty(text: ColumnLike) -> Column:
    """Cast to valid UTF-8, replacing null with an empty string and invalid sequences with U+FFFD."""
    return coalesce(make_valid_utf8(as_column(text).cast("string")), lit(""))


def iter_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices that divide ``texts`` into chunks with a bounded number of rows.

    Texts are never split, so a chunk may exceed ``max_bytes`` by up to the size of its first text.
    """
    sizes = np.maximum(
        pc.binary_length(texts).to_numpy(), max_bytes // _MAX_CHUNK_TEXTS
    )
    chunk_ids = np.cumsum(sizes, dtype=np.int64) // max_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def make_batch_udf(
    spark: SparkSession, compute: Callable[..., Iterable[ColumnBatch]], schema: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns a struct with the given ``schema``.

    ``compute`` receives one Arrow array per argument and yields result batches in row order.
    """
    ensure_package_on_workers(spark)
    _limit_arrow_batch_size(spark)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def evaluate(*arrays):
        batches = [
            pa.record_batch(dict(batch), schema=arrow_schema)
            for batch in compute(*arrays)
        ]
        return pa.concat_batches(batches).to_struct_array()

    return arrow_udf(evaluate, return_type)


def with_text_results(
    df: DataFrame,
    text: ColumnLike,
    compute: Callable[[pa.Array], ColumnBatch],
    schema: str,
) -> DataFrame:
    """Add the columns that ``compute`` derives from ``text``, without a shuffle.

    Only the text column is sent to Python. Output columns replace input columns with the same name.
    """
    batch_udf = make_batch_udf(
        df.sparkSession,
        lambda texts: (compute(texts[chunk]) for chunk in iter_chunks(texts)),
        schema,
    )
    return with_struct_fields(df, batch_udf(text_or_empty(text)))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing columns with the same name."""
    temp_column = f"_{uuid.uuid4().hex}"
    df = df.withColumn(temp_column, evaluate_once(struct))
    fields = df.schema[temp_column].dataType.names
    return df.withColumns({field: col(temp_column)[field] for field in fields}).drop(
        temp_column
    )
