"""Build small tables for tests."""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from thermotide import schemas
from thermotide.schemas import TableSpec, to_ddl
from thermotide.sources.parquet_table import ParquetTable

START = datetime(2024, 3, 1)
EPOCH = datetime(1970, 1, 1)

EXPORTED_TABLES = (
    schemas.MESSAGES,
    schemas.SENSOR_READINGS,
    schemas.READINGS,
    schemas.ALERTS,
    schemas.METRICS,
    schemas.CITY_CATALOG,
    schemas.ALERT_BANDS,
    schemas.CORRECTIONS,
    schemas.REVIEWS,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(5,2)": pa.decimal128(5, 2),
    "decimal(9,6)": pa.decimal128(9, 6),
}


def time_at(hours: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return ``START`` plus the given offset."""
    return START + timedelta(hours=hours, **timedelta_kwargs)


def to_epoch_seconds(time: datetime) -> float:
    return (time - EPOCH).total_seconds()


def make_payload(city: object, temperature: object, time: datetime = START) -> bytes:
    return json.dumps(
        {"city": city, "temperature": temperature, "timestamp": to_epoch_seconds(time)}
    ).encode()


def make_message(
    offset: int,
    value: bytes | str | None,
    partition: int = 0,
    sent_at: datetime = START,
) -> tuple:
    value = value.encode() if isinstance(value, str) else value
    return offset, partition, "test-topic", None, value, sent_at, 0


def make_arrow_table(spec: TableSpec, rows: Sequence[Sequence]) -> pa.Table:
    columns = {}
    for index, (name, dtype) in enumerate(spec.columns.items()):
        values = [row[index] for row in rows]
        if dtype.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        columns[name] = pa.array(values, _ARROW_TYPES[dtype])
    return pa.table(columns)


def make_df(
    spark: SparkSession, spec: TableSpec, rows: Sequence[Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, rows), to_ddl(spec.columns))


def make_readings_df(spark: SparkSession, readings: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame from (city, temperature, event time) rows, with ids starting at 1."""
    return make_df(
        spark,
        schemas.READINGS,
        [(id, *row) for id, row in enumerate(readings, start=1)],
    )


def add_parquet_file(data_dir: Path, spec: TableSpec, rows: Sequence[Sequence]) -> None:
    """Add one Parquet file to an exported table."""
    table_dir = data_dir / f"{spec.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(spec, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def write_tables(
    data_dir: Path, tables: Mapping[str, Sequence[Sequence]], files: int = 1
) -> str:
    """Write each exported table round-robin across Parquet files. Omitted tables are empty."""
    for spec in EXPORTED_TABLES:
        for file_index in range(files):
            add_parquet_file(
                data_dir, spec, tables.get(spec.name, [])[file_index::files]
            )
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with decimals as floats."""
    rows = (
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in df.select(*(columns or df.columns)).collect()
    )
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def get_file_mtimes(root_dir: str | Path) -> dict[str, int]:
    """Return the modification time of every Parquet path under ``root_dir``."""
    return {
        str(path): path.stat().st_mtime_ns for path in Path(root_dir).rglob("*.parquet")
    }


@contextmanager
def session_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def rows_opened() -> Iterator[Counter]:
    """Count the rows in the input files of every Parquet table read in the block, per table."""
    original_read = ParquetTable.read
    counts = Counter()

    def counting_read(
        table: ParquetTable, *args: object, **options: object
    ) -> DataFrame:
        df = original_read(table, *args, **options)
        files = (unquote(urlparse(file).path) for file in df.inputFiles())
        counts[table.spec.name] += sum(
            pq.read_metadata(file).num_rows for file in files
        )
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ParquetTable, "read", counting_read)
        yield counts


@contextmanager
def failing_write(spec: TableSpec, *, when_done: bool = False) -> Iterator[None]:
    """Inject a failure into the first write to this Parquet table and expect the block to raise.

    With ``when_done``, the write completes before the error is raised.
    """
    original_write = ParquetTable._write

    def write_with_failure(table: ParquetTable, *args: object) -> None:
        if table.spec.name != spec.name:
            return original_write(table, *args)
        if when_done:
            original_write(table, *args)
        raise OSError("made-up outage")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up outage"
    ):
        patch.setattr(ParquetTable, "_write", write_with_failure)
        yield
