"""Upserts by key into a Parquet table."""

from __future__ import annotations

from collections.abc import Container, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number

from thermotide.schemas import TableSpec
from thermotide.sources.parquet_table import ParquetTable
from thermotide.sources.parts import Part


class KeyedTable:
    """A merge-on-read table with one row per key.

    Upserts append only the changed rows, and reads deduplicate to the latest revision of each key.
    Streaming upserts are also deduplicated during compaction, which rewrites recent parts often and
    old parts rarely. Upsert cost therefore scales with batch size, and each key has few revisions.
    """

    def __init__(
        self, spark: SparkSession, path: str, spec: TableSpec, keep_minutes: float
    ):
        self.spec = spec
        versioned_spec = replace(
            spec, lineage={"revision": "bigint", "deleted": "boolean"}
        )
        self._table = ParquetTable(
            spark, path, versioned_spec, keep_minutes=keep_minutes
        )

    def exists(self) -> bool:
        return self._table.exists()

    def holds(self, label: str) -> bool:
        return self._table.holds(label)

    def read(
        self, days: Container[int] | None = None, where: Column | None = None
    ) -> DataFrame:
        """Return the current rows, pruning a date-partitioned table to the given epoch ``days``.

        ``where`` is pushed down to the scan. Both filters run before deduplication, so if they
        match one revision of a row, they must also match all later revisions.
        """
        parts = self._table.live_parts()
        versions_df = self._table.read(parts, days)
        latest_df = self._newest(
            versions_df if where is None else versions_df.filter(where), parts
        )
        return latest_df.filter(~_is_deleted()).select(*self.spec.columns)

    def upsert(self, updates_df: DataFrame, label: str) -> None:
        """Upsert one row per changed key, idempotently per label. Set ``deleted`` to drop a key."""
        self._table.append(
            updates_df.withColumn("revision", lit(self._table.version + 1)), label
        )
        if parts := self._table.due_for_merging():
            latest_df = self._newest(self._table.read(parts), parts)
            # Retain tombstones while an older part may still contain the deleted row.
            is_full = parts == self._table.live_parts()
            self._table.merge(
                parts, latest_df.filter(~_is_deleted()) if is_full else latest_df
            )

    def _newest(self, versions_df: DataFrame, parts: Sequence[Part]) -> DataFrame:
        if len(parts) < 2:
            return versions_df
        key_window = Window.partitionBy(*self.spec.key).orderBy(desc("revision"))
        return versions_df.withColumn("age", row_number().over(key_window)).filter(
            "age = 1"
        )


def _is_deleted() -> Column:
    return col("deleted").eqNullSafe(True)
