"""A plain Parquet table partitioned by event date, with idempotent appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, unix_date

from thermotide.functions.time import utc_date
from thermotide.schemas import TableSpec, to_ddl
from thermotide.sources.files import Folder


class DatePartitionedTable:
    """A table partitioned by the UTC date of ``event_time``, readable by any Parquet reader."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self._folder = Folder(spark, path)
        self._folder.create()

    def read(self) -> DataFrame:
        schema = to_ddl({**self.spec.columns, "event_date": "date"})
        return self.spark.read.schema(schema).parquet(self._folder.path)

    def add_missing(self, df: DataFrame) -> None:
        """Append the rows that are not already in the table. ``df`` must be unique by key.

        Only partitions for the dates in ``df`` are read, and only those with new rows are written.
        The anti join runs against the table itself, so a retry or partial write needs no cleanup.
        The rebalance hint produces one file for a small partition and splits a large one evenly.
        """
        df = df.select(*self.spec.columns, utc_date("event_time").alias("event_date"))
        if any(name.startswith("event_date=") for name in self._folder.names()):
            df = df.join(self._possible_matches(df), list(self.spec.key), "anti")
        (
            df.hint("rebalance", "event_date")
            .sortWithinPartitions("event_date", "event_time")
            .write.mode("append")
            .partitionBy("event_date")
            .parquet(self._folder.path)
        )

    def _possible_matches(self, df: DataFrame) -> DataFrame:
        """Read existing rows, pruned to the dates in ``df`` and its last key column's range."""
        key_column = self.spec.key[-1]
        dates, min_key, max_key = df.agg(
            # Safe to collect: there is only one value per calendar day.
            collect_set(unix_date("event_date")),
            F.min(key_column).cast("string"),
            F.max(key_column).cast("string"),
        ).first()
        bounds = (
            lit(bound).cast(self.spec.columns[key_column])
            for bound in (min_key, max_key)
        )
        pruned_df = self.read().filter(unix_date("event_date").isin(dates))
        return pruned_df.filter(col(key_column).between(*bounds))
