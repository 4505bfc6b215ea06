"""Point-in-time snapshots of the three serving tables, for the dashboard and for analysts."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from thermotide.functions.time import time_literal
from thermotide.schemas import SERVING_TABLES

# Given N, returns a superset of a table's N latest rows.
CandidateReader = Callable[[int], DataFrame]

# Prefixes of Spark's plan node names for read-only statements that are not queries.
_INSPECTION_COMMANDS = ("Describe", "Explain", "Show")


@dataclass(frozen=True)
class Snapshot:
    """A view of the serving tables that is isolated from later writes.

    It also exposes the dashboard's reads, each implemented in the cheapest way for the store.
    ``log_size`` returns a DataFrame whose ``readings`` column sums to the log's row count.
    """

    readings: DataFrame
    alerts: DataFrame
    metrics: DataFrame
    log_size: Callable[[], DataFrame]
    newest_readings: CandidateReader
    newest_alerts: CandidateReader
    _sessions: dict[str, SparkSession] = field(
        default_factory=dict, init=False, repr=False
    )

    def sql(self, statement: str, time_column: str = "event_time") -> DataFrame:
        """Run a query, EXPLAIN, DESCRIBE or SHOW against the tables. Writes are rejected.

        ``event_time`` is exposed to the statement as ``time_column``.
        """
        if time_column not in self._sessions:
            self._sessions[time_column] = self._session_with_views(time_column)
        session = self._sessions[time_column]
        parser = session._jsparkSession.sessionState().sqlParser()
        if not parser.parsePlan(statement).nodeName().startswith(_INSPECTION_COMMANDS):
            try:
                parser.parseQuery(statement.replace(";", " "))
            except ParseException:
                raise AnalysisException(
                    "the store takes only statements that read"
                ) from None
        return session.sql(statement)

    def _session_with_views(self, time_column: str) -> SparkSession:
        """Return a cloned session with the tables as temp views, leaving the caller's unchanged."""
        spark = self.readings.sparkSession
        session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
        tables = self.readings, self.alerts, self.metrics
        for spec, df in zip(SERVING_TABLES, tables, strict=True):
            global_view = f"snapshot_{uuid.uuid4().hex}"
            df.withColumnRenamed("event_time", time_column).createGlobalTempView(
                global_view
            )
            database = spark.conf.get("spark.sql.globalTempDatabase")
            session.table(f"{database}.{global_view}").createOrReplaceTempView(
                spec.name
            )
            spark.catalog.dropGlobalTempView(global_view)
        return session


def prune_old_rows(df: DataFrame, recent_df: DataFrame, count: int) -> DataFrame:
    """Filter out rows that cannot be among the ``count`` latest in ``df``.

    The cutoff comes from ``recent_df``, which must be a subset of ``df``. The filter is pushed down
    to the scan, which can then skip nearly all files based on their statistics.
    """
    latest_rows = recent_df.select("event_time").orderBy(desc("event_time")).take(count)
    if not count or len(latest_rows) < count:
        return df
    return df.filter(col("event_time") >= time_literal(latest_rows[-1].event_time))
