"""SparkSession factory with the project's default configuration."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def build_session(
    app_name: str = "thermotide",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Create a SparkSession, or return the active one.

    Job results do not depend on these settings or on the session time zone, so any other session
    can be used instead.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        # Recording a call site for every expression slows down plans that are built per trigger.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return builder.config(map={**defaults, **(conf or {})}).getOrCreate()
