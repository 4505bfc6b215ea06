"""Deployment settings, constructed directly or loaded from a TOML file."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Any

DEFAULT_TRIGGER_SECONDS = 5.0
DEFAULT_KEEP_MINUTES = 60.0
ERROR_POLICIES = ("stop", "skip")


@dataclass(frozen=True)
class AlertLimits:
    """Alert thresholds in Celsius. Only temperatures strictly outside the range raise an alert."""

    low: float = 0.0
    high: float = 35.0

    def __post_init__(self) -> None:
        if not self.low <= self.high:
            raise ValueError(
                f"the low limit {self.low} lies above the high limit {self.high}"
            )


DEFAULT_LIMITS = AlertLimits()


@dataclass(frozen=True)
class TopicSettings:
    """Settings for a topic backed by Kafka (``bootstrap_servers``) or Parquet files (``folder``).

    ``start`` applies only to a consumer without a checkpoint. It is ``"latest"``, ``"earliest"``
    or the starting offset for each partition. ``options``, such as rate limits and security
    settings, are passed through to the Spark connector.
    """

    name: str = "weather-topic"
    bootstrap_servers: str | None = None
    folder: str | None = None
    start: str | Mapping[int, int] = "latest"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if (self.bootstrap_servers is None) == (self.folder is None):
            raise ValueError("a topic needs either bootstrap_servers or folder")
        if isinstance(self.start, str) and self.start not in ("latest", "earliest"):
            raise ValueError(f"unknown start {self.start!r}")


@dataclass(frozen=True)
class DatabaseSettings:
    """JDBC settings. ``options`` are passed to Spark's JDBC source and to every connection.

    ``time_column`` is the database column name for ``event_time`` in the readings and alerts
    tables. Override it to match existing tables or other consumers.
    """

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    require_tls: bool = False
    max_connections: int = 8
    time_column: str = "event_time"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)


@dataclass(frozen=True)
class StoreSettings:
    """Table storage locations and retention.

    ``history`` is a directory of exported ``<table>.parquet`` files that seed the store without
    being copied or modified. If ``database`` is set, it stores the three serving tables and
    ``folder`` holds only auxiliary tables such as the rejected messages.

    A running job deletes its own snapshots and small batches ``keep_minutes`` after superseding
    them. Queries on the store should finish within this retention period.
    """

    folder: str
    history: str | None = None
    database: DatabaseSettings | None = None
    keep_minutes: float = DEFAULT_KEEP_MINUTES


@dataclass(frozen=True)
class StreamSettings:
    """Streaming query settings.

    With ``drain``, the query processes all available data and stops; otherwise it triggers every
    ``trigger_seconds``. ``on_error`` controls how ingestion handles a failed write: ``"stop"`` so
    that a restart retries the batch, or record the failure and ``"skip"`` the rest of the batch.

    Every partition of a stateful query checkpoints its state on every trigger, however small.
    ``partitions`` sets a per-query partition count, which is fixed after the first start.
    """

    checkpoint: str
    trigger_seconds: float = DEFAULT_TRIGGER_SECONDS
    drain: bool = False
    on_error: str = "stop"
    partitions: int | None = None

    def __post_init__(self) -> None:
        if self.on_error not in ERROR_POLICIES:
            raise ValueError(
                f"on_error must be one of {ERROR_POLICIES}, not {self.on_error!r}"
            )

    def for_job(self, job_name: str) -> StreamSettings:
        """Return a copy of these settings with a job-specific checkpoint location."""
        return replace(self, checkpoint=f"{self.checkpoint}/{job_name}")


@dataclass(frozen=True)
class Settings:
    """Top-level settings for the publisher, the ingestion job and the dashboard."""

    topic: TopicSettings
    store: StoreSettings
    stream: StreamSettings
    limits: AlertLimits = DEFAULT_LIMITS

    @classmethod
    def load(cls, path: str) -> Settings:
        """Load the TOML sections topic, store, stream and, optionally, limits and database."""
        with open(path, "rb") as file:
            sections = tomllib.load(file)
        unknown_sections = sections.keys() - {
            "topic",
            "store",
            "stream",
            "limits",
            "database",
        }
        if unknown_sections:
            raise ValueError(f"unknown sections in {path}: {sorted(unknown_sections)}")
        database = _database(sections["database"]) if "database" in sections else None
        return cls(
            topic=TopicSettings(**sections.get("topic", {})),
            store=StoreSettings(**sections.get("store", {}), database=database),
            stream=StreamSettings(**sections.get("stream", {})),
            limits=AlertLimits(**sections.get("limits", {})),
        )


def _database(section: dict[str, Any]) -> DatabaseSettings:
    """Parse the database section.

    ``password_env`` names an environment variable, which keeps the password out of the file.
    """
    if "password_env" in section:
        env_var = section.pop("password_env")
        if env_var not in os.environ:
            raise ValueError(f"the environment variable {env_var} is not set")
        section["password"] = os.environ[env_var]
    return DatabaseSettings(**section)
