"""Ingest, store, monitor and analyse city temperature telemetry with PySpark."""

__version__ = "0.1.0"
