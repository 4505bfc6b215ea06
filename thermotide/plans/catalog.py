"""Registry of built-in jobs by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from thermotide.plans import (
    alerts,
    dashboard,
    ingest,
    live,
    maintenance,
    messages,
    models,
    readings,
    sensors,
    weather,
)

Job = Callable[[SparkSession, str], DataFrame]

JOB_MODULES = (
    ingest,
    messages,
    readings,
    dashboard,
    maintenance,
    sensors,
    weather,
    alerts,
    live,
    models,
)

JOBS: dict[str, Job] = {
    name: function
    for module in JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_job_summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
