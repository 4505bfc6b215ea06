"""The command line: ``python -m thermotide COMMAND ...``."""

from __future__ import annotations

import argparse
import logging
import time
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from thermotide.maintenance import derived
from thermotide.maintenance.backfill import backfill
from thermotide.maintenance.corrections import apply_corrections
from thermotide.maintenance.load import create_and_load
from thermotide.maintenance.reconcile import reconcile_alerts
from thermotide.maintenance.repair import recover_rejects
from thermotide.maintenance.retention import (
    ARCHIVE,
    expire_readings,
    compact_batches,
    list_obsolete_paths,
)
from thermotide.maintenance.upkeep import run_maintenance
from thermotide.operators.dashboard import panels, sections
from thermotide.plans.catalog import JOBS, get_job_summary
from thermotide.schemas import ALERTS, READINGS, REJECTS
from thermotide.session import build_session
from thermotide.settings import DEFAULT_LIMITS, AlertLimits, Settings
from thermotide.sources.frames import FILE_RATE_LIMIT, stream_files
from thermotide.sources.store import Store, open_store
from thermotide.sources.topics import open_topic
from thermotide.streaming.averages import Averages
from thermotide.streaming.end_to_end import run_end_to_end
from thermotide.streaming.feeds import publish_readings, start_monitor
from thermotide.streaming.health import STREAM_HEALTH, HealthRecorder
from thermotide.streaming.ingest import start_ingest
from thermotide.streaming.views import VIEWS, start_view

Arguments = argparse.Namespace

HEALTH_INTERVAL_SECONDS = 30

DERIVED_TABLES: dict[str, Callable[[Store, AlertLimits], DataFrame]] = {
    "daily-summary": derived.rebuild_daily_summary,
    "territory-alerts": derived.rebuild_territory_alerts,
    "distinct-readings": lambda store, _: derived.rebuild_distinct_readings(store),
    "daily-sketches": lambda store, _: derived.rebuild_daily_sketches(store),
    "proposed-corrections": lambda store, _: derived.rebuild_proposed_corrections(
        store
    ),
}


def _settings(path: str) -> Settings:
    try:
        return Settings.load(path)
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _store(spark: SparkSession, args: Arguments) -> Store:
    return (
        open_store(spark, args.settings.store)
        if args.settings
        else Store(spark, args.store)
    )


def _write_or_show(result: DataFrame, args: Arguments) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Stream the topic into the store, and record how each trigger went."""
    with HealthRecorder(
        _store(spark, args), args.settings.stream.trigger_seconds
    ) as health:
        query, finished = start_ingest(spark, args.settings), False
        while not finished:
            finished = query.awaitTermination(HEALTH_INTERVAL_SECONDS)
            health.record(query)


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Send a Parquet table of readings to the topic."""
    readings = spark.read.parquet(args.readings)
    if args.follow:
        readings = stream_files(
            spark, args.readings, readings.schema.toDDL(), FILE_RATE_LIMIT
        )
    topic = open_topic(spark, args.settings.topic)
    if query := publish_readings(readings, topic, args.settings.stream):
        query.awaitTermination()


def _monitor(spark: SparkSession, args: Arguments) -> None:
    """Follow the topic as a readable feed."""
    store = None if args.console else _store(spark, args)
    topic = open_topic(spark, args.settings.topic)
    start_monitor(topic, store, args.settings.stream).awaitTermination()


def _follow(spark: SparkSession, args: Arguments) -> None:
    """Keep a live view's tables current in the store."""
    start_view(spark, args.view, args.settings, args.data).awaitTermination()


def _end_to_end(spark: SparkSession, args: Arguments) -> None:
    """Publish a table of readings, ingest the topic and show the dashboard's cards."""
    _write_or_show(
        run_end_to_end(spark.read.parquet(args.readings), args.settings), args
    )


def _dashboard(spark: SparkSession, args: Arguments) -> None:
    """Show the dashboard's cards and panels, once or every so many seconds."""
    if args.output:
        _write_or_show(panels(_store(spark, args).snapshot()), args)
        return
    while True:
        for title, rows in sections(_store(spark, args).snapshot()).items():
            print(title)
            _write_or_show(rows, args)
        if args.every is None:
            return
        time.sleep(args.every)


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run a query over raw_weather, weather_alerts and weather_metrics."""
    _write_or_show(
        _store(spark, args).snapshot().sql(args.query, args.time_column), args
    )


def _load(spark: SparkSession, args: Arguments) -> None:
    """Create the three tables and, if given, load exported history into them."""
    store = _store(spark, args)
    if args.exported:
        create_and_load(store, args.exported)
    else:
        store.create()


def _refresh_metrics(spark: SparkSession, args: Arguments) -> None:
    """Recompute the city averages from the whole log."""
    Averages(_store(spark, args)).recompute()


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Replay the topic and add the readings that the store lacks."""
    messages = open_topic(spark, args.settings.topic).read()
    backfill(_store(spark, args), messages, args.settings.limits)


def _reconcile(spark: SparkSession, args: Arguments) -> None:
    """Repair the alert table from the log and show what was wrong."""
    _write_or_show(reconcile_alerts(_store(spark, args), args.settings.limits), args)


def _correct(spark: SparkSession, args: Arguments) -> None:
    """Merge a Parquet table of edits and deletions into the log."""
    _write_or_show(
        apply_corrections(_store(spark, args), spark.read.parquet(args.corrections)),
        args,
    )


def _recover_rejects(spark: SparkSession, args: Arguments) -> None:
    """Recover readings from rejected messages with a known slip."""
    recover_rejects(_store(spark, args))


def _expire(spark: SparkSession, args: Arguments) -> None:
    """Fold the readings from before a UTC time into daily summaries."""
    expire_readings(_store(spark, args), args.before)


def _upkeep(spark: SparkSession, args: Arguments) -> None:
    """Correct, expire, backfill, reconcile and audit; show the cities whose average is off."""
    edits = spark.read.parquet(args.corrections)
    topic = open_topic(spark, args.settings.topic)
    report = run_maintenance(
        _store(spark, args), edits, topic.read(), args.before, args.settings.limits
    )
    _write_or_show(report.drifted_cities, args)


def _merge_batches(spark: SparkSession, args: Arguments) -> None:
    """Merge the small batches that a stopped ingest has not merged yet."""
    for spec in (READINGS, ALERTS, REJECTS, STREAM_HEALTH):
        compact_batches(_store(spark, args), spec)


def _obsolete(spark: SparkSession, args: Arguments) -> None:
    """List the store's files that are no longer needed. It removes nothing."""
    print(*list_obsolete_paths(_store(spark, args)), sep="\n")


def _archive(spark: SparkSession, args: Arguments) -> None:
    """Add the log's new rows to an archive with one folder per event date."""
    store = _store(spark, args)
    store.dated_table(ARCHIVE).add_missing(store.read(READINGS))


def _rebuild(spark: SparkSession, args: Arguments) -> None:
    """Replace a table that is derived from the log."""
    limits = args.settings.limits if args.settings else DEFAULT_LIMITS
    DERIVED_TABLES[args.table](_store(spark, args), limits)


def _job(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made job over a folder of exported tables; --help lists them."""
    _write_or_show(JOBS[args.name](spark, args.data), args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="thermotide", description="City temperature telemetry."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    settings_option = {"type": _settings, "metavar": "FILE", "help": "settings in TOML"}
    settings = argparse.ArgumentParser(add_help=False)
    settings.add_argument("--settings", required=True, **settings_option)
    store = argparse.ArgumentParser(add_help=False)
    location = store.add_mutually_exclusive_group(required=True)
    location.add_argument("--settings", **settings_option)
    location.add_argument(
        "--store", metavar="FOLDER", help="a Parquet store, without settings"
    )
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output", metavar="FOLDER", help="write all rows to this new folder"
    )
    output.add_argument(
        "--rows", type=int, default=100, help="rows to show (default 100)"
    )

    def command(
        run: Callable[[SparkSession, Arguments], None],
        *options: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        about = run.__doc__
        added = commands.add_parser(
            name, help=about, description=about, parents=options
        )
        added.set_defaults(run=run)
        return added

    command(_ingest, settings)
    publish = command(_publish, settings)
    publish.add_argument("readings")
    publish.add_argument(
        "--follow", action="store_true", help="also send files that come later"
    )
    command(_monitor, settings).add_argument(
        "--console", action="store_true", help="just print"
    )
    follow = command(_follow, settings)
    follow.add_argument("view", choices=VIEWS)
    follow.add_argument(
        "--data", metavar="FOLDER", help="the catalog and the followed tables"
    )
    command(_end_to_end, settings, output).add_argument("readings")
    command(_dashboard, store, output).add_argument(
        "--every", type=float, metavar="SECONDS"
    )
    sql = command(_sql, store, output)
    sql.add_argument("query")
    sql.add_argument(
        "--time-column", default="event_time", help="the query's name for event_time"
    )
    command(_load, store).add_argument("exported", nargs="?")
    command(_refresh_metrics, store)
    command(_backfill, settings)
    command(_reconcile, settings, output)
    command(_correct, store, output).add_argument("corrections")
    command(_recover_rejects, store)
    command(_expire, store).add_argument("before", type=datetime.fromisoformat)
    upkeep = command(_upkeep, settings, output)
    upkeep.add_argument("corrections")
    upkeep.add_argument(
        "before", type=datetime.fromisoformat, help="the cut-off for expiry"
    )
    command(_merge_batches, store)
    command(_obsolete, store)
    command(_archive, store)
    command(_rebuild, store).add_argument("table", choices=DERIVED_TABLES)
    job = command(_job, output)
    job.add_argument("name", choices=JOBS, metavar="NAME")
    job.add_argument("data", metavar="FOLDER")
    job.formatter_class = argparse.RawDescriptionHelpFormatter
    job.epilog = "\n".join(
        f"{name:28}{get_job_summary(function)}" for name, function in JOBS.items()
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("thermotide").setLevel(logging.INFO)
    args.run(spark or build_session(master=args.master), args)
