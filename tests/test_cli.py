"""Tests for settings and the command-line interface."""

from pathlib import Path

import pytest

from tests.building import collect_sorted_rows
from tests.comparing import assert_matches_sql, get_reference_sql
from thermotide import cli
from thermotide.maintenance.retention import ARCHIVE
from thermotide.schemas import METRICS, READINGS
from thermotide.settings import AlertLimits, Settings, StreamSettings, TopicSettings
from thermotide.streaming.health import STREAM_HEALTH

EXAMPLES_DIR = Path(__file__).parents[1] / "examples"


@pytest.fixture
def run(spark, store, tmp_path):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(f"""
        topic = {{ folder = "{tmp_path}/topic", start = "earliest" }}
        store = {{ folder = "{store.folder}" }}
        stream = {{ checkpoint = "{tmp_path}/checkpoints", drain = true }}
        """)
    return lambda *args: cli.main([*args, "--settings", str(settings_path)], spark)


def test_loads_example_settings(monkeypatch):
    # Dummy password for testing.
    monkeypatch.setenv("WEATHER_DB_PASSWORD", "sesame")
    local, cluster = (
        Settings.load(str(EXAMPLES_DIR / name))
        for name in ("local.toml", "cluster.toml")
    )
    assert (local.stream.trigger_seconds, local.limits) == (5, AlertLimits(0, 35))
    assert (cluster.topic.start, cluster.store.database.password) == (
        "latest",
        "sesame",
    )


@pytest.mark.parametrize(
    "build",
    [
        lambda: AlertLimits(low=5, high=4),
        lambda: TopicSettings(),
        lambda: TopicSettings(folder="x", start="yesterday"),
        lambda: StreamSettings("x", on_error="ignore"),
    ],
)
def test_rejects_invalid_settings(build):
    with pytest.raises(ValueError):
        build()


def test_error_message_names_unknown_setting(tmp_path, capsys):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text('topic = { folder = "x", strat = "earliest" }')
    with pytest.raises(SystemExit):
        cli.main(["ingest", "--settings", str(settings_path)])
    assert "strat" in capsys.readouterr().err


def test_maintenance_commands_run_against_same_store(
    spark, run, store, small_dir, tmp_path
):
    run("load", small_dir)
    run("end-to-end", f"{small_dir}/sensor_readings.parquet")
    run("correct", f"{small_dir}/reading_corrections.parquet")
    reading_count = store.read(READINGS).count()
    averages = collect_sorted_rows(store.read(METRICS), "city", "avg_temperature")
    for command in (
        "backfill",
        "reconcile",
        "recover-rejects",
        "merge-batches",
        "archive",
    ):
        run(command)
    run("expire", "2024-03-07")
    run("refresh-metrics")
    run("obsolete")
    for table in cli.DERIVED_TABLES:
        run("rebuild", table)
    assert (
        store.read(READINGS).count()
        < reading_count
        == store.dated_table(ARCHIVE).read().count()
    )
    assert (
        collect_sorted_rows(store.read(METRICS), "city", "avg_temperature") == averages
    )


def test_job_command_reads_store_and_writes_full_result(
    spark, run, store, small_dir, tmp_path
):
    output_path = str(tmp_path / "gaps")
    command = ["job", "reporting_gaps", store.folder, "--output", output_path]
    with pytest.raises(FileNotFoundError, match="no table raw_weather"):
        cli.main(command, spark)
    run("load", small_dir)
    cli.main(command, spark)
    assert_matches_sql(
        spark.read.parquet(output_path), get_reference_sql("reporting_gaps"), small_dir
    )
