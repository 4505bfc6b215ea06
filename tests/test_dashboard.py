"""Tests for dashboard metrics and SQL queries against a store."""

from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from tests.building import time_at, make_df, make_readings_df, collect_sorted_rows
from thermotide.operators import metrics
from thermotide.schemas import ALERTS, HEAT_ALERT, METRICS, READINGS, SERVING_TABLES


@pytest.mark.parametrize(
    ("averages", "text"),
    [
        ([17.2, 17.3], "17.2 C"),
        ([17.3, 17.4], "17.4 C"),
        ([0.050001], "0.1 C"),
        ([-0.04], "0.0 C"),
    ],
)
def test_global_average_rounds_half_to_even(spark, averages, text):
    metrics_df = make_df(
        spark, METRICS, [(str(n), value, time_at()) for n, value in enumerate(averages)]
    )
    assert metrics.compute_global_average(metrics_df).first().average_text == text


def test_active_alert_count_is_capped_by_default(spark):
    alerts_df = make_df(
        spark, ALERTS, [(n, "A", 40, HEAT_ALERT, time_at()) for n in range(25)]
    )
    assert collect_sorted_rows(metrics.count_active_alerts(alerts_df)) == [(20, True)]
    assert collect_sorted_rows(metrics.count_active_alerts(alerts_df, cap=None)) == [
        (25, True)
    ]


def test_sql_supports_ctes_braces_comments_and_order_by(spark, store):
    store.table(READINGS).append(
        make_readings_df(spark, [("A", n, time_at()) for n in range(9)]), "one"
    )
    query = """WITH warm AS (SELECT id, '{x}' AS mark FROM raw_weather WHERE temperature > 5)
               SELECT * FROM warm ANTI JOIN weather_alerts USING (id) ORDER BY id DESC -- newest"""
    assert store.snapshot().sql(query).collect() == [(9, "{x}"), (8, "{x}"), (7, "{x}")]
    assert store.snapshot().sql("SELECT * FROM weather_metrics;").columns == list(
        METRICS.columns
    )
    assert spark.catalog.listTables() == []


@pytest.mark.parametrize(
    "query",
    [
        "SELECT wind FROM raw_weather",
        "SELECT * FROM forecasts",
        "INSERT INTO raw_weather SELECT * FROM raw_weather",
        "WITH old AS (FROM raw_weather) INSERT INTO raw_weather SELECT * FROM old",
        "/* SHOW */ DROP VIEW raw_weather",
        "CREATE TABLE copy USING parquet AS SELECT * FROM raw_weather",
        "EXECUTE IMMEDIATE 'DROP VIEW raw_weather'",
    ],
)
def test_sql_rejects_invalid_queries_and_writes(store, query):
    with pytest.raises(AnalysisException):
        store.snapshot().sql(query)


def test_sql_runs_read_only_statements_unchanged(spark, store):
    store.table(READINGS).append(make_readings_df(spark, [("A", 1, time_at())]), "one")
    sql = store.snapshot().sql
    assert sql("SELECT count(*) FROM raw_weather; -- total").collect() == [(1,)]
    assert "FileScan" in sql("EXPLAIN SELECT * FROM raw_weather").first().plan
    assert [row.col_name for row in sql("DESCRIBE raw_weather").collect()] == list(
        READINGS.columns
    )
    assert collect_sorted_rows(sql("SHOW TABLES"), "tableName") == [
        (spec.name,) for spec in SERVING_TABLES
    ]
    assert spark.catalog.listTables("global_temp") == []
