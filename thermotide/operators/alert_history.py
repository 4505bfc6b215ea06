"""Alert history analysis: episodes, spells, incidents, pre-alert statistics and recoveries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    least,
    lit,
    max_by,
    row_number,
    struct,
    unix_date,
    when,
)

from thermotide.functions.columns import floor_div
from thermotide.functions.temperature import (
    degrees,
    to_hundredths,
    is_freeze,
    is_heat,
    to_stored_temperature,
)
from thermotide.functions.time import (
    from_micros,
    timedelta_to_micros,
    to_micros,
    utc_date,
)
from thermotide.operators.alerts import filter_anomalies
from thermotide.operators.ordered import lowest, row_count, with_running_aggregates
from thermotide.operators.series import to_time_series, with_rolling_stats
from thermotide.schemas import FREEZE_ALERT, HEAT_ALERT
from thermotide.settings import DEFAULT_LIMITS, AlertLimits


def _peak_temperature(is_hot: Column) -> Column:
    return when(is_hot, F.max("temperature")).otherwise(F.min("temperature"))


def find_alert_episodes(
    readings: DataFrame, limits: AlertLimits = DEFAULT_LIMITS, margin: float = 1.0
) -> DataFrame:
    """Find episodes with hysteresis: they open beyond a limit and clear ``margin`` back inside it.

    An episode with a null ``cleared_at`` is still open. To avoid a sequential scan of each city,
    rows are grouped by their next clearing row; an episode starts at the first row beyond the limit.
    """
    temperature = col("temperature")
    clears_heat = temperature <= degrees(limits.high) - degrees(margin)
    clears_freeze = temperature >= degrees(limits.low) + degrees(margin)
    sort_key = struct("event_time", "id")
    with_lookahead = with_running_aggregates(
        readings.select("city", "event_time", "id", "temperature"),
        ["city"],
        ["event_time", "id"],
        onward={
            "rows_left": row_count(),
            "heat_end": lowest(when(clears_heat, sort_key)),
            "freeze_end": lowest(when(clears_freeze, sort_key)),
        },
    )

    def build_alert_state(
        alert_type: str, opens: Column, clears: Column, end_col: str
    ) -> Column:
        return struct(
            lit(alert_type).alias("alert_type"),
            opens.alias("opens"),
            clears.alias("clears"),
            col(f"{end_col}.id").alias("clearing_id"),
            col(f"{end_col}.event_time").alias("cleared_at"),
        )

    alert_states = array(
        build_alert_state(
            HEAT_ALERT, is_heat(temperature, limits), clears_heat, "heat_end"
        ),
        build_alert_state(
            FREEZE_ALERT, is_freeze(temperature, limits), clears_freeze, "freeze_end"
        ),
    )
    rows_left_at_breach = when(col("opens"), col("rows_left"))
    return (
        with_lookahead.filter(~clears_heat | ~clears_freeze)
        .select("*", inline(alert_states))
        .filter(~col("clears"))
        .groupBy("city", "alert_type", "clearing_id", "cleared_at")
        .agg(
            max_by("id", rows_left_at_breach).alias("first_id"),
            max_by("event_time", rows_left_at_breach).alias("opened_at"),
            (F.max(rows_left_at_breach) - F.min("rows_left") + 1).alias("readings"),
            _peak_temperature(col("alert_type") == HEAT_ALERT).alias(
                "peak_temperature"
            ),
        )
        .filter(isnotnull("readings"))
        .select(
            "first_id",
            "city",
            "alert_type",
            "opened_at",
            "cleared_at",
            "readings",
            "peak_temperature",
        )
    )


def heat_and_frost_spells(
    readings: DataFrame, min_days: int = 3, limits: AlertLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Find runs of consecutive UTC dates on which a city breached the same limit."""
    spell_type = when(is_heat("temperature", limits), "heat").otherwise("frost")
    peak = _peak_temperature(col("spell_type") == "heat")
    # Gaps and islands: a date minus its rank is constant across consecutive days.
    rank = row_number().over(Window.partitionBy("city", "spell_type").orderBy("day"))
    return (
        filter_anomalies(readings, limits)
        .groupBy(
            "city", spell_type.alias("spell_type"), utc_date("event_time").alias("day")
        )
        .agg(F.min("temperature").alias("low"), F.max("temperature").alias("high"))
        .withColumns(
            {
                "temperature": expr("if(spell_type = 'heat', high, low)"),
                "spell": unix_date("day") - rank,
            }
        )
        .groupBy("city", "spell_type", "spell")
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            count("*").cast("int").alias("spell_days"),
            peak.alias("peak_temperature"),
        )
        .filter(col("spell_days") >= min_days)
        .drop("spell")
    )


def alert_lead_up(
    alerts: DataFrame, readings: DataFrame, lookback: timedelta = timedelta(hours=3)
) -> DataFrame:
    """Summarize the city's readings in the ``lookback`` before each alert, without a range join."""
    is_query = col("asks")
    # Rows without a value are query rows. Deriving this from the temperature allows filter pushdown.
    no_value = to_stored_temperature("temperature").isNull()
    values = to_time_series(
        readings, to_hundredths("temperature").alias("value"), no_value.alias("asks")
    )
    combined = (
        to_time_series(alerts, "temperature", lit(True).alias("asks")).unionByName(
            values, allowMissingColumns=True
        )
        # Only query rows need an id; null out the rest to reduce the shuffle size.
        .withColumn("id", when(is_query, col("id")))
    )
    return with_rolling_stats(
        combined, lookback, include_own_time=False, only=is_query
    ).selectExpr(
        "id",
        "city",
        "temperature",
        "readings",
        "mean AS avg_before",
        "low AS min_before",
        "high AS max_before",
    )


def find_first_recoveries(
    alerts: DataFrame, normal_readings: DataFrame, max_delay: timedelta
) -> DataFrame:
    """Match each alert to its city's next normal reading, if there is one within ``max_delay``.

    If an alert already has a ``reading_id`` and ``recovered_at``, the earlier match is kept.
    """
    existing_match = lit(None)
    if "reading_id" in alerts.columns:
        match = struct(
            to_micros("recovered_at").alias("micros"), col("reading_id").alias("id")
        )
        existing_match = when(isnotnull("reading_id"), match)
    combined = to_time_series(
        alerts, lit(True).alias("is_alert"), existing_match.alias("known")
    ).union(to_time_series(normal_readings, lit(False), lit(None)))
    next_reading = lowest(when(~col("is_alert"), struct("micros", "id")))
    within_max_delay = expr("next.micros - micros") <= timedelta_to_micros(max_delay)
    return (
        with_running_aggregates(
            combined, ["city"], ["micros"], after={"next": next_reading}, ties=True
        )
        .filter("is_alert")
        .withColumn("best", least(when(within_max_delay, col("next")), "known"))
        .select(
            "id",
            "city",
            from_micros("micros").alias("event_time"),
            col("best.id").alias("reading_id"),
            from_micros("best.micros").alias("recovered_at"),
        )
    )


def build_partial_incidents(alerts: DataFrame, max_gap: timedelta) -> DataFrame:
    """Pre-aggregate alerts into time buckets of ``max_gap``; each belongs to a single incident."""
    bucket = floor_div(to_micros("event_time"), timedelta_to_micros(max_gap)).alias(
        "block"
    )
    return (
        alerts.groupBy("city", "alert_type", bucket)
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            count("*").alias("alerts"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
        )
        .drop("block")
    )


def merge_incidents(
    partial_incidents: DataFrame, max_gap: timedelta, *extra_aggs: Column
) -> DataFrame:
    """Merge partial incidents of the same city and alert type that are at most ``max_gap`` apart.

    ``extra_aggs`` are additional aggregates computed over the parts of each incident.
    """
    window = Window.partitionBy("city", "alert_type").orderBy("started_at", "ended_at")
    previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = to_micros("started_at") - to_micros(previous_end)
    return (
        partial_incidents.withColumn("opens", gap > timedelta_to_micros(max_gap))
        .withColumn("incident", count_if("opens").over(window))
        .groupBy("city", "alert_type", "incident")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("alerts").alias("alerts"),
            F.min("min_temperature").alias("min_temperature"),
            F.max("max_temperature").alias("max_temperature"),
            *extra_aggs,
        )
        .drop("incident")
    )
