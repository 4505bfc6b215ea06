"""Tables derived from the full reading log. Each rebuild atomically overwrites the previous one."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from thermotide.operators import alert_rules, sketches, summaries, units
from thermotide.schemas import ALERT_BANDS, CITY_CATALOG, READINGS, TableSpec
from thermotide.settings import DEFAULT_LIMITS, AlertLimits
from thermotide.sources.store import Store, make_log_version_label


def _rebuild(
    store: Store, spec: TableSpec, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    log_table = store.table(READINGS)
    target_table = store.table(spec)
    target_table.replace(
        transform(log_table.read().select(*READINGS.columns)),
        make_log_version_label(log_table.version),
    )
    return target_table.read()


def rebuild_daily_summary(
    store: Store, limits: AlertLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Rebuild the summary per city and local date, using UTC offsets from the city catalog."""
    catalog = store.read(CITY_CATALOG)
    return _rebuild(
        store,
        summaries.DAILY_SUMMARY,
        lambda readings: summaries.compute_daily_city_summary(
            readings, catalog, limits
        ),
    )


def rebuild_territory_alerts(
    store: Store, limits: AlertLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Rebuild alerts using each territory's alert band, falling back to ``limits`` if it has none."""
    catalog = store.read(CITY_CATALOG)
    bands = store.read(ALERT_BANDS)
    return _rebuild(
        store,
        alert_rules.BAND_ALERTS,
        lambda readings: alert_rules.relabel_by_bands(readings, catalog, bands, limits),
    )


def rebuild_distinct_readings(store: Store) -> DataFrame:
    """Rebuild the deduplicated copy of the log, which excludes resent readings."""
    return _rebuild(store, summaries.DISTINCT_READINGS, summaries.distinct_readings)


def rebuild_daily_sketches(store: Store) -> DataFrame:
    """Rebuild the daily temperature sketches used to estimate percentiles."""
    return _rebuild(store, sketches.DAILY_SKETCHES, sketches.daily_sketches)


def rebuild_proposed_corrections(store: Store) -> DataFrame:
    """Rebuild the proposed Fahrenheit-to-Celsius corrections without modifying the log."""
    return _rebuild(
        store,
        units.PROPOSED_CORRECTIONS,
        lambda readings: units.to_corrections(units.find_fahrenheit_runs(readings)),
    )
