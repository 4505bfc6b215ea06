"""Reconcile the alert table with the reading log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least

from thermotide.maintenance.retention import is_expired
from thermotide.operators.audits import (
    ALERT_KEY_COLUMNS,
    find_alert_mismatches,
    union_expected_and_stored_alerts,
)
from thermotide.operators.ids import assign_ids
from thermotide.operators.lookup import LookupTable
from thermotide.operators.ordered import number_rows
from thermotide.schemas import ALERTS, READINGS
from thermotide.settings import DEFAULT_LIMITS, AlertLimits
from thermotide.sources.files import materialize
from thermotide.sources.parquet_table import get_distinct_files
from thermotide.sources.store import Store


def reconcile_alerts(store: Store, limits: AlertLimits = DEFAULT_LIMITS) -> DataFrame:
    """Insert missing alerts and delete extra ones in a single write, and return the mismatches.

    Deduplication keeps the alerts with the lowest ids. Inserted alerts get previously unused ids.
    Only files with deleted rows are rewritten. Alerts before the retention cutoff are left
    unchanged, since their readings are no longer available.
    """
    alerts_table = store.parquet_table(ALERTS)
    log_df = store.read(READINGS)
    combined_df = union_expected_and_stored_alerts(
        log_df, alerts_table.read(), limits
    ).filter(~is_expired(store))
    mismatches = materialize(find_alert_mismatches(combined_df), "alert-differences")
    if mismatches.isEmpty():
        return mismatches

    # Pair expected and stored rows by row number per key; unmatched rows are inserted or deleted.
    candidates = materialize(
        LookupTable(mismatches, ALERT_KEY_COLUMNS).attach_to(combined_df, "inner"),
        "disputed",
    )
    unmatched_df = materialize(
        number_rows(
            candidates, ["id"], "copy", keys=[*ALERT_KEY_COLUMNS, "is_due"]
        ).filter(col("copy") > least("expected", "stored")),
        "unmatched",
    )
    extra_ids = unmatched_df.filter("NOT is_due").select("id")
    missing_df = unmatched_df.filter("is_due").withColumnRenamed("id", "reading_id")
    new_alerts = assign_ids(missing_df, store.highest_id(), ["reading_id"])

    files = get_distinct_files(
        alerts_table.read_with_files().join(extra_ids, "id", "semi")
    )
    retained_alerts = alerts_table.read_files(files).join(extra_ids, "id", "anti")
    alerts_table.rewrite(
        files,
        retained_alerts.unionByName(new_alerts.select(*ALERTS.columns)),
        "reconciled",
    )
    return mismatches
