"""Throttle notifications: each sent alert starts a cooldown for its city and alert type.

Whether an alert is sent depends on the previous sent alert, so the sent alerts of a city and type
form a chain. Normal-sized groups are scanned sequentially in one step. In larger groups, each alert
points to the next eligible one, and the chain is resolved in parallel by pointer jumping.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    lead,
    lit,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from thermotide.functions.time import from_micros, timedelta_to_micros
from thermotide.operators.lookup import LookupTable, salted_join
from thermotide.operators.ordered import lowest, with_running_aggregates, total
from thermotide.operators.series import to_time_series
from thermotide.sources.files import materialize

# The maximum number of alerts to sort and scan as a single array (about 6 MB).
MAX_SEQUENTIAL_ALERTS = 200_000

_GROUP_KEYS = ["city", "alert_type"]


def alert_cooldown(
    alerts: DataFrame,
    cooldown: timedelta = timedelta(hours=6),
    max_walked: int = MAX_SEQUENTIAL_ALERTS,
) -> DataFrame:
    """Return the sent alerts, each with the number ``suppressed`` before the next sent one."""
    if cooldown <= timedelta(0):
        raise ValueError("the wait must be longer than zero")
    series = to_time_series(alerts, "alert_type")
    cooldown_micros = timedelta_to_micros(cooldown)
    large_groups = materialize(
        series.groupBy(*_GROUP_KEYS).count().filter(col("count") > max_walked),
        "large-alert-groups",
    )
    if large_groups.isEmpty():
        sent = _select_sent_sequentially(series, cooldown_micros)
    else:
        sizes = LookupTable(large_groups, _GROUP_KEYS)
        large_group_sent = sizes.attach_to(
            _select_sent_by_pointer_jumping(
                sizes.attach_to(series, "semi"), cooldown_micros
            ),
            "inner",
        )
        sent = _select_sent_sequentially(
            sizes.attach_to(series, "anti"), cooldown_micros
        ).unionByName(large_group_sent)

    # Sent alerts are at least one cooldown apart, so the window partitions are small.
    next_sent_index = lead("earlier").over(
        Window.partitionBy(*_GROUP_KEYS).orderBy("micros")
    )
    return sent.select(
        "id",
        *_GROUP_KEYS,
        from_micros("micros").alias("event_time"),
        (coalesce(next_sent_index, "count") - col("earlier") - 1)
        .cast("bigint")
        .alias("suppressed"),
    )


def _select_sent_sequentially(series: DataFrame, cooldown_micros: int) -> DataFrame:
    """Return the sent alerts with the number of ``earlier`` alerts and the group's ``count``.

    The caller must have checked that each group is small enough to collect into one array.
    """

    def append_if_eligible(sent: Column, alert: Column) -> Column:
        in_cooldown = (
            alert["micros"] < try_element_at(sent, lit(-1))["micros"] + cooldown_micros
        )
        return when(in_cooldown, sent).otherwise(array_append(sent, alert))

    sorted_alerts = transform(
        sort_array("alerts"), lambda alert, index: alert.withField("earlier", index)
    )
    empty_array = array().cast(
        "array<struct<micros: bigint, id: bigint, earlier: int>>"
    )
    return (
        series.groupBy(*_GROUP_KEYS)
        .agg(
            collect_list(struct("micros", "id")).alias("alerts"),
            count("*").alias("count"),
        )
        .select(
            *_GROUP_KEYS,
            "count",
            inline(aggregate(sorted_alerts, empty_array, append_if_eligible)),
        )
    )


def _select_sent_by_pointer_jumping(
    series: DataFrame, cooldown_micros: int
) -> DataFrame:
    """Return the sent alerts with the number of ``earlier`` alerts, in log2(chain length) passes."""
    jump_table = _build_jump_table(series, cooldown_micros)
    join_keys = [*_GROUP_KEYS, "micros"]
    chain = jump_table.filter("earlier = 0").select(*join_keys)
    # Only a group's first timestamp and the jump targets can be part of the chain.
    candidates = (
        jump_table.select(*_GROUP_KEYS, "target")
        .union(chain)
        .distinct()
        .toDF(*join_keys)
    )
    jumps = materialize(
        jump_table.filter(isnotnull("target"))
        .select(*join_keys, "target")
        .join(candidates, join_keys, "semi"),
        "jumps",
    )
    while True:
        reached = materialize(
            jumps.join(chain, join_keys, "semi").drop("micros"), "chain"
        )
        if reached.isEmpty():
            return jump_table.join(chain, join_keys, "semi").drop("target")
        chain = chain.union(reached)
        first_hop = jumps.toDF(*_GROUP_KEYS, "start", "micros")
        doubled = salted_join(first_hop, jumps, join_keys, "inner")
        jumps = materialize(
            doubled.selectExpr(*_GROUP_KEYS, "start AS micros", "target"), "jumps"
        )


def _build_jump_table(series: DataFrame, cooldown_micros: int) -> DataFrame:
    """Return the lowest ``id``, ``earlier`` alert count and jump ``target`` per group and time."""
    alert_times = materialize(
        series.groupBy(*_GROUP_KEYS, "micros").agg(
            F.min("id").alias("id"), count("*").alias("alerts")
        ),
        "alert-moments",
    )
    is_query = col("delay") > 0
    with_queries = alert_times.withColumn(
        "delay", explode(lit([0, cooldown_micros]))
    ).withColumn("at", expr("micros + delay"))
    with_aggregates = with_running_aggregates(
        with_queries,
        _GROUP_KEYS,
        ["at"],
        before={"earlier": total(when(~is_query, col("alerts")))},
        onward={"target": lowest(when(~is_query, col("micros")))},
        ties=True,
    )
    jump_table = with_aggregates.groupBy(*_GROUP_KEYS, "micros", "id").agg(
        coalesce(F.max(when(~is_query, col("earlier"))), lit(0)).alias("earlier"),
        F.max(when(is_query, col("target"))).alias("target"),
    )
    return materialize(jump_table, "alert-moments")
