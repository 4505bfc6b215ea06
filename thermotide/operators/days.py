"""Prune scans of a long history to the days covered by a given set of rows."""

from __future__ import annotations

from collections.abc import Collection
from datetime import timedelta
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from thermotide.functions.columns import floor_div
from thermotide.functions.time import DAY, from_micros, timedelta_to_micros, to_micros

# A longer predicate would cost more than it saves, so ranges are merged across the shortest gaps.
_MAX_RANGES = 32


def collect_epoch_days(
    df: DataFrame,
    time_col: str = "event_time",
    back: timedelta = timedelta(),
    ahead: timedelta = timedelta(),
) -> set[int]:
    """Collect the epoch days covered by each row's timestamp, extended by ``back`` and ``ahead``."""
    first_day, last_day = (
        floor_div(to_micros(time_col) + timedelta_to_micros(offset), DAY)
        for offset in (-back, ahead)
    )
    return {
        day
        for (day,) in df.select(explode(sequence(first_day, last_day)))
        .distinct()
        .collect()
    }


def overlaps_days(
    days: Collection[int], start_col: str = "event_time", end_col: str = "event_time"
) -> Column:
    """Build a scan predicate that matches at least the rows whose time range overlaps ``days``."""
    if not days:
        return lit(False)
    gaps = [
        (before, after)
        for before, after in pairwise(sorted(days))
        if after - before > 1
    ]
    gaps = sorted(sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1])
    range_starts = [min(days), *(after for _, after in gaps)]
    range_ends = [*(before for before, _ in gaps), max(days)]
    predicates = (
        (col(end_col) >= from_micros(lit(first_day * DAY)))
        & (col(start_col) < from_micros(lit((last_day + 1) * DAY)))
        for first_day, last_day in zip(range_starts, range_ends, strict=True)
    )
    return reduce(or_, predicates)
