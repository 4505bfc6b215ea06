"""Join a large, skewed table to a lookup table with few rows per key."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from thermotide.operators.ordered import sample_slice_boundaries

_FIELD_BYTES = 16


def _get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def find_skewed_keys(
    rows: DataFrame, keys: Sequence[str], about_rows: int | None = None
) -> DataFrame | None:
    """Return the skewed keys and their salt bucket counts (``_lanes``), or None if there are none.

    A key is skewed if sampling suggests that it has enough rows to fill at least one slice.
    """
    boundaries = sample_slice_boundaries(rows, keys, (), about_rows)
    if boundaries is None:
        return None
    # At most one row per slice. Collect it so that all branches of the plan see the same result.
    salt_counts = boundaries.groupBy(*keys).agg((count("*") + 1).alias("_lanes"))
    arrow_table = salt_counts.toArrow()
    if not arrow_table.num_rows:
        return None
    return broadcast(rows.sparkSession.createDataFrame(arrow_table, salt_counts.schema))


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``table``, salting each skewed key in proportion to its row count.

    Only rows of ``table`` with a skewed key are replicated, once per salt bucket. ``how`` must be
    ``left``, ``inner``, ``semi`` or ``anti``. ``sample_from`` is a cheaper DataFrame with the same
    key skew to sample instead of ``rows``.
    """
    keys = list(keys)
    skewed_keys = find_skewed_keys(rows if sample_from is None else sample_from, keys)
    if skewed_keys is None:
        return rows.join(table, keys, how)

    num_salts = coalesce("_lanes", lit(1))
    salted_df = rows.join(skewed_keys, keys, "left").select(
        *rows.columns, pmod(xxhash64(*rows.columns), num_salts).alias("_lane")
    )
    replicated_df = table.join(skewed_keys, keys, "left").select(
        *table.columns, explode(sequence(lit(0), num_salts - 1)).alias("_lane")
    )
    return salted_df.join(replicated_df, [*keys, "_lane"], how).drop("_lane")


class LookupTable:
    """A lookup table with a flat schema and few rows per join key, such as the city catalog.

    The table grows with the data, so its size is estimated first and it is broadcast only if it
    fits the session's threshold. Otherwise a salted join is used. The table is read twice, so it
    should be cheap to compute.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self._table = table
        self._keys = list(keys)

    @cached_property
    def _fits_broadcast(self) -> bool:
        var_length_cols = [
            name for name, dtype in self._table.dtypes if dtype in ("string", "binary")
        ]
        row_bytes = sum(
            (coalesce(octet_length(name), lit(0)) for name in var_length_cols),
            lit(_FIELD_BYTES * len(self._table.columns)),
        )
        table_bytes = self._table.agg(F.sum(row_bytes)).first()[0] or 0
        return table_bytes <= _get_broadcast_threshold(self._table.sparkSession)

    def attach_to(
        self, rows: DataFrame, how: str = "left", sample_from: DataFrame | None = None
    ) -> DataFrame:
        """Join ``rows`` to the lookup table. See ``salted_join`` for the arguments."""
        if self._fits_broadcast:
            return rows.join(broadcast(self._table), self._keys, how)
        return salted_join(rows, self._table, self._keys, how, sample_from)
