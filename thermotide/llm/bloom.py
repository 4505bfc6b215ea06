"""A blocked Bloom filter, and a join that uses it to prefilter rows before the shuffle."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, call_function, lit, pmod, shiftright, xxhash64

from thermotide.functions.columns import ColumnLike, evaluate_once
from thermotide.llm.tasks import make_batch_udf
from thermotide.operators.tiles import ColumnBatch

# A block is one cache line of eight 64-bit words. Each key sets one bit per word.
_WORDS_PER_BLOCK = 8
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK
_BIT_INDEX_WIDTH = 6

MAX_FILTER_BYTES = 64 << 20


class BlockedBloomFilter:
    """A Bloom filter for approximate membership tests on a table's ``key`` column.

    The blocks are built on the executors; only they are collected and broadcast, and they never
    exceed ``max_bytes``. At 16 bits per key the false positive rate is about 0.1%. The rate rises
    if the size limit leaves fewer bits per key. There are no false negatives.
    """

    def __init__(
        self,
        table: DataFrame,
        key: str,
        bits_per_key: int = 16,
        max_bytes: int = MAX_FILTER_BYTES,
    ):
        self._spark = table.sparkSession
        required_blocks = math.ceil(table.count() * bits_per_key / 8 / _BLOCK_BYTES)
        self._block_count = max(1, min(required_blocks, max_bytes // _BLOCK_BYTES))
        block_id, bit_hash = self._address(key)
        one = lit(1).cast("long")
        masks = [
            call_function("shiftleft", one, shifted_hash.bitwiseAND(63).cast("int"))
            for shifted_hash in (
                shiftright(bit_hash, word * _BIT_INDEX_WIDTH)
                for word in range(_WORDS_PER_BLOCK)
            )
        ]
        block_ids, *word_columns = (
            table.groupBy(block_id).agg(*map(bit_or, masks)).toArrow().columns
        )
        blocks = np.zeros((self._block_count, _WORDS_PER_BLOCK), dtype=np.int64)
        for word, values in enumerate(word_columns):
            blocks[block_ids.to_numpy(), word] = values.to_numpy()
        self._blocks = self._spark.sparkContext.broadcast(blocks)

    def _address(self, key: ColumnLike) -> tuple[Column, Column]:
        """Return a key's block index and a hash that selects one bit in each word of the block."""
        key_hash = xxhash64(key)
        return pmod(key_hash, lit(self._block_count)), xxhash64(key_hash)

    def might_contain(self, key: ColumnLike) -> Column:
        """Check whether ``key`` may be in the filter. Its type must match the table's key column."""
        blocks = self._blocks

        def probe(block_ids: pa.Array, bit_hashes: pa.Array) -> Iterator[ColumnBatch]:
            bit_indices = (
                bit_hashes.to_numpy()[:, None]
                >> np.arange(_WORDS_PER_BLOCK) * _BIT_INDEX_WIDTH
                & 63
            )
            yield {
                "hit": (blocks.value[block_ids.to_numpy()] >> bit_indices & 1).all(
                    axis=1
                )
            }

        return make_batch_udf(self._spark, probe, "hit boolean")(*self._address(key))[
            "hit"
        ]


def bloom_filter_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    how: Literal["inner", "left"],
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Perform an exact join of a wide ``df`` to a narrow ``table`` where few rows match.

    Only rows that pass a Bloom filter of the table's join keys are shuffled. A hash join then
    removes the false positives, and adaptive query execution splits skewed partitions. ``table`` is
    scanned three times and, for a left join, ``df`` twice, so both should be materialized.
    """
    might_match = BlockedBloomFilter(
        table, key, max_bytes=max_filter_bytes
    ).might_contain(key)
    # Wrap the probe in a generator so the optimizer cannot copy it to the table's side of the join.
    flag_column = f"_{uuid.uuid4().hex}"
    probed_df = df.withColumn(flag_column, evaluate_once(might_match))
    joined_df = (
        probed_df.filter(flag_column)
        .drop(flag_column)
        .join(table.hint("shuffle_hash"), key, how)
    )
    if how == "inner":
        return joined_df
    return joined_df.unionByName(df.filter(~might_match), allowMissingColumns=True)
