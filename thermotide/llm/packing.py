"""Pack documents into training sequences using best-fit bin packing with conflicts.

Only documents longer than a sequence are split; any other document is a single piece. Pieces are
hash-partitioned into pools of bounded size, which spreads large sources and clusters evenly. Each
pool is packed independently, in descending order of surrogate weight (length plus conflicts). Bins
are sorted by remaining capacity and track their sources and duplicate clusters in bitmaps. A binary
search finds the tightest bin that fits, then a linear scan finds the first one without a conflict.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    flatten,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from thermotide.functions.columns import trunc_div
from thermotide.llm.arrays import mix64
from thermotide.llm.tasks import with_text_results
from thermotide.llm.tokenizer import Tokenizer
from thermotide.llm.words import WHITESPACE_TABLE, build_shingle_sets, split_words
from thermotide.operators.tiles import ColumnBatch, map_tiles
from thermotide.sources.files import materialize

# bin_id = pool number * _IDS_PER_POOL + bin index within the pool.
_IDS_PER_POOL = 1 << 24
# Length penalty, as a fraction of bin capacity, for a piece that has a conflict in every bin.
_CONFLICT_WEIGHT = 0.3
_CLUSTER_SHINGLE_WORDS = 5
_LOWEST_SHINGLES = 5

# (length, source bit, cluster bitmap). A zero bitmap never conflicts.
Piece = tuple[int, int, int]


@dataclass(frozen=True)
class PackingRules:
    """Bin limits: ``capacity`` tokens, one piece per cluster and ``max_per_source`` per source.

    ``pool_pieces`` is the target number of pieces per pool. Larger pools slightly reduce padding.
    """

    capacity: int = 2_048
    max_per_source: int = 1
    pool_pieces: int = 4_096

    def __post_init__(self) -> None:
        if min(self.capacity, self.max_per_source, self.pool_pieces) < 1:
            raise ValueError(
                "capacity, max_per_source and pool_pieces must be at least 1"
            )


@dataclass(slots=True)
class _BinConstraints:
    """Per-bin bitmaps of the sources at their limit and the clusters already present."""

    sources: int = 0
    clusters: int = 0
    per_source: Counter = field(default_factory=Counter)


def best_fit(pieces: Iterable[Piece], rules: PackingRules) -> Iterator[tuple[int, int]]:
    """Yield the bin index and the offset within that bin for each piece, in input order.

    Each piece is assigned to the compatible bin with the least remaining capacity, with ties going
    to the oldest bin. A new bin is opened if none is compatible.
    """
    bins: list[_BinConstraints] = []
    open_bins: list[tuple[int, int]] = []
    for length, source_bit, cluster_bits in pieces:
        for position in range(bisect_left(open_bins, (length, 0)), len(open_bins)):
            constraints = bins[open_bins[position][1]]
            if not (
                constraints.sources & source_bit or constraints.clusters & cluster_bits
            ):
                remaining, bin_index = open_bins.pop(position)
                break
        else:
            remaining, bin_index = rules.capacity, len(bins)
            bins.append(constraints := _BinConstraints())
        constraints.clusters |= cluster_bits
        constraints.per_source[source_bit] += 1
        if constraints.per_source[source_bit] == rules.max_per_source:
            constraints.sources |= source_bit
        if remaining > length:
            insort(open_bins, (remaining - length, bin_index))
        yield bin_index, rules.capacity - remaining


def _bits(values: pa.Array) -> list[int]:
    """Encode each row's value, or list of values, as a bitmap.

    Nulls and values that occur only once cannot conflict, so they are not assigned a bit.
    """
    bitmaps = [0] * len(values)
    rows = np.arange(len(values))
    if pa.types.is_list(values.type):
        rows = np.repeat(rows, values.value_lengths().fill_null(0))
        values = values.flatten()
    codes = values.dictionary_encode().indices.fill_null(-1).to_numpy()
    is_repeated = (codes >= 0) & (np.bincount(codes + 1)[codes + 1] > 1)
    _, bit_indices = np.unique(codes[is_repeated], return_inverse=True)
    for row, bit_index in zip(rows[is_repeated].tolist(), bit_indices.tolist()):
        bitmaps[row] |= 1 << bit_index
    return bitmaps


def _iter_set_bits(bitmap: int) -> Iterator[int]:
    while bitmap:
        yield (highest_bit := bitmap.bit_length() - 1)
        bitmap ^= 1 << highest_bit


def _order_by_surrogate_weight(pieces: list[Piece], rules: PackingRules) -> list[int]:
    """Return piece indices by descending surrogate weight, based on Muritiba et al. (2010).

    The weight combines length and conflicts. Sorting by length alone would leave the short pieces
    of a frequent source until last, when each would need a new bin.
    """
    partial_pieces = [piece for piece in pieces if piece[0] < rules.capacity]
    min_bins = max(1, sum(length for length, _, _ in partial_pieces) / rules.capacity)
    source_counts = Counter(source for _, source, _ in partial_pieces if source)
    cluster_counts = Counter(
        bit for _, _, clusters in partial_pieces for bit in _iter_set_bits(clusters)
    )

    def compute_weight(index: int) -> float:
        length, source, clusters = pieces[index]
        max_cluster_size = max(
            (cluster_counts[bit] for bit in _iter_set_bits(clusters)), default=0
        )
        conflicting_bins = max(
            source_counts[source] / rules.max_per_source, max_cluster_size
        )
        return length / rules.capacity + _CONFLICT_WEIGHT * conflicting_bins / min_bins

    return sorted(range(len(pieces)), key=compute_weight, reverse=True)


def _pack_pools(
    batch: pa.RecordBatch, bounds: np.ndarray, rules: PackingRules
) -> Iterator[ColumnBatch]:
    for start, end in pairwise(bounds):
        pool = batch[start:end]
        pieces = [
            *zip(
                pool["n_tokens"].to_pylist(),
                _bits(pool["source"]),
                _bits(pool["cluster"]),
            )
        ]
        order = _order_by_surrogate_weight(pieces, rules)
        bin_indices, offsets = np.array(
            [*best_fit((pieces[index] for index in order), rules)]
        ).T
        yield dict(zip(pool.column_names, pool.take(order).columns)) | {
            "bin_id": pool["tile"].to_numpy() * _IDS_PER_POOL + bin_indices,
            "bin_offset": offsets,
        }


def pack(
    documents: DataFrame,
    rules: PackingRules = PackingRules(),
    id_column: str = "doc_id",
    length_column: str = "n_tokens",
    source_column: str = "source",
    cluster_column: str = "cluster",
) -> DataFrame:
    """Split documents into pieces and return one row per piece with its bin assignment.

    The output has the integer id, ``source`` and ``cluster`` as strings, the piece's offset in its
    document (``token_start``), ``n_tokens``, ``bin_id`` and ``bin_offset``. Bin ids are not
    contiguous. The result is independent of input partitioning, with ties broken by id. An array
    ``cluster`` column keeps its type, and the document belongs to every cluster listed.

    A null source or cluster never conflicts. A document with a null or non-positive length produces
    one row with zero tokens and a null bin. Duplicate rows are packed separately, and null ids are
    passed through. Other columns are ignored, and empty input returns an empty result.
    """
    input_type = documents.select(cluster_column).dtypes[0][1]
    cluster_type = input_type if input_type.startswith("array") else "string"
    lengths = documents.select(
        col(id_column).cast("long").alias("id"),
        col(source_column).cast("string").alias("source"),
        col(cluster_column).cast(cluster_type).alias("cluster"),
        greatest(col(length_column).cast("long"), lit(0)).alias("length"),
    )
    # Salt duplicate rows with a copy number so that they spread across all pools without skew.
    lengths = materialize(lengths.groupBy(lengths.columns).count(), "lengths")
    length = col("length")
    start = col("token_start")
    piece_count = col("count") * trunc_div(
        length + (rules.capacity - 1), rules.capacity
    )
    num_pools = math.ceil(
        (lengths.agg(F.sum(piece_count)).first()[0] or 1) / rules.pool_pieces
    )

    starts = sequence(lit(0), greatest(length - 1, lit(0)), lit(rules.capacity))
    piece_columns = ["id", "source", "cluster", "token_start", "n_tokens"]
    pieces = (
        lengths.withColumn("copy", explode(sequence(lit(1), "count")))
        .withColumn("token_start", explode(starts))
        .withColumn("n_tokens", least(length - start, lit(rules.capacity)))
        .select(
            pmod(xxhash64(*piece_columns, "copy"), lit(num_pools)).alias("tile"),
            *piece_columns,
        )
    )
    placements = map_tiles(
        pieces.filter("n_tokens > 0"),
        [desc("n_tokens"), "id", "token_start", "source", "cluster"],
        partial(_pack_pools, rules=rules),
        f"id long, source string, cluster {cluster_type}, token_start long, n_tokens long, "
        "bin_id long, bin_offset long",
    )
    empty_pieces = pieces.filter("n_tokens = 0").select(piece_columns)
    return placements.unionByName(
        empty_pieces, allowMissingColumns=True
    ).withColumnRenamed("id", id_column)


def cluster_keys(texts: pa.Array) -> pa.Array:
    """Return one key per pair of each text's five lowest shingle hashes; null if it has no words.

    Exact duplicates share all keys. Texts share a key with probability at least 99.3% at a Jaccard
    similarity of 0.8, and at least 99.95% at 0.9. Texts with no common shingle share no keys.
    """
    sets = build_shingle_sets(
        split_words(texts, WHITESPACE_TABLE).hashes, _CLUSTER_SHINGLE_WORDS
    )
    ranks = np.minimum(np.arange(_LOWEST_SHINGLES), sets.sizes[:, None] - 1)
    min_hashes = np.append(sets.values, np.uint64(0))[sets.bounds[:-1, None] + ranks]
    left, right = np.triu_indices(_LOWEST_SHINGLES, 1)
    keys = (mix64(min_hashes[:, left]) ^ min_hashes[:, right]).ravel().view(np.int64)
    offsets = np.arange(len(texts) + 1) * len(left)
    return pa.ListArray.from_arrays(offsets, keys, mask=pa.array(sets.sizes == 0))


def pack_texts(
    documents: DataFrame, tokenizer: Tokenizer, rules: PackingRules = PackingRules()
) -> DataFrame:
    """Pack rows of ``doc_id``, ``source`` and ``text`` without precomputed duplicate clusters.

    Texts that share any of their ``cluster_keys`` go to different bins, which needs no extra pass.
    For exact clusters, call ``pack`` with the components from ``near_duplicates``. The result has
    no ``cluster`` column. Every document ends with an end-of-text token, so null and empty texts
    are also assigned a bin.
    """
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def compute_packing_columns(texts: pa.Array) -> ColumnBatch:
        return {
            "n_tokens": broadcast_tokenizer.value.counts(texts),
            "cluster": cluster_keys(texts),
        }

    df = documents.select("doc_id", "source", "text")
    packing_input = with_text_results(
        df, "text", compute_packing_columns, "n_tokens long, cluster array<long>"
    )
    return pack(packing_input, rules).drop("cluster")


def build_packed_sequences(
    placements: DataFrame,
    documents: DataFrame,
    tokenizer: Tokenizer,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Build training sequences (``bin_id``, ``tokens``, ``boundaries``) from ``pack`` output.

    ``boundaries`` holds the start offset of each piece, for the attention mask. Sequences are not
    padded. ``documents`` must have one row per id. Pieces with no matching document are dropped.
    """
    placement_list = collect_list(
        struct("bin_id", "bin_offset", "token_start", "n_tokens")
    )
    doc_placements = (
        placements.filter(isnotnull("bin_id"))
        .groupBy(id_column)
        .agg(placement_list.alias("places"))
    )
    texts = documents.select(id_column, col(text_column).alias("text")).join(
        doc_placements, id_column
    )
    piece_tokens = F.slice(
        "tokens", (col("token_start") + 1).cast("int"), col("n_tokens").cast("int")
    )
    piece_list = collect_list(struct("bin_offset", piece_tokens.alias("ids")))
    return (
        tokenizer.with_tokens(texts)
        .select("tokens", inline("places"))
        .groupBy("bin_id")
        .agg(sort_array(piece_list).alias("parts"))
        .select(
            "bin_id",
            flatten("parts.ids").alias("tokens"),
            col("parts.bin_offset").alias("boundaries"),
        )
    )
