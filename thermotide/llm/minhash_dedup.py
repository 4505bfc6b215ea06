"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Compute a SuperMinHash signature for each document in a single pass. Documents with identical
   shingle sets form an equivalence class, and later stages use one representative per class.
2. Split the signatures into LSH bands. Documents that share a bucket and have sufficiently similar
   signatures are *candidates*, which are grouped into connected components. Oversized buckets are
   first pruned of documents with too many unique shingles to match any other.
3. Shuffle the candidates' texts by component and verify each link on the full shingle sets.
4. Run union-find on the verified links to get the final components.

Pairs below the threshold are never linked. With the default settings, the false negative rate is
under 4 in a million for a pair exactly at the threshold, and far lower for more similar pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from thermotide.llm import superminhash
from thermotide.llm.arrays import RaggedArray, mix64
from thermotide.llm.bloom import bloom_filter_join
from thermotide.llm.linking import PairPredicate, spanning_links
from thermotide.llm.rows import unwrap_rows, wrap_rows
from thermotide.llm.superminhash import SLOTS
from thermotide.llm.tasks import iter_chunks, text_or_empty, with_text_results
from thermotide.llm.words import WHITESPACE_TABLE, build_shingle_sets, split_words
from thermotide.operators.components import connected_components
from thermotide.operators.lookup import salted_join
from thermotide.operators.tiles import ColumnBatch, map_batches
from thermotide.sources.files import materialize

_SIGNED = "n_shingles long, fingerprint binary, bands array<long>, sketch binary"


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity and partitioning settings for near-duplicate detection.

    ``miss_chance`` bounds the probability that LSH banding misses a pair exactly at the threshold,
    and determines the band width. ``block_rows`` and ``block_bytes`` control the workload per tile
    and do not affect which pairs are linked.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_chance: float = 3e-6
    block_rows: int = 2_000
    block_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "need at least one word per shingle and a threshold in (0, 1]"
            )

    @property
    def slots_per_band(self) -> int:
        """The largest (most selective) band width that satisfies ``miss_chance``."""
        valid_widths = (
            width
            for width in range(1, SLOTS + 1)
            if (1 - self.threshold**width) ** (SLOTS // width) <= self.miss_chance
        )
        return max(valid_widths, default=1)

    @property
    def max_differing_slots(self) -> int:
        """The maximum sketch distance allowed for a candidate pair.

        A pair at the threshold exceeds it with probability at most ``miss_chance / 3``.
        """
        p_diff = (1 - self.threshold) * 3 / 4
        tail_prob = 0.0
        for count in range(SLOTS, 0, -1):
            tail_prob += (
                math.comb(SLOTS, count)
                * p_diff**count
                * (1 - p_diff) ** (SLOTS - count)
            )
            if tail_prob > self.miss_chance / 3:
                return count
        return 0


def _build_shingle_sets(texts: pa.Array, settings: MinHashSettings) -> RaggedArray:
    return build_shingle_sets(
        split_words(texts, WHITESPACE_TABLE).hashes, settings.shingle_words
    )


def _compute_signature_columns(
    texts: pa.Array, settings: MinHashSettings
) -> ColumnBatch:
    sets = _build_shingle_sets(texts, settings)
    signatures = superminhash.compute_signatures(sets)
    width = settings.slots_per_band
    # The 128-bit fingerprint depends only on the shingle set.
    fingerprints = np.stack(
        [sets.sums(), RaggedArray(mix64(sets.values), sets.bounds).sums()], axis=1
    )
    return {
        "n_shingles": sets.sizes,
        "fingerprint": [row.tobytes() for row in fingerprints],
        "bands": list(
            superminhash.compute_band_keys(signatures, SLOTS // width, width)
        ),
        "sketch": [row.tobytes() for row in superminhash.compute_sketches(signatures)],
    }


def _make_sketch_predicate(sketches: np.ndarray, limit: int) -> PairPredicate:
    return lambda left, right: (
        superminhash.count_differing_slots(
            sketches.take(left, 0), sketches.take(right, 0)
        )
        <= limit
    )


def _compare_sketches(stored: pa.Array, settings: MinHashSettings) -> PairPredicate:
    sketches = np.frombuffer(b"".join(stored.to_pylist()), np.uint64).reshape(
        len(stored), -1
    )
    return _make_sketch_predicate(sketches, settings.max_differing_slots)


def _jaccard_similarities(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Return the Jaccard similarity of the sorted, non-empty set ``one`` to each of ``others``."""
    sizes = np.array([len(other) for other in others])
    elements = np.concatenate(others)
    is_shared = one.take(np.searchsorted(one, elements), mode="clip") == elements
    intersection_sizes = np.add.reduceat(
        is_shared, np.cumsum(sizes) - sizes, dtype=np.int64
    )
    return intersection_sizes / (len(one) + sizes - intersection_sizes)


def _compare_texts(texts: pa.Array, settings: MinHashSettings) -> PairPredicate:
    chunks = [_build_shingle_sets(texts[span], settings) for span in iter_chunks(texts)]
    sets = [chunk[index] for chunk in chunks for index in range(len(chunk))]
    sketches = np.vstack(
        [
            superminhash.compute_sketches(superminhash.compute_signatures(chunk))
            for chunk in chunks
        ]
    )
    sketches_match = _make_sketch_predicate(sketches, settings.max_differing_slots)

    def are_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        linked = sketches_match(left, right)
        candidates = np.flatnonzero(linked)
        group_starts = np.flatnonzero(np.diff(left[candidates], prepend=-1))
        for start, end in pairwise([*group_starts, len(candidates)]):
            pairs = candidates[start:end]
            others = [sets[row] for row in right[pairs]]
            linked[pairs] = (
                _jaccard_similarities(sets[left[pairs[0]]], others)
                >= settings.threshold
            )
        return linked

    return are_similar


def _count_shingle_frequencies(
    batches: Iterator[pa.RecordBatch], settings: MinHashSettings
) -> Iterator[ColumnBatch]:
    """Yield each chunk's distinct shingles with their document frequency (``texts``).

    ``id`` and ``size`` are the id and shingle count of the first document containing the shingle.
    """
    for batch in batches:
        for chunk in iter_chunks(batch["text"]):
            sets = _build_shingle_sets(batch["text"][chunk], settings)
            shingles, indices, counts = np.unique(
                sets.values, return_index=True, return_counts=True
            )
            doc_indices = sets.owners(indices)
            first_doc = {
                "id": batch["id"][chunk].take(doc_indices),
                "size": sets.sizes[doc_indices],
            }
            yield {"shingle": shingles.view(np.int64), "texts": counts, **first_doc}


def _find_isolated_ids(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return the ids of documents with too many unique shingles to match any other document."""
    count_frequencies = partial(_count_shingle_frequencies, settings=settings)
    return (
        map_batches(
            texts.select("id", "text"),
            count_frequencies,
            "shingle long, texts long, id long, size long",
        )
        .groupBy("shingle")
        .agg(
            F.sum("texts").alias("texts"),
            F.min("id").alias("id"),
            F.min("size").alias("size"),
        )
        .filter(col("texts") == 1)
        .groupBy("id", "size")
        .count()
        .filter((col("size") - col("count")) / col("size") < settings.threshold)
        .select("id")
    )


def _join_texts(representatives: DataFrame, texts: DataFrame) -> DataFrame:
    """Join texts to a materialized table of class representatives on ``id`` and ``digest``."""
    return bloom_filter_join(texts, representatives, "id", "inner").filter(
        xxhash64("text") == col("digest")
    )


def _find_bucket_members(
    texts: DataFrame, classes: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the classes that share an LSH bucket.

    Each row has the ``id``, bucket key (``group``), bucket size (``group_rows``) and ``sketch``.
    """
    band_keys = classes.select("id", explode("bands").alias("group"))
    group_rows = F.count("*").alias("group_rows")
    # Near duplicates collide in dozens of bands, so deduplicate buckets with identical members.
    buckets = (
        band_keys.groupBy("group")
        .agg(group_rows, bit_xor(xxhash64("id")).alias("members"))
        .filter(col("group_rows") > 1)
        .groupBy("members", "group_rows")
        .agg(F.min("group").alias("group"))
    )
    members = bloom_filter_join(
        band_keys, materialize(buckets.drop("members"), "buckets"), "group", "inner"
    )
    members = materialize(
        members.join(classes.select("id", "digest", "sketch"), "id"), "bucketed"
    )

    is_oversized = col("group_rows") > settings.block_rows
    if (oversized := members.filter(is_oversized)).isEmpty():
        return members
    # A shared passage can fill buckets with otherwise dissimilar documents. Prune them to avoid
    # comparing all pairs.
    member_texts = _join_texts(
        materialize(oversized.select("id", "digest").distinct(), "crowd"), texts
    )
    oversized = oversized.join(
        materialize(_find_isolated_ids(member_texts, settings), "loners"), "id", "anti"
    )
    bucket_sizes = materialize(
        oversized.groupBy("group").agg(group_rows), "crowd-sizes"
    )
    oversized = materialize(
        oversized.drop("group_rows").join(bucket_sizes, "group"), "thinned-crowd"
    )
    return members.filter(~is_oversized).unionByName(oversized)


def _find_candidate_components(
    members: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return each candidate (``node``) with its ``component`` in the graph of sketch matches."""
    load = lit(1 / settings.block_rows)
    members = members.withColumnRenamed("sketch", "payload").withColumns(
        {"load": load, "group_load": col("group_rows") * load}
    )
    compare = partial(_compare_sketches, settings=settings)
    return connected_components(spanning_links(members, compare))


def _verify_candidate_links(
    texts: DataFrame,
    classes: DataFrame,
    candidates: DataFrame,
    settings: MinHashSettings,
) -> DataFrame:
    load = greatest(lit(1 / settings.block_rows), col("bytes") / settings.block_bytes)
    loads = candidates.toDF("id", "group").join(
        classes.select("id", "digest", "bytes"), "id"
    )
    loads = materialize(loads.withColumn("load", least(load, lit(0.5))), "suspects")
    group_totals = loads.groupBy("group").agg(
        F.count("*").alias("group_rows"), F.sum("load").alias("group_load")
    )
    members = (
        _join_texts(loads, texts)
        .join(materialize(group_totals, "neighbourhoods"), "group")
        .withColumnRenamed("text", "payload")
    )
    compare = partial(_compare_texts, settings=settings)
    return spanning_links(materialize(members, "suspect-texts"), compare)


def near_duplicates(
    documents: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``kept`` flag for each input row.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. Two documents are linked if
    the Jaccard similarity of their shingle sets is at least the threshold. ``component_id`` is the
    smallest id in the connected component, and only the document with that id is ``kept``.

    A text shorter than the shingle size produces one shingle. A null text or one with no words
    produces none, is never linked and is kept. Rows with a null id are also unlinked and kept, with
    a null ``component_id``. Ids must be integers, and duplicate rows get identical results. Texts
    are never truncated, other columns are ignored, and empty input returns an empty result.
    """
    texts = documents.select(
        col(id_column).cast("long").alias("id"),
        text_or_empty(text_column).alias("text"),
    )
    hashed_texts = texts.withColumns(
        {"digest": xxhash64("text"), "bytes": octet_length("text")}
    )
    signatures = with_text_results(
        hashed_texts,
        "text",
        partial(_compute_signature_columns, settings=settings),
        _SIGNED,
    )
    signatures = materialize(signatures.drop("text"), "signatures")

    is_linkable = isnotnull("id") & (col("n_shingles") > 0)
    representative = F.min(struct("id", "digest", "bytes", "sketch", "bands")).alias(
        "first"
    )
    classes = signatures.filter(is_linkable).groupBy("fingerprint").agg(representative)
    classes = materialize(classes.select("fingerprint", "first.*"), "classes")

    candidates = _find_candidate_components(
        _find_bucket_members(texts, classes, settings), settings
    )
    components = connected_components(
        _verify_candidate_links(texts, classes, candidates, settings)
    )

    class_components = classes.join(
        components, col("id") == col("node"), "left"
    ).select("fingerprint", coalesce("component", "id").alias("component_id"))
    fingerprints = signatures.select("id", "n_shingles", "fingerprint")
    return (
        salted_join(
            fingerprints.filter(is_linkable), class_components, ["fingerprint"], "inner"
        )
        .unionByName(
            fingerprints.filter(~is_linkable).withColumn("component_id", col("id"))
        )
        .select(
            col("id").alias(id_column),
            "n_shingles",
            "component_id",
            col("id").eqNullSafe(col("component_id")).alias("kept"),
        )
    )


def drop_near_duplicates(
    documents: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of ``documents`` that ``near_duplicates`` keeps, preserving all columns."""
    components = near_duplicates(documents, settings, id_column, text_column)
    duplicates = (
        components.filter(~col("kept"))
        .select(col(id_column).alias("id"), "kept")
        .distinct()
    )
    wrapped = wrap_rows(documents, id=col(id_column).cast("long"))
    flagged = bloom_filter_join(
        wrapped, materialize(duplicates, "duplicates"), "id", "left"
    )
    return unwrap_rows(flagged.filter(isnull("kept")))
