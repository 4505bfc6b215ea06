"""Detect and remove passages in training texts that overlap with benchmark items.

The items' words are indexed in a generalised suffix automaton, which is broadcast. Each text is
streamed through it while tracking the longest match length; clean texts are never shuffled. A match
counts once it reaches the *length limit* in words, or the *coverage limit* as a fraction of an item.
A large benchmark is hash-partitioned into blocks, and each task builds the automata it searches.
"""

from __future__ import annotations

import math
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    xxhash64,
)

from thermotide.llm.arrays import RaggedArray, mix64, concat_ranges
from thermotide.llm.bloom import MAX_FILTER_BYTES, bloom_filter_join
from thermotide.llm.rows import unwrap_rows, wrap_rows
from thermotide.llm.segments import merge_spans, replace_spans
from thermotide.llm.suffix_automaton import NO_STATE, SuffixAutomaton
from thermotide.llm.tasks import (
    make_batch_udf,
    iter_chunks,
    text_or_empty,
    with_struct_fields,
    with_text_results,
)
from thermotide.llm.words import ALPHANUMERIC_TABLE, hash_ngrams, split_words
from thermotide.operators.tiles import ColumnBatch, map_batches, map_tiles
from thermotide.sources.files import materialize

_SPANS = "array<struct<start: long, end: long>>"
_ITEMS = "array<struct<item_id: string, coverage: double>>"
_SCANNED = f"""
    n_words long, n_hit long, word_spans {_SPANS}, spans {_SPANS}, items {_ITEMS}, cut_text string
"""
_FILTER_BYTES_PER_BLOCK = 2 << 20
_FILTER_PROBES = 12
# A block with more candidate text than this is split across multiple tiles.
_TILE_BYTES = 16 << 20


@dataclass(frozen=True)
class MatchLimits:
    """Match thresholds: at least ``words`` words, or a ``coverage`` fraction of an item's words."""

    words: int = 10
    coverage: float = 1.0

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.coverage <= 1:
            raise ValueError(
                "need a length limit of at least 1 and a coverage limit in (0, 1]"
            )

    def window(self, word_count: int) -> int:
        """Return the number of consecutive words needed to match an item of this length."""
        return min(self.words, math.ceil(self.coverage * word_count))


class BenchmarkIndex:
    """A suffix automaton over benchmark items, mapping each state to the windows ending there."""

    def __init__(self, item_ids: list[str], texts: pa.Array, limits: MatchLimits):
        item_words = split_words(texts, ALPHANUMERIC_TABLE).hashes
        sequences = [item_words[i].tolist() for i in range(len(item_words))]
        widths = [limits.window(len(sequence)) for sequence in sequences]
        self._item_ids = item_ids
        self._automaton = automaton = SuffixAutomaton(sequences)

        # A (state, width) pair identifies a window, which may belong to several items.
        self._windows: dict[int, dict[int, list[int]]] = defaultdict(dict)
        self._window_counts = []
        for item_idx, (sequence, width) in enumerate(zip(sequences, widths)):
            states = set(automaton.window_states(sequence, width))
            self._window_counts.append(len(states))
            for state in states:
                self._windows[state].setdefault(width, []).append(item_idx)

        # Map each state to the nearest state with windows along its suffix links.
        self._nearest = [NO_STATE] * len(automaton.link)
        for state in sorted(
            range(1, len(automaton.link)), key=automaton.longest.__getitem__
        ):
            nearest_ancestor = self._nearest[automaton.link[state]]
            self._nearest[state] = state if state in self._windows else nearest_ancestor

        # Hash tables that prefilter candidate matches. Collisions only cause extra work.
        self._table_bits = max(16, (32 * len(item_words.values)).bit_length())
        self._is_pair = np.zeros(1 << self._table_bits, dtype=bool)
        self._is_pair[self._cells(hash_ngrams(item_words.values, 2))] = True
        self._narrowest = np.full(1 << self._table_bits, 255, dtype=np.uint8)
        widths_by_word = np.repeat(
            np.minimum(widths, 255).astype(np.uint8), item_words.sizes
        )
        np.minimum.at(self._narrowest, self._cells(item_words.values), widths_by_word)

    def _cells(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self._table_bits)).view(np.int64)

    def _promising_runs(self, words: RaggedArray) -> Iterator[tuple[int, int, int]]:
        """Return (text index, start, end) for each run of words long enough to contain a window.

        Runs are split at bigrams that occur in no item, since a match cannot span them.
        """
        is_boundary = np.ones(len(words.values) + 1, dtype=bool)
        is_boundary[1:-1] = ~self._is_pair[self._cells(hash_ngrams(words.values, 2))]
        is_boundary[words.bounds] = True
        runs = RaggedArray(words.values, np.flatnonzero(is_boundary))
        fits_window = (
            np.repeat(runs.sizes, runs.sizes)
            >= self._narrowest[self._cells(words.values)]
        )
        candidate_runs = np.unique(runs.owners(np.flatnonzero(fits_window)))
        starts = runs.bounds[candidate_runs]
        ends = runs.bounds[candidate_runs + 1]
        return zip(words.owners(starts).tolist(), starts.tolist(), ends.tolist())

    def search(self, words: RaggedArray) -> Iterator[tuple[int, list, list]]:
        """Yield (text index, word spans, matched items) for each text with a match.

        Each item is paired with its coverage: the fraction of its distinct windows in the text.
        """
        spans = defaultdict(list)
        windows = defaultdict(set)
        for text_idx, start, end in self._promising_runs(words):
            matches = self._automaton.matches(words.values[start:end].tolist())
            for span_end, (state, length) in enumerate(
                matches, start - int(words.bounds[text_idx]) + 1
            ):
                while (state := self._nearest[state]) != NO_STATE:
                    for width in self._windows[state]:
                        if width <= length:
                            spans[text_idx].append((span_end - width, span_end))
                            windows[text_idx].add((state, width))
                    state = self._automaton.link[state]
        for text_idx, matched_windows in windows.items():
            counts = Counter(
                i
                for state, width in matched_windows
                for i in self._windows[state][width]
            )
            coverages = [
                (self._item_ids[i], n / self._window_counts[i])
                for i, n in counts.items()
            ]
            yield text_idx, spans[text_idx], coverages


class _WindowBloomFilter:
    """A Bloom filter of windows that uses a few bytes per word, versus hundreds for an automaton.

    The bits are set on the executors; only the bitset and the window widths are collected.
    """

    def __init__(self, windows: DataFrame, size_bytes: int):
        size = size_bytes // 8

        def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
            bits = np.zeros(size, dtype=np.int64)
            for batch in batches:
                hashes = batch["hash"].to_numpy().view(np.uint64)
                for _ in range(_FILTER_PROBES):
                    np.bitwise_or.at(
                        bits, *_bloom_bit_positions(hashes := mix64(hashes), size)
                    )
            indices = np.flatnonzero(bits)
            yield {"place": indices, "bits": bits[indices]}

        partial_filters = map_batches(
            windows.select("hash"), set_bits, "place long, bits long"
        )
        indices, bits = (
            partial_filters.groupBy("place").agg(bit_or("bits")).toArrow().columns
        )
        self._bits = np.zeros(size, dtype=np.int64)
        self._bits[indices.to_numpy()] = bits.to_numpy()
        self._widths = [
            row.width for row in windows.select("width").distinct().collect()
        ]

    def screen(self, texts: pa.Array) -> ColumnBatch:
        """Return the n-gram hashes of each text that pass the filter."""
        words = split_words(texts, ALPHANUMERIC_TABLE).hashes
        candidates = [set() for _ in range(len(texts))]
        for width in self._widths:
            ngram_hashes = hashes = hash_ngrams(words.values, width)
            starts = np.arange(len(hashes))
            for _ in range(_FILTER_PROBES):
                indices, masks = _bloom_bit_positions(
                    hashes := mix64(hashes), len(self._bits)
                )
                is_hit = self._bits[indices] & masks != 0
                hashes, starts = hashes[is_hit], starts[is_hit]
            hashes = ngram_hashes[starts].view(np.int64)
            for text_idx, ngram_hash in zip(
                words.owners(starts).tolist(), hashes.tolist()
            ):
                candidates[text_idx].add(ngram_hash)
        return {"hashes": list(map(list, candidates))}


def _bloom_bit_positions(
    hashes: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    return (hashes >> 6) % size, (1 << (hashes & 63)).view(np.int64)


def _scan_texts(
    index: BenchmarkIndex | None, texts: pa.Array, spans: pa.Array, items: pa.Array
) -> ColumnBatch:
    """Merge matches from ``index``, if given, with the existing word ``spans`` and ``items``."""
    words = split_words(texts, ALPHANUMERIC_TABLE)
    spans, items = (
        [[tuple(entry.values()) for entry in row] for row in column.to_pylist()]
        for column in (spans, items)
    )
    for text_idx, new_spans, new_items in index.search(words.hashes) if index else ():
        spans[text_idx] += new_spans
        items[text_idx] += new_items
    spans = list(map(merge_spans, spans))
    # Deduplicate items by ID, keeping the highest coverage, which sorts last.
    items = [list(dict(sorted(row)).items()) for row in items]
    char_spans = [
        words.character_spans(text_idx, row) for text_idx, row in enumerate(spans)
    ]
    return {
        "n_words": words.hashes.sizes,
        "n_hit": [sum(end - start for start, end in row) for row in spans],
        "word_spans": spans,
        "spans": char_spans,
        "items": items,
        "cut_text": [
            replace_spans(texts[text_idx].as_py(), row, "") if row else None
            for text_idx, row in enumerate(char_spans)
        ],
    }


def _block_count(items: DataFrame, block_bytes: int) -> int:
    """Return the number of blocks of about ``block_bytes`` needed to hold the items."""
    total_bytes = items.agg(
        F.sum(octet_length("text") + octet_length("item_id") + 16)
    ).first()[0]
    return max(1, math.ceil((total_bytes or 0) / block_bytes))


def _build_scan_column(
    spark: SparkSession, index: BenchmarkIndex | None, text: Column, earlier: Column
) -> Column:
    """Build the scan result column, combining matches from ``index`` with ``earlier`` matches."""
    broadcast_index = spark.sparkContext.broadcast(index)

    def scan(
        texts: pa.Array, spans: pa.Array, items: pa.Array
    ) -> Iterator[ColumnBatch]:
        for chunk_slice in iter_chunks(texts):
            yield _scan_texts(
                broadcast_index.value,
                texts[chunk_slice],
                spans[chunk_slice],
                items[chunk_slice],
            )

    prior_matches = (
        coalesce(earlier[name], array()) for name in ("word_spans", "items")
    )
    return make_batch_udf(spark, scan, _SCANNED)(text, *prior_matches)


def _null_matches() -> Column:
    return lit(None).cast(f"struct<word_spans: {_SPANS}, items: {_ITEMS}>")


def _windows(items: DataFrame, limits: MatchLimits) -> DataFrame:
    """Return the ``block``, ``width`` and ``hash`` of every window of the items."""

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for chunk in (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in iter_chunks(batch["text"])
        ):
            words = split_words(chunk["text"], ALPHANUMERIC_TABLE).hashes
            widths = np.array([limits.window(size) for size in words.sizes.tolist()])
            for width in set(widths.tolist()) - {0}:
                starts = concat_ranges(
                    words.bounds[:-1], (words.sizes - width + 1) * (widths == width)
                )
                yield {
                    "block": chunk["block"].take(words.owners(starts)),
                    "width": np.full(len(starts), width),
                    "hash": hash_ngrams(words.values, width)[starts].view(np.int64),
                }

    return map_batches(items, hash_windows, "block long, width long, hash long")


def _find_candidates(
    texts: DataFrame, windows: DataFrame, num_blocks: int
) -> DataFrame:
    """Return one row per distinct ``text`` and benchmark ``block`` that have a window in common."""
    filter_bytes = min(num_blocks * _FILTER_BYTES_PER_BLOCK, MAX_FILTER_BYTES)
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(
        _WindowBloomFilter(windows, filter_bytes)
    )
    probed_df = with_text_results(
        texts,
        "text",
        lambda chunk: broadcast_filter.value.screen(chunk),
        "hashes array<long>",
    )
    candidates = probed_df.filter(F.size("hashes") > 0).withColumn(
        "digest", sha2("text", 256)
    )
    candidates = materialize(candidates.dropDuplicates(["digest"]), "screened")
    ngram_hashes = candidates.select("digest", explode("hashes").alias("hash"))
    text_blocks = ngram_hashes.join(
        windows.select("hash", "block").distinct().hint("merge"), "hash"
    )
    text_blocks = text_blocks.groupBy("digest").agg(
        collect_set("block").alias("blocks")
    )
    assigned_df = materialize(
        candidates.drop("hashes").join(text_blocks.hint("merge"), "digest"),
        "candidates",
    )
    return assigned_df.select("digest", "text", explode("blocks").alias("block"))


def _find_matches_by_text(
    texts: DataFrame, items: DataFrame, num_blocks: int, limits: MatchLimits
) -> DataFrame:
    """Return the digest of each matching text, with its matches aggregated across all blocks."""
    items = items.withColumn(
        "block", pmod(xxhash64("item_id", "text"), lit(num_blocks))
    )
    items = materialize(items, "items")
    texts = _find_candidates(
        texts, materialize(_windows(items, limits), "windows"), num_blocks
    )

    # A tile contains all items of one block and one shard of that block's candidate texts.
    num_shards = ceil(F.sum(octet_length("text") + F.length("digest")) / _TILE_BYTES)
    shard_counts = texts.groupBy("block").agg(num_shards.alias("shares"))
    shard_counts = broadcast(materialize(shard_counts, "shares"))
    shard_id = pmod(xxhash64("digest"), "shares")
    all_shard_ids = explode(F.sequence(lit(0), col("shares") - 1))
    texts = texts.join(shard_counts, "block").withColumn("share", shard_id)
    items = items.join(shard_counts, "block").withColumn("share", all_shard_ids)
    tiles = items.unionByName(texts, allowMissingColumns=True).select(
        (col("share") * num_blocks + col("block")).alias("tile"),
        "item_id",
        "digest",
        "text",
    )

    def search_tiles(
        batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[ColumnBatch]:
        for start, end in pairwise(bounds.tolist()):
            # Benchmark items have a null digest, so they sort first.
            texts_start = start + batch["digest"][start:end].null_count
            block, candidates = batch[start:texts_start], batch[texts_start:end]
            index = BenchmarkIndex(block["item_id"].to_pylist(), block["text"], limits)
            for chunk in (
                candidates[chunk_slice]
                for chunk_slice in iter_chunks(candidates["text"])
            ):
                if hits := list(
                    index.search(split_words(chunk["text"], ALPHANUMERIC_TABLE).hashes)
                ):
                    row_indices, spans, matched_items = map(list, zip(*hits))
                    yield {
                        "digest": chunk["digest"].take(row_indices),
                        "word_spans": spans,
                        "items": matched_items,
                    }
            # Free this index before building the next one.
            del index

    schema = f"digest string, word_spans {_SPANS}, items {_ITEMS}"
    aggregations = (
        flatten(collect_list(name)).alias(name) for name in ("word_spans", "items")
    )
    return (
        map_tiles(tiles, ["digest"], search_tiles, schema)
        .groupBy("digest")
        .agg(struct(*aggregations))
    )


def with_benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    limits: MatchLimits = MatchLimits(),
    text_column: str = "text",
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Annotate ``documents`` with their overlap with ``benchmark`` (columns ``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The
    following columns are added, replacing any input columns of the same names:

    - ``n_words`` and ``n_hit``: the total and matched word counts;
    - ``word_spans`` and ``spans``: the merged matches as word and code point offsets, end exclusive;
    - ``items``: each matched ``item_id``, sorted lexicographically, with its ``coverage``, the
      fraction of its windows found. A window is a word n-gram of the minimum match length;
    - ``cut_text``: the text with the spans removed, or null if there are no matches.

    Null texts have no words. Items without words match nothing, items with the same ID are reported
    as one, and a null ID is reported as an empty string. Each document row is scanned independently
    and in full. An empty benchmark produces no matches, and an empty corpus produces no rows.

    An automaton uses about 100 times the size of its items in memory on each worker. A benchmark
    larger than ``block_bytes`` is therefore never collected: tasks search its blocks in parallel,
    each against the few texts that contain one of the block's windows. The corpus is then scanned
    three times, regardless of the number of blocks.
    """
    items = benchmark.select(
        text_or_empty("item_id").alias("item_id"), text_or_empty("text").alias("text")
    ).distinct()
    spark = documents.sparkSession
    text = text_or_empty(text_column)
    if (num_blocks := _block_count(items, block_bytes)) == 1:
        item_ids, texts = items.toArrow().columns
        index = BenchmarkIndex(item_ids.to_pylist(), texts.combine_chunks(), limits)
        return with_struct_fields(
            documents, _build_scan_column(spark, index, text, _null_matches())
        )
    digest_column, matches_column = (f"_{uuid.uuid4().hex}" for _ in range(2))
    matches = _find_matches_by_text(
        documents.select(text.alias("text")), items, num_blocks, limits
    )
    matches = materialize(matches.toDF(digest_column, matches_column), "matches")
    keyed_df = documents.withColumn(digest_column, sha2(text, 256))
    joined_df = bloom_filter_join(keyed_df, matches, digest_column, "left").drop(
        digest_column
    )
    return with_struct_fields(
        joined_df, _build_scan_column(spark, None, text, col(matches_column))
    ).drop(matches_column)


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    limits: MatchLimits = MatchLimits(),
    max_item_coverage: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Remove passages that match ``benchmark`` from ``documents``, preserving the input columns.

    A document whose coverage of any item exceeds ``max_item_coverage`` is dropped entirely, since
    it is likely to contain the item's answer too; set the threshold to 1 to keep all documents.
    Documents without a match, including those with null text, are returned unchanged.
    """
    scanned_df = with_benchmark_overlap(
        wrap_rows(documents, text=text_column), benchmark, limits
    )
    filtered_df = scanned_df.filter(
        ~exists("items", lambda item: item["coverage"] > max_item_coverage)
    )
    return unwrap_rows(filtered_df, {text_column: coalesce("cut_text", "text")})
