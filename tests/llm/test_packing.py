"""Tests for sequence packing, using a brute-force best-fit reference and a decoding round trip."""

import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import collect_sorted_rows
from tests.llm.corpus import (
    apply_random_edits,
    generate_words,
    table,
    with_conflicting_columns,
)
from thermotide.llm.packing import (
    PackingRules,
    best_fit,
    cluster_keys,
    pack,
    pack_texts,
    build_packed_sequences,
)
from thermotide.llm.tokenizer import Tokenizer

LENGTHS_SCHEMA = "doc_id long, n_tokens long, source string, cluster long"
bits = st.sampled_from([0, 1, 2, 4, 1 << 70])
bitmaps = st.builds(int.__or__, bits, bits)


def brute_force_best_fit(chunks, rules):
    bins = []
    for length, source, cluster in chunks:
        candidate_bins = [
            (-sum(chunk[0] for chunk in bin_chunks), bin_id)
            for bin_id, bin_chunks in enumerate([*bins, []])
            if sum(chunk[0] for chunk in bin_chunks) + length <= rules.capacity
            and sum(chunk[1] == source != 0 for chunk in bin_chunks)
            < rules.max_per_source
            and not any(chunk[2] & cluster for chunk in bin_chunks)
        ]
        negated_offset, bin_id = min(candidate_bins)
        bins += [[]] * (bin_id == len(bins))
        bins[bin_id].append((length, source, cluster))
        yield bin_id, -negated_offset


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(st.integers(1, 12), bits, bitmaps)), st.integers(1, 3))
def test_best_fit_matches_brute_force(chunks, max_per_source):
    rules = PackingRules(12, max_per_source)
    assert list(best_fit(chunks, rules)) == list(brute_force_best_fit(chunks, rules))


def test_skewed_corpus_is_fully_packed_with_low_padding_and_no_conflicts(spark):
    rng = random.Random(0)
    rules = PackingRules(capacity=512, max_per_source=2, pool_pieces=700)
    rows = [
        (
            i,
            int(rng.lognormvariate(5.2, 1)) + 1,
            f"s{i % 20 * (i % 3 > 0)}",
            i * (i % 3 != 1),
        )
        for i in range(4000)
    ]
    documents_df = table(spark, LENGTHS_SCHEMA, rows)
    placements = pack(documents_df, rules).collect()
    assert sorted(placements) == sorted(
        pack(documents_df.repartition(5), rules).collect()
    )
    assert sorted((p.doc_id, p.token_start, p.n_tokens) for p in placements) == [
        (doc_id, start, min(512, length - start))
        for doc_id, length, *_ in rows
        for start in range(0, length, 512)
    ]
    bins = defaultdict(list)
    for chunk in sorted(placements, key=lambda chunk: chunk.bin_offset):
        assert chunk.bin_offset == sum(
            previous.n_tokens for previous in bins[chunk.bin_id]
        )
        assert chunk.bin_offset + chunk.n_tokens <= 512
        bins[chunk.bin_id].append(chunk)
    for bin_chunks in bins.values():
        assert len({chunk.cluster for chunk in bin_chunks}) == len(bin_chunks)
        assert max(Counter(chunk.source for chunk in bin_chunks).values()) <= 2
    assert sum(row[1] for row in rows) > 0.97 * 512 * len(bins)


def test_only_near_duplicates_share_cluster_keys():
    rng = random.Random(0)
    originals = [generate_words(rng, 200) for _ in range(1_000)]
    # Four edits give a Jaccard similarity of about 0.82.
    copies = [apply_random_edits(rng, words, 4) for words in originals]
    original_keys, copy_keys = (
        [*map(set, cluster_keys(pa.array(map(" ".join, texts))).to_pylist())]
        for texts in (originals, copies)
    )
    assert sum(map(set.isdisjoint, original_keys, copy_keys)) <= 7
    assert all(map(set.isdisjoint, original_keys[1:], copy_keys))
    assert cluster_keys(pa.array(["", " "])).to_pylist() == [None, None]


def test_multi_cluster_document_conflicts_with_each_cluster(spark):
    rows = [(1, [7, 8]), (2, [7, None]), (3, [8, 8, None]), (4, []), (5, None)]
    rows = [(doc_id, 9 - doc_id, None, clusters) for doc_id, clusters in rows]
    placements_df = pack(
        table(
            spark, LENGTHS_SCHEMA.replace("cluster long", "cluster array<long>"), rows
        )
    )
    assert collect_sorted_rows(placements_df, "doc_id", "bin_id") == [
        (1, 0),
        (2, 1),
        (3, 1),
        (4, 1),
        (5, 1),
    ]


def test_per_word_token_counting_matches_full_text_encoding():
    rng, tokenizer = random.Random(0), Tokenizer()
    fragments = [
        *"    \n\t\r\x1c\x85\xa0\u2003\u3000aé7.\0à語\N{CYCLONE}",
        "'s",
        "'",
        "the",
        "\n\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(5_000)]
    texts += ["so " + "ab" * 6_000 + " long", "a" + " " * 9_000 + "gap", ""]
    assert list(tokenizer.counts(pa.array(texts))) == [
        len(tokenizer.encode(t)) for t in texts
    ]
    assert list(tokenizer.counts(pa.array(["", ""]))) == [1, 1]


def test_packed_sequences_decode_to_original_documents(spark):
    rng, tokenizer = random.Random(0), Tokenizer()
    texts = [" ".join(generate_words(rng, rng.randrange(90))) for _ in range(40)]
    texts += [None, "", "<|endoftext|> \N{CYCLONE}", "a" * 300_000, " " * 9_000 + "x"]
    rows = [(doc_id, text, f"s{doc_id % 7}") for doc_id, text in enumerate(texts)]
    documents_df = with_conflicting_columns(
        table(spark, "doc_id long, text string, source string", rows), "cluster"
    )
    placements_df = pack_texts(documents_df, tokenizer, PackingRules(capacity=128))
    sequences = {
        row.bin_id: row
        for row in build_packed_sequences(
            placements_df, documents_df, tokenizer
        ).collect()
    }
    tokens_by_doc = defaultdict(list)
    for chunk in placements_df.orderBy("token_start").collect():
        sequence = sequences[chunk.bin_id]
        assert chunk.bin_offset in sequence.boundaries and len(sequence.tokens) <= 128
        tokens_by_doc[chunk.doc_id] += sequence.tokens[chunk.bin_offset :][
            : chunk.n_tokens
        ]
    assert [
        tokenizer.decode(tokens_by_doc[doc_id]) for doc_id in range(len(texts))
    ] == [t or "" for t in texts]
    assert all(
        tokens.index(tokenizer.end_of_text) == len(tokens) - 1
        for tokens in tokens_by_doc.values()
    )


def test_nulls_never_conflict_and_duplicate_rows_use_separate_bins(spark):
    rows = [(1, 3, None, None), (None, 3, None, None), (2, 4, "a", 7), (2, 4, "a", 7)]
    rows += [(3, None, "a", 7), (4, 0, None, None), (5, -1, None, None)]
    placements_df = pack(
        with_conflicting_columns(
            table(spark, LENGTHS_SCHEMA, rows), "bin_id", "length"
        ),
        PackingRules(10, 9),
    )
    assert collect_sorted_rows(placements_df, "doc_id", "n_tokens", "bin_id") == [
        (1, 3, 0),
        (2, 4, 0),
        (2, 4, 1),
        *((doc_id, 0, None) for doc_id in (3, 4, 5)),
        (None, 3, 0),
    ]


def test_empty_input_returns_no_rows_and_invalid_rules_raise(spark):
    assert pack(table(spark, LENGTHS_SCHEMA)).collect() == []
    with pytest.raises(ValueError):
        PackingRules(capacity=0)
