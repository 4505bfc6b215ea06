"""Test the shared algorithms against reference implementations."""

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import collect_sorted_rows
from tests.llm.corpus import table
from thermotide.llm import superminhash
from thermotide.llm.arrays import RaggedArray
from thermotide.llm.bloom import BlockedBloomFilter, bloom_filter_join
from thermotide.llm.segments import (
    find_best_segment,
    find_maximal_segments,
    replace_spans,
)
from thermotide.llm.suffix_automaton import SuffixAutomaton
from thermotide.llm.tasks import iter_chunks, with_text_results
from thermotide.llm.words import (
    ALPHANUMERIC_TABLE,
    WHITESPACE_TABLE,
    build_shingle_sets,
    split_words,
)

hypothesis_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)
edge_case_texts = st.lists(
    st.lists(
        st.sampled_from([*"aAb É é.\n\0\x85", "\N{CYCLONE}", "q" * 7, "q" * 45])
    ).map("".join),
    min_size=1,
)
scores = st.lists(st.integers(-4, 4), max_size=14)


@hypothesis_settings
@given(edge_case_texts)
def test_words_and_spans_match_regex(texts):
    words = split_words(pa.array(texts), ALPHANUMERIC_TABLE)
    word_hash_pairs = set()
    for text_index, text in enumerate(texts):
        matches = list(re.finditer(r"[0-9A-Za-z\x80-\U0010ffff]+", text))
        word_spans = [(i, i + 1) for i in range(len(words.hashes[text_index]))]
        assert words.character_spans(text_index, word_spans) == [
            match.span() for match in matches
        ]
        word_hash_pairs.update(
            zip(
                (match[0].encode().lower() for match in matches),
                words.hashes[text_index],
            )
        )
    assert (
        len(word_hash_pairs)
        == len({word for word, _ in word_hash_pairs})
        == len({key for _, key in word_hash_pairs})
    )


@hypothesis_settings
@given(edge_case_texts, st.integers(1, 4))
def test_hashed_shingle_overlap_matches_word_shingle_overlap(texts, length):
    actual = build_shingle_sets(
        split_words(pa.array(texts), WHITESPACE_TABLE).hashes, length
    )
    expected = [
        {
            tuple(words[i : i + length])
            for i in range(max(len(words) - length + 1, bool(words)))
        }
        for words in (text.encode().lower().split() for text in texts)
    ]
    assert actual.sizes.tolist() == list(map(len, expected))
    for a, b in combinations(range(len(texts)), 2):
        assert len(np.intersect1d(actual[a], actual[b])) == len(
            expected[a] & expected[b]
        )


def reference_maximal_segments(values, offset=0):
    spans = combinations(range(len(values) + 1), 2)
    candidates = [
        (-sum(values[start:end]), end - start, start, end) for start, end in spans
    ]
    neg_score, _, start, end = min(candidates, default=(0, 0, 0, 0))
    if neg_score >= 0:
        return []
    left_segments = reference_maximal_segments(values[:start], offset)
    right_segments = reference_maximal_segments(values[end:], offset + end)
    return [*left_segments, (offset + start, offset + end, -neg_score), *right_segments]


@hypothesis_settings
@given(scores)
def test_linear_segment_scans_match_recursive_reference(values):
    expected = reference_maximal_segments(values)
    assert find_maximal_segments(values) == expected
    assert find_best_segment(values) == max(
        expected, key=lambda segment: segment[2], default=(0, 0, 0)
    )


def test_overlapping_spans_are_replaced_once():
    assert (
        replace_spans("0123456789", [(7, 9), (1, 3), (2, 5), (3, 4)], "*") == "0*56*9"
    )


@hypothesis_settings
@given(st.lists(st.text("abc", max_size=9), max_size=4), st.text("abcd", max_size=25))
def test_suffix_automaton_tracks_longest_match(items, text):
    automaton = SuffixAutomaton(items)
    expected_lengths = [
        max(
            n
            for n in range(end + 1)
            if any(text[end - n : end] in item for item in [*items, ""])
        )
        for end in range(1, len(text) + 1)
    ]
    assert [length for _, length in automaton.matches(text)] == expected_lengths
    assert len(automaton.link) <= 2 * sum(map(len, items)) + 1


@pytest.mark.parametrize(
    ("union", "variance_ratio"), [(10, 0.65), (100, 0.65), (3000, 1.1)]
)
def test_signatures_estimate_similarity_with_less_variance_than_minhash(
    union, variance_ratio
):
    trials, intersection = 1000, union * 4 // 5
    elements = np.random.default_rng(0).integers(
        2**64, size=(trials, union), dtype=np.uint64
    )
    full_signatures, subset_signatures = (
        superminhash.compute_signatures(
            RaggedArray(rows.ravel(), np.arange(trials + 1) * rows.shape[1])
        )
        for rows in (elements, elements[:, :intersection])
    )
    estimates = (full_signatures == subset_signatures).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.003)
    assert estimates.var() < variance_ratio * 0.8 * 0.2 / superminhash.SLOTS
    bands = [
        superminhash.compute_band_keys(rows, 42, 6)
        for rows in (full_signatures, subset_signatures)
    ]
    assert (bands[0] == bands[1]).mean() == pytest.approx(0.8**6, abs=0.012)


def test_early_termination_does_not_change_signature():
    elements = np.random.default_rng(0).integers(2**64, size=300, dtype=np.uint64)
    ranks = np.arange(superminhash.SLOTS)
    min_hashes = np.full(superminhash.SLOTS, 2**63, np.uint64)
    slots = superminhash._permute_slots(elements, ranks)
    assert (np.sort(slots, axis=0) == ranks[:, None]).all()
    np.minimum.at(
        min_hashes, slots, superminhash._compute_candidate_hashes(elements, ranks)
    )
    actual = superminhash.compute_signatures(RaggedArray(elements, np.array([0, 300])))
    assert (actual == superminhash.mix64(min_hashes ^ superminhash._RANDOM)).all()


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter(spark.range(20_000), "id")
    filtered_df = spark.range(220_000).filter(bloom.might_contain("id"))
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id < 20000)", "count_if(id >= 20000)"
    ).first()
    assert true_positives == 20_000 and 0 < false_positives < 400


@pytest.mark.parametrize("how", ["inner", "left"])
def test_bloom_filter_join_is_exact_with_saturated_filter(spark, how):
    left_df = table(spark, "id long", [(key,) for key in [None, 7, 7, *range(900)]])
    right_df = table(
        spark, "id long, note long", [(key, key) for key in [None, *range(0, 900, 7)]]
    )
    assert collect_sorted_rows(
        bloom_filter_join(left_df, right_df, "id", how, 64)
    ) == collect_sorted_rows(left_df.join(right_df, "id", how))


def test_chunks_cover_all_texts_and_have_bounded_size():
    texts = pa.array(["a" * size for size in (0, 4, 5, 30, 0, 9, 9, 1)])
    chunks = [texts[chunk_slice].to_pylist() for chunk_slice in iter_chunks(texts, 10)]
    assert sum(chunks, []) == texts.to_pylist()
    assert all(len("".join(chunk[1:])) < 10 for chunk in chunks)


def test_text_operator_tolerates_invalid_utf8(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    result_df = with_text_results(
        invalid_df, "text", lambda texts: {"seen": texts}, "seen string"
    )
    assert collect_sorted_rows(result_df, "seen") == [("a\ufffdb",)]
