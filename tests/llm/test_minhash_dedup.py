"""Tests for MinHash deduplication against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit

from tests.building import collect_sorted_rows, session_conf
from tests.comparing import reference_connected_components
from tests.llm import corpus
from tests.llm.corpus import (
    TEXTS_SCHEMA,
    apply_random_edits,
    make_df_with_ids,
    generate_words,
    table,
)
from thermotide.llm import minhash_dedup
from thermotide.llm.linking import spanning_links
from thermotide.llm.minhash_dedup import (
    MinHashSettings,
    drop_near_duplicates,
    near_duplicates,
)
from thermotide.operators.components import connected_components


def brute_force_near_duplicates(texts, shingle_size):
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in ((text or "").encode().lower().split() for text in texts)
    ]
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(
            enumerate(shingle_sets), 2
        )
        if left and 100 * len(left & right) >= 80 * len(left | right)
    ]
    component_ids = reference_connected_components(range(len(texts)), edges)
    return [
        (i, len(shingles), component_ids[i], component_ids[i] == i)
        for i, shingles in enumerate(shingle_sets)
    ]


def generate_near_duplicate_texts():
    """Generate a cluster with outliers, a chain of edits, texts sharing a passage, and edge cases."""
    rng = random.Random(0)
    base, passage, revision = (
        generate_words(rng, 120),
        generate_words(rng, 80),
        generate_words(rng, 150),
    )
    texts = [
        apply_random_edits(rng, base, rng.choice([0, 1, 1, 2, 3, 5, 8, 12]))
        for _ in range(150)
    ]
    texts += [revision := apply_random_edits(rng, revision, 3) for _ in range(60)]
    texts += [passage + generate_words(rng, rng.randint(5, 60)) for _ in range(80)]
    texts += [generate_words(rng, rng.randint(1, 300)) for _ in range(40)]
    texts = [" ".join(words) for words in texts]
    texts += [
        None,
        None,
        "",
        " \n",
        "One",
        "oNE\t",
        "É",
        "é",
        "a b",
        "a\u00a0b",
        "a b a b a b",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("length", "block_rows"), [(2, 2000), (2, 12), (5, 12)])
def test_components_match_brute_force(spark, length, block_rows):
    texts = generate_near_duplicate_texts()
    settings = MinHashSettings(length, block_rows=block_rows)
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = collect_sorted_rows(
            near_duplicates(make_df_with_ids(spark, texts), settings)
        )
    assert actual == brute_force_near_duplicates(texts, length)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 1))

    shared_text = make_text("c", 100_000)
    texts = [
        make_text("a", 100),
        make_text("a", 80),
        make_text("b", 1000),
        make_text("b", 799),
    ]
    texts += [
        shared_text,
        f"{shared_text} {make_text('d', 30_000)}",
        f"{make_text('e', 20_000)} {shared_text}",
    ]
    result_df = near_duplicates(
        make_df_with_ids(spark, texts), MinHashSettings(2, block_bytes=100_000)
    )
    assert [
        row[1] for row in collect_sorted_rows(result_df, "doc_id", "component_id")
    ] == [0, 0, 2, 3, 4, 5, 4]


def test_comparison_count_is_linear_for_large_near_duplicate_group(spark):
    comparison_count = spark.sparkContext.accumulator(0)
    group_size = 20_000

    def make_comparator(payloads):
        values = payloads.to_numpy()

        def is_similar(left, right):
            comparison_count.add(len(left))
            return values[left] == values[right]

        return is_similar

    # Five members have unique payloads, including the one with the smallest ID.
    members_df = spark.range(group_size).withColumns(
        {
            "group": lit(1).cast("long"),
            "payload": least("id", lit(5)),
            "load": lit(1 / 200),
            "group_rows": lit(group_size),
            "group_load": lit(group_size / 200),
        }
    )
    components_df = connected_components(spanning_links(members_df, make_comparator))
    assert collect_sorted_rows(components_df.groupBy("component").count()) == [
        (5, group_size - 5)
    ]
    assert comparison_count.value < 8 * group_size


def test_shared_passage_does_not_create_large_candidate_groups(spark, monkeypatch):
    rng, max_group_sizes = random.Random(0), []
    passage = generate_words(rng, 150)
    texts = [" ".join(passage + generate_words(rng, 45)) for _ in range(600)]

    def spy_spanning_links(members_df, make_comparator):
        max_group_sizes.append(members_df.agg(F.max("group_rows")).first()[0])
        return spanning_links(members_df, make_comparator)

    monkeypatch.setattr(minhash_dedup, "spanning_links", spy_spanning_links)
    documents_df = make_df_with_ids(spark, [*texts, f"{texts[7]} more"])
    result_df = near_duplicates(documents_df, MinHashSettings(block_rows=20))
    assert collect_sorted_rows(
        result_df.filter("NOT kept"), "doc_id", "component_id"
    ) == [(600, 7)]
    assert max_group_sizes[0] <= 20


def test_deduplication_preserves_columns_and_rows_with_repeated_or_null_ids(spark):
    rows = [(2, "same text"), (2, "same text"), (3, "Same  text"), (3, "Same  text")]
    rows += [(None, "same text"), (4, None), (5, None)]
    documents_df = corpus.with_conflicting_columns(
        table(spark, TEXTS_SCHEMA, rows), "kept", "component_id"
    )
    deduped_df = drop_near_duplicates(documents_df).cache()
    assert collect_sorted_rows(deduped_df, "doc_id", "kept") == [
        (doc_id, "clash") for doc_id in (2, 2, 4, 5, None)
    ]
    corpus.assert_conflicting_columns_preserved(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(table(spark, TEXTS_SCHEMA)).collect() == []


def test_lower_thresholds_use_narrower_lsh_bands():
    band_widths = [
        MinHashSettings(threshold=threshold).slots_per_band
        for threshold in (0.5, 0.8, 0.9, 1)
    ]
    assert band_widths == [2, 6, 9, 256]
    with pytest.raises(ValueError):
        MinHashSettings(threshold=0)


def test_exact_duplicates_split_across_tasks_form_one_component(spark, as_if_huge):
    rows = [(i, "the same text" if i % 3 else f"text {i}") for i in range(90)]
    result_df = near_duplicates(table(spark, "doc_id long, text string", rows))
    assert collect_sorted_rows(result_df, "doc_id", "component_id") == [
        (i, 1 if i % 3 else i) for i, _ in rows
    ]
