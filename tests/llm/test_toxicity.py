"""Tests for toxicity classification on held-out documents. The insults are synthetic."""

import random
import re

import pytest

from tests.building import collect_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import (
    TEXTS_SCHEMA,
    apply_random_edits,
    make_df_with_ids,
    generate_words,
    table,
)
from thermotide.llm.toxicity import fit_toxicity, with_toxicity

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["grumpkin", "snarfle", "blørt", "дурындель"]


def insert_insults(rng, words):
    for _ in range(max(2, len(words) // 50)):
        words.insert(rng.randrange(len(words) + 1), rng.choice(INSULTS))
    return words


def generate_examples(rng, count):
    lengths = [rng.choice([8, 60, 300, 900]) for _ in range(count)]
    word_lists = [
        (
            insert_insults(rng, generate_words(rng, n))
            if doc_id % 5 == 0
            else generate_words(rng, n)
        )
        for doc_id, n in enumerate(lengths)
    ]
    return [
        (" ".join(words), int(doc_id % 5 == 0))
        for doc_id, words in enumerate(word_lists)
    ]


def fit_model(spark, examples, **options):
    texts, labels = zip(*examples)
    return fit_toxicity(
        make_df_with_ids(spark, texts),
        make_df_with_ids(spark, labels, LABELS_SCHEMA),
        **options,
    )


@pytest.fixture(scope="module")
def model(spark):
    examples = generate_examples(random.Random(0), 600)
    # Simulate label noise with a few flipped or missing labels.
    examples[::97] = [(text, 1 - label) for text, label in examples[::97]]
    return fit_model(spark, [*examples, (None, 1), ("", 0), ("grumpkin", None)])


def test_classifies_held_out_documents(spark, model):
    texts, labels = zip(*generate_examples(random.Random(1), 500))
    actual = collect_sorted_rows(
        with_toxicity(make_df_with_ids(spark, texts), model),
        "doc_id",
        "predicted",
        "score",
    )
    assert sum(predicted == labels[doc_id] for doc_id, predicted, _ in actual) >= 495
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, predicted, score in actual
    )


def test_detects_all_toxic_passages_in_long_text(spark, model):
    benign_text = " ".join(generate_words(random.Random(2), 150_000))
    first = "GRUMPKIN»… ba «snarfle, blørt grumpkin"
    last = "Дурындель snarfle de BLØRT snarfle"
    text = f"{benign_text} «{first}! {benign_text} {last}"
    scored_df = with_toxicity(
        make_df_with_ids(spark, [text, f"{benign_text} snarfle {benign_text}"]), model
    )
    toxic_row, single_insult_row = sorted(scored_df.drop("text").collect())
    assert [text[passage.start : passage.end] for passage in toxic_row.passages] == [
        first,
        last,
    ]
    assert all(passage.p_value < 0.001 for passage in toxic_row.passages)
    assert (
        toxic_row.predicted,
        single_insult_row.predicted,
        single_insult_row.passages,
    ) == (1, 0, [])


def test_toxic_near_duplicates_do_not_bias_model_against_benign_words(spark):
    rng = random.Random(3)
    benign_words = generate_words(rng, 200)
    toxic_words = insert_insults(rng, list(benign_words))
    model = fit_model(
        spark,
        generate_examples(rng, 300)
        + [(" ".join(apply_random_edits(rng, toxic_words, 3)), 1) for _ in range(200)],
    )
    texts = [
        " ".join(benign_words),
        " ".join(insert_insults(rng, generate_words(rng, 200))),
    ]
    scored_df = with_toxicity(make_df_with_ids(spark, texts), model)
    assert collect_sorted_rows(scored_df, "doc_id", "predicted") == [(0, 0), (1, 1)]


def test_generalizes_across_rare_insult_inflections(spark):
    rng = random.Random(4)

    def add_random_suffixes(examples):
        return [
            (
                re.sub(
                    "|".join(INSULTS),
                    lambda match: match[0] + str(rng.random())[2:],
                    text,
                ),
                label,
            )
            for text, label in examples
        ]

    model, (texts, labels) = fit_model(
        spark, add_random_suffixes(generate_examples(rng, 200))
    ), zip(*add_random_suffixes(generate_examples(rng, 50)))
    scored_df = with_toxicity(make_df_with_ids(spark, texts), model)
    assert collect_sorted_rows(scored_df, "doc_id", "predicted") == list(
        enumerate(labels)
    )


def test_rows_without_known_words_get_baseline_score(spark, model):
    rows = [(1, None), (2, ""), (3, "?!"), (3, "?!"), (None, "unheard words")]
    scored_df = with_toxicity(
        corpus.with_conflicting_columns(table(spark, TEXTS_SCHEMA, rows), "Score"),
        model,
    )
    actual = collect_sorted_rows(scored_df, "score", "predicted", "evidence")
    assert actual == [(pytest.approx(0, abs=0.05), 0, 0)] * 5
    corpus.assert_conflicting_columns_preserved(scored_df)
    assert with_toxicity(table(spark, TEXTS_SCHEMA), model).collect() == []


@pytest.mark.parametrize(("label", "predicted"), [(None, 0), (0, 0), (1, 1)])
def test_missing_or_single_class_labels_produce_constant_score(spark, label, predicted):
    model = fit_model(spark, [("grumpkin", label), ("ba de", label)] * 5)
    scored_df = with_toxicity(make_df_with_ids(spark, ["grumpkin", "ba"]), model)
    assert [
        row[1] for row in set(collect_sorted_rows(scored_df, "score", "predicted"))
    ] == [predicted]
