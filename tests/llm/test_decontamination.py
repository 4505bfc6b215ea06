"""Test benchmark overlap detection against a brute-force n-gram search."""

import math
import random
import re

import pytest

from tests.building import collect_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import TEXTS_SCHEMA, make_df_with_ids, table
from thermotide.llm import decontamination
from thermotide.llm.decontamination import (
    MatchLimits,
    decontaminate,
    with_benchmark_overlap,
)

ITEMS_SCHEMA = "item_id long, text string"
QUESTION = " ".join(f"wörd{number}" for number in range(40))


def words_of(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_overlap(text, items, limits):
    words = words_of(text)
    hit_positions = set()
    matched_items = []
    for id, item in enumerate(map(words_of, items)):
        width = min(limits.words, math.ceil(limits.coverage * len(item)))
        ngrams = {item[i : i + width] for i in range(len(item) - width + 1)} - {()}
        starts = [i for i in range(len(words)) if words[i : i + width] in ngrams]
        hit_positions.update(i + offset for i in starts for offset in range(width))
        if starts:
            matched_items.append(
                (str(id), len({words[i : i + width] for i in starts}) / len(ngrams))
            )
    return len(words), len(hit_positions), sorted(matched_items)


@pytest.mark.parametrize(
    ("limits", "block_bytes"),
    [
        (MatchLimits(), 1 << 20),
        (MatchLimits(), 500),
        (MatchLimits(7, coverage=0.6), 1 << 20),
    ],
)
def test_overlap_matches_brute_force_search(spark, limits, block_bytes):
    rng = random.Random(0)

    def generate_text(num_words):
        return "".join(
            rng.choice("aAbé") + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(num_words)
        )

    items = [generate_text(count) for count in (4, 5, 6, 9, 10, 11, 30, 60, 200, 300)]
    items += [items[6], items[8][30:90], "É", "?!", "", None]
    texts = [
        generate_text(rng.randrange(60)) + rng.choice(items[:13])[rng.randrange(9) :]
        for _ in range(80)
    ]
    texts += [generate_text(count) for count in range(40)] + [None, "..."]
    result_df = with_benchmark_overlap(
        make_df_with_ids(spark, texts),
        make_df_with_ids(spark, items, ITEMS_SCHEMA),
        limits,
        block_bytes=block_bytes,
    )
    assert collect_sorted_rows(result_df, "doc_id", "n_words", "n_hit", "items") == [
        (id, *brute_force_overlap(text, items, limits)) for id, text in enumerate(texts)
    ]


def test_large_benchmark_index_is_built_on_executors(spark, monkeypatch):
    # Workers re-import the module, so this only prevents the driver from building an index.
    monkeypatch.delattr(decontamination.BenchmarkIndex, "__init__")
    monkeypatch.setattr(decontamination, "_TILE_BYTES", 2_000, raising=False)
    items = [
        f"{QUESTION} " + " ".join(f"own{item}x{i}" for i in range(12))
        for item in range(12)
    ]
    texts = [
        *items,
        *(item[len(QUESTION) :] for item in items),
        QUESTION,
        QUESTION,
        "clean",
        None,
    ]
    for input_texts in (texts, ["clean"]):
        result_df = with_benchmark_overlap(
            make_df_with_ids(spark, input_texts),
            make_df_with_ids(spark, items, ITEMS_SCHEMA),
            block_bytes=1_000,
        )
        assert collect_sorted_rows(
            result_df, "doc_id", "n_words", "n_hit", "items"
        ) == [
            (id, *brute_force_overlap(text, items, MatchLimits()))
            for id, text in enumerate(input_texts)
        ]


def test_removes_passages_and_drops_documents_containing_most_of_an_item(spark):
    ten_words, nine_words = (
        " ".join(QUESTION.split()[5 : 5 + count]) for count in (10, 9)
    )
    filler = "\N{CYCLONE} filler " * 200_000
    rows = [
        (1, f"{filler}«x» {ten_words.replace(' ', ', ')}. End"),
        (2, f"Q: {QUESTION}? A: yes"),
    ]
    rows += [(3, nine_words), (3, nine_words), (4, None), (None, "")]
    docs_df = corpus.with_conflicting_columns(
        table(spark, TEXTS_SCHEMA, rows), "items", "cut_text"
    )
    cleaned_df = decontaminate(
        docs_df, table(spark, ITEMS_SCHEMA, [(None, QUESTION), (None, QUESTION)])
    )
    assert cleaned_df.columns == docs_df.columns
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == [
        (1, f"{filler}«x» . End"),
        *rows[2:],
    ]
    corpus.assert_conflicting_columns_preserved(cleaned_df)


def test_output_columns_overwrite_input_columns_with_same_name(spark):
    docs_df = corpus.with_conflicting_columns(
        make_df_with_ids(spark, [f"É {QUESTION}"]), "SPANS", "word_spans"
    )
    result_df = with_benchmark_overlap(
        docs_df, make_df_with_ids(spark, [QUESTION], ITEMS_SCHEMA)
    )
    assert collect_sorted_rows(result_df, "spans", "word_spans") == [
        ([(2, 2 + len(QUESTION))], [(1, 41)])
    ]
    corpus.assert_conflicting_columns_preserved(result_df)


def test_empty_inputs_return_no_matches(spark):
    docs_df = make_df_with_ids(spark, [QUESTION])
    items_df = make_df_with_ids(spark, [QUESTION], ITEMS_SCHEMA)
    unmatched_df = with_benchmark_overlap(docs_df, table(spark, ITEMS_SCHEMA))
    assert collect_sorted_rows(unmatched_df, "n_words", "n_hit", "items") == [
        (40, 0, [])
    ]
    assert decontaminate(table(spark, TEXTS_SCHEMA), items_df).collect() == []
