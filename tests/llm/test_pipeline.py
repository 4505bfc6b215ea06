"""Tests for each corpus pipeline stage. Insults, questions and credentials are synthetic."""

import random

from pyspark.sql.functions import col, isnotnull

import corpus_pipeline
from tests.building import collect_sorted_rows
from tests.llm.corpus import (
    apply_random_edits,
    generate_words,
    table,
    with_conflicting_columns,
)
from tests.llm.test_toxicity import insert_insults
from thermotide.sources.files import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def export_corpus(spark, output_dir, documents=(), labels=(), benchmark_items=()):
    table(spark, DOCUMENTS_SCHEMA, documents).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    table(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    table(spark, "item_id long, text string", benchmark_items).write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


def test_each_stage_applies_expected_changes_and_preserves_clean_documents(
    spark, tmp_path
):
    rng = random.Random(0)
    words = {doc_id: generate_words(rng, 200) for doc_id in range(150)}
    toxic_ids = set(range(0, 150, 5))
    words |= {doc_id: insert_insults(rng, words[doc_id]) for doc_id in toxic_ids}
    question = generate_words(rng, 40)
    words |= {
        200: words[1],
        201: apply_random_edits(rng, words[1], 2),
        202: apply_random_edits(rng, words[1], 30),
    }
    words |= {
        210: [*generate_words(rng, 50), *question],
        211: ["before", *question[:12], "after"],
    }
    words |= {220: [*generate_words(rng, 60_000), "password=hunter2hunter2"], 230: []}
    texts = {doc_id: " ".join(doc_words) for doc_id, doc_words in words.items()}
    rows = [
        (doc_id, text, "en", f"s{doc_id % 9}", len(text))
        for doc_id, text in texts.items()
    ]
    rows += [(231, None, None, None, None), (None, "no id", None, None, 99), rows[2]]
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id in range(120)] + [
        (None, 1),
        (121, None),
    ]
    corpus_dir = export_corpus(
        spark, tmp_path, rows, labels, [(1, " ".join(question)), (2, None)]
    )

    redacted_text = texts[220].replace("hunter2hunter2", "[REDACTED]")
    expected_changes = [
        (toxic_ids, {}),
        ({200, 201}, {}),
        ({210}, {211: "before  after"}),
        ((), {220: redacted_text}),
    ]
    conflicting_columns = (
        "predicted",
        "kept",
        "items",
        "findings",
        "old_length",
        "n_tokens",
        "cluster",
    )
    documents_df = with_conflicting_columns(
        spark.read.parquet(f"{corpus_dir}/documents.parquet"), *conflicting_columns
    )
    for (name, stage), (dropped_ids, new_texts) in zip(
        corpus_pipeline.STAGES[:-1], expected_changes, strict=True
    ):
        input_dtypes = documents_df.dtypes
        documents_df = materialize(stage(spark, documents_df, corpus_dir), name)
        rows = [
            (
                (doc_id, new_texts[doc_id], *rest[1:3], len(new_texts[doc_id]))
                if doc_id in new_texts
                else (doc_id, *rest)
            )
            for doc_id, *rest in rows
            if doc_id not in dropped_ids
        ]
        assert documents_df.dtypes == input_dtypes
        assert collect_sorted_rows(
            documents_df, *documents_df.columns[:5]
        ) == collect_sorted_rows(table(spark, DOCUMENTS_SCHEMA, rows)), name

    packed_df = corpus_pipeline.STAGES[-1][1](spark, documents_df, corpus_dir)
    first_chunks_df = packed_df.filter((col("token_start") == 0) & isnotnull("bin_id"))
    assert collect_sorted_rows(first_chunks_df, "doc_id") == collect_sorted_rows(
        documents_df, "doc_id"
    )
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, corpus_dir)
    ) == collect_sorted_rows(packed_df)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, export_corpus(spark, tmp_path)).collect() == []
