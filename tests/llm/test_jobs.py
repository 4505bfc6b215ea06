"""Tests for the built-in corpus jobs on exported tables, using SQL or Python as a reference."""

import base64
import hashlib
import html
import re
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.building import collect_sorted_rows
from tests.comparing import assert_matches_sql, connect_duckdb
from tests.llm.test_embedding_dedup import generate_clustered_vectors
from thermotide.llm import jobs
from thermotide.llm.tokenizer import Tokenizer


@pytest.fixture(scope="module")
def texts(medium_dir):
    return (
        connect_duckdb(medium_dir)
        .sql("SELECT doc_id, coalesce(text, '') FROM documents ORDER BY 1")
        .fetchall()
    )


@pytest.fixture(scope="module")
def pages(medium_dir):
    return (
        connect_duckdb(medium_dir)
        .sql("SELECT page_id, coalesce(html, '') FROM pages ORDER BY 1")
        .fetchall()
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.benchmark_overlap, jobs.BENCHMARK_OVERLAP_SQL),
        (jobs.document_duplicates, jobs.DOCUMENT_DUPLICATES_SQL),
    ],
    ids=["benchmark overlap", "document duplicates"],
)
def test_jobs_match_reference_sql(spark, medium_dir, job, sql):
    assert_matches_sql(job(spark, medium_dir), sql, medium_dir)


def test_embedding_duplicates_match_reference_sql(spark, tmp_path):
    vectors = [
        *generate_clustered_vectors(200, 16).astype(np.float32),
        None,
        np.zeros(16, np.float32),
    ]
    columns = {
        "vec_id": range(202),
        "embedding": vectors,
        "label": [0, 1, 1, None] * 50 + [0, 0],
    }
    pq.write_table(pa.table(columns), Path(tmp_path, "embeddings.parquet"))
    result_df = jobs.embedding_duplicates(spark, str(tmp_path))
    assert_matches_sql(result_df, jobs.EMBEDDING_DUPLICATES_SQL, tmp_path)


def test_main_texts_match_article_blocks(spark, medium_dir, pages):
    def extract_article(page):
        blocks = re.split(
            r"</?(?:h1|p|br)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    actual = collect_sorted_rows(
        jobs.page_main_texts(spark, medium_dir), "page_id", "text"
    )
    assert actual == [(page_id, extract_article(page)) for page_id, page in pages]


def test_shards_contain_all_documents_and_are_balanced_by_size(
    spark, medium_dir, texts
):
    sharded_df = jobs.document_shards(spark, medium_dir)
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts
    ]
    assert collect_sorted_rows(sharded_df, "doc_id", "size", "text_crc32") == expected
    shard_ids, shard_bytes = zip(
        *collect_sorted_rows(sharded_df.groupBy("shard").sum("size"))
    )
    assert shard_ids == tuple(range(24))
    assert np.abs(shard_bytes - np.mean(shard_bytes)).max() <= max(
        size for _, size, _ in expected
    )


def test_archives_contain_all_pages(spark, medium_dir, pages):
    actual = collect_sorted_rows(
        jobs.archived_pages(spark, medium_dir), "page_id", "payload_digest"
    )
    digests = (hashlib.sha1(page.encode()).digest() for _, page in pages)
    assert actual == [
        (page_id, base64.b32encode(sha1).decode())
        for (page_id, _), sha1 in zip(pages, digests)
    ]


def test_packing_preserves_token_counts_with_low_padding(spark, medium_dir, texts):
    placements_df = jobs.packed_documents(spark, medium_dir)
    tokenizer = Tokenizer()
    token_counts = collect_sorted_rows(placements_df.groupBy("doc_id").sum("n_tokens"))
    assert token_counts == [
        (doc_id, len(tokenizer.encode(text))) for doc_id, text in texts
    ]
    assert (
        sum(count for _, count in token_counts)
        > 0.97 * 2048 * placements_df.select("bin_id").distinct().count()
    )


def test_toxicity_is_accurate_on_held_out_split_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels_df = jobs.read_corpus_table(spark, medium_dir, "labels")
    scored_df = jobs.document_toxicity(spark, medium_dir)
    outcomes = collect_sorted_rows(
        scored_df.filter("held_out").join(labels_df, "doc_id"), "predicted", "toxic"
    )
    assert (1, 1) in outcomes and np.mean(
        [predicted == label for predicted, label in outcomes]
    ) >= 0.98

    flipped_label_expr = (
        "if(crc32(binary(string(doc_id))) % 5 = 0, 1 - toxic, toxic) AS toxic"
    )
    labels_df.selectExpr("doc_id", flipped_label_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    jobs.read_corpus_table(spark, medium_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rescored_df = jobs.document_toxicity(spark, str(tmp_path))
    assert np.allclose(
        collect_sorted_rows(rescored_df, "doc_id", "score"),
        collect_sorted_rows(scored_df, "doc_id", "score"),
    )
