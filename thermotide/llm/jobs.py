"""Predefined jobs that run the corpus operators on a directory of exported tables.

Jobs that can be expressed in SQL are accompanied by an equivalent DuckDB query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from thermotide.llm.decontamination import with_benchmark_overlap
from thermotide.llm.embedding_dedup import near_duplicate_vectors
from thermotide.llm.html_extraction import (
    fit_content_model,
    self_labelled_pages,
    with_main_text,
)
from thermotide.llm.minhash_dedup import MinHashSettings, near_duplicates
from thermotide.llm.packing import pack_texts
from thermotide.llm.secret_scan import SHAPE_KINDS, with_secrets
from thermotide.llm.sharding import with_shards
from thermotide.llm.tokenizer import Tokenizer
from thermotide.llm.toxicity import fit_toxicity, with_toxicity
from thermotide.llm.warc import read_archives, resolve_revisits, write_archives
from thermotide.sources.files import new_scratch_path

SHARDS = 24
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
# Storage overhead per document, in addition to its text.
_ID_BYTES = 8


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a model trained on pages with content markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    model = fit_content_model(self_labelled_pages(pages))
    return with_main_text(pages, model).select("page_id", "url", "text", "n_chars")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, each with no repeated source or cluster."""
    return pack_texts(read_corpus_table(spark, data_dir, "documents"), Tokenizer())


def _format_spans(findings: Column) -> Column:
    spans = transform(
        findings, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(spans, ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of credentials in each document without exposing their values."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    return with_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in SHAPE_KINDS
        ),
        sha2(_format_spans(filter_findings(*SHAPE_KINDS)), 256).alias("base_sha256"),
        _format_spans(col("findings")).alias("spans"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label, at cosine similarity of at least 0.98."""
    return near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.98
    )


EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.98
), reach AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION
    SELECT reach.vec_id, other FROM reach JOIN links ON links.vec_id = reached
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reach.vec_id) AS n_links,
       min(reached) AS component_id, vec_id = min(reached) AS kept
FROM reach GROUP BY vec_id
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with benchmark word 10-grams, or with whole shorter items."""
    documents, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return with_benchmark_overlap(documents, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items.item_id", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


_LOWERED_TEXT_SQL = """
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
"""
_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERED_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS MATERIALIZED (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS MATERIALIZED (
    SELECT item_id, width, unnest(list_transform(range(len(words) - width + 1),
        lambda i: array_to_string(words[i + 1 : i + width], ' '))) AS run
    FROM items WHERE width > 0
), runs AS (
    SELECT doc_id, unnest(range(len(words) - width + 1)) AS start,
           unnest(list_transform(range(len(words) - width + 1),
               lambda i: array_to_string(words[i + 1 : i + width], ' '))) AS run
    FROM texts, (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
          FROM runs JOIN windows USING (run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       ids IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 byte-balanced shards, clustered by language, source and length."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    document_stats = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + _ID_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        *SHARD_DIMENSIONS,
    )
    return with_shards(document_stats, SHARD_DIMENSIONS, SHARDS, size="size").select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        # Adding a shard shifts every range on the curve, so no resharding target is precomputed.
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads and return the record metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return resolve_revisits(
        read_archives(spark, archive_dir, with_payloads=False)
    ).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with 20% of the labels held out."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_toxicity(documents, labels.filter(~is_held_out))
    return with_toxicity(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        "predicted",
        size("passages").cast("long").alias("n_passages"),
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose two-word shingles have a Jaccard similarity of at least 0.8."""
    settings = MinHashSettings(shingle_words=2, threshold=0.8)
    return near_duplicates(read_corpus_table(spark, data_dir, "documents"), settings)


DOCUMENT_DUPLICATES_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERED_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT doc_id, if(len(words) < 2, words, list_distinct(
        list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1])
    )) AS shingles
    FROM texts
), elements AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM elements a JOIN elements b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached FROM sets
    UNION
    SELECT reach.doc_id, other FROM reach JOIN links ON links.doc_id = reached
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets
JOIN (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id) USING (doc_id)
"""
