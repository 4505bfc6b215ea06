"""Pipeline that turns raw documents into a packing plan for training sequences.

The stages filter toxic documents, drop near duplicates, remove benchmark passages, redact secrets
and pack the remaining text. Each stage's output is written to the shared checkpoint directory and
read back by the next, so losing an executor only requires recomputing the current stage.

The first four stages preserve the input columns and update ``n_chars`` when the text changes.
Documents that need no filtering or editing pass through unchanged, even if the text or any other
column is null or empty. Texts are never truncated, and empty input produces empty output.
Duplicate rows count as one document, and all copies are kept, edited or dropped together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from thermotide.llm.decontamination import decontaminate
from thermotide.llm.jobs import read_corpus_table
from thermotide.llm.minhash_dedup import MinHashSettings, drop_near_duplicates
from thermotide.llm.packing import pack_texts
from thermotide.llm.rows import unwrap_rows, wrap_rows
from thermotide.llm.secret_scan import with_secrets
from thermotide.llm.tokenizer import Tokenizer
from thermotide.llm.toxicity import fit_toxicity, with_toxicity
from thermotide.sources.files import materialize


def _wrap_for_text_edit(docs: DataFrame) -> DataFrame:
    return wrap_rows(
        docs, text="text", old_length=F.length("text"), old_n_chars="n_chars"
    )


def _unwrap_with_text(edited_df: DataFrame, text: Column) -> DataFrame:
    length = F.length(text).cast("long")
    n_chars = when(length != col("old_length"), length).otherwise(col("old_n_chars"))
    return unwrap_rows(edited_df, {"text": text, "n_chars": n_chars})


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop all predicted to be toxic."""
    model = fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    return unwrap_rows(
        with_toxicity(wrap_rows(docs, text="text"), model).filter(col("predicted") == 0)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents sharing 80% of their five-word shingles, keeping the smallest id."""
    return drop_near_duplicates(docs, MinHashSettings(shingle_words=5, threshold=0.8))


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages matching benchmark items and drop documents containing most of an item."""
    cleaned_df = decontaminate(
        _wrap_for_text_edit(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _unwrap_with_text(cleaned_df, col("text"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a redaction marker."""
    return _unwrap_with_text(
        with_secrets(_wrap_for_text_edit(docs)), coalesce("redacted_text", "text")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document, or each chunk of a long one, a position in a training sequence."""
    return pack_texts(docs, Tokenizer())


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", remove_benchmark_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``; ``sf_dir`` must also contain ``labels`` and ``benchmark``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
