"""Detect toxic passages as high-scoring word segments and use them to score documents.

Each word is scored by its log-odds of occurring in toxic versus clean text, smoothed with a
Dirichlet prior. Words that are not informative on their own are aggregated by stem to pool the
counts of rare inflections. All remaining words share one slightly negative background score.

A linear scan finds all maximal segments. Since the scores are log-likelihood ratios, segment scores
in clean text follow the extreme value distribution of Karlin and Altschul (1990, 1993) with scale
1: in ``n`` words, the expected number of segments scoring at least ``S`` is at most
``K * n * exp(-S)``, where ``K`` is the fraction of positive-scoring words in toxic text. This gives
each passage a p-value adjusted for document length, and the sum over the significant passages gives
a document-level p-value. Logistic calibration converts that to a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    log,
    log1p,
    when,
    xxhash64,
)

from thermotide.llm import superminhash
from thermotide.llm.arrays import RaggedArray
from thermotide.llm.segments import Segment, find_maximal_segments
from thermotide.llm.tasks import (
    CHUNK_BYTES,
    iter_chunks,
    text_or_empty,
    with_text_results,
)
from thermotide.llm.words import (
    ALPHANUMERIC_TABLE,
    TokenizedTexts,
    build_shingle_sets,
    split_words,
)
from thermotide.operators.tiles import ColumnBatch, map_batches
from thermotide.sources.files import materialize

_SCORE_SCHEMA = """
    score double, predicted int, evidence double,
    passages array<struct<start: long, end: long, log_odds: double, p_value: double>>
"""
_COUNT_COLUMNS = ("toxic_uses", "clean_uses", "toxic_texts", "clean_texts")
_STEM_BYTES = 6

# The prior calibration maps a p-value of about 0.002 to a probability of 0.5.
_CALIBRATION_PRIOR = np.array([-4.0, 2.0])
_CALIBRATION_PRIOR_WEIGHT = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """Word-level log-odds model for toxicity scoring.

    ``words`` holds the keys of informative words and stems, and ``log_odds`` their scores. All
    other words score ``background``. ``hit_rate`` is the Karlin-Altschul constant K,
    ``max_p_value`` is the significance threshold for passages, and ``curve`` holds the intercept
    and slope of the logistic calibration.
    """

    words: np.ndarray
    log_odds: np.ndarray
    background: float
    hit_rate: float
    max_p_value: float
    curve: tuple[float, float] = tuple(_CALIBRATION_PRIOR)

    def segments(self, positions: np.ndarray, log_odds: np.ndarray) -> list[Segment]:
        """Return maximal segments as word offsets, given a text's informative word positions."""
        # Collapse each run of background words into a single scan step.
        steps = np.empty(2 * len(positions) - 1)
        steps[::2], steps[1::2] = log_odds, (np.diff(positions) - 1) * self.background
        return [
            Segment(
                int(positions[start // 2]), int(positions[(end - 1) // 2]) + 1, score
            )
            for start, end, score in find_maximal_segments(steps.tolist())
        ]

    def _entries(self, words: TokenizedTexts) -> np.ndarray:
        """Look up each word's index in ``log_odds``, falling back to its stem and then to -1."""
        keys = (words.hashes.values, words.beginnings(_STEM_BYTES))
        vocab = pa.array(self.words)
        return (
            pc.coalesce(*(pc.index_in(key, vocab) for key in keys))
            .fill_null(-1)
            .to_numpy()
        )

    def score(self, texts: pa.Array) -> ColumnBatch:
        words = _tokenize(texts)
        vocab_indices = self._entries(words)
        hit_positions = np.flatnonzero(vocab_indices >= 0)
        hits = RaggedArray(
            hit_positions, np.searchsorted(hit_positions, words.hashes.bounds)
        )
        evidence = np.zeros(len(texts))
        passages = [[] for _ in range(len(texts))]
        for i in np.flatnonzero(hits.sizes):
            start, end = words.hashes.bounds[i : i + 2]
            segments = self.segments(
                hits[i] - start, self.log_odds[vocab_indices[hits[i]]]
            )
            if not segments:
                continue
            baseline = math.log(self.hit_rate * (end - start))
            scored = [
                (segment, _gumbel_p_value(segment.score - baseline))
                for segment in segments
            ]
            significant = [
                (segment, p) for segment, p in scored if p <= self.max_p_value
            ]
            excess_scores = sorted(
                (segment.score - baseline for segment in segments), reverse=True
            )
            evidence[i] = _compute_evidence(excess_scores[: max(1, len(significant))])
            spans = words.character_spans(
                i, [segment[:2] for segment, _ in significant]
            )
            passages[i] = [
                (*span, segment.score, p)
                for span, (segment, p) in zip(spans, significant)
            ]
        score = _logistic(self.curve[0] + self.curve[1] * np.log1p(evidence))
        predicted = (score >= 0.5).astype(np.int32)
        return {
            "score": score,
            "predicted": predicted,
            "evidence": evidence,
            "passages": passages,
        }


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase Unicode alphanumeric words, preserving code point offsets."""
    normalized = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    return split_words(pc.utf8_lower(normalized), ALPHANUMERIC_TABLE)


def _logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _gumbel_p_value(excess_score: float) -> float:
    """Return the Gumbel tail probability of scoring ``excess_score`` above ``ln(K n)``."""
    return -math.expm1(-math.exp(-excess_score))


def _compute_evidence(excess_scores: list[float]) -> float:
    """Return ``-ln p`` for the top segment, or for a top-k sum if that is more significant."""
    best = excess_scores[0]
    evidence = best if best > 30 else -math.log(_gumbel_p_value(best))
    for count, total in enumerate(accumulate(excess_scores), 1):
        if count > 1 and total > count:
            log_factorials = math.lgamma(count + 1) + math.lgamma(count)
            evidence = max(
                evidence, total - (count - 1) * math.log(total) + log_factorials
            )
    return max(0.0, evidence)


def _compute_near_duplicate_keys(texts: pa.Array) -> ColumnBatch:
    signatures = superminhash.compute_signatures(
        build_shingle_sets(split_words(texts, ALPHANUMERIC_TABLE).hashes, 2)
    )
    return {
        "copy_keys": list(
            superminhash.compute_band_keys(signatures, bands=8, slots_per_band=4)
        )
    }


def _build_weighted_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled texts and add a ``weight`` that sums to about 1 per near-duplicate cluster.

    Each broadcast table has at most a few rows per example.
    """
    sampled = labels.orderBy(xxhash64("id"), "id").limit(max_examples)
    examples = (
        texts.join(broadcast(sampled), "id").repartition("id").dropDuplicates(["id"])
    )
    examples = with_text_results(
        examples, "text", _compute_near_duplicate_keys, "copy_keys array<long>"
    )
    examples = materialize(examples, "toxicity-examples")
    band_keys = examples.select("id", "toxic", explode("copy_keys").alias("key"))
    duplicate_keys = band_keys.groupBy("key", "toxic").count().filter(col("count") > 1)
    weights = (
        band_keys.join(broadcast(duplicate_keys), ["key", "toxic"])
        .groupBy("id")
        .agg((1 / F.max("count")).alias("weight"))
    )
    weighted = examples.join(
        broadcast(materialize(weights, "example-weights")), "id", "left"
    )
    return weighted.select(
        "text", "toxic", coalesce("weight", lit(1.0)).alias("weight")
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    for batch in batches:
        for chunk in iter_chunks(batch["text"], 2 * CHUNK_BYTES):
            rows = batch[chunk]
            tokenized = _tokenize(rows["text"])
            words, term_freq = tokenized.hashes.distinct()
            distinct, inverse = np.unique(words.values, return_inverse=True)
            weight = np.repeat(rows["weight"].to_numpy(), words.sizes)
            toxic = weight * np.repeat(
                rows["toxic"].to_numpy(zero_copy_only=False), words.sizes
            )
            counts = (
                toxic * term_freq,
                (weight - toxic) * term_freq,
                toxic,
                weight - toxic,
            )
            sums = {
                name: np.bincount(inverse, values)
                for name, values in zip(_COUNT_COLUMNS, counts)
            }
            first_indices = pc.index_in(
                distinct, pa.array(tokenized.hashes.values)
            ).to_numpy()
            stems = tokenized.beginnings(_STEM_BYTES)[first_indices]
            yield {
                "word": distinct.view(np.int64),
                "stem": stems.view(np.int64),
                **sums,
            }


def _g_statistic(toxic_rate: float) -> Column:
    """Return the G statistic of a word's per-class document counts against the base rate."""
    doc_freq = col("toxic_texts") + col("clean_texts")
    terms = (
        when(col(name) > 0, col(name) * log(col(name) / (doc_freq * rate))).otherwise(0)
        for name, rate in (("toxic_texts", toxic_rate), ("clean_texts", 1 - toxic_rate))
    )
    return 2 * sum(terms)


def _fit_word_log_odds(
    examples: DataFrame,
    prior: float,
    min_g_stat: float,
    max_words: int,
    max_p_value: float,
) -> ToxicityModel:
    sums = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    schema = ", ".join(
        ["word long", "stem long", *(f"{name} double" for name in _COUNT_COLUMNS)]
    )
    counts = (
        map_batches(examples, _count_words, schema).groupBy("word", "stem").agg(*sums)
    )
    counts = materialize(counts, "word-counts")
    total = counts.agg(*sums).first()
    if not total.toxic_uses or not total.clean_uses:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), 0.0, 0.0, max_p_value)

    g_stat = _g_statistic(total.toxic_texts / (total.toxic_texts + total.clean_texts))
    stems = (
        counts.filter(g_stat < min_g_stat).groupBy(col("stem").alias("word")).agg(*sums)
    )
    vocab = counts.drop("stem").unionByName(stems).filter(g_stat >= min_g_stat)
    vocab = vocab.orderBy(g_stat.desc(), "word").limit(max_words).toArrow()

    def estimate_word_probs(name: str) -> np.ndarray:
        """Return posterior means for the vocabulary, then one for all other words combined."""
        term_freq = vocab[name].to_numpy()
        pseudo_count = prior * total[name] / (total.toxic_uses + total.clean_uses)
        smoothed = (
            np.append(term_freq, max(total[name] - term_freq.sum(), 0)) + pseudo_count
        )
        return smoothed / smoothed.sum()

    toxic_probs = estimate_word_probs("toxic_uses")
    *log_odds, background = np.log(toxic_probs / estimate_word_probs("clean_uses"))
    return ToxicityModel(
        words=vocab["word"].to_numpy().view(np.uint64),
        log_odds=np.array(log_odds),
        background=min(float(background), 0.0),
        hit_rate=float(toxic_probs[:-1][np.array(log_odds) > 0].sum()),
        max_p_value=max_p_value,
    )


def _fit_calibration_curve(scored: DataFrame) -> tuple[float, float]:
    """Fit a logistic regression on binned evidence, weakly regularized towards the prior."""
    bins = (
        scored.groupBy(F.round(log1p("evidence"), 2), "toxic")
        .agg(F.sum("weight"))
        .collect()
    )
    log_evidence, toxic, weight = np.array(sorted(bins), dtype=float).reshape(-1, 3).T
    design = np.stack([np.ones_like(log_evidence), log_evidence], axis=1)
    coef = _CALIBRATION_PRIOR.copy()
    for _ in range(200):
        fitted = _logistic(design @ coef)
        prior_gradient = _CALIBRATION_PRIOR_WEIGHT * (_CALIBRATION_PRIOR - coef)
        gradient = design.T @ (weight * (toxic - fitted)) + prior_gradient
        hessian = (design.T * weight * fitted * (1 - fitted)) @ design
        step = np.linalg.solve(
            hessian + _CALIBRATION_PRIOR_WEIGHT * np.eye(2), gradient
        )
        coef += step / max(1.0, 2 * np.abs(step).max())
    return float(coef[0]), float(coef[1])


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    prior: float = 1.0,
    min_g_stat: float = 15.0,
    max_words: int = 100_000,
    max_p_value: float = 0.05,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit a model on a hash-based sample of at most ``max_examples`` labelled documents.

    A word or stem is informative if the G statistic of its toxic and clean document counts is at
    least ``min_g_stat``; the model keeps the top ``max_words``. ``prior`` is the Dirichlet
    pseudo-count per word, split between the two classes in proportion to their size.

    Null labels and labels with no matching document are ignored. Examples are deduplicated by id,
    and an id is toxic if any of its labels is non-zero. If either class has no words, the
    vocabulary is empty and all documents get the same score, biased towards the observed labels.
    With no labels, that score is 0.018.
    """
    doc_id = col(id_column).alias("id")
    texts = documents.select(doc_id, text_or_empty(text_column).alias("text"))
    doc_labels = labels.select(
        doc_id, col(label_column).cast("boolean").alias("toxic")
    ).dropna()
    doc_labels = doc_labels.groupBy("id").agg(F.max("toxic").alias("toxic"))
    examples = _build_weighted_examples(texts, doc_labels, max_examples)
    model = _fit_word_log_odds(examples, prior, min_g_stat, max_words, max_p_value)
    return replace(model, curve=_fit_calibration_curve(with_toxicity(examples, model)))


def with_toxicity(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score``, ``predicted``, ``evidence`` and ``passages`` columns to ``documents``.

    ``score`` is the probability that the text is toxic, and ``predicted`` is 1 if it is at least
    0.5. ``evidence`` is ``-ln p`` under the null hypothesis that the text is clean. ``passages``
    lists all significant segments as end-exclusive code point offsets. Each row is scored
    independently, using only its full text; null or empty text has zero evidence. Existing columns
    with these names are overwritten.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(model)
    return with_text_results(
        documents, text_column, lambda texts: model_bc.value.score(texts), _SCORE_SCHEMA
    )
