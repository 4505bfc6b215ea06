"""Extract the main text of web pages using maximum subsequence segmentation.

Words score positive and tags negative, so the article is the highest-scoring token span, which one
linear scan finds (Pasternack and Roth, 2009). Token weights depend on the probability that similar
tokens are content, learnt from labelled pages: a word adds that probability, and a tag is penalised
in proportion to its complement. Markup that identifies content boosts the tokens inside it; the
surrounding text is weighted as it would be on a page without such markup.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import groupby, product
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, pmod, xxhash64

from thermotide.llm.html_tokens import (
    BLOCK_TAGS,
    FURNITURE,
    INLINE_TAGS,
    LINK_WORDS,
    MARKED,
    OTHER_TAG,
    REMARK,
    UNMARKED,
    WORDS,
    Token,
    read_tokens,
)
from thermotide.llm.segments import find_best_segment, find_maximal_segments
from thermotide.llm.tasks import text_or_empty, with_text_results
from thermotide.operators.tiles import ColumnBatch, map_batches

# A token's zone and kind.
Feature = tuple[str, str]

_FEATURES = list(
    product(
        (MARKED, REMARK, UNMARKED),
        (WORDS, LINK_WORDS, FURNITURE, OTHER_TAG, *BLOCK_TAGS, *INLINE_TAGS),
    )
)
_PROSE_TAGS = frozenset(
    "blockquote br h1 h2 h3 h4 h5 h6 p pre".split()
) | INLINE_TAGS - {"a"}


def _prior_probability(zone: str, kind: str) -> float:
    """Return the prior probability that a token is content."""
    if zone != UNMARKED:
        return 0.998 if zone == MARKED else 0.001
    return 0.95 if kind == WORDS or kind in _PROSE_TAGS else 0.2


@dataclass(frozen=True)
class ContentModel:
    """Token scoring model built from the (content, total) labelled token counts of each feature.

    A tag that is never content offsets ``tag_cost`` words that always are. Probabilities are
    smoothed towards the prior with a pseudocount of ``prior_tokens``, so an untrained model works
    too.
    """

    counts: Mapping[Feature, tuple[int, int]] = field(default_factory=dict)
    tag_cost: float = 3.25
    prior_tokens: float = 20.0

    @cached_property
    def weights(self) -> dict[Feature, float]:
        weights = {}
        for zone, kind in _FEATURES:
            n_content, n_total = self.counts.get((zone, kind), (0, 0))
            prior_count = self.prior_tokens * _prior_probability(zone, kind)
            probability = (n_content + prior_count) / (n_total + self.prior_tokens)
            is_text = kind in (WORDS, LINK_WORDS)
            weights[zone, kind] = (
                probability if is_text else -self.tag_cost * (1 - probability)
            )
        return weights

    def main_text(self, page: str) -> str:
        """Return the text blocks that overlap the page's highest-scoring segment, one per line.

        Lower-scoring segments are included if they contain words marked as content, such as a
        title far above the article body.
        """
        return self._text_of(read_tokens(page))

    def _text_of(self, tokens: list[Token]) -> str:
        weights = self.weights
        scores = [weights[token[:2]] * _token_weight(token) for token in tokens]
        best = find_best_segment(scores)
        if best.start == best.end:
            return ""
        selected = [best]
        if _has_marked_words(tokens[: best.start] + tokens[best.end :]):
            candidates = find_maximal_segments(scores)
            selected += [
                seg
                for seg in candidates
                if _has_marked_words(tokens[seg.start : seg.end])
            ]
        blocks = set()
        for start, end, _ in selected:
            blocks.update(range(tokens[start].block, tokens[end - 1].block + 1))
        return "\n".join(
            _text_by_block(token for token in tokens if token.block in blocks).values()
        )


def _has_marked_words(tokens: Iterable[Token]) -> bool:
    return any(token.words and token.zone == MARKED for token in tokens)


def _token_weight(token: Token) -> int:
    return token.words if token.kind in (WORDS, LINK_WORDS) else 1


def _text_by_block(tokens: Iterable[Token]) -> dict[int, str]:
    """Return the text of each non-empty block, with whitespace collapsed to single spaces."""
    blocks = groupby(filter(attrgetter("text"), tokens), attrgetter("block"))
    block_words = (
        (block, "".join(token.text for token in run).split()) for block, run in blocks
    )
    return {block: " ".join(words) for block, words in block_words if words}


def _find_labelled_region(tokens: list[Token], main_text: str) -> range:
    """Find the token range of ``main_text`` by aligning its lines with the page's blocks."""
    expected = {" ".join(line.split()) for line in main_text.split("\n")}
    lines = _text_by_block(tokens)
    start, end, _ = find_best_segment(
        len(x) if x in expected else -len(x) for x in lines.values()
    )
    if start == end:
        return range(0)
    blocks = list(lines)
    content_indices = [
        i
        for i, token in enumerate(tokens)
        if blocks[start] <= token.block <= blocks[end - 1]
    ]

    def is_wrapper_token(index: int) -> bool:
        return (
            0 <= index < len(tokens)
            and tokens[index].zone == MARKED
            and not tokens[index].words
        )

    # Include the tag that ends the last block, and any markup that only wraps the content.
    first = content_indices[0]
    last = content_indices[-1] + 1
    while is_wrapper_token(first - 1):
        first -= 1
    while is_wrapper_token(last + 1):
        last += 1
    return range(first, last + 1)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    content_counts = Counter()
    total_counts = Counter()
    for batch in batches:
        for page, main_text in zip(*batch.columns):
            tokens = read_tokens(page.as_py())
            region = _find_labelled_region(tokens, main_text.as_py())
            for index, token in enumerate(tokens):
                # Also count each token as unmarked, to generalise to pages without content markup.
                for feature in {token[:2], (UNMARKED, token.kind)}:
                    total_counts[feature] += _token_weight(token)
                    content_counts[feature] += _token_weight(token) * (index in region)
    yield {
        "zone": [zone for zone, _ in total_counts],
        "kind": [kind for _, kind in total_counts],
        "content": [content_counts[feature] for feature in total_counts],
        "seen": list(total_counts.values()),
    }


def fit_content_model(
    labelled: DataFrame, html_column: str = "html", text_column: str = "text"
) -> ContentModel:
    """Fit a content model on pages labelled with their main text, one block per line.

    Rows with a null page or text are ignored, and empty input returns the prior model. Each task
    emits one row per feature, a few hundred at most.
    """
    train = labelled.filter(isnotnull(text_column)).select(
        text_or_empty(html_column).alias("html"),
        text_or_empty(text_column).alias("text"),
    )
    counts = map_batches(
        train, _count_tokens, "zone string, kind string, content long, seen long"
    )
    totals = (
        counts.groupBy("zone", "kind").agg(F.sum("content"), F.sum("seen")).collect()
    )
    return ContentModel(
        {(zone, kind): (content, total) for zone, kind, content, total in totals}
    )


def _extract_marked_texts(pages: pa.Array) -> ColumnBatch:
    prior = ContentModel()
    tokenized = map(read_tokens, pages.to_pylist())
    return {
        "text": [
            prior._text_of(page) if _has_marked_words(page) else ""
            for page in tokenized
        ]
    }


def self_labelled_pages(
    pages: DataFrame,
    sample_pages: int = 5_000,
    id_column: str = "page_id",
    html_column: str = "html",
) -> DataFrame:
    """Return ``html`` and ``text`` for sampled pages with content markup, such as ``<article>``.

    These serve as pseudo-labelled training data when no manual labels exist. The prior model
    extracts the text, so unmarked parts of the article are not mislabelled as boilerplate. About
    ``sample_pages`` pages are sampled by a hash of their id.
    """
    sample = pages.filter(
        pmod(xxhash64(id_column), lit(pages.count() or 1)) < sample_pages
    )
    sample = sample.select(col(html_column).alias("html"))
    return with_text_results(
        sample, "html", _extract_marked_texts, "text string"
    ).filter("text != ''")


def with_main_text(
    pages: DataFrame, model: ContentModel, html_column: str = "html"
) -> DataFrame:
    """Add each page's main ``text`` and its length in code points, ``n_chars``, without a shuffle.

    Menus, page headers, footers, sidebars, notices, adverts, forms and reader comments are removed,
    even inside the article. Character references are decoded, whitespace within a block is
    collapsed to single spaces, and blocks are joined with newlines; ``<br>`` ends a block.

    Pages are parsed in full regardless of size or nesting depth. Null pages and pages without
    content produce an empty string. If two segments tie, the first is used. Rows are processed
    independently, existing ``text`` and ``n_chars`` columns are overwritten, and empty input
    produces empty output.
    """

    def extract_texts(html_pages: pa.Array) -> ColumnBatch:
        texts = [model.main_text(page) for page in html_pages.to_pylist()]
        return {"text": texts, "n_chars": [len(text) for text in texts]}

    return with_text_results(
        pages, html_column, extract_texts, "text string, n_chars long"
    )
