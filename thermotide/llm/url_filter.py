"""Allow or block URLs using a small set of host and path rules and a blocklist of any size.

Canonical blocklist URLs are loaded into a blocked Bloom filter, which rules out most rows without a
shuffle. Only candidate matches are shuffled into an exact hash join that removes false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    translate,
    url_decode,
    when,
)

from thermotide.functions.columns import evaluate_once
from thermotide.llm.bloom import MAX_FILTER_BYTES, bloom_filter_join
from thermotide.llm.rows import unwrap_rows, wrap_rows
from thermotide.llm.tasks import text_or_empty
from thermotide.sources.files import materialize

ALLOW, BLOCK = "allow", "block"

# Query parameters used only for referral tracking.
_TRACKING_PARAM_PATTERN = (
    r"(?i)^(?:utm_[a-z]+|ref|fbclid|gclid|msclkid|mc_cid|mc_eid)(?:=|\z)"
)
# Matches a percent sign unless it encodes an unreserved character (a letter, digit or "-._~").
_PRESERVED_ESCAPE_PATTERN = r"(?i)%(?![46][1-9a-f]|[57][0-9a]|3[0-9]|2[de]|5f|7e)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for the ``path`` prefix on ``host`` and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host.lower() + self.path

    def fits(self, host: Column, path: Column) -> Column:
        rule_host = self.host.lower()
        return ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(
            self.path
        )


def _parse_url(url: Column) -> Column:
    """Parse a URL into host (ASCII-lowercased), path and query. All are empty without ``://``."""
    host, path, query = (
        regexp_extract(url, r"://([^/?#]*)([^?#]*)\??([^#]*)", group)
        for group in (1, 2, 3)
    )
    host = translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    return struct(host.alias("host"), path.alias("path"), query.alias("query"))


def _decode_unreserved(text: Column) -> Column:
    escaped = replace(
        regexp_replace(text, _PRESERVED_ESCAPE_PATTERN, "%25"), lit("+"), lit("%2B")
    )
    return when(text.contains("%"), url_decode(escaped)).otherwise(text)


def _resolve_path_segment(segments: Column, segment: Column) -> Column:
    parent = F.slice(segments, 1, greatest(size(segments) - 1, lit(0)))
    return when(segment == "..", parent).otherwise(array_append(segments, segment))


def _build_canonical_url(parts: Column) -> Column:
    host = regexp_replace(
        parts["host"], r"(?s)^(?:.*@)?(?:www\.)?|\.?(?::(?:80|443)?)?\z", ""
    )
    segments = array_remove(
        array_remove(split(_decode_unreserved(parts["path"]), "/"), ""), "."
    )
    resolved = aggregate(segments, array().cast("array<string>"), _resolve_path_segment)
    path = array_join(
        when(array_contains(segments, ".."), resolved).otherwise(segments), "/"
    )
    params = split(_decode_unreserved(parts["query"]), "&")
    filtered_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN)
    )
    query = nullif(array_join(sort_array(filtered_params), "&"), lit(""))
    return when(
        parts["host"] != "", concat_ws("?", concat(host, lit("/"), path), query)
    )


def _with_canonical_url(rows: DataFrame, url_column: str) -> DataFrame:
    parsed = wrap_rows(rows, parts=evaluate_once(_parse_url(text_or_empty(url_column))))
    return parsed.withColumn(
        "canonical_url", evaluate_once(_build_canonical_url(col("parts")))
    )


def _match_longest_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    matched_rule = when(
        lit(False), lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in ranked:
        rule_struct = struct(
            lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")
        )
        matched_rule = matched_rule.when(rule.fits(host, path), rule_struct)
    return matched_rule


def with_url_verdicts(
    rows: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    url_column: str = "url",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, ``canonical_url``, ``listed``, ``rule`` and ``verdict`` columns.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, and the path from
    there to the next ``?`` or ``#``. The longest matching rule applies, and block rules win ties.
    If no rule matches, a URL is blocked when it is ``listed``, meaning its canonical form matches
    that of a ``url`` in ``blocklist``. Canonicalization removes the scheme, userinfo, ``www.``,
    default port, fragment, tracking parameters, unnecessary percent-encoding, dot segments and
    extra slashes, and sorts the query parameters. Results are exact for any ``max_filter_bytes``;
    a smaller Bloom filter only sends more rows to the join.

    A URL that is null or has no ``://`` gets an empty host and path and a null canonical form. It
    is allowed, and is ignored as a blocklist entry. The blocklist is deduplicated; duplicate input
    rows are preserved. Existing columns with these six names are overwritten. Empty input produces
    an empty result.
    """
    blocked_urls = (
        _with_canonical_url(blocklist, "url")
        .select("canonical_url")
        .dropna()
        .distinct()
    )
    blocked_urls = materialize(
        blocked_urls.withColumn("listed", lit(True)), "blocklist"
    )
    parsed = _with_canonical_url(rows, url_column)
    joined = bloom_filter_join(
        parsed, blocked_urls, "canonical_url", "left", max_filter_bytes
    )

    host = col("parts.host")
    path = col("parts.path")
    is_listed = isnotnull("listed")
    rule = _match_longest_rule(rules, host, path)
    new_columns = {
        "host": host,
        "path": path,
        "canonical_url": col("canonical_url"),
        "listed": is_listed,
        "rule": rule["name"],
        "verdict": coalesce(rule["verdict"], when(is_listed, BLOCK).otherwise(ALLOW)),
    }
    return unwrap_rows(joined, new_columns)
