"""Tests for URL filtering with blocklists and rules. The URLs are synthetic."""

import pytest

from tests.building import collect_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import make_df_with_ids, table
from thermotide.llm.url_filter import ALLOW, BLOCK, UrlRule, with_url_verdicts

URLS_SCHEMA = "page_id long, url string"


def collect_url_verdicts(
    spark, urls, blocked_urls=(), rules=(), columns=("verdict",), **options
):
    pages_df, blocklist_df = (
        make_df_with_ids(spark, values, URLS_SCHEMA) for values in (urls, blocked_urls)
    )
    result_df = with_url_verdicts(pages_df, blocklist_df, rules, **options)
    return [row[1:] for row in collect_sorted_rows(result_df, "page_id", *columns)]


def test_blocklist_matches_only_equivalent_normalized_urls(spark):
    equivalent_urls = [
        "HTTPS://WWW.Bad.Example:443/a/b/?y=2&x=1#top",
        "http://me:pw@bad.example./a//c/.././b?utm_source=feed&x=1&&y=2&ref=z",
        "ftp://bad.example/../%61/%62?%78=1&y=%32",
    ]
    other_urls = [
        "http://bad.example/a/B?x=1&y=2",
        "http://bad.example/a%2Fb?x=1&y=2",
        "http://bad.example:8080/a/b?x=1&y=2",
        "http://m.bad.example/a/b?x=1&y=2",
        "http://bad.example/a/b?x=1",
        "http://bad.example/100%+%zz%ff",
    ]
    verdicts = collect_url_verdicts(
        spark, equivalent_urls + other_urls, ["http://bad.example/a/b?x=1&y=2"] * 2
    )
    assert verdicts == [(BLOCK,)] * len(equivalent_urls) + [(ALLOW,)] * len(other_urls)


@pytest.mark.parametrize("filter_bytes", [64, 1 << 20])
def test_bloom_filter_false_positives_are_not_blocked(spark, filter_bytes):
    urls = [f"http://site.example/{i * (i % 3 > 0)}" for i in range(3000)]
    blocked_urls = set(urls[::7])
    verdicts = collect_url_verdicts(
        spark, urls, blocked_urls, max_filter_bytes=filter_bytes
    )
    assert verdicts == [(BLOCK if url in blocked_urls else ALLOW,) for url in urls]


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    rules = [UrlRule(ALLOW, "test"), UrlRule(BLOCK, "a.test", "/en/")]
    rules += [
        UrlRule(ALLOW, "www.a.test", "/en/"),
        UrlRule(ALLOW, "tie"),
        UrlRule(BLOCK, "tie"),
    ]
    expected = {
        "http://A.test/en/1?q=/x": ("a.test", "/en/1", "a.test/en/", BLOCK),
        "x://É.www.a.test/en/#f": ("É.www.a.test", "/en/", "www.a.test/en/", ALLOW),
        "http://aa.test/en/": ("aa.test", "/en/", "test/", ALLOW),
        "http://a.test/EN/": ("a.test", "/EN/", "test/", ALLOW),
        "http://a.test?to=http://tie/": ("a.test", "", None, BLOCK),
        "http://a.test:80/en/": ("a.test:80", "/en/", None, BLOCK),
        "://tie/\n": ("tie", "/\n", "tie/", BLOCK),
        "a.test/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    actual = collect_url_verdicts(
        spark, expected, expected, rules, ("host", "path", "rule", "verdict")
    )
    assert actual == list(expected.values())


def test_handles_long_urls_duplicate_rows_and_conflicting_columns(spark):
    long_url = "http://a.example/" + "segment/" * 5_000 + "x" * 500_000
    pages_df = table(
        spark, URLS_SCHEMA, [(1, long_url), (1, long_url), (None, long_url + "y")]
    )
    result_df = with_url_verdicts(
        corpus.with_conflicting_columns(pages_df, "host", "listed"),
        pages_df.filter("page_id = 1"),
    )
    assert collect_sorted_rows(result_df, "page_id", "listed") == [
        (1, True),
        (1, True),
        (None, False),
    ]
    corpus.assert_conflicting_columns_preserved(result_df)


def test_handles_empty_input_and_empty_blocklist(spark):
    assert collect_url_verdicts(spark, [], ["http://a.example/"]) == []
    assert collect_url_verdicts(spark, ["http://a.example/"]) == [(ALLOW,)]
