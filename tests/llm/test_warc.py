"""Tests for WARC serialization and write/read round trips. The pages are synthetic."""

import base64
import gzip
import hashlib
import random
import zlib
from datetime import UTC, datetime
from functools import partial

import pytest

from tests.building import collect_sorted_rows, session_conf
from tests.llm.corpus import table, with_conflicting_columns
from thermotide.llm import warc
from thermotide.llm.bloom import BlockedBloomFilter
from thermotide.llm.warc import read_archives, resolve_revisits, write_archives

PAGES_SCHEMA = "page_id long, url string, html string"


def read_gzip_members(archive_dir):
    """Yield the decompressed gzip members of every archive in the directory."""
    for archive in archive_dir.glob("*.warc.gz"):
        remaining = archive.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            yield decompressor.decompress(remaining)
            assert decompressor.eof
            remaining = decompressor.unused_data


def sha1_base32(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def round_trip(pages_df, archive_dir, **options):
    write_archives(pages_df, str(archive_dir), **options)
    return resolve_revisits(read_archives(pages_df.sparkSession, str(archive_dir)))


@pytest.mark.parametrize("least", [0, 6])
def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, tmp_path, least):
    edge_case_html = "é\0\N{CYCLONE}\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    htmls = [
        None,
        "",
        "short",
        "short",
        edge_case_html,
        edge_case_html,
        edge_case_html + " ",
    ]
    htmls += [f"<p>page {i * (i % 3 > 0)}</p>" for i in range(200)]
    rows = [
        (page_id, f"http://site.example/{page_id}", html)
        for page_id, html in enumerate(htmls)
    ][::-1]
    pages_df = with_conflicting_columns(table(spark, PAGES_SCHEMA, rows), "original")
    result_df = round_trip(
        pages_df, tmp_path / "a", min_revisit_bytes=least, records_per_archive=50
    )

    payloads = [(html or "").encode() for html in htmls]
    expected = []
    for page_id, payload in enumerate(payloads):
        first_id = payloads.index(payload)
        type_and_ref = (
            ("revisit", first_id)
            if first_id < page_id and len(payload) >= least
            else ("response", None)
        )
        expected.append(
            (page_id, payload, len(payload), sha1_base32(payload), *type_and_ref)
        )
    columns = (
        "page_id",
        "payload",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    assert collect_sorted_rows(result_df, *columns) == expected
    members = list(read_gzip_members(tmp_path / "a"))
    assert (
        len(members) == len(rows)
        and sum(b"<p>page 0<" in member for member in members) == 1
    )


def test_revisit_headers_are_valid_and_reference_original_response(spark, tmp_path):
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        [(1, "http://a.example/x y\r\nEvil: 1", "same"), (2, None, "same")],
    )
    write_archives(
        pages_df, str(tmp_path / "a"), captured_at=datetime(2024, 3, 1, tzinfo=UTC)
    )
    headers_by_type = {}
    for member in read_gzip_members(tmp_path / "a"):
        header_bytes, _, body = member.partition(b"\r\n\r\n")
        version, *lines = header_bytes.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        block = body[: int(headers["Content-Length"])]
        assert (version, body[len(block) :]) == ("WARC/1.1", b"\r\n\r\n")
        assert headers["WARC-Block-Digest"] == f"sha1:{sha1_base32(block)}"
        assert headers["WARC-Payload-Digest"] == f"sha1:{sha1_base32(b'same')}"
        headers_by_type[headers["WARC-Type"]] = headers
    response = headers_by_type["response"]
    revisit = headers_by_type["revisit"]
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert (
        revisit["WARC-Refers-To-Date"]
        == response["WARC-Date"]
        == "2024-03-01T00:00:00Z"
    )
    assert (
        revisit["WARC-Refers-To-Target-URI"] == "http://a.example/x%20y%0D%0AEvil:%201"
    )
    assert revisit["WARC-Target-URI"] == "urn:page:2"


def test_handles_large_pages_duplicate_rows_and_null_ids(spark, tmp_path):
    rows = [
        (1, "u", "x" * (17 << 20)),
        (2, "u", "a"),
        (2, "u", "a"),
        (None, "u", "a"),
        (None, "u", "b"),
    ]
    result_df = round_trip(table(spark, PAGES_SCHEMA, rows), tmp_path / "a")
    assert collect_sorted_rows(
        result_df, "page_id", "payload_bytes", "record_type", "refers_to"
    ) == [
        (1, 17 << 20, "response", None),
        *[(2, 1, "response", None)] * 2,
        (None, 1, "response", None),
        (None, 1, "revisit", 2),
    ]


def test_bloom_filter_false_positives_are_written_as_responses(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        warc, "BlockedBloomFilter", partial(BlockedBloomFilter, max_bytes=64)
    )
    rows = [
        (page_id, "u", f"page {page_id}" if page_id % 3 == 0 else "same")
        for page_id in range(300)
    ]
    result_df = round_trip(table(spark, PAGES_SCHEMA, rows), tmp_path / "a")
    assert collect_sorted_rows(result_df, "page_id", "payload", "refers_to") == [
        (page_id, html.encode(), 1 if html == "same" and page_id > 1 else None)
        for page_id, _, html in rows
    ]


def test_handles_skewed_payloads_and_archives_over_binary_file_limit(
    spark, tmp_path, as_if_huge
):
    rng = random.Random(0)
    payloads = [
        rng.randbytes(3_000) + b"\r" if page_id % 3 else b"\r\r\xff"
        for page_id in range(90)
    ]
    rows = [(page_id, "u", payload) for page_id, payload in enumerate(payloads)]
    pages_df = table(spark, "page_id long, url string, html binary", rows)
    low_limits_conf = {
        "spark.sql.sources.binaryFile.maxLength": "1000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_conf(spark, low_limits_conf):
        actual = collect_sorted_rows(
            round_trip(pages_df, tmp_path / "a"), "page_id", "payload"
        )
    assert actual == list(enumerate(payloads))


def test_reads_uncompressed_and_gzipped_archives_identically(spark, tmp_path):
    write_archives(
        table(spark, PAGES_SCHEMA, [(1, "u", "a\r"), (2, "v", "b")]),
        str(tmp_path / "a"),
    )
    (tmp_path / "plain.warc").write_bytes(b"".join(read_gzip_members(tmp_path / "a")))
    actual = collect_sorted_rows(
        read_archives(spark, str(tmp_path)), "page_id", "payload"
    )
    assert actual == [(1, b"a\r")] * 2 + [(2, b"b")] * 2


def test_merging_crawls_deduplicates_payloads(spark, tmp_path):
    for name, rows in {
        "one": [(1, "u", "a"), (2, "v", "a")],
        "two": [(3, "w", "a")],
    }.items():
        write_archives(
            table(spark, PAGES_SCHEMA, rows), str(tmp_path / "crawls" / name)
        )
    crawls_df = resolve_revisits(read_archives(spark, str(tmp_path / "crawls")))
    merged_df = round_trip(crawls_df, tmp_path / "merged", payload_column="payload")
    assert collect_sorted_rows(merged_df, "url", "refers_to") == [
        ("u", None),
        ("v", 1),
        ("w", 1),
    ]


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda data: data.replace(b"hello", b"jello"), "damaged"),
        (lambda data: data[:-7], "ends within"),
    ],
)
def test_corrupt_archive_raises(spark, tmp_path, damage, complaint):
    write_archives(table(spark, PAGES_SCHEMA, [(1, "u", "hello")]), str(tmp_path / "a"))
    # Deliberately corrupt a copy of the archive.
    corrupt_path = tmp_path / "broken.warc.gz"
    corrupt_path.write_bytes(
        gzip.compress(damage(b"".join(read_gzip_members(tmp_path / "a"))))
    )
    with pytest.raises(Exception, match=complaint):
        read_archives(spark, str(corrupt_path)).collect()


def test_empty_input_returns_no_records(spark, tmp_path):
    assert round_trip(table(spark, PAGES_SCHEMA), tmp_path / "a").collect() == []
