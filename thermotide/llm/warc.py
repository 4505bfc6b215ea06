"""Read and write web pages as WARC archives with deduplicated payloads.

Only headers are grouped by payload digest, with partial aggregation before the shuffle, so even a
payload shared by a third of all pages shuffles one row per task. Revisit records are built from
headers alone, and responses are written from their input partitions.
"""

from __future__ import annotations

import gzip
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    sha1,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from thermotide.llm import warc_format
from thermotide.llm.bloom import BlockedBloomFilter, bloom_filter_join
from thermotide.llm.tasks import CHUNK_BYTES, iter_chunks, text_or_empty
from thermotide.operators.lookup import salted_join
from thermotide.operators.tiles import ColumnBatch, map_batches
from thermotide.sources.files import Folder, materialize

RESPONSE, REVISIT = "response", "revisit"

# WARC extension field that stores the page id.
_PAGE_ID = "WARC-Page-ID"
_RECORDS = """
    archive string, record_id string, record_type string, page_id long, url string, date string,
    refers_to_record string, payload_digest string, stored_bytes long, payload binary
"""
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_EMPTY_GZIP_MEMBER = gzip.compress(b"", mtime=0)
_SHA1_BYTES = 20
_BATCH_RECORDS = 10_000
# Line separator for reading gzipped archives as text. Every record header contains this byte.
_LINE_END = b"\r"


def _record_id_and_target(
    page_id: int | None, url: str, digest: str, date: str
) -> tuple[str, str]:
    """Derive a deterministic record id and target URI, so revisits need no response lookup."""
    target = (
        _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url) or f"urn:page:{page_id}"
    )
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {target} {digest} {date}').urn}>",
        target,
    )


def _build_record(page: dict, date: str) -> bytes:
    """Build a response from ``payload``, or a revisit from ``digest`` and ``original``."""
    payload = page["payload"]
    original = page["original"]
    if original:
        digest = warc_format.encode_base32(page["digest"][:_SHA1_BYTES])
        size = page["size"]
    else:
        digest = warc_format.sha1_base32(payload)
        size = len(payload)
    record_id, target = _record_id_and_target(page["id"], page["url"], digest, date)
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": target,
        _PAGE_ID: page["id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = warc_format.build_http_header(size)
    if not original:
        return warc_format.encode_record(fields, http_header + payload)
    original_id, original_target = _record_id_and_target(
        original["id"], original["url"], digest, date
    )
    fields |= {
        "WARC-Profile": warc_format.IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original_id,
        "WARC-Refers-To-Target-URI": original_target,
        "WARC-Refers-To-Date": date,
    }
    return warc_format.encode_record(fields, http_header)


def _gzip_for_text_writer(record: bytes, level: int) -> bytes:
    """Gzip a single record and strip the trailing zero byte, which the text writer restores.

    Spark's text writer commits files safely on every file system, but requires a line separator. A
    gzip member ends with the high byte of its uncompressed length, which is zero below 16 MiB.
    """
    member = gzip.compress(record, level, mtime=0)
    return (member + _EMPTY_GZIP_MEMBER if member[-1] else member)[:-1]


def _encode(
    batches: Iterator[pa.RecordBatch], date: str, level: int
) -> Iterator[ColumnBatch]:
    for batch in batches:
        for chunk in iter_chunks(batch["payload"]):
            pages = batch[chunk].to_pylist()
            yield {
                "line": [
                    _gzip_for_text_writer(_build_record(page, date), level)
                    for page in pages
                ]
            }


def _payload_digest() -> Column:
    """Hash the payload with both SHA-1 and xxHash64, since SHA-1 collisions can be crafted."""
    return concat(unhex(sha1("payload")), unhex(F.hex(xxhash64("payload"))))


def _build_headers(rows: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return ``id``, ``url``, ``digest`` and ``size`` per page, plus ``original`` for revisits."""
    headers = rows.select(
        "id", "url", _payload_digest().alias("digest"), length("payload").alias("size")
    )
    headers = materialize(headers, "headers")
    originals = (
        headers.filter(col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.min(when(isnotnull("id"), struct("id", "url"))).alias("original"),
            count("*").alias("copies"),
        )
        .filter(col("copies") > 1)
        .drop("copies")
    )
    joined = salted_join(
        headers, materialize(originals, "originals"), ["digest"], "left"
    )
    refers_to = when(~col("id").eqNullSafe(col("original.id")), col("original"))
    return materialize(joined.withColumn("original", refers_to), "resolved-headers")


def _select_responses(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Select the non-revisit rows while shuffling as few payloads as possible.

    A Bloom filter on revisit ids identifies nearly all of them. Its false positives are found from
    the headers, and only those are recovered with a join: about 0.1%, or more once the filter
    reaches its size limit.
    """
    is_revisit = isnotnull("original")
    maybe_revisit = BlockedBloomFilter(headers.filter(is_revisit), "id").might_contain(
        "id"
    )

    def build_join_key(digest: Column) -> Column:
        return concat_ws(" ", "id", F.hex(digest)).alias("key")

    false_positives = (
        headers.filter(~is_revisit & maybe_revisit)
        .select(build_join_key(col("digest")))
        .distinct()
    )
    candidates = rows.filter(maybe_revisit).select(
        "*", build_join_key(_payload_digest())
    )
    recovered = bloom_filter_join(
        candidates, materialize(false_positives, "held-back"), "key", "inner"
    )
    return rows.filter(~maybe_revisit).unionByName(recovered.drop("key"))


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    gzip_level: int = 4,
    records_per_archive: int = 50_000,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
) -> None:
    """Write one record per page, with generated headers, to ``.warc.gz`` files in a new directory.

    Payloads may be binary or text, which is stored as UTF-8; null is treated as empty. Identical
    payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest integer
    id is written as a response and the rest as revisits of it. Duplicate rows with that id are also
    responses, and pages with a null id become revisits if any duplicate has an id. A missing URL
    becomes ``urn:page:<id>``, and spaces and control characters in URLs are percent-encoded. Other
    columns are ignored. Empty input writes no records.
    """
    payload = col(payload_column)
    if pages.select(payload).dtypes[0][1] != "binary":
        payload = payload.cast("string").cast("binary")
    rows = pages.select(
        col(id_column).cast("long").alias("id"),
        text_or_empty(url_column).alias("url"),
        coalesce(payload, lit(b"")).alias("payload"),
    )
    headers = _build_headers(rows, min_revisit_bytes)
    revisits = headers.filter(isnotnull("original")).withColumn("payload", lit(b""))
    records = _select_responses(rows, headers).unionByName(
        revisits, allowMissingColumns=True
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    lines = map_batches(
        records, partial(_encode, date=date, level=gzip_level), "line binary"
    )
    writer = lines.select(col("line").cast("string")).write
    writer.option("maxRecordsPerFile", records_per_archive).text(
        path, "none", lineSep="\0"
    )
    folder = Folder(pages.sparkSession, path)
    for name in folder.names():
        if name.endswith(".txt"):
            folder.rename(name, f"{name.removesuffix('.txt')}.warc.gz")


def _parse_record(
    archive: str, fields: dict[str, str], block: bytes, with_payloads: bool
) -> tuple:
    """Convert a WARC record to a row in the ``_RECORDS`` schema, verifying response digests."""
    record_type = fields.get("warc-type")
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    digest = digest.upper() if algorithm.lower() == "sha1" else None
    payload = (
        warc_format.extract_http_payload(block) if record_type == RESPONSE else None
    )
    if payload is not None:
        expected_digest = digest
        digest = warc_format.sha1_base32(payload)
        if expected_digest not in (None, digest):
            raise ValueError(
                f"{archive}: the payload of {fields.get('warc-record-id')} is damaged"
            )
    page_id = fields.get(_PAGE_ID.lower())
    return (
        archive,
        fields.get("warc-record-id"),
        record_type,
        None if page_id is None else int(page_id),
        fields.get("warc-target-uri"),
        fields.get("warc-date"),
        fields.get("warc-refers-to"),
        digest,
        None if payload is None else len(payload),
        payload if with_payloads else None,
    )


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Reassemble lines into one ``(path, bytes)`` chunk per archive in each batch."""
    previous_path = None
    for batch in batches:
        paths = pc.run_end_encode(batch["path"])
        lines = batch["line"]
        lines_by_archive = pa.ListArray.from_arrays(
            [0, *paths.run_ends.to_pylist()], lines
        )
        chunks = pc.binary_join(lines_by_archive, pa.scalar(_LINE_END, lines.type))
        for path, chunk in zip(paths.values.to_pylist(), chunks.to_pylist()):
            yield path, _LINE_END + chunk if path == previous_path else chunk
            previous_path = path


def _decode_archives(
    batches: Iterator[pa.RecordBatch], names: list[str], with_payloads: bool
) -> Iterator[ColumnBatch]:
    rows, batch_bytes = [], 0
    for path, chunks in groupby(_chunks(batches), itemgetter(0)):
        for fields, block in warc_format.read_records(chunk for _, chunk in chunks):
            rows.append(_parse_record(path, fields, block, with_payloads))
            if (batch_bytes := batch_bytes + len(block)) > 8 * CHUNK_BYTES or len(
                rows
            ) == _BATCH_RECORDS:
                yield dict(zip(names, zip(*rows)))
                rows, batch_bytes = [], 0
    if rows:
        yield dict(zip(names, zip(*rows)))


def read_archives(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``path``, returning one row per record.

    ``payload_digest`` is a base32-encoded SHA-1. Only responses have ``stored_bytes`` and, if
    ``with_payloads`` is set, a ``payload``. A truncated archive or a payload digest mismatch raises
    an error. Gzipped archives are streamed and have no size limit. An uncompressed archive is
    loaded fully into its task's memory, which Spark limits to 2 GB per file.
    """

    def read_lines(
        file_format: str, pattern: str, column: str, **options: str
    ) -> DataFrame:
        files = spark.read.load(
            path,
            file_format,
            recursiveFileLookup=True,
            pathGlobFilter=pattern,
            **options,
        )
        line = col(column).cast("binary").alias("line")
        return files.select(col("_metadata.file_path").alias("path"), line)

    # Gzip files are not splittable, so a single task reads all of a file's lines in order.
    gzipped = read_lines("text", "*.warc.gz", "value", lineSep=_LINE_END.decode())
    files = gzipped.union(read_lines("binaryFile", "*.warc", "content"))
    names = StructType.fromDDL(_RECORDS).names
    return map_batches(
        files,
        partial(_decode_archives, names=names, with_payloads=with_payloads),
        _RECORDS,
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the response and revisit records, with each revisit joined to its response.

    ``payload_bytes`` is the full payload length. Each revisit gets its response's ``payload``, and
    the response's page id as ``refers_to``. If several responses share a digest, the one with the
    smallest page id is used; unmatched revisits get nulls. Pass the result to ``write_archives`` to
    merge crawls into one set of archives with deduplicated payloads.
    """
    records = materialize(
        records.filter(col("record_type").isin(RESPONSE, REVISIT)), "records"
    )
    records = records.withColumnRenamed("stored_bytes", "payload_bytes")
    responses = records.filter(col("record_type") == RESPONSE)
    revisits = records.filter(col("record_type") == REVISIT).drop(
        "payload_bytes", "payload"
    )

    revisit_digests = materialize(
        revisits.select("payload_digest").distinct(), "revisited"
    )
    response = struct(col("page_id").alias("refers_to"), "payload_bytes", "payload")
    originals = (
        bloom_filter_join(responses, revisit_digests, "payload_digest", "inner")
        .groupBy("payload_digest")
        .agg(min_by(response, struct(isnull("page_id"), "page_id")).alias("response"))
        .select("payload_digest", "response.*")
    )
    originals = materialize(originals, "originals")
    resolved = salted_join(revisits, originals, ["payload_digest"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True)
