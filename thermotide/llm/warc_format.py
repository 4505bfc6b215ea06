"""Serialize and parse WARC 1.1 records."""

from __future__ import annotations

import base64
import hashlib
import io
from collections.abc import Iterable, Iterator, Mapping

# WARC profile for a revisit record whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BLANK_LINE = b"\r\n\r\n"
_READ_BUFFER_SIZE = 1 << 20


def encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def sha1_base32(data: bytes) -> str:
    return encode_base32(hashlib.sha1(data).digest())


def build_http_header(content_length: int) -> bytes:
    """Build the status line and headers of an HTTP 200 response with an HTML payload."""
    lines = ("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8")
    return (
        "\r\n".join([*lines, f"Content-Length: {content_length}"]).encode()
        + _BLANK_LINE
    )


def extract_http_payload(block: bytes) -> bytes:
    return block.partition(_BLANK_LINE)[2]


def encode_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record, omitting null fields and adding the block digest and content length."""
    computed = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = (
        f"{name}: {value}"
        for name, value in {**fields, **computed}.items()
        if value is not None
    )
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


class _ChunkedStream(io.RawIOBase):
    """A read-only stream over an iterable of byte chunks."""

    def __init__(self, chunks: Iterable[bytes]):
        self._chunks = filter(None, chunks)
        self._current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if bytes_read := self._current.readinto(buffer):
            return bytes_read
        self._current = io.BytesIO(next(self._chunks, b""))
        return self._current.readinto(buffer)


def read_records(chunks: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` for each record in an uncompressed archive.

    Field names are lowercased. Chunks may be split at any byte and are consumed lazily.
    """
    stream = io.BufferedReader(_ChunkedStream(chunks), _READ_BUFFER_SIZE)
    for version in stream:
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(
                f"expected the start of a WARC record, found {version[:40]!r}"
            )
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip(" \t")
        block = stream.read(length := int(fields["content-length"]))
        if len(block) < length:
            raise ValueError(
                f"the archive ends within record {fields.get('warc-record-id')}"
            )
        yield fields, block
