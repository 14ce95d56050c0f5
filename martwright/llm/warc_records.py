"""Parsing and serialization of WARC records (ISO 28500), plain or gzipped, and their CDX or CDXJ index lines."""

import base64
import hashlib
import json
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

GZIP_MAGIC = b"\x1f\x8b"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE = re.compile(rb"(?:\r\n)?([0-9A-Fa-f]+)[^\r\n]*\r\n")
_URL_PARTS = re.compile(r"(?:[a-z][\w+.-]*://)?(?:www\.)?([^/?#]*)([^#]*)")
# Field codes in the CDX legend (the header line) for the fields that locate a record.
_CDX_LETTERS = {"a": "url", "g": "filename", "V": "offset", "S": "length"}


class Record(NamedTuple):
    """A WARC record with lowercase header names. `payload` is the HTTP body, or the full block for non-HTTP records."""

    headers: dict[str, str]
    http_status: int | None
    http_headers: dict[str, str]
    payload: bytes


class IndexEntry(NamedTuple):
    url: str | None
    filename: str
    offset: int
    length: int


def digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 hash, the format used for WARC payload digests."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def escape_url(url: str) -> str:
    """Percent-encode whitespace and control characters in `url` that would break a header or index line."""
    return re.sub(r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), url)


def write_record(headers: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Serialize a record as a separate gzip member so it can be read independently of earlier records."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    return zlib.compress(
        "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE,
        level,
        _GZIP_WBITS,
    )


def read_record(data: bytes) -> Record:
    """Parse a record, decoding any chunked HTTP body. Raises ValueError or `zlib.error` if the record is corrupt."""
    head, _, rest = (
        zlib.decompress(data, _GZIP_WBITS) if data.startswith(GZIP_MAGIC) else data
    ).partition(_BLANK_LINE)
    headers, content_length = _parse_record_headers(head)
    if len(rest) < content_length:
        raise ValueError("The record is shorter than its Content-Length.")
    block = rest[:content_length]
    if not headers.get("content-type", "").startswith("application/http") or not (
        end := _HTTP_HEADER_END.search(block)
    ):
        return Record(headers, None, {}, block)
    status_match = re.match(rb"HTTP/\S+ (\d{3})", block)
    body = block[end.end() :]
    http_headers = _parse_header_fields(block[: end.start()])
    if "chunked" in http_headers.get("transfer-encoding", "").lower():
        body = _decode_chunked_body(body)
    return Record(
        headers, int(status_match[1]) if status_match else None, http_headers, body
    )


def format_index_line(url: str, timestamp: str, fields: Mapping[str, str | int]) -> str:
    """Format a CDXJ line. The SURT-style key starts with the reversed host labels, so a site's lines sort together."""
    host, rest = _URL_PARTS.match(url.lower()).groups()
    return f"{','.join(reversed(host.split('.')))}){rest or '/'} {timestamp} {json.dumps({'url': url, **fields})}\n"


def parse_index_entries(chunks: Iterable[bytes]) -> Iterator[IndexEntry]:
    """Parse a CDXJ index, or a CDX index with a legend. Raises ValueError if an entry lacks a valid record location."""
    legend = None
    for line in _iter_lines(chunks):
        if line.startswith("CDX "):
            legend = [_CDX_LETTERS.get(letter) for letter in line.split()[1:]]
        elif line and not line.startswith("!"):
            yield _build_index_entry(
                dict(zip(legend, line.split(" "), strict=True))
                if legend
                else _parse_cdxj_fields(line)
            )


def decompress_members(chunks: Iterable[bytes]) -> Iterator[tuple[bytes, int | None]]:
    """Yield `(data, end_offset)` chunks from concatenated gzip members. Only a member's last chunk has an offset."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    bytes_read = 0
    for chunk in chunks:
        bytes_read += len(chunk)
        while chunk:
            data = decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            yield data, bytes_read - len(chunk) if decompressor.eof else None
            if decompressor.eof:
                decompressor = zlib.decompressobj(_GZIP_WBITS)


def find_uncompressed_record_ends(chunks: Iterable[bytes]) -> Iterator[int]:
    """Yield the exclusive end offset of each record in an uncompressed archive."""
    start, bytes_read, buffer = 0, 0, b""
    for chunk in chunks:
        buffer += chunk[max(start - bytes_read, 0) :]
        bytes_read += len(chunk)
        while (header_size := buffer.find(_BLANK_LINE)) >= 0:
            record_size = (
                header_size
                + _parse_record_headers(buffer[:header_size])[1]
                + 2 * len(_BLANK_LINE)
            )
            start = start + record_size
            buffer = buffer[record_size:]
            yield start


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[str]:
    partial_line = b""
    for chunk in chain(chunks, [b"\n"]):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from (line.strip().decode(errors="replace") for line in lines)


def _parse_cdxj_fields(line: str) -> object:
    return json.loads(line.split(" ", 2)[-1])


def _build_index_entry(fields: object) -> IndexEntry:
    match fields:
        case {
            "filename": str(filename),
            "offset": int() | str() as offset,
            "length": int() | str() as length,
        }:
            url = fields.get("url")
            return IndexEntry(
                url if isinstance(url, str) else None,
                filename,
                int(offset),
                int(length),
            )
    raise ValueError("An index line lacks its record's file, offset or length.")


def _parse_record_headers(head: bytes) -> tuple[dict[str, str], int]:
    headers = _parse_header_fields(head)
    if (
        not head.startswith(b"WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise ValueError("No WARC record begins here.")
    return headers, int(headers["content-length"])


def _parse_header_fields(head: bytes) -> dict[str, str]:
    """Parse the header fields after the start line, unfolding continuation lines that begin with whitespace."""
    lines = re.sub(r"\r?\n[ \t]+", " ", head.decode(errors="replace")).split("\n")[1:]
    return {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked body, or return it unchanged. Some crawlers store a decoded body but keep the chunked header."""
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE.match(body, position):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        position = min(size_match.end() + size, len(body))
        chunks.append(body[size_match.end() : position])
    return body
