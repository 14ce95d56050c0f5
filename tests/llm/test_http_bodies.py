"""Tests for HTTP body decoding. All bodies are synthetic, and some are deliberately corrupted."""

import gzip
import zlib

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from martwright.llm.http_bodies import decode_body

PAGE = "<p>Caf\xe9 \u201copen\u201d</p>" * 50
COMPRESSED_BODIES = {
    "gzip": gzip.compress(PAGE.encode()),
    "deflate": zlib.compress(PAGE.encode()),
    "Deflate": zlib.compress(PAGE.encode(), wbits=-zlib.MAX_WBITS),
    "br": pa.compress(PAGE.encode(), "brotli", asbytes=True),
    "zstd": pa.compress(PAGE.encode(), "zstd", asbytes=True),
    "identity, deflate,gzip": gzip.compress(zlib.compress(PAGE.encode())),
}


@pytest.mark.parametrize("encoding", COMPRESSED_BODIES)
def test_decompresses_entire_body_or_returns_none(encoding):
    body = COMPRESSED_BODIES[encoding]
    size = len(PAGE.encode())
    assert decode_body(body, "text/html", encoding, max_bytes=size) == PAGE
    assert decode_body(body, "text/html", encoding, max_bytes=size - 1) is None
    assert decode_body(body[: len(body) // 2], "text/html", encoding) is None
    assert decode_body(body, "text/html", "unheard-of") is None


@pytest.mark.parametrize(
    ("head", "written_in", "content_type"),
    [
        ("", "utf-8", "text/html"),
        ("", "cp1252", 'text/html; Charset="ISO-8859-1"'),
        ("", "utf-16", "text/html; charset=latin1"),
        ("<META charset='windows-1252'>", "cp1252", "text/html; charset=unheard-of"),
        ("<meta charset=cp1252>", "utf-8", "text/html;charset=utf-8"),
        ("<meta charset=base64>", "utf-8", "text/html; charset=idna"),
    ],
)
def test_uses_first_recognized_charset(head, written_in, content_type):
    assert (
        decode_body((head + PAGE).encode(written_in), content_type, None) == head + PAGE
    )


@given(
    st.binary(),
    st.sampled_from(["utf-7", "utf-16", "unicode_escape", "sjis"]),
    st.sampled_from([None, *COMPRESSED_BODIES]),
)
def test_arbitrary_bytes_decode_to_valid_arrow_string_or_none(body, charset, encoding):
    pa.array(
        [decode_body(body + b"\\ud800", f"text/html; charset={charset}", encoding)],
        pa.string(),
    )
