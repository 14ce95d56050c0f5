"""Decode archived HTTP bodies to text. Bodies are stored as sent, so they may be compressed and use any charset."""

import codecs
import re
import zlib

import pyarrow as pa

# A body that decompresses to more than this is treated as a decompression bomb.
MAX_UNPACKED_BYTES = 256 << 20

# Maps HTTP Content-Encoding values to Arrow codec names.
_CODECS = {"gzip": "gzip", "x-gzip": "gzip", "br": "brotli", "zstd": "zstd"}
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Browsers decode these charsets as a superset, because pages that declare them use the superset in practice.
_CHARSET_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "gb2312": "gb18030",
    "shift_jis": "cp932",
    "euc_kr": "cp949",
}

_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE | re.ASCII)
_META_CHARSET = re.compile(r"<meta\b[^>]*?" + _CHARSET.pattern, _CHARSET.flags)
# HTML requires the charset declaration to appear within this many bytes of the start of the page.
_CHARSET_SNIFF_BYTES = 1024


def decode_body(
    body: bytes,
    content_type: str,
    encoding: str | None,
    max_bytes: int = MAX_UNPACKED_BYTES,
) -> str | None:
    """Return the body's text, or None if it is corrupt, has an unknown content encoding or expands past `max_bytes`.

    Uses the first recognized charset from the byte order mark, the Content-Type header and the page's `meta` element,
    falling back to UTF-8. Undecodable bytes are replaced with U+FFFD.
    """
    try:
        for codec in reversed((encoding or "").lower().replace(",", " ").split()):
            body = body if codec == "identity" else _decompress(body, codec, max_bytes)
    except (ValueError, OSError, zlib.error):
        return None
    bom_charsets = [
        name for bom, name in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    ]
    declared_charsets = _CHARSET.findall(content_type) + _META_CHARSET.findall(
        body[:_CHARSET_SNIFF_BYTES].decode("latin-1")
    )
    for charset in bom_charsets + declared_charsets:
        try:
            text = body.decode(
                _CHARSET_SUPERSETS.get(codecs.lookup(charset).name, charset), "replace"
            )
        except (LookupError, UnicodeError):
            continue
        # Some codecs can emit lone surrogates, which are invalid in a string column.
        return text.encode(errors="replace").decode()
    return body.decode(errors="replace")


def _decompress(body: bytes, encoding: str, max_bytes: int) -> bytes:
    if encoding in _CODECS:
        stream = pa.CompressedInputStream(pa.BufferReader(body), _CODECS[encoding])
        content = bytearray()
        while len(content) <= max_bytes and (chunk := stream.read(1 << 20)):
            content += chunk
    elif encoding == "deflate":
        # Servers send deflate with or without the zlib header, whose first two bytes form a multiple of 31.
        has_header = (
            int.from_bytes(body[:2]) % 31 == 0
            and int.from_bytes(body[:1]) % 16 == zlib.DEFLATED
        )
        decompressor = zlib.decompressobj(
            zlib.MAX_WBITS if has_header else -zlib.MAX_WBITS
        )
        content = decompressor.decompress(body, max_bytes + 1)
        if not decompressor.eof:
            raise ValueError("The body is cut short or too large.")
    else:
        raise ValueError(f"The content encoding {encoding} is unknown.")
    if len(content) > max_bytes:
        raise ValueError("The body is too large.")
    return bytes(content)
