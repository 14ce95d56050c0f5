"""List ZIP archive members from the central directory and local headers, using small range reads and no extraction."""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _RecordLayout(NamedTuple):
    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.fields)

    def parse(self, data: bytes, position: int = 0) -> tuple:
        if len(data) < position + self.size or not data.startswith(
            self.signature, position
        ):
            raise ValueError("The ZIP directory is damaged.")
        return struct.unpack_from(self.fields, data, position)


# Signatures and fixed-size fields of the ZIP records. Unused fields are skipped as padding.
_EOCD = _RecordLayout(b"PK\x05\x06", "<4xH6xIIH")
_ZIP64_LOCATOR = _RecordLayout(b"PK\x06\x07", "<8xQ4x")
_ZIP64_EOCD = _RecordLayout(b"PK\x06\x06", "<16xI20xQQ")
_CENTRAL_HEADER = _RecordLayout(b"PK\x01\x02", "<8xHH4xIIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<26xHH")
_ZIP64_FIELD, _SEE_ZIP64 = 1, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11

_MAX_COMMENT_BYTES = 0xFFFF
_CHUNK_BYTES = 1 << 18


class Member(NamedTuple):
    """An archive member whose data, compressed with `method`, occupies `size` bytes starting at `offset`."""

    name: str
    method: int
    offset: int
    size: int
    crc: int


def list_members(file: pa.NativeFile) -> list[Member]:
    """List all members in the central directory. Raises ValueError if the archive is corrupt, split or encrypted."""
    size, offset = _locate_directory(file)
    directory = _read_range(file, offset, size)
    position = 0
    members = []
    while position < len(directory):
        entry = _CENTRAL_HEADER.parse(directory, position)
        (
            flags,
            method,
            crc,
            compressed_size,
            uncompressed_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = entry
        name_end = position + _CENTRAL_HEADER.size + name_size
        name = directory[position + _CENTRAL_HEADER.size : name_end].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"{name} is encrypted.")
        _, compressed_size, header_offset = _resolve_zip64_values(
            [uncompressed_size, compressed_size, header_offset],
            directory[name_end : name_end + extra_size],
        )
        local_field_sizes = _LOCAL_HEADER.parse(
            _read_range(file, header_offset, _LOCAL_HEADER.size)
        )
        members.append(
            Member(
                name,
                method,
                header_offset + _LOCAL_HEADER.size + sum(local_field_sizes),
                compressed_size,
                crc,
            )
        )
        position = name_end + extra_size + comment_size
    return members


def content(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Yield a stored or deflated member's content in chunks, verifying its CRC after the last chunk."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} is packed by the unsupported method {member.method}."
        )
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    crc = 0
    for start in range(0, member.size, _CHUNK_BYTES):
        chunk = _read_range(
            file, member.offset + start, min(_CHUNK_BYTES, member.size - start)
        )
        chunk = decompressor.decompress(chunk) if member.method == DEFLATED else chunk
        crc = zlib.crc32(chunk, crc)
        yield chunk
    if crc != member.crc:
        raise ValueError(f"{member.name} does not match its checksum.")


def _locate_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the central directory's size and offset. The valid EOCD record is the one whose comment ends at EOF."""
    tail_size = min(file.size(), _ZIP64_LOCATOR.size + _EOCD.size + _MAX_COMMENT_BYTES)
    tail = _read_range(file, file.size() - tail_size, tail_size)
    position = max(len(tail) - _EOCD.size + len(_EOCD.signature), 0)
    while (position := tail.rfind(_EOCD.signature, 0, position)) >= 0:
        disk, size, offset, comment_size = _EOCD.parse(tail, position)
        if position + _EOCD.size + comment_size != len(tail):
            continue
        if position >= _ZIP64_LOCATOR.size and tail.startswith(
            _ZIP64_LOCATOR.signature, position - _ZIP64_LOCATOR.size
        ):
            (zip64_eocd_offset,) = _ZIP64_LOCATOR.parse(
                tail, position - _ZIP64_LOCATOR.size
            )
            disk, size, offset = _ZIP64_EOCD.parse(
                _read_range(file, zip64_eocd_offset, _ZIP64_EOCD.size)
            )
        if disk:
            raise ValueError("The ZIP file is split over several files.")
        return size, offset
    raise ValueError("The file does not end with a ZIP directory.")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflow 32 bits with their 64-bit values, read in order from the ZIP64 extra field."""
    while len(extra) >= 4:
        field_id, size = struct.unpack_from("<HH", extra)
        if field_id == _ZIP64_FIELD:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_SEE_ZIP64)}Q", extra, 4)
            )
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        extra = extra[4 + size :]
    return values


def _read_range(file: pa.NativeFile, offset: int, size: int) -> bytes:
    if offset + size > file.size():
        raise ValueError("The ZIP directory points beyond the end of the file.")
    return file.read_at(size, offset) if size else b""
