"""Locate the members of a ZIP file with a few range reads, following the ZIP specification (APPNOTE.TXT)."""

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

from tallyhouse.llm.tasks import RangeReader

STORED, DEFLATED = 0, 8

# Signature and struct layout of each record type. Unused fields are skipped as padding.
_END_OF_CENTRAL_DIR = b"PK\x05\x06", struct.Struct("<4x6xHIIH")
_ZIP64_LOCATOR = b"PK\x06\x07", struct.Struct("<4x4xQ4x")
_ZIP64_END_OF_CENTRAL_DIR = b"PK\x06\x06", struct.Struct("<4x28xQQQ")
_CENTRAL_HEADER = b"PK\x01\x02", struct.Struct("<4x4xHH4xIIIHHH8xI")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<4x22xHH")

_ZIP64_EXTRA_FIELD_ID = 0x0001
_ZIP64_SENTINEL = 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF
_ENCRYPTED, _UTF8_NAME = 0x1, 0x800
_CHUNK_BYTES = 2**18


class ArchiveError(ValueError):
    """Raised when an archive is corrupt or uses a feature that prevents range reads."""


@dataclass(frozen=True)
class ZipMember:
    name: str
    method: int
    crc32: int
    size: int
    stored_size: int
    header_at: int

    def content_at(self, read: RangeReader) -> int:
        """Return the data offset from the local header, whose extra fields can differ from the central directory's."""
        name_size, extra_size = _read_record(read, self.header_at, _LOCAL_HEADER)
        return self.header_at + _LOCAL_HEADER[1].size + name_size + extra_size

    def chunks(self, read: RangeReader) -> Iterator[bytes]:
        """Yield the uncompressed content in chunks, verifying the CRC-32 after the last one."""
        if self.method not in (STORED, DEFLATED):
            raise ArchiveError(f"{self.name} uses compression method {self.method}")
        start = self.content_at(read)
        decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
        crc32 = 0
        for bytes_read in range(0, self.stored_size, _CHUNK_BYTES):
            chunk = read(
                start + bytes_read, min(_CHUNK_BYTES, self.stored_size - bytes_read)
            )
            chunk = decompressor.decompress(chunk) if self.method == DEFLATED else chunk
            crc32 = zlib.crc32(chunk, crc32)
            yield chunk
        if crc32 != self.crc32:
            raise ArchiveError(f"{self.name} does not match its checksum")


def list_members(read: RangeReader, file_size: int) -> list[ZipMember]:
    """Return the members listed in the central directory."""
    count, size, start = _find_directory(read, file_size)
    directory = read(start, size)

    def read_directory(offset: int, length: int) -> bytes:
        return directory[offset : offset + length]

    members, pos = [], 0
    for _ in range(count):
        (
            flags,
            method,
            crc32,
            stored_size,
            size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = _read_record(read_directory, pos, _CENTRAL_HEADER)
        pos += _CENTRAL_HEADER[1].size
        name = read_directory(pos, name_size).decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ArchiveError(f"{name} is encrypted")
        resolved = _apply_zip64_extra(
            [size, stored_size, header_offset],
            read_directory(pos + name_size, extra_size),
        )
        members.append(ZipMember(name, method, crc32, *resolved))
        pos += name_size + extra_size + comment_size
    return members


def _find_directory(read: RangeReader, file_size: int) -> tuple[int, ...]:
    """Return the entry count, size and offset of the central directory."""
    signature, layout = _END_OF_CENTRAL_DIR
    tail_offset = max(file_size - layout.size - _MAX_COMMENT_BYTES, 0)
    tail = read(tail_offset, file_size - tail_offset)
    # The archive comment may also contain the signature. The real record is the one whose comment ends at EOF.
    pos = tail.rfind(signature, 0, max(len(tail) - layout.size + len(signature), 0))
    while pos >= 0 and pos + layout.size + layout.unpack_from(tail, pos)[-1] != len(
        tail
    ):
        pos = tail.rfind(signature, 0, pos)
    if pos < 0:
        raise ArchiveError("There is no ZIP directory")

    locator_offset = tail_offset + pos - _ZIP64_LOCATOR[1].size
    if locator_offset >= 0 and read(locator_offset, 4) == _ZIP64_LOCATOR[0]:
        (end_record_offset,) = _read_record(read, locator_offset, _ZIP64_LOCATOR)
        return _read_record(read, end_record_offset, _ZIP64_END_OF_CENTRAL_DIR)
    return layout.unpack_from(tail, pos)[:-1]


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace overflowed values with their 64-bit versions. The ZIP64 extra field stores only those that overflowed."""
    if _ZIP64_SENTINEL not in values:
        return values
    while len(extra) >= 4:
        field_id, size = struct.unpack_from("<HH", extra)
        if field_id == _ZIP64_EXTRA_FIELD_ID and size >= 8 * values.count(
            _ZIP64_SENTINEL
        ):
            zip64_values = iter(struct.unpack_from(f"<{size // 8}Q", extra, 4))
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        extra = extra[4 + size :]
    raise ArchiveError("A ZIP64 extra field is missing")


def _read_record(
    read: RangeReader, offset: int, record_type: tuple[bytes, struct.Struct]
) -> tuple[int, ...]:
    signature, layout = record_type
    record = read(offset, layout.size)
    if len(record) < layout.size or not record.startswith(signature):
        raise ArchiveError(f"Expected the ZIP record {signature!r}")
    return layout.unpack(record)
