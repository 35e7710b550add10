"""Locate the members of a ZIP file from its central directory, using a few byte-range reads."""

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

# ZIP record signatures and layouts. Unused fields are skipped as padding.
_END = b"PK\x05\x06"
_END_FIELDS = struct.Struct("<4s6xHIIH")
_LOCATOR = b"PK\x06\x07"
_LOCATOR_FIELDS = struct.Struct("<4s4xQ4x")
_END_64 = b"PK\x06\x06"
_END_64_FIELDS = struct.Struct("<4s28xQQQ")
_CENTRAL = b"PK\x01\x02"
_CENTRAL_FIELDS = struct.Struct("<4s4xHH8xIIHHH8xI")
_LOCAL = b"PK\x03\x04"
_LOCAL_FIELDS = struct.Struct("<4s22xHH")
_ZIP64_EXTRA, _IN_ZIP64_EXTRA = 1, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x1, 0x800
_MAX_COMMENT_BYTES = 0xFFFF
STORED, DEFLATED = 0, 8

_BLOCK_BYTES = 1 << 20


class ArchiveError(ValueError):
    """Raised when a file is corrupt or not in the expected format."""


@dataclass(frozen=True)
class ZipEntry:
    """A central directory entry. ``size`` is the compressed size in bytes."""

    name: str
    method: int
    size: int
    header_offset: int

    def start(self, source: pa.NativeFile) -> int:
        """Return the offset of the member's data, after its variable-length local header."""
        header = source.read_at(_LOCAL_FIELDS.size, self.header_offset)
        return (
            self.header_offset
            + _LOCAL_FIELDS.size
            + sum(_unpack(_LOCAL, _LOCAL_FIELDS, header))
        )

    def blocks(self, source: pa.NativeFile) -> Iterator[bytes]:
        """Stream the member's uncompressed content in blocks of bounded size."""
        if self.method not in (STORED, DEFLATED):
            raise ArchiveError(
                f"{self.name} is compressed by the unknown method {self.method}"
            )
        start = self.start(source)
        blocks = (
            source.read_at(min(_BLOCK_BYTES, self.size - offset), start + offset)
            for offset in range(0, self.size, _BLOCK_BYTES)
        )
        return blocks if self.method == STORED else inflate(blocks, -zlib.MAX_WBITS)


def read_directory(source: pa.NativeFile) -> list[ZipEntry]:
    """Read all central directory entries of a ZIP or ZIP64 file."""
    count, size, offset = _locate_directory(source)
    directory = source.read_at(size, offset)
    pos = 0
    members = []
    for _ in range(count):
        fields = _unpack(_CENTRAL, _CENTRAL_FIELDS, directory, pos)
        (
            flags,
            method,
            compressed_size,
            uncompressed_size,
            name_length,
            extra_length,
            comment_length,
            header_offset,
        ) = fields
        pos += _CENTRAL_FIELDS.size
        name = directory[pos : pos + name_length].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ArchiveError(f"{name} is encrypted")
        pos += name_length
        _, compressed_size, header_offset = _apply_zip64_extra(
            [uncompressed_size, compressed_size, header_offset],
            directory[pos : pos + extra_length],
        )
        pos += extra_length + comment_length
        members.append(ZipEntry(name, method, compressed_size, header_offset))
    return members


def inflate(blocks: Iterator[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams, yielding blocks of bounded size."""
    decompressor = None
    for block in blocks:
        while block:
            decompressor = decompressor or zlib.decompressobj(window_bits)
            yield decompressor.decompress(block, _BLOCK_BYTES)
            block = decompressor.unconsumed_tail
            if decompressor.eof:
                block = decompressor.unused_data
                decompressor = None
    if decompressor:
        yield decompressor.flush()
        if not decompressor.eof:
            raise ArchiveError("a compressed stream is cut off")


def _locate_directory(source: pa.NativeFile) -> tuple[int, ...]:
    """Return the central directory's entry count, size and offset."""
    tail_length = min(
        source.size(), _LOCATOR_FIELDS.size + _END_FIELDS.size + _MAX_COMMENT_BYTES
    )
    tail = source.read_at(tail_length, source.size() - tail_length)
    # The ZIP comment may also contain the signature. The real end record's comment ends at EOF.
    pos = max(tail_length - _END_FIELDS.size + len(_END), 0)
    while (pos := tail.rfind(_END, 0, pos)) >= 0:
        *directory_info, comment_length = _unpack(_END, _END_FIELDS, tail, pos)
        if pos + _END_FIELDS.size + comment_length != tail_length:
            continue
        locator_pos = pos - _LOCATOR_FIELDS.size
        if locator_pos < 0 or not tail.startswith(_LOCATOR, locator_pos):
            return tuple(directory_info)
        (offset,) = _unpack(_LOCATOR, _LOCATOR_FIELDS, tail, locator_pos)
        return _unpack(
            _END_64, _END_64_FIELDS, source.read_at(_END_64_FIELDS.size, offset)
        )
    raise ArchiveError("there is no ZIP directory")


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those from the ZIP64 extra field, in order."""
    if not (overflow_count := values.count(_IN_ZIP64_EXTRA)):
        return values
    while len(extra) >= 4:
        header_id, length = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_EXTRA and 8 * overflow_count <= length <= len(extra) - 4:
            zip64_values = iter(struct.unpack_from(f"<{overflow_count}Q", extra, 4))
            return [
                next(zip64_values) if value == _IN_ZIP64_EXTRA else value
                for value in values
            ]
        extra = extra[4 + length :]
    raise ArchiveError("a ZIP64 entry lacks its sizes")


def _unpack(
    signature: bytes, fields: struct.Struct, data: bytes, offset: int = 0
) -> tuple[int, ...]:
    if len(data) < offset + fields.size or not data.startswith(signature, offset):
        raise ArchiveError(f"the ZIP record {signature!r} is not where it should be")
    return fields.unpack_from(data, offset)[1:]
