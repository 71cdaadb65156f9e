"""Locate ZIP archive members from the central directory using only range reads.

Record formats follow PKWARE's .ZIP File Format Specification, sections 4.3 and 4.5.3.
"""

import gzip
import io
import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

# (signature, struct format) for each record type. Only the required fields are unpacked.
_EOCD_RECORD = b"PK\x05\x06", "<12xIIH"
_ZIP64_EOCD_LOCATOR = b"PK\x06\x07", "<8xQ4x"
_ZIP64_EOCD_RECORD = b"PK\x06\x06", "<40xQQ"
_CENTRAL_HEADER = b"PK\x01\x02", "<8xHH8xIIHHH8xI"
_LOCAL_HEADER = b"PK\x03\x04", "<26xHH"

_ZIP64_EXTRA_FIELD_ID = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11


class ZipMember(NamedTuple):
    """An archive member: `length` bytes starting at `offset`, compressed with `method`."""

    name: str
    method: int
    offset: int
    length: int


def members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield members in directory order. Raise ValueError if the archive is corrupt or encrypted."""
    size, start = _locate_central_directory(file)
    directory = io.BufferedReader(_open_byte_range(file, start, size))
    while directory.peek(1):
        flags, method, length, uncompressed_size, *sizes, header_offset = _read_record(
            directory, _CENTRAL_HEADER
        )
        raw_name, extra, _ = (directory.read(size) for size in sizes)
        if flags & _ENCRYPTED:
            raise ValueError("encrypted member")
        _, length, header_offset = _resolve_zip64_values(
            extra, [uncompressed_size, length, header_offset]
        )
        # The local header repeats the name and has its own extra fields.
        header_size = struct.calcsize(_LOCAL_HEADER[1])
        field_sizes = _read_record(
            _open_byte_range(file, header_offset, header_size), _LOCAL_HEADER
        )
        name = raw_name.decode("utf-8" if flags & _UTF8_NAME else "cp437")
        yield ZipMember(
            name, method, header_offset + header_size + sum(field_sizes), length
        )


def open_range(
    file: pa.NativeFile, method: int, offset: int, length: int
) -> io.BufferedReader:
    """Stream a whole member, or any byte range of a STORED one. Also decompress nested gzip."""
    if method not in (STORED, DEFLATED):
        raise ValueError(f"unsupported compression method {method}")
    raw = _open_byte_range(file, offset, length)
    stream = io.BufferedReader(
        _DeflateReader(raw) if method == DEFLATED else raw, 1 << 18
    )
    if stream.peek(2).startswith(b"\x1f\x8b"):
        return io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 16)
    return stream


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the size and offset of the central directory."""
    signature, fmt = _EOCD_RECORD
    locator_size = struct.calcsize(_ZIP64_EOCD_LOCATOR[1])
    tail_size = min(
        file.size(), locator_size + struct.calcsize(fmt) + _MAX_COMMENT_BYTES
    )
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The comment may also contain the signature, but only the real record's comment ends at EOF.
    pos = len(tail) - struct.calcsize(fmt) + 1
    while pos > 0 and (pos := tail.rfind(signature, 0, pos + len(signature) - 1)) >= 0:
        size, start, comment_size = struct.unpack_from(fmt, tail, pos)
        if pos + struct.calcsize(fmt) + comment_size != len(tail):
            continue
        if pos < locator_size or not tail.startswith(
            _ZIP64_EOCD_LOCATOR[0], pos - locator_size
        ):
            return size, start
        (eocd_offset,) = struct.unpack_from(
            _ZIP64_EOCD_LOCATOR[1], tail, pos - locator_size
        )
        return _read_record(
            _open_byte_range(file, eocd_offset, struct.calcsize(_ZIP64_EOCD_RECORD[1])),
            _ZIP64_EOCD_RECORD,
        )
    raise ValueError("no ZIP directory at the end of the file")


def _open_byte_range(file: pa.NativeFile, offset: int, length: int) -> pa.NativeFile:
    if offset + length > file.size():
        raise ValueError("ZIP directory points beyond the end of the file")
    return file.get_stream(offset, length)


def _read_record(stream: BinaryIO, record_spec: tuple[bytes, str]) -> tuple:
    signature, fmt = record_spec
    data = stream.read(struct.calcsize(fmt))
    if len(data) < struct.calcsize(fmt) or not data.startswith(signature):
        raise ValueError("damaged ZIP directory")
    return struct.unpack(fmt, data)


def _resolve_zip64_values(extra: bytes, values: list[int]) -> list[int]:
    """Replace values that overflowed 32 bits with those from the ZIP64 extra field, in order."""
    required_bytes = 8 * values.count(_ZIP64_SENTINEL)
    while required_bytes and len(extra) >= 4 + required_bytes:
        field_id, size = struct.unpack_from("<HH", extra)
        if field_id == _ZIP64_EXTRA_FIELD_ID:
            zip64_values = struct.iter_unpack("<Q", extra[4 : 4 + required_bytes])
            return [
                next(zip64_values)[0] if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        extra = extra[4 + size :]
    if required_bytes:
        raise ValueError("missing ZIP64 field")
    return values


class _DeflateReader(io.RawIOBase):
    """A reader that decompresses a raw DEFLATE stream on demand."""

    def __init__(self, stream: BinaryIO):
        self._packed = stream
        self._inflater = zlib.decompressobj(-zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._packed.read(1 << 16)
            data = self._inflater.decompress(compressed, len(buffer))
            if not (data or compressed or self._inflater.eof):
                raise ValueError("deflated member is cut short")
        buffer[: len(data)] = data
        return len(data)
