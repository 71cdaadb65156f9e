"""Serialize and parse individual WARC 1.1 (ISO 28500) records."""

from collections.abc import Iterator, Mapping
from typing import BinaryIO

_CRLF = b"\r\n"


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting fields set to None. Values must not contain line breaks."""
    headers = {**fields, "Content-Length": len(block)}
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), _CRLF * 2, block, _CRLF * 2])


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block.

    Raises ValueError if a record is malformed or truncated.
    """
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("no WARC record where one should start")
        fields = _fields(stream)
        length = int(fields.get("content-length", ""))
        block = stream.read(length)
        if len(block) != length:
            raise ValueError("WARC record is cut short")
        yield fields, block


def split_payload(fields: Mapping[str, str], block: bytes) -> tuple[str | None, bytes]:
    """Split a block into its HTTP header (or None) and payload, decoding chunked bodies."""
    if not fields.get("content-type", "").lower().startswith("application/http"):
        return None, block
    header, _, body = block.partition(_CRLF * 2)
    is_chunked = b"\ntransfer-encoding:chunked" in header.lower().replace(b" ", b"")
    return header.decode("latin-1"), _decode_chunked_body(body) if is_chunked else body


def _fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip(" \t")
    return fields


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding, returning the body unchanged if it cannot be parsed.

    Some crawlers store the decoded body but keep the original Transfer-Encoding header.
    """
    chunks, offset = [], 0
    while (line_end := body.find(_CRLF, offset)) >= 0:
        size_hex = body[offset:line_end].partition(b";")[0].strip()
        if not size_hex or size_hex.strip(b"0123456789abcdefABCDEF"):
            break
        if not (chunk_size := int(size_hex, 16)):
            return b"".join(chunks)
        chunks.append(body[line_end + 2 : line_end + 2 + chunk_size])
        offset = line_end + chunk_size + 4
    return body
