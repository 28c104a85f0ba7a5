"""Serialise and parse WARC 1.1 records (ISO 28500) and the HTTP messages they contain."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

BLANK_LINE = b"\r\n\r\n"
# Record delimiter: the bytes between one record's block and the next record's minor version digit.
BOUNDARY = BLANK_LINE + b"WARC/1."

_HTTP_HEAD = re.compile(rb"HTTP/[\d.]+ +(\d{3})\b(.*?)\r?\n\r?\n", re.DOTALL)
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")


class Record(NamedTuple):
    """A parsed record with lower-case header names. ``problem`` is the error code if corrupt."""

    headers: dict[str, str]
    block: bytes
    problem: str | None = None


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    fields = {**headers, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines]).encode() + BLANK_LINE + block + BLANK_LINE


def parse_records(fragments: Iterable[bytes]) -> Iterator[Record]:
    """Parse records from the fragments of a file split on :data:`BOUNDARY`.

    A block may itself contain the delimiter, so ``Content-Length`` determines where it ends.
    After a corrupt record, parsing resumes at the next boundary.
    """
    fragments = iter(fragments)
    for fragment in fragments:
        header_bytes, _, block = fragment.partition(BLANK_LINE)
        headers = _parse_header_fields(header_bytes)
        if (length := number(headers, "content-length")) is None:
            yield Record(headers, b"", "bad_header")
            continue
        parts, bytes_read = [block], len(block)
        while (
            bytes_read < length and (next_fragment := next(fragments, None)) is not None
        ):
            parts.append(next_fragment)
            bytes_read += len(BOUNDARY) + len(next_fragment)
        block = BOUNDARY.join(parts)
        if bytes_read < length:
            yield Record(headers, block, "truncated")
        else:
            trailing_bytes = block[length:].strip(b"\r\n")
            yield Record(
                headers, block[:length], "wrong_length" if trailing_bytes else None
            )


def number(headers: Mapping[str, str], name: str) -> int | None:
    """Parse an integer header, returning ``None`` if it is missing or malformed."""
    return (
        int(headers[name])
        if re.fullmatch(r"[0-9]{1,18}", headers.get(name, ""))
        else None
    )


def chunked(body: bytes, chunk_size: int) -> bytes:
    chunks = [
        body[start : start + chunk_size] for start in range(0, len(body), chunk_size)
    ]
    return b"".join(b"%x\r\n%s\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def decode_chunked(encoded: bytes) -> bytes | None:
    """Decode a body in chunked transfer encoding, returning ``None`` if it is malformed."""
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE.match(encoded, position):
        start = size_match.end()
        end = size_match.end() + int(size_match[1], 16)
        if start == end:
            return b"".join(chunks)
        if end > len(encoded) or not (line_end := _LINE_END.match(encoded, end)):
            break
        chunks.append(encoded[start:end])
        position = line_end.end()
    return None


def extract_payload(record: Record) -> tuple[int | None, bytes | None, str | None]:
    """Return ``(status, payload, problem)``. A block that is not an HTTP response is kept as is."""
    if record.problem:
        return None, None, record.problem
    record_type = record.headers.get("warc-type")
    header_match = (
        _HTTP_HEAD.match(record.block)
        if record_type in ("response", "revisit")
        else None
    )
    status = int(header_match[1]) if header_match else None
    if record_type == "revisit":
        return status, None, None
    if not header_match:
        return None, record.block, None
    body = record.block[header_match.end() :]
    if (
        _parse_header_fields(header_match[2])
        .get("transfer-encoding", "")
        .lower()
        .endswith("chunked")
    ):
        body = decode_chunked(body)
    return status, body, "bad_chunking" if body is None else None


def _parse_header_fields(header_bytes: bytes) -> dict[str, str]:
    """Parse the header fields after the first line, unfolding continuation lines."""
    lines = re.sub(r"\r?\n[ \t]+", " ", header_bytes.decode(errors="replace")).split(
        "\n"
    )[1:]
    pairs = (line.partition(":") for line in lines)
    return {
        name.strip().lower(): value.strip(" \t\r")
        for name, colon, value in pairs
        if colon
    }
