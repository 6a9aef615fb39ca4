"""Single WARC records (ISO 28500) as bytes, for use inside tasks."""

from __future__ import annotations

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from typing import Any

import pyarrow as pa

VERSION = b"WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# A longer header line means that the bytes are no header.
_MAX_LINE_BYTES = 1 << 20


def payload_digest(payload: bytes) -> str:
    """Compute the SHA-1 of a payload in the base32 form that archives use."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def serialize(headers: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Build one record as a gzip member of its own, so that a reader can start at any record."""
    head = serialize_fields({**headers, "Content-Length": str(len(block))})
    return zlib.compress(
        b"".join([VERSION, b"\r\n", head, b"\r\n", block, b"\r\n\r\n"]), level, wbits=31
    )


def serialize_fields(values: Mapping[str, str]) -> bytes:
    """Write `name: value` lines. No value may hold a line break."""
    return "".join(f"{name}: {value}\r\n" for name, value in values.items()).encode()


def parse(file: pa.NativeFile) -> Iterator[dict[str, Any]]:
    """Stream the records of a plain or gzipped archive. Damage raises `ValueError` after the sound records."""
    zipped = file.read_at(2, 0) == b"\x1f\x8b"
    file.seek(0)
    stream = io.BufferedReader(_GzipMemberReader(file) if zipped else file, 1 << 16)
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a record does not begin with its version")
        headers = _read_headers(stream)
        named = dict(headers)
        if not named.get("content-length", "").isdecimal():
            raise ValueError("a record has no length")
        block = _read_exactly(stream, int(named["content-length"]))
        yield {
            "record_id": _strip_angle_brackets(named.get("warc-record-id")),
            "type": named.get("warc-type", "").lower(),
            "target_uri": _strip_angle_brackets(named.get("warc-target-uri")),
            "date": named.get("warc-date"),
            "concurrent_to": [
                _strip_angle_brackets(value)
                for name, value in headers
                if name == "warc-concurrent-to"
            ],
            "refers_to": _strip_angle_brackets(named.get("warc-refers-to")),
            **_parse_content_block(named, block),
        }


class _GzipMemberReader(io.RawIOBase):
    """Reads gzip members one after another, and never past one's end at once, so damage costs no earlier record."""

    def __init__(self, file: pa.NativeFile) -> None:
        self.file = file
        self.pending = b""
        self.member = None

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while True:
            given = self.pending or self.file.read(1 << 16)
            if not given and not self.member:
                return 0
            member = self.member or zlib.decompressobj(wbits=31)
            try:
                data = member.decompress(given, len(buffer))
            except zlib.error as error:
                raise ValueError(f"a gzip member is corrupt: {error}") from error
            self.pending, self.member = (
                (member.unused_data, None)
                if member.eof
                else (member.unconsumed_tail, member)
            )
            if data:
                buffer[: len(data)] = data
                return len(data)
            if not given and not member.eof:
                raise ValueError("a gzip member is cut off")


def _read_headers(stream: io.BufferedIOBase) -> list[tuple[str, str]]:
    """Read lower-cased names and their values up to an empty line; an indented line continues the one before."""
    headers: list[tuple[str, str]] = []
    while (line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace")).strip(
        "\r\n"
    ):
        if line[0] in " \t" and headers:
            headers[-1] = headers[-1][0], f"{headers[-1][1]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            headers.append((name.lower(), value.strip()))
    return headers


def _read_exactly(stream: io.BufferedIOBase, size: int) -> bytes:
    """Read in pieces, so that a false length claims no memory."""
    pieces = []
    while size:
        pieces.append(stream.read(min(size, 1 << 24)))
        if not pieces[-1]:
            raise ValueError("a record is cut off")
        size -= len(pieces[-1])
    return b"".join(pieces)


def _parse_content_block(headers: Mapping[str, str], block: bytes) -> dict[str, Any]:
    media_type = headers.get("content-type", "").lower()
    if media_type.startswith("application/warc-fields"):
        return {
            "fields": [
                {"name": name, "value": value}
                for name, value in _read_headers(io.BytesIO(block))
            ]
        }
    head, payload = None, block
    if media_type.startswith("application/http"):
        line_end = (
            b"\r\n" if block.startswith(b"\r\n", block.find(b"\n") - 1) else b"\n"
        )
        raw_head, _, payload = block.partition(2 * line_end)
        head = raw_head.decode("latin-1")
    if headers.get("warc-type", "").lower() == "revisit":
        return {
            "http_head": head,
            "payload_digest": headers.get("warc-payload-digest", "").rpartition(":")[2]
            or None,
        }
    return {
        "http_head": head,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": payload_digest(payload),
    }


def _strip_angle_brackets(uri: str | None) -> str | None:
    return uri and uri.removeprefix("<").removesuffix(">")
