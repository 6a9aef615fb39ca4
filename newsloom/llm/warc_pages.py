"""Extract decoded pages from WARC captures.

Crawlers store raw HTTP responses, which may be chunked, compressed and in any character set.
Revisit records have no body, so they are joined to their original record to get one.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsloom.operators.joins import salted_join
from newsloom.sources.scratch import materialize

_DECODED_SCHEMA = (
    "capture_id string, url string, date string, type string, refers_to string, payload_digest string, "
    "status int, media_type string, html string, error string"
)

# Maps HTTP Content-Encoding values to Arrow codec names.
_CONTENT_ENCODINGS = {
    "gzip": "gzip",
    "x-gzip": "gzip",
    "deflate": "gzip",
    "br": "brotli",
    "zstd": "zstd",
}

_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}

# Charset labels that browsers treat as Windows-1252.
_WESTERN_CHARSETS = {"ascii", "us-ascii", "latin1", "iso-8859-1"}

_BATCH_BYTES = 8 << 20
_CHARSET_PATTERN = r"""charset\s*=\s*["']?([\w.:-]+)"""
_CHUNK_SIZE_PATTERN = re.compile(
    rb"(?:\r?\n)?([0-9a-fA-F]{1,16})[ \t]*(?:;[^\n]*)?\r?\n"
)
_TEXT_MEDIA_TYPE_PATTERN = re.compile(r"text/.*|.*[/+](?:xml|json)")


def extract_pages(captures: DataFrame, max_bytes: int = 64 << 20) -> DataFrame:
    """Decode the output of `warc.assemble_captures` into capture_id, url, date, status, media_type, html and error.

    Returns one row per capture that has a main record. A revisit resolves to the record it refers to or,
    if it has no reference, to the smallest capture id with the same digest. `html` is null for non-text
    media types. It is also null, with the reason in `error`, if the body is corrupt or decompresses to more
    than `max_bytes`, or if a revisit's original is missing. Undecodable bytes are replaced with U+FFFD.
    """
    schema = to_arrow_schema(StructType.fromDDL(_DECODED_SCHEMA))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for record in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            page = _decode_page(
                record.pop("http_head") or "", record.pop("payload") or b"", max_bytes
            )
            rows.append(record | page)
            buffered_bytes += 512 + len(page.get("html", b""))
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    main_records = captures.where("response IS NOT NULL").select(
        "capture_id", "response.*"
    )
    decoded = materialize(
        main_records.withColumnRenamed("target_uri", "url").mapInArrow(
            decode_partition, _DECODED_SCHEMA
        )
    ).frame
    originals = decoded.where("type != 'revisit'")
    revisits = decoded.where("type = 'revisit'")
    capture_cols = ["capture_id", "url", "date"]
    content_cols = ["status", "media_type", "html"]

    original_keys = originals.selectExpr(
        "capture_id", "explode(array(capture_id, payload_digest)) AS name"
    )
    original_lookup = original_keys.groupBy("name").agg(
        F.min("capture_id").alias("holder")
    )
    keyed_revisits = revisits.selectExpr(
        *capture_cols, "coalesce(refers_to, payload_digest) AS name"
    )
    resolved_revisits = materialize(
        salted_join(
            keyed_revisits, original_lookup, "name", "left", spread_by="capture_id"
        )
    ).frame
    bodies = originals.selectExpr("capture_id AS holder", *content_cols, "error")
    revisit_pages = salted_join(
        resolved_revisits, bodies, "holder", "left", spread_by="capture_id"
    )
    revisit_pages = revisit_pages.selectExpr(
        *capture_cols,
        *content_cols,
        "if(holder IS NULL, 'the original is missing', error) AS error",
    )
    return originals.select(*capture_cols, *content_cols, "error").union(revisit_pages)


def _decode_page(http_head: str, body: bytes, max_bytes: int) -> dict[str, Any]:
    status_line, *header_lines = http_head.lower().split("\n")
    headers = {
        name.strip(): value.strip()
        for name, _, value in (line.partition(":") for line in header_lines)
    }
    status_match = re.match(r"http/\S+ +([0-9]{3})\b", status_line)
    content_type = headers.get("content-type", "")
    page = {
        "status": status_match and int(status_match[1]),
        "media_type": content_type.partition(";")[0].strip() or None,
    }
    if page["media_type"] and not _TEXT_MEDIA_TYPE_PATTERN.fullmatch(
        page["media_type"]
    ):
        return page
    try:
        # Some crawlers de-chunk the body but leave the Transfer-Encoding header in place.
        if "chunked" in headers.get(
            "transfer-encoding", ""
        ) and _CHUNK_SIZE_PATTERN.match(body):
            body = _decode_chunked(body)
        for encoding in reversed(
            re.findall(r"[\w-]+", headers.get("content-encoding", ""))
        ):
            if body and encoding in _CONTENT_ENCODINGS:
                body = _decompress(body, encoding, max_bytes)
    except ValueError as error:
        return page | {"error": str(error)}
    return page | {"html": _transcode_to_utf8(body, content_type)}


def _decode_chunked(body: bytes) -> bytes:
    chunks, offset = [], 0
    while match := _CHUNK_SIZE_PATTERN.match(body, offset):
        size = int(match[1], 16)
        if not size:
            return b"".join(chunks)
        offset = min(match.end() + size, len(body))
        chunks.append(body[match.end() : offset])
    raise ValueError("a chunked body is cut off")


def _decompress(body: bytes, encoding: str, max_bytes: int) -> bytes:
    stream = pa.CompressedInputStream(
        pa.BufferReader(body), _CONTENT_ENCODINGS[encoding]
    )
    decompressed = bytearray()
    try:
        while chunk := stream.read(1 << 18):
            decompressed += chunk
            if len(decompressed) > max_bytes:
                raise ValueError(f"a body inflates beyond {max_bytes} bytes")
    except OSError as error:
        raise ValueError(f"a {encoding} body is corrupt") from error
    return bytes(decompressed)


def _transcode_to_utf8(body: bytes, content_type: str) -> bytes:
    """Take the character set as a browser does: from a byte order mark, the header, or a meta tag near the top."""
    bom_charsets = [
        name for bom, name in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    ]
    meta_charsets = re.findall(
        f"<meta[^>]*?{_CHARSET_PATTERN}", body[:1024].decode("latin-1").lower()
    )
    for charset in [
        *bom_charsets,
        *re.findall(_CHARSET_PATTERN, content_type),
        *meta_charsets,
    ]:
        try:
            return body.decode(
                "cp1252" if charset in _WESTERN_CHARSETS else charset, "replace"
            ).encode()
        except (LookupError, UnicodeError):
            continue
    return body.decode(errors="replace").encode()
