"""Write pages to WARC files, read WARC records, and assemble records into captures.

A capture is a main record (response, revisit or resource) plus the request and metadata records
linked to it by `WARC-Concurrent-To`. Crawlers differ in the direction of these links and may write the
records to different files, so captures are assembled with joins rather than by position within a file.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, count
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, octet_length, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsloom.llm import warc_format
from newsloom.llm.inputs import clean_text, deduplicate_by_id, materialize_for_join
from newsloom.operators.joins import salted_join, shuffle_partitions
from newsloom.operators.ordering import first_per_group
from newsloom.sources import blobs
from newsloom.sources.scratch import materialize

RECORD_SCHEMA = (
    "archive string, position bigint, record_id string, type string, target_uri string, date string, "
    "concurrent_to array<string>, refers_to string, http_head string, "
    "fields array<struct<name: string, value: string>>, payload binary, payload_bytes bigint, "
    "payload_digest string, error string"
)

_IS_MAIN_RECORD = "type IN ('response', 'revisit', 'resource')"
_IS_ATTACHED_RECORD = "type IN ('request', 'metadata')"

_BATCH_BYTES = 8 << 20
_HOST_AND_PATH = re.compile(r"(?:[\w+.-]+://(?:[^/?#@]*@)?([^/?#]*)([^#]*))?")


def write(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    revisit_min_bytes: int = 0,
    archive_bytes: int = 1 << 30,
    level: int = 3,
) -> int:
    """Write pages (page_id, url, html) as `.warc.gz` files to the new or empty folder `path`; return the page count.

    Each page produces a request, a response and a metadata record containing its `page-id`. Identical
    payloads of at least `revisit_min_bytes` are deduplicated: the page with the largest id gets the
    response, and the others get a revisit record referring to it. Only digests are grouped to find duplicates.

    A null html is written as an empty payload and a null url as `about:blank`. Spaces, angle brackets and
    control characters in a url are percent-encoded. Rows with a null id are dropped, and for duplicate
    ids the row with the greatest html is kept. Empty input produces no files.
    """
    page_columns = (
        col("page_id").cast("bigint"),
        clean_text("url").alias("url"),
        clean_text("html").alias("html"),
    )
    unique_pages = deduplicate_by_id(pages.select(*page_columns), "page_id", "html")
    captures = unique_pages.join(
        _find_revisits(unique_pages, revisit_min_bytes), "page_id", "left"
    )
    folder = blobs.create_output_folder(pages.sparkSession, path)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            batch.slice(start, 256)
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        serialized_captures = (
            _serialize_capture(page, date, level)
            for sub_batch in sub_batches
            for page in sub_batch.to_pylist()
        )
        for file_index, first_capture in enumerate(serialized_captures):
            filename = (
                f"pages-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
            )
            with blobs.create_file(f"{folder}/{filename}") as stream:
                file_size, page_count = (
                    stream.write(_serialize_warcinfo(filename, date, level)),
                    0,
                )
                for capture in chain([first_capture], serialized_captures):
                    file_size, page_count = (
                        file_size + stream.write(capture),
                        page_count + 1,
                    )
                    if file_size >= archive_bytes:
                        break
            yield pa.record_batch({"pages": [page_count]})

    rows = captures.selectExpr("page_id", "url", "binary(html) AS payload", "original")
    return (
        rows.mapInArrow(write_partition, "pages bigint").agg(F.sum("pages")).first()[0]
        or 0
    )


def read(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read all `.warc` and `.warc.gz` files under `path`, streaming one row per record; see `RECORD_SCHEMA`.

    `payload_bytes` and `payload_digest` are computed from the raw bytes after the HTTP headers; a
    revisit has only its declared digest. If `payloads` is false, the `payload` column is null.
    A corrupt file yields the valid records before the corruption, then one row with only an `error`.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for record in (
            record
            for batch in batches
            for file in batch["path"].to_pylist()
            for record in _read_records(file)
        ):
            if not payloads:
                record.pop("payload", None)
            rows.append(record)
            buffered_bytes += 2048 + len(record.get("payload", b""))
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    warc_files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return (
        warc_files.select("path")
        .repartition(shuffle_partitions(spark))
        .mapInArrow(parse_partition, schema)
    )


def assemble_captures(records: DataFrame, attached_per_row: int = 1000) -> DataFrame:
    """Join records into one nested row per capture: capture_id, part, response, requests and metadata.

    A request or metadata record is assigned to a main record directly linked to it in either direction,
    or else to one that is two links away; ties go to the smallest id. Unmatched records still produce
    a row, with a null `response`. Records are deduplicated across archives. A capture with more than
    about `attached_per_row` records is split across additional rows, with `part` greater than 0.
    Other record types and `error` rows are ignored.
    """
    record_key = expr("coalesce(record_id, concat(archive, '#', position))")
    capture_records = (
        records.select(StructType.fromDDL(RECORD_SCHEMA).names)
        .drop("error")
        .where(f"{_IS_MAIN_RECORD} OR {_IS_ATTACHED_RECORD}")
    )
    deduplicated = first_per_group(
        capture_records.withColumn("record_id", record_key),
        ["record_id"],
        ["archive", "position"],
    )
    unique_records = materialize(deduplicated).frame
    main_records = unique_records.where(_IS_MAIN_RECORD)

    attached = unique_records.where(_IS_ATTACHED_RECORD).join(
        _resolve_capture_ids(unique_records, main_records), "record_id", "left"
    )
    attached = attached.selectExpr(
        "coalesce(capture_id, array_min(concurrent_to), record_id) AS capture_id",
        "record_id",
        "type",
        "struct(date, record_id, target_uri, http_head, fields, payload) AS record",
    )
    attached = materialize(attached).frame
    large_captures = (
        attached.groupBy("capture_id").count().where(col("count") > attached_per_row)
    )
    with_counts = salted_join(
        attached,
        large_captures,
        "capture_id",
        "left",
        counts=large_captures,
        spread_by="record_id",
    )
    part = expr(
        f"coalesce(int(pmod(xxhash64(record_id), ceil(count / {attached_per_row}))), 0) AS part"
    )
    aggregated = with_counts.groupBy("capture_id", part).agg(
        expr(
            "sort_array(collect_list(if(type = 'request', record, NULL))) AS requests"
        ),
        expr(
            "sort_array(collect_list(if(type = 'metadata', record, NULL))) AS metadata"
        ),
    )

    response = struct(*main_records.drop("concurrent_to", "fields").columns).alias(
        "response"
    )
    responses = main_records.select(
        expr("record_id AS capture_id"), expr("0 AS part"), response
    )
    array_columns = {
        name: expr(f"coalesce({name}, array())") for name in ("requests", "metadata")
    }
    return responses.join(aggregated, ["capture_id", "part"], "full").withColumns(
        array_columns
    )


def _resolve_capture_ids(records: DataFrame, main_records: DataFrame) -> DataFrame:
    """Find the `capture_id` of each `record_id` within two hops of a main record, treating links as undirected."""
    directed_edges = records.selectExpr(
        "record_id AS naming", "explode(concurrent_to) AS named"
    )
    edges = directed_edges.selectExpr(
        "stack(2, naming, named, named, naming) AS (record_id, neighbour)"
    )
    degrees = materialize(edges.groupBy("neighbour").count().where("count > 1")).frame

    def propagate_capture_ids(frontier: DataFrame) -> DataFrame:
        frontier = frontier.toDF("neighbour", "capture_id")
        joined = salted_join(
            edges, frontier, "neighbour", counts=degrees, spread_by="record_id"
        )
        return joined.groupBy("record_id").agg(F.min("capture_id").alias("capture_id"))

    one_hop = materialize(
        propagate_capture_ids(main_records.select("record_id", "record_id"))
    ).frame
    candidates = one_hop.toDF("record_id", "near").join(
        propagate_capture_ids(one_hop).toDF("record_id", "far"), "record_id", "full"
    )
    return candidates.selectExpr("record_id", "coalesce(near, far) AS capture_id")


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return the pages with a duplicate payload, each with the `original` page that stores it."""
    eligible_pages = pages.where(octet_length("html") >= min_bytes)
    digests = materialize(
        eligible_pages.selectExpr("page_id", "url", "unhex(sha2(html, 256)) AS digest")
    ).frame
    groups = digests.groupBy("digest").agg(
        expr("max(struct(page_id, url)) AS original"), expr("count(*) AS count")
    )
    duplicate_groups = materialize(groups.where("count > 1")).frame
    duplicate_pages = salted_join(
        digests.drop("url"),
        duplicate_groups,
        "digest",
        counts=duplicate_groups,
        spread_by="page_id",
    )
    return materialize_for_join(
        duplicate_pages.where("page_id != original.page_id").select(
            "page_id", "original"
        )
    )


def _serialize_capture(page: dict[str, Any], date: str, level: int) -> bytes:
    """Serialize a page's three records. Record ids are deterministic, so a retried task writes identical output."""
    uri = _target_uri(page)
    main_id = _record_id("main", date, page)
    original = page["original"]

    def build_record(
        record_type: str,
        record_id: str,
        media_type: str,
        block: bytes,
        extra_headers: dict[str, str],
    ) -> bytes:
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": uri,
        }
        return warc_format.serialize(
            {**headers, **extra_headers, "Content-Type": media_type}, block, level
        )

    main_type, body = ("revisit", b"") if original else ("response", page["payload"])
    payload_headers = {
        "WARC-Payload-Digest": f"sha1:{warc_format.payload_digest(page['payload'])}"
    }
    if original:
        payload_headers |= {
            "WARC-Profile": warc_format.REVISIT_PROFILE,
            "WARC-Refers-To": _record_id("main", date, original),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    host, resource = _HOST_AND_PATH.match(uri).groups("")
    request = (
        f"GET /{resource.removeprefix('/')} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    )
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}"
    response = f"{http_head}\r\n\r\n".encode() + body
    link_headers = {"WARC-Concurrent-To": main_id}
    metadata = warc_format.serialize_fields({"page-id": str(page["page_id"])})
    return (
        build_record(
            "request",
            _record_id("request", date, page),
            "application/http;msgtype=request",
            request,
            link_headers,
        )
        + build_record(
            main_type,
            main_id,
            "application/http;msgtype=response",
            response,
            payload_headers,
        )
        + build_record(
            "metadata",
            _record_id("metadata", date, page),
            "application/warc-fields",
            metadata,
            link_headers,
        )
    )


def _serialize_warcinfo(filename: str, date: str, level: int) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {filename}').urn}>",
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    block = warc_format.serialize_fields(
        {"software": "newsloom", "format": "WARC File Format 1.1"}
    )
    return warc_format.serialize(headers, block, level)


def _record_id(role: str, date: str, page: dict[str, Any]) -> str:
    name = f"{role} {date} {page['page_id']} {page['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict[str, Any]) -> str:
    return (
        re.sub(r"[\s\x00-\x1f\x7f<>]", lambda match: quote(match[0]), page["url"])
        or "about:blank"
    )


def _read_records(path: str) -> Iterator[dict[str, Any]]:
    """Yield a file's records. Corrupt data ends the file with an error row, whereas an I/O error fails the task."""
    positions = count()
    with blobs.open_file(path) as file:
        try:
            for record in warc_format.parse(file):
                yield {"archive": path, "position": next(positions), **record}
        except ValueError as error:
            yield {"archive": path, "position": next(positions), "error": str(error)}
