"""Tests for WARC reading and writing. Pages and archives are synthetic; some archives are intentionally corrupted."""

from __future__ import annotations

import base64
import gzip
import hashlib
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from newsloom.llm import queries, warc
from newsloom.llm.inputs import TABLE_SCHEMAS
from tests.llm.corpus import read_column_by_key
from tests.support import arrow_table, data_dir, frame, collect_dicts, collect_tuples

WARC_LIKE_BODY = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
LONG_BODY = "<p>long</p>" * 400_000


def digest(html):
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


def record(kind, name, *concurrent_ids, block=b""):
    headers = [
        f"warc-type: {kind}",
        *(
            f"WARC-Concurrent-To:\r\n <{concurrent_id}>"
            for concurrent_id in concurrent_ids
        ),
    ]
    headers += [f"WARC-Record-ID: <{name}>"] * bool(name)
    return (
        "\r\n".join(
            ["WARC/1.0", *headers, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def test_warc_captures_query_matches_brute_force(spark):
    pages = {
        page_id: html or ""
        for page_id, html in sorted(
            read_column_by_key("pages", "page_id", "html").items()
        )
    }
    original_ids = {html: page_id for page_id, html in pages.items()}
    type_and_original = {
        n: (
            ("response", None)
            if original_ids[html] == n
            else ("revisit", original_ids[html])
        )
        for n, html in pages.items()
    }
    expected = [
        (page_id, len(html.encode()), digest(html), *type_and_original[page_id])
        for page_id, html in pages.items()
    ]
    assert collect_tuples(queries.warc_captures(spark, data_dir("sf0.01"))) == expected


def test_highest_id_stores_payload_and_duplicates_become_revisits(spark, tmp_path):
    pages = [
        (1, "http://a.example/x y\r\nEvil: 1", WARC_LIKE_BODY),
        (7, None, WARC_LIKE_BODY),
        (3, "", WARC_LIKE_BODY),
        (3, "", WARC_LIKE_BODY),
    ]
    pages += [
        (4, "u", None),
        (-5, "u", ""),
        (2**40, "u", LONG_BODY),
        (None, "u", "no id"),
        (1, "u", "a lesser html"),
    ]
    table = arrow_table(f"{TABLE_SCHEMAS['pages']}, digest int, original int", pages)
    pq.write_table(table, tmp_path / "pages.parquet")
    assert collect_tuples(queries.warc_captures(spark, str(tmp_path))) == [
        (-5, 0, digest(""), "revisit", 4),
        (1, len(WARC_LIKE_BODY) + 1, digest(WARC_LIKE_BODY), "revisit", 7),
        (3, len(WARC_LIKE_BODY) + 1, digest(WARC_LIKE_BODY), "revisit", 7),
        (4, 0, digest(""), "response", None),
        (7, len(WARC_LIKE_BODY) + 1, digest(WARC_LIKE_BODY), "response", None),
        (2**40, len(LONG_BODY), digest(LONG_BODY), "response", None),
    ]


def test_archives_roll_over_and_are_standard_gzip(spark, tmp_path):
    rows = [(n, f"https://user@a.example/{n}?q#top", f"<p>{n}") for n in range(3)]
    pages_df = frame(spark, TABLE_SCHEMAS["pages"], rows).coalesce(1)
    output_dir = tmp_path / "two words"
    assert (
        warc.write(
            pages_df, str(output_dir), datetime(2024, 1, 2, tzinfo=UTC), archive_bytes=1
        )
        == 3
    )
    contents = sorted(
        gzip.decompress(file.read_bytes()) for file in output_dir.glob("*.warc.gz")
    )
    assert [content.count(b"WARC/1.1\r\nWARC-Type: ") for content in contents] == [
        4,
        4,
        4,
    ]
    assert b"GET /0?q HTTP/1.1\r\nHost: a.example\r\n" in b"".join(contents)
    responses_df = warc.read(spark, str(output_dir)).where("type = 'response'")
    assert collect_tuples(responses_df, "payload", "date") == [
        (f"<p>{n}".encode(), "2024-01-02T00:00:00Z") for n in range(3)
    ]
    with pytest.raises(FileExistsError):
        warc.write(pages_df, str(output_dir))


def test_assembles_captures_across_files_regardless_of_reference_direction(
    spark, tmp_path
):
    hot_key_records = [record("metadata", f"note{n}", "hot") for n in range(30)]
    first_records = [
        record("warcinfo", "info"),
        record("request", "q1", "r1"),
        record("response", "r2", "q2", block=b"two"),
    ]
    second_records = [
        record("response", "r1", block=b"one"),
        record("request", "q2"),
        record("metadata", "m2", "q2"),
    ]
    orphan_records = [
        record("request", "q3", "lost"),
        record("metadata", "m3", "lost"),
        record("resource", None),
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join(first_records + hot_key_records + second_records[:1])
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(
            b"".join([*second_records, *orphan_records, record("revisit", "hot")])
        )
    )

    rows = collect_dicts(
        warc.assemble_captures(warc.read(spark, str(tmp_path)), attached_per_row=10)
    )
    captures = {
        row["capture_id"]: (
            row["response"] and row["response"]["payload"],
            [item["record_id"] for item in row["requests"] + row["metadata"]],
        )
        for row in rows
    }
    assert captures["r1"] == (b"one", ["q1"])
    assert captures["r2"] == (b"two", ["q2", "m2"])
    assert captures["lost"] == (None, ["q3", "m3"])
    hot_key_counts = [
        len(row["metadata"]) for row in rows if row["capture_id"] == "hot"
    ]
    assert (len(hot_key_counts), sum(hot_key_counts), len(rows)) == (3, 30, 7)


def test_corruption_skips_only_remainder_of_affected_file(spark, tmp_path):
    valid_record = record("resource", "a", block=b"x")
    record_to_truncate = record("resource", "b", block=bytes(range(256)))
    corrupt_files = {
        "cut.warc": valid_record + record_to_truncate[:-50],
        "noise.warc": valid_record + b"noise",
        "cut.warc.gz": gzip.compress(valid_record)
        + gzip.compress(record_to_truncate)[:-50],
        "noise.warc.gz": gzip.compress(valid_record) + b"noise",
    }
    for name, content in {**corrupt_files, "empty.warc": b""}.items():
        (tmp_path / name).write_bytes(content)
    records_df = warc.read(spark, str(tmp_path)).selectExpr(
        "position", "record_id", "error IS NOT NULL"
    )
    assert collect_tuples(records_df) == [(0, "a", False)] * 4 + [(1, None, True)] * 4


def test_empty_input_returns_no_rows(spark, tmp_path):
    pq.write_table(arrow_table(TABLE_SCHEMAS["pages"], []), tmp_path / "pages.parquet")
    assert collect_tuples(queries.warc_captures(spark, str(tmp_path))) == []
