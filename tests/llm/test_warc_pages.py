"""Tests for extracting pages from WARC captures. Responses are synthetic; some are intentionally corrupted."""

from __future__ import annotations

import gzip
import zlib

import pyarrow as pa
import pytest

from newsloom.llm import warc, warc_format
from newsloom.llm.inputs import TABLE_SCHEMAS
from newsloom.llm.warc_pages import extract_pages
from tests.support import frame, collect_dicts, collect_tuples

PAGE = "<p>Привет, мир</p>"
PAGE_WITH_META_CHARSET = f'<META charset="KOI8-R">{PAGE}'
GZIPPED_PAGE = gzip.compress(PAGE.encode())
CHUNKED_HEADER = "Transfer-Encoding: chunked"


def encode_chunked(body):
    chunks = [body[offset : offset + 11] for offset in range(0, len(body), 11)]
    return (
        b"".join(b"%x;note\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\n\r\n"
    )


# Test case name -> (header lines, raw body, expected html, expected error).
RESPONSES = {
    "plain": ("Content-Type: text/html", PAGE.encode(), PAGE, None),
    "chunked gzip": (
        f"{CHUNKED_HEADER}\r\nContent-Encoding: GZIP",
        encode_chunked(GZIPPED_PAGE),
        PAGE,
        None,
    ),
    "joined chunks": (CHUNKED_HEADER, PAGE.encode(), PAGE, None),
    "deflate": ("Content-Encoding: deflate", zlib.compress(PAGE.encode()), PAGE, None),
    "two codings": (
        "Content-Encoding: gzip, br",
        pa.compress(GZIPPED_PAGE, "brotli", asbytes=True),
        PAGE,
        None,
    ),
    "header charset": (
        "Content-Type: text/html; charset=windows-1251",
        PAGE_WITH_META_CHARSET.encode("cp1251"),
        PAGE_WITH_META_CHARSET,
        None,
    ),
    "meta charset": (
        "Content-Type: text/html; charset=zlib",
        PAGE_WITH_META_CHARSET.encode("koi8-r"),
        PAGE_WITH_META_CHARSET,
        None,
    ),
    "byte order mark": (
        "Content-Type: text/html; charset=koi8-r",
        PAGE.encode("utf-16"),
        PAGE,
        None,
    ),
    "western": (
        "Content-Type: text/plain; charset=ISO-8859-1",
        b"\x93\xe9\x94",
        "“é”",
        None,
    ),
    "stray byte": ("Server: x", b"a\xffb", "a�b", None),
    "empty": ("Content-Encoding: gzip", b"", "", None),
    "image": ("Content-Type: image/png", b"\x89PNG", None, None),
    "cut chunks": (
        CHUNKED_HEADER,
        b"ffffffffffffffff\r\nabc",
        None,
        "a chunked body is cut off",
    ),
    "cut gzip": (
        "Content-Encoding: gzip",
        GZIPPED_PAGE[:-12],
        None,
        "a gzip body is corrupt",
    ),
    "bomb": (
        "Content-Encoding: gzip",
        gzip.compress(bytes(1 << 22)),
        None,
        "a body inflates beyond 1000 bytes",
    ),
}


def record(kind, name, lines="Server: x", body=b"", **extra_headers):
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<{name}>",
        "Content-Type": "application/http",
        **extra_headers,
    }
    return warc_format.serialize(
        headers, f"HTTP/1.1 200 OK\r\n{lines}\r\n\r\n".encode() + body, 1
    )


@pytest.fixture(scope="module")
def pages(spark, tmp_path_factory):
    crawl_dir = tmp_path_factory.mktemp("crawl")
    digest = f"sha1:{warc_format.payload_digest(encode_chunked(GZIPPED_PAGE))}"
    non_response_records = [
        record("revisit", "by id", **{"WARC-Refers-To": "<header charset>"}),
        record("revisit", "by digest", **{"WARC-Payload-Digest": digest}),
        record("revisit", "orphan", **{"WARC-Refers-To": "<elsewhere>"}),
        record("request", "unanswered"),
    ]
    response_records = [
        record("response", name, lines, body)
        for name, (lines, body, *_) in RESPONSES.items()
    ]
    (crawl_dir / "a.warc.gz").write_bytes(b"".join(response_records))
    (crawl_dir / "b.warc.gz").write_bytes(b"".join(non_response_records))
    rows = collect_dicts(
        extract_pages(
            warc.assemble_captures(warc.read(spark, str(crawl_dir))), max_bytes=1000
        )
    )
    assert len(rows) == len(RESPONSES) + 3
    return {row["capture_id"]: row for row in rows}


@pytest.mark.parametrize("name", RESPONSES)
def test_decodes_response_body_like_a_browser(pages, name):
    assert (pages[name]["status"], pages[name]["html"], pages[name]["error"]) == (
        200,
        *RESPONSES[name][2:],
    )


def test_revisit_resolves_to_original_response(pages):
    assert (pages["by id"]["html"], pages["by id"]["media_type"]) == (
        PAGE_WITH_META_CHARSET,
        "text/html",
    )
    assert pages["by digest"]["html"] == PAGE
    assert (pages["orphan"]["html"], pages["orphan"]["error"]) == (
        None,
        "the original is missing",
    )


@pytest.mark.parametrize("count", [0, 90])
def test_pages_round_trip_when_one_third_are_duplicates(
    spark, tmp_path, without_broadcast, count
):
    rows = [
        (n, f"https://a.example/{n:02d}", f"{PAGE}{n}" * n**2 if n % 3 else PAGE)
        for n in range(count)
    ]
    warc.write(frame(spark, TABLE_SCHEMAS["pages"], rows), str(tmp_path))
    pages_df = extract_pages(warc.assemble_captures(warc.read(spark, str(tmp_path))))
    assert collect_tuples(pages_df, "url", "html") == [row[1:] for row in rows]
