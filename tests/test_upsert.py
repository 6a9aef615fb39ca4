"""Tests for the scans performed when upserting refetched articles. All pages are fictional."""

from __future__ import annotations

from unittest.mock import patch

from newsloom.jobs import ingest
from newsloom.sources.revised import VersionedTable
from newsloom.sources.store import NewsStore
from tests.support import (
    article_html,
    make_articles_df,
    parse_timestamp,
    frame,
    collect_tuples,
)


def test_upsert_scans_updated_and_inserted_articles_once(spark, tmp_path, capsys):
    store = NewsStore(spark, str(tmp_path / "store"))
    store.import_news(make_articles_df(spark, "old", "kept"))
    base_fetch = {
        "fetched_at": parse_timestamp("2023-12-05 10:00"),
        "html": article_html("Title", "new"),
    }
    fetches = [
        {**base_fetch, "fetch_id": n, "url": f"https://news.example/{n}"}
        for n in (1, 3)
    ]
    with patch.object(
        VersionedTable, "revise", autospec=True, side_effect=VersionedTable.revise
    ) as revise_spy:
        ingest.upsert_latest(store, frame(spark, "article_pages", fetches))
    assert [
        row[1:] for row in collect_tuples(store.revisions(), "url", "text", "revision")
    ] == [
        ("new", 1),
        ("kept", 0),
        ("new", 0),
    ]
    revise_spy.call_args.args[1].explain("formatted")
    scans = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("ReadSchema")
    ]
    assert sum("title:string" in scan for scan in scans) == 1
