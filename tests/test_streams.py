"""Tests for late data, crashes and restarts. All pages, people and articles are fictional."""

from __future__ import annotations

from datetime import date
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from newsloom.jobs import analyze
from newsloom.operators import gazetteer, terms, tone
from newsloom.sources import keyed
from newsloom.sources.store import NewsStore
from newsloom.streaming import base
from newsloom.streaming.entity_streams import (
    EpisodeStream,
    NegativeToneAlertStream,
    WindowStream,
)
from newsloom.streaming.link_streams import (
    FetchLagStream,
    NewLinksStream,
    UrlIndexStream,
)
from newsloom.streaming.store_streams import (
    EditStream,
    ExtractStream,
    IngestStream,
    MonitorStream,
    ScoreStream,
)
from newsloom.streaming.term_streams import DocFrequencyStream
from tests.support import (
    arrow_table,
    article_html,
    parse_timestamp,
    frame,
    listing_html,
    stop_before_finishing,
    collect_tuples,
)

LISTING_URL = "https://city.news.example/online/"
NOON = parse_timestamp("2024-01-01 12:00")


@pytest.fixture(scope="module")
def index(spark):
    return gazetteer.build_index(frame(spark, "gazetteer", [("place", "мост", "мост")]))


@pytest.fixture(scope="module")
def model(spark):
    return tone.fit(
        frame(
            spark,
            "tone_examples",
            [(1, "открыт", "positive"), (2, "рухнул", "negative")],
        )
    )


@pytest.fixture(autouse=True)
def frequent_compaction(monkeypatch):
    monkeypatch.setattr(base.StreamJob, "merge_width", 2)
    monkeypatch.setattr(base.StreamJob, "free_after_seconds", 0)
    monkeypatch.setattr(keyed.KeyedTable, "scanned_rows", 1)


@pytest.fixture
def feed(tmp_path):
    """Return a helper that writes one Parquet file per non-empty input and drains the stream.

    With `twice`, the job crashes after processing the micro-batch and replays it on restart.
    """

    def write_and_drain(job, *rows_per_input, twice=False):
        input_dirs = [tmp_path / table_name for table_name in job.inputs]
        for input_dir, rows in zip(input_dirs, rows_per_input, strict=True):
            input_dir.mkdir(exist_ok=True)
            if rows:
                pq.write_table(
                    arrow_table(input_dir.name, rows),
                    input_dir / f"{uuid4().hex}.parquet",
                )
        if twice:
            original_process = job.process
            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                Exception, match="division by zero"
            ):
                patch.setattr(
                    job,
                    "process",
                    lambda batch, tag: (original_process(batch, tag), 1 / 0),
                )
                job.drain(*map(str, input_dirs))
        job.drain(*map(str, input_dirs))

    return write_and_drain


def make_article_row(news_id, published_at, text, is_analyzed=False):
    return {
        "news_id": news_id,
        "published_at": published_at and parse_timestamp(f"2024-{published_at}"),
        "text": text,
        "is_analyzed": is_analyzed,
    }


def test_ingest_keeps_first_valid_fetch_per_url(spark, tmp_path, feed):
    job = IngestStream(NewsStore(spark, str(tmp_path / "store")))
    feed(job, [(1, "a", NOON, article_html("A")), (2, "b", NOON, None)], twice=True)
    feed(
        job,
        [
            (2, "b", NOON, None),
            (3, "a", NOON, article_html("Edited")),
            (4, "b", NOON, article_html("B")),
        ],
    )
    assert collect_tuples(job.store.news(), "url", "title", "is_analyzed") == [
        ("a", "A", False),
        ("b", "B", False),
    ]
    assert job.store.news().select("news_id").distinct().count() == 2
    assert collect_tuples(job.store.rejects.read(), "fetch_id", "error") == [
        (2, "no_html")
    ]


def test_monitor_analyzes_each_batch_and_recovers_from_compaction_crash(
    spark, tmp_path, feed, index, model
):
    store = NewsStore(spark, str(tmp_path / "store"))
    job = MonitorStream(store, index, model)
    feed(job, [(1, "a", NOON, article_html("A", "Мост открыт."))])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(job, "tidy", lambda: None)
        feed(job, [(2, "b", NOON, article_html("B", "Мост рухнул."))])
    with stop_before_finishing("sentences"):
        job.tidy()
    feed(
        job,
        [
            (3, "a", NOON, article_html("A", "Мост.")),
            (4, "c", NOON, article_html("C", "Мост рухнул.")),
        ],
    )

    assert collect_tuples(store.news(), "url", "is_analyzed") == [
        ("a", True),
        ("b", True),
        ("c", True),
    ]
    assert collect_tuples(store.sentences().selectExpr("tonality[0].label")) == [
        ("negative",),
        ("negative",),
        ("positive",),
    ]
    assert (
        len(list((tmp_path / "store" / "articles").glob("0*")))
        == len(store.articles.batches())
        == 1
    )


def test_edit_stream_records_each_change_exactly_once_despite_crashes(
    spark, tmp_path, feed, index
):
    store = NewsStore(spark, str(tmp_path / "store"))
    job = EditStream(store)
    earlier = parse_timestamp("2024-01-01 11:00")
    later = parse_timestamp("2024-01-01 13:00")
    first_batch = [
        (1, "a", NOON, article_html("A", "Мост.")),
        (2, "a", NOON, article_html("B", "Мост.")),
    ]
    with stop_before_finishing("changes"):
        feed(job, first_batch * 2)
    feed(job, [])
    analyze.extract_pending(store, index)
    second_batch = [
        (3, "a", earlier, article_html("Stale")),
        (4, "a", NOON, article_html("C", "Мост.")),
    ]
    second_batch += [
        (fetch_id, "a", later, article_html("C", "Мост рухнул.")) for fetch_id in (5, 6)
    ]
    feed(job, first_batch + second_batch, twice=True)
    assert collect_tuples(
        job.result(), "fetch_id", "action", "title", "is_analyzed"
    ) == [
        (1, "inserted", "A", False),
        (2, "edited", "B", False),
        (4, "edited", "C", True),
        (5, "edited", "C", False),
    ]
    analyze.extract_pending(store, index)
    assert collect_tuples(store.news(), "text", "is_analyzed") == [
        ("Мост рухнул.", True)
    ]
    assert collect_tuples(store.sentences(), "sentence") == [("Мост рухнул.",)]


def test_link_is_requested_unless_valid_page_was_stored_before_poll(
    spark, tmp_path, feed
):
    news_df = frame(spark, "news", [(1, LISTING_URL + "old")])
    job = UrlIndexStream(
        spark, str(tmp_path / "state"), str(tmp_path / "index"), news_df
    )
    listing = listing_html("b", "old", "a", "b")
    later = parse_timestamp("2024-01-01 13:00")
    pages = [
        (1, LISTING_URL + "a", NOON, article_html("A")),
        (2, LISTING_URL + "b", NOON, None),
    ]
    feed(job, [(1, LISTING_URL, NOON, listing)] * 2, pages, twice=True)
    feed(
        job,
        [
            (1, LISTING_URL, NOON, listing),
            (2, LISTING_URL, later, listing),
            (3, LISTING_URL, later, None),
        ],
        [],
    )
    assert collect_tuples(job.result(), "fetch_id", "n_known", "to_fetch") == [
        (1, 1, [LISTING_URL + "b", LISTING_URL + "a"]),
        (2, 2, [LISTING_URL + "b"]),
        (3, 0, []),
    ]


def test_extraction_marks_articles_without_mentions_as_processed(
    spark, tmp_path, feed, index
):
    job = ExtractStream(NewsStore(spark, str(tmp_path / "store")), index)
    with stop_before_finishing("extracted"):
        feed(
            job,
            [
                make_article_row(1, None, "А.Б. Орлов на мосту."),
                make_article_row(2, None, None),
                make_article_row(3, None, "Мост.", None),
            ],
        )
    feed(job, [])
    assert collect_tuples(job.store.sentences(), "news_id", "kind") == [
        (1, "person"),
        (1, "place"),
    ]
    assert collect_tuples(job.store.extracted.read(), "news_id") == [(1,), (2,)]


def test_replayed_batch_is_scored_once(spark, tmp_path, feed, model):
    job = ScoreStream(NewsStore(spark, str(tmp_path / "store")), model)
    feed(
        job,
        [(1, 1, "place", "рухнул", False), (2, 1, "place", "рухнул", True)],
        twice=True,
    )
    assert collect_tuples(job.store.scores.read(), "sentence_id", "tonality.label") == [
        (1, ["negative", "positive"])
    ]


def test_new_links_are_deduplicated_across_all_batches(spark, tmp_path, feed):
    job = NewLinksStream(
        spark,
        str(tmp_path / "state"),
        frame(spark, "news", [(1, LISTING_URL + "stored")]),
    )
    feed(job, [(1, LISTING_URL, NOON, listing_html("stored", "a", "a"))], twice=True)
    feed(job, [(2, LISTING_URL, parse_timestamp("2001-01-01"), listing_html("b", "a"))])
    assert collect_tuples(job.result(), "url", "fetch_id", "pos") == [
        (LISTING_URL + "a", 1, 1),
        (LISTING_URL + "b", 2, 0),
    ]


def test_late_poll_updates_or_retracts_fetch_match(spark, tmp_path, feed):
    job = FetchLagStream(spark, str(tmp_path / "state"))
    fetches_by_id = {
        1: ("a", "10:00"),
        2: ("a", "12:30"),
        3: ("b", "13:00"),
        4: ("c", "13:00:00.001"),
    }
    feed(
        job,
        [],
        [
            (n, LISTING_URL + path, parse_timestamp(f"2024-01-01 {time}"), "<p>")
            for n, (path, time) in fetches_by_id.items()
        ],
    )
    feed(
        job,
        [(1, LISTING_URL, NOON, listing_html("a", "b", "c"))],
        [(5, LISTING_URL + "c", NOON, None)],
        twice=True,
    )
    assert [row[2:] for row in collect_tuples(job.result())] == [
        (2, 1800),
        (3, 3600),
        (None, None),
    ]
    feed(
        job,
        [(2, LISTING_URL, parse_timestamp("2024-01-01 09:59"), listing_html("a", "b"))],
        [],
    )
    assert [row[2:] for row in collect_tuples(job.result())] == [
        (1, 60),
        (None, None),
        (None, None),
    ]


def test_term_counts_include_articles_without_text(spark, tmp_path, feed):
    job = DocFrequencyStream(
        spark,
        str(tmp_path / "state"),
        terms.stop_list(frame(spark, "stop_words", [("и",)])),
    )
    feed(
        job, [make_article_row(1, None, "мост и мост"), make_article_row(2, None, None)]
    )
    feed(job, [make_article_row(3, None, " мост")], twice=True)
    assert collect_tuples(
        job.result().selectExpr("term", "occurrences", "doc_freq", "round(exp(idf), 3)")
    ) == [
        ("", 1, 1, 2.0),
        ("мост", 3, 2, 1.333),
    ]


def test_late_article_updates_earlier_windows(spark, tmp_path, feed, index):
    job = WindowStream(spark, str(tmp_path / "state"), index)
    feed(
        job,
        [
            make_article_row(1, "03-10 00:00", "мост и мост"),
            make_article_row(2, None, "мост"),
        ],
    )
    feed(job, [make_article_row(3, "03-04 23:59", "мост")], twice=True)
    windows = collect_tuples(job.result(), "window_start", "mentions", "articles")
    assert [row[1:] for row in windows] == [(1, 1)] * 6 + [(3, 2)] + [(2, 1)] * 6
    assert windows[6][0] == date(2024, 3, 4)


def test_late_article_merges_two_episodes(spark, tmp_path, feed, index):
    job = EpisodeStream(spark, str(tmp_path / "state"), index)
    feed(
        job,
        [
            make_article_row(n, published_at, "мост")
            for n, published_at in enumerate(
                ["01-01 12:00", "01-05 12:00", "01-07 12:01"]
            )
        ],
    )
    assert job.result().count() == 3
    feed(job, [make_article_row(9, "01-03 12:00", "мост")], twice=True)
    assert collect_tuples(job.result(), "started_at", "ended_at", "articles") == [
        (NOON, parse_timestamp("2024-01-05 12:00"), 3),
        (parse_timestamp("2024-01-07 12:01"), parse_timestamp("2024-01-07 12:01"), 1),
    ]


def test_alert_fires_once_for_article_that_reaches_threshold(
    spark, tmp_path, feed, index, model
):
    job = NegativeToneAlertStream(spark, str(tmp_path / "state"), index, model)
    feed(
        job,
        [
            make_article_row(
                1, "01-01 10:00", "Мост рухнул. Мост открыт. Мост, мост рухнул."
            )
        ],
        twice=True,
    )
    assert collect_tuples(job.result()) == []
    feed(
        job,
        [
            make_article_row(2, "01-01 09:00", "Мост рухнул. " * 2),
            make_article_row(3, "01-01 08:00", "Мост рухнул."),
        ],
    )
    feed(job, [make_article_row(4, "01-01 11:00", "Мост рухнул. " * 3)])
    assert collect_tuples(job.result()) == [("place", "мост", date(2024, 1, 1), 2, 4)]


def test_follow_reads_each_committed_append_exactly_once(spark, tmp_path, index):
    table = NewsStore(spark, str(tmp_path / "store")).articles
    job = EpisodeStream(spark, str(tmp_path / "state"), index)
    for news_id in (1, 2):
        news_df = frame(
            spark, "news", [make_article_row(news_id, "01-01 12:00", "мост")]
        )
        with stop_before_finishing("articles"):
            table.append(news_df)
        table.append(news_df)
        table.compact()
        job.follow(table, poll_seconds=None).awaitTermination()
    assert collect_tuples(job.result(), "articles") == [(2,)]


def test_follow_starts_from_latest_revisions_and_ignores_later_edits(
    spark, tmp_path, index
):
    table = NewsStore(spark, str(tmp_path / "store")).articles
    job = EpisodeStream(spark, str(tmp_path / "state"), index)
    table.append(frame(spark, "news", [make_article_row(1, "01-01 12:00", "ничего")]))
    for revision in (1, 2):
        table.revise(
            frame(
                spark,
                table.schema,
                [{**make_article_row(1, "01-01 12:00", "мост"), "revision": revision}],
            )
        )
        job.follow(table, poll_seconds=None).awaitTermination()
    assert collect_tuples(job.result(), "articles") == [(1,)]
