"""All pages, people and articles in these tests are fictional."""

from __future__ import annotations

import os
import shutil
from pathlib import Path
from urllib.parse import urlparse

import pytest

from newsloom.jobs import analyze, ingest, maintain
from newsloom.operators import gazetteer, mentions, tone
from newsloom.sources import scratch
from newsloom.sources.batches import BatchTable, publish, superseded
from newsloom.sources.store import NewsStore
from tests.support import (
    article_html,
    make_articles_df,
    parse_timestamp,
    frame,
    listing_html,
    stop_before_finishing,
    collect_tuples,
)

LISTING_URL = "https://city.news.example/online/"
NOON = parse_timestamp("2024-01-01 12:00")
EVENING = parse_timestamp("2024-01-01 20:00")
OLD_TONE = [{"label": "old", "score": 1.0}]
GAZETTEER_ENTRIES = [
    ("person", "Иван Петров", "Иван Петров"),
    ("place", "планетарий", "планетарий"),
]


@pytest.fixture(scope="module")
def index(spark):
    return gazetteer.build_index(frame(spark, "gazetteer", GAZETTEER_ENTRIES))


@pytest.fixture(scope="module")
def model(spark):
    return tone.fit(
        frame(
            spark,
            "tone_examples",
            [(1, "открыл", "positive"), (2, "закрыт", "negative")],
        )
    )


def create_seeded_store(spark, store_dir):
    store = NewsStore(spark, str(store_dir))
    news = [
        (1, LISTING_URL + "known", "T", NOON, "Планетарий закрыт.", 0, False),
        (2, LISTING_URL + "known", "T", NOON, None, 0, False),
        (3, LISTING_URL + "done", "T", NOON, "Планетарий был.", 0, True),
        (2**40, LISTING_URL + "unflagged", "T", NOON, "Планетарий есть.", 0, None),
    ]
    sentences = [
        (1, 3, "place", "закрыт", False, OLD_TONE),
        (2, 3, "person", "a", True, OLD_TONE),
        (3, 3, "place", "b", None, None),
    ]
    store.import_news(frame(spark, "news", news))
    store.import_sentences(frame(spark, "mention_sentences", sentences))
    return store


def run_all(store, index, model):
    listings = [
        (
            1,
            LISTING_URL,
            NOON,
            listing_html("known", "new", "new", "broken", "unfetched"),
        )
    ]
    fetches = [
        (1, LISTING_URL + "new", NOON, None),
        (
            2,
            LISTING_URL + "new",
            EVENING,
            article_html("First", "Иван Петров открыл планетарий.", "Всё."),
        ),
        (3, LISTING_URL + "new", NOON, article_html("Edited")),
        (4, LISTING_URL + "known", NOON, article_html("Known")),
        (5, LISTING_URL + "broken", NOON, article_html("Broken", date="вчера")),
        (6, LISTING_URL + "unlisted", NOON, article_html("Unlisted")),
    ]
    spark = store.spark
    ingest.ingest_listed_articles(
        store,
        frame(spark, "listing_pages", listings),
        frame(spark, "article_pages", fetches * 2),
    )
    analyze.extract_pending(store, index)
    analyze.score_pending(store, model)


def snapshot_store(store):
    return (
        collect_tuples(store.news()),
        collect_tuples(store.sentences()),
        collect_tuples(store.rejects.read()),
    )


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory, index, model):
    store = create_seeded_store(spark, tmp_path_factory.mktemp("store"))
    run_all(store, index, model)
    return store


def test_pipeline_produces_scored_sentences_from_listed_pages(finished):
    assert collect_tuples(finished.fetched_news(), "url", "fetch_id", "title") == [
        (LISTING_URL + "new", 2, "First")
    ]
    assert collect_tuples(finished.rejects.read(), "fetch_id", "error") == [
        (1, "no_html"),
        (5, "bad_date"),
    ]
    assert [
        is_analyzed
        for _, is_analyzed in collect_tuples(finished.news(), "news_id", "is_analyzed")
    ] == [True, True, True, None, True]
    sentences_df = finished.sentences().selectExpr(
        "sentence", "kind", "is_analyzed", "tonality[0].label"
    )
    assert collect_tuples(sentences_df) == [
        ("a", "person", True, "old"),
        ("b", "place", None, None),
        ("Иван Петров открыл планетарий.", "person", True, "positive"),
        ("Иван Петров открыл планетарий.", "place", True, "positive"),
        ("Планетарий закрыт.", "place", True, "negative"),
        ("закрыт", "place", True, "negative"),
    ]
    assert finished.sentences().select("sentence_id").distinct().count() == 6


def test_pipeline_is_idempotent(finished, index, model):
    before = snapshot_store(finished)
    run_all(finished, index, model)
    assert snapshot_store(finished) == before


def test_drained_queues_scan_no_files(finished):
    assert (
        finished.pending_news().rows.inputFiles()
        == finished.pending_sentences().rows.inputFiles()
        == []
    )


def test_rerun_recovers_from_crash_at_any_write(
    spark, tmp_path, finished, index, model
):
    store = create_seeded_store(spark, tmp_path)
    for table_name in ("rejects", "articles", "sentences", "extracted", "scores"):
        with stop_before_finishing(table_name):
            run_all(store, index, model)
    run_all(store, index, model)
    assert snapshot_store(store) == snapshot_store(finished)


def test_compaction_preserves_rows_and_supersedes_old_batches(finished):
    before = snapshot_store(finished)
    maintain.compact_store(finished)
    assert snapshot_store(finished) == before
    active_files = finished.news().inputFiles() + finished.sentences().inputFiles()
    assert len(finished.superseded()) >= 6
    assert not [
        file
        for file in active_files
        for batch_dir in finished.superseded()
        if batch_dir in file
    ]


def test_upsert_requeues_changed_texts_only(spark, tmp_path):
    store = create_seeded_store(spark, tmp_path)
    rows = [
        (1, LISTING_URL + "done", EVENING, article_html("Latest", "Иначе.")),
        (2, LISTING_URL + "done", NOON, article_html("Earlier")),
        (3, LISTING_URL + "done", EVENING, "<p>broken"),
        (4, LISTING_URL + "unflagged", NOON, article_html("Same", "Планетарий есть.")),
        (5, LISTING_URL + "known", NOON, article_html("Twice")),
        (6, LISTING_URL + "fresh", NOON, article_html("Fresh")),
    ]
    fetches_df = frame(spark, "article_pages", rows)
    before = collect_tuples(store.news())
    with stop_before_finishing("articles"):
        ingest.upsert_latest(store, fetches_df)
    assert collect_tuples(store.news()) == before

    ingest.upsert_latest(store, fetches_df)
    merged = collect_tuples(store.news(), "news_id", "title", "is_analyzed")
    assert merged[:4] == [
        (1, "Twice", False),
        (2, "Twice", False),
        (3, "Latest", False),
        (2**40, "Same", None),
    ]
    assert [row[1:] for row in merged[4:]] == [("Fresh", False)]
    ingest.upsert_latest(store, fetches_df)
    assert collect_tuples(store.news(), "news_id", "title", "is_analyzed") == merged


def test_corrections_replace_stale_sentences_despite_crashes(
    spark, tmp_path, index, model
):
    store = create_seeded_store(spark, tmp_path)
    pages = [
        (
            1,
            LISTING_URL + "known",
            NOON,
            article_html("T", "Иван Петров открыл. Планетарий закрыт."),
        )
    ]
    pages += [
        (2, LISTING_URL + "done", NOON, article_html("New title", "Планетарий был."))
    ]
    fetches_df = frame(spark, "article_pages", pages)
    for table_name in ("withdrawn", "articles", "scores"):
        with stop_before_finishing(table_name):
            maintain.apply_corrections(store, fetches_df, index, model)
    maintain.apply_corrections(store, fetches_df, index, model)
    assert collect_tuples(store.withdrawn.read(), "news_id", "sent_no", "tonality") == [
        (1, 0, None)
    ]
    assert collect_tuples(store.sentences(), "news_id", "sent_no", "kind") == [
        *(
            (news_id, *sentence)
            for news_id in (1, 2)
            for sentence in [(0, "person"), (1, "place")]
        ),
        *((3, None, kind) for kind in ("person", "place", "place")),
    ]
    assert store.scores.read().count() == 5


def test_pipeline_output_is_unchanged_without_broadcast_joins(
    spark, tmp_path, finished, index, model, without_broadcast
):
    store = create_seeded_store(spark, tmp_path)
    run_all(store, index, model)
    assert snapshot_store(store) == snapshot_store(finished)


def test_merge_recent_bounds_batch_count_and_skips_large_batch(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(100, 100_000), "import")
    (large_batch,) = table.batches()
    for i in range(20):
        table.append(spark.range(i, i + 1, numPartitions=1), f"poll_{i}")
        table.merge_recent(4)
        table.free_superseded(0)
        assert (
            len(list(tmp_path.glob("0*"))) <= 4
            and len(list(tmp_path.glob("done/0*"))) <= 4
        )
    assert table.batches()[0] == large_batch
    assert table.has("import") and table.has("poll_19")
    assert collect_tuples(table.read().where("id < 100")) == [(i,) for i in range(20)]


def test_merged_batch_queues_only_unprocessed_rows(spark, tmp_path, index):
    store = create_seeded_store(spark, tmp_path)
    analyze.extract_pending(store, index)
    store.articles.append(
        frame(
            spark,
            "news",
            [{"news_id": 2**41 + n, "is_analyzed": False} for n in range(8)],
        )
    )
    store.articles.merge_recent(2)
    assert len(store.articles.batches()) == 1
    assert collect_tuples(store.pending_news().rows, "news_id") == [
        (2**41 + n,) for n in range(8)
    ]


def test_repair_prefers_scored_duplicates_and_loses_no_rows_on_crash(spark, tmp_path):
    store = create_seeded_store(spark, tmp_path)
    extra_rows = [
        (4, 3, "place", "закрыт", True),
        (5, None, "place", "x"),
        (6, 99, "place", "x"),
        (7, 1, "place", "x"),
    ]
    extra_rows += [
        (8, 2**40, "place", None),
        (9, 2**40, "place", None),
        (10, 2**40, "place", ""),
    ]
    store.sentence_rows.append(frame(spark, "mention_sentences", extra_rows))
    with stop_before_finishing("quarantine"):
        maintain.repair_sentences(store)
    assert store.sentences().count() == 10
    for job in (
        maintain.repair_sentences,
        maintain.repair_sentences,
        maintain.compact_store,
    ):
        job(store)
        assert collect_tuples(store.sentences(), "sentence_id") == [
            (2,),
            (3,),
            (4,),
            (8,),
            (10,),
        ]
        assert collect_tuples(
            store.quarantine.read(), "sentence_id", "verdict", "kept_id"
        ) == [
            (1, "duplicate", 4),
            (5, "orphan", None),
            (6, "orphan", None),
            (7, "unfinished", None),
            (9, "duplicate", 8),
        ]


def test_repair_writes_only_invalid_rows_and_excludes_them_from_scoring(
    spark, tmp_path, model, either_join
):
    store = create_seeded_store(spark, tmp_path)
    column_exprs = [
        "id AS sentence_id",
        "if(id % 1000 = 0, 99, 3) AS news_id",
        "'place' AS kind",
        "string(id) AS sentence",
    ]
    store.sentence_rows.append(
        spark.range(1000, 21_000).selectExpr(*column_exprs, "false AS is_analyzed")
    )
    batches_before = store.sentence_rows.batches()
    maintain.repair_sentences(store)
    assert (
        store.sentence_rows.batches() == batches_before
        and store.quarantine.changes().count() == 20
    )
    analyze.score_pending(store, model)
    assert store.scores.read().count() == 19_981


@pytest.mark.parametrize("edits_known", [False, True])
def test_backfill_applies_only_the_delta(spark, tmp_path, index, edits_known):
    news_df = make_articles_df(
        spark, "В парке Ивана Петрова есть планетарий", "Иван Петров дома"
    )
    new_entries = [("place", "парк", "парк ивана петрова")]
    extended_index = gazetteer.build_index(
        frame(spark, "gazetteer", GAZETTEER_ENTRIES * 2 + new_entries)
    )
    edits_index = (
        gazetteer.build_index(frame(spark, "gazetteer", new_entries))
        if edits_known
        else None
    )
    change_log = maintain.MentionChangeLog(spark, str(tmp_path))
    change_log.rebuild(news_df, index)
    changes_df = change_log.update(news_df, extended_index, edits_index)
    assert collect_tuples(changes_df, "change", "entity") == [
        ("added", "парк"),
        ("removed", "Иван Петров"),
    ]
    assert collect_tuples(change_log.update(news_df, extended_index, edits_index)) == []
    assert collect_tuples(change_log.read()) == collect_tuples(
        mentions.entity_mentions(news_df, extended_index), *maintain.MENTION_COLUMNS
    )


def test_missing_store_is_empty_and_corrupt_store_raises(spark, tmp_path):
    assert collect_tuples(NewsStore(spark, str(tmp_path / "missing")).news()) == []

    store = create_seeded_store(spark, tmp_path / "damaged")
    for file in (tmp_path / "damaged" / "articles").rglob("*.parquet"):
        file.write_text("deliberately corrupted")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        collect_tuples(store.news())
    with pytest.raises(OSError, match="not a news store"):
        NewsStore(spark, str(tmp_path))
    with pytest.raises(OSError, match="not a folder of batches"):
        BatchTable(spark, str(tmp_path), "id bigint").read()


def test_idempotency_tag_survives_compaction_and_cleanup_and_reader_keeps_snapshot(
    spark, tmp_path
):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(0, 1), "first")
    snapshot_df = table.read()
    table.append(spark.range(1, 2))
    table.compact()
    assert collect_tuples(snapshot_df) == [(0,)]

    superseded_paths = superseded(spark, table.path)
    assert sorted(Path(path).is_dir() for path in superseded_paths) == [
        False,
        True,
        True,
    ]
    for path in superseded_paths:
        (shutil.rmtree if Path(path).is_dir() else os.remove)(path)
    table.append(spark.range(0, 1), "first")
    assert collect_tuples(table.read()) == [(0,), (1,)]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch.scratch_scope(spark):
        scratch_file = Path(
            urlparse(scratch.materialize(spark.range(3)).frame.inputFiles()[0]).path
        )
        assert scratch_file.exists()
    root = Path(urlparse(scratch.get_shared_root(spark)).path)
    assert root in scratch_file.parents
    assert root.exists()
    assert not scratch_file.exists()


def test_concurrent_write_is_rejected(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    with pytest.raises(RuntimeError, match="another job"), publish(
        spark, table.path
    ) as batch_dir:
        spark.range(5).write.parquet(batch_dir)
        table.append(spark.range(1))
    assert collect_tuples(table.read()) == [(0,)]
