"""Tests for point lookups and row-level updates on large tables with default settings. All data is synthetic."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat, lit, xxhash64

from newsloom.jobs import ingest
from newsloom.sources import sorted_runs
from newsloom.sources.keyed import KeyedTable
from newsloom.sources.scratch import measure
from newsloom.sources.store import NewsStore
from tests.support import article_html, parse_timestamp, frame, collect_tuples

URL = "https://city.news.example/online/"


def urls(ids_df):
    return ids_df.select(concat(lit(URL), col("id").cast("string")).alias("url"))


class CountingFile(pa.OSFile):
    bytes_read = 0

    def read_at(self, size, offset):
        self.bytes_read += int(size)
        return super().read_at(size, offset)


def test_point_lookups_read_small_fraction_of_large_index(spark, tmp_path):
    index = KeyedTable(spark, str(tmp_path), "url string")
    index.append(urls(spark.range(20_000_000)))
    stored_df = urls(spark.range(0, 20_000_000, 20_000))
    unknown_df = urls(spark.range(-1000, 0))
    candidates_df = index.near(stored_df.union(unknown_df).union(stored_df))
    assert (
        collect_tuples(candidates_df) == collect_tuples(stored_df)
        and candidates_df.inputFiles() == []
    )

    segments = {int(path.name): path for path in tmp_path.glob("*/sorted_in_*/[0-9]*")}

    def measure_read_fraction(keys_df):
        hashes = keys_df.select(xxhash64("url")).toArrow()[0].to_numpy()
        total_bytes_read = 0
        for segment_id, path in segments.items():
            with CountingFile(str(path)) as file:
                segment_hashes = hashes[hashes % len(segments) == segment_id]
                list(
                    sorted_runs.search_segment(
                        file,
                        segment_hashes,
                        pa.schema({"url": pa.string(), "_hash": pa.int64()}),
                    )
                )
                total_bytes_read += file.bytes_read
        return total_bytes_read / sum(path.stat().st_size for path in segments.values())

    assert (
        measure_read_fraction(stored_df) < 0.02
        and measure_read_fraction(unknown_df) < 0.005
    )


def test_lookup_returns_all_rows_of_multi_block_key_before_and_after_merge(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), "url string, id bigint")
    skewed_df = spark.range(60_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'live' WHEN 1 THEN string(id) END AS url", "id"
    )
    for predicate in ("id < 30000", "id BETWEEN 30000 AND 59990", "id > 59990"):
        table.append(skewed_df.where(predicate))
    keys_df = frame(spark, "url string", [("live",), ("4",), ("59998",), ("",)])
    expected = collect_tuples(skewed_df.join(keys_df, "url"))
    assert collect_tuples(table.near(keys_df).join(keys_df, "url")) == expected
    table.merge_recent(2)
    assert len(table.batches()) == 1 and collect_tuples(table.near(keys_df)) == expected

    next(tmp_path.glob("*-from*/sorted_in_1/0")).unlink()
    with pytest.raises(Exception, match="FileNotFoundError"):
        collect_tuples(table.near(keys_df))


def test_upsert_writes_only_changed_rows_and_preserves_url_index(spark, tmp_path):
    store = NewsStore(spark, str(tmp_path))
    text_expr = "array_join(transform(sequence(1, 12), n -> sha2(string(id * 12 + n), 512)), ' ') AS text"
    store.import_news(
        spark.range(50_000).selectExpr(
            "id AS news_id", "string(id) AS url", text_expr, "true AS is_analyzed"
        )
    )
    store.index_urls()
    (index_batch,) = store.urls.batches()
    candidates_df = store.urls_near(frame(spark, "url string", [("7",), ("unknown",)]))
    assert (
        collect_tuples(candidates_df) == [("7",)] and candidates_df.inputFiles() == []
    )
    assert store.greatest_news_id() == 49_999

    pages = [
        (
            n,
            str(500 * n),
            parse_timestamp("2024-01-01 12:00"),
            article_html("Edited", "Иначе."),
        )
        for n in range(100)
    ]
    for _ in range(2):
        ingest.upsert_latest(store, frame(spark, "article_pages", pages))
    assert store.articles.rows_of(store.articles.batches()[1:]).count() == 100
    assert store.urls.batches() == [index_batch]
    counts_df = store.news().groupBy("title", "is_analyzed").count()
    assert collect_tuples(counts_df) == [(None, True, 49_900), ("Edited", False, 100)]
    assert collect_tuples(store.pending_news().rows, "news_id") == [
        (500 * n,) for n in range(100)
    ]


def test_hot_key_lookup_does_not_grow_with_revision_count(spark, tmp_path):
    store = NewsStore(spark, str(tmp_path))
    hot_key_df = frame(spark, "url string", [("0",)])
    for start in range(0, 90_000, 30_000):
        ids_df = spark.range(start, start + 30_000).selectExpr(
            "id", "if(id % 3 = 0, 0, id) AS news_id"
        )
        store.articles.revise(
            ids_df.selectExpr(
                "news_id", "string(news_id) AS url", "(id - news_id) DIV 3 AS revision"
            )
        )
        store.index_urls(width=1)
    assert store.urls_near(hot_key_df).count() == 3
    store.urls.merge_recent(2)
    assert (
        store.urls_near(hot_key_df).count() == 1
        and store.urls.changes().count() == 60_001
    )
    assert collect_tuples(
        store.versions_of(measure(hot_key_df)), "news_id", "revision"
    ) == [(0, 29_999)]
