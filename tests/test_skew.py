"""Tests for the operators that mitigate data skew by spreading hot keys across tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, spark_partition_id

from newsloom.operators import articles, links
from newsloom.operators.joins import (
    lookup_join,
    drop_existing_keys,
    salted_join,
    word_lookup_join,
)
from newsloom.operators.ordering import BlockedWindow, with_surrogate_ids, with_sessions
from newsloom.sources.scratch import materialize, measure
from tests.support import (
    article_html,
    parse_timestamp,
    frame,
    listing_html,
    collect_tuples,
)


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that small shuffles use all partitions, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def skewed(spark):
    key_expr = "CASE WHEN id % 10 < 8 THEN 7 WHEN id % 10 = 8 THEN id END AS key"
    return spark.range(0, 4000, 1, 16).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, skewed, how, either_join):
    entries = [(7, "hot"), (7, "twice"), (18, "cold"), (5, "unused"), (None, "null")]
    lookup_df = frame(spark, "key bigint, value string", entries)
    assert collect_tuples(
        lookup_join(skewed, measure(lookup_df), "key", how)
    ) == collect_tuples(skewed.join(lookup_df, "key", how))


def test_lookup_join_spreads_hot_key_across_partitions(
    spark, skewed, without_broadcast, many_tasks
):
    joined_df = lookup_join(skewed, measure(spark.range(100).toDF("key")), "key")
    partition_counts = collect_tuples(
        joined_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert max(partition_counts)[0] < 2400


def test_salted_join_with_key_counts_spreads_hot_key_from_single_partition(
    spark, skewed, without_broadcast, many_tasks
):
    key_counts_df = frame(spark, "key bigint, count bigint", [(7, 3200), (8, 1)])
    joined_df = salted_join(
        skewed.coalesce(1),
        spark.range(100).toDF("key"),
        "key",
        counts=key_counts_df,
        spread_by="id",
    )
    assert (
        max(collect_tuples(joined_df.groupBy(spark_partition_id()).count(), "count"))[0]
        < 2400
    )


def test_word_lookup_join_matches_left_join_and_evaluates_input_once(
    spark, skewed, without_broadcast
):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    lookup_df = frame(
        spark,
        "key bigint, value string",
        [(7, "hot"), (18, "cold"), (5, "unused"), (None, "null")],
    )
    joined_df = word_lookup_join(
        skewed.mapInArrow(count_rows, skewed.schema), measure(lookup_df), "key"
    )
    assert collect_tuples(joined_df) == collect_tuples(
        skewed.join(lookup_df, "key", "left")
    )
    assert row_counter.value == 4000


def test_drop_existing_keys_handles_duplicates_in_existing_data(
    spark, skewed, either_join
):
    batch = measure(frame(spark, "key bigint", [(7,), (8,), (9,)]))
    assert collect_tuples(drop_existing_keys(batch, skewed, "key")) == [(9,)]


def test_size_estimate_includes_nested_string_bytes(spark):
    df = frame(
        spark,
        "a string, b array<struct<c: string>>",
        [("я" * 500, [{"c": "x" * 3000}]), (None, None)],
    )
    assert 4000 < measure(df).bytes == materialize(df).bytes < 4500


def test_blocked_window_matches_plain_window(skewed, many_tasks):
    df = skewed.selectExpr("coalesce(key % 20, 3) AS key", "hash(id) AS time", "id")
    blocked_window = BlockedWindow.of(df, "key", ["time", "id"])
    assert blocked_window.rows.where("key = 7").select("_block").distinct().count() > 2
    result_df = (
        blocked_window.with_previous("previous", col("id"))
        .with_running_sum("total", col("id") % 3)
        .rows
    )
    plain_window = Window.partitionBy("key").orderBy("time", "id")
    expected_df = df.select(
        "id", lag("id").over(plain_window), F.sum(col("id") % 3).over(plain_window)
    )
    assert collect_tuples(result_df, "id", "previous", "total") == collect_tuples(
        expected_df
    )


def test_surrogate_ids_are_unique_unused_and_deterministic(spark):
    first, second = (
        collect_tuples(
            with_surrogate_ids(
                spark.range(0, 5000, 1, num_partitions), "new_id", ["id"], 2**62
            )
        )
        for num_partitions in (1, 7)
    )
    assert first == second
    assert len({new_id for _, new_id in first if new_id > 2**62}) == 5000


def test_session_ends_only_when_gap_is_exceeded(spark):
    intervals = [("03-01 00:00", "03-09 02:30"), ("03-02 00:00", "03-02 00:00")]
    intervals += [("03-11 02:30", "03-11 02:30"), ("03-13 02:31", "03-13 02:31")]
    rows = [
        ("k", parse_timestamp(f"2024-{start}"), parse_timestamp(f"2024-{end}"))
        for start, end in intervals
    ]
    sessions_df = with_sessions(
        frame(spark, "key string, a timestamp_ntz, b timestamp_ntz", rows),
        ["key"],
        "a",
        "b",
        48,
    )
    assert [session for _, session in collect_tuples(sessions_df, "a", "session")] == [
        0,
        0,
        0,
        1,
    ]


def test_live_article_revisions_span_window_blocks(spark, many_tasks):
    times = [parse_timestamp(f"2024-01-01 10:{minute:02d}") for minute in range(60)]
    bodies = ["a"] * 25 + ["b"] + ["a"] * 34
    rows = [
        (n, "live", times[n], article_html("T", bodies[n], comments=str(n)))
        for n in range(60)
    ]
    fetches_df = frame(
        spark, "article_pages", [*rows, rows[3], (99, "live", times[30], None)]
    )
    assert collect_tuples(
        articles.revisions(articles.validate_fetches(fetches_df)).drop("url", "title")
    ) == [
        (1, times[0], times[25], 25, 24),
        (2, times[25], times[26], 1, 25),
        (3, times[26], None, 34, 59),
    ]


def test_turnover_skips_empty_polls_and_counts_wall_clock_seconds(spark, many_tasks):
    listing_url = "https://city.news.example/online/"
    polls = [
        (
            3,
            listing_url,
            parse_timestamp("2024-03-10 01:00:00.9"),
            listing_html("a", "b", "a"),
        ),
        (2, listing_url, parse_timestamp("2024-03-10 02:00"), "<p>error"),
        (
            1,
            listing_url,
            parse_timestamp("2024-03-10 04:00:00.1"),
            listing_html("b", "c", "d"),
        ),
    ]
    turnover_df = links.turnover(
        links.parse_polls(frame(spark, "listing_pages", polls * 2))
    )
    assert collect_tuples(turnover_df.drop("listing_url")) == [
        (1, 3, 2, 1, 3 * 3600 - 1),
        (3, 2, 2, 0, None),
    ]
