"""Tests for article features when the models are too large to broadcast."""

from __future__ import annotations

from newsloom.jobs import train
from newsloom.sources.scratch import measure
from tests.support import frame, collect_tuples


def test_frequent_words_get_weights_and_vectors_via_broadcast_join(
    spark, without_broadcast, capsys
):
    term_counts_df = frame(
        spark,
        "news_id bigint, term string, tf bigint",
        [(1, "a", 3), (1, "b", 1), (2, "a", 96), (3,)],
    )
    vocabulary_df = frame(
        spark,
        "term string, occurrences bigint, term_index int, idf double",
        [("b", 1, 0, 0.5)],
    )
    vectors_df = frame(
        spark,
        "word string, occurrences bigint, vector array<double>",
        [("a", 99, [1.0]), ("b", 1, [5.0])],
    )
    features_df = train.compute_article_features(
        term_counts_df, measure(vocabulary_df), vectors_df, 1
    )
    expected_weights = [{"term_index": 0, "tf": 1, "tfidf": 0.5}]
    assert collect_tuples(features_df) == [
        (1, 4, expected_weights, [2.0]),
        (2, 96, [], [1.0]),
        (3, 0, [], [0.0]),
    ]
    features_df.explain()
    assert "BroadcastHashJoin [term#" in capsys.readouterr().out
