from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from newsloom.functions.vectors import normalize_rows
from newsloom.jobs import learn, train
from newsloom.operators import embedding, terms, topics, word2vec
from newsloom.operators.word2vec import SkipGramConfig
from newsloom.sources import models
from newsloom.sources.batches import get_published_path
from tests.support import (
    make_articles_df,
    assert_same_rows,
    parse_timestamp,
    frame,
    collect_dicts,
    stop_before_finishing,
    collect_tuples,
)

TOPICS = "abcd"


@pytest.fixture(scope="module")
def stop(spark):
    return terms.stop_list(frame(spark, "stop_words", [("и",)]))


@pytest.fixture(scope="module")
def themed_texts():
    """Generate single-topic texts in which the first letter of each word identifies the topic."""
    rng = random.Random(10)
    return [
        " ".join(f"{TOPICS[n % 4]}{rng.randrange(25)}" for _ in range(40))
        for n in range(600)
    ]


def test_word_vectors_cluster_by_topic(spark, themed_texts, either_join):
    news_df = make_articles_df(spark, *themed_texts, "", None, "once")
    word_vectors = collect_dicts(
        word2vec.fit(news_df, SkipGramConfig(words_per_shard=1000))
    )
    expected_counts = Counter([*" ".join(themed_texts).split(), "", "once"])
    assert {row["word"]: row["occurrences"] for row in word_vectors} == expected_counts
    assert (
        neighbour_topic_accuracy(
            [row for row in word_vectors if row["occurrences"] > 1]
        )
        > 0.95
    )


def test_word_vectors_cluster_by_topic_with_hundreds_of_shards(spark, themed_texts):
    news_df = make_articles_df(spark, *themed_texts * 10)
    assert (
        neighbour_topic_accuracy(
            collect_dicts(word2vec.fit(news_df, SkipGramConfig(words_per_shard=600)))
        )
        > 0.95
    )


def neighbour_topic_accuracy(word_vectors):
    unit_vectors = normalize_rows(np.array([row["vector"] for row in word_vectors]))
    nearest_indices = (
        unit_vectors @ unit_vectors.T - 3 * np.eye(len(word_vectors))
    ).argmax(axis=1)
    return np.mean(
        [
            row["word"][0] == word_vectors[neighbour]["word"][0]
            for row, neighbour in zip(word_vectors, nearest_indices)
        ]
    )


def test_dimensions_min_count_and_seed_are_configurable(spark):
    news_df = make_articles_df(spark, "a b a c", "b a")
    baseline, same_seed, other_seed = (
        collect_tuples(
            word2vec.fit(
                news_df, SkipGramConfig(dimensions=5, min_count=2, epochs=1, seed=seed)
            )
        )
        for seed in (1, 1, 2)
    )
    assert [(word, count, len(vector)) for word, count, vector in baseline] == [
        ("a", 3, 5),
        ("b", 2, 5),
    ]
    assert baseline == same_seed != other_seed


def test_word_vectors_are_deterministic_across_partitionings(spark, themed_texts):
    news_df = make_articles_df(spark, *themed_texts)
    assert collect_tuples(word2vec.fit(news_df.coalesce(1))) == collect_tuples(
        word2vec.fit(news_df.repartition(5))
    )


def test_refresh_publishes_atomically_and_features_match_saved_models(
    spark, tmp_path, stop
):
    news_df = make_articles_df(
        spark, "Погибла и рыба, и рак", "рак и рак", "рак и рак", "и", None
    )
    path = str(tmp_path / "models")
    published_dir = train.refresh_models(news_df, stop, path, SkipGramConfig(epochs=1))
    with stop_before_finishing("models"):
        train.refresh_models(
            make_articles_df(spark, "другое"), stop, path, SkipGramConfig(epochs=1)
        )
    assert get_published_path(spark, path) == published_dir

    features_df = train.load_features(spark, published_dir)
    doc_vectors_df = embedding.document_vectors(
        news_df, models.load_word_vectors(spark, published_dir), 3
    )
    assert_same_rows(
        collect_dicts(features_df.drop("terms")),
        collect_dicts(doc_vectors_df.drop("n_known")),
    )
    tfidf_df = terms.compute_tfidf(
        news_df, models.load_vocabulary(spark, published_dir)
    ).select("news_id", "term_index", "tf", "tfidf")
    assert_same_rows(
        collect_dicts(features_df.selectExpr("news_id", "inline(terms)")),
        collect_dicts(tfidf_df),
    )
    assert collect_tuples(
        spark.read.parquet(f"{published_dir}/probe_neighbors"), "query", "rank"
    ) == [("погибла", 1), ("погибла", 2)]


def test_topic_model_recovers_true_topics_and_can_be_reloaded(
    spark, tmp_path, stop, themed_texts
):
    news_df = make_articles_df(spark, *themed_texts, " и", None)
    distributions = collect_dicts(
        learn.train_topic_model(news_df, stop, str(tmp_path), k=8)
    )
    assert sorted(row["news_id"] for row in distributions) == list(range(1, 601))
    assert all(
        sum(row["shares"]) == pytest.approx(1)
        and row["topic"] == np.argmax(row["shares"])
        for row in distributions
    )
    topic_label_pairs = {(row["topic"], row["news_id"] % 4) for row in distributions}
    assert len(topic_label_pairs) == len({topic for topic, _ in topic_label_pairs})

    assert (
        spark.read.parquet(
            f"{get_published_path(spark, str(tmp_path))}/top_terms"
        ).count()
        == 80
    )
    loaded_model = learn.load_topic_model(spark, str(tmp_path))
    reloaded_topics = collect_tuples(
        loaded_model.mixes(
            topics.build_bags_of_words(news_df, loaded_model.vocabulary)
        ),
        "news_id",
        "topic",
    )
    assert reloaded_topics == sorted(
        (row["news_id"], row["topic"]) for row in distributions
    )


def test_clustering_groups_by_direction_and_reports_distance_to_centroid(
    spark, tmp_path
):
    rng = np.random.default_rng(11)
    points = (
        np.eye(3)[np.arange(90) % 3] + rng.normal(0, 0.05, (90, 3))
    ) * rng.uniform(0.1, 9, (90, 1))
    vectors_df = frame(
        spark,
        "news_id bigint, vector array<double>",
        [*enumerate(points.tolist()), (-1, [0.0] * 3)],
    )
    assignments = collect_tuples(learn.cluster_articles(vectors_df, str(tmp_path), k=3))
    assert (
        len({(news_id % 3, cluster) for news_id, cluster, _ in assignments})
        == len({row[1] for row in assignments})
        == 3
    )
    unit_vectors = normalize_rows(points)
    expected_distances = [
        ((unit_vectors[n] - unit_vectors[n % 3 :: 3].mean(axis=0)) ** 2).sum()
        for n in range(90)
    ]
    assert [distance for *_, distance in assignments] == pytest.approx(
        expected_distances
    )
    assert spark.read.parquet(get_published_path(spark, str(tmp_path))).count() == 3


def test_comment_model_beats_mean_baseline_without_test_label_leakage(
    spark, tmp_path, stop, themed_texts
):
    def predict(test_label_fn):
        rows = [
            {
                "news_id": n,
                "text": text,
                "published_at": parse_timestamp(
                    "2024-03-31 23:59" if n < 500 else "2024-04-01"
                ),
                "comment_count": 4 ** (n % 4) + n % 3 if n < 500 else test_label_fn(n),
            }
            for n, text in enumerate(themed_texts)
        ]
        news_df = frame(spark, "news", [*rows, {"news_id": 600, "comment_count": -1}])
        return collect_tuples(learn.predict_comments(news_df, stop, str(tmp_path)))

    results = predict(lambda n: 4 ** (n % 4))
    assert [is_test for _, is_test, *_ in results] == [False] * 500 + [True] * 101
    assert results[600][2] is None
    assert math.isfinite(results[600][3])
    targets, predictions = np.array([row[2:] for row in results[:600]]).T
    assert ((predictions - targets)[500:] ** 2).mean() < 0.2 * (
        (targets[:500].mean() - targets[500:]) ** 2
    ).mean()
    assert [row[3] for row in predict(lambda n: 9999)] == pytest.approx(
        [row[3] for row in results]
    )
    loaded_model = models.load_comment_model(
        spark, get_published_path(spark, str(tmp_path))
    )
    assert {
        term for (term,) in collect_tuples(loaded_model.effects.frame, "term")
    } == set(" ".join(themed_texts).split())


def test_published_models_score_unseen_articles(spark, tmp_path, stop, themed_texts):
    rows = [
        {"news_id": n, "text": text, "comment_count": 4 ** (n % 4)}
        for n, text in enumerate([*themed_texts, None])
    ]
    news_df = frame(spark, "news", rows)
    path = str(tmp_path / "models")
    word_vectors = [
        (f"{topic}{n}", [float(topic == axis) for axis in TOPICS])
        for topic in TOPICS
        for n in range(25)
    ]
    vectors_df = frame(spark, "imported_vectors", word_vectors)
    with pytest.raises(FileNotFoundError):
        learn.apply_article_models(news_df, path, str(tmp_path / "results"))
    learn.publish_article_models(
        news_df.where("news_id < 500"), stop, vectors_df, path, k=8
    )
    with stop_before_finishing("models"):
        learn.publish_article_models(news_df.limit(0), stop, vectors_df, path)

    unseen_df = news_df.where("news_id >= 500")
    *scored_rows, null_text_row = collect_tuples(
        learn.apply_article_models(unseen_df, path, str(tmp_path / "results"))
    )
    assert null_text_row[:5] == (600, None, None, None, None) and math.isfinite(
        null_text_row[5]
    )
    for column in (1, 2):
        assert len({(row[column], row[0] % 4) for row in scored_rows}) == len(
            {row[column] for row in scored_rows}
        )
    for news_id, _, _, centroid, distance, prediction in scored_rows:
        assert (centroid[news_id % 4], distance) == pytest.approx((1, 0))
        assert prediction == pytest.approx(math.log1p(4 ** (news_id % 4)), abs=0.1)


def test_models_trained_on_empty_input_return_nulls(spark, tmp_path, stop):
    news_df = make_articles_df(spark, "мост")
    path = str(tmp_path / "models")
    learn.publish_article_models(
        news_df.limit(0),
        stop,
        frame(spark, "imported_vectors", [("мост", [1.0])]),
        path,
    )
    assert collect_tuples(
        learn.apply_article_models(news_df, path, str(tmp_path / "results"))
    ) == [(1, *[None] * 5)]
