from __future__ import annotations

import random
from collections import Counter, defaultdict
from unittest.mock import Mock

import numpy as np
import pytest

from newsloom.functions.vectors import normalize_rows
from newsloom.operators import embedding, neighbors, related, terms, vector_search
from newsloom.operators.recall import RecallBenchmark
from newsloom.sources.scratch import measure
from tests.support import make_articles_df, frame, collect_dicts, collect_tuples

WORDS = [
    ("a", [1, 0, 0]),
    ("b", [2, 0, 0]),
    ("c", [1, 1, 0]),
    ("d", [0, 0, 1]),
    ("z", [0, 0, 0]),
]


@pytest.fixture(scope="module")
def model(spark):
    return frame(spark, "imported_vectors", WORDS)


def test_document_vectors_count_unknown_words_in_denominator(spark, model, either_join):
    vectors_df = embedding.document_vectors(
        make_articles_df(spark, "A b  d", "d,", None), model, 3
    )
    assert collect_tuples(vectors_df) == [
        (1, 4, 3, [0.75, 0, 0.25]),
        (2, 1, 0, [0, 0, 0]),
        (3, 0, 0, [0, 0, 0]),
    ]


def test_document_vectors_reject_dimension_mismatch(spark, model):
    with pytest.raises(ValueError, match="4 dimensions"):
        embedding.document_vectors(make_articles_df(spark, "a"), model, 4)


@pytest.mark.parametrize("queries_per_scan", [1, 100])
def test_nearest_words_handles_ties_zero_vectors_and_unknown_queries(
    spark, model, monkeypatch, queries_per_scan
):
    monkeypatch.setattr(neighbors, "QUERIES_PER_SCAN", queries_per_scan)
    queries_df = frame(
        spark, "query string", [("a",), ("a",), ("z",), ("unknown",), (None,)]
    )
    nearest_df = neighbors.nearest_words(model, queries_df)
    assert collect_tuples(nearest_df, "query", "rank", "word", "similarity") == [
        ("a", 1, "b", 1.0),
        ("a", 2, "c", pytest.approx(0.5**0.5)),
        ("z", 1, "a", 0.0),
        ("z", 2, "b", 0.0),
    ]
    assert collect_tuples(neighbors.nearest_to_word(model, "unknown")) == []


def test_similarity_rounding_determines_ties(spark):
    vectors_df = frame(
        spark, "imported_vectors", [("q", [1, 0]), ("a", [1, 2e-4]), ("b", [1, 1e-4])]
    )
    assert collect_tuples(neighbors.nearest_to_word(vectors_df, "q", 1), "word") == [
        ("a",)
    ]
    assert collect_tuples(
        neighbors.nearest_to_word(vectors_df, "q", 1, decimals=None), "word"
    ) == [("b",)]


def validate_and_compute_recall(matches, similarity_matrix, k, at_least=-2.0):
    """Validate (row_id, neighbor_id, similarity) matches against the exact cosine matrix and return recall@k."""
    np.fill_diagonal(similarity_matrix, -np.inf)
    top_k = -np.sort(-similarity_matrix, axis=1)[:, :k]
    thresholds = np.where(top_k >= at_least, top_k, np.inf).min(axis=1)
    assert len({match[:2] for match in matches}) == len(matches)
    assert max(Counter(row_id for row_id, *_ in matches).values()) <= k
    for row_id, neighbor_id, similarity in matches:
        assert (
            at_least
            <= similarity
            == pytest.approx(similarity_matrix[row_id, neighbor_id], abs=1e-9)
        )
    return (
        sum(
            similarity >= thresholds[row_id] - 1e-6 for row_id, _, similarity in matches
        )
        / (top_k >= at_least).sum()
    )


@pytest.mark.parametrize(
    ("reach", "recall"),
    [(1.0, 1.0), (0.4, 0.95), (0.01, 0.9), (vector_search.SEARCH_RADIUS, 0.9)],
)
def test_nearest_neighbors_recall_with_one_third_duplicate_vectors(
    spark, reach, recall
):
    points = np.random.default_rng(5).normal(size=(3000, 16))
    points[:1000] = points[0]
    vectors_df = frame(
        spark,
        "n bigint, vector array<double>",
        [*enumerate(points.tolist()), (-1, [0.0] * 16)],
    )
    matches = collect_tuples(
        vector_search.find_nearest_neighbors(vectors_df, "n", 3, reach, cell_size=40)
    )
    assert len(matches) == 3 * len(points)
    assert (
        validate_and_compute_recall(
            matches, normalize_rows(points) @ normalize_rows(points).T, 3
        )
        >= recall
    )


def test_multilevel_tree_is_exact_at_full_search_radius(spark):
    points = np.random.default_rng(6).normal(size=(4000, 3))
    vectors_df = frame(
        spark, "n bigint, vector array<double>", enumerate(points.tolist())
    )
    matches = collect_tuples(
        vector_search.find_nearest_neighbors(vectors_df, "n", 4, reach=1.0, cell_size=4)
    )
    assert (
        validate_and_compute_recall(
            matches, normalize_rows(points) @ normalize_rows(points).T, 4
        )
        == 1
    )


def test_few_trees_meet_recall_target_without_cross_cell_search(spark, monkeypatch):
    search_spy = Mock(wraps=vector_search._search)
    monkeypatch.setattr(vector_search, "_search", search_spy)
    points = np.random.default_rng(7).normal(size=(4000, 16))
    vectors_df = frame(
        spark, "n bigint, vector array<double>", enumerate(points.tolist())
    )
    matches = collect_tuples(
        vector_search.find_nearest_neighbors(vectors_df, "n", 2, cell_size=100)
    )
    assert len(matches) == 2 * len(points)
    assert (
        validate_and_compute_recall(
            matches, normalize_rows(points) @ normalize_rows(points).T, 2
        )
        >= 0.93
    )
    assert search_spy.call_count <= 10 and {
        call.args[-1] for call in search_spy.call_args_list
    } == {0}


def test_nearest_neighbors_with_fewer_than_k_rows(model):
    nearest_df = vector_search.find_nearest_neighbors(
        model.where("word > 'b'"), "word", 5
    )
    assert collect_tuples(nearest_df) == [("c", "d", 0.0), ("d", "c", 0.0)]


def related_articles_recall(spark, texts, bucket_size):
    articles_df = make_articles_df(spark, *map(" ".join, texts), None)
    tfidf_df = terms.compute_tfidf(
        articles_df,
        terms.fit_vocabulary(
            articles_df, terms.stop_list(frame(spark, "stop_words", []))
        ),
    )
    term_index = defaultdict(lambda: len(term_index))
    matrix = np.zeros((len(texts) + 2, len({word for text in texts for word in text})))
    for row in collect_dicts(
        tfidf_df.where("term != ''").select("news_id", "term", "tfidf")
    ):
        matrix[row["news_id"], term_index[row["term"]]] = row["tfidf"]
    matches = collect_tuples(
        related.find_related_articles(tfidf_df, bucket_size=bucket_size)
    )
    return validate_and_compute_recall(
        matches, normalize_rows(matrix) @ normalize_rows(matrix).T, 5, at_least=0.5
    )


@pytest.mark.parametrize("bucket_size", [related.BUCKET_SIZE, 12])
def test_related_articles_recall_against_brute_force(spark, bucket_size):
    rng = random.Random(7)

    def generate_words(count):
        return [f"w{rng.randrange(5000)}" for _ in range(count)]

    originals = [generate_words(60) for _ in range(120)]
    edited = [
        rng.sample(source, rng.randint(35, 58)) + generate_words(rng.randint(0, 15))
        for source in originals[:40] * 2
    ]
    near_duplicates = [
        originals[50] + generate_words(rng.randint(1, 12)) for _ in range(40)
    ]
    texts = [*originals, *edited, *near_duplicates, *[originals[0]] * 120, ["once"], []]
    assert related_articles_recall(spark, texts, bucket_size) >= 0.9


def test_related_articles_recall_with_one_third_near_duplicates(spark):
    rng = random.Random(13)

    def generate_words(count):
        return [f"w{int(5000 ** rng.random())}" for _ in range(count)]

    source = generate_words(100)
    near_duplicates = [
        rng.sample(source, rng.randint(94, 100)) + generate_words(rng.randint(0, 4))
        for _ in range(800)
    ]
    assert (
        related_articles_recall(
            spark,
            near_duplicates + [generate_words(30) for _ in range(1600)],
            bucket_size=100,
        )
        >= 0.9
    )


def test_related_articles_recall_just_above_similarity_threshold(spark):
    rng = random.Random(14)
    texts = []
    for pair_id in range(120):
        x_terms, y_terms = (
            [f"{prefix}{pair_id}n{n}" for n in range(12)] for prefix in "xy"
        )
        texts += (
            [3 * x_terms + y_terms, x_terms + 3 * y_terms]
            if pair_id % 2
            else [7 * x_terms + 2 * y_terms, 2 * x_terms + 7 * y_terms]
        )
    for pair_id in range(60):
        quote = [f"q{pair_id}n{n}" for n in range(12)]
        texts += [quote, quote + [f"w{rng.randrange(400)}" for _ in range(30)]]
    same_topic_texts = [
        [f"t{n}" for n in rng.sample(range(40), 12)] for _ in range(300)
    ]
    assert (
        related_articles_recall(spark, texts + same_topic_texts, bucket_size=16) >= 0.9
    )


def test_recall_benchmark_samples_more_probes_when_few_rows_have_neighbors(spark):
    def make_similarity_fn(probes):
        probe_ids = probes["id"].to_numpy()[:, None]
        return lambda candidates: 1.0 * (
            (probe_ids < 4) & (probe_ids ^ 1 == candidates["id"].to_numpy())
        )

    benchmark = RecallBenchmark.of(
        measure(spark.range(2500)), make_similarity_fn, k=1, at_least=0.5
    )
    estimate = benchmark.measure(
        frame(spark, "id bigint, similarity double", [(0, 1.0)])
    )
    assert (estimate.share, estimate.probes) == (0.25, 4)
