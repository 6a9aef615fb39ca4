"""Tests for incremental word vector updates and the persistent nearest-neighbor index."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from newsloom.functions.vectors import from_matrix, normalize_rows
from newsloom.jobs import train
from newsloom.operators import terms
from newsloom.operators.word2vec import SkipGramConfig
from newsloom.plans import sql, vectors
from newsloom.sources import models, sorted_runs
from newsloom.sources.batches import get_published_path
from newsloom.sources.word_index import WordIndex
from tests.support import (
    make_articles_df,
    data_dir,
    frame,
    collect_dicts,
    run_sql,
    stop_before_finishing,
    collect_tuples,
)


def test_update_extends_vocabulary_fits_new_texts_and_stays_aligned_with_old_vectors(
    spark,
):
    dataset_dir = data_dir("sf0.01")
    analyzed_ids = {
        row["news_id"] for row in run_sql("FROM news WHERE is_analyzed", dataset_dir)
    }
    old_words, new_words = [], []
    for row in run_sql(sql.build_statement("tokenize_words"), dataset_dir):
        (old_words if row["news_id"] in analyzed_ids else new_words).extend(
            row["words"]
        )
    rows = {
        row["word"]: row
        for row in collect_dicts(vectors.word_vectors_update(spark, dataset_dir))
    }
    for column, words in (
        ("old_occurrences", old_words),
        ("new_occurrences", new_words),
    ):
        assert Counter({word: row[column] for word, row in rows.items()}) == Counter(
            words
        )
    assert all(
        (row["old_vector"] is None) == (row["old_occurrences"] == 0)
        for row in rows.values()
    )
    assert all(
        (row["old_vector"] == row["vector"]) == (row["new_occurrences"] == 0)
        for row in rows.values()
    )

    frequent_rows = [
        row
        for row in rows.values()
        if min(row["old_occurrences"], row["new_occurrences"]) >= 20
    ]
    old_vectors, updated_vectors = (
        normalize_rows(np.array([row[column] for row in frequent_rows]))
        for column in ("old_vector", "vector")
    )
    assert (old_vectors * updated_vectors).sum(axis=1).mean() > 0.9
    token_vectors = normalize_rows(
        np.array([rows[word]["vector"] for word in new_words])
    )
    differs_from_previous = np.array(new_words[1:]) != np.array(new_words[:-1])
    assert (token_vectors[1:] * token_vectors[:-1]).sum(axis=1)[
        differs_from_previous
    ].mean() > (token_vectors.mean(axis=0) ** 2).sum() + 0.01


def test_update_skips_processed_articles_recovers_from_crash_and_is_idempotent(
    spark, tmp_path
):
    path = str(tmp_path / "model")
    initial_path = train.train_word_vectors(
        make_articles_df(spark, "мост открыт"), path, SkipGramConfig(dimensions=5)
    )
    news_df = make_articles_df(spark, "never read again", "мост закрыт", None)
    with stop_before_finishing("model"):
        train.update_word_vectors(news_df, path)
    assert get_published_path(spark, path) == initial_path
    updated_path = train.update_word_vectors(news_df, path)
    assert train.update_word_vectors(news_df, path) == updated_path
    vectors_df = models.load_word_vectors(spark, updated_path).selectExpr(
        "word", "occurrences", "size(vector)"
    )
    assert collect_tuples(vectors_df) == [
        ("закрыт", 1, 5),
        ("мост", 2, 5),
        ("открыт", 1, 5),
    ]


def test_incremental_refresh_preserves_vectors_of_words_absent_from_new_articles(
    spark, tmp_path
):
    stop_words = terms.stop_list(frame(spark, "stop_words", []))
    texts = ["мост снова открыт", "мост закрыт"]
    snapshots = []
    for count in (1, 2):
        model_dir = train.refresh_models(
            make_articles_df(spark, *texts[:count]),
            stop_words,
            str(tmp_path),
            incremental=True,
        )
        snapshots.append(
            dict(
                collect_tuples(
                    models.load_word_vectors(spark, model_dir), "word", "vector"
                )
            )
        )
    assert [
        word for word in snapshots[1] if snapshots[1][word] == snapshots[0].get(word)
    ] == ["открыт", "снова"]
    assert train.load_features(spark, model_dir).count() == 2
    with pytest.raises(ValueError, match="features"):
        train.update_word_vectors(make_articles_df(spark, *texts), str(tmp_path))


def recall(results, words, matrix):
    """Verify the cosine similarities and return recall@2, counting ties with the true second-nearest neighbor as hits."""
    word_to_row = {word: n for n, word in enumerate(words)}
    unit_vectors = normalize_rows(matrix)
    hits = []
    for query, neighbor, similarity in results:
        cosines = unit_vectors @ unit_vectors[word_to_row[query]]
        assert neighbor != query and similarity == pytest.approx(
            cosines[word_to_row[neighbor]], abs=1e-9
        )
        hits.append(similarity >= np.partition(cosines, -3)[-3] - 1e-6)
    return np.mean(hits)


def test_word_index_lookup_has_high_recall(spark):
    dataset_dir = data_dir("sf0.1")
    word_vectors = {
        row["word"]: row["vector"]
        for row in run_sql("FROM imported_vectors", dataset_dir)
        if any(row["vector"])
    }
    query_words = {
        row["name"]
        for row in run_sql(
            "SELECT lower(trim(surname)) AS name FROM persons", dataset_dir
        )
    }
    results = collect_tuples(vectors.word_index_lookup(spark, dataset_dir))
    assert Counter(row[0] for row in set(results)) == dict.fromkeys(
        (query_words | {train.PROBE_WORD}) & word_vectors.keys(), 2
    )
    assert (
        recall(results, list(word_vectors), np.array(list(word_vectors.values())))
        >= 0.95
    )


def test_lookup_reads_small_fraction_of_large_incrementally_built_index(
    spark, tmp_path, monkeypatch
):
    matrix = np.random.default_rng(0).standard_normal((300_000, 15))
    matrix[::3] = matrix[0]
    words = [f"w{n}" for n in range(len(matrix))]
    table = pa.table({"word": words, "vector": from_matrix(matrix)})
    index = WordIndex(spark, str(tmp_path))
    for batch in (table[:280_000], table[279_000:299_900], table[299_800:]):
        index.add(spark.createDataFrame(batch))
    assert index.read().count() == len(words)
    results = collect_tuples(
        index.nearest(frame(spark, "query string", zip(words[::2999]))).drop("rank")
    )
    assert len(results) == 202 and recall(results, words, matrix) >= 0.95

    original_find, fetched_dfs = sorted_runs.find, []
    monkeypatch.setattr(
        sorted_runs,
        "find",
        lambda *args: fetched_dfs.append(original_find(*args)) or fetched_dfs[-1],
    )
    assert (
        index.nearest(
            frame(spark, "query string", [("w1",), ("unknown",)]), k=3
        ).count()
        == 3
    )
    assert sum(df.count() for df in fetched_dfs) < 0.06 * len(words)


def test_lookup_returns_neighbors_when_query_cells_have_no_other_words(spark, tmp_path):
    index = WordIndex(spark, str(tmp_path))
    queries_df = frame(spark, "query string", [("lone",), ("zero",), (None,)])
    index.add(frame(spark, "imported_vectors", [("zero", [0, 0]), ("first", [1, 0])]))
    assert collect_tuples(index.nearest(queries_df)) == []
    index.add(
        frame(
            spark,
            "imported_vectors",
            [("lone", [-1, 0]), *((f"w{n}", [1, 0]) for n in range(3000))],
        )
    )
    assert collect_tuples(index.nearest(queries_df), "query", "rank", "similarity") == [
        ("lone", 1, -1),
        ("lone", 2, -1),
    ]
