"""Queries over imported and trained word vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from newsloom.jobs import train
from newsloom.operators import embedding, neighbors, vector_search
from newsloom.plans.inputs import load_news_texts, stop_list
from newsloom.sources import models
from newsloom.sources.scratch import output_path
from newsloom.sources.tables import load
from newsloom.sources.word_index import WordIndex
from newsloom.streaming.replay import replay
from newsloom.streaming.vector_streams import WordIndexStream

IMPORTED_DIMENSIONS = 16


def document_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each article as the mean of its imported word vectors.

    Out-of-vocabulary words add nothing to the sum but count in the denominator; `n_known` shows how
    much of the article the model covers.
    """
    return embedding.document_vectors(
        load_news_texts(spark, data_dir),
        _load_imported_vectors(spark, data_dir),
        IMPORTED_DIMENSIONS,
    )


def word_neighbors(
    spark: SparkSession, data_dir: str, word: str = train.PROBE_WORD
) -> DataFrame:
    """Return the two nearest neighbors of a word.

    Neighbors are ranked by cosine similarity. An out-of-vocabulary word returns no rows.
    """
    return neighbors.nearest_to_word(
        _load_imported_vectors(spark, data_dir), word
    ).select("query", "rank", "word", "similarity")


def person_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two nearest words for each surname on the watch list.

    Surnames are trimmed and lowercased. Persons who share a surname each get their own rows.
    """
    return neighbors.person_neighbors(
        _load_imported_vectors(spark, data_dir), load(spark, data_dir, "persons")
    )


def neighbor_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each watch-list surname into related search terms, up to three nearest-neighbor hops away.

    One row per surname and reachable word, with the minimum number of `hops`; the surname itself has 0.
    """
    return neighbors.expand_neighbors(
        _load_imported_vectors(spark, data_dir),
        neighbors.surname_queries(load(spark, data_dir, "persons")),
    )


def all_word_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a synonym table with the two nearest neighbors of every word.

    The search is approximate and may miss a few neighbors. Words with a zero vector are excluded.
    """
    return vector_search.find_nearest_neighbors(
        _load_imported_vectors(spark, data_dir), "word", 2
    ).withColumnRenamed("other", "neighbor")


def nearest_articles_by_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most semantically similar articles for each article.

    Articles are compared by their mean word vectors. The search is approximate, and articles with
    no in-vocabulary words are excluded.
    """
    neighbors_df = vector_search.find_nearest_neighbors(
        document_vectors(spark, data_dir), "news_id", 5
    )
    return neighbors_df.withColumnRenamed("other", "other_id")


def word_vectors_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train word vectors on all article bodies and return the saved vectors.

    Produces a three-dimensional skip-gram vector for every word, including stop words and words
    that occur only once.
    """
    model_path = train.train_word_vectors(
        load_news_texts(spark, data_dir), output_path(spark, "word-vectors")
    )
    return models.load_word_vectors(spark, model_path)


def word_vectors_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare word vectors trained on the analyzed articles before and after an incremental update on the rest.

    The update does not reread earlier texts. It extends the vocabulary and keeps old and new vectors comparable.
    """
    news_df = load_news_texts(spark, data_dir)
    path = output_path(spark, "word-vectors")
    before_df = models.load_word_vectors(
        spark, train.train_word_vectors(news_df.where("is_analyzed"), path)
    )
    after_df = models.load_word_vectors(spark, train.update_word_vectors(news_df, path))
    joined_df = after_df.join(
        before_df.toDF("word", "old_occurrences", "old_vector"), "word", "left"
    ).fillna(0, "old_occurrences")
    new_occurrences_sql = "occurrences - old_occurrences AS new_occurrences"
    return joined_df.selectExpr(
        "word", "old_occurrences", new_occurrences_sql, "old_vector", "vector"
    )


def word_index_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the two nearest neighbors of the probe word and each watch-list surname in a persistent index.

    The vectors are ingested as a stream, and later runs need only the saved index. Similarities
    are exact, but the search may occasionally miss a true neighbor.
    """
    index_path = output_path(spark, "word-index")
    replay(
        WordIndexStream(spark, output_path(spark, "stream"), index_path),
        load(spark, data_dir, "imported_vectors"),
    )
    surnames_df = neighbors.surname_queries(load(spark, data_dir, "persons")).select(
        "query"
    )
    return (
        WordIndex(spark, index_path)
        .nearest(surnames_df.union(spark.range(1).select(lit(train.PROBE_WORD))))
        .drop("rank")
    )


def person_neighbors_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two nearest words for each watch-list surname, using vectors trained on the archive.

    The output includes both vectors of each pair, since they vary between training runs.
    """
    queries_df = neighbors.surname_queries(load(spark, data_dir, "persons"))
    # Skip rounding: in three dimensions, many similarities differ only beyond the sixth decimal place.
    return neighbors.nearest_words(
        word_vectors_train(spark, data_dir), queries_df, decimals=None
    )


def refresh_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the term weights and word vectors, then summarize each article's saved features.

    One row per article, with its word count, term count, sum of TF-IDF weights and mean vector.
    """
    news_df = load_news_texts(spark, data_dir)
    stop_words = stop_list(spark, data_dir)
    models_path = train.refresh_models(
        news_df, stop_words, output_path(spark, "models")
    )
    return train.load_features(spark, models_path).selectExpr(
        "news_id",
        "n_words",
        "size(terms) AS n_terms",
        "aggregate(terms.tfidf, 0D, (total, weight) -> total + weight) AS tfidf_sum",
        "vector",
    )


def _load_imported_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "imported_vectors")
