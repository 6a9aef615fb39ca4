"""Train, publish and apply the topic, clustering and comment-count models, individually or as a bundle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, to_date

from newsloom.operators import clusters, comments, embedding, terms, topics
from newsloom.operators.topics import TopicModel
from newsloom.sources import models
from newsloom.sources.batches import publish, publish_table, get_published_path
from newsloom.sources.scratch import SizedFrame, materialize, measure, scratch_scope

TEST_PERIOD_START = "2024-04-01"


def train_topic_model(
    news: DataFrame, stop_words: SizedFrame, path: str, k: int = 12, seed: int = 42
) -> DataFrame:
    """Fit `k` topics, publish them with their top ten terms, and return each article's topic distribution."""
    model, bags_of_words = _fit_topics(news, stop_words, k, seed)
    with publish(news.sparkSession, path) as model_dir:
        models.save_topics(model, model_dir)
    return model.mixes(bags_of_words)


def load_topic_model(spark: SparkSession, path: str) -> TopicModel:
    """Load the latest topic model published under `path`."""
    return models.load_topics(spark, get_published_path(spark, path))


def cluster_articles(
    vectors: DataFrame, path: str, k: int = 12, iterations: int = 30, seed: int = 42
) -> DataFrame:
    """Group articles into `k` clusters by their L2-normalized `vector`, and publish the centroids.

    `distance` is the squared distance between an article's unit vector and its cluster centroid.
    """
    assignments, centroids = clusters.fit(vectors, k, iterations, seed)
    with_centroids = assignments.join(
        broadcast(publish_table(centroids, path)), "cluster"
    )
    return with_centroids.selectExpr(
        "news_id",
        "cluster",
        f"{clusters.squared_distance_sql('vector', 'centre')} AS distance",
    )


def predict_comments(
    news: DataFrame,
    stop_words: SizedFrame,
    path: str,
    test_start: str = TEST_PERIOD_START,
) -> DataFrame:
    """Train, publish and apply a model of ln(1 + comments).

    Undated articles and those published on or after `test_start` are held out as the test set.
    """
    is_test = col("published_at").isNull() | (to_date("published_at") >= test_start)
    model = comments.fit(news.where(~is_test), stop_words)
    with publish(news.sparkSession, path) as model_dir:
        models.save_comment_model(model, model_dir)
    labelled = news.select(
        "news_id", is_test.alias("is_test"), expr(comments.TARGET_EXPR).alias("target")
    )
    return labelled.join(model.predict(news, stop_words), "news_id")


def publish_article_models(
    news: DataFrame,
    stop_words: SizedFrame,
    word_vectors: DataFrame,
    path: str,
    k: int = 12,
) -> str:
    """Fit all three models and publish them atomically, with the stop words and word vectors they depend on.

    Returns the model directory. If the job is interrupted, the previously published bundle stays in use.
    """
    with scratch_scope(news.sparkSession), publish(
        news.sparkSession, path
    ) as model_dir:
        stop_words.frame.write.parquet(f"{model_dir}/stop_list")
        word_vectors.select("word", "vector").write.parquet(
            f"{model_dir}/imported_vectors"
        )
        models.save_topics(_fit_topics(news, stop_words, k)[0], model_dir)
        clusters.fit(_compute_document_vectors(news, word_vectors), k)[1].write.parquet(
            f"{model_dir}/centres"
        )
        models.save_comment_model(comments.fit(news, stop_words), model_dir)
    return model_dir


def apply_article_models(news: DataFrame, path: str, output_path: str) -> DataFrame:
    """Score articles with the latest model bundle under `path`, and publish the result under `output_path`.

    Returns `topic`, `cluster`, `centre`, `distance` and `predicted` for each `news_id`, with nulls where a
    model has no usable features. Models are never refitted; a missing or unreadable one raises an error.
    """
    spark = news.sparkSession
    model_dir = get_published_path(news.sparkSession, path)
    stop_words = measure(spark.read.parquet(f"{model_dir}/stop_list"))
    topic_model = models.load_topics(spark, model_dir)
    vectors = _compute_document_vectors(
        news, spark.read.parquet(f"{model_dir}/imported_vectors")
    )
    model_outputs = [
        topic_model.mixes(
            topics.build_bags_of_words(news, topic_model.vocabulary)
        ).drop("shares"),
        clusters.assign_clusters(vectors, spark.read.parquet(f"{model_dir}/centres")),
        models.load_comment_model(spark, model_dir).predict(news, stop_words),
    ]
    scored = news.select("news_id")
    for predictions in model_outputs:
        scored = scored.join(predictions, "news_id", "left")
    return publish_table(scored, output_path)


def _fit_topics(
    news: DataFrame, stop_words: SizedFrame, k: int, seed: int = 42
) -> tuple[TopicModel, DataFrame]:
    vocabulary = topics.index_terms(terms.fit_vocabulary(news, stop_words))
    bags_of_words = materialize(topics.build_bags_of_words(news, vocabulary)).frame
    return topics.fit(bags_of_words, vocabulary, k, seed=seed), bags_of_words


def _compute_document_vectors(news: DataFrame, word_vectors: DataFrame) -> DataFrame:
    dimensions = word_vectors.selectExpr("coalesce(max(size(vector)), 1)").first()[0]
    return embedding.document_vectors(news, word_vectors, dimensions)
