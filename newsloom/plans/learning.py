"""Queries that train models on the articles and apply them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsloom.jobs import learn
from newsloom.plans.inputs import load_news_texts, stop_list
from newsloom.plans.vectors import document_vectors
from newsloom.sources.scratch import output_path
from newsloom.sources.tables import load


def article_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a twelve-topic model on the corpus and return each article's topic distribution.

    `shares` sum to 1, and `topic` is the index of the largest share. Articles without terms are
    omitted.
    """
    return learn.train_topic_model(
        load_news_texts(spark, data_dir),
        stop_list(spark, data_dir),
        output_path(spark, "topics"),
    )


def article_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the articles into twelve clusters by mean word vector.

    A small `distance` means the article is typical of its cluster. Articles without in-vocabulary
    words are omitted.
    """
    return learn.cluster_articles(
        document_vectors(spark, data_dir), output_path(spark, "centres")
    )


def comment_count_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each article's comment count from its text.

    Predictions and `target` are ln(1 + comments). Rows with `is_test` are held out from training for
    model evaluation.
    """
    news = load_news_texts(spark, data_dir)
    return learn.predict_comments(
        news, stop_list(spark, data_dir), output_path(spark, "comment-model")
    )


def publish_article_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish models trained on analyzed articles and predict every article's topic, cluster and comment count.

    The saved models are reloaded for inference. `is_new` marks articles that were not in the
    training data.
    """
    news = load_news_texts(spark, data_dir)
    model_path = output_path(spark, "article-models")
    word_vectors = load(spark, data_dir, "imported_vectors")
    learn.publish_article_models(
        news.where("is_analyzed"), stop_list(spark, data_dir), word_vectors, model_path
    )
    predictions = learn.apply_article_models(
        news, model_path, output_path(spark, "article-results")
    )
    return news.selectExpr("news_id", "is_analyzed IS NOT TRUE AS is_new").join(
        predictions, "news_id"
    )
