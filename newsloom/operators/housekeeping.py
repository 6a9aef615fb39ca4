"""Store maintenance checks: the processing backlog and rows left behind by interrupted jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from newsloom.functions.common import format_month
from newsloom.operators.joins import lookup_join
from newsloom.sources.scratch import materialize, measure

_STATUS_PREDICATES = {
    "pending": "is_analyzed <=> false",
    "done": "is_analyzed <=> true",
    "unflagged": "is_analyzed IS NULL",
}


def backlog(news: DataFrame, sentences: DataFrame) -> DataFrame:
    """Count pending, done and unflagged items by queue and month. No job picks up an unflagged item."""
    sentence_counts = sentences.groupBy("news_id", col("kind").alias("queue")).agg(
        *(
            expr(f"count_if({predicate}) AS {status}")
            for status, predicate in _STATUS_PREDICATES.items()
        )
    )
    dated_counts = sentence_counts.join(
        news.select("news_id", "published_at"), "news_id", "left"
    ).drop("news_id")
    article_counts = news.selectExpr(
        "'news' AS queue",
        "published_at",
        *(
            f"bigint({predicate}) AS {status}"
            for status, predicate in _STATUS_PREDICATES.items()
        ),
    )
    return (
        article_counts.unionByName(dated_counts)
        .groupBy("queue", format_month("published_at").alias("month"))
        .agg(
            *(F.sum(status).alias(status) for status in _STATUS_PREDICATES),
            expr("min(if(pending > 0, published_at, NULL)) AS oldest_pending"),
        )
    )


def classify_stored_sentences(sentences: DataFrame, news: DataFrame) -> DataFrame:
    """Classify each stored sentence as `orphan`, `unfinished`, `duplicate` or `keep`, and add its `kept_id`.

    Deduplication prefers a scored row, then the oldest. Texts are compared by SHA-256 digest, and
    only the groups that contain duplicates are joined back.
    """
    dedup_keys = ["news_id", "kind", "_digest"]
    hashed = sentences.selectExpr(
        "*", "unhex(coalesce(sha2(sentence, 256), '')) AS _digest"
    )
    groups = hashed.groupBy(*dedup_keys).agg(
        expr(
            "coalesce(min(if(is_analyzed, sentence_id, NULL)), min(sentence_id)) AS _best"
        ),
        expr("count(*) AS _copies"),
    )
    with_best_id = lookup_join(
        hashed, materialize(groups.where("_copies > 1")), dedup_keys, "left"
    )
    article_status = measure(
        news.selectExpr("news_id", "is_analyzed <=> false AS _unfinished")
    )
    return lookup_join(with_best_id, article_status, "news_id", "left").selectExpr(
        *sentences.columns,
        """CASE WHEN _unfinished IS NULL THEN 'orphan' WHEN _unfinished THEN 'unfinished'
                WHEN _best != sentence_id THEN 'duplicate' ELSE 'keep' END AS verdict""",
        "if(NOT _unfinished, coalesce(_best, sentence_id), NULL) AS kept_id",
    )
