"""Article embeddings, computed as the mean of their word vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode_outer, expr

from newsloom.functions import text
from newsloom.operators import terms
from newsloom.operators.joins import fits_broadcast, word_lookup_join
from newsloom.sources.scratch import measure


def document_vectors(
    news: DataFrame, word_vectors: DataFrame, dimensions: int
) -> DataFrame:
    """Return n_words, n_known and the mean `vector` for each article. An article with no words gets a zero vector.

    As in MLlib's `Word2VecModel`, out-of-vocabulary words add nothing to the sum but count in the denominator.
    """
    model = measure(
        word_vectors.select("word", "vector"),
        misfits=f"count_if(size(vector) != {dimensions})",
    )
    if model.totals["misfits"]:
        raise ValueError(
            f"{model.totals['misfits']} word vectors do not have {dimensions} dimensions"
        )
    if fits_broadcast(model):
        words = news.select(
            "news_id", explode_outer(text.words(col("text"))).alias("word")
        )
        words = words.selectExpr("*", "bigint(word IS NOT NULL) AS tf")
    else:
        # Pre-aggregating word counts per article only pays off when the words will be materialized and shuffled.
        words = terms.count_words(news, keep_wordless=True).withColumnRenamed(
            "term", "word"
        )
    sums_sql = (
        f"coalesce(sum(tf * double(vector[{dim}])), 0D)" for dim in range(dimensions)
    )
    means_sql = ", ".join(f"{total} / greatest(sum(tf), 1)" for total in sums_sql)
    return (
        word_lookup_join(words, model, "word")
        .groupBy("news_id")
        .agg(
            expr("int(coalesce(sum(tf), 0)) AS n_words"),
            expr("int(sum(if(vector IS NULL, 0, tf))) AS n_known"),
            expr(f"array({means_sql}) AS vector"),
        )
    )
