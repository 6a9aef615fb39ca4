"""Term statistics that are updated incrementally, without refitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from newsloom.operators import terms
from newsloom.sources.scratch import SizedFrame
from newsloom.streaming.base import StreamJob


class DocFrequencyStream(StreamJob):
    """Maintain each term's occurrence count and document frequency, and the total article count.

    The article count is stored as the document frequency of the null term. It is written in
    the same batch as the term counts, so readers always see consistent values.
    """

    name = "doc_frequency"
    inputs = ("news",)

    def __init__(
        self, spark: SparkSession, folder: str, stop_words: SizedFrame
    ) -> None:
        super().__init__(spark, folder)
        self.stop = stop_words
        self.counts = self.own_table(
            "counts",
            "term string, occurrences bigint, doc_freq bigint",
            _sum_term_counts,
        )

    def prepare(self, news_df: DataFrame) -> DataFrame:
        return news_df.select("text")

    def process(self, batch_df: DataFrame, tag: str) -> None:
        article_count_df = batch_df.selectExpr(
            "NULL AS term", "0 AS occurrences", "count(*) AS doc_freq"
        )
        self.counts.append(
            terms.compute_term_statistics(batch_df, self.stop).unionByName(
                article_count_df
            ),
            tag,
        )

    def result(self) -> DataFrame:
        """Return every term seen so far with its counts and IDF."""
        article_count = (
            self.counts.changes().where("term IS NULL").agg(F.sum("doc_freq")).scalar()
        )
        term_counts_df = self.counts.read().where("term IS NOT NULL")
        return term_counts_df.withColumn(
            "idf", terms.smoothed_idf(col("doc_freq"), article_count)
        )


def _sum_term_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("term").agg(
        expr("sum(occurrences) AS occurrences"), expr("sum(doc_freq) AS doc_freq")
    )
