"""Tokenization, vocabulary fitting and TF-IDF weights, as long-format tables.

Terms are counted within each document's row, so computing TF-IDF for a corpus takes two scans and
only shuffles partial counts per term. The results match MLlib's `CountVectorizer` and `IDF`.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    expr,
    lit,
    log,
    posexplode,
    posexplode_outer,
    sort_array,
    unix_date,
)

from newsloom.functions import text
from newsloom.functions.common import to_millionths, evaluate_once
from newsloom.operators.joins import lookup_join
from newsloom.operators.ordering import top_per_group
from newsloom.sources.scratch import SizedFrame, materialize, measure

VOCABULARY_SIZE = 1 << 18

# Stop lists up to this size are inlined in the query plan as a literal set; larger ones use an anti join.
INLINE_STOP_LIST_BYTES = 64 << 10


def default_stop_words(spark: SparkSession, language: str = "russian") -> DataFrame:
    """Return MLlib's default stop words as a DataFrame."""
    return spark.createDataFrame(
        pa.table({"word": StopWordsRemover.loadDefaultStopWords(language)})
    )


def stop_list(stop_words: DataFrame) -> SizedFrame:
    """Prepare a table with a `word` column for use as a stop list."""
    return measure(
        stop_words.selectExpr("lower(word) AS term").where("term IS NOT NULL")
    )


def tokenize(
    documents: DataFrame,
    stop_terms: SizedFrame,
    key: str = "news_id",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Tokenize each document into `words`, and add `filtered` with the stop words removed."""
    tokenized = documents.select(
        key, *keep, evaluate_once(words=text.words(col("text")))
    )
    if stop_terms.bytes <= INLINE_STOP_LIST_BYTES:
        stop_words = sorted({row.term for row in stop_terms.frame.collect()})
        return tokenized.withColumn(
            "filtered", F.filter("words", lambda word: ~word.isin(stop_words))
        )
    filtered_terms = lookup_join(
        tokenized.selectExpr(key, "posexplode(words) AS (pos, term)"),
        stop_terms,
        "term",
        "left_anti",
    )
    filtered_arrays = filtered_terms.groupBy(key).agg(
        expr("sort_array(collect_list(struct(pos, term))).term AS filtered")
    )
    return tokenized.join(filtered_arrays, key, "left").withColumn(
        "filtered", coalesce("filtered", array())
    )


def count_words(
    documents: DataFrame,
    keep: Sequence[str] = ("news_id",),
    keep_wordless: bool = False,
) -> DataFrame:
    """Return one row per document and distinct word, with the `keep` columns, `term` and its count `tf`.

    With `keep_wordless`, a document without words produces one row with null `term` and `tf`.
    """
    sorted_words = documents.select(
        *keep, evaluate_once(_words=sort_array(text.words(col("text"))))
    )
    run_ends = expr(
        "filter(sequence(0, size(_words)), n -> n > 0 AND NOT _words[n - 1] <=> get(_words, n))"
    )
    explode = posexplode_outer if keep_wordless else posexplode
    runs = sorted_words.select("*", evaluate_once(_ends=run_ends)).select(
        "*", explode("_ends").alias("_run", "_end")
    )
    return runs.selectExpr(
        *keep,
        "_words[_end - 1] AS term",
        "bigint(_end - coalesce(get(_ends, _run - 1), 0)) AS tf",
    )


def count_words_with_chunks(
    whole_documents: DataFrame, pieces: DataFrame, key: str
) -> DataFrame:
    """Apply `count_words` to both whole and chunked documents, summing the counts of chunks that share a key."""
    chunked_counts = (
        count_words(pieces, [key]).groupBy(key, "term").agg(expr("sum(tf) AS tf"))
    )
    return count_words(whole_documents, [key]).union(chunked_counts)


def compute_term_statistics(documents: DataFrame, stop_terms: SizedFrame) -> DataFrame:
    """Compute each term's total `occurrences` and document frequency (`doc_freq`), excluding stop words."""
    return _aggregate_term_counts(count_words(documents, ()), stop_terms)


def _aggregate_term_counts(counts: DataFrame, stop_terms: SizedFrame) -> DataFrame:
    term_stats = counts.groupBy("term").agg(
        expr("sum(tf) AS occurrences"), expr("count(*) AS doc_freq")
    )
    return lookup_join(term_stats, stop_terms, "term", "left_anti")


def smoothed_idf(doc_freq: Column, n_documents: int | Column) -> Column:
    """Return ln((N + 1) / (doc_freq + 1))."""
    return log((n_documents + 1) / (doc_freq + 1))


def fit_vocabulary(
    documents: DataFrame, stop_terms: SizedFrame, size: int = VOCABULARY_SIZE
) -> SizedFrame:
    """Return the `size` most frequent terms with occurrences, doc_freq and idf, breaking ties by code point."""
    return fit_vocabulary_from_counts(
        count_words(documents, ()), documents.count(), stop_terms, size
    )


def fit_vocabulary_from_counts(
    counts: DataFrame,
    n_documents: int,
    stop_terms: SizedFrame,
    size: int = VOCABULARY_SIZE,
) -> SizedFrame:
    """Fit the vocabulary from precomputed `count_words` output."""
    terms = materialize(
        _aggregate_term_counts(counts, stop_terms).withColumn(
            "idf", smoothed_idf(col("doc_freq"), n_documents)
        )
    )
    if terms.rows <= size:
        return terms
    candidates = terms.frame.where(
        col("occurrences") >= _find_cutoff_count(terms.frame, size)
    )
    return materialize(candidates.orderBy(desc("occurrences"), "term").limit(size))


def _find_cutoff_count(terms: DataFrame, size: int) -> int:
    """Return the count of the `size`-th most frequent term. T words have at most sqrt(2T) distinct counts."""
    histogram = terms.groupBy("occurrences").count()
    cumulative = histogram.withColumn(
        "at_least", F.sum("count").over(Window.orderBy(desc("occurrences")))
    )
    return (
        cumulative.where(col("at_least") >= size).agg(F.max("occurrences")).first()[0]
    )


def with_term_index(vocabulary: DataFrame) -> DataFrame:
    """Add a zero-based `term_index` by descending frequency. The vocabulary size limit bounds the global sort."""
    return vocabulary.selectExpr(
        "*", "row_number() OVER (ORDER BY occurrences DESC, term) - 1 AS term_index"
    )


def compute_tfidf(
    documents: DataFrame, vocabulary: SizedFrame, key: str = "news_id"
) -> DataFrame:
    """Return one row per document and vocabulary term it contains, with the vocabulary columns, `tf` and `tfidf`."""
    return lookup_join(count_words(documents, [key]), vocabulary, "term").selectExpr(
        "*", "tf * idf AS tfidf"
    )


def extract_keywords(weights: DataFrame, k: int = 5) -> DataFrame:
    """Return each article's top `k` terms by TF-IDF."""
    order = [to_millionths(col("tfidf")).desc(), "term"]
    top_terms = top_per_group(weights.where("term != ''"), ["news_id"], order, k)
    return top_terms.select("news_id", "rank", "term", "tfidf")


def find_trending_terms(
    news: DataFrame, stop_terms: SizedFrame, k: int = 20
) -> DataFrame:
    """Return each week's top `k` terms by week-over-week growth in their share of articles."""
    week_start = expr(
        "date_sub(to_date(published_at), weekday(to_date(published_at))) AS week"
    )
    dated_news = news.where("published_at IS NOT NULL").select(week_start, "text")
    weekly_totals = _count_week_over_week(dated_news, []).toDF(
        "week", "week_total", "previous_total"
    )
    terms = lookup_join(
        count_words(dated_news, ["week"]).where("term != ''"),
        stop_terms,
        "term",
        "left_anti",
    )
    term_growth = lookup_join(
        _count_week_over_week(terms, ["term"]), materialize(weekly_totals), "week"
    ).withColumn(
        "growth",
        expr(
            "((articles + 1) / (week_total + 1)) / ((previous_articles + 1) / (previous_total + 1))"
        ),
    )
    top_terms = top_per_group(
        term_growth, ["week"], [to_millionths(col("growth")).desc(), "term"], k
    )
    return top_terms.select(
        "week", "rank", "term", "articles", "previous_articles", "growth"
    )


def _count_week_over_week(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows by week and keys, with the previous week's count. Window partitions hold only one row per week."""
    weekly = rows.groupBy("week", *keys).agg(expr("count(*) AS articles"))
    previous_week = (
        Window.partitionBy(*keys).orderBy(unix_date("week")).rangeBetween(-7, -7)
    )
    return weekly.withColumn(
        "previous_articles", coalesce(F.sum("articles").over(previous_week), lit(0))
    )
