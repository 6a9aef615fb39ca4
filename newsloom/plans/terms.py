"""Queries for tokenization, morphological analysis and term weighting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsloom.jobs import train
from newsloom.operators import context_readings, morphology, related, sketches, terms
from newsloom.operators.joins import lookup_join
from newsloom.plans.inputs import load_news_texts, stop_list, vocabulary
from newsloom.sources import corpus, models
from newsloom.sources.batches import get_published_path
from newsloom.sources.scratch import materialize, output_path
from newsloom.sources.tables import load


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each article into lowercase words, with and without stop words.

    Text is split on whitespace only, so punctuation stays attached and a double space produces an
    empty token.
    """
    return terms.tokenize(load_news_texts(spark, data_dir), stop_list(spark, data_dir))


def word_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate readings (lemma, part of speech, gender and case) of each word in the corpus.

    One row per word and reading. `source` indicates whether the reading comes from the lexicon, is
    inferred from the suffix, or falls back to the word itself.
    """
    return morphology.word_readings(
        load_news_texts(spark, data_dir), load(spark, data_dir, "word_forms")
    )


def readings_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the most likely morphological reading of each token given its sentence.

    Transitions between parts of speech, genders and cases are learned from the corpus without
    labelled data. One row per token.
    """
    return context_readings.disambiguate_readings(
        load_news_texts(spark, data_dir), load(spark, data_dir, "word_forms")
    )


def term_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent terms, indexed by frequency.

    The vocabulary is capped at 262,144 terms. Ties are broken by code point order, so the indices
    are deterministic.
    """
    return terms.with_term_index(vocabulary(spark, data_dir).frame).select(
        "term", "term_index", "occurrences"
    )


def inverse_doc_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document frequency and IDF of each vocabulary term.

    IDF is ln((N + 1) / (doc_freq + 1)), where N is the number of articles, including those without text.
    """
    return vocabulary(spark, data_dir).frame.select("term", "doc_freq", "idf")


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the term frequency and TF-IDF weight of each term in each article.

    The weight is the raw count times the IDF, with no document length normalization.
    """
    return _compute_weights(spark, data_dir).select("news_id", "term", "tf", "tfidf")


def tfidf_apply_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for unanalyzed articles using a saved model fitted on the analyzed ones.

    This is how new articles are weighted between refits. Out-of-vocabulary terms are
    dropped.
    """
    news = load_news_texts(spark, data_dir)
    model_path = train.train_vocabulary(
        news.where("is_analyzed"),
        stop_list(spark, data_dir),
        output_path(spark, "model"),
    )
    weights = terms.compute_tfidf(
        news.where("is_analyzed IS NOT TRUE"), models.load_vocabulary(spark, model_path)
    )
    return weights.select("news_id", "term", "term_index", "tf", "tfidf")


def article_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five terms of each article by TF-IDF weight.

    Ties are broken by term, so identical texts get identical keywords.
    """
    return terms.extract_keywords(_compute_weights(spark, data_dir))


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top twenty terms by growth in their share of articles.

    Weeks start on Monday. `growth` is the ratio of the two shares, with add-one smoothing to keep it
    finite for new terms.
    """
    return terms.find_trending_terms(
        load_news_texts(spark, data_dir), stop_list(spark, data_dir)
    )


def related_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five related articles for each article by TF-IDF similarity.

    `similarity` is the exact cosine similarity and is at least 0.5. The search is approximate and
    continues until measured recall exceeds 90%.
    """
    return related.find_related_articles(_compute_weights(spark, data_dir))


def vocabulary_growth_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly growth in the number of distinct words.

    This indicates how large a word vector model with no minimum count will get. The article and
    total word counts are exact.
    """
    return sketches.estimate_vocabulary_growth(load_news_texts(spark, data_dir))


def frequent_terms_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent terms in the corpus as stop word candidates.

    Uses a fixed-size sketch and reports every term that accounts for at least 0.1% of `total`.
    """
    return sketches.estimate_frequent_terms(
        load_news_texts(spark, data_dir), stop_list(spark, data_dir)
    )


def corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all article bodies as one text corpus and read it back line by line.

    Bodies are concatenated in id order without a separator, so a line can span multiple
    articles.
    """
    return corpus.read_corpus(spark, _write_corpus_export(spark, data_dir))


def corpus_line_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights, treating each line of the exported corpus as a document.

    One row per line and term. Empty lines count as documents.
    """
    lines = corpus.CorpusLines.of(
        spark, get_published_path(spark, _write_corpus_export(spark, data_dir))
    )
    term_counts = materialize(
        terms.count_words_with_chunks(*lines.pieces(), key="line_no")
    ).frame
    vocab = terms.fit_vocabulary_from_counts(
        term_counts, lines.count, stop_list(spark, data_dir)
    )
    counts_with_idf = lookup_join(
        term_counts,
        vocab,
        "term",
        counts=vocab.frame.withColumnRenamed("doc_freq", "count"),
    )
    return counts_with_idf.selectExpr("line_no", "term", "tf", "tf * idf AS tfidf")


def _write_corpus_export(spark: SparkSession, data_dir: str) -> str:
    path = output_path(spark, "corpus")
    corpus.export_corpus(load(spark, data_dir, "news"), path)
    return path


def _compute_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.compute_tfidf(
        load_news_texts(spark, data_dir), vocabulary(spark, data_dir)
    )
