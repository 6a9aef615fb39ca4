"""Helpers that load and prepare inputs shared by multiple queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsloom.operators import gazetteer, links, terms, tone
from newsloom.operators.phrases import PhraseIndex
from newsloom.operators.tone import ToneModel
from newsloom.sources.scratch import SizedFrame, output_path
from newsloom.sources.store import NewsStore
from newsloom.sources.tables import load


def load_news_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the articles, partitioned across all cores for text processing."""
    return load(spark, data_dir, "news", spread=True)


def load_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the listing page polls and parse their links."""
    return links.parse_polls(load(spark, data_dir, "listing_pages", spread=True))


def dictionary(spark: SparkSession, data_dir: str) -> PhraseIndex:
    """Load the gazetteer and index it for phrase matching."""
    return gazetteer.build_index(load(spark, data_dir, "gazetteer"))


def stop_list(spark: SparkSession, data_dir: str) -> SizedFrame:
    """Load the stop words."""
    return terms.stop_list(load(spark, data_dir, "stop_words"))


def vocabulary(spark: SparkSession, data_dir: str) -> SizedFrame:
    """Fit a vocabulary with IDF values on all articles."""
    return terms.fit_vocabulary(
        load_news_texts(spark, data_dir), stop_list(spark, data_dir)
    )


def fitted_tone_model(spark: SparkSession, data_dir: str) -> ToneModel:
    """Fit the tone model on the labelled examples."""
    return tone.fit(load(spark, data_dir, "tone_examples", spread=True))


def create_scratch_store(
    spark: SparkSession, data_dir: str, news: bool = False, sentences: bool = False
) -> NewsStore:
    """Create a scratch store seeded from the selected tables. The source tables are never modified."""
    store = NewsStore(spark, output_path(spark, "store"))
    if news:
        store.import_news(load(spark, data_dir, "news", spread=True))
    if sentences:
        store.import_sentences(load(spark, data_dir, "mention_sentences", spread=True))
    return store
