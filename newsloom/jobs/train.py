"""Jobs that train and publish models. Each model is published atomically with its artifacts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from newsloom.operators import (
    name_tagger,
    neighbors,
    terms,
    tone,
    tone_sequences,
    word2vec,
)
from newsloom.operators.joins import lookup_join, word_lookup_join
from newsloom.operators.phrases import PhraseIndex
from newsloom.operators.tone import FeatureExtractor
from newsloom.operators.word2vec import SkipGramConfig
from newsloom.sources import files, models
from newsloom.sources.batches import list_committed_batches, publish, get_published_path
from newsloom.sources.scratch import SizedFrame, materialize, measure, scratch_scope

# Every refit writes the nearest neighbors of this word ("she died") as a manual sanity check.
PROBE_WORD = "погибла"

FEATURES_SCHEMA = (
    "news_id bigint, n_words int, terms array<struct<term_index: int, tf: bigint, tfidf: double>>, "
    "vector array<double>"
)


def train_tone_model(
    examples: DataFrame, path: str, features: FeatureExtractor = tone.WORD_FEATURES
) -> str:
    """Train a tone model on all labeled examples and return its published path."""
    with scratch_scope(examples.sparkSession), publish(
        examples.sparkSession, path
    ) as model_dir:
        model = (
            tone_sequences.fit(examples)
            if features is tone.SEQUENCE_FEATURES
            else tone.fit(examples, features)
        )
        models.save_tone_model(model, model_dir)
    return model_dir


def validate_sequence_model(
    examples: DataFrame, path: str, key: Sequence[str] = ("example_id",)
) -> DataFrame:
    """Train and publish the word-sequence tone model, and return its predictions on held-out examples."""
    model, predictions = tone_sequences.validate(examples, key)
    with publish(examples.sparkSession, path) as model_dir:
        models.save_tone_model(model, model_dir)
    return predictions


def train_name_tagger(news: DataFrame, index: PhraseIndex, path: str) -> str:
    """Train a name tagger on dictionary matches and return its published path."""
    with scratch_scope(news.sparkSession), publish(
        news.sparkSession, path
    ) as model_dir:
        models.save_name_tagger(name_tagger.fit(news, index), model_dir)
    return model_dir


def train_vocabulary(news: DataFrame, stop_words: SizedFrame, path: str) -> str:
    """Fit a vocabulary with IDF weights and return its published path."""
    with scratch_scope(news.sparkSession), publish(
        news.sparkSession, path
    ) as model_dir:
        models.save_vocabulary(terms.fit_vocabulary(news, stop_words), model_dir)
    return model_dir


def train_word_vectors(
    news: DataFrame, path: str, config: SkipGramConfig = SkipGramConfig()
) -> str:
    """Train word vectors and return their published path."""
    with scratch_scope(news.sparkSession), publish(
        news.sparkSession, path
    ) as model_dir:
        _save_word_model(
            word2vec.fit_states(news, config).frame, news, config, model_dir
        )
    return model_dir


def update_word_vectors(
    news: DataFrame, path: str, config: SkipGramConfig = SkipGramConfig()
) -> str:
    """Incrementally train the published word vectors on unseen articles in `news` and return their path.

    Previously seen articles are skipped, and the model keeps its dimensions. If there are no new articles,
    nothing is written.
    """
    spark = news.sparkSession
    previous_dir = get_published_path(spark, path)
    if "features" in files.list_names(spark, previous_dir):
        raise ValueError(
            f"{path} also holds features that depend on its vectors; refresh it incrementally instead"
        )
    with scratch_scope(spark):
        unseen_ids = _find_unseen_articles(news, previous_dir)
        if not unseen_ids.rows:
            return previous_dir
        with publish(spark, path) as model_dir:
            _save_updated_word_model(news, unseen_ids, previous_dir, config, model_dir)
    return model_dir


def refresh_models(
    news: DataFrame,
    stop_words: SizedFrame,
    path: str,
    config: SkipGramConfig = SkipGramConfig(),
    probe_word: str = PROBE_WORD,
    incremental: bool = False,
) -> str:
    """Refit the vocabulary and the word vectors, and publish them with every article's features.

    Features are computed from the saved models, so the two are always consistent. An `incremental` refit
    continues training the latest published vectors on new articles only, so versions stay comparable.
    """
    spark = news.sparkSession
    with scratch_scope(spark), publish(spark, path) as model_dir:
        counts = materialize(terms.count_words(news, keep_wordless=True)).frame
        models.save_vocabulary(
            terms.fit_vocabulary_from_counts(
                counts.where("term IS NOT NULL"), news.count(), stop_words
            ),
            model_dir,
        )
        if incremental and list_committed_batches(spark, path):
            previous_dir = get_published_path(spark, path)
            config = _save_updated_word_model(
                news,
                _find_unseen_articles(news, previous_dir),
                previous_dir,
                config,
                model_dir,
            )
        else:
            _save_word_model(
                word2vec.fit_states(news, config).frame, news, config, model_dir
            )
        vocabulary = models.load_vocabulary(spark, model_dir)
        vectors = models.load_word_vectors(spark, model_dir)
        compute_article_features(
            counts, vocabulary, vectors, config.dimensions
        ).write.parquet(f"{model_dir}/features")
        neighbors.nearest_to_word(vectors, probe_word).write.parquet(
            f"{model_dir}/probe_neighbors"
        )
    return model_dir


def compute_article_features(
    counts: DataFrame, vocabulary: SizedFrame, vectors: DataFrame, dimensions: int
) -> DataFrame:
    """Compute each article's `n_words`, TF-IDF `terms` and mean `vector` from `terms.count_words` in one join."""
    weights = vocabulary.frame.selectExpr(
        "term", "occurrences AS count", "term_index", "idf"
    )
    term_features = weights.join(
        vectors.toDF("term", "count", "vector"), ["term", "count"], "full"
    )
    term_lookup = materialize(term_features)
    weighted_term = "if(idf IS NULL, NULL, struct(term_index, tf, tf * idf AS tfidf))"
    means = ", ".join(
        f"coalesce(sum(tf * vector[{axis}]) / sum(tf), 0D)"
        for axis in range(dimensions)
    )
    return (
        word_lookup_join(counts, term_lookup, "term", counts=term_lookup.frame)
        .groupBy("news_id")
        .agg(
            expr("int(coalesce(sum(tf), 0)) AS n_words"),
            expr(f"sort_array(collect_list({weighted_term})) AS terms"),
            expr(f"array({means}) AS vector"),
        )
    )


def load_features(spark: SparkSession, model_dir: str) -> DataFrame:
    """Read the article features written by `refresh_models`."""
    return spark.read.schema(FEATURES_SCHEMA).parquet(f"{model_dir}/features")


def _find_unseen_articles(news: DataFrame, previous_dir: str) -> SizedFrame:
    seen_ids, _ = models.load_word_training_state(news.sparkSession, previous_dir)
    return materialize(
        news.select("news_id").join(seen_ids, "news_id", "left_anti"),
        least="coalesce(min(news_id), 0)",
    )


def _save_updated_word_model(
    news: DataFrame,
    unseen_ids: SizedFrame,
    previous_dir: str,
    config: SkipGramConfig,
    model_dir: str,
) -> SkipGramConfig:
    """Train the previous model on unseen articles, save it, and return `config` with that model's dimensions."""
    seen_ids, states = models.load_word_training_state(news.sparkSession, previous_dir)
    previous_states = measure(
        states, dimensions=f"coalesce(max(size(state)) DIV 2, {config.dimensions})"
    )
    config = replace(config, **previous_states.totals)
    if unseen_ids.rows:
        # IDs increase monotonically, so pushing this filter down to Parquet skips the text of older articles.
        new_articles = lookup_join(
            news.where(col("news_id") >= unseen_ids.totals["least"]),
            unseen_ids,
            "news_id",
            "left_semi",
        )
        states = word2vec.update_states(previous_states, new_articles, config)
    _save_word_model(states, seen_ids.union(unseen_ids.frame), config, model_dir)
    return config


def _save_word_model(
    states: DataFrame, seen_articles: DataFrame, config: SkipGramConfig, model_dir: str
) -> None:
    models.save_word_training_state(seen_articles, states, model_dir)
    _, saved_states = models.load_word_training_state(states.sparkSession, model_dir)
    models.save_word_vectors(
        word2vec.states_to_vectors(saved_states, config), model_dir
    )
