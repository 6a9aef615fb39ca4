"""Save and load fitted models as plain Parquet tables. Each function operates on one published folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit

from newsloom.operators import terms, tone, topics
from newsloom.operators.comments import CommentModel
from newsloom.operators.name_tagger import NameTagger
from newsloom.operators.tone import ToneModel
from newsloom.operators.topics import TopicModel
from newsloom.sources.scratch import SizedFrame, measure

VOCABULARY_SCHEMA = (
    "term string, term_index int, occurrences bigint, doc_freq bigint, idf double"
)
WORD_VECTORS_SCHEMA = "word string, occurrences bigint, vector array<double>"
WORD_STATES_SCHEMA = "word string, occurrences bigint, state array<double>"
TONE_LABELS_SCHEMA = (
    "labels array<string>, priors array<double>, features string, token_schema string"
)


def save_vocabulary(vocabulary: SizedFrame, folder: str) -> None:
    """Save the terms with their indices, counts and IDF values."""
    terms.with_term_index(vocabulary.frame).write.parquet(f"{folder}/vocabulary")


def load_vocabulary(spark: SparkSession, folder: str) -> SizedFrame:
    """Load a vocabulary for use with `terms.compute_tfidf`."""
    return measure(spark.read.schema(VOCABULARY_SCHEMA).parquet(f"{folder}/vocabulary"))


def save_word_vectors(vectors_df: DataFrame, folder: str) -> None:
    """Save trained word vectors."""
    vectors_df.write.parquet(f"{folder}/word_vectors")


def load_word_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Load word vectors for nearest-neighbour search and vector averaging."""
    return spark.read.schema(WORD_VECTORS_SCHEMA).parquet(f"{folder}/word_vectors")


def save_word_training_state(
    seen_articles_df: DataFrame, word_states_df: DataFrame, folder: str
) -> None:
    """Save the state needed to update word vectors incrementally: processed article ids and per-word state."""
    seen_articles_df.select("news_id").write.parquet(f"{folder}/seen_articles")
    word_states_df.write.parquet(f"{folder}/word_states")


def load_word_training_state(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Load the processed article ids and the per-word training state."""
    seen_articles_df = spark.read.schema("news_id bigint").parquet(
        f"{folder}/seen_articles"
    )
    return seen_articles_df, spark.read.schema(WORD_STATES_SCHEMA).parquet(
        f"{folder}/word_states"
    )


def save_tone_model(model: ToneModel, folder: str) -> None:
    """Save the token weights and a single metadata row with the labels and their priors."""
    tokens_df = model.tokens.frame
    tokens_df.write.parquet(f"{folder}/tokens")
    tokens_df.sparkSession.range(1, numPartitions=1).select(
        tone.literal_array(model.labels, "string").alias("labels"),
        tone.literal_array(model.priors, "double").alias("priors"),
        lit(model.features.name).alias("features"),
        lit(tokens_df.schema.toDDL()).alias("token_schema"),
    ).write.parquet(f"{folder}/labels")


def load_tone_model(spark: SparkSession, folder: str) -> ToneModel:
    """Load a tone model. Its scores are identical to those of the model that was saved."""
    metadata = spark.read.schema(TONE_LABELS_SCHEMA).parquet(f"{folder}/labels").first()
    tokens = measure(
        spark.read.schema(metadata.token_schema).parquet(f"{folder}/tokens")
    )
    return ToneModel(
        metadata.labels,
        metadata.priors,
        tokens,
        tone.FEATURE_EXTRACTORS[metadata.features],
    )


def save_name_tagger(tagger: NameTagger, folder: str) -> None:
    """Save the feature weights, the stem usage table and a single row with the role affinity matrix."""
    tagger.weights.frame.write.parquet(f"{folder}/name_weights")
    tagger.usage.frame.write.parquet(f"{folder}/stem_usage")
    affinities_col = array(
        *(tone.literal_array(row, "double") for row in tagger.affinities)
    ).alias("affinities")
    tagger.usage.frame.sparkSession.range(1, numPartitions=1).select(
        affinities_col
    ).write.parquet(f"{folder}/name_roles")


def load_name_tagger(spark: SparkSession, folder: str) -> NameTagger:
    """Load a name tagger. Its tags are identical to those of the tagger that was saved."""
    weights_df = spark.read.schema("feature string, weights array<double>").parquet(
        f"{folder}/name_weights"
    )
    usage_df = spark.read.schema("stem string, usage string").parquet(
        f"{folder}/stem_usage"
    )
    roles_row = (
        spark.read.schema("affinities array<array<double>>")
        .parquet(f"{folder}/name_roles")
        .first()
    )
    return NameTagger(measure(weights_df), roles_row.affinities, measure(usage_df))


def save_topics(model: TopicModel, folder: str) -> None:
    """Save the topics with their vocabulary, and the top ten terms of each topic by weight."""
    topics_df = model.as_table()
    topics_df.write.parquet(f"{folder}/topics")
    topics.top_terms(
        topics_df.sparkSession.read.parquet(f"{folder}/topics")
    ).write.parquet(f"{folder}/top_terms")


def load_topics(spark: SparkSession, folder: str) -> TopicModel:
    """Load a topic model."""
    return TopicModel.from_table(measure(spark.read.parquet(f"{folder}/topics")))


def save_comment_model(model: CommentModel, folder: str) -> None:
    """Save the per-word effects and a single row with the slope and intercept that scale them."""
    model.effects.frame.write.parquet(f"{folder}/comment_effects")
    coefficient_cols = [
        lit(getattr(model, name)).cast("double").alias(name)
        for name in ("slope", "intercept")
    ]
    model.effects.frame.sparkSession.range(1, numPartitions=1).select(
        coefficient_cols
    ).write.parquet(f"{folder}/comment_line")


def load_comment_model(spark: SparkSession, folder: str) -> CommentModel:
    """Load a comment model."""
    coefficients = spark.read.parquet(f"{folder}/comment_line").first()
    return CommentModel(
        measure(spark.read.parquet(f"{folder}/comment_effects")),
        coefficients.slope,
        coefficients.intercept,
    )
