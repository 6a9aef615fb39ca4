"""Tone (sentiment) analysis queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsloom.jobs import train
from newsloom.operators import targeted_tone, tone, tone_reports, tone_validation
from newsloom.plans.inputs import dictionary, fitted_tone_model, load_news_texts
from newsloom.sources import models
from newsloom.sources.scratch import output_path
from newsloom.sources.tables import load


def tone_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the tone model, and return its weights per token and label and its label priors.

    The model is multinomial naive Bayes with add-one smoothing; weights and priors are natural logarithms.
    """
    model_path = train.train_tone_model(
        _load_examples(spark, data_dir), output_path(spark, "tone-model")
    )
    return models.load_tone_model(spark, model_path).as_table()


def tone_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability of every tone label for each stored sentence.

    Out-of-vocabulary tokens are ignored, so a sentence with no known tokens gets the priors.
    """
    scored_df = fitted_tone_model(spark, data_dir).score(
        _load_sentences(spark, data_dir), ["sentence_id"]
    )
    return scored_df.selectExpr("sentence_id", "inline(tonality)")


def tone_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tone model's confusion matrix from five-fold cross-validation.

    An example's fold is its id modulo 5. One row per fold, true `label` and `predicted` label.
    """
    return tone_validation.confusion(_load_examples(spark, data_dir))


def tone_subword_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions of a classifier with subword features, and save the full model.

    Subword features let it classify unseen inflected forms. Each example is predicted by a model
    trained on the other four folds.
    """
    examples_df = _load_examples(spark, data_dir)
    train.train_tone_model(
        examples_df, output_path(spark, "subword-model"), tone.SUBWORD_FEATURES
    )
    return tone_validation.held_out_predictions(examples_df, tone.SUBWORD_FEATURES)


def tone_sequence_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions of a logistic regression on word sequences, and save the full model.

    Unlike naive Bayes, it can learn that the negation `не` inverts a word's tone. Each example is
    predicted by a model trained on the other four folds.
    """
    return train.validate_sequence_model(
        _load_examples(spark, data_dir), output_path(spark, "sequence-model")
    )


def tone_rescore_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the top labels of scored sentences would change under the newly fitted model.

    Review this before replacing a model. `share` is the fraction of a collection's `old_label`
    sentences that would become `new_label`.
    """
    return tone_reports.compute_rescore_drift(
        _load_sentences(spark, data_dir), fitted_tone_model(spark, data_dir)
    )


def stored_tone_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the stored tone scores by collection and month, with subtotals.

    Subtotal rows have `all` as their month, or as both kind and month. A sentence with no score for
    a label is excluded from that label's mean.
    """
    return tone_reports.rollup_stored_scores(
        load(spark, data_dir, "mention_sentences"), load(spark, data_dir, "news")
    )


def entity_sentence_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tone of each sentence for every person and place it mentions.

    One row per sentence and entity. The sentence is scored as a whole; use `tone_toward_entity` to
    score its entities separately.
    """
    entity_tone_df = _compute_entity_tone(spark, data_dir)
    return entity_tone_df.select(
        "news_id",
        "sent_no",
        "kind",
        "entity",
        "published_at",
        "label",
        "positive",
        "negative",
    )


def entity_tone_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate coverage volume and tone by month for each person and place.

    Sentences are weighted equally. Months without coverage have no row.
    """
    return tone_reports.aggregate_monthly_tone(_compute_entity_tone(spark, data_dir))


def entity_tone_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's tone toward a person or place with that of the other sites.

    One row per entity and host. A positive `slant` means a more positive tone than on the other sites.
    """
    entity_index = dictionary(spark, data_dir)
    model = fitted_tone_model(spark, data_dir)
    return tone_reports.compare_tone_by_site(
        load_news_texts(spark, data_dir), entity_index, model
    )


def entity_extreme_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most positive and three most negative sentences about each person and place.

    These serve as example quotes for the aggregate scores. Reprinted sentences are deduplicated,
    keeping the first article.
    """
    return tone_reports.select_extreme_sentences(_compute_entity_tone(spark, data_dir))


def comments_by_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize article comment counts by the article's tone toward persons and places.

    An article's `tone` is the most frequent label among its sentences with mentions, or `none` if
    it has no such sentences.
    """
    news_df = load_news_texts(spark, data_dir)
    scored_df = tone_reports.score_mention_sentences(
        news_df, dictionary(spark, data_dir), fitted_tone_model(spark, data_dir)
    )
    return tone_reports.summarize_comments_by_tone(news_df, scored_df)


def tone_distilled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top four labels of each stored sentence, using a model distilled from the stored scores.

    The distilled model approximates the external model that produced those scores, as far as word
    features allow. Fails if no sentence has been scored yet.
    """
    sentences_df = _load_sentences(spark, data_dir)
    scored_df = tone_reports.distill_model(sentences_df).score(
        sentences_df, ["sentence_id"]
    )
    return tone.explode_ranked_labels(
        scored_df.withColumn("tonality", tone.top_labels("tonality")), ["sentence_id"]
    )


def tone_toward_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the targeted tone of each person or place mention from its own span of the sentence.

    One row per mention, with the `context` that was scored for it.
    """
    entity_index = dictionary(spark, data_dir)
    model = fitted_tone_model(spark, data_dir)
    return targeted_tone.score_mention_tone(
        load_news_texts(spark, data_dir), entity_index, model
    )


def opinion_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the targeted tone of each person or place mention in opinion pieces.

    These often evaluate several entities in one sentence. Same output as `tone_toward_entity`, by `opinion_id`.
    """
    opinions_df = load(spark, data_dir, "opinions", spread=True).withColumnRenamed(
        "opinion_id", "news_id"
    )
    scored_df = targeted_tone.score_mention_tone(
        opinions_df, dictionary(spark, data_dir), fitted_tone_model(spark, data_dir)
    )
    return scored_df.withColumnRenamed("news_id", "opinion_id")


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "tone_examples", spread=True)


def _load_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "mention_sentences", spread=True)


def _compute_entity_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    news_df = load_news_texts(spark, data_dir)
    return tone_reports.score_entity_sentences(
        news_df, dictionary(spark, data_dir), fitted_tone_model(spark, data_dir)
    )
