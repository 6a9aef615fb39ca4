"""Tone reports for stored sentences and for the coverage of each person and place."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from newsloom.functions.common import to_millionths, format_month
from newsloom.functions.fields import extract_host
from newsloom.operators import mentions, tone
from newsloom.operators.joins import lookup_join
from newsloom.operators.ordering import first_per_group, top_per_group
from newsloom.operators.phrases import SENTENCE_KEY, PhraseIndex
from newsloom.operators.tone import ToneModel
from newsloom.sources.scratch import materialize

_VALID_ENTRIES_SQL = (
    "filter(tonality, entry -> entry.label IS NOT NULL AND entry.score IS NOT NULL)"
)


def explode_stored_scores(sentences: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return one row per stored `label` and `score` for sentences flagged as analyzed."""
    return sentences.where("is_analyzed").selectExpr(
        *keep_cols, f"inline({_VALID_ENTRIES_SQL})"
    )


def distill_model(sentences: DataFrame) -> ToneModel:
    """Distill an external model, whose weights are unavailable, from its stored scores.

    Each stored score is clamped to [0, 1] and used as a soft label. New sentences can then be scored
    with the same label set as the existing ones, without hand-labelled examples.
    Raises `ValueError` if the input is non-empty but has no scores to train on.
    """
    entries = explode_stored_scores(sentences, ["coalesce(sentence, '') AS text"])
    model = tone.fit_weighted(
        entries.withColumn("share", expr("least(greatest(nanvl(score, 0), 0), 1)"))
    )
    if not model.labels and not sentences.isEmpty():
        raise ValueError("no stored sentence has tone scores to learn from")
    return model


def rollup_stored_scores(sentences: DataFrame, news: DataFrame) -> DataFrame:
    """Average the stored scores by label, collection and month, with subtotals marked `all`."""
    per_article = (
        explode_stored_scores(sentences, ["news_id", "kind"])
        .groupBy("news_id", "kind", "label")
        .agg(expr("count(*) AS entries"), expr("sum(score) AS total"))
    )
    with_dates = per_article.join(
        news.select("news_id", "published_at"), "news_id", "left"
    )
    return (
        with_dates.withColumn("month", format_month("published_at"))
        .groupingSets(
            [["label", "kind", "month"], ["label", "kind"], ["label"]],
            "label",
            "kind",
            "month",
        )
        .agg(
            expr("sum(entries) AS entries"),
            expr("sum(total) / sum(entries) AS mean_score"),
        )
        .fillna("all", ["kind", "month"])
    )


def compute_rescore_drift(sentences: DataFrame, model: ToneModel) -> DataFrame:
    """Count transitions from the stored top label to the new one when sentences are rescored with `model`."""
    old_label = tone.top_entry(_VALID_ENTRIES_SQL)["label"]
    analyzed = sentences.where(
        f"is_analyzed AND size({_VALID_ENTRIES_SQL}) > 0"
    ).withColumn("old_label", old_label)
    transitions = (
        model.score(analyzed, ["sentence_id", "kind", "old_label"])
        .select(
            "kind", "old_label", tone.top_entry("tonality")["label"].alias("new_label")
        )
        .where("new_label IS NOT NULL")
        .groupBy("kind", "old_label", "new_label")
        .agg(expr("count(*) AS n_sentences"))
    )
    old_label_total = F.sum("n_sentences").over(Window.partitionBy("kind", "old_label"))
    return transitions.withColumn("share", col("n_sentences") / old_label_total)


def score_mention_sentences(
    news: DataFrame, index: PhraseIndex, model: ToneModel, by: str = "published_at"
) -> DataFrame:
    """Score each sentence that mentions at least one dictionary entity exactly once, keeping the `by` column."""
    sentence_entities = mentions.entities_per_sentence(news, index, [by], sentence=True)
    key_cols = [*SENTENCE_KEY, by]
    keep_cols = ["sentence", "persons", "places"]
    return tone.with_tone_prediction(
        model.score(sentence_entities, key_cols, keep=keep_cols)
    )


def score_entity_sentences(
    news: DataFrame, index: PhraseIndex, model: ToneModel
) -> DataFrame:
    """Return one row per sentence and mentioned person or place, with the sentence's tone."""
    return mentions.explode_entities(score_mention_sentences(news, index, model))


def aggregate_monthly_tone(entity_scores: DataFrame) -> DataFrame:
    """Aggregate the output of `score_entity_sentences` into monthly coverage volume and tone per entity."""
    return entity_scores.groupBy(
        "kind", "entity", format_month("published_at").alias("month")
    ).agg(
        expr("count(*) AS n_sentences"),
        expr("count(DISTINCT news_id) AS articles"),
        expr("count_if(label = 'positive') AS n_positive"),
        expr("count_if(label = 'negative') AS n_negative"),
        expr("avg(positive) AS mean_positive"),
        expr("avg(negative) AS mean_negative"),
    )


def compare_tone_by_site(
    news: DataFrame, index: PhraseIndex, model: ToneModel
) -> DataFrame:
    """Compare tone toward each entity across sites.

    `balance` is a site's mean positive score minus its mean negative score. `slant` is that balance
    minus the pooled balance of all other sites, or null if no other site mentions the entity.
    """
    entity_scores = mentions.explode_entities(
        score_mention_sentences(
            news.withColumn("host", extract_host("url")), index, model, by="host"
        )
    )
    by_site = entity_scores.groupBy("kind", "entity", "host")
    site_totals = materialize(
        by_site.agg(
            expr("count(*) AS n_sentences"), expr("sum(positive - negative) AS net")
        )
    )
    entity_totals = site_totals.frame.groupBy("kind", "entity").agg(
        expr("sum(n_sentences) AS n"), expr("sum(net) AS all_net")
    )
    return lookup_join(
        site_totals.frame, site_totals.bounding(entity_totals), ["kind", "entity"]
    ).selectExpr(
        "kind",
        "entity",
        "host",
        "n_sentences",
        "net / n_sentences AS balance",
        "net / n_sentences - try_divide(all_net - net, n - n_sentences) AS slant",
    )


def select_extreme_sentences(entity_scores: DataFrame, k: int = 3) -> DataFrame:
    """Return each entity's `k` most positive and `k` most negative sentences, deduplicated by text."""
    deduplicated = first_per_group(
        entity_scores, ["kind", "entity", "sentence"], SENTENCE_KEY
    )
    unpivoted = deduplicated.selectExpr(
        "*", "stack(2, 'positive', positive, 'negative', negative) AS (side, score)"
    )
    top_k = top_per_group(
        unpivoted,
        ["kind", "entity", "side"],
        [to_millionths(col("score")).desc(), *SENTENCE_KEY],
        k,
    )
    return top_k.select(
        "kind", "entity", "side", "rank", *SENTENCE_KEY, "sentence", "score"
    )


def summarize_comments_by_tone(
    news: DataFrame, scored_sentences: DataFrame
) -> DataFrame:
    """Summarize comment counts by each article's most frequent label from `score_mention_sentences`.

    The exact median is computed from a histogram of the counts rather than from individual article rows.
    """
    article_tones = scored_sentences.groupBy("news_id").agg(
        expr("mode(label, true) AS tone")
    )
    articles = (
        news.select("news_id", "comment_count")
        .join(article_tones, "news_id", "left")
        .fillna({"tone": "none"})
    )
    histogram = articles.groupBy("tone", "comment_count").agg(expr("count(*) AS n"))
    non_null_count_sql = "sum(if(comment_count IS NULL, 0, n))"
    return histogram.groupBy("tone").agg(
        expr("sum(n) AS articles"),
        expr(f"{non_null_count_sql} AS counted"),
        expr(
            f"try_divide(sum(double(comment_count) * n), {non_null_count_sql}) AS mean_comments"
        ),
        expr("percentile(comment_count, 0.5, n) AS median_comments"),
        expr("max(comment_count) AS max_comments"),
    )
