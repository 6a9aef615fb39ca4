"""The tone model: multinomial naive Bayes, fitted by aggregation and applied by a join.

The weights stay in a distributed table with one row per token, so the vocabulary may be of any size.
Only the labels and their priors are held on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    col,
    explode,
    expr,
    get,
    inline,
    lit,
    posexplode_outer,
    zip_with,
)

from newsloom.functions import text
from newsloom.functions.common import carried, evaluate_once, sql_string
from newsloom.operators.joins import word_lookup_join
from newsloom.sources.scratch import SizedFrame, materialize

# Each label adds a column to the scoring aggregation. Exceeding this limit indicates the wrong label column.
MAX_LABELS = 1000

MIN_SCORE = 1e-300
NUM_STORED_LABELS = 4


@dataclass(frozen=True)
class FeatureExtractor:
    """A model's tokenizer (`cut`) and the factor that scales each token's log-likelihood (`evidence`)."""

    name: str
    cut: Callable[[str], Column]
    evidence: float = 1.0


WORD_FEATURES = FeatureExtractor("words", text.tone_tokens)
# Subwords of the same word are highly correlated, so they are down-weighted to avoid overconfident scores.
SUBWORD_FEATURES = FeatureExtractor("subwords", text.subword_tokens, evidence=0.15)
# Weights for these features are fitted by `tone_sequences`, not derived from counts.
SEQUENCE_FEATURES = FeatureExtractor("sequences", text.sequence_tokens)
FEATURE_EXTRACTORS = {
    features.name: features
    for features in (WORD_FEATURES, SUBWORD_FEATURES, SEQUENCE_FEATURES)
}


@dataclass(frozen=True)
class ToneModel:
    """A fitted model: labels in code point order, log priors, and `occurrences` and log `weights` per `token`."""

    labels: Sequence[str]
    priors: Sequence[float]
    tokens: SizedFrame
    features: FeatureExtractor = WORD_FEATURES

    def as_table(self) -> DataFrame:
        """Return the model as one row per token and label."""
        zipped = arrays_zip(
            literal_array(self.labels, "string").alias("label"),
            col("occurrences"),
            col("weights").alias("weight"),
            literal_array(self.priors, "double").alias("prior"),
        )
        return self.tokens.frame.select("token", inline(zipped))

    def score(
        self,
        df: DataFrame,
        keys: Sequence[str],
        column: str = "sentence",
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Score a text column, returning `tonality` (a probability per label) for each row identified by `keys`."""
        occurrences = explode_features(df, keys, self.features.cut(column), keep)
        weighted_tokens = word_lookup_join(occurrences, self.tokens, "token")
        return compute_posterior(
            weighted_tokens,
            keys,
            self.labels,
            literal_array(self.priors, "double"),
            keep,
        )


def literal_array(values: Sequence, element_type: str) -> Column:
    """Return an array literal that keeps its element type even when empty."""
    return lit(list(values)).cast(f"array<{element_type}>")


def filter_labelled(examples: DataFrame) -> DataFrame:
    """Keep the examples that have both a text and a label."""
    return examples.where("text IS NOT NULL AND label IS NOT NULL")


def collect_labels(per_label: DataFrame) -> list[Row]:
    """Collect a table with one row per `label`, sorted by label. Raise if it exceeds `MAX_LABELS` rows."""
    rows = per_label.limit(MAX_LABELS + 1).collect()
    if len(rows) > MAX_LABELS:
        raise ValueError(f"a tone model can have at most {MAX_LABELS} labels")
    return sorted(rows, key=lambda row: row.label)


def fit(examples: DataFrame, features: FeatureExtractor = WORD_FEATURES) -> ToneModel:
    """Fit on `text` and `label`, with add-one smoothing of the token counts and of the priors."""
    return fit_weighted(filter_labelled(examples).withColumn("share", lit(1)), features)


def fit_weighted(
    examples: DataFrame, features: FeatureExtractor = WORD_FEATURES
) -> ToneModel:
    """Fit using the `share` column as sample weights, such as the soft labels of another model."""
    label_counts = collect_labels(
        examples.groupBy("label").agg(F.sum("share").alias("examples"))
    )
    labels = [row.label for row in label_counts]
    priors = compute_log_priors([row.examples for row in label_counts])

    label_indices = range(len(labels))
    label_no = (
        array_position(literal_array(labels, "string"), col("label")) - 1
    ).alias("label_no")
    occurrences = examples.select("share", label_no, "text").withColumn(
        "token", explode(features.cut("text"))
    )
    counts_by_label_sql = sql_array(
        [f"sum(if(label_no = {i}, share, 0))" for i in label_indices], "bigint"
    )
    counts = materialize(
        occurrences.groupBy("token").agg(expr(f"{counts_by_label_sql} AS occurrences")),
        **{f"label_{i}": f"coalesce(sum(occurrences[{i}]), 0)" for i in label_indices},
    )
    weights_sql = log_weights_sql(
        "occurrences",
        [counts.totals[f"label_{i}"] for i in label_indices],
        counts.rows,
        features,
    )
    tokens = counts.frame.selectExpr("*", f"{weights_sql} AS weights")
    return ToneModel(
        labels, priors, SizedFrame(tokens, counts.rows, 2 * counts.bytes), features
    )


def compute_log_priors(examples_per_label: Sequence[float]) -> list[float]:
    """Return each label's log prior, with add-one smoothing."""
    smoothed_total = sum(examples_per_label) + len(examples_per_label)
    return [
        math.log((n_examples + 1) / smoothed_total) for n_examples in examples_per_label
    ]


def log_weights_sql(
    occurrences: str,
    label_totals: Sequence[float],
    n_tokens: int,
    features: FeatureExtractor,
) -> str:
    """Build SQL for a token's smoothed log-likelihood under each label, scaled by `features.evidence`."""
    totals_sql = sql_array([f"{total + n_tokens}D" for total in label_totals], "double")
    return f"zip_with({occurrences}, {totals_sql}, (n, total) -> {features.evidence}D * ln((n + 1) / total))"


def sql_array(items: Sequence[str], empty_type: str) -> str:
    """Build SQL for an array of the given SQL expressions."""
    return (
        f"array({', '.join(items)})"
        if items
        else f"cast(array() AS array<{empty_type}>)"
    )


def explode_features(
    df: DataFrame, keys: Sequence[str], features: Column, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per `token`, or a null token if there are none. `keep` columns are set on the first row only."""
    exploded = df.select(
        *keys, *keep, posexplode_outer(features).alias("_place", "token")
    )
    return exploded.selectExpr(
        *keys, "token", *(f"if(_place > 0, NULL, {name}) AS {name}" for name in keep)
    )


def compute_posterior(
    weighted_tokens: DataFrame,
    keys: Sequence[str],
    labels: Sequence[str],
    priors: Column,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Sum the log `weights` and priors for each text, and apply softmax to get its `tonality`.

    Labels with a null prior are omitted.
    """
    log_likelihoods_sql = sql_array(
        [f"coalesce(sum(weights[{i}]), 0D)" for i in range(len(labels))], "double"
    )
    aggregated = weighted_tokens.groupBy(*keys).agg(
        expr(f"{log_likelihoods_sql} AS evidence"), *map(carried, keep)
    )
    logits = zip_with(
        "evidence", priors, lambda log_likelihood, prior: log_likelihood + prior
    )
    labels_sql = sql_array([sql_string(label) for label in labels], "string")
    score_sql = f"if(odd / total < {MIN_SCORE}, 0D, odd / total)"
    tonality_sql = f"""
        aggregate(odds, 0D, (total, odd) -> total + coalesce(odd, 0D), total -> filter(
            zip_with({labels_sql}, odds, (label, odd) -> named_struct('label', label, 'score', {score_sql})),
            entry -> entry.score IS NOT NULL))"""
    # Subtract the maximum logit to keep the softmax numerically stable for texts of any length.
    odds_sql = "transform(totals, total -> exp(total - array_max(totals)))"
    return (
        aggregated.withColumn("totals", logits)
        .selectExpr(*keys, *keep, f"{odds_sql} AS odds")
        .select(*keys, *keep, evaluate_once(tonality=expr(tonality_sql)))
    )


def top_labels(tonality: str = "tonality", k: int = NUM_STORED_LABELS) -> Column:
    """Return the top `k` entries of a tonality column by descending score, then label, without renormalizing."""
    keyed_entries_sql = f"transform({tonality}, entry -> named_struct('place', -floor(entry.score * 1e6 + 0.5), 'entry', entry))"
    return expr(f"slice(sort_array({keyed_entries_sql}), 1, {k}).entry")


def top_entry(tonality: str = "tonality") -> Column:
    """Return the top label with its score, or null for an empty tonality."""
    return get(top_labels(tonality, 1), 0)


def with_tone_prediction(scored: DataFrame) -> DataFrame:
    """Replace `tonality` with its top `label` and its `positive` and `negative` scores, which default to 0."""
    scores = {
        polarity: expr(
            f"coalesce(try_element_at(map_from_entries(tonality), '{polarity}'), 0D)"
        )
        for polarity in ("positive", "negative")
    }
    return scored.withColumns({"label": top_entry()["label"], **scores}).drop(
        "tonality"
    )


def explode_ranked_labels(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode a stored tonality into one row per entry, with a one-based `rank`."""
    entries = scored.selectExpr(*keys, "posexplode(tonality) AS (place, entry)")
    return entries.selectExpr(*keys, "place + 1 AS rank", "entry.label", "entry.score")
