"""Predict an article's comment count from its words, using smoothed target encoding.

A word's effect is the mean residual of the articles that contain it, shrunk towards zero for rare
words. An article's signal is the mean effect of its words, and a linear regression maps that to the
prediction. The regression is fitted on leave-one-out signals to avoid target leakage. The effects
are stored in a DataFrame keyed by term, so the vocabulary can be of any size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, lit

from newsloom.operators import terms
from newsloom.operators.joins import word_lookup_join
from newsloom.sources.scratch import SizedFrame, materialize

TARGET_EXPR = "if(comment_count >= 0, ln(1D + comment_count), NULL)"

# Effects are stored in millionths. Integer sums are order-independent, so identical texts get identical predictions.
_FIXED_POINT_SCALE = 1e6


@dataclass(frozen=True)
class CommentModel:
    """Per-term `effects` and a linear fit from their mean to ln(1 + comments). `intercept` is None without training data."""

    effects: SizedFrame
    slope: float
    intercept: float | None

    def predict(self, news: DataFrame, stop_words: SizedFrame) -> DataFrame:
        """Return the `predicted` value for each news_id. Out-of-vocabulary words have an effect of zero."""
        words = word_lookup_join(
            _distinct_words(news, stop_words), self.effects, "term"
        )
        signal = expr("coalesce(sum(effect), 0) / count(*)") / _FIXED_POINT_SCALE
        predicted = lit(self.intercept).cast("double") + self.slope * signal
        return words.groupBy("news_id").agg(predicted.alias("predicted"))


def fit(
    news: DataFrame, stop_words: SizedFrame, shrinkage: float = 50.0
) -> CommentModel:
    """Train on articles with a valid comment count. A word found in `shrinkage` articles gets half its raw effect."""
    training = news.withColumn("target", expr(TARGET_EXPR)).where("target IS NOT NULL")
    mean_target = training.agg(avg("target")).first()[0]
    residuals = training.withColumn("residual", col("target") - (mean_target or 0.0))
    words = materialize(_distinct_words(residuals, stop_words, "residual")).frame
    by_term = words.where("term IS NOT NULL").groupBy("term")
    term_stats = materialize(
        by_term.agg(
            expr("sum(residual) AS total"), expr(f"count(*) + {shrinkage}D AS weight")
        )
    )

    leave_one_out_signal = expr(
        "coalesce(avg((total - residual) / (weight - 1)), 0) AS signal"
    )
    signals = (
        word_lookup_join(words, term_stats, "term")
        .groupBy("news_id", "residual")
        .agg(leave_one_out_signal)
    )
    slope, mean_signal = signals.selectExpr(
        "if(var_pop(signal) > 1e-18, greatest(regr_slope(residual, signal), 0), 0)",
        "avg(signal)",
    ).first()
    effects = term_stats.frame.selectExpr(
        "term", f"bigint(round({_FIXED_POINT_SCALE}D * total / weight)) AS effect"
    )
    return CommentModel(
        term_stats.bounding(effects),
        slope,
        None if mean_target is None else mean_target - slope * mean_signal,
    )


def _distinct_words(
    news: DataFrame, stop_words: SizedFrame, *keep_columns: str
) -> DataFrame:
    words = terms.tokenize(news, stop_words, keep=keep_columns)
    return words.selectExpr(
        "news_id", *keep_columns, "explode_outer(array_distinct(filtered)) AS term"
    )
