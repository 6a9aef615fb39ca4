"""Fuzzy matching of dictionary phrases with one substituted, deleted or inserted letter.

Two words are at edit distance 1 only if deleting at most one letter from each makes them equal. Distinct
corpus stems can therefore be matched to dictionary stems with an equi-join on their deletion
neighbourhoods. Each occurrence of a matched stem is then corrected, and the full span is looked up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, length

from newsloom.functions import text
from newsloom.operators import mentions
from newsloom.operators.joins import lookup_join
from newsloom.operators.phrases import (
    SENTENCE_KEY,
    PhraseIndex,
    split_sentences,
    with_stems,
)
from newsloom.sources.scratch import SizedFrame, materialize

# Shorter stems are within one edit of too many other words.
MIN_STEM_LENGTH = 4


def find_misspelt_mentions(news: DataFrame, index: PhraseIndex) -> DataFrame:
    """Find spans that differ from a person or place match key by one edit in a single stem.

    Returns news_id, sent_no, pos, kind, entity, match_key, n_tokens and the misspelt token as `written`.
    Spans contained in an exact mention are excluded; all others are kept, even if they overlap.
    """
    entries = index.phrases.bounding(
        index.phrases.frame.where("kind IN ('person', 'place')")
    )
    entry_stems = entries.frame.selectExpr("split(match_key, ' ') AS stems")
    stem_offsets = entry_stems.selectExpr(
        "posexplode(stems) AS (offset, meant)", "size(stems) AS n_tokens"
    ).distinct()
    stem_offsets = materialize(
        stem_offsets.where(length("meant") >= MIN_STEM_LENGTH),
        longest="coalesce(max(length(meant)), 0)",
    )
    corrections = materialize(
        lookup_join(
            fuzzy_match_stems(_count_stems(news), stem_offsets), stem_offsets, "meant"
        )
    )

    context_size = index.phrases.totals["longest"] - 1
    positions = with_stems(split_sentences(news)).selectExpr(
        "*", "posexplode(stems) AS (at, stem)"
    )
    context_expr = f"slice(stems, greatest(at - {context_size}, 0) + 1, {2 * context_size + 1}) AS around"
    positions = positions.selectExpr(
        *SENTENCE_KEY, "at", "stem", "tokens[at] AS written", context_expr
    )
    stem_counts = corrections.frame.select("stem", "count").distinct()
    candidates = lookup_join(positions, corrections, "stem", counts=stem_counts)
    candidates = candidates.selectExpr(
        "*", f"least(at, {context_size}) - offset AS first"
    )
    corrected_expr = "transform(slice(around, first + 1, n_tokens), (stem, n) -> if(n = offset, meant, stem))"
    spans = candidates.selectExpr(
        *SENTENCE_KEY,
        "at - offset AS pos",
        "n_tokens",
        "written",
        f"if(first >= 0 AND first + n_tokens <= size(around), array_join({corrected_expr}, ' '), '') AS match_key",
    )
    fuzzy_matches = lookup_join(spans.where("match_key != ''"), entries, "match_key")

    exact_matches = mentions.entity_mentions(news, index).selectExpr(
        "*", "explode(sequence(pos, pos + n_tokens - 1)) AS at"
    )
    covered = exact_matches.groupBy(*SENTENCE_KEY, expr("at AS pos")).agg(
        expr("max(pos + n_tokens) AS covered_to")
    )
    uncovered = fuzzy_matches.join(covered, [*SENTENCE_KEY, "pos"], "left").where(
        "pos + n_tokens > coalesce(covered_to, 0)"
    )
    return uncovered.select(
        *SENTENCE_KEY, "pos", "kind", "entity", "match_key", "n_tokens", "written"
    )


def fuzzy_match_stems(stems: DataFrame, dictionary: SizedFrame) -> DataFrame:
    """Pair each distinct `stem` with every `meant` stem in `dictionary` at Levenshtein distance 1."""
    dictionary_variants = materialize(
        dictionary.frame.select("meant")
        .distinct()
        .withColumn("variant", _deletion_neighbourhood("meant"))
    )
    candidates = stems.where(length("stem") <= dictionary.totals["longest"] + 1)
    variants = candidates.withColumn("variant", _deletion_neighbourhood("stem"))
    return (
        lookup_join(variants, dictionary_variants, "variant")
        .where("levenshtein(stem, meant, 1) = 1")
        .drop("variant")
        .distinct()
    )


def _count_stems(news: DataFrame) -> DataFrame:
    token_counts = (
        news.select(explode(text.tokens("text")).alias("token"))
        .groupBy("token")
        .count()
    )
    return materialize(
        token_counts.groupBy(text.stem_phrase("token").alias("stem")).agg(
            F.sum("count").alias("count")
        )
    ).frame


def _deletion_neighbourhood(word_col: str) -> Column:
    """Explode a word into the distinct hashes of itself and its single-letter deletions."""
    hashes_expr = f"transform(sequence(0, length({word_col})), n -> xxhash64(left({word_col}, n) || substr({word_col}, n + 2)))"
    return expr(f"explode(array_distinct({hashes_expr}))")
