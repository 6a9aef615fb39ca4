"""Morphological analysis of corpus words by lexicon lookup, with a suffix-based fallback.

Only distinct words are looked up, so even a word that makes up a third of the corpus is a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from newsloom.functions import text
from newsloom.operators.joins import lookup_join
from newsloom.sources.scratch import materialize

GRAMMAR_COLUMNS = ["word_class", "gender", "gram_case"]

# Suffix lengths used to match an unknown word against lexicon forms. The longest match takes precedence.
ENDING_LENGTHS = (4, 3)


def word_readings(news: DataFrame, word_forms: DataFrame) -> DataFrame:
    """Return one row per case-folded word and reading: lemma, `GRAMMAR_COLUMNS`, source and occurrences.

    The source is `lexicon` for a known form. For an unknown Russian word of five or more letters it is
    `guess`, and the readings are inferred from lexicon forms with the same suffix. Any other word is
    its own lemma, with the source `none`.
    """
    entries = word_forms.where(
        "form != '' AND lemma != '' AND word_class != ''"
    ).select(
        text.fold_case("form").alias("word"),
        text.fold_case("lemma").alias("lemma"),
        *GRAMMAR_COLUMNS,
    )
    lexicon = materialize(entries.distinct())
    suffix_rules = materialize(_derive_suffix_rules(lexicon.frame))
    tokens = news.select(explode(text.tokens("text")).alias("token"))
    word_counts = materialize(
        tokens.groupBy(text.fold_case("token").alias("word")).agg(
            expr("count(*) AS occurrences")
        )
    )

    readings = lookup_join(word_counts.frame, lexicon, "word").withColumn(
        "source", lit("lexicon")
    )
    unmatched = lookup_join(word_counts.frame, lexicon, "word", "left_anti")
    for length in ENDING_LENGTHS:
        with_suffix = unmatched.withColumn(
            "ending", expr(f"if(word RLIKE '^[а-я]{{5,}}$', right(word, {length}), '')")
        )
        lemma_expr = "left(word, length(word) - cut) || added AS lemma"
        guessed = lookup_join(with_suffix, suffix_rules, "ending").selectExpr(
            "word", "occurrences", lemma_expr, *GRAMMAR_COLUMNS, "'guess' AS source"
        )
        readings = readings.unionByName(guessed)
        unmatched = lookup_join(with_suffix, suffix_rules, "ending", "left_anti")
    unknown = unmatched.selectExpr(
        "word", "occurrences", "word AS lemma", "'none' AS source"
    )
    all_readings = readings.unionByName(unknown, allowMissingColumns=True)
    return all_readings.select(
        "word", "lemma", *GRAMMAR_COLUMNS, "source", "occurrences"
    )


def _derive_suffix_rules(lexicon: DataFrame) -> DataFrame:
    """Derive lemmatization rules per `ending`: how many letters to strip (`cut`) and what to append (`added`).

    The stripped and appended suffixes start with different letters, so distinct rules never yield duplicate readings.
    """
    prefix_length_expr = "array_max(filter(sequence(0, least(length(word), length(lemma))), n -> left(word, n) = left(lemma, n)))"
    candidates = lexicon.selectExpr(
        "*",
        f"{prefix_length_expr} AS common",
        f"explode(array{ENDING_LENGTHS}) AS letters",
    )
    valid_candidates = candidates.where(
        "letters BETWEEN length(word) - common AND length(word)"
    )
    return valid_candidates.selectExpr(
        "right(word, letters) AS ending",
        "length(word) - common AS cut",
        "substr(lemma, common + 1) AS added",
        *GRAMMAR_COLUMNS,
    ).distinct()
