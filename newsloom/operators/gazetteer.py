"""Validate and index the manually curated dictionary of persons, places and given names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from newsloom.functions import text
from newsloom.functions.common import evaluate_once
from newsloom.operators.joins import lookup_join
from newsloom.operators.phrases import PhraseIndex
from newsloom.sources.scratch import materialize

_VALIDATION_ERROR_EXPR = """
    CASE WHEN kind IS NULL OR kind NOT IN ('person', 'place', 'given_name') THEN 'unknown_kind'
         WHEN entity IS NULL THEN 'no_entity'
         WHEN match_key IS NULL OR match_key = '' THEN 'no_tokens'
    END AS problem
"""


def validate_entries(gazetteer: DataFrame) -> DataFrame:
    """Add `match_key` and a `problem` column holding the validation error, which is null for valid rows."""
    return gazetteer.select(
        "*", evaluate_once(match_key=text.match_key("phrase"))
    ).selectExpr("*", _VALIDATION_ERROR_EXPR)


def valid_entries(gazetteer: DataFrame) -> DataFrame:
    """Return the rows that passed validation and can be matched."""
    return validate_entries(gazetteer).where("problem IS NULL").drop("problem")


def invalid_entries(gazetteer: DataFrame) -> DataFrame:
    """Return the rows that failed validation and need manual correction."""
    return validate_entries(gazetteer).where("problem IS NOT NULL").drop("match_key")


def build_match_keys(gazetteer: DataFrame) -> DataFrame:
    """Merge an entity's spellings that share a match key, and flag keys that map to several entries as ambiguous."""
    keys = materialize(
        valid_entries(gazetteer)
        .groupBy("kind", "entity", "match_key")
        .agg(
            expr("size(split(match_key, ' ')) AS n_tokens"), expr("count(*) AS n_rows")
        )
    )
    ambiguity_flags = keys.frame.groupBy("match_key").agg(
        expr("count(*) > 1 AS ambiguous")
    )
    return lookup_join(keys.frame, keys.bounding(ambiguity_flags), "match_key").select(
        *keys.frame.columns, "ambiguous"
    )


def build_index(gazetteer: DataFrame) -> PhraseIndex:
    """Build a phrase index from the dictionary. The index can be reused across batches."""
    # Only the match key matters for given names, so they are deduplicated by key.
    entries = valid_entries(gazetteer).selectExpr(
        "match_key", "kind", "if(kind = 'given_name', '', entity) AS entity"
    )
    return PhraseIndex.of(entries.distinct())
