"""Entity resolution for person names: link surnames, initials and full names to the same person.

Each name is expanded to its shorter variants: `Иван Ильич Петров` to `Иван Петров`,
`И.И. Петров`, `Петров` and so on. A canonical person is a name that is not a variant of a fuller one.
Mentions are matched to persons by equi-joins on these variants, which avoids pairwise name comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, trim

from newsloom.functions import text
from newsloom.operators.joins import lookup_join
from newsloom.operators.person_names import ROLES
from newsloom.operators.phrases import SENTENCE_KEY
from newsloom.sources.scratch import SizedFrame, materialize, measure


def _name_key_sql(given_name: str, patronymic: str, surname: str = "surname") -> str:
    """Build the SQL expression for a name variant's join key; the key is null if any required part is null."""
    return f"replace(lower(concat({given_name}, '|', {patronymic}, '|', {surname})), 'ё', 'е')"


_GIVEN_INITIAL = "left(given_name, 1) || '.'"
_FATHER_INITIAL = "left(patronymic, 1) || '.'"
_FULL_NAME_KEY = _name_key_sql(
    *(f"coalesce({role}, '')" for role in ("given_name", "patronymic", "surname"))
)
_ONE_INITIAL_KEY = _name_key_sql(_GIVEN_INITIAL, "''")
_SHORT_NAME_KEYS = [
    _name_key_sql("given_name", _FATHER_INITIAL),
    _name_key_sql("given_name", "''"),
    _name_key_sql("given_name", "patronymic", "''"),
    _name_key_sql(_GIVEN_INITIAL, _FATHER_INITIAL),
    _ONE_INITIAL_KEY,
    _name_key_sql("''", "''"),
]
_NAME_VARIANTS_EXPR = f"explode(array_distinct(array_compact(array({_FULL_NAME_KEY}, {', '.join(_SHORT_NAME_KEYS)})))) AS spelling"


def resolve_identities(
    names: DataFrame, gazetteer: DataFrame, persons: DataFrame
) -> DataFrame:
    """Resolve each row of `person_names.extract_normalized_names` to an `identity`, with the match `basis`.

    The basis is `archive` if exactly one known person matches the spelling, and `article` if several
    match but the article mentions only one of them unambiguously. Otherwise it is `ambiguous` and the
    identity is null, so people who share a name are never merged on a guess. A partial name, whose given
    name could not be parsed, also stays unresolved, with basis `unread`. `entity` is the person's
    gazetteer entry, and `is_watched` indicates whether the surname is on the watch list.
    """
    mentions = materialize(
        names.selectExpr("*", f"if(is_partial, '', {_FULL_NAME_KEY}) AS spelling")
    )
    variants = materialize(
        _canonical_persons(mentions.frame, gazetteer).selectExpr(
            "struct(identity, entity) AS person", _NAME_VARIANTS_EXPR
        )
    )
    # Few variants actually occur, and only those shared by several persons need article-level disambiguation.
    variants = materialize(
        variants.frame.join(
            mentions.frame.select("spelling").distinct(), "spelling", "left_semi"
        )
    )
    by_spelling = variants.frame.groupBy("spelling")
    archive_matches = materialize(
        by_spelling.agg(expr("count(*) AS candidates"), expr("min(person) AS person"))
    )
    ambiguous_variants = lookup_join(
        variants.frame,
        archive_matches.bounding(archive_matches.frame.where("candidates > 1")),
        "spelling",
        "left_semi",
    )
    matched = lookup_join(mentions.frame, archive_matches, "spelling", "left")

    unambiguous_persons = (
        matched.where("candidates = 1").select("news_id", "person").distinct()
    )
    article_matches = (
        lookup_join(unambiguous_persons, measure(ambiguous_variants), "person")
        .groupBy("news_id", "spelling")
        .agg(expr("if(count(*) = 1, min(person), NULL) AS neighbour"))
    )
    watch_list = persons.select(
        text.fold_case(trim("surname")).alias("surname"), lit(True).alias("is_watched")
    )
    case_folded = matched.withColumn("surname", text.fold_case("surname"))
    resolved = case_folded.join(article_matches, ["news_id", "spelling"], "left")
    return lookup_join(
        resolved, measure(watch_list.distinct()), "surname", "left"
    ).selectExpr(
        *SENTENCE_KEY,
        "name_no",
        "written",
        "if(candidates = 1, person, neighbour).identity AS identity",
        """CASE WHEN is_partial THEN 'unread' WHEN candidates = 1 THEN 'archive'
                WHEN neighbour IS NULL THEN 'ambiguous' ELSE 'article' END AS basis""",
        "coalesce(candidates, 0) AS candidates",
        "if(candidates = 1, person, neighbour).entity AS entity",
        "is_watched IS NOT NULL AS is_watched",
    )


def _canonical_persons(mentions: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return the archive and gazetteer names that are not a variant of a fuller name."""
    parsed_mentions = mentions.where("NOT is_partial")
    all_names = (
        parsed_mentions.selectExpr(*ROLES, "string(NULL) AS entity")
        .distinct()
        .union(_gazetteer_names(gazetteer))
    )
    # Taking the max prefers the spelling with `ё` and the one that is not all caps.
    by_key = all_names.groupBy(expr(f"{_FULL_NAME_KEY} AS own"))
    unique_names = materialize(
        by_key.agg(*(F.max(column).alias(column) for column in [*ROLES, "entity"]))
    )
    completed = unique_names.bounding(_with_inferred_initials(unique_names))
    variant_keys = (
        completed.frame.selectExpr("own", _NAME_VARIANTS_EXPR)
        .where("spelling != own")
        .selectExpr("spelling AS own")
    )
    canonical = lookup_join(completed.frame, measure(variant_keys), "own", "left_anti")
    return canonical.selectExpr(
        "*", "concat_ws(' ', given_name, patronymic, surname) AS identity"
    )


def _gazetteer_names(gazetteer: DataFrame) -> DataFrame:
    """Parse the gazetteer's person entries (`Given Surname`), taking a missing patronymic from the phrase."""
    entries = gazetteer.where("kind = 'person'").selectExpr(
        "entity",
        "split(trim(entity), ' +') AS parts",
        "split(trim(phrase), ' +') AS spelled",
    )
    return entries.where("size(parts) IN (2, 3)").selectExpr(
        "element_at(parts, -1) AS surname",
        "parts[0] AS given_name",
        "CASE WHEN size(parts) = 3 THEN parts[1] WHEN size(spelled) = 3 THEN initcap(spelled[1]) END AS patronymic",
        "entity",
    )


def _with_inferred_initials(unique_names: SizedFrame) -> DataFrame:
    """Fill in a missing patronymic initial when it can be inferred unambiguously.

    `Иван Петров` becomes `Иван И. Петров` if no other name can match `И.И. Петров`
    and no other patronymic occurs with that first initial and surname.
    """
    names = unique_names.frame.selectExpr("*", f"{_ONE_INITIAL_KEY} AS short")
    is_unambiguous = "count(patronymic) = 1 AND endswith(min(patronymic), '.') AND count_if(NOT endswith(given_name, '.')) = 1"
    inferred_initials = names.groupBy("short").agg(
        expr(f"if({is_unambiguous}, min(patronymic), NULL) AS initial")
    )
    completed = lookup_join(
        names, unique_names.bounding(inferred_initials), "short", "left"
    )
    return completed.withColumn(
        "patronymic", coalesce("patronymic", "initial")
    ).withColumn("own", expr(_FULL_NAME_KEY))
