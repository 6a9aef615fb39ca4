"""Extract person and place mentions using dictionary matching and Russian name patterns.

Both methods run in a single pass over the text. Only matched spans are shuffled, once, to
resolve overlaps within each sentence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from newsloom.functions import text
from newsloom.functions.common import carried
from newsloom.operators.phrases import (
    SPAN_END_SORT_KEY,
    SENTENCE_KEY,
    PhraseIndex,
    split_sentences,
    with_tokens,
)

# Sentences up to this size are copied onto each match. Longer ones are shuffled once, on a separate
# row, because duplicating a huge unpunctuated text across its many matches would bloat the shuffle.
SHORT_SENTENCE_BYTES = 2000
_IS_LONG_SENTENCE = f"octet_length(sentence) > {SHORT_SENTENCE_BYTES}"

# Every name starts with two capitalized tokens, so a code point comparison is a cheap prefilter.
_IS_CAPITALIZED_PAIR = " AND ".join(
    f"get(tokens, pos + {offset}) {condition}"
    for offset in (0, 1)
    for condition in ("< 'а'", ">= 'Ё'")
)

# Patterns for name parts, each including its trailing space. A patronymic's stem ends in ович, евич, овн or евн.
_INITIAL = "[А-ЯЁ] "
_WORD = "[А-ЯЁ][а-яё]+ "
_ANY_ENDING = (
    f"[ё{text.SOFT_LETTERS}]*({'|'.join(text.CASE_ENDINGS).replace('е', '[её]')})?"
)
_PATRONYMIC = f"([ОЕЁ]|[А-ЯЁ][а-яё]*[оеё])в(ич|н){_ANY_ENDING} "

_GIVEN_NAMES_EXPR = "collect_set(if(kind = 'given_name' AND NOT contains(match_key, ' '), match_key, NULL))"

# `written` holds the span's tokens followed by lookahead tokens.
_NAME_RULE_EXPR = f"""
    CASE WHEN n_tokens = 3 AND written RLIKE '^{_INITIAL}{_INITIAL}{_WORD}' THEN 'initials'
         WHEN n_tokens = 3 AND written RLIKE '^{_WORD}{_INITIAL}{_INITIAL}(?!{_WORD})' THEN 'initials'
         WHEN n_tokens = 3 AND written RLIKE '^{_WORD}{_PATRONYMIC}{_WORD}' THEN 'patronymic'
         WHEN n_tokens = 2 AND written RLIKE '^{_WORD}{_PATRONYMIC}(?!{_WORD})' THEN 'patronymic'
         WHEN n_tokens = 2 AND written RLIKE '^{_WORD}{_WORD}'
              AND array_contains(given_names, substring_index(match_key, ' ', 1)) THEN 'given'
    END
"""


def find_spans(
    news: DataFrame,
    index: PhraseIndex,
    keep_cols: Sequence[str] = (),
    names: bool = False,
    sentence: bool = False,
) -> DataFrame:
    """Return spans not contained in a longer span: news_id, sent_no, `keep_cols`, pos, n_tokens, kind, entity.

    If `names` is set, also include personal names matched only by pattern, as persons whose entity
    is the surface form and whose `rule` is not null. If `sentence` is set, at least one row per
    sentence holds its text; this may be a placeholder row with zero tokens and a null kind.
    """
    sentences = with_tokens(split_sentences(news, keep_cols)).selectExpr(
        *SENTENCE_KEY,
        *keep_cols,
        "tokens",
        "sentence" if sentence else "string(NULL) AS sentence",
    )
    position_exprs = [
        f"{_IS_CAPITALIZED_PAIR if names else 'false'} AS may_be_name",
        f"{_IS_LONG_SENTENCE} AND pos = 0 AS needs_carrier",
        f"if({_IS_LONG_SENTENCE} AND pos > 0, NULL, sentence) AS sentence",
    ]
    # Positions where no dictionary entry starts are needed only for name candidates and placeholder rows.
    join_type = "left" if names or sentence else "inner"
    starts = index.starts(
        sentences,
        [*SENTENCE_KEY, *keep_cols, *position_exprs],
        join_type,
        reach=4,
        given_names=_GIVEN_NAMES_EXPR,
    )
    candidates = starts.where("lengths IS NOT NULL OR may_be_name OR needs_carrier")
    spans = (
        index.match(
            candidates,
            join_type,
            also="if(may_be_name, array(2, 3), array()) || if(needs_carrier, array(0), array())",
        )
        .selectExpr("*", "kind IN ('person', 'place') AS is_entry")
        .where("is_entry OR (may_be_name AND n_tokens IN (2, 3)) OR n_tokens = 0")
        .selectExpr(
            "*", "if(may_be_name, array_join(ahead, ' ') || ' ', NULL) AS written"
        )
        .selectExpr(
            *SENTENCE_KEY,
            *keep_cols,
            "pos",
            "n_tokens",
            "if(is_entry, kind, NULL) AS kind",
            "if(is_entry, entity, substring_index(written, ' ', n_tokens)) AS entity",
            f"if(is_entry, NULL, {_NAME_RULE_EXPR}) AS rule",
            f"if({_IS_LONG_SENTENCE} AND n_tokens > 0, NULL, sentence) AS sentence",
        )
    )
    return _resolve_overlaps(spans)


def _resolve_overlaps(spans: DataFrame) -> DataFrame:
    """Drop nested spans, preferring place over person on ties. Pattern matches never suppress dictionary matches."""
    precedence = "CASE WHEN kind = 'place' THEN 2 WHEN kind = 'person' THEN 1 WHEN rule IS NOT NULL THEN 0 END"
    running_window = "OVER (PARTITION BY news_id, sent_no ORDER BY pos)"
    # Partition by article rather than by sentence so downstream per-article aggregations reuse the shuffle.
    by_article = spans.repartition("news_id")
    scored = by_article.selectExpr(
        "*", f"({SPAN_END_SORT_KEY}) * 3 + {precedence} AS strength"
    ).selectExpr(
        "*",
        f"max(if(kind IS NULL, NULL, strength)) {running_window} AS best_entry",
        f"max(strength) {running_window} AS best_span",
    )
    resolved = scored.where(
        "n_tokens = 0 OR strength = if(kind IS NULL, best_span, best_entry)"
    ).select(*spans.columns)
    return resolved.withColumn("kind", expr("if(rule IS NULL, kind, 'person')"))


def entity_mentions(
    news: DataFrame, index: PhraseIndex, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Find every mention of a dictionary person or place, in any inflection."""
    return find_spans(news, index, keep_cols).select(
        *SENTENCE_KEY, "pos", "entity", "kind", "n_tokens", *keep_cols
    )


def name_shapes(news: DataFrame, index: PhraseIndex) -> DataFrame:
    """Find out-of-dictionary names by their initials, a patronymic or a known given name."""
    spans = find_spans(news, index, names=True).where("rule IS NOT NULL")
    return spans.selectExpr(*SENTENCE_KEY, "pos", "n_tokens", "rule", "entity AS name")


def entities_per_sentence(
    news: DataFrame,
    index: PhraseIndex,
    keep_cols: Sequence[str] = (),
    names: bool = False,
    sentence: bool = False,
) -> DataFrame:
    """Return one row per sentence with at least one mention, with its distinct `persons` and `places`."""
    sentence_entities = (
        find_spans(news, index, keep_cols, names, sentence)
        .groupBy(*SENTENCE_KEY, *keep_cols)
        .agg(
            carried("sentence"),
            expr("max(kind <=> 'person') AS has_person"),
            expr("max(kind <=> 'place') AS has_place"),
            expr("collect_set(if(kind = 'person', entity, NULL)) AS persons"),
            expr("collect_set(if(kind = 'place', entity, NULL)) AS places"),
        )
    )
    return sentence_entities.where("has_person OR has_place")


def sentences_with_mentions(
    news: DataFrame, index: PhraseIndex, names: bool = False
) -> DataFrame:
    """Return the sentences that mention a person, a place or both."""
    sentence_entities = entities_per_sentence(news, index, names=names, sentence=True)
    return sentence_entities.select(
        *SENTENCE_KEY, "sentence", "has_person", "has_place"
    )


def routed_sentences(news: DataFrame, index: PhraseIndex) -> DataFrame:
    """Route sentences to the `person` and `place` collections; a sentence can appear in both."""
    kind_expr = "explode(array(if(has_person, 'person', NULL), if(has_place, 'place', NULL))) AS kind"
    routed = sentences_with_mentions(news, index, names=True).selectExpr(
        *SENTENCE_KEY, kind_expr, "sentence"
    )
    return routed.where("kind IS NOT NULL")


def build_fact_table(news: DataFrame, index: PhraseIndex) -> DataFrame:
    """Build the fact table: one row per sentence and person-place pair, with null for a missing side."""
    return (
        entities_per_sentence(news, index, names=True)
        .selectExpr(*SENTENCE_KEY, "explode_outer(persons) AS person", "places")
        .selectExpr(*SENTENCE_KEY, "person", "explode_outer(places) AS place")
        .selectExpr(
            "*",
            """CASE WHEN place IS NULL THEN 'person_only'
                    WHEN person IS NULL THEN 'place_only' ELSE 'both' END AS shape""",
        )
    )


def explode_entities(sentence_entities: DataFrame) -> DataFrame:
    """Unpivot and explode the `persons` and `places` arrays into one row per `kind` and `entity`."""
    by_kind = sentence_entities.selectExpr(
        "*", "stack(2, 'person', persons, 'place', places) AS (kind, members)"
    )
    return by_kind.selectExpr("*", "explode(members) AS entity").drop(
        "persons", "places", "members"
    )
