"""Dictionary-free extraction and lemmatization of Russian personal names.

Suffix rules generate candidates, and corpus statistics disambiguate them. Usage elsewhere in the corpus separates names from
capitalized sentence-initial words, and the feminine nominative `Петрова` from the masculine genitive `Петрова`.
A surname without a typical suffix is recognized after a patronymic, initials or an attested
given name.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    broadcast,
    col,
    concat,
    desc,
    explode,
    explode_outer,
    expr,
    initcap,
    lit,
    regexp_extract_all,
    regexp_replace,
    right,
    split,
    substring_index,
    transform,
    when,
)

from newsloom.functions import inflection, text
from newsloom.functions.common import let, evaluate_once
from newsloom.operators.joins import lookup_join
from newsloom.operators.ordering import first_per_group
from newsloom.operators.phrases import SENTENCE_KEY, split_sentences
from newsloom.sources.scratch import SizedFrame, materialize

ROLES = ["surname", "given_name", "patronymic"]

# A word ending in `-ский` is a surname if at least this fraction of its occurrences are in multi-word names.
FULL_NAME_SHARE = 0.2

# Well-known place names that resemble surnames. They are treated as persons only within a multi-word name.
TOPONYMS = (
    "Азов Аргентина Берлин Волхов Дмитров Дублин Женева Киев Кишинев Ковров Краков Львов Могилев Москва Нева "
    "Палестина Пекин Псков Ржев Россия Ростов Саратов Сахалин Серпухов Таллин Тамбов Тихвин Турин Украина Харбин "
    "Харьков Чернигов"
)

_WORD = "[А-ЯЁ][а-яё]++"
_INITIALS = r"[А-ЯЁ]\.(?: ?[А-ЯЁ]\.)?+"
_PATRONYMIC = inflection.build_name_pattern("patronymic")
_SURNAME = rf"(?:{_WORD}-)?{inflection.build_name_pattern('surname')}"
# Adjectival surnames, such as `Толстой` or `Черных`. Some of their endings also occur in given names.
_UNAMBIGUOUS_ENDINGS = "ого|ому|ый|ым|ую|ых|их"
_ADJECTIVAL_SURNAME = (
    rf"[А-ЯЁ][а-яё]{{4,}}+(?<=[^аеёиоуыэюя](?:{_UNAMBIGUOUS_ENDINGS}|ой|[гкх]ий|ом|ая))"
)
_LAST_NAME = f"(?:{_SURNAME}|{_ADJECTIVAL_SURNAME})"
_NOT_NEXT_NAME = rf"(?! (?:{_PATRONYMIC}|{_SURNAME}|{_INITIALS}(?! ?{_SURNAME})))"
_LAST_OF_RUN = rf"{_WORD}(?![-\p{{L}}]| {_WORD})"
_ANY_SURNAME_FIRST = rf"{_WORD} (?!{_PATRONYMIC}){_WORD} {_PATRONYMIC}"
_SURNAME_LIKE_GIVEN_NAMES = "|".join(
    re.findall(r"(\w+ин)а?\b", inflection.COMMON_GIVEN_NAMES)
)
_GIVEN_NAME_CANDIDATE = rf"(?:(?={_SURNAME_LIKE_GIVEN_NAMES})|(?!{_SURNAME} |{_WORD}(?<={_UNAMBIGUOUS_ENDINGS}) )){_WORD}"

# Name formats, most complete first. Lookaheads stop a match from consuming the start of the next name.
_NAME_ORDER_PATTERNS = (
    rf"{_SURNAME} {_WORD} {_PATRONYMIC}(?! {_SURNAME})",
    rf"{_ANY_SURNAME_FIRST}(?! {_WORD})",
    rf"{_WORD} {_PATRONYMIC}(?: {_SURNAME}| {_ADJECTIVAL_SURNAME}{_NOT_NEXT_NAME}| {_LAST_OF_RUN})?",
    rf"{_INITIALS} ?(?:{_LAST_NAME}|{_LAST_OF_RUN})",
    rf"{_SURNAME} {_INITIALS}(?! ?{_SURNAME})",
    rf"{_WORD} {_SURNAME}{_NOT_NEXT_NAME}",
    rf"(?!{_SURNAME} {_WORD}(?<!{_UNAMBIGUOUS_ENDINGS}|ая)){_WORD} {_ADJECTIVAL_SURNAME}{_NOT_NEXT_NAME}",
    rf"{_GIVEN_NAME_CANDIDATE} {_LAST_OF_RUN}{_NOT_NEXT_NAME}",
    _LAST_NAME,
)
_NAME = rf"(?=[А-ЯЁ])(?<![\p{{L}}-])(?:{'|'.join(_NAME_ORDER_PATTERNS)})"
_PLACE_PREFIX = r"(?iu)(?<!\p{L})(?:во?|из|г\.|город\p{L}*|рек[аеиу]|рекой) $"


def extract_normalized_names(
    news: DataFrame,
    known_given_names: DataFrame | None = None,
    lowercase_counts: DataFrame | None = None,
) -> DataFrame:
    """Return one row per name mention, numbered by `name_no` within its sentence.

    Each row has the surface form (`written`, with all-caps words title-cased), the surname, given_name and
    patronymic (each a nominative, an initial or null), the `gender` and the most likely
    `grammatical_case`. `is_partial` flags names whose given name or surname could not be parsed.
    `known_given_names` supplies extra `given_name` values to treat as attested, such as those found by a tagger.
    `lowercase_counts` is the precomputed result of `count_lowercase_stems` for these articles, if available.
    """
    cleaned_sentence = regexp_replace("sentence", r"[\s\u00a0]{2,}|[\t\u00a0]", " ")
    sentences = split_sentences(news).select(
        *SENTENCE_KEY, evaluate_once(plain=let(cleaned_sentence, _normalize_all_caps))
    )
    # Sentences contain no newlines, so one regex pass can split them into alternating non-name and name segments.
    segmented = sentences.select(
        *SENTENCE_KEY,
        evaluate_once(pieces=split(regexp_replace("plain", _NAME, "\n$0\n"), "\n")),
    )
    name_positions = segmented.where("size(pieces) > 1").selectExpr(
        "*", "posexplode(sequence(1, size(pieces) - 2, 2)) (name_no, at)"
    )
    left_context = expr("pieces[at - 1]")
    name_with_right_context = expr("candidate || pieces[at + 1]")
    mentions = name_positions.withColumn("candidate", expr("pieces[at]")).select(
        *SENTENCE_KEY,
        "name_no",
        "candidate",
        ((col("name_no") > 0) | left_context.rlike(r"\p{L}")).alias("is_inside"),
        substring_index(left_context, " ", -2).rlike(_PLACE_PREFIX).alias("is_located"),
        name_with_right_context.rlike(
            rf"^{_WORD}{inflection.build_agreeing_noun_pattern()}"
        ).alias("is_attribute"),
    )
    mentions = materialize(mentions).frame
    candidate_stats = mentions.groupBy("candidate").agg(
        expr("count(*) AS uses"),
        expr("max(is_inside) AS is_inside"),
        expr("count_if(is_located) AS located"),
        expr("count_if(NOT is_attribute) AS free"),
    )
    lowercase_counts = (
        count_lowercase_stems(news) if lowercase_counts is None else lowercase_counts
    )
    readings = materialize(
        _candidate_readings(
            _filter_name_words(
                materialize(_split_roles(candidate_stats)),
                lowercase_counts,
                known_given_names,
            )
        )
    )
    return lookup_join(
        mentions, readings.bounding(_select_best_reading(readings)), "candidate"
    ).select(
        *SENTENCE_KEY,
        "name_no",
        "written",
        *ROLES,
        "gender",
        "grammatical_case",
        "is_partial",
    )


def count_lowercase_stems(news: DataFrame) -> DataFrame:
    """Return the `count` of lowercase word occurrences for each `stem`."""
    words = news.select(
        explode(regexp_extract_all("text", lit(r"(?<!\p{L})[а-яё]++"), 0)).alias("word")
    )
    by_stem = (
        words.groupBy("word")
        .count()
        .select("count", evaluate_once(stem=text.stem_phrase("word")))
        .groupBy("stem")
    )
    return by_stem.agg(F.sum("count").alias("count"))


def _normalize_all_caps(sentence: Column) -> Column:
    def normalize_word(word: Column) -> Column:
        return when(word.rlike("^[А-ЯЁ]{3}"), initcap(word)).otherwise(word)

    words = split(sentence, r"(?<!\p{L})(?=\p{L})")
    return when(
        sentence.rlike("[А-ЯЁ]{4}"), array_join(transform(words, normalize_word), "")
    ).otherwise(sentence)


def _split_roles(candidates: DataFrame) -> DataFrame:
    """Explode each candidate into one row per `word`, with its `role` and `stem`."""
    surname_first = col("candidate").rlike(
        rf"^(?:{_LAST_NAME}|{_SURNAME} {_INITIALS}|{_ANY_SURNAME_FIRST})$"
    )
    tokenized = candidates.select(
        "*",
        regexp_extract_all("candidate", lit(r"[^ .]+\.?"), 0).alias("words"),
        surname_first.alias("surname_first"),
        col("candidate").rlike(f" {_PATRONYMIC}$").alias("patronymic_last"),
    )
    roles_expr = """
        CASE WHEN surname_first THEN array('surname', 'given_name', 'patronymic')
             WHEN size(words) = 3 OR patronymic_last THEN array('given_name', 'patronymic', 'surname')
             ELSE array('given_name', 'surname') END
    """
    words = tokenized.selectExpr(
        *candidates.columns,
        f"{roles_expr} AS roles",
        "posexplode(words) AS (place, word)",
    )
    stem = text.stem_phrase(substring_index("word", "-", -1))
    return words.select(
        *candidates.columns,
        "place",
        "word",
        expr("roles[place] AS role"),
        stem.alias("stem"),
    )


def _filter_name_words(
    words: SizedFrame, lowercase_counts: DataFrame, known_given_names: DataFrame | None
) -> DataFrame:
    """Filter out the following false positives from the words of each candidate.

    - A first word that is mostly lowercase in the corpus, unless the candidate has a patronymic or an initial.
    - An adjective that rarely occurs with a given name or initials. One ending in `-ский` is assumed to refer to a place.
      Any other is kept only if it mostly occurs without a noun and has an ending that given names never have.
    - A single word that is a known toponym, or that never has a given name and mostly follows words like "in".
    - A surname without a typical suffix, unless it is neither a common word nor a place and occurs with a
      patronymic, an initial or a given name attested in a higher-confidence name. If it is the first word,
      it must also occur mid-sentence, where capitalization is informative.
    """
    common_given_names = lowercase_counts.sparkSession.range(1).select(
        explode(split(lit(inflection.COMMON_GIVEN_NAMES), " "))
    )
    given_names = (
        common_given_names
        if known_given_names is None
        else common_given_names.union(known_given_names.select("given_name").distinct())
    )
    attests_given_name = expr("role = 'given_name' AND is_inside") & col(
        "candidate"
    ).rlike(f" (?:{_PATRONYMIC}|{_SURNAME})")
    full_name_count = (
        "if(word != candidate AND role = 'surname', uses, 0) AS in_full_name"
    )
    stem_stats = (
        words.frame.select(
            "stem",
            "uses",
            "located",
            "free",
            expr(full_name_count),
            attests_given_name.alias("attests"),
        )
        .unionByName(
            given_names.select(
                text.stem_phrase("col").alias("stem"), lit(True).alias("attests")
            ),
            True,
        )
        .unionByName(lowercase_counts, allowMissingColumns=True)
        .groupBy("stem")
        .agg(
            expr("coalesce(sum(count), 0) > sum(uses) AS is_common"),
            expr(f"sum(in_full_name) < {FULL_NAME_SHARE} * sum(uses) AS stands_alone"),
            expr("2 * sum(free) > sum(uses) AS stands_free"),
            expr(
                "sum(in_full_name) = 0 AND 2 * sum(located) > sum(uses) AS is_located"
            ),
            expr("max(attests) AS is_attested"),
        )
        .where("is_common IS NOT NULL")
    )
    is_patronymic_or_initial = "role = 'patronymic' OR endswith(word, '.')"
    is_attested_given_name = "role = 'given_name' AND is_attested AND NOT is_common"
    flagged = lookup_join(words.frame, words.bounding(stem_stats), "stem").selectExpr(
        "*",
        f"max({is_patronymic_or_initial}) OVER (PARTITION BY candidate) AS vouched",
        f"max({is_patronymic_or_initial} OR {is_attested_given_name}) OVER (PARTITION BY candidate) AS is_introduced",
    )
    flagged = flagged.withColumns(
        {
            "is_usual": col("word").rlike(f"^{_SURNAME}$"),
            "is_adjectival": col("word").rlike(f"^{_ADJECTIVAL_SURNAME}$"),
            "is_sure": col("word").rlike(f"(?:{_UNAMBIGUOUS_ENDINGS})$"),
            "is_toponym": array_contains(
                split(text.stem_phrase(lit(TOPONYMS)), " "), col("stem")
            ),
        }
    )
    is_common_word = "is_common AND (place = 0 OR (role = 'surname' AND NOT is_usual)) AND NOT vouched"
    is_adjective = "stands_alone AND role = 'surname' AND if(is_usual, stem RLIKE '[сц]к$', NOT (is_sure AND stands_free))"
    is_place_name = "word = candidate AND (is_located OR (is_toponym AND stands_alone))"
    is_non_name = "is_common OR is_toponym OR (place = 0 AND located > 0)"
    had_surname = f"max(role = 'surname' AND (place > 0 OR NOT ({is_non_name}))) OVER (PARTITION BY candidate)"
    allows_atypical_surname = f"is_introduced AND (place > 0 OR is_inside) AND NOT (is_usual OR is_sure OR {is_non_name})"
    is_invalid_surname = "role = 'surname' AND NOT (is_usual OR may_be_plain OR (is_adjectival AND NOT (place = 0 AND vouched)))"
    flagged = flagged.selectExpr(
        "*",
        f"{had_surname} AS had_surname",
        f"{allows_atypical_surname} AS may_be_plain",
    )
    return flagged.where(
        f"NOT ({is_common_word} OR {is_adjective} OR {is_place_name} OR {is_invalid_surname})"
    )


def _candidate_readings(words: DataFrame) -> DataFrame:
    """Enumerate every gender and case in which a candidate's words agree, with their possible lemmas.

    The surname and the remaining words are also parsed separately, in case they are adjacent by coincidence.
    """
    rule_columns = [
        "role",
        "tail",
        "gender",
        "case_no",
        "ending",
        "base_ending",
        "rarity",
    ]
    all_forms = [
        (gender, case)
        for gender in ("male", "female")
        for case in range(len(inflection.CASES))
    ]
    rules = [
        *inflection.iter_name_endings(),
        *((role, ".", *form, "", "", 0) for role in ROLES for form in all_forms),
    ]
    rules_df = words.sparkSession.createDataFrame(
        pa.table(list(zip(*rules, strict=True)), rule_columns)
    )
    max_suffix_length = max(len(suffix) for _, suffix, *_ in rules)

    split_word_count = """
        CASE WHEN role = 'surname' THEN if(is_usual OR is_sure, 1, together)
             WHEN together = 3 AND has_adjective THEN 2 ELSE together END"""
    suffixes = (
        words.selectExpr(
            "*",
            "count(*) OVER (PARTITION BY candidate) AS together",
            "max(role = 'surname' AND NOT is_usual) OVER (PARTITION BY candidate) AS has_adjective",
        )
        .where(
            "together > 1 OR word = candidate OR is_usual OR (is_sure AND stands_free)"
        )
        .selectExpr(
            "*",
            f"explode(array_distinct(array(together, {split_word_count}))) AS n_words",
        )
        .selectExpr(
            "*",
            f"explode(sequence(1, least({max_suffix_length}, length(word) + 1))) AS letters",
        )
        .select(
            "*",
            evaluate_once(
                tail=right(concat(lit("^"), text.fold_case("word")), "letters")
            ),
        )
    )
    # Reject rare readings that would parse `Петровой` as masculine or a sentence-initial word as a name.
    is_implausible = "rarity > 0 AND if(role = 'surname', stem RLIKE '[ое]в$|[иы]н$', NOT (is_inside OR vouched))"
    # `Виктором Цоем` must not be parsed as nominative, even though both words end in a consonant.
    allows_atypical_surname = (
        "may_be_plain AND NOT (case_no = 0 AND candidate RLIKE '[ое]м .*[ое]м$')"
    )
    rule_applies = f"if(rarity >= {inflection.PLAIN_RARITY}, {allows_atypical_surname}, letters != length(word))"
    # Both parts of a hyphenated surname are inflected.
    prefix_lemmatized = (
        "if(ending = '', word, replace(word, ending || '-', base_ending || '-'))"
    )
    lemma_struct = f"struct(left({prefix_lemmatized}, length({prefix_lemmatized}) - length(ending)) || base_ending AS base, rarity)"
    readings = (
        suffixes.join(broadcast(rules_df), ["role", "tail"])
        .where(f"{rule_applies} AND NOT ({is_implausible})")
        .groupBy(
            "candidate",
            "uses",
            "together",
            "had_surname",
            "n_words",
            "gender",
            "case_no",
        )
        .agg(
            expr("sort_array(collect_set(struct(place, word))).word AS words"),
            *(
                expr(
                    f"collect_set(if(role = '{role}', {lemma_struct}, NULL)) AS {role}"
                )
                for role in ROLES
            ),
        )
        .where(
            "size(words) = n_words AND (size(surname) > 0 OR NOT endswith(get(patronymic, 0).base, '.'))"
        )
        .selectExpr(
            "*", "n_words = max(n_words) OVER (PARTITION BY candidate) AS is_fullest"
        )
        .where("is_fullest")
    )
    for role in ROLES:
        readings = readings.withColumn(role, explode_outer(role))
    return readings.selectExpr(
        "candidate",
        "uses",
        "regexp_replace(array_join(words, ' '), '[.] (?=.[.])', '.') AS written",
        *(f"{role}.base AS {role}" for role in ROLES),
        "gender",
        "case_no",
        "(n_words = 1 AND together > 1) OR (had_surname AND surname IS NULL) AS is_partial",
        " + ".join(f"coalesce({role}.rarity, 0)" for role in ROLES) + " AS rarity",
    )


def _select_best_reading(readings: SizedFrame) -> DataFrame:
    """Select the reading of each candidate with the most corpus support from unambiguous forms.

    A form is unambiguous if its lowest-rarity readings share a gender and it is nominative or has only one lemma.
    """
    candidate_window = "OVER (PARTITION BY candidate)"
    has_single_gender = (
        f"size(collect_set(if(is_first, gender, NULL)) {candidate_window}) = 1"
    )
    has_single_lemma = (
        f"size(collect_set(struct(surname, given_name)) {candidate_window}) = 1"
    )
    name_parts = readings.frame.selectExpr(
        "*", f"rarity = min(rarity) {candidate_window} AS is_first"
    ).selectExpr(
        "*",
        f"is_first AND {has_single_gender} AND (case_no = 0 OR rarity < 0 OR {has_single_lemma}) AS is_certain",
        "filter(array(surname, given_name, given_name || ' ' || surname), part -> NOT endswith(part, '.')) AS parts",
    )
    name_parts = name_parts.withColumn("part", explode("parts"))
    support = name_parts.groupBy("part", "gender").agg(
        expr("ln(1 + sum(if(is_certain, uses, 0))) AS support")
    )
    scored = (
        lookup_join(name_parts, readings.bounding(support), ["part", "gender"])
        .groupBy(
            "candidate", "written", *ROLES, "gender", "case_no", "is_partial", "rarity"
        )
        .agg(expr("round(sum(support), 6) AS support"))
    )
    best = first_per_group(
        scored,
        ["candidate"],
        [desc("support"), "rarity", "case_no", desc("gender"), *ROLES],
    )
    return best.withColumn(
        "grammatical_case", lit(list(inflection.CASES))[col("case_no")]
    )
