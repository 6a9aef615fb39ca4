"""Detect personal names, including those in no name list, and infer their gender from corpus statistics.

Every run of capitalized words is a candidate, and each distinct run is classified once. Its words
are tagged through lookup joins, and names are matched by a regex over the tag sequence:

- `G` given name, known or learned from other names; `P` patronymic; `S` Russian surname
- `w` any other word that is usually capitalized in the corpus; `c` common word, usually lowercase
- `h` honorific; `t` word that marks a non-person entity; `x` word that never occurs in a name
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    left,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    upper,
    when,
)

from newsloom.functions.common import evaluate_once, sql_string
from newsloom.llm import pii_patterns as patterns
from newsloom.llm.pii_surrogates import (
    GIVEN_KIND_PREFIX,
    given_stem,
    given_name_forms,
    parse_given_name,
    name_stem,
)
from newsloom.operators.joins import fits_broadcast, lookup_join
from newsloom.sources.scratch import SizedFrame, materialize

_HIGH_CONFIDENCE_NAME = (
    "S[GSwc]P(?![Sw])|[GSwc]P[GSw]?|(?<=h)[GSwc][GSwc]?|G[GSwc][GSw]?+(?!t)|wS"
)
# Unknown words form a name only if the run does not usually occur as a whole sentence or after a word like "the" or "in".
_ANY_NAME = f"{_HIGH_CONFIDENCE_NAME}|(?<![twc])w[Gw]?w(?![Stwc])"

_SURNAME_ENDINGS = {
    "m": "(?:[еёо]в|[иы]н)(?:|ым|е)|[сц]к(?:ий|ого|ому|им|ом)",
    "f": "(?:[еёо]в|[иы]н)ой|[сц]к(?:ая|ую|ой)",
    "x": "(?:[еёо]в|[иы]н)[ау]|енко",
}
_PATRONYMIC_ENDINGS = {"m": "(?:[ео]в|ь)ич[а-я]{0,2}", "f": "(?:[ео]в|ич)н[а-я]{1,2}"}

_RUN_KEY = ["run", "is_governed"]


def extract_name_words(texts: DataFrame) -> DataFrame:
    """Return each `word` of each document's names with an `is_common` flag, plus a kind and value for given names."""
    occurrences = materialize(_extract_capitalized_runs(texts))
    is_personal = expr("2 * count_if(is_personal) > count(*) AS is_personal")
    runs = occurrences.frame.groupBy(*_RUN_KEY).agg(
        expr("count(*) AS count"), is_personal
    )
    exploded_words = posexplode(
        regexp_extract_all("run", lit(patterns.CAPITALIZED_WORD), 0)
    ).alias("place", "word")
    run_words = materialize(runs.select("*", exploded_words))
    tagged_df = lookup_join(
        run_words.frame, materialize(_flag_common_words(run_words, texts)), "word"
    ).withColumn("tag", _word_tag_expr())

    learned_names = (
        _select_name_words(tagged_df)
        .where("is_given AND tag = 'w'")
        .selectExpr("word", "'G' AS learned")
        .distinct()
    )
    retagged_df = lookup_join(
        tagged_df, materialize(learned_names), "word", "left"
    ).withColumn("tag", coalesce("learned", "tag"))
    name_words = materialize(_with_gender(materialize(_select_name_words(retagged_df))))
    doc_name_words = lookup_join(
        occurrences.frame.select("doc_id", *_RUN_KEY).distinct(), name_words, _RUN_KEY
    )
    return materialize(doc_name_words.drop(*_RUN_KEY).distinct()).frame


def build_name_patterns(names: DataFrame) -> DataFrame:
    """Build one regex per document, `own_names`, that matches its name words, including inflected and uppercase forms.

    A name that is also a common word matches only where capitalization is informative: mid-sentence,
    or before another capitalized word.
    """
    word = col("word")
    fallback_pattern = concat(
        left(word, length(given_stem(word))), lit("[аеёиймоуыьэюя]{0,4}")
    )
    given_name_pattern = coalesce(
        array_join(given_name_forms(col("value")), "|"), fallback_pattern
    )
    forms = when(col("kind").isNull(), name_stem(word)).otherwise(
        concat_ws("|", word, given_name_pattern)
    )
    context_guard = rf"(?:(?<=[\p{{L}},;] |\b(?:\p{{Lu}}|{patterns.ANY_HONORIFIC})\. )|(?=\p{{L}}++ \p{{Lu}}))(?:"
    guarded_forms = concat(lit(context_guard), forms, lit(")"))
    word_pattern = when(col("is_common"), guarded_forms).otherwise(
        concat_ws("|", forms, upper(forms))
    )
    ending = f")(?iu:(?<={patterns.NAME_SUFFIX})(?:{patterns.CASE_ENDING}))?"
    alternation = array_join(sort_array(collect_set(word_pattern)), "|")
    return names.groupBy("doc_id").agg(
        concat(lit(r"(?=\p{Lu})(?:"), alternation, lit(ending)).alias("own_names")
    )


def with_given_names(mentions: DataFrame, names: DataFrame) -> DataFrame:
    """Resolve mentions to the given names in the same document by stem, taking the matched name's kind and value."""
    forms = array_append(coalesce(given_name_forms(col("value")), array()), col("word"))
    given_names = names.where("kind IS NOT NULL").withColumn(
        "stem", explode(transform(forms, given_stem))
    )
    candidate = struct(lower("word").alias("word"), "kind", "value")
    candidates = given_names.groupBy("doc_id", "stem").agg(
        sort_array(collect_set(candidate)).alias("readings")
    )
    stemmed_df = mentions.withColumn(
        "stem", when(col("kind") == "name", given_stem(col("mention")))
    )
    best_match = expr(
        "coalesce(get(filter(readings, one -> one.word = lower(mention)), 0), readings[0])"
    )
    matched_df = stemmed_df.join(candidates, ["doc_id", "stem"], "left").withColumn(
        "chosen", best_match
    )
    resolved_cols = {
        col_name: coalesce(f"chosen.{col_name}", col_name)
        for col_name in ("kind", "value")
    }
    return matched_df.withColumns(resolved_cols).select(mentions.columns)


def _extract_capitalized_runs(texts: DataFrame) -> DataFrame:
    """Extract every run of capitalized words, with flags derived from the surrounding text."""
    texts_with_runs = texts.select(
        "*",
        evaluate_once(
            runs=regexp_extract_all("text", lit(patterns.CAPITALIZED_RUN), 0)
        ),
    )
    split_df = texts_with_runs.where("size(runs) > 0").select(
        "doc_id", "runs", evaluate_once(gaps=split("text", patterns.CAPITALIZED_RUN))
    )
    left_context = expr("right(gaps[place], 12)")
    right_context = expr("left(gaps[place + 1], 1)")
    is_sentence = (
        left_context.rlike(r"(?:^|[.!?\n])\s*\z")
        & right_context.rlike("[.!?]")
        & ~col("run").rlike(" .* ")
    )
    is_non_person = left_context.rlike(
        rf"(?iu){patterns.LEFT_BOUNDARY}(?:{patterns.NON_PERSON_PRECEDING_WORDS}) \z"
    ) | col("run").startswith("The ")
    return split_df.selectExpr("*", "posexplode(runs) AS (place, run)").select(
        "doc_id",
        "run",
        left_context.rlike(
            rf"(?iu){patterns.LEFT_BOUNDARY}(?:{patterns.GENITIVE_PREPOSITIONS}) \z"
        ).alias("is_governed"),
        (~is_sentence & ~is_non_person).alias("is_personal"),
    )


def _flag_common_words(run_words: SizedFrame, texts: DataFrame) -> DataFrame:
    """Flag a `word` as `is_common` if it is usually lowercase in the corpus, is an ambiguous name or has a common suffix."""
    words = run_words.frame.selectExpr("word", "lower(word) AS lower").distinct()
    tokens = texts.select(explode(split("text", r"[^a-z\p{L}]+")).alias("token"))
    if fits_broadcast(run_words):
        case_variants = words.selectExpr("explode(array(word, lower)) AS token")
        tokens = tokens.join(broadcast(case_variants), "token", "left_semi")
    grouped_counts = (
        tokens.groupBy("token").count().groupBy(lower("token").alias("lower"))
    )
    lowercase_margins = grouped_counts.agg(
        expr("sum(if(token = lower(token), count, -count)) AS surplus")
    )
    word = col("word")
    is_known_common = word.isin(patterns.AMBIGUOUS_NAMES) | word.rlike(
        f"....(?:{patterns.COMMON_WORD_SUFFIXES})$"
    )
    is_common = coalesce(col("surplus") > 0, lit(False)) | is_known_common
    return words.join(lowercase_margins, "lower", "left").select(
        "word", is_common.alias("is_common")
    )


def _word_tag_expr() -> Column:
    non_person_pattern = "|".join(
        [*patterns.NON_PERSON_WORDS, *patterns.STREET_TYPES.values()]
    )
    tag_patterns = {
        "h": patterns.ANY_HONORIFIC,
        "x": "|".join(patterns.NON_NAME_LEADING_WORDS),
        "t": non_person_pattern,
        "G": "|".join(form for forms in patterns.CASE_FORMS.values() for form in forms),
        "P": patterns.PATRONYMIC,
    }
    when_clauses = " ".join(
        f"WHEN word RLIKE {sql_string(f'^(?:{pattern})$')} THEN '{tag}'"
        for tag, pattern in tag_patterns.items()
    )
    surname_pattern = f"..(?:{'|'.join(_SURNAME_ENDINGS.values())})$"
    return expr(
        f"CASE {when_clauses} WHEN is_common THEN 'c' WHEN word RLIKE '{surname_pattern}' THEN 'S' ELSE 'w' END"
    )


def _select_name_words(tagged_df: DataFrame) -> DataFrame:
    """Filter to the words that are part of a name, and flag given names with `is_given`."""
    parts = expr(
        "sort_array(collect_list(struct(place, word, tag, is_common))) AS parts"
    )
    runs = (
        tagged_df.groupBy(*_RUN_KEY, "count", "is_personal")
        .agg(parts)
        .selectExpr("*", "array_join(parts.tag, '') AS tags")
    )
    allows_unknown_words = (
        "is_personal AND size(array_distinct(parts.word)) = size(parts)"
    )
    bracketed_tags = f"regexp_replace(tags, if({allows_unknown_words}, '{_ANY_NAME}', '{_HIGH_CONFIDENCE_NAME}'), '<$0>')"
    # For each tag, capture the rest of the string from that tag onward, including its opening bracket, if any.
    tag_suffixes = f"regexp_extract_all({bracketed_tags}, '(?=(.*))<?[a-zA-Z]')"
    words = runs.selectExpr("*", f"posexplode({tag_suffixes}) AS (place, ahead)").where(
        "ahead RLIKE '^<?[a-zA-Z]+>'"
    )
    is_given = "ahead RLIKE '^(?:<?.P|<.(?!.P)[a-zA-Z]|G[a-zA-Z])' AS is_given"
    return words.selectExpr(
        *_RUN_KEY, "count", "inline(array(parts[place]))", is_given
    ).drop("place")


def _with_gender(words: SizedFrame) -> DataFrame:
    """Add a kind and a value to each given name. Gender is inferred from these sources, in order of precedence:

    1. the run's honorific, patronymic or surname;
    2. a majority vote over runs with the same given name (in Russian, the same given name and surname);
    3. the list of known names, preferring a nominative match;
    4. the name's ending, in Russian and Greek.
    """
    word, run = col("word"), col("run")
    is_feminine_or_genitive = run.rlike("(?:[еёо]в|[иы]н)а$")
    context_gender = when(col("is_governed") & is_feminine_or_genitive, "m")
    for gender in "mf":
        endings = (
            f"..(?:{_SURNAME_ENDINGS[gender]})$|{_PATRONYMIC_ENDINGS[gender]}(?: |$)"
        )
        context_gender = context_gender.when(
            run.rlike(rf"(?:^| )(?:{patterns.HONORIFICS[gender]})\.? |{endings}"),
            gender,
        )
    is_russian = word.rlike(r"\p{IsCyrillic}")
    surname_stem = when(is_russian, lower(name_stem(substring_index(run, " ", -1))))
    given_names = words.frame.where(
        col("is_given") & word.rlike(r"^[\p{IsLatin}\p{IsCyrillic}\p{IsGreek}]")
    )
    given_names = given_names.withColumns(
        {
            "shown": context_gender,
            "person": concat_ws(" ", given_stem(word), surname_stem),
        }
    )
    votes = given_names.groupBy("person").agg(
        expr("sum(count * (int(shown <=> 'f') - int(shown <=> 'm'))) AS lead")
    )

    male_case, female_case = (
        parse_given_name(lit(gender), word)["case_no"] for gender in "mf"
    )
    lookup_gender = when(male_case <= coalesce(female_case, male_case), "m").when(
        female_case.isNotNull(), "f"
    )
    has_feminine_ending = word.rlike("(?:[аеиыя]|ой|[άαήη])$") | is_feminine_or_genitive
    ending_gender = when(has_feminine_ending, "f").when(
        is_russian | word.rlike(r"\p{IsGreek}"), "m"
    )
    majority_gender = when(col("lead") > 0, "f").when(col("lead") < 0, "m")
    gender = coalesce("shown", majority_gender, lookup_gender, ending_gender, lit("x"))
    gendered_df = lookup_join(given_names, words.bounding(votes), "person").withColumn(
        "gender", gender
    )
    value = coalesce(
        parse_given_name(col("gender"), word)["name"], given_stem(word)
    ).alias("value")
    resolved_df = gendered_df.select(
        *_RUN_KEY, "word", concat(lit(GIVEN_KIND_PREFIX), "gender").alias("kind"), value
    )
    return words.frame.select(*_RUN_KEY, "word", "is_common").join(
        resolved_df, [*_RUN_KEY, "word"], "left"
    )
