"""Landmark matching by inflected form rather than by stem.

Stemming conflates `гора` with `горим` and fails to match `дворец` to `дворце`. Instead, each gazetteer
phrase is expanded to its inflected forms, which are matched against the unstemmed text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    expr,
    initcap,
    lit,
    regexp_extract_all,
    regexp_replace,
    when,
)

from newsloom.functions import inflection, text
from newsloom.functions.common import evaluate_once
from newsloom.operators import coverage
from newsloom.operators.joins import lookup_join
from newsloom.operators.person_names import count_lowercase_stems
from newsloom.operators.phrases import (
    SENTENCE_KEY,
    PhraseIndex,
    drop_nested_spans,
    split_sentences,
    with_tokens,
)
from newsloom.sources.scratch import materialize

# A word that occurs in the phrases of at least this many gazetteer places is treated as a place-type noun.
MIN_PLACES_PER_NOUN = 3
# A capitalized word is a surname if it follows an initial or a capitalized word with the same oblique-case ending.
_NOT_SURNAME_LOOKBEHIND = r"(?<!\p{L}.|\p{Lu}\. ?.|\p{Lu}\p{Ll}{1,20}[ео][йм] .)"
_ADJECTIVE_AND_NOUN = rf"[А-ЯЁ]{_NOT_SURNAME_LOOKBEHIND}[а-яё]{{3,}}+{inflection.build_agreeing_noun_pattern()}"
# Surname forms that cannot also be adjectives.
_UNAMBIGUOUS_SURNAME = r"[А-ЯЁ][а-яё]++(?<=(?:[оеё]в|[иы]н)[аеу]?)"

# A context window of two tokens on each side of a match, with `*` in place of the match.
_TOKEN_CONTEXT_EXPR = """
    concat_ws(' ', get(tokens, pos - 2), get(tokens, pos - 1), '*', get(tokens, pos + 1), get(tokens, pos + 2))
    AS around
"""
_NAME_CONTEXT_PATTERN = rf"^\p{{Lu}} \p{{Lu}} \*|\* \p{{Lu}} \p{{Lu}}$|{inflection.build_name_pattern('patronymic')} \*"


def landmark_mentions(news: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Find mentions of gazetteer places: news_id, sent_no, pos, n_tokens, entity, `lemma` and the matched `form`.

    A single-word landmark that looks like a surname is excluded when it follows a given name or a
    patronymic, or is adjacent to initials.
    """
    places = gazetteer.where("kind = 'place' AND entity IS NOT NULL").select(
        "entity",
        array_join(text.tokens(text.fold_case("phrase")), " ").alias("lemma"),
        _explode_inflected_forms("match_key"),
    )
    index = PhraseIndex.of(
        places.groupBy("match_key", "entity").agg(F.min("lemma").alias("lemma")),
        text.fold_case,
    )
    given_names = materialize(
        gazetteer.where("kind = 'given_name'").select(
            _explode_inflected_forms("before")
        )
    )

    matches = index.find(
        with_tokens(split_sentences(news)),
        [*SENTENCE_KEY, "get(tokens, pos - 1) AS before", _TOKEN_CONTEXT_EXPR],
    )
    is_surname_like = initcap("lemma").rlike(
        f"^{inflection.build_name_pattern('surname')}$"
    )
    candidates = matches.where(
        ~(is_surname_like & col("around").rlike(_NAME_CONTEXT_PATTERN))
    )
    with_previous_token = candidates.withColumn(
        "before", when(is_surname_like, text.fold_case("before"))
    )
    mentions = drop_nested_spans(
        lookup_join(with_previous_token, given_names, "before", "left_anti")
    )
    return mentions.selectExpr(
        *SENTENCE_KEY, "pos", "n_tokens", "entity", "lemma", "match_key AS form"
    )


def propose_unlisted_landmarks(news: DataFrame, index: PhraseIndex) -> DataFrame:
    """Propose new gazetteer places: a capitalized adjective followed by a noun shared by several listed places.

    The two words must agree grammatically. A bigram is excluded if it is already part of a listed phrase,
    if it only occurs at the start of sentences (unless the adjective is mostly capitalized in the archive),
    or if its first word always looks like a surname found in the archive. The output schema is that of
    `merge_spellings`.
    """
    places = index.phrases.frame.where("kind = 'place'")
    place_nouns = (
        places.selectExpr("entity", "explode(split(match_key, ' ')) AS noun")
        .groupBy("noun")
        .agg(expr("count(DISTINCT entity) AS places"))
        .where(f"places >= {MIN_PLACES_PER_NOUN} AND length(noun) > 3")
    )
    stem_bigrams = regexp_extract_all("match_key", lit("(?=([^ ]+ [^ ]+))[^ ]+"), 1)
    listed_bigrams = materialize(places.select(explode(stem_bigrams).alias("name_key")))

    bigrams = explode(
        regexp_extract_all("marked", lit(rf"\n?{_ADJECTIVE_AND_NOUN}"), 0)
    ).alias("pair")
    marked_sentences = split_sentences(news).withColumn(
        "marked", regexp_replace("sentence", r"^\P{L}*", "\n")
    )
    names = marked_sentences.select("news_id", bigrams).selectExpr(
        "news_id",
        r"startswith(pair, '\n') AS opens",
        r"trim(regexp_replace(pair, r'[\s\xa0]+', ' ')) AS name",
    )
    with_key = names.select("*", evaluate_once(name_key=text.match_key("name")))
    with_noun = with_key.selectExpr("*", "substring_index(name_key, ' ', -1) AS noun")
    candidates = lookup_join(
        with_noun, index.phrases.bounding(place_nouns), "noun", "left_semi"
    )
    unlisted = materialize(
        lookup_join(candidates, listed_bigrams, "name_key", "left_anti")
    )

    by_name = unlisted.frame.groupBy(
        "name_key", expr("substring_index(name_key, ' ', 1) AS stem")
    )
    is_surname_like = F.min(
        col("name").rlike(f"^{inflection.build_name_pattern('surname')} ")
    ).alias("like_surname")
    name_stats = by_name.agg(
        expr("count(*) AS uses"), expr("min(opens) AS only_opens"), is_surname_like
    )
    sentence_openers = (
        name_stats.where("only_opens")
        .join(count_lowercase_stems(news), "stem")
        .where("count >= uses")
    )
    surnames = news.select(
        explode(regexp_extract_all("text", lit(_UNAMBIGUOUS_SURNAME), 0)).alias("word")
    ).distinct()
    surname_matches = name_stats.where("like_surname").join(
        surnames.select(text.stem_phrase("word").alias("stem")), "stem", "semi"
    )
    excluded_keys = sentence_openers.select("name_key").union(
        surname_matches.select("name_key")
    )
    return coverage.merge_spellings(
        lookup_join(unlisted.frame, materialize(excluded_keys), "name_key", "left_anti")
    )


def _explode_inflected_forms(alias: str) -> Column:
    return explode(inflection.inflect_phrase("phrase")).alias(alias)
