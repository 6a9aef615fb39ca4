"""A sequence tagger for personal names, trained by distant supervision from dictionary matches.

Tokens in a dictionary person match are labelled with their roles. The leading tokens of places, and words
that are mostly lowercase in the corpus, are negative examples. All other capitalized words stay
unlabelled, since many of them are the out-of-dictionary names to be found. A linear model predicts roles
from each word's suffix, shape and neighbours, and linear-chain decoding keeps adjacent roles consistent.
Names are also included in training without their suffix features, so that an unfamiliar surname can be
recognized from context. Once a surname appears in a full name, its standalone uses in that article are tagged too.

A fitted tagger stores all the corpus statistics it needs, so an article's tags do not depend on its batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    collect_set,
    explode,
    expr,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    split,
    when,
    xxhash64,
)

from newsloom.functions import text
from newsloom.functions.common import evaluate_once
from newsloom.functions.inflection import COMMON_GIVEN_NAMES
from newsloom.functions.lattice import Lattice, split_batches_by_tokens
from newsloom.functions.vectors import to_matrix
from newsloom.operators import linear, mentions
from newsloom.operators.joins import lookup_join, word_lookup_join
from newsloom.operators.person_names import count_lowercase_stems
from newsloom.operators.phrases import SENTENCE_KEY, PhraseIndex, split_sentences
from newsloom.sources.scratch import SizedFrame, materialize
from newsloom.sources.tables import empty_frame

# Outside a name, given name, patronymic, surname, second half of a double surname. Initials take the full word's role.
ROLES = "OGPSD"

_NAME_ROLE_PATTERN = "SD?GP(?!S)|GP?SD?|GP|SD?"
_TOKEN_KEY = [*SENTENCE_KEY, "pos"]
_TOKEN_WINDOW = "OVER (PARTITION BY news_id, sent_no ORDER BY pos)"
_HIT_SCHEMA = "news_id bigint, sent_no int, pos int, kind string, n_tokens int"

# Matches a token, including the preceding separator if the token is capitalized.
_TOKEN_WITH_GAP_PATTERN = rf"(?:\G[^\p{{L}}\p{{N}}]++(?=[А-ЯЁ]))?{text.TOKEN_PATTERN}"


@dataclass(frozen=True)
class NameTagger:
    """A fitted tagger: feature `weights` per role, and role transition `affinities` (observed over expected counts).

    `usage` classifies stems as given names, surnames or common words, based on the corpus and the dictionary.
    """

    weights: SizedFrame
    affinities: list[list[float]]
    usage: SizedFrame

    def find(self, news: DataFrame, index: PhraseIndex) -> DataFrame:
        """Find names in the given articles without updating the model. See `names` for the output schema."""
        return self.names(
            capitalized_words(news, self.usage, mentions.entity_mentions(news, index))
        )

    def names(self, words: DataFrame) -> DataFrame:
        """Extract names from `capitalized_words` output: news_id, sent_no, pos, n_tokens, name, roles and given_name.

        A name that starts inside a dictionary place match is treated as part of that place and excluded.
        """
        tagged = materialize(self._tagged(words)).frame
        return tagged.unionByName(
            _find_standalone_surnames(words.where("NOT in_place"), tagged)
        )

    def routed_sentences(self, news: DataFrame, index: PhraseIndex) -> DataFrame:
        """Extend `mentions.routed_sentences` with the person sentences that only the tagger finds."""
        rule_based = materialize(mentions.routed_sentences(news, index)).frame
        tagger_only = self.find(news, index).join(
            rule_based.where("kind = 'person'"), SENTENCE_KEY, "left_anti"
        )
        sentence_numbers = materialize(
            tagger_only.groupBy("news_id").agg(collect_set("sent_no").alias("wanted"))
        )
        sentences = split_sentences(
            lookup_join(news.select("news_id", "text"), sentence_numbers, "news_id"),
            ["wanted"],
        )
        extra_sentences = sentences.where("array_contains(wanted, sent_no)").withColumn(
            "kind", lit("person")
        )
        return rule_based.union(extra_sentences.select(rule_based.columns))

    def _tagged(self, words: DataFrame) -> DataFrame:
        features = explode(array_prepend(_token_features(), linear.BIAS_FEATURE)).alias(
            "feature"
        )
        word_cols = [*_TOKEN_KEY, "run", "token", "in_place", "is_alone"]
        exploded = words.selectExpr(
            "*", "NOT follows AND shape_after = '' AS is_alone"
        ).select(*word_cols, features)
        score_exprs = ", ".join(
            f"coalesce(sum(weights[{role}]), 0D)" for role in range(len(ROLES))
        )
        by_word = word_lookup_join(exploded, self.weights, "feature").groupBy(
            *word_cols
        )
        # An isolated word takes its top-scoring role. That is usually O, so drop those before decoding.
        scored = by_word.agg(expr(f"array({score_exprs}) AS scores")).where(
            "NOT is_alone OR scores[0] < array_max(scores)"
        )
        token_struct = f"struct(pos, token, in_place, scores, 0 AS link, sequence(0, {len(ROLES) - 1}) AS tags)"
        runs = scored.groupBy(*SENTENCE_KEY, "run").agg(
            expr(f"sort_array(collect_list({token_struct})) AS tokens")
        )

        # Bracket each name in the role string, then take a lookahead per token; it starts with '<' where a name begins.
        bracketed_expr = (
            f"regexp_replace(array_join(roles, ''), '{_NAME_ROLE_PATTERN}', '<$0>')"
        )
        lookahead_expr = (
            f"regexp_extract_all({bracketed_expr}, '(?=(.{{1,6}}))<?[A-Z]')"
        )
        positions = _decode_roles(runs, np.array(self.affinities)).selectExpr(
            "*", f"posexplode({lookahead_expr}) AS (place, ahead)"
        )
        roles = regexp_extract("ahead", "[A-Z]+", 0)
        name_tokens = F.slice("tokens", col("place") + 1, length(roles))
        spans = positions.where("startswith(ahead, '<')").select(
            *SENTENCE_KEY, evaluate_once(roles=roles, parts=name_tokens)
        )
        return spans.where("NOT parts[0].in_place").selectExpr(
            *SENTENCE_KEY,
            "parts[0].pos AS pos",
            "size(parts) AS n_tokens",
            "array_join(parts.token, ' ') AS name",
            "roles",
            "get(parts, instr(roles, 'G') - 1).token AS given_name",
        )


def find_names(
    news: DataFrame, index: PhraseIndex, lowercase_counts: DataFrame | None = None
) -> DataFrame:
    """Train a tagger on dictionary matches and return the names it finds outside dictionary places.

    Pass `lowercase_counts` to reuse a precomputed `count_lowercase_stems` result for these articles.
    """
    usage = _classify_stem_usage(news, index, lowercase_counts)
    words = capitalized_words(news, usage, mentions.entity_mentions(news, index))
    return _train_tagger(words, usage).names(words)


def fit(news: DataFrame, index: PhraseIndex) -> NameTagger:
    """Train a tagger on the dictionary matches in `news`. With no matches, the tagger finds no names."""
    usage = _classify_stem_usage(news, index)
    return _train_tagger(
        capitalized_words(news, usage, mentions.entity_mentions(news, index)), usage
    )


def capitalized_words(
    news: DataFrame, usage: SizedFrame, matches: DataFrame | None = None
) -> DataFrame:
    """Return each capitalized Russian token with its context. Tokens joined by spaces, dots or hyphens form a `run`.

    `matches`, the output of `mentions.entity_mentions`, determines `in_place` and, together with `usage`, the
    `role` label index (-1 if unlabelled). Matches are unioned with the tokens so both share one shuffle by sentence.
    """
    casing_expr = "CASE WHEN is_hyphenated THEN '-' WHEN token = upper(token) THEN 'upper' ELSE 'title' END"
    shape_expr = f"if(length(token) = 1, 'initial', {casing_expr} || if(usage IN ('given', 'common'), usage, '')) AS shape"
    tokens = word_lookup_join(_capitalized_tokens(news), usage, "stem").selectExpr(
        "*", shape_expr
    )
    combined = tokens.unionByName(
        _aggregate_hits_by_token(
            empty_frame(news.sparkSession, _HIT_SCHEMA) if matches is None else matches
        ),
        True,
    )
    with_adjacency = combined.selectExpr(
        *tokens.columns,
        f"is_close AND lag(nvl2(token, pos, NULL)) IGNORE NULLS {_TOKEN_WINDOW} <=> pos - 1 AS follows",
        f"last(hit, true) {_TOKEN_WINDOW} AS hit",
    )
    words = with_adjacency.where("token IS NOT NULL").selectExpr(
        *tokens.columns,
        "follows",
        "if(hit.pos = pos, hit.role, NULL) AS role",
        "if(hit.pos = pos, hit.in_place, false) AS in_place",
        f"count_if(NOT follows) {_TOKEN_WINDOW} AS run",
        f"if(follows, lag(shape) {_TOKEN_WINDOW}, '') AS shape_before",
        f"if(lead(follows) {_TOKEN_WINDOW}, lead(shape) {_TOKEN_WINDOW}, '') AS shape_after",
        f"if(lead(follows) {_TOKEN_WINDOW}, right(lead(stem) {_TOKEN_WINDOW}, 2), '') AS ending_after",
    )
    label_expr = """CASE WHEN role = 'S' AND is_hyphenated THEN 'D' WHEN role = 'P' AND shape_after LIKE '-%' THEN 'S'
                    WHEN role IS NOT NULL THEN role WHEN usage = 'surname' AND NOT is_hyphenated THEN 'S'
                    WHEN usage = 'common' AND (length(token) > 1 OR shape_after = '') THEN 'O' END"""
    with_roles = words.withColumn(
        "role", expr(f"instr('{ROLES}', {label_expr}) - 1")
    ).drop("is_close", "is_hyphenated")
    role_before = expr(f"if(follows, lag(role) {_TOKEN_WINDOW}, NULL)")
    return materialize(
        with_roles.withColumns(
            {"role": expr("coalesce(role, -1)"), "role_before": role_before}
        )
    ).frame


def _capitalized_tokens(news: DataFrame) -> DataFrame:
    """Return each capitalized Russian `token` with its `stem`, the previous token (`before`) and separator flags."""
    tokenized = split_sentences(news).select(
        *SENTENCE_KEY,
        evaluate_once(
            pieces=regexp_extract_all("sentence", lit(_TOKEN_WITH_GAP_PATTERN), 0)
        ),
    )
    # Most tokens start with a lowercase Russian letter, so a code point comparison is a cheap prefilter.
    candidates = tokenized.selectExpr("*", "posexplode(pieces) AS (pos, piece)").where(
        "piece < 'а' OR piece > 'я'"
    )
    token, prev_token = (
        regexp_extract(expr(piece_expr), text.TOKEN_PATTERN, 0)
        for piece_expr in ("piece", "get(pieces, pos - 1)")
    )
    tokens = candidates.select(
        *_TOKEN_KEY, "piece", evaluate_once(token=token, before=prev_token)
    ).where("token RLIKE '^[А-ЯЁ]'")
    separator = expr("substring_index(piece, token, 1)")
    return tokens.select(
        *_TOKEN_KEY,
        "token",
        evaluate_once(stem=text.stem_phrase("token")),
        text.fold_case(expr("coalesce(before, '^')")).alias("before"),
        separator.rlike(r"^(?:[.\s\xa0]+|-)$").alias("is_close"),
        (separator == "-").alias("is_hyphenated"),
    )


def _train_tagger(words: DataFrame, usage: SizedFrame) -> NameTagger:
    """Fit feature weights and transition affinities on the labelled rows of `capitalized_words`."""
    labelled = words.where("role >= 0")
    feature_views = when(
        expr("follows OR shape_after != ''"),
        array(_token_features(), _token_features(letters=False)),
    )
    examples = labelled.select(
        "*",
        posexplode(feature_views.otherwise(array(_token_features()))).alias(
            "view", "features"
        ),
    )
    examples = examples.withColumns(
        {"lot": xxhash64(*_TOKEN_KEY, "view"), "targets": array("role")}
    )
    transition_counts = np.ones((len(ROLES), len(ROLES)))
    for prev_role, role, count in (
        labelled.where("role_before >= 0")
        .groupBy("role_before", "role")
        .count()
        .collect()
    ):
        transition_counts[prev_role, role] += count
    affinities = (
        transition_counts
        * transition_counts.sum()
        / np.outer(transition_counts.sum(axis=1), transition_counts.sum(axis=0))
    )
    return NameTagger(linear.fit(examples, len(ROLES)), affinities.tolist(), usage)


def _find_standalone_surnames(words: DataFrame, names: DataFrame) -> DataFrame:
    """Find untagged words whose stem matches the surname of a full name in the same article.

    A common word counts only if its capitalization is informative: not sentence-initial and not all caps.
    """
    name_tokens = names.selectExpr(
        "*", "explode(sequence(0, n_tokens - 1)) AS place"
    ).selectExpr(
        *SENTENCE_KEY,
        "pos + place AS pos",
        "n_tokens > 1 AND substr(roles, place + 1, 1) = 'S' AS is_surname",
    )
    joined = words.where("length(token) > 1").join(name_tokens, _TOKEN_KEY, "left")
    flagged = joined.selectExpr(
        "*", "bool_or(is_surname) OVER (PARTITION BY news_id, stem) AS is_introduced"
    )
    casing_filter = "NOT usage <=> 'common' OR (pos > 0 AND token != upper(token))"
    return flagged.where(
        f"is_introduced AND is_surname IS NULL AND ({casing_filter})"
    ).selectExpr(
        *_TOKEN_KEY,
        "1 AS n_tokens",
        "token AS name",
        "'S' AS roles",
        "string(NULL) AS given_name",
    )


def _aggregate_hits_by_token(matches: DataFrame) -> DataFrame:
    """Aggregate the dictionary matches covering each token into a `hit` struct with its `role` and `in_place` flag."""
    role_expr = """CASE WHEN kind = 'place' THEN if(place < 2, 'O', '?') WHEN n_tokens > 3 THEN '?'
                   WHEN place = n_tokens - 1 THEN 'S' WHEN place = 0 THEN 'G' ELSE 'P' END"""
    matched_tokens = matches.selectExpr(
        "*", "explode(sequence(0, n_tokens - 1)) AS place"
    )
    by_token = matched_tokens.groupBy(*SENTENCE_KEY, expr("pos + place AS pos"))
    token_labels = by_token.agg(
        expr(f"min({role_expr}) AS role"), expr("max(kind = 'place') AS in_place")
    )
    return token_labels.selectExpr(*_TOKEN_KEY, "struct(pos, role, in_place) AS hit")


def _classify_stem_usage(
    news: DataFrame, index: PhraseIndex, lowercase_counts: DataFrame | None = None
) -> SizedFrame:
    """Classify the `usage` of each known `stem` as a `given` name, a `common` word or a dictionary `surname`."""
    given_name_expr = "if(kind = 'given_name' OR contains(match_key, ' '), substring_index(match_key, ' ', 1), NULL)"
    surname_expr = "if(kind = 'person', substring_index(match_key, ' ', -1), NULL)"
    entries = index.phrases.frame.where("kind != 'place'")
    name_stems = entries.selectExpr(
        f"stack(2, {given_name_expr}, 'given', {surname_expr}, 'surname') AS (stem, usage)"
    )
    common_given_stems = explode(split(text.stem_phrase(lit(COMMON_GIVEN_NAMES)), " "))
    name_stems = name_stems.union(
        news.sparkSession.range(1).select(common_given_stems, lit("given"))
    ).where("length(stem) > 1")
    mid_sentence_capitalized = explode(
        regexp_extract_all("text", lit(r"(?<=[а-яё,] )[А-ЯЁ][а-яё]++"), 0)
    ).alias("word")
    negated_counts = (
        news.select(mid_sentence_capitalized)
        .groupBy("word")
        .count()
        .select(text.stem_phrase("word"), -col("count"))
    )
    lowercase_counts = (
        count_lowercase_stems(news) if lowercase_counts is None else lowercase_counts
    )
    combined = lowercase_counts.union(negated_counts).unionByName(
        name_stems, allowMissingColumns=True
    )
    classified = combined.groupBy("stem").agg(
        expr("if(sum(count) > 0, 'common', min(usage)) AS usage")
    )
    return materialize(classified.where("usage IS NOT NULL"))


def _token_features(letters: bool = True) -> Column:
    context_features = [
        "shape",
        "shape_before || '<' || shape",
        "shape || '>' || shape_after",
        "before",
        "ending_after",
    ]
    context_features += [
        "shape_before || '<' || shape || '>' || shape_after",
        "if(follows, right(before, 4), string(pos = 0))",
    ]
    suffix_features = [
        "right(stem, 2)",
        "right(stem, 3)",
        "right(stem, 4)",
        "right(stem, 2) || '>' || shape_after",
    ]
    return array(
        *(
            expr(f"'{i}:' || {feature_expr}")
            for i, feature_expr in enumerate(
                context_features + suffix_features * letters
            )
        )
    )


def _decode_roles(runs: DataFrame, affinities: np.ndarray) -> DataFrame:
    """Decode the most likely `roles` for each run from its token scores and the transition affinities."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_tokens(batches):
            scores = to_matrix(batch["tokens"].flatten().field("scores"))
            emissions = np.exp(
                (scores - scores.max(axis=1, keepdims=True)).clip(min=-30)
            )
            roles = pa.array(ROLES).take(
                Lattice(batch["tokens"]).likeliest(emissions.ravel(), affinities[None])
            )
            offsets = batch["tokens"].offsets.to_numpy()
            yield batch.append_column(
                "roles", pa.ListArray.from_arrays(offsets - offsets[0], roles)
            )

    return runs.mapInArrow(
        decode, f"{runs.schema.toNullable().toDDL()}, roles array<string>"
    )
