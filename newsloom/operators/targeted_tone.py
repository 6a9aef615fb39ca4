"""Mention-level tone, for sentences that are positive about one person and negative about another.

The words between two mentions are split at a boundary chosen in order of preference: a contrastive
conjunction such as "but", punctuation, "and", or a position inferred from the sentence's word order.
Mentions that are only listed together share a context, unless the words before and after them have
opposite tones. Each context is scored with closer words weighted more heavily, and with the names
removed so that tone associated with an entity does not bias the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode_outer, expr, inline, inline_outer, split
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsloom.functions import text
from newsloom.functions.common import carried
from newsloom.operators import mentions, tone
from newsloom.operators.joins import word_lookup_join
from newsloom.operators.phrases import SENTENCE_KEY, PhraseIndex
from newsloom.operators.tone import ToneModel
from newsloom.sources.scratch import materialize

# Russian contrastive ("but", "however") and coordinating ("and", "or") conjunctions.
CONTRASTIVE_CONJUNCTIONS = ("а", "но", "зато", "однако", "хотя")
COORDINATING_CONJUNCTIONS = ("и", "да", "или")

CLAUSE_PUNCTUATION = ",;:—–"

# Words within this many tokens of the mention get full weight; beyond that, weight is inverse to distance.
FULL_WEIGHT_DISTANCE = 4

_PASSAGE_WINDOW_SQL = "OVER (PARTITION BY news_id, sent_no, passage)"
_PASSAGE_SCHEMA = (
    "news_id bigint, sent_no int, passage int, side int, words array<struct<word: string, distance: int>>, "
    "named array<struct<pos: int, kind: string, entity: string>>"
)


@dataclass
class _MentionGroup:
    """Adjacent or coordinated mentions, spanning tokens `start` (inclusive) to `end` (exclusive)."""

    start: int
    end: int
    named: list[dict]


def score_mention_tone(
    news: DataFrame, index: PhraseIndex, model: ToneModel
) -> DataFrame:
    """Return each dictionary mention with its `context`, predicted `label`, and positive and negative scores."""
    mention_sql = "if(kind IS NULL, NULL, struct(pos, n_tokens, kind, entity))"
    spans_by_sentence = mentions.find_spans(news, index, sentence=True).groupBy(
        *SENTENCE_KEY
    )
    sentence_mentions = spans_by_sentence.agg(
        carried("sentence"), expr(f"sort_array(collect_list({mention_sql})) AS named")
    )
    sentences = sentence_mentions.where("size(named) > 0").select(
        *SENTENCE_KEY,
        "named",
        text.tokens("sentence").alias("tokens"),
        split("sentence", text.TOKEN_PATTERN).alias("gaps"),
    )
    passages = materialize(_extract_passages(sentences)).frame

    keys = [*SENTENCE_KEY, "passage", "side"]
    words = passages.select(*keys, inline_outer("words"))
    weighted_tokens = word_lookup_join(
        words.withColumn("token", explode_outer(model.features.cut("word"))),
        model.tokens,
        "token",
    )
    distance_decay_sql = f"least({FULL_WEIGHT_DISTANCE} / distance, 1)"
    weighted_tokens = weighted_tokens.withColumn(
        "weights", expr(f"transform(weights, weight -> weight * {distance_decay_sql})")
    )
    scored = tone.with_tone_prediction(
        tone.compute_posterior(
            weighted_tokens,
            keys,
            model.labels,
            tone.literal_array(model.priors, "double"),
        )
    )
    context = expr("array_join(words.word, ' ') AS context")
    split_conditions = (
        f"max(side > 0 AND label <=> '{label}') {_PASSAGE_WINDOW_SQL}"
        for label in ("positive", "negative")
    )
    selected_scores = scored.withColumn(
        "is_divided", expr(" AND ".join(split_conditions))
    ).where("is_divided = (side > 0)")
    scored_passages = passages.join(selected_scores, keys)
    return scored_passages.select(
        *SENTENCE_KEY, inline("named"), context, "label", "positive", "negative"
    )


def _extract_passages(sentences: DataFrame) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_PASSAGE_SCHEMA))

    def split_sentences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [
                    row
                    for sentence in batch.to_pylist()
                    for row in _split_sentence(**sentence)
                ],
                schema,
            )

    return sentences.mapInArrow(split_sentences, _PASSAGE_SCHEMA)


def _split_sentence(
    news_id: int, sent_no: int, named: list[dict], tokens: list[str], gaps: list[str]
) -> Iterator[dict]:
    """Yield each mention group's context words as side 0. `gaps[n]` is the separator before token n.

    A group that may span a clause boundary is also yielded as sides 1 and 2, each with its adjacent words.
    """
    groups: list[_MentionGroup] = []
    for mention in named:
        if not groups or any(
            token.lower() not in COORDINATING_CONJUNCTIONS
            for token in tokens[groups[-1].end : mention["pos"]]
        ):
            groups.append(_MentionGroup(mention["pos"], mention["pos"], []))
        groups[-1].end = max(groups[-1].end, mention["pos"] + mention["n_tokens"])
        groups[-1].named.append(mention)

    # If words precede the first mention and none follow the last, words attach to the mention that follows them.
    n_leading = groups[0].start
    n_trailing = len(tokens) - groups[-1].end
    trailing_ratio = (n_trailing + 0.1) / (n_leading + n_trailing + 0.2)

    def find_boundary(left: _MentionGroup, right: _MentionGroup) -> int:
        expected_pos = left.end + trailing_ratio * (right.start - left.end)

        def score_boundary(pos: int) -> tuple:
            word = tokens[pos].lower()
            has_punctuation = any(mark in gaps[pos] for mark in CLAUSE_PUNCTUATION)
            return (
                word in CONTRASTIVE_CONJUNCTIONS,
                has_punctuation,
                word in COORDINATING_CONJUNCTIONS,
                -abs(pos - expected_pos),
            )

        return max(range(left.end, right.start + 1), key=score_boundary)

    boundaries = [0, *(find_boundary(*pair) for pair in pairwise(groups)), len(tokens)]
    for passage, (group, (start, end)) in enumerate(zip(groups, pairwise(boundaries))):
        positions = [*range(start, group.start), *range(group.end, end)]
        words = [
            {
                "word": tokens[pos],
                "distance": max(group.start - pos, pos + 1 - group.end),
            }
            for pos in positions
        ]
        sides, n_before = [(words, group.named)], group.start - start
        split_points = [
            i
            for i, mention in enumerate(group.named)
            if i and _is_clause_start(mention["pos"], group.start, tokens, gaps)
        ]
        if split_points and 0 < n_before < len(words):
            split_point = min(split_points, key=lambda i: abs(2 * i - len(group.named)))
            sides += [
                (words[:n_before], group.named[:split_point]),
                (words[n_before:], group.named[split_point:]),
            ]
        key = {"news_id": news_id, "sent_no": sent_no, "passage": passage}
        yield from (
            {**key, "side": side, "words": side_words, "named": side_mentions}
            for side, (side_words, side_mentions) in enumerate(sides)
        )


def _is_clause_start(
    pos: int, group_start: int, tokens: list[str], gaps: list[str]
) -> bool:
    return pos > group_start and (
        tokens[pos - 1].lower() in COORDINATING_CONJUNCTIONS
        or any(mark in gaps[pos] for mark in CLAUSE_PUNCTUATION)
    )
