"""Sentences, and finding the phrases of a table in them by equi-joins.

A position in a sentence is joined on a cheap hash of its token to the lengths of the phrases that
may start there. Only those spans are normalized properly, which is the dear step, and joined on
their whole text to the phrases. A thousand phrases that start with "monument" cost no more than
their few different lengths.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    expr,
    left,
    lit,
    posexplode,
    when,
)

from newsloom.functions import text
from newsloom.functions.common import evaluate_once
from newsloom.operators.joins import lookup_join
from newsloom.sources.scratch import SizedFrame, materialize

SENTENCE_KEY = ["news_id", "sent_no"]

# Orders spans by their end, and then the earlier start first. Of the spans that start no later
# than a given one, exactly those that contain it have a greater reach.
SPAN_END_SORT_KEY = "shiftleft(bigint(pos + n_tokens), 30) - pos"


def split_sentences(news: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Give one row per sentence of each article: news_id, the `keep` columns, sent_no and sentence."""
    spans = news.select(
        "news_id",
        *keep,
        posexplode(text.sentence_spans("text")).alias("sent_no", "sentence"),
    )
    return spans.withColumn("sentence", text.rtrim_whitespace(col("sentence")))


def with_tokens(sentences: DataFrame) -> DataFrame:
    """Add the `tokens` of each sentence, as written."""
    return sentences.select("*", evaluate_once(tokens=text.tokens("sentence")))


def with_stems(sentences: DataFrame) -> DataFrame:
    """Add the `tokens` of each sentence and their `stems`."""
    return with_tokens(sentences).withColumn("stems", text.stem_tokens("tokens"))


@dataclass(frozen=True)
class PhraseIndex:
    """Rows with a `match_key`, which `normalize` makes of tokens joined by spaces; stored and measured."""

    phrases: SizedFrame
    normalize: Callable[[Column], Column]

    @classmethod
    def of(
        cls,
        phrases: DataFrame,
        normalize: Callable[[Column], Column] = text.stem_phrase,
    ) -> PhraseIndex:
        """Index the rows whose key is not empty."""
        usable = phrases.where("match_key != ''")
        return cls(
            materialize(
                usable, longest="coalesce(max(size(split(match_key, ' '))), 1)"
            ),
            normalize,
        )

    def starts(
        self,
        sentences: DataFrame,
        keep: Sequence[str],
        how: str = "inner",
        reach: int = 1,
        **more: str,
    ) -> DataFrame:
        """Give the positions in `tokens` with the `lengths` of the phrases that may start there.

        A left join keeps the other positions too. At least `reach` tokens are given as `ahead`.
        `keep` are SQL expressions that may use `pos`; `more` are SQL aggregates over those phrases.
        """
        first, second = (
            expr(f"split_part(match_key, ' ', {place})") for place in (1, 2)
        )
        heads = self.phrases.frame.groupBy(text.stem_hash(first).alias("head")).agg(
            expr("collect_set(size(split(match_key, ' '))) AS lengths"),
            bit_or(when(second == "", -1).otherwise(_prefix_bit(second))).alias(
                "followers"
            ),
            *(expr(f"{aggregate} AS {name}") for name, aggregate in more.items()),
        )
        positions = sentences.selectExpr(
            "*", "posexplode(tokens) AS (pos, token)"
        ).select(
            *map(expr, keep),
            "pos",
            text.stem_hash(text.fold_case("token")).alias("head"),
            expr("get(tokens, pos + 1) AS follower"),
            expr(
                f"slice(tokens, pos + 1, {max(reach, self.phrases.totals['longest'])}) AS ahead"
            ),
        )
        may_follow = (
            col("followers").bitwiseAND(_prefix_bit(text.fold_case("follower"))) != 0
        )
        joined = lookup_join(positions, self.phrases.bounding(heads), "head", how)
        return joined.withColumn("lengths", when(may_follow, col("lengths"))).drop(
            "head", "follower", "followers"
        )

    def match(
        self, starts: DataFrame, how: str = "inner", also: str = "array()"
    ) -> DataFrame:
        """Join the spans of a position's `lengths`, and of those in the SQL array `also`, to the equal phrases."""
        spans = starts.withColumn(
            "n_tokens",
            expr(f"explode(array_union(coalesce(lengths, array()), {also}))"),
        )
        written = expr(
            "if(n_tokens <= size(ahead), array_join(slice(ahead, 1, n_tokens), ' '), NULL)"
        )
        # A key that cannot be null is not computed a second time for the join's null check.
        keyed = spans.withColumn(
            "match_key", coalesce(self.normalize(written), lit(""))
        )
        return lookup_join(keyed, self.phrases, "match_key", how)

    def find(self, sentences: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Find every occurrence of every phrase in the `tokens` of sentences, overlapping ones too."""
        return self.match(self.starts(sentences, keep).where("lengths IS NOT NULL"))


def _prefix_bit(folded_token: Column) -> Column:
    """Pick one of 64 bits by a token's first three letters, which no stem cuts."""
    return call_function("shiftleft", expr("1L"), F.hash(left(folded_token, lit(3))))


def drop_nested_spans(spans: DataFrame) -> DataFrame:
    """Drop every span that lies within a longer span of the same sentence."""
    so_far = Window.partitionBy(*SENTENCE_KEY).orderBy("pos")
    reached = spans.withColumn("_reach", F.max(expr(SPAN_END_SORT_KEY)).over(so_far))
    return reached.where(f"_reach = {SPAN_END_SORT_KEY}").drop("_reach")
