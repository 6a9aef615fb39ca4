"""Build the person-place co-occurrence graph and group articles into story threads."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, to_date

from newsloom.operators import coverage, graph
from newsloom.operators.coverage import ENTITY_KEY
from newsloom.operators.joins import lookup_join
from newsloom.operators.ordering import with_sessions
from newsloom.operators.phrases import PhraseIndex
from newsloom.sources.scratch import SizedFrame, materialize

PAIR_KEY = ["person", "place"]


@dataclass(frozen=True)
class EntityNetwork:
    """A bipartite graph of persons and places, with edges weighted by sentence co-occurrence count.

    A node ID is the 64-bit hash of the entity's kind and name. Each edge also stores its source entity.
    """

    named_links: SizedFrame

    @classmethod
    def of(cls, news: DataFrame, index: PhraseIndex) -> EntityNetwork:
        """Build the network from all articles."""
        pairs = (
            coverage.sentence_cooccurrences(news, index)
            .groupBy(*PAIR_KEY)
            .agg(expr("double(count(*)) AS weight"))
        )
        with_node_ids = pairs.selectExpr(
            "*",
            "xxhash64('person', person) AS one",
            "xxhash64('place', place) AS other",
        )
        edges_expr = "stack(2, 'person', person, one, other, 'place', place, other, one) AS (kind, entity, src, dst)"
        return cls(materialize(with_node_ids.selectExpr(edges_expr, "weight")))

    def influence(self) -> DataFrame:
        """Return each entity's `degree` and PageRank `score`."""
        return self._named(graph.pagerank(self._links())).select(
            *ENTITY_KEY, "degree", "score"
        )

    def communities(self) -> DataFrame:
        """Return each entity's `community` and the size of that community."""
        members = materialize(
            self._named(graph.communities(self._links())).selectExpr(
                *ENTITY_KEY, "label AS community"
            )
        )
        sizes = members.frame.groupBy("community").agg(
            expr("count(*) AS community_size")
        )
        with_sizes = lookup_join(members.frame, members.bounding(sizes), "community")
        return with_sizes.select(*ENTITY_KEY, "community", "community_size")

    def _links(self) -> SizedFrame:
        return self.named_links.bounding(
            self.named_links.frame.select("src", "dst", "weight")
        )

    def _named(self, node_results: DataFrame) -> DataFrame:
        node_names = self.named_links.frame.selectExpr(
            "src AS node", *ENTITY_KEY
        ).distinct()
        return lookup_join(node_results, self.named_links.bounding(node_names), "node")


def story_threads(news: DataFrame, index: PhraseIndex, gap_days: int = 3) -> DataFrame:
    """Group articles into threads by linking those that share a person-place pair within `gap_days` days.

    A pair's articles on the same day always share a thread, so days are sessionized rather than articles,
    and each article gets one edge per pair. Even a pair that appears in a third of all articles adds no extra cost.
    """
    cooccurrences = materialize(
        coverage.sentence_cooccurrences(news.where("published_at IS NOT NULL"), index)
        .distinct()
        .withColumn("day", to_date("published_at"))
    )
    pair_days = cooccurrences.frame.groupBy(*PAIR_KEY, "day").agg(
        expr("min(published_at) AS first_at"),
        expr("max(published_at) AS last_at"),
        expr("min(news_id) AS oldest"),
    )
    sessions = with_sessions(
        pair_days, PAIR_KEY, "first_at", "last_at", 24 * gap_days
    ).selectExpr(
        *PAIR_KEY,
        "day",
        "min(oldest) OVER (PARTITION BY person, place, session) AS dst",
    )
    edges = lookup_join(
        cooccurrences.frame, cooccurrences.bounding(sessions), [*PAIR_KEY, "day"]
    ).where("news_id != dst")
    symmetric_edges = materialize(
        graph.symmetrize_edges(edges.selectExpr("news_id AS src", "dst", "1 AS weight"))
    )

    components = materialize(
        graph.connected_components(symmetric_edges).withColumnRenamed("node", "news_id")
    )
    threads = components.frame.groupBy("label").agg(
        expr("min(news_id) AS thread_id"), expr("count(*) AS thread_size")
    )
    article_threads = components.bounding(
        lookup_join(components.frame, components.bounding(threads), "label").drop(
            "label"
        )
    )
    return lookup_join(
        news.select("news_id"), article_threads, "news_id", "left"
    ).selectExpr(
        "news_id",
        "coalesce(thread_id, news_id) AS thread_id",
        "coalesce(thread_size, 1) AS thread_size",
    )
