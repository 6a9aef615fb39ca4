"""Streaming jobs that queue URLs for the fetcher and measure its lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, expr

from newsloom.functions.common import seconds_between
from newsloom.operators import articles, links
from newsloom.operators.joins import lookup_join, drop_existing_keys
from newsloom.operators.ordering import first_per_group
from newsloom.site_profile import DEFAULT_SITE, SiteProfile
from newsloom.sources.scratch import materialize
from newsloom.streaming.base import StreamJob

_MIN_TIMESTAMP_SQL = "TIMESTAMP_NTZ '0000-01-01 00:00:00'"


class NewLinksStream(StreamJob):
    """Append each link to the fetch queue once, when it is first seen, unless it is already in `news`.

    The URLs in `news` are indexed once, during the first micro-batch.
    """

    name = "new_links"
    inputs = ("listing_pages",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        news: DataFrame,
        site: SiteProfile = DEFAULT_SITE,
    ) -> None:
        super().__init__(spark, folder)
        self.news = news
        self.site = site
        self.stored = self.own_url_table(f"{folder}/stored", "url string")
        queue_schema = "url string, fetch_id bigint, pos int, fetched_at timestamp_ntz"
        self.queue = self.own_url_table(f"{folder}/queue", queue_schema)

    def prepare(self, listings_df: DataFrame) -> DataFrame:
        return links.parse_polls(listings_df, self.site)

    def process(self, batch_df: DataFrame, tag: str) -> None:
        self.stored.append(self.news, "news")
        first_seen = materialize(links.first_seen_links(batch_df))
        known_urls_df = self.stored.near(first_seen.frame).union(
            self.queue.near(first_seen.frame).select("url")
        )
        self.queue.append(drop_existing_keys(first_seen, known_urls_df, "url"), tag)

    def result(self) -> DataFrame:
        """Return the fetch queue."""
        return self.queue.read()


class UrlIndexStream(StreamJob):
    """Determine which links in each poll still need fetching, using a persistent index of stored URLs.

    URLs in `news` count as stored from the start, and all others from their first accepted fetch. A link
    is known if it was stored before the poll. Both inputs must be delivered together, in event-time order.
    """

    name = "url_index"
    inputs = ("listing_pages", "article_pages")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        index_path: str,
        news: DataFrame,
        site: SiteProfile = DEFAULT_SITE,
    ) -> None:
        super().__init__(spark, folder)
        self.news = news
        self.site = site
        self.index = self.own_url_table(
            index_path, "url string, stored_at timestamp_ntz"
        )
        self.fetch_lists = self.own_table(
            "fetch_lists",
            "fetch_id bigint, fetched_at timestamp_ntz, n_known int, to_fetch array<string>",
            fold=lambda df: first_per_group(df, ["fetch_id"], [desc("n_known")]),
        )

    def prepare(self, listings_df: DataFrame, fetches_df: DataFrame) -> DataFrame:
        polls_df = links.parse_polls(listings_df, self.site)
        polls_df = polls_df.selectExpr(
            "fetch_id", "fetched_at", "array_distinct(array_compact(links)) AS links"
        )
        pages_df = articles.accepted_fetches(
            articles.validate_fetches(fetches_df, self.site)
        ).select("url", "fetched_at")
        return polls_df.unionByName(pages_df, allowMissingColumns=True)

    def process(self, batch_df: DataFrame, tag: str) -> None:
        self.index.append(
            self.news.selectExpr(
                "url", f"{_MIN_TIMESTAMP_SQL} AS stored_at"
            ).distinct(),
            "news",
        )
        incoming = batch_df.groupBy("fetch_id", "links", "url").agg(
            F.min("fetched_at").alias("fetched_at")
        )
        incoming = materialize(incoming, pages="count(url)")
        pages_df = incoming.frame.where("url IS NOT NULL").selectExpr(
            "url", "fetched_at AS stored_at"
        )
        polls_df = incoming.frame.where("url IS NULL")
        links_df = polls_df.selectExpr(
            "fetch_id", "fetched_at", "posexplode_outer(links) AS (pos, url)"
        )

        lookup_urls = incoming.bounding(
            links_df.select("url").union(pages_df.select("url")).distinct()
        )
        indexed_df = lookup_join(
            self.index.near(lookup_urls.frame), lookup_urls, "url", "left_semi"
        )
        stored_times_df = indexed_df.selectExpr("*", "false AS is_new").union(
            pages_df.selectExpr("*", "true")
        )
        first_stored = materialize(
            first_per_group(stored_times_df, ["url"], ["stored_at", "is_new"])
        )

        flagged_df = lookup_join(links_df, first_stored, "url", "left").selectExpr(
            "*", "(stored_at < fetched_at) <=> true AS known"
        )
        to_fetch_sql = "sort_array(collect_list(if(known OR url IS NULL, NULL, struct(pos, url)))).url AS to_fetch"
        fetch_lists_df = flagged_df.groupBy("fetch_id", "fetched_at").agg(
            expr("int(count_if(known)) AS n_known"), expr(to_fetch_sql)
        )
        self.fetch_lists.append(fetch_lists_df, tag)
        if incoming.totals["pages"]:
            self.index.append(first_stored.frame.where("is_new"), tag)

    def result(self) -> DataFrame:
        """Return each poll's count of known links and its remaining links in listing order."""
        return self.fetch_lists.read()


class FetchLagStream(StreamJob):
    """Match each listed link to the first fetch of its page within `within_minutes` of its first-seen time.

    Either stream may be ahead of the other, and a late poll can move a link's first-seen time earlier.
    Fetch times are therefore logged, and each micro-batch recomputes the matches for its URLs.
    """

    name = "fetch_lag"
    inputs = ("listing_pages", "article_pages")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        site: SiteProfile = DEFAULT_SITE,
        within_minutes: int = 60,
    ) -> None:
        super().__init__(spark, folder)
        self.site = site
        self.within = f"INTERVAL {within_minutes} MINUTES"
        # An event with a null fetch_id records that the link appeared in a listing.
        self.events = self.own_url_table(
            f"{folder}/events",
            "url string, happened_at timestamp_ntz, fetch_id bigint",
            _deduplicate_events,
        )
        self.matches = self.own_table(
            "matches",
            "url string, first_seen timestamp_ntz, page_fetch_id bigint, fetched_at timestamp_ntz",
            _select_earliest_matches,
        )

    def prepare(self, listings_df: DataFrame, fetches_df: DataFrame) -> DataFrame:
        listing_events_df = links.explode_links(
            links.parse_polls(listings_df, self.site)
        ).selectExpr("url", "fetched_at", "NULL")
        return (
            fetches_df.where("html IS NOT NULL")
            .selectExpr("url", "fetched_at AS happened_at", "fetch_id")
            .union(listing_events_df)
        )

    def process(self, batch_df: DataFrame, tag: str) -> None:
        incoming = materialize(_deduplicate_events(batch_df))
        affected_urls = incoming.bounding(incoming.frame.select("url").distinct())
        logged_df = lookup_join(
            self.events.near(affected_urls.frame), affected_urls, "url", "left_semi"
        )
        history_df = logged_df.unionByName(incoming.frame)
        listing_events_df = history_df.where("fetch_id IS NULL")
        first_seen = materialize(
            listing_events_df.groupBy("url").agg(
                F.min("happened_at").alias("first_seen")
            )
        )

        in_window_df = (
            lookup_join(history_df.where("fetch_id IS NOT NULL"), first_seen, "url")
            .where(f"happened_at BETWEEN first_seen AND first_seen + {self.within}")
            .withColumnsRenamed(
                {"fetch_id": "page_fetch_id", "happened_at": "fetched_at"}
            )
        )
        self.matches.append(
            _select_earliest_matches(
                in_window_df.unionByName(first_seen.frame, allowMissingColumns=True)
            ),
            tag,
        )
        # first_seen can only move earlier, so events past the end of the window can never match.
        retention_filter = (
            f"first_seen IS NULL OR happened_at <= first_seen + {self.within}"
        )
        self.events.append(
            lookup_join(incoming.frame, first_seen, "url", "left").where(
                retention_filter
            ),
            tag,
        )

    def result(self) -> DataFrame:
        """Return each link's first-seen time with its matching fetch and lag, both null if unmatched."""
        lag = seconds_between(col("first_seen"), col("fetched_at"))
        return self.matches.read().select(
            "url", "first_seen", "page_fetch_id", lag.alias("lag_seconds")
        )


def _deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep one row per fetch and only the earliest listing event per URL."""
    return events.groupBy("url", "fetch_id").agg(
        F.min("happened_at").alias("happened_at")
    )


def _select_earliest_matches(matches: DataFrame) -> DataFrame:
    """Return the earliest row per URL, which is current because updates only move `first_seen` or the match earlier."""
    return first_per_group(
        matches, ["url"], ["first_seen", asc_nulls_last("fetched_at"), "page_fetch_id"]
    )
