"""Extract article links from listing page polls and track their fetch status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    posexplode,
    struct,
    transform,
)

from newsloom.functions import fields, markup
from newsloom.functions.common import evaluate_once, seconds_between
from newsloom.operators.ordering import BlockedWindow, first_per_group
from newsloom.site_profile import DEFAULT_SITE, SiteProfile


def parse_polls(listings: DataFrame, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Parse each poll into a `links` array: one absolute URL per item, or null for an item without a link."""
    pages = listings.withColumn("_markup", markup.strip_hidden_markup("html"))
    hrefs = markup.extract_hrefs("_markup", site.item, site.article_anchor)
    links = transform(
        hrefs, lambda href: fields.resolve_url(href, col("url"), site.listing_path)
    )
    return pages.select(
        "fetch_id",
        col("url").alias("listing_url"),
        "fetched_at",
        evaluate_once(links=links),
    )


def explode_links(polls: DataFrame) -> DataFrame:
    """Return one row per non-null link in each poll, with its position in the listing."""
    items = polls.select(
        "fetch_id", "listing_url", "fetched_at", posexplode("links").alias("pos", "url")
    )
    return items.where("url IS NOT NULL")


def first_seen_links(polls: DataFrame) -> DataFrame:
    """Deduplicate links by URL, keeping the poll and position where each first appeared."""
    links = explode_links(polls).select("url", "fetch_id", "pos", "fetched_at")
    return first_per_group(links, ["url"], ["fetch_id", "pos"])


def link_status(polls: DataFrame, fetches: DataFrame, news: DataFrame) -> DataFrame:
    """Return the status of every listed link: `stored`, `fetched` (but not stored) or `to_fetch`.

    The three tables are unioned and aggregated instead of joined, so a pinned link does not cause join skew.
    """
    events = (
        explode_links(polls.distinct())
        .selectExpr(
            "url", "fetched_at AS seen_at", "false AS fetched", "false AS stored"
        )
        .union(
            fetches.select("url", "fetch_id")
            .distinct()
            .selectExpr("url", "NULL", "true", "false")
        )
        .union(news.selectExpr("url", "NULL", "false", "true"))
    )
    return (
        events.groupBy("url")
        .agg(
            expr(
                "if(max(stored), 'stored', if(max(fetched), 'fetched', 'to_fetch')) AS status"
            ),
            count("seen_at").alias("sightings"),
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
            count_if("fetched").alias("fetches"),
        )
        .where("sightings > 0")
    )


def turnover(polls: DataFrame) -> DataFrame:
    """Count the links added and removed between consecutive non-empty polls of the same listing.

    If all of a poll's links are new, articles may have been missed between the two polls.
    """
    non_empty_polls = polls.withColumn(
        "links", expr("array_distinct(array_compact(links))")
    ).where("size(links) > 0")
    window = BlockedWindow.of(
        non_empty_polls.distinct(), "listing_url", ["fetched_at", "fetch_id"]
    )
    return window.with_previous("previous", struct("fetched_at", "links")).rows.select(
        "fetch_id",
        "listing_url",
        expr("size(links) AS n_links"),
        expr("size(array_except(links, coalesce(previous.links, array()))) AS n_new"),
        expr("size(array_except(coalesce(previous.links, array()), links)) AS n_gone"),
        seconds_between(col("previous.fetched_at"), col("fetched_at")).alias(
            "gap_seconds"
        ),
    )
