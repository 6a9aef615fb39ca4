"""Ingest fetched pages into the article store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from newsloom.operators import articles, edits, links, sketches
from newsloom.operators.joins import fits_broadcast, lookup_join, drop_existing_keys
from newsloom.operators.ordering import with_surrogate_ids
from newsloom.site_profile import DEFAULT_SITE, SiteProfile
from newsloom.sources.batches import retried
from newsloom.sources.scratch import SizedFrame, materialize, measure, scratch_scope
from newsloom.sources.store import NewsStore


def ingest_listed_articles(
    store: NewsStore,
    listings: DataFrame,
    fetches: DataFrame,
    site: SiteProfile = DEFAULT_SITE,
) -> None:
    """Ingest the articles linked from listing pages that are not yet in the store."""
    with scratch_scope(store.spark):
        store.index_urls()
        listed_urls = materialize(
            links.explode_links(links.parse_polls(listings, site))
            .select("url")
            .distinct()
        )
        new_links = materialize(
            drop_existing_keys(listed_urls, store.urls_near(listed_urls.frame), "url")
        )
        store_parsed_fetches(store, _parse_linked_fetches(fetches, new_links, site))


def store_parsed_fetches(store: NewsStore, validated_fetches: DataFrame) -> None:
    """Store the first accepted fetch of each new URL as pending, and write rejected fetches to the rejects table.

    Both writes are idempotent, even across concurrent runs. Existing rows are detected by looking up
    the URLs in the index and by reading the rejects within this batch's `fetch_id` range.
    """
    parsed = materialize(
        validated_fetches,
        rejected="count(error)",
        key_bytes="sum(32L + octet_length(url))",
        least="min(fetch_id)",
        greatest="max(fetch_id)",
    )
    if parsed.totals["rejected"]:
        _append_rejects(store, parsed)
    if parsed.rows > parsed.totals["rejected"]:
        _append_new_articles(store, parsed)


def upsert_latest(
    store: NewsStore, fetches: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> None:
    """Upsert the latest valid fetch of each article into the store.

    Only new and changed rows are written, and the URL index stays valid. If an article's text changed,
    its sentences are withdrawn and it is requeued for extraction. Articles are committed last and
    atomically, so a rerun after an interruption detects the same edits.
    """
    with scratch_scope(store.spark):
        store.index_urls()
        latest = articles.latest_versions(
            articles.validate_fetches(fetches, site)
        ).drop("fetched_at")
        _upsert_articles(
            store, materialize(latest.select("*", edits.content_digests()))
        )


@retried
def withdraw_sentences(store: NewsStore, edited: DataFrame) -> None:
    """Soft-delete the sentences of the `edited` articles, matched on `news_id`, by appending them to the withdrawn table."""
    withdrawn_table = store.withdrawn.pinned()
    if store.sentence_rows.batches():
        edited_ids = materialize(
            edited.select("news_id").distinct(), least="min(news_id)"
        )
        if edited_ids.rows:
            recent = store.sentences().where(
                col("news_id") >= edited_ids.totals["least"]
            )
            withdrawn_table.append(
                lookup_join(recent, edited_ids, "news_id", "left_semi")
            )


@retried
def _append_rejects(store: NewsStore, parsed: SizedFrame) -> None:
    table = store.rejects.pinned()
    rejects = parsed.bounding(articles.rejected_fetches(parsed.frame))
    existing = table.read().where(
        col("fetch_id").between(parsed.totals["least"], parsed.totals["greatest"])
    )
    table.append(
        drop_existing_keys(rejects, existing, "fetch_id", parsed.totals["key_bytes"])
    )


@retried
def _append_new_articles(store: NewsStore, parsed: SizedFrame) -> None:
    table = store.articles.pinned()
    first_versions = parsed.bounding(articles.first_versions(parsed.frame))
    new_articles = drop_existing_keys(
        first_versions, store.urls_near(parsed.frame), "url", parsed.totals["key_bytes"]
    )
    table.append(_prepare_new_articles(new_articles, store))


@retried
def _upsert_articles(store: NewsStore, latest: SizedFrame) -> None:
    table = store.articles.pinned()
    existing = store.versions_of(measure(latest.frame.select("url")))
    existing = materialize(
        existing.selectExpr(
            "url", "news_id", "struct(revision, fetch_id, is_analyzed, digests) AS old"
        )
    )
    # Detect changes from keys and digests only, so that the article text is shuffled at most once.
    incoming = measure(latest.frame.select("url", "fetch_id", "digests"))
    is_changed = "NOT (old.fetch_id <=> fetch_id AND old.digests <=> digests)"
    changed = lookup_join(existing.frame, incoming, "url").where(is_changed)
    withdraw_sentences(store, changed.where("NOT old.digests.text <=> digests.text"))
    is_analyzed_expr = (
        "if(old.digests.text <=> digests.text, old.is_analyzed, false) AS is_analyzed"
    )
    updates = changed.selectExpr(
        "url", "news_id", "old.revision + 1 AS revision", is_analyzed_expr
    )
    inserts = _prepare_new_articles(
        drop_existing_keys(incoming, existing.frame, "url").select("url"), store
    )
    table.revise(
        lookup_join(
            latest.frame,
            materialize(updates.unionByName(inserts, allowMissingColumns=True)),
            "url",
        )
    )


def _parse_linked_fetches(
    fetches: DataFrame, new_links: SizedFrame, site: SiteProfile
) -> DataFrame:
    """Parse the fetches of the given links map-side, so that the HTML of accepted pages is never shuffled.

    If the links are too large to broadcast, prefilter with a bounded-size sketch and join only the parsed records.
    """
    if fits_broadcast(new_links):
        return articles.validate_fetches(
            lookup_join(fetches, new_links, "url", "left_semi"), site
        )
    parsed = materialize(
        articles.validate_fetches(sketches.prefilter_by_urls(fetches, new_links), site)
    )
    return lookup_join(parsed.frame, new_links, "url", "left_semi")


def _prepare_new_articles(records: DataFrame, store: NewsStore) -> DataFrame:
    return with_surrogate_ids(
        records, "news_id", ["url"], store.greatest_news_id()
    ).withColumn("is_analyzed", lit(False))
