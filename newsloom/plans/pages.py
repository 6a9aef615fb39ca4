"""Queries over raw listing and article pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsloom.jobs import recover, reports
from newsloom.operators import articles, links, sketches
from newsloom.plans import inputs
from newsloom.site_profile import GENERIC_SITE
from newsloom.sources import page_files
from newsloom.sources.batches import publish_table
from newsloom.sources.scratch import output_path
from newsloom.sources.tables import load


def listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract absolute article URLs from each listing poll.

    One row per poll and item `pos`. An item whose second anchor is missing or has no `href` still
    occupies a position but produces no row.
    """
    return links.explode_links(inputs.load_polls(spark, data_dir).distinct()).select(
        "fetch_id", "pos", "listing_url", "url"
    )


def link_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each listed link as stored, fetched only or not yet fetched, and write the fetch list.

    One row per link, with how often and when it appeared in polls and its fetch count. URLs are
    compared without normalization.
    """
    fetches = load(spark, data_dir, "article_pages")
    news = load(spark, data_dir, "news")
    return reports.write_fetch_list(
        inputs.load_polls(spark, data_dir),
        fetches,
        news,
        output_path(spark, "fetch-list"),
    )


def listing_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the links added and removed between consecutive polls of a listing.

    One row per poll that has links. If every link in a poll is new, the polling interval is too
    long and articles may have been missed.
    """
    return links.turnover(inputs.load_polls(spark, data_dir))


def known_url_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify listed links that are definitely new using a saved Bloom filter of stored URLs.

    One row per link. `maybe_stored` is true for every stored URL, with a false positive rate of about
    1 in 250. A fetcher can skip the store lookup when it is false.
    """
    bloom_filter = publish_table(
        sketches.build_url_bloom_filter(load(spark, data_dir, "news")),
        output_path(spark, "url-screen"),
    )
    return sketches.probe_url_bloom_filter(
        links.explode_links(inputs.load_polls(spark, data_dir))
        .select("url")
        .distinct(),
        bloom_filter,
    )


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and body of each fetched article page.

    One row per fetch. The title is null if the page has none, and the body is empty if it has no
    paragraphs.
    """
    return _extract_page_fields(spark, data_dir, "title", "text")


def article_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the publication date of each fetched article page as raw text and as a timestamp.

    One row per fetch. The timestamp is null for relative, misspelled or invalid dates.
    """
    return _extract_page_fields(spark, data_dir, "date_text", "published_at")


def article_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the comment count of each fetched article page as raw text and as a number.

    One row per fetch. A prompt to write the first comment is parsed as 0, and an unparseable
    counter as null.
    """
    return _extract_page_fields(spark, data_dir, "counter_text", "comment_count")


def article_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate each fetch, writing accepted records and rejected pages separately.

    One row per fetch, with all fields that could be parsed. `error` identifies the first missing
    field and is null for an accepted fetch.
    """
    return reports.write_article_records(
        _load_fetches(spark, data_dir), output_path(spark, "records")
    )


def parse_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected pages by site and day.

    Each error type is counted separately, so a site layout change is visible the same day, along
    with the affected field.
    """
    return articles.daily_health(
        articles.validate_fetches(_load_fetches(spark, data_dir))
    )


def article_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the revision history of each article.

    Uses all fetches, whereas ingest keeps only the first. One row per URL and `version`, with the
    period it was online. Changes to the comment count or date do not create a revision.
    """
    return articles.revisions(articles.validate_fetches(_load_fetches(spark, data_dir)))


def layout_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each fetch using layouts inferred from the pages, without configured CSS class names.

    This recovers articles that ingest rejects after a site renames a class. Both the layouts and the
    records are saved, with incomplete records written separately.
    """
    fetches = load(spark, data_dir, "article_pages", spread=True)
    layouts_path = output_path(spark, "layouts")
    records_path = output_path(spark, "recovered")
    recover.learn_layouts(fetches, layouts_path)
    recover.recover_articles(fetches, layouts_path, records_path)
    return recover.load_records(spark, records_path).drop("outcome")


def any_site_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and paragraphs from pages of sites with unknown CSS classes.

    One row per page, with the first `h1` and all `p` elements joined by newlines.
    """
    parsed = articles.with_page_fields(
        load(spark, data_dir, "pages", spread=True), GENERIC_SITE
    )
    return parsed.select("page_id", "title", "text", "n_paragraphs")


def page_files_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the pages as HTML files and read them back.

    One row per file, with the id parsed from the file name. Pages without content are not saved.
    """
    pages_dir = page_files.save_pages(
        load(spark, data_dir, "pages", spread=True), output_path(spark, "pages")
    )
    return page_files.read_pages(spark, pages_dir)


def _load_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "article_pages", spread=True)


def _extract_page_fields(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    return (
        articles.with_page_fields(_load_fetches(spark, data_dir))
        .select("fetch_id", *names)
        .distinct()
    )
