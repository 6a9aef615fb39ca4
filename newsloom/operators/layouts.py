"""Infer each site's title, body, date and comment count selectors from fetched pages, regardless of class names.

Each article-like page votes based on its content: for the element that parses as a date, the one that
parses as a comment count, the class with the most text, and the last heading before that text. A selector
(a tag with one class) is accepted for a field if it wins on most of the pages that contain it. A host may
have several selectors per field, and each page is parsed with the highest-ranked one it contains.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    expr,
    flatten,
    length,
    regexp_extract,
    transform,
    when,
)

from newsloom.functions import fields, markup
from newsloom.functions.common import let, evaluate_once, record
from newsloom.functions.markup import RowSelector
from newsloom.operators import articles
from newsloom.operators.joins import lookup_join
from newsloom.site_profile import DEFAULT_SITE, SiteProfile
from newsloom.sources.scratch import materialize, measure

# The fields to extract, named as in `SiteProfile`.
FIELDS = ("title", "paragraph", "date", "comments")

LAYOUT_SCHEMA = "host string, field string, selector string, votes bigint, pages bigint"

# Smoothing prior: a selector's win rate across all hosts has the weight of this many pages from one host.
_POOLED_PAGES = 3


def learn(fetches: DataFrame, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Return the accepted `tag.class` selectors for each host and field; see `LAYOUT_SCHEMA`.

    `pages` counts the host's articles that contain the selector, and `votes` those on which it won. Only
    the month names and the comment counter's wording are used from the site profile.
    """
    pages = fetches.select(
        fields.extract_host("url").alias("host"),
        evaluate_once(_markup=markup.strip_hidden_markup("html")),
    )
    summaries = pages.select(
        "host",
        evaluate_once(
            found=_summarize_selectors(
                markup.extract_elements_with_class("_markup"), site
            )
        ),
    )
    article_pages = summaries.select(
        "*",
        evaluate_once(
            body=expr("array_max(filter(found, one -> one.level IS NULL).size)")
        ),
    )
    article_pages = article_pages.where(
        "body > 0 AND exists(found, one -> one.is_date)"
    )

    body_position_sql = (
        "array_min(filter(found, one -> one.size = body AND one.level IS NULL).place)"
    )
    headings_sql = "filter(found, one -> one.level > 0 AND one.place < body_at)"
    counters_sql = "filter(found, one -> one.counter_merit > 0)"
    positions = article_pages.select(
        "*", evaluate_once(body_at=expr(body_position_sql))
    ).select(
        "*",
        evaluate_once(
            title_at=expr(
                f"array_max(transform({headings_sql}, one -> array(-one.level, one.place)))[1]"
            ),
            date_at=expr("array_min(filter(found, one -> one.is_date).place)"),
            counter_at=expr(
                f"array_min(transform({counters_sql}, one -> array(-one.counter_merit, one.place)))[1]"
            ),
        ),
    )
    vote_predicates = [
        "place = title_at",
        "size = body AND level IS NULL",
        "place = date_at",
        "place = counter_at",
    ]
    by_selector = positions.selectExpr("*", "inline(found)").groupBy("host", "selector")
    vote_aggs = (
        expr(f"count_if({predicate}) AS {field}")
        for field, predicate in zip(FIELDS, vote_predicates)
    )
    vote_counts = by_selector.agg(expr("count(*) AS pages"), *vote_aggs)
    vote_counts = materialize(
        vote_counts.unpivot(
            ["host", "selector", "pages"], list(FIELDS), "field", "votes"
        )
    )
    global_win_rates = vote_counts.frame.groupBy("selector", "field").agg(
        expr("sum(votes) / sum(pages) AS share")
    )
    with_prior = lookup_join(
        vote_counts.frame, vote_counts.bounding(global_win_rates), ["selector", "field"]
    )
    accepted = with_prior.where(
        f"2 * (votes + {_POOLED_PAGES} * share) > pages + {_POOLED_PAGES}"
    )
    return accepted.select("host", "field", "selector", "votes", "pages")


def parse_pages(
    fetches: DataFrame, layouts: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Parse each distinct fetch with its host's layouts: fetch_id, url, title, text, published_at and comment_count.

    Missing fields are null, except for `text`, which is empty. All layouts are applied in a single scan.
    """
    collect_exprs = (
        f"collect_list(if(field = '{field}', struct(-votes, selector), NULL))"
        for field in FIELDS
    )
    ranked_exprs = (
        f"sort_array({collect_expr}).selector" for collect_expr in collect_exprs
    )
    host_selectors = measure(
        layouts.groupBy("host").agg(expr(f"array({', '.join(ranked_exprs)}) AS ranked"))
    )
    pages = lookup_join(
        fetches.withColumn("host", fields.extract_host("url")),
        host_selectors,
        "host",
        "left",
    )
    with_visible_markup = pages.select(
        "*", evaluate_once(_visible=markup.strip_hidden_markup("html"))
    )
    with_page_selectors = with_visible_markup.select(
        "*", evaluate_once(present=markup.extract_selectors("_visible"))
    )
    best_selectors = {
        f"_{field}": expr(f"get(array_intersect(ranked[{i}], present), 0)")
        for i, field in enumerate(FIELDS)
    }
    with_best_selectors = with_page_selectors.select(
        "fetch_id", "url", "html", evaluate_once(**best_selectors)
    )
    parsed = articles.with_page_fields(
        with_best_selectors,
        replace(site, **{field: RowSelector(f"_{field}") for field in FIELDS}),
    )
    return parsed.select(
        "fetch_id", "url", "title", "text", "published_at", "comment_count"
    ).distinct()


def _summarize_selectors(elements: Column, site: SiteProfile) -> Column:
    """Summarize each selector on a page: features of its first element, heading `level` and total text `size`."""

    def summarize_page(all_elements: Column) -> Column:
        def summarize_selector(selector: Column) -> Column:
            def summarize_matches(matches: Column) -> Column:
                first_match = matches[0]
                comment_count = fields.parse_counter(
                    first_match["text"], site.no_comments_label, site.counter_wrappers
                )
                return record(
                    selector=selector,
                    place=first_match["place"],
                    size=length(array_join(matches["text"], "")),
                    level=regexp_extract(selector, r"^h([1-6])\.", 1).try_cast("int"),
                    is_date=fields.written_time(
                        first_match["text"], site.months
                    ).isNotNull(),
                    # A counter that uses the site's wording is a stronger signal than a bare number.
                    counter_merit=when(
                        comment_count.isNotNull(),
                        1 + first_match["text"].rlike(r"\p{L}").cast("int"),
                    ),
                )

            return let(
                F.filter(
                    all_elements,
                    lambda element: array_contains(element["selectors"], selector),
                ),
                summarize_matches,
            )

        return transform(
            array_distinct(flatten(all_elements["selectors"])), summarize_selector
        )

    return let(elements, summarize_page)
