"""Change detection: derive inserts and updates to stored articles from a series of refetches.

Contents are compared by digest, so a body is shuffled only if it is written. `BlockedWindow` handles
skew by spreading a frequently refetched live article over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from newsloom.operators.joins import lookup_join
from newsloom.operators.ordering import BlockedWindow, with_surrogate_ids
from newsloom.sources.scratch import SizedFrame, materialize

DIGESTS_SCHEMA = "digests struct<text: binary, others: binary>"


def content_digests() -> Column:
    """Return one digest of the text and one of the title, date and comment count. Null differs from every value."""
    metadata_sql = "to_json(array(title, string(published_at), string(comment_count)))"
    text_sql, metadata_sql = (
        f"unhex(left(sha2({value}, 256), 32))" for value in ("text", metadata_sql)
    )
    return expr(
        f"named_struct('text', {text_sql}, 'others', {metadata_sql}) AS digests"
    )


def drop_stale_fetches(fetches: DataFrame, watermarks: SizedFrame) -> DataFrame:
    """Deduplicate fetches and drop those that arrived after a newer fetch of the same URL.

    `watermarks` holds each URL's `newest` (fetched_at, fetch_id) from earlier batches. Each remaining fetch gets
    a 1-based `step`, the `previous` digests, and `rewrites`, the number of text changes since the first step.
    """
    deduplicated = fetches.select(
        "url", "fetch_id", "fetched_at", content_digests()
    ).distinct()
    new_fetches = lookup_join(deduplicated, watermarks, "url", "left").where(
        "newest IS NULL OR struct(fetched_at, fetch_id) > newest"
    )
    by_arrival = BlockedWindow.of(new_fetches.drop("newest"), "url", ["fetch_id"])
    in_order = by_arrival.with_running_max("newest", col("fetched_at")).where(
        "fetched_at = newest"
    )
    sequenced = (
        in_order.with_previous("previous", col("digests"))
        .with_running_sum("step", lit(1))
        .stored()
    )
    return sequenced.with_running_sum(
        "rewrites", expr("int(step > 1 AND previous.text != digests.text)")
    ).rows


def changes(fetches: DataFrame, existing: DataFrame, id_floor: int) -> DataFrame:
    """Derive upserts to the `existing` articles from `drop_stale_fetches` output: news_id, fetch_id, revision, is_analyzed.

    A new URL is inserted as revision 0 with an ID above `id_floor`. Every existing row of a URL is updated
    by each step that differs from the row's content at that point. A text change resets `is_analyzed` and
    is flagged as `is_rewrite`.
    """
    first_fetches = materialize(
        fetches.where("step = 1").selectExpr("url", "digests AS first")
    )
    matched = lookup_join(existing, first_fetches, "url")
    inserts = with_surrogate_ids(
        first_fetches.frame.join(existing, "url", "left_anti"),
        "news_id",
        ["url"],
        id_floor,
    )
    targets = matched.unionByName(inserts, allowMissingColumns=True).selectExpr(
        "url",
        "news_id",
        "coalesce(revision, -1) AS revision",
        "NOT digests <=> first AS first_differs",
        "NOT digests.text <=> first.text AS first_rewrites",
        "is_analyzed",
    )
    candidate_changes = lookup_join(
        fetches.where("NOT digests <=> previous"), materialize(targets), "url"
    )
    return candidate_changes.where("step > 1 OR first_differs").selectExpr(
        "news_id",
        "fetch_id",
        "revision + step AS revision",
        "if(first_rewrites OR rewrites > 0, false, is_analyzed) AS is_analyzed",
        "revision >= 0 AND (first_rewrites OR rewrites > 0) AS is_rewrite",
    )
