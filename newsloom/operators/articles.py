"""Parse fetched pages into article records, and derive fetch health metrics and revision history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    desc,
    expr,
    size,
    struct,
    to_date,
)

from newsloom.functions import fields, markup
from newsloom.functions.common import evaluate_once
from newsloom.operators.ordering import BlockedWindow, first_per_group
from newsloom.site_profile import DEFAULT_SITE, SiteProfile

CONTENT_COLUMNS = ["title", "published_at", "text", "comment_count"]

# Maps each rejection reason to the column that triggers it when null. The first match is reported.
REQUIRED_COLUMN_BY_ERROR = {
    "no_html": "html",
    "no_title": "title",
    "bad_date": "published_at",
    "bad_comments": "comment_count",
}


def with_page_fields(pages: DataFrame, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Parse `html` into title, text, n_paragraphs, date_text, published_at, counter_text and comment_count.

    Missing or unparseable fields are null, so a malformed page never raises. Only the fields that are
    selected downstream are computed.
    """
    extracted = pages.select(
        "*", evaluate_once(_markup=markup.strip_hidden_markup("html"))
    ).withColumns(
        {
            "title": markup.extract_first_text("_markup", site.title),
            "_paragraphs": markup.extract_all_texts("_markup", site.paragraph),
            "date_text": markup.extract_first_text("_markup", site.date),
            "counter_text": markup.extract_first_text("_markup", site.comments),
        }
    )
    comment_count = fields.parse_counter(
        col("counter_text"), site.no_comments_label, site.counter_wrappers
    )
    return extracted.withColumns(
        {
            "text": array_join("_paragraphs", site.paragraph_separator),
            "n_paragraphs": size("_paragraphs"),
            "published_at": fields.written_time(col("date_text"), site.months),
            "comment_count": comment_count,
        }
    ).drop("_markup", "_paragraphs")


def validate_fetches(fetches: DataFrame, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Parse fetches and add an `error` column, which is null for accepted fetches.

    Only rejected fetches keep their `html`, for the quarantine. Duplicate rows are retained: they
    are rare, and deduplicating parsed records is cheaper than shuffling raw pages.
    """
    error = expr(
        "CASE "
        + " ".join(
            f"WHEN {column} IS NULL THEN '{name}'"
            for name, column in REQUIRED_COLUMN_BY_ERROR.items()
        )
        + " END"
    )
    parsed = evaluate_once(**{name: col(name) for name in CONTENT_COLUMNS}, error=error)
    validated = with_page_fields(fetches, site).select(
        "fetch_id", "url", "fetched_at", parsed, "html"
    )
    return validated.withColumn("html", expr("if(error IS NULL, NULL, html)"))


def accepted_fetches(validated: DataFrame) -> DataFrame:
    """Return the fetches that passed validation."""
    return validated.where("error IS NULL").select(
        "fetch_id", "url", "fetched_at", *CONTENT_COLUMNS
    )


def rejected_fetches(validated: DataFrame) -> DataFrame:
    """Return the deduplicated rejected fetches, with their HTML and error."""
    return (
        validated.where("error IS NOT NULL")
        .select("fetch_id", "url", "fetched_at", "html", "error")
        .distinct()
    )


def first_versions(validated: DataFrame) -> DataFrame:
    """Return the first accepted fetch per URL in arrival order, so a rejected fetch never masks a valid one."""
    return first_per_group(accepted_fetches(validated), ["url"], ["fetch_id"])


def latest_versions(validated: DataFrame) -> DataFrame:
    """Return the latest accepted fetch per URL by fetch time."""
    return first_per_group(
        accepted_fetches(validated), ["url"], [desc("fetched_at"), desc("fetch_id")]
    )


def daily_health(validated: DataFrame) -> DataFrame:
    """Count accepted and rejected fetches by host and day. A spike in rejects indicates a page layout change."""
    outcomes = validated.select(
        "fetch_id",
        fields.extract_host("url").alias("host"),
        to_date("fetched_at").alias("day"),
        "error",
        expr("text = '' AS is_empty"),
    ).distinct()
    return outcomes.groupBy("host", "day").agg(
        expr("count(*) AS fetches"),
        expr("count_if(error IS NULL) AS accepted"),
        *(
            expr(f"count_if(error = '{name}') AS {name}")
            for name in REQUIRED_COLUMN_BY_ERROR
        ),
        expr("count_if(error IS NULL AND is_empty) AS empty_body"),
        expr("count(error) / count(*) AS reject_rate"),
    )


def revisions(validated: DataFrame) -> DataFrame:
    """Build each article's revision history (SCD type 2), with a new version whenever the title or text changes.

    Bodies are compared by SHA-256 digest to avoid shuffling them. `BlockedWindow` handles skew by
    spreading a frequently refetched live article over many tasks.
    """
    fetches = accepted_fetches(validated).selectExpr(
        "url",
        "fetched_at",
        "fetch_id",
        "title",
        "unhex(sha2(text, 256)) AS digest",
        "comment_count",
    )
    content = struct("title", "digest")
    versioned = (
        BlockedWindow.of(fetches.distinct(), "url", ["fetched_at", "fetch_id"])
        .with_previous("previous", content)
        .with_running_sum("version", (~content.eqNullSafe(col("previous"))).cast("int"))
    )
    # Each fetch also emits its timestamp for the previous version, whose valid_to is the earliest of these.
    version_events = versioned.rows.selectExpr(
        "url",
        """stack(2, int(version), title, fetched_at, comment_count, NULL,
                    int(version - 1), NULL, NULL, NULL, fetched_at)
           AS (version, title, fetched_at, comment_count, replaced_at)""",
    )
    return (
        version_events.where("version > 0")
        .groupBy("url", "version")
        .agg(
            F.max("title").alias("title"),
            F.min("fetched_at").alias("valid_from"),
            F.min("replaced_at").alias("valid_to"),
            count("fetched_at").alias("fetches"),
            F.max("comment_count").alias("max_comments"),
        )
    )
