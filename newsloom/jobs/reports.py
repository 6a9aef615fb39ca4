"""Validation jobs that split input rows into usable records and records that need manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame

from newsloom.operators import articles, gazetteer, links
from newsloom.site_profile import DEFAULT_SITE, SiteProfile
from newsloom.sources.batches import publish, publish_table
from newsloom.sources.scratch import materialize


def write_fetch_list(
    polls: DataFrame, fetches: DataFrame, news: DataFrame, path: str
) -> DataFrame:
    """Publish the URLs that still need to be fetched, and return the status of all listed links."""
    status = materialize(links.link_status(polls, fetches, news)).frame
    publish_table(status.where("status = 'to_fetch'").select("url", "first_seen"), path)
    return status


def write_article_records(
    fetches: DataFrame, path: str, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Publish valid records under `outcome=accepted` and rejects with their HTML under `outcome=rejected`; return both."""
    spark = fetches.sparkSession
    validated_fetches = articles.validate_fetches(fetches, site).distinct()
    with publish(spark, path) as output_dir:
        with_outcome = validated_fetches.selectExpr(
            "*", "if(error IS NULL, 'accepted', 'rejected') AS outcome"
        )
        with_outcome.write.partitionBy("outcome").parquet(output_dir)
    return (
        spark.read.schema(validated_fetches.schema)
        .parquet(output_dir)
        .drop("html", "outcome")
    )


def validate_gazetteer(entries: DataFrame, rejects_path: str) -> DataFrame:
    """Publish the invalid gazetteer entries, which can never match, and return the match keys of the valid ones."""
    publish_table(gazetteer.invalid_entries(entries), rejects_path)
    return gazetteer.build_match_keys(entries)
