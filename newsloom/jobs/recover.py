"""Recover articles that ingestion rejected because the page layout changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsloom.operators import layouts
from newsloom.site_profile import DEFAULT_SITE, SiteProfile
from newsloom.sources.batches import publish, publish_table, get_published_path

RECORDS_SCHEMA = "fetch_id bigint, url string, title string, text string, published_at timestamp_ntz, comment_count int"


def learn_layouts(
    fetches: DataFrame, path: str, site: SiteProfile = DEFAULT_SITE
) -> None:
    """Infer each host's layouts from its pages and publish them as a table."""
    publish_table(layouts.learn(fetches, site), path)


def recover_articles(
    fetches: DataFrame,
    layouts_path: str,
    output_path: str,
    site: SiteProfile = DEFAULT_SITE,
) -> None:
    """Parse pages with the published layouts and publish the records, partitioned by `outcome`.

    Records missing a title, date or comment count go to the `incomplete` partition.
    """
    spark = fetches.sparkSession
    learned_layouts = spark.read.schema(layouts.LAYOUT_SCHEMA).parquet(
        get_published_path(spark, layouts_path)
    )
    outcome_expr = "if(title IS NULL OR published_at IS NULL OR comment_count IS NULL, 'incomplete', 'recovered') AS outcome"
    with publish(spark, output_path) as output_dir:
        layouts.parse_pages(fetches, learned_layouts, site).selectExpr(
            "*", outcome_expr
        ).write.partitionBy("outcome").parquet(output_dir)


def load_records(spark: SparkSession, output_path: str) -> DataFrame:
    """Load the published records with their `outcome`: `recovered` or `incomplete`."""
    return spark.read.schema(f"{RECORDS_SCHEMA}, outcome string").parquet(
        get_published_path(spark, output_path)
    )
