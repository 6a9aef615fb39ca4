"""JSON Lines export of the article store, partitioned by month, for exchange with document databases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from newsloom.functions.common import format_month
from newsloom.sources import schemas
from newsloom.sources.batches import publish, get_published_path

# Spark's default format would truncate timestamps to milliseconds.
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def export_news(news_df: DataFrame, path: str) -> None:
    """Write the articles, replacing the previous export. There is no shuffle, so large months cause no skew."""
    documents_df = news_df.select(
        *StructType.fromDDL(schemas.NEWS_SCHEMA).names,
        format_month("published_at").alias("month"),
    )
    with publish(news_df.sparkSession, path) as folder:
        documents_df.write.partitionBy("month").options(**_JSON_OPTIONS).json(
            folder, ignoreNullFields=False
        )


def read_news_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest export, including `month`. A malformed record fails the job and is quoted in the error."""
    reader = spark.read.schema(f"{schemas.NEWS_SCHEMA}, month string").options(
        **_JSON_OPTIONS
    )
    return reader.json(get_published_path(spark, path), mode="FAILFAST")
