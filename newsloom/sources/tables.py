"""Read input tables with their declared schemas."""

from __future__ import annotations

import math
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from newsloom.sources import files, schemas

UNIQUE_KEYS = {
    "pages": "page_id",
    "news": "news_id",
    "mention_sentences": "sentence_id",
    "tone_examples": "example_id",
    "imported_vectors": "word",
    "opinions": "opinion_id",
}

# Spark does not create input splits smaller than this.
MIN_SPLIT_BYTES = 4 << 20


def read_table(
    spark: SparkSession, path: str, table_name: str, spread: bool = False
) -> DataFrame:
    """Read `path` with the named table's schema, as Parquet or, for manually maintained lists, CSV with a header.

    Set `spread` before expensive per-row processing; see `repartition_if_needed`.
    """
    reader = spark.read.schema(schemas.TABLE_SCHEMAS[table_name])
    if path.endswith(".csv"):
        return reader.csv(
            path, header=True, enforceSchema=False, escape='"', mode="FAILFAST"
        )
    df = reader.parquet(path)
    return repartition_if_needed(df, UNIQUE_KEYS.get(table_name)) if spread else df


def repartition_if_needed(df: DataFrame, unique_key: str | None = None) -> DataFrame:
    """Repartition a table with too few files and row groups to use all cores. Larger tables split without a shuffle."""
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    input_files = df.inputFiles()
    if (
        len(input_files) >= parallelism
        or sum(_count_splits(spark, unquote(file_uri)) for file_uri in input_files)
        >= parallelism
    ):
        return df
    return (
        df.repartition(parallelism, unique_key)
        if unique_key
        else df.repartition(parallelism)
    )


def load(
    spark: SparkSession, data_dir: str, table_name: str, spread: bool = False
) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet`."""
    return read_table(spark, f"{data_dir}/{table_name}.parquet", table_name, spread)


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from any plan that uses it."""
    return (
        spark.range(0)
        .selectExpr(f"inline(cast(array() AS array<struct<{schema}>>))")
        .limit(0)
    )


def _count_splits(spark: SparkSession, file_path: str) -> int:
    """Return the number of tasks that can read a Parquet file in parallel."""
    splits_by_size = math.ceil(files.total_bytes(spark, file_path) / MIN_SPLIT_BYTES)
    return (
        min(splits_by_size, files.count_row_groups(spark, file_path))
        if splits_by_size > 1
        else splits_by_size
    )
