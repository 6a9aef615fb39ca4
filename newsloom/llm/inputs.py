"""Corpus table schemas and the document preprocessing shared by all operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    make_valid_utf8,
    split,
    struct,
    to_json,
)

from newsloom.operators.joins import broadcast_limit, fits_broadcast
from newsloom.operators.ordering import first_per_group
from newsloom.sources.scratch import SizedFrame, materialize
from newsloom.sources.tables import repartition_if_needed

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of `<data_dir>/<table>.parquet`. `TABLE_SCHEMAS` lists the required ones."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with at least one partition per core."""
    return repartition_if_needed(load(spark, data_dir, "documents"), "doc_id")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], *columns: str
) -> DataFrame:
    """Build a DataFrame of distinct string rows from a single literal, so no Python worker is needed."""
    serialized = "\x1e".join(dict.fromkeys("\x1f".join(map(str, row)) for row in rows))
    entries = spark.range(1, numPartitions=1).select(
        explode(split(lit(serialized), "\x1e")).alias("entry")
    )
    return entries.select(
        [split("entry", "\x1f")[i].alias(name) for i, name in enumerate(columns)]
    )


def clean_text(column: str = "text") -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with the empty string."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def deduplicate_by_id(
    df: DataFrame, key_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Keep one row per non-null id, ordering by text and then by the row's JSON, both descending.

    The duplicate check reads only the id column, so a table with unique ids is not shuffled.
    """
    df = df.where(col(key_col).isNotNull())
    if df.groupBy(key_col).agg(count("*").alias("n")).where("n > 1").count() == 0:
        return df
    return _keep_first_per_key(df, key_col, text_col)


def prepare_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and cleaned `text`, deduplicated by `doc_id`."""
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("bigint"), clean_text().alias("text"))
    )


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize a table for a join on id, broadcasting it if small enough so the texts are not shuffled."""
    materialized = materialize(df)
    return (
        broadcast(materialized.frame)
        if fits_broadcast(materialized)
        else materialized.frame
    )


def prefilter_by_ids(docs: DataFrame, ids: SizedFrame) -> DataFrame:
    """Drop nearly all documents not in `ids` with a map-side filter, so a later join does not shuffle them.

    The ids are hashed into a bitmap capped by the broadcast limit. Beyond the cap, more ids mean more false positives.
    """
    num_words = max(min(ids.rows // 2, broadcast_limit(docs.sparkSession) // 32), 1)
    hash_exprs = [
        f"pmod(xxhash64(doc_id), {num_words}) AS _word",
        "shiftleft(1L, hash(doc_id)) AS _bit",
    ]
    bitmap = (
        ids.frame.selectExpr(*hash_exprs)
        .groupBy("_word")
        .agg(bit_or("_bit").alias("_bits"))
    )
    probed = docs.selectExpr("struct(*) AS _row", *hash_exprs).join(
        broadcast(bitmap), "_word"
    )
    return probed.where("_bits & _bit != 0").select("_row.*")


def exclude_ids(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Deduplicate documents by id and anti-join them against `rejected`, keeping all columns."""
    rejected_ids = materialize_for_join(
        rejected.select(col("doc_id").alias("rejected_id"))
    )
    return deduplicate_by_id(docs).join(
        rejected_ids, col("doc_id") == rejected_ids["rejected_id"], "left_anti"
    )


def _keep_first_per_key(df: DataFrame, key_col: str, text_col: str) -> DataFrame:
    packed = df.select(col(key_col).alias("key"), struct("*").alias("row"))
    order_by = [col("row")[text_col].desc_nulls_last(), to_json("row").desc()]
    return first_per_group(packed, ["key"], order_by).select("row.*")
