"""Skew-aware joins that keep tasks balanced when one key accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from newsloom.sources.scratch import SizedFrame, materialize

BROADCAST_BYTES_KEY = "spark.newsloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 << 20


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum in-memory size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(table: SizedFrame) -> bool:
    """Return whether the table is small enough to broadcast."""
    return table.bytes <= broadcast_limit(table.frame.sparkSession)


def lookup_join(
    df: DataFrame,
    lookup: SizedFrame,
    on: str | Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed `df` to a lookup table of known size; `how` must be an inner or left join type.

    The lookup table is broadcast if it fits, which avoids shuffling `df`. Otherwise this falls back to `salted_join`.
    """
    if fits_broadcast(lookup):
        return df.join(
            broadcast(lookup.frame), [on] if isinstance(on, str) else list(on), how
        )
    return salted_join(df, lookup.frame, on, how, counts)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
    spread_by: str | None = None,
) -> DataFrame:
    """Shuffle-join with salting, spreading each key that exceeds one task's share of `df` over enough tasks.

    `counts` holds the join keys and their approximate row `count` in `df`. If it is omitted, `df` is
    evaluated an extra time to count them. The salt comes from the `spread_by` column or, by default, the
    input partition id, which spreads even exact duplicates and is deterministic across task retries.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if counts is None:
        counts = materialize(df.groupBy(xxhash64(*keys).alias("_key")).count()).frame
    else:
        counts = counts.select(xxhash64(*keys).alias("_key"), "count")
    hot_keys = _find_hot_keys(counts)
    if not hot_keys:
        return df.join(lookup, keys, how)

    map_entries = ", ".join(
        f"{hot_key}L, {bucket_count}" for hot_key, bucket_count in hot_keys.items()
    )
    key_hash = xxhash64(*keys)
    num_buckets = when(
        key_hash.isin(list(hot_keys)), expr(f"map({map_entries})")[key_hash]
    ).otherwise(1)
    salt = xxhash64(spread_by) if spread_by else spark_partition_id()
    salted = df.withColumn("_lane", pmod(salt, num_buckets).cast("int"))
    replicated = lookup.withColumn("_lane", explode(sequence(lit(0), num_buckets - 1)))
    return salted.join(replicated, [*keys, "_lane"], how).drop("_lane")


def word_lookup_join(
    df: DataFrame, lookup: SizedFrame, word_col: str, counts: DataFrame | None = None
) -> DataFrame:
    """Left-join word occurrences to a lookup table on `word_col`, evaluating `df` only once.

    Word frequencies are heavily skewed. If the lookup table is too large to broadcast, the entries for as
    many frequent words as fit are broadcast, and only the rare words are shuffled. If `df` is already
    materialized, pass `counts`: the words and their approximate frequency as `count`.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup.frame), word_col, "left")
    spark = df.sparkSession
    if counts is None:
        materialized = materialize(df)
        df = materialized.frame
        total_rows = materialized.rows
        counts = df.groupBy(xxhash64(word_col).alias("_key")).count()
    else:
        counts = counts.select(xxhash64(word_col).alias("_key"), "count")
        total_rows = counts.agg(F.sum("count")).first()[0] or 0
    # At most `max_words` words can each account for more than 1 / `max_words` of the rows.
    max_words = max(
        broadcast_limit(spark) * lookup.rows // max(2 * lookup.bytes, 1),
        shuffle_partitions(spark),
    )
    frequent_keys = broadcast(
        materialize(
            counts.where(col("count") > total_rows / max_words).drop("count")
        ).frame
    )

    def filter_by_frequency(side: DataFrame, how: str) -> DataFrame:
        return (
            side.withColumn("_key", xxhash64(word_col))
            .join(frequent_keys, "_key", how)
            .drop("_key")
        )

    frequent_joined = filter_by_frequency(df, "left_semi").join(
        broadcast(filter_by_frequency(lookup.frame, "left_semi")), word_col, "left"
    )
    return frequent_joined.union(
        filter_by_frequency(df, "left_anti").join(lookup.frame, word_col, "left")
    )


def _find_hot_keys(counts: DataFrame) -> dict[int, int]:
    """Map each key hash that exceeds one task's share of the rows to the number of salt buckets it needs.

    There are always fewer such keys than shuffle partitions, which bounds the collected result.
    """
    num_partitions = shuffle_partitions(counts.sparkSession)
    rows_per_partition = counts.agg(
        greatest(F.sum("count") / num_partitions, lit(1))
    ).scalar()
    hot_keys = counts.withColumn("_shares", col("count") / rows_per_partition).where(
        "_shares > 1"
    )
    return dict(hot_keys.selectExpr("_key", "ceil(2 * _shares)").collect())


def drop_existing_keys(
    batch: SizedFrame, existing: DataFrame, key: str, key_bytes: int | None = None
) -> DataFrame:
    """Drop the rows whose key occurs in `existing`. Keys must be unique in `batch` but may repeat in `existing`.

    A small batch is checked against a large archive with one scan of the archive's keys and no shuffle of
    the archive. Only the batch's keys are broadcast; pass `key_bytes` if they are much smaller than the batch.
    """
    if (key_bytes or batch.bytes) > broadcast_limit(existing.sparkSession):
        return batch.frame.join(existing.select(key).distinct(), key, "left_anti")
    matched_keys = (
        existing.join(broadcast(batch.frame.select(key)), key, "left_semi")
        .select(key)
        .distinct()
    )
    return batch.frame.join(broadcast(matched_keys), key, "left_anti")
