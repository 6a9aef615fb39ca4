"""Approximate queries using mergeable sketches, where exact counting would shuffle every word or URL."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from newsloom.functions import text
from newsloom.functions.common import format_month, evaluate_once
from newsloom.operators.joins import lookup_join
from newsloom.sources.scratch import SizedFrame, measure

# Pre-aggregate sketches into this many buckets, so that no single task merges those of all input tasks.
MERGE_BUCKETS = 256

# Four URLs per 64-bit block and six bits per URL give a false positive rate of about 1 in 250.
URLS_PER_BLOCK = 4
BITS_PER_URL = 6
MAX_BROADCAST_BLOCKS = 1 << 22
BLOCKS_PER_FILE = 1 << 20

_MERGE_BUCKET_SQL = f"pmod(spark_partition_id(), {MERGE_BUCKETS}) AS lane"


def estimate_vocabulary_growth(news: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Count articles and words by month, and estimate monthly and cumulative distinct words to within about 1%."""
    tokenized = news.where("published_at IS NOT NULL").select(
        expr(_MERGE_BUCKET_SQL),
        evaluate_once(
            month=format_month("published_at"), words=text.words(col("text"))
        ),
    )
    # Hash the words first, because the HLL sketch would otherwise ignore the empty string.
    sketch_sql = f"hll_sketch_agg(if(word IS NULL, NULL, xxhash64(word)), {precision_bits}) AS sketch"
    monthly = (
        tokenized.selectExpr(
            "month", "lane", "posexplode_outer(words) AS (place, word)"
        )
        .groupBy("month", "lane")
        .agg(
            expr("count_if(coalesce(place, 0) = 0) AS articles"),
            expr("count(word) AS n_words"),
            expr(sketch_sql),
        )
        .groupBy("month")
        .agg(
            *map(
                expr,
                [
                    "sum(articles) AS articles",
                    "sum(n_words) AS n_words",
                    "hll_union_agg(sketch) AS sketch",
                ],
            )
        )
    )
    return monthly.selectExpr(
        "month",
        "articles",
        "n_words",
        "hll_sketch_estimate(sketch) AS distinct_words",
        "hll_sketch_estimate(hll_union_agg(sketch) OVER (ORDER BY month)) AS distinct_so_far",
    )


def estimate_frequent_terms(
    news: DataFrame, stop_terms: SizedFrame, min_support: float = 0.001
) -> DataFrame:
    """Return every term with a relative frequency of at least `min_support`, and none below half of that.

    The error of a frequent-items sketch with m counters is at most 3.5 / m of the total, regardless
    of row order. The sketch is sized to keep this below a quarter of `min_support`.
    """
    n_counters = math.ceil(16 / min_support)
    top_k = math.ceil(2 / min_support)
    words = news.select(expr(_MERGE_BUCKET_SQL), "text").select(
        "lane", explode(text.words(col("text"))).alias("term")
    )
    merged = (
        lookup_join(words.where("term != ''"), stop_terms, "term", "left_anti")
        .groupBy("lane")
        .agg(
            expr(f"approx_top_k_accumulate(term, {n_counters}) AS sketch"),
            expr("count(*) AS total"),
        )
        # Group by a constant key: a global aggregate fails when a task has no sketches to combine.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {n_counters}) AS sketch"),
            expr("sum(total) AS total"),
        )
    )
    top_terms = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k}))", "total"
    )
    return top_terms.toDF("term", "estimate", "total").where(
        col("estimate") >= 0.75 * min_support * col("total")
    )


def build_url_bloom_filter(news: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of the stored URLs, as rows of `block`, `bits` and the number of `blocks`.

    The bit array takes two bytes per URL. As a table, it can be built, stored and probed in parallel at any size.
    """
    n_blocks = max(1, math.ceil(news.count() / URLS_PER_BLOCK))
    masks_by_block = news.select(*_bloom_block_and_mask(n_blocks)).groupBy("block")
    bloom_filter = masks_by_block.agg(
        bit_or("marks").alias("bits"), lit(n_blocks).cast("bigint").alias("blocks")
    )
    return bloom_filter.coalesce(math.ceil(n_blocks / BLOCKS_PER_FILE))


def probe_url_bloom_filter(urls: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add `maybe_stored`, which is false only for URLs that are definitely not in the Bloom filter."""
    sized_filter = measure(bloom_filter, blocks="coalesce(max(blocks), 1)")
    probed = lookup_join(
        urls.select("*", *_bloom_block_and_mask(sized_filter.totals["blocks"])),
        sized_filter,
        "block",
        "left",
    )
    return probed.selectExpr(*urls.columns, "(bits & marks) <=> marks AS maybe_stored")


def prefilter_by_urls(df: DataFrame, urls: SizedFrame) -> DataFrame:
    """Drop most rows whose URL is not in `urls`, without a shuffle. A longer list only adds false positives."""
    n_blocks = min(math.ceil((urls.rows + 1) / URLS_PER_BLOCK), MAX_BROADCAST_BLOCKS)
    bloom_filter = (
        urls.frame.select(*_bloom_block_and_mask(n_blocks))
        .groupBy("block")
        .agg(bit_or("marks").alias("bits"))
    )
    probed = df.select("*", *_bloom_block_and_mask(n_blocks)).join(
        broadcast(bloom_filter), "block"
    )
    return probed.where("(bits & marks) = marks").select(*df.columns)


def _bloom_block_and_mask(n_blocks: int) -> list[Column]:
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(xxhash64(1, url), {6 * i}) & 63))"
        for i in range(BITS_PER_URL)
    )
    block = pmod(xxhash64("url"), lit(n_blocks)).cast(
        "int" if n_blocks < 2**31 else "bigint"
    )
    return [block.alias("block"), expr(f"{mask_sql} AS marks")]
