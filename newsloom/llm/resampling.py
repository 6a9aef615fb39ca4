"""Select documents that resemble a target dataset using importance resampling (Xie et al., 2023).

Unigrams and bigrams are hashed into buckets, and exact bucket counts for the corpus and the target
give each bucket the log ratio of its two smoothed frequencies. A document's weight is the mean log
ratio of its features. Adding Gumbel noise and taking the top k scores samples without replacement,
in proportion to exp(weight). All values are fixed-point integers, in thousandths.

The texts are scanned three times (head vocabulary, bucket counts, weights) and never shuffled. Long
texts are processed in 1 MB chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from newsloom.llm import arrays
from newsloom.llm.hashed_ngrams import HeadVocabulary, fit_head_vocabulary
from newsloom.llm.inputs import clean_text, prepare_texts
from newsloom.llm.segments import broadcast_object
from newsloom.operators.ordering import BlockedWindow
from newsloom.sources.scratch import materialize

FIXED_POINT_SCALE = 1000


@dataclass(frozen=True)
class ResamplingConfig:
    """Settings for sampling `percent` of the documents with at least `min_words` words, rounded down.

    `buckets` limits the counts collected to the driver, and `head_size` the unigrams and bigrams that are broadcast.
    """

    percent: int = 25
    min_words: int = 20
    seed: int = 7
    buckets: int = 10_000
    head_size: int = 30_000


def resample(
    docs: DataFrame, target: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Return doc_id, n_features, weight, score, rank and n_words for every document.

    `rank` numbers the sampled documents from 1 by descending score, with ties broken by id, and is null
    for the rest. Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A
    null or wordless text has no features and weight 0. Every row of `target` counts, including
    duplicates, and an empty target is treated as uniform over all buckets. Documents with a null id are
    dropped, and rows sharing an id count as one document. A seed gives the same sample on any cluster.
    """
    weighted = compute_importance_weights(docs, target, config)
    is_eligible = f"n_words >= {config.min_words}"
    scored = weighted.withColumn("score", col("weight") + _gumbel_noise(config.seed))
    scored = materialize(scored, eligible=f"count_if({is_eligible})")
    sample_size = config.percent * scored.totals["eligible"] // 100

    candidates = scored.frame.selectExpr(
        "*", f"{is_eligible} AS eligible", "-score AS lead"
    )
    ranked = (
        BlockedWindow.of(candidates, "eligible", ["lead", "doc_id"])
        .with_running_sum("place", lit(1))
        .rows
    )
    rank_expr = f"if(eligible AND place <= {sample_size}, place, NULL) AS rank"
    return ranked.selectExpr(
        "doc_id", "n_features", "weight", "score", rank_expr, "n_words"
    )


def compute_importance_weights(
    docs: DataFrame, target: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Return doc_id, n_words, n_features and the importance `weight` for every document, as defined in `resample`."""
    texts = prepare_texts(docs)
    get_vocabulary = broadcast_object(
        docs.sparkSession, fit_head_vocabulary(texts, config.buckets, config.head_size)
    )
    target_texts = target.select(clean_text().alias("text"))
    log_ratios = bucket_log_ratios(
        *(
            count_features_by_bucket(df, get_vocabulary, config.buckets)
            for df in (texts, target_texts)
        )
    )

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches_by_bytes(batches):
            chunks = get_vocabulary().features(batch["text"])
            n_words, n_bigrams, total = sum(
                np.stack([chunk.n_words, chunk.n_pairs, chunk.totals(log_ratios)])
                for chunk in chunks
            )
            columns = [
                batch["doc_id"],
                n_words,
                n_words + n_bigrams,
                total // np.maximum(n_words + n_bigrams, 1),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "n_words", "n_features", "weight"]
            )

    return texts.mapInArrow(
        compute_weights,
        "doc_id bigint, n_words bigint, n_features bigint, weight bigint",
    )


def count_features_by_bucket(
    texts: DataFrame, get_vocabulary: Callable[[], HeadVocabulary], num_buckets: int
) -> np.ndarray:
    """Count the features of all texts by bucket. Each task pre-aggregates to at most one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for features in (
            chunk
            for batch in arrays.split_batches_by_bytes(batches)
            for chunk in get_vocabulary().features(batch["text"])
        ):
            counts += np.bincount(features.words, minlength=num_buckets) + np.bincount(
                features.pairs, minlength=num_buckets
            )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "bucket bigint, n bigint"
    )
    bucket_counts = (
        partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    totals = np.zeros(num_buckets, np.int64)
    totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["n"].to_numpy()
    return totals


def bucket_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's fixed-point log ratio of target to corpus frequency, with add-one smoothing."""
    corpus_size, target_size = (
        float(counts.sum() + len(counts)) for counts in (corpus_counts, target_counts)
    )
    return np.floor(
        FIXED_POINT_SCALE
        * np.log(
            (target_counts + 1.0) * corpus_size / ((corpus_counts + 1.0) * target_size)
        )
    ).astype(np.int64)


def _gumbel_noise(seed: int) -> Column:
    """Derive Gumbel noise from the seed and doc_id, so that task retries are deterministic."""
    hash_expr = f"bigint(conv(left(sha2('{seed}:' || string(doc_id), 256), 8), 16, 10))"
    return expr(
        f"floor(-{FIXED_POINT_SCALE}D * ln(-ln(({hash_expr} + 0.5D) / {2**32}D)))"
    )
