"""Exact nearest-neighbor search for a list of query words.

The model is not shuffled: each task multiplies its partition by the broadcast queries and
emits only its local top candidates per query. To query all words at once, use `vector_search`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from newsloom.functions.vectors import top_k_per_row, to_matrix, normalize_rows
from newsloom.operators.joins import lookup_join
from newsloom.operators.ordering import top_per_group
from newsloom.sources.scratch import SizedFrame, materialize, measure
from newsloom.sources.tables import empty_frame

# Number of query vectors per broadcast; longer query lists require multiple scans of the model.
QUERIES_PER_SCAN = 50_000

_QUERIES_PER_MATMUL = 256
_CANDIDATE_SCHEMA = "query string, word string, similarity double, merit double, query_vector array<double>, word_vector array<double>"


def surname_queries(persons: DataFrame) -> DataFrame:
    """Normalize watch list surnames to match the model vocabulary, returning person_id and `query`."""
    return persons.selectExpr("person_id", "lower(trim(surname)) AS query").where(
        "query != ''"
    )


def nearest_words(
    vectors: DataFrame, queries: DataFrame, k: int = 2, decimals: int | None = 6
) -> DataFrame:
    """Find the top `k` other words by cosine similarity for each `query`; out-of-vocabulary queries yield no rows.

    Returns query, rank, word, similarity, query_vector and word_vector. Similarities are compared
    to `decimals` places, or exactly if it is None, and ties are broken by word.
    """
    return nearest_to_vectors(
        vectors, _entries(vectors, measure(queries.select("query"))), k, decimals
    )


def nearest_to_word(
    vectors: DataFrame, word: str, k: int = 2, decimals: int | None = 6
) -> DataFrame:
    """Find the `k` nearest neighbors of a single word, with the same schema as `nearest_words`."""
    return nearest_to_vectors(vectors, vectors.where(col("word") == word), k, decimals)


def person_neighbors(vectors: DataFrame, persons: DataFrame, k: int = 2) -> DataFrame:
    """Find the `k` nearest words for every person on the watch list."""
    queries = surname_queries(persons)
    neighbors = nearest_words(vectors, queries, k).select(
        "query", "rank", "word", "similarity"
    )
    return lookup_join(queries, materialize(neighbors), "query").select(
        "person_id", "rank", "query", "word", "similarity"
    )


def expand_neighbors(
    vectors: DataFrame, queries: DataFrame, max_hops: int = 3, k: int = 2
) -> DataFrame:
    """Traverse nearest neighbors breadth-first from each known query, returning the minimum `hops` to each word reached."""
    seeds = _entries(vectors, measure(queries.select("query")))
    frontiers = [materialize(seeds.selectExpr("word AS origin", "word AS query"))]
    for _ in range(max_hops):
        frontier = frontiers[-1]
        neighbors = nearest_to_vectors(
            vectors, _entries(vectors, frontier), k, decimals=6
        ).select("query", "word")
        next_frontier = lookup_join(
            frontier.frame, materialize(neighbors), "query"
        ).selectExpr("origin", "word AS query")
        frontiers.append(materialize(next_frontier.distinct()))
    reached = [
        level.frame.toDF("query", "word").withColumn("hops", lit(hops))
        for hops, level in enumerate(frontiers)
    ]
    return (
        reduce(DataFrame.union, reached)
        .groupBy("query", "word")
        .agg(F.min("hops").alias("hops"))
    )


def _entries(vectors: DataFrame, queries: SizedFrame) -> DataFrame:
    """Filter the model to rows whose word matches a `query`."""
    return lookup_join(
        vectors,
        queries.bounding(queries.frame.selectExpr("query AS word")),
        "word",
        "left_semi",
    )


def nearest_to_vectors(
    vectors: DataFrame, query_vectors: DataFrame, k: int, decimals: int | None
) -> DataFrame:
    """Like `nearest_words`, but for `query_vectors` that already have word and vector columns."""
    cast_exprs = ["word", "cast(vector AS array<double>) AS vector"]
    order_by = [desc("merit"), "word"]
    model = vectors.selectExpr(*cast_exprs)
    scans = []
    broadcast_queries = None
    for block in filter(len, _iter_query_blocks(query_vectors.selectExpr(*cast_exprs))):
        if broadcast_queries is not None:
            # Materialize the previous scan so that executors hold only one broadcast block at a time.
            scans[-1] = materialize(
                top_per_group(scans[-1], ["query"], order_by, k).drop("rank")
            ).frame
            broadcast_queries.destroy()
        broadcast_queries = model.sparkSession.sparkContext.broadcast(
            block.combine_chunks().to_batches()[0]
        )
        scans.append(_scan_for_candidates(model, broadcast_queries, k, decimals))
    candidates = (
        reduce(DataFrame.union, scans)
        if scans
        else empty_frame(vectors.sparkSession, _CANDIDATE_SCHEMA)
    )
    top_k = top_per_group(candidates, ["query"], order_by, k)
    return top_k.select(
        "query", "rank", "word", "similarity", "query_vector", "word_vector"
    )


def _iter_query_blocks(query_vectors: DataFrame) -> Iterator[pa.Table]:
    """Collect query vectors to the driver, as a single block if they fit or else as hash-partitioned blocks."""
    head = query_vectors.limit(QUERIES_PER_SCAN + 1).toArrow()
    if head.num_rows <= QUERIES_PER_SCAN:
        yield head
        return
    materialized = materialize(query_vectors)
    num_blocks = math.ceil(materialized.rows / QUERIES_PER_SCAN)
    for block_id in range(num_blocks):
        yield materialized.frame.where(
            f"pmod(xxhash64(word), {num_blocks}) = {block_id}"
        ).toArrow()


def _scan_for_candidates(
    model: DataFrame, broadcast_queries: Broadcast, k: int, decimals: int | None
) -> DataFrame:
    def find_local_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            words = batch.sort_by("word")
            unit_vectors = normalize_rows(to_matrix(words["vector"]))
            for start in range(
                0, broadcast_queries.value.num_rows, _QUERIES_PER_MATMUL
            ):
                queries = broadcast_queries.value.slice(start, _QUERIES_PER_MATMUL)
                similarities = (
                    normalize_rows(to_matrix(queries["vector"])) @ unit_vectors.T
                )
                yield _top_k_pairs(queries, words, similarities, k, decimals)

    return model.mapInArrow(find_local_top_k, _CANDIDATE_SCHEMA)


def _top_k_pairs(
    queries: pa.RecordBatch,
    words: pa.RecordBatch,
    similarities: np.ndarray,
    k: int,
    decimals: int | None,
) -> pa.RecordBatch:
    """Select the top `k + 1` words per query, since one may be the query itself, then drop self-matches."""
    top_indices, top_scores = top_k_per_row(
        similarities.copy() if decimals is None else similarities.round(decimals), k + 1
    )
    rows, ranks = np.nonzero(np.isfinite(top_scores))
    query_rows = queries.take(rows)
    neighbor_rows = words.take(top_indices[rows, ranks])
    pairs = pa.record_batch(
        {
            "query": query_rows["word"],
            "word": neighbor_rows["word"],
            "similarity": similarities[rows, top_indices[rows, ranks]],
            "merit": top_scores[rows, ranks],
            "query_vector": query_rows["vector"],
            "word_vector": neighbor_rows["vector"],
        }
    )
    return pairs.filter(pc.not_equal(pairs["query"], pairs["word"]))
