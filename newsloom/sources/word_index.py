"""A persistent, incremental approximate nearest-neighbour index of word vectors, optimized for small lookups.

Each large batch has its own quantizer and two sorted runs: vectors keyed by word, and quantized
codes keyed by cell. Batches are compacted by size and requantized when merged, so the index never
needs a full rebuild. A lookup reads the codes in each batch's nearest cells, then reranks the top
candidates by their exact vectors. The number of cells to probe (nprobe) is calibrated when a batch is written.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, xxhash64
from pyspark.sql.types import StructType

from newsloom.functions.vectors import from_matrix, is_nonzero, to_matrix, l2_normalize
from newsloom.operators import neighbors
from newsloom.operators.joins import lookup_join, drop_existing_keys
from newsloom.operators.ordering import top_per_group
from newsloom.operators.quantization import SAMPLE_SIZE, Quantizer
from newsloom.sources import blobs, files, sorted_runs
from newsloom.sources.batches import retried
from newsloom.sources.keyed import KeyedTable
from newsloom.sources.scratch import SizedFrame, materialize

_CODES_SCHEMA = "cell bigint, word string, code array<tinyint>"
_CELLS_PREFIX = "cells_in_"
_COSINE_SQL = "aggregate(zip_with(query_vector, vector, (a, b) -> a * b), 0D, (sum, term) -> sum + term)"

# Each batch's nprobe is calibrated to reach this recall on a sample of its own words.
_TARGET_RECALL = 0.99
_PROBE_WORDS, _PROBE_NEIGHBOURS = 200, 5

# Number of candidates beyond 2 * k that are reranked by their exact vectors.
_EXTRA_CANDIDATES = 8
_QUERIES_PER_BATCH = 512


@dataclass(frozen=True)
class WordIndex(KeyedTable):
    """An index of L2-normalized word vectors under `path`. Batches of up to `scanned_rows` words use exact search."""

    schema: str = "word string, vector array<double>"
    key: str = "word"
    scanned_rows: ClassVar[int] = 2048

    @retried
    def add(self, vectors_df: DataFrame) -> None:
        """Insert the words that are not yet indexed. Zero vectors cannot be normalized and are skipped."""
        index = self.pinned()
        valid_df = vectors_df.where(col("word").isNotNull() & is_nonzero("vector"))
        deduplicated = materialize(
            valid_df.groupBy("word").agg(F.min(l2_normalize("vector")).alias("vector"))
        )
        index.append(
            drop_existing_keys(deduplicated, index.near(deduplicated.frame), "word")
        )

    def nearest(self, queries_df: DataFrame, k: int = 2) -> DataFrame:
        """Return `k` neighbours for each distinct, indexed `query` as query, rank, neighbor and exact `similarity`.

        A query with fewer than `k` candidates in its probed cells falls back to exact search over the whole index.
        """
        query_words = materialize(queries_df.selectExpr("query AS word").distinct())
        query_vectors = materialize(self._entries(query_words))
        unindexed_batches, similarity_dfs = [], []
        for batch in self.batches():
            run_name = next(
                (
                    name
                    for name in files.list_names(self.spark, batch.folder)
                    if name.startswith(_CELLS_PREFIX)
                ),
                None,
            )
            if run_name:
                similarity_dfs.append(
                    _estimate_similarities(
                        query_vectors,
                        files.address(self.spark, batch.folder),
                        run_name,
                        k,
                    )
                )
            else:
                unindexed_batches.append(batch)
        similarity_dfs.append(
            neighbors.nearest_to_vectors(
                self.rows_of(unindexed_batches), query_vectors.frame, k, decimals=None
            )
        )

        sort_order = [desc("similarity"), "word"]
        estimates_df = reduce(
            DataFrame.union,
            (df.select("query", "word", "similarity") for df in similarity_dfs),
        )
        candidates = materialize(
            top_per_group(
                estimates_df, ["query"], sort_order, 2 * k + _EXTRA_CANDIDATES
            )
        )
        with_query_df = lookup_join(
            candidates.frame,
            query_vectors.bounding(query_vectors.frame.toDF("query", "query_vector")),
            "query",
        )
        pairs_df = lookup_join(
            with_query_df, materialize(self._entries(candidates)), "word"
        )
        reranked_df = top_per_group(
            pairs_df.selectExpr("query", "word", f"{_COSINE_SQL} AS similarity"),
            ["query"],
            sort_order,
            k,
        )

        complete_queries_df = candidates.frame.where(col("rank") == k).select("query")
        fallback_queries_df = query_vectors.frame.join(
            complete_queries_df.toDF("word"), "word", "left_anti"
        )
        exact_df = neighbors.nearest_to_vectors(
            self.read(), fallback_queries_df, k, decimals=None
        ).select(reranked_df.columns)
        top_k_df = reranked_df.join(
            complete_queries_df, "query", "left_semi"
        ).unionByName(exact_df)
        return top_k_df.selectExpr("query", "rank", "word AS neighbor", "similarity")

    def _entries(self, words: SizedFrame) -> DataFrame:
        return lookup_join(self.near(words.frame), words, "word", "left_semi")

    def _complete(self, folder: str, row_count: int) -> None:
        super()._complete(folder, row_count)
        if row_count <= self.scanned_rows:
            return
        vectors_df = self.rows_in([folder])
        downsampled_df = vectors_df.where(
            f"pmod(xxhash64(word, 1), {row_count}) < {2 * SAMPLE_SIZE}"
        )
        sample = downsampled_df.orderBy(xxhash64("word")).limit(SAMPLE_SIZE).toArrow()
        quantizer = Quantizer.fit(to_matrix(sample["vector"]), row_count)
        nprobe = _calibrate_nprobe(
            quantizer,
            vectors_df,
            self.spark.createDataFrame(sample[-_PROBE_WORDS:], self.schema),
        )
        num_segments = sorted_runs.segment_count(row_count)
        run_folder = files.make_folder(
            self.spark, f"{folder}/{_CELLS_PREFIX}{num_segments}_probing_{nprobe}"
        )
        sorted_runs.write(
            _encode_vectors(vectors_df, quantizer), "cell", run_folder, num_segments
        )
        with blobs.create_file(f"{run_folder}/quantizer") as stream:
            stream.write(quantizer.to_bytes())


def _calibrate_nprobe(
    quantizer: Quantizer, vectors_df: DataFrame, sample_queries_df: DataFrame
) -> int:
    """Return the number of cells to probe to reach the target recall, using exact search as ground truth."""
    ground_truth = neighbors.nearest_to_vectors(
        vectors_df, sample_queries_df, _PROBE_NEIGHBOURS, decimals=None
    ).toArrow()
    probe_order = quantizer.cells_by_nearness(to_matrix(ground_truth["query_vector"]))
    neighbor_cells, _ = quantizer.encode(to_matrix(ground_truth["word_vector"]))
    return 1 + int(
        np.quantile(
            (probe_order == neighbor_cells[:, None]).argmax(axis=1),
            _TARGET_RECALL,
            method="higher",
        )
    )


def _encode_vectors(vectors_df: DataFrame, quantizer: Quantizer) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            cells, codes = quantizer.encode(to_matrix(batch["vector"]))
            yield pa.record_batch(
                {
                    "cell": cells,
                    "word": batch["word"],
                    "code": from_matrix(codes.view(np.int8)),
                }
            )

    return vectors_df.mapInArrow(encode_partition, _CODES_SCHEMA)


def _estimate_similarities(
    query_vectors: SizedFrame, folder: str, run_name: str, k: int
) -> DataFrame:
    """Estimate the `similarity` between each query and the words in its nearest cells, for one batch."""
    num_segments, nprobe = map(
        int, run_name.removeprefix(_CELLS_PREFIX).split("_probing_")
    )
    quantizer = Quantizer.from_bytes(blobs.read_file(f"{folder}/{run_name}/quantizer"))
    nprobe = min(nprobe * math.ceil(k / _PROBE_NEIGHBOURS), len(quantizer.centres))

    def assign_probe_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for chunk in pa.table(batch).to_batches(_QUERIES_PER_BATCH):
                cells = quantizer.cells_by_nearness(to_matrix(chunk["query_vector"]))[
                    :, :nprobe
                ]
                yield chunk.take(
                    np.repeat(np.arange(len(chunk)), nprobe)
                ).append_column("cell", pa.array(cells.ravel()))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            codes = (
                batch["code"]
                .flatten()
                .to_numpy()
                .view(np.uint8)
                .reshape(len(batch), -1)
            )
            vectors = quantizer.decode(batch["cell"].to_numpy(), codes)
            yield batch.drop_columns("code").append_column(
                "vector", from_matrix(vectors)
            )

    queries_df = query_vectors.frame.toDF("query", "query_vector")
    probes = materialize(
        queries_df.mapInArrow(
            assign_probe_cells, "query string, query_vector array<double>, cell bigint"
        )
    )
    codes_df = sorted_runs.find(
        probes.frame,
        "cell",
        {f"{folder}/{run_name}": num_segments},
        StructType.fromDDL(_CODES_SCHEMA),
    )
    decoded_df = codes_df.mapInArrow(
        decode_partition, "cell bigint, word string, vector array<double>"
    )
    return (
        lookup_join(decoded_df, probes, "cell")
        .where("word != query")
        .withColumn("similarity", expr(_COSINE_SQL))
    )
