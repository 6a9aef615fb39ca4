"""Topic modelling with latent Dirichlet allocation, fitted by expectation-maximization (smoothed point estimates).

In each pass, every task fits the topic mixtures of its own articles and accumulates expected topic-term
counts. Spark sums those counts by vocabulary slice, and they are normalized into the next topic-term
distributions. The distributions are broadcast; the vocabulary size limit bounds their size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from newsloom.functions.vectors import from_matrix, hash_to_uniform, to_matrix
from newsloom.operators import terms
from newsloom.operators.joins import lookup_join, shuffle_partitions
from newsloom.operators.ordering import top_per_group
from newsloom.sources.scratch import SizedFrame, materialize

# Pseudocounts added to every topic of an article, and to every term of an average-sized topic.
ARTICLE_PRIOR = 0.05
TERM_PRIOR = 2.0

_MIXTURE_ITERATIONS = 8
_ARTICLES_PER_BATCH = 256
_TERMS_PER_SLICE = 1024


@dataclass(frozen=True)
class TopicModel:
    """A fitted topic model: a `vocabulary` of (term, term_index) and a term-by-topic `probabilities` matrix."""

    vocabulary: SizedFrame
    probabilities: np.ndarray

    @classmethod
    def from_table(cls, table: SizedFrame) -> TopicModel:
        """Load a model from the output of `as_table`."""
        if table.rows > terms.VOCABULARY_SIZE:
            raise ValueError(f"a topic model has at most {terms.VOCABULARY_SIZE} terms")
        sorted_table = (
            table.frame.select("term_index", "probabilities")
            .toArrow()
            .sort_by("term_index")
        )
        probabilities = (
            to_matrix(sorted_table["probabilities"]) if table.rows else np.empty((0, 0))
        )
        return cls(
            table.bounding(table.frame.select("term", "term_index")), probabilities
        )

    def as_table(self) -> DataFrame:
        """Return one row per term with its term_index and its probability under each topic."""
        term_indices = np.arange(len(self.probabilities), dtype=np.int32)
        arrow_table = pa.table(
            {
                "term_index": term_indices,
                "probabilities": from_matrix(self.probabilities),
            }
        )
        return lookup_join(
            self._spark.createDataFrame(arrow_table), self.vocabulary, "term_index"
        )

    def mixes(self, bags: DataFrame) -> DataFrame:
        """Infer the topic `shares` and the dominant `topic` index for each row of `build_bags_of_words`."""
        broadcast_probs = self._spark.sparkContext.broadcast(
            self.probabilities.T.astype(np.float32, order="C")
        )

        def infer_mixtures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _slice_batches(batches):
                shares = _fit_topic_mixtures(batch, broadcast_probs.value)[0].T.astype(
                    np.float64
                )
                shares /= shares.sum(axis=1, keepdims=True)
                topic = shares.argmax(axis=1).astype(np.int32)
                yield pa.record_batch(
                    {
                        "news_id": batch["news_id"],
                        "topic": topic,
                        "shares": from_matrix(shares),
                    }
                )

        return bags.mapInArrow(
            infer_mixtures, "news_id bigint, topic int, shares array<double>"
        )

    @property
    def _spark(self) -> SparkSession:
        return self.vocabulary.frame.sparkSession


def index_terms(vocabulary: SizedFrame) -> SizedFrame:
    """Assign an index to each non-empty term of a fitted vocabulary."""
    return materialize(
        terms.with_term_index(vocabulary.frame.where("term != ''")).select(
            "term", "term_index"
        )
    )


def build_bags_of_words(news: DataFrame, vocabulary: SizedFrame) -> DataFrame:
    """Return a `bag` of (term_index, tf) entries for each article with at least one vocabulary term."""
    counts = lookup_join(terms.count_words(news), vocabulary, "term")
    return counts.groupBy("news_id").agg(
        expr("collect_list(struct(term_index, int(tf) AS tf)) AS bag")
    )


def fit(
    bags: DataFrame,
    vocabulary: SizedFrame,
    k: int = 12,
    passes: int = 5,
    seed: int = 42,
) -> TopicModel:
    """Fit `k` topics to the output of `build_bags_of_words`. Materialize it first, since every pass reads it."""
    # The first pass assigns each article entirely to one random topic.
    probabilities = None
    for _ in range(passes):
        expected_counts = _compute_expected_counts(
            bags, probabilities, (k, vocabulary.rows), seed
        )
        # Scale the prior by topic size: uniform smoothing would flatten small topics until large ones absorb them.
        topic_sizes = expected_counts.sum(axis=1, keepdims=True) + 1
        expected_counts += TERM_PRIOR * topic_sizes / topic_sizes.mean()
        probabilities = (
            expected_counts / expected_counts.sum(axis=1, keepdims=True)
        ).astype(np.float32)
    return TopicModel(vocabulary, probabilities.T)


def top_terms(model_table: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` most probable terms per topic from the output of `TopicModel.as_table`."""
    weights = model_table.selectExpr(
        "term", "posexplode(probabilities) AS (topic, probability)"
    )
    return top_per_group(weights, ["topic"], [desc("probability"), "term"], k)


def _compute_expected_counts(
    bags: DataFrame, probabilities: np.ndarray | None, shape: tuple[int, int], seed: int
) -> np.ndarray:
    """Run the E-step and return the expected topic-term counts summed over all articles."""
    broadcast_probs = bags.sparkSession.sparkContext.broadcast(probabilities)
    k, n_terms = shape

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in _slice_batches(batches):
            article_indices, term_indices, counts = _entries(batch)
            if broadcast_probs.value is None:
                initial_topics = (
                    hash_to_uniform(batch["news_id"].to_numpy(), seed) * k
                ).astype(np.int64)
                np.add.at(
                    totals, (initial_topics[article_indices], term_indices), counts
                )
            else:
                for topic_totals, topic_counts in zip(
                    totals,
                    _fit_topic_mixtures(batch, broadcast_probs.value)[1],
                    strict=True,
                ):
                    np.add.at(
                        topic_totals, term_indices, topic_counts.astype(np.float64)
                    )
        starts = range(0, n_terms, _TERMS_PER_SLICE)
        slices = [
            totals[:, start : start + _TERMS_PER_SLICE].astype(np.float32).tobytes()
            for start in starts
        ]
        yield pa.record_batch(
            {
                "start": pa.array(starts, pa.int64()),
                "credits": pa.array(slices, pa.binary()),
            }
        )

    def sum_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            partials = [
                np.frombuffer(buffer, np.float32)
                for buffer in batch["credits"].to_pylist()
            ]
            total = total + np.sum(partials, axis=0, dtype=np.float64)
        yield pa.record_batch(
            {"start": batch["start"][:1], "credits": [total.tobytes()]}
        )

    schema = "start bigint, credits binary"
    expected_counts = np.zeros(shape)
    # Every task emits counts for the whole vocabulary, so coalesce to limit the number of tasks.
    partial_counts = bags.coalesce(shuffle_partitions(bags.sparkSession)).mapInArrow(
        compute_partial_counts, schema
    )
    for start, summed in (
        partial_counts.groupBy("start")
        .applyInArrow(sum_partial_counts, schema)
        .collect()
    ):
        expected_counts[:, start : start + _TERMS_PER_SLICE] = np.frombuffer(
            summed
        ).reshape(k, -1)
    broadcast_probs.unpersist()
    return expected_counts


def _fit_topic_mixtures(
    batch: pa.RecordBatch, probabilities: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unnormalized article mixtures and the expected count of each bag entry, with one row per topic."""
    article_indices, term_indices, counts = _entries(batch)
    bag_sizes = np.bincount(article_indices)
    offsets = np.cumsum(bag_sizes) - bag_sizes
    likelihoods = probabilities.take(term_indices, axis=1)
    mixtures = np.ones((len(probabilities), len(batch)), np.float32)
    for _ in range(_MIXTURE_ITERATIONS):
        expected_counts = np.repeat(mixtures, bag_sizes, axis=1)
        expected_counts *= likelihoods
        expected_counts *= counts / expected_counts.sum(axis=0)
        mixtures = np.add.reduceat(expected_counts, offsets, axis=1) + np.float32(
            ARTICLE_PRIOR
        )
    return mixtures, expected_counts


def _entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten bags into parallel arrays of row index, term index and term count."""
    flattened = batch["bag"].flatten()
    row_indices = np.repeat(
        np.arange(len(batch)), pc.list_value_length(batch["bag"]).to_numpy()
    )
    return (
        row_indices,
        flattened.field("term_index").to_numpy(),
        flattened.field("tf").to_numpy().astype(np.float32),
    )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, _ARTICLES_PER_BATCH)
            for start in range(0, len(batch), _ARTICLES_PER_BATCH)
        )
