"""Runtime recall estimation for approximate nearest neighbour search, using exact results for sampled probe rows."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, desc, expr, xxhash64

from newsloom.functions.vectors import top_k_per_row
from newsloom.operators.ordering import top_per_group
from newsloom.sources.scratch import SizedFrame, materialize

log = logging.getLogger(__name__)

NUM_PROBES = 500

# When few rows have a neighbour, keep sampling until this many probes have one or the round limit is hit (one scan per round).
_MIN_ANSWERED_PROBES = 20
_MAX_SAMPLING_ROUNDS = 20

_MATMUL_BATCH_ROWS = 1024
_TOLERANCE = 1e-6

SimilarityFn = Callable[[pa.RecordBatch], np.ndarray]


@dataclass(frozen=True)
class RecallEstimate:
    """The measured recall (`share`) and the number of `probes` with at least one true neighbour."""

    share: float
    probes: int

    @property
    def surely(self) -> float:
        """The 97% lower confidence bound on recall, from the Wilson score interval."""
        margin = 2 * math.sqrt(self.probes * self.share * (1 - self.share) + 1)
        return (self.probes * self.share + 2 - margin) / (self.probes + 4)


@dataclass(frozen=True)
class RecallBenchmark:
    """Ground truth per probe: the number of true neighbours (`wanted`) and their minimum similarity (`bar`)."""

    answers: DataFrame

    @classmethod
    def of(
        cls,
        dataset: SizedFrame,
        make_similarity_fn: Callable[[pa.RecordBatch], SimilarityFn],
        k: int,
        at_least: float = -2,
    ) -> RecallBenchmark:
        """Sample probes by `id` hash and compare them with all rows, using at most `NUM_PROBES` probes per scan.

        `make_similarity_fn` takes the probes and returns a function that computes their similarities to a batch of rows.
        """
        num_buckets = math.ceil(max(dataset.rows, 1) / NUM_PROBES)
        samples = []
        while (
            len(samples) < min(num_buckets, _MAX_SAMPLING_ROUNDS)
            and sum(sample.rows for sample in samples) < _MIN_ANSWERED_PROBES
        ):
            bucket = dataset.frame.where(
                f"pmod(xxhash64(id, 1), {num_buckets}) = {len(samples)}"
            )
            probes = (
                bucket.orderBy(xxhash64("id"))
                .limit(NUM_PROBES)
                .toArrow()
                .combine_chunks()
                .to_batches()
            )
            samples.append(
                materialize(
                    _compute_ground_truth(
                        dataset.frame, probes, make_similarity_fn, k, at_least
                    )
                )
            )
        if num_buckets > _MAX_SAMPLING_ROUNDS and not any(
            sample.rows for sample in samples
        ):
            log.warning(
                "none of about %d probes has a neighbour, so the recall is not measured",
                NUM_PROBES * _MAX_SAMPLING_ROUNDS,
            )
        return cls(reduce(DataFrame.union, (sample.frame for sample in samples)))

    def measure(self, results: DataFrame) -> RecallEstimate:
        """Estimate recall from `id` and `similarity` rows, at most k per id. A hit is a row that meets its probe's `bar`."""
        hits = results.join(broadcast(self.answers), "id").where(
            f"similarity >= bar - {_TOLERANCE}"
        )
        totals = self.answers.agg(
            F.sum("wanted"), count("*"), hits.agg(count("*")).scalar()
        )
        num_expected, num_probes, num_hits = totals.first()
        return RecallEstimate(
            min(num_hits / num_expected, 1) if num_probes else 1, num_probes
        )


def _compute_ground_truth(
    df: DataFrame,
    probes: list[pa.RecordBatch],
    make_similarity_fn: Callable[[pa.RecordBatch], SimilarityFn],
    k: int,
    at_least: float,
) -> DataFrame:
    def compute_partition_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for probe_batch in filter(len, probes):
            similarity_fn = make_similarity_fn(probe_batch)
            probe_ids = probe_batch["id"].to_numpy(zero_copy_only=False)
            top_scores = np.full((len(probe_batch), k), -np.inf)
            for batch in batches:
                for start in range(0, len(batch), _MATMUL_BATCH_ROWS):
                    chunk = batch.slice(start, _MATMUL_BATCH_ROWS)
                    is_not_self = probe_ids[:, None] != chunk["id"].to_numpy(
                        zero_copy_only=False
                    )
                    top_scores = top_k_per_row(
                        np.hstack(
                            [
                                top_scores,
                                np.where(is_not_self, similarity_fn(chunk), -np.inf),
                            ]
                        ),
                        k,
                    )[1]
            probe_idx, score_idx = np.nonzero(top_scores >= at_least + _TOLERANCE)
            yield pa.record_batch(
                {
                    "id": probe_batch["id"].take(probe_idx),
                    "similarity": top_scores[probe_idx, score_idx],
                }
            )

    schema = f"id {df.schema['id'].dataType.simpleString()}, similarity double"
    exact_top_k = top_per_group(
        df.mapInArrow(compute_partition_top_k, schema), ["id"], [desc("similarity")], k
    )
    return exact_top_k.groupBy("id").agg(
        expr("count(*) AS wanted"), expr("min(similarity) AS bar")
    )
