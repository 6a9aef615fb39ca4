"""Segment-level tokenization with caching, so that repeated words are encoded only once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from newsloom.llm import arrays

BATCH_BYTES = 2 << 20


@dataclass
class SegmentEncoder:
    """Tokenizes texts by splitting them into segments and encoding each distinct segment.

    Texts are split between adjacent bytes where `cuts[first, second]` is true, meaning no token can span the pair.
    The first `memo_entries` segments of up to 32 bytes are cached, at about 150 bytes per entry. The earliest
    segments seen tend to be the most frequent.
    """

    cuts: np.ndarray
    encode_segments: Callable[[list[str]], Iterable[Sequence[int]]]
    dtype: np.dtype
    memo_entries: int = 150_000
    memo: dict[bytes, bytes] = field(default_factory=dict)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs of all texts as a flat array, along with the per-text offsets."""
        data, text_offsets = arrays.flatten(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self.cuts.ravel().take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = arrays.as_binary(data, segment_offsets).dictionary_encode()
        packed_ids = self._packed_ids(
            segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, id_offsets = arrays.flatten(
            pa.array(packed_ids, pa.large_binary()).take(segments.indices), self.dtype
        )
        return ids, id_offsets[np.searchsorted(segment_offsets, text_offsets)]

    def _packed_ids(self, segments: list[bytes]) -> list[bytes]:
        packed_ids = list(map(self.memo.get, segments))
        miss_indices = [index for index, ids in enumerate(packed_ids) if ids is None]
        encoded = list(
            self.encode_segments([segments[index].decode() for index in miss_indices])
        )
        flat_ids = np.fromiter(chain.from_iterable(encoded), self.dtype)
        new_packed_ids = arrays.as_binary(
            flat_ids, arrays.sizes_to_offsets(list(map(len, encoded)))
        )
        for index, ids in zip(
            miss_indices, new_packed_ids.to_numpy(zero_copy_only=False)
        ):
            packed_ids[index] = ids
            if len(self.memo) < self.memo_entries and len(segments[index]) <= 32:
                self.memo[segments[index]] = ids
        return packed_ids


def select_id_dtype(vocabulary_size: int) -> np.dtype:
    """Return little-endian uint16 if every token ID fits in it, otherwise uint32."""
    return np.dtype("<u2" if vocabulary_size <= 1 << 16 else "<u4")


def cache_per_worker[Source, Built](
    spark: SparkSession, source: Source, factory: Callable[[Source], Built]
) -> Callable[[], Built]:
    """Broadcast `source` (e.g. a vocabulary file) and return a getter that lazily caches `factory(source)`.

    A Python worker reuses a broadcast across the tasks of a stage, so the encoder and its cache are reused too.
    """
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["source"])
            del cache["source"]
        return cache["built"]

    return get_or_build


def broadcast_object[Record](spark: SparkSession, obj: Record) -> Callable[[], Record]:
    """Broadcast an object with its class definition using cloudpickle, and return a getter for use in tasks."""
    return cache_per_worker(spark, cloudpickle.dumps(obj), cloudpickle.loads)
