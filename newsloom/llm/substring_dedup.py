"""Cross-document substring deduplication using fixed-size blocks as anchors.

Each document is split into non-overlapping blocks of half a window, so any duplicated window must
fully contain one of them. The algorithm has three steps:

1. Index and probe: index the blocks, then probe the index with every block-sized rolling window.
2. Extend: expand both sides of a match to a full window, trying every left/right alignment.
   Extensions are compared by grouping on their fingerprints. Comparing each hit with each occurrence
   of its block would be quadratic for a passage shared by many documents.
3. Merge: combine overlapping confirmed extensions into maximal duplicate spans and remove them.

Documents are shuffled once, into chunks that all three steps read. A chunk emits each distinct key
once, packed into one row per index shard, so a hot passage costs only a few bytes per chunk. Windows
are considered equal if they have the same 64-bit fingerprint and a second one maps them to the same shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, octet_length

from newsloom.llm import arrays
from newsloom.llm.inputs import prepare_texts
from newsloom.llm.words import TokenizedTexts
from newsloom.operators.joins import shuffle_partitions

_CHUNKS_PER_SHARD = 2

_EXTENSION_DTYPE = np.dtype(
    [("key", "<u8"), ("first_doc", "<i8"), ("in_later_doc", "?")]
)
_REPEAT_DTYPE = np.dtype([("key", "<u8"), ("first_doc", "<i8")])

_RESULT_SCHEMA = (
    "doc_id bigint, text string, n_words bigint, n_removed bigint, "
    "repeats array<struct<start: bigint, length: bigint, source_id: bigint>>"
)


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 13, chunk_bytes: int = 6 << 20
) -> DataFrame:
    """Remove every run of `window` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched against
    the original input, and duplicates within a single document are kept. A task needs about 25 times
    `chunk_bytes` of memory, plus 25 times the longest text, since texts are never split. For a large
    corpus, set `chunk_bytes` as high as executor memory allows.

    Returns doc_id, text (the remaining text, including the whitespace around each removed span), n_words,
    n_removed and repeats: the removed spans as 0-based word offsets, each with its smallest source id.
    A null text has no words. Rows with a null id are dropped, and rows sharing an id count as one document.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = prepare_texts(docs)
    num_partitions = shuffle_partitions(docs.sparkSession)
    min_chunks = math.ceil(
        (texts.agg(F.sum(octet_length("text"))).first()[0] or 0) / chunk_bytes
    )
    processor = _ChunkProcessor(
        window,
        block=(window + 1) // 2,
        shards=max(min_chunks // _CHUNKS_PER_SHARD, num_partitions),
    )
    chunked = texts.withColumn(
        "chunk", expr(f"pmod(xxhash64(doc_id), {max(min_chunks, num_partitions)})")
    )

    def cogroup_with_chunks(
        matches: DataFrame, func: Callable[[pa.Table, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        cogrouped = chunked.groupBy("chunk").cogroup(matches.groupBy("chunk"))
        return cogrouped.applyInArrow(
            lambda chunk, packets: func(chunk, packets), schema
        )

    keys = chunked.groupBy("chunk").applyInArrow(
        lambda chunk: processor.blocks_and_probes(chunk),
        "shard bigint, packet binary, chunk bigint, indexed boolean",
    )
    hits = keys.groupBy("shard").applyInArrow(
        _probe_index, "chunk bigint, packet binary"
    )
    extensions = cogroup_with_chunks(
        hits, processor.extend, "shard bigint, packet binary, chunk bigint"
    )
    duplicates = extensions.groupBy("shard").applyInArrow(
        _confirm_duplicates, "chunk bigint, packet binary"
    )
    return cogroup_with_chunks(duplicates, processor.cut, _RESULT_SCHEMA)


@dataclass(frozen=True)
class _ChunkProcessor:
    """The deduplication steps that run on a single chunk of documents."""

    window: int
    block: int
    shards: int

    def blocks_and_probes(self, chunk: pa.Table) -> pa.Table:
        """Partition block and rolling-window keys by shard, emitting a window twice if multiple documents contain it.

        Keys are truncated to 32 bits here, since a false positive only costs an unconfirmed extension.
        """
        words = TokenizedTexts.of(chunk["text"])
        positions = words.window_starts(self.block)
        hashes = words.fingerprints(positions, self.block)
        row_ids = arrays.offsets_to_row_ids(words.bounds)[positions]
        blocks, _ = arrays.distinct(
            hashes[(positions - words.bounds[row_ids]) % self.block == 0]
        )
        key_indices, first_doc, last_doc = _doc_range_per_key(hashes, row_ids)
        probes = np.repeat(hashes[key_indices], 1 + (last_doc > first_doc))
        return pa.concat_tables(
            _pack_by_target(
                "shard",
                self._shard(keys),
                keys.astype("<u4"),
                chunk=chunk["chunk"][0],
                indexed=indexed,
            )
            for keys, indexed in ((blocks, True), (probes, False))
        )

    def extend(self, chunk: pa.Table, hits: pa.Table) -> pa.Table:
        """Expand each hit to all windows containing it, and emit each with its smallest doc id in this chunk."""
        words = TokenizedTexts.of(chunk["text"])
        positions = words.window_starts(self.block)
        hit_keys, _ = arrays.flatten(hits["packet"], "<u4")
        positions = positions[
            arrays.find_positions(
                words.fingerprints(positions, self.block).astype("<u4"), hit_keys
            )
            >= 0
        ]
        is_candidate = np.zeros(len(words.hashes), bool)
        for left_offset in range(self.window - self.block + 1):
            is_candidate[positions[positions >= left_offset] - left_offset] = True
        positions = words.window_starts(self.window)
        positions = positions[is_candidate[positions]]

        keys = words.fingerprints(positions, self.window)
        key_indices, first_doc, last_doc = _doc_range_per_key(
            keys, _doc_ids(chunk, words, positions)
        )
        extensions = np.rec.fromarrays(
            [keys[key_indices], first_doc, last_doc > first_doc], dtype=_EXTENSION_DTYPE
        )
        shards = self._shard(
            words.fingerprints(positions[key_indices], self.window, seed=1)
        )
        return _pack_by_target("shard", shards, extensions, chunk=chunk["chunk"][0])

    def cut(self, chunk: pa.Table, confirmed: pa.Table) -> pa.Table:
        """Merge windows that occur in an earlier document into spans, and remove those spans from the text."""
        words = TokenizedTexts.of(chunk["text"])
        duplicates, _ = arrays.flatten(confirmed["packet"], _REPEAT_DTYPE)
        positions = words.window_starts(self.window)
        matches = arrays.find_positions(
            words.fingerprints(positions, self.window), duplicates["key"].copy()
        )
        positions = positions[matches >= 0]
        source_ids = duplicates["first_doc"][matches[matches >= 0]]
        is_duplicate = source_ids < _doc_ids(chunk, words, positions)
        positions = positions[is_duplicate]
        source_ids = source_ids[is_duplicate]

        row_ids = arrays.offsets_to_row_ids(words.bounds)[positions]
        run_starts = np.flatnonzero(
            (np.diff(positions, prepend=0) > self.window)
            | (np.diff(row_ids, prepend=-1) > 0)
        )
        row_ids = row_ids[run_starts]
        starts = positions[run_starts]
        ends = np.maximum.reduceat(positions, run_starts) + self.window
        spans = pa.StructArray.from_arrays(
            [
                starts - words.bounds[row_ids],
                ends - starts,
                np.minimum.reduceat(source_ids, run_starts),
            ],
            names=["start", "length", "source_id"],
        )
        span_offsets = np.searchsorted(row_ids, np.arange(len(chunk) + 1))
        return pa.table(
            {
                "doc_id": chunk["doc_id"],
                "text": _remove_byte_ranges(
                    words, words.starts[starts], words.ends[ends - 1], span_offsets
                ),
                "n_words": words.counts,
                "n_removed": np.diff(
                    arrays.sizes_to_offsets(ends - starts)[span_offsets]
                ),
                "repeats": arrays.as_lists(spans, span_offsets),
            }
        )

    def _shard(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * np.uint64(self.shards) >> 32).view(np.int64)


def _probe_index(shard: pa.Table) -> pa.Table:
    """Return each chunk's probes that match an indexed block. Every block matches itself once, which is not a hit."""
    indexed = shard["indexed"].to_numpy()
    blocks, _ = _unpack(shard.filter(indexed), "<u4")
    probes, chunk_ids = _unpack(shard.filter(~indexed), "<u4")
    matches = arrays.find_positions(probes, blocks)
    hits = np.flatnonzero(matches >= 0)
    hits = hits[np.bincount(matches[hits])[matches[hits]] > 1]
    return _pack_by_target("chunk", chunk_ids[hits], probes[hits])


def _confirm_duplicates(shard: pa.Table) -> pa.Table:
    """Find the smallest doc id per extension, and emit it to the chunks where it occurs in a later document."""
    extensions, chunk_ids = _unpack(shard, _EXTENSION_DTYPE)
    keys = extensions["key"].copy()
    local_first = extensions["first_doc"].copy()
    group_ids = arrays.find_positions(keys, keys)
    global_first = local_first.copy()
    np.minimum.at(global_first, group_ids, local_first)
    is_duplicate = (local_first > global_first[group_ids]) | extensions["in_later_doc"]
    return _pack_by_target(
        "chunk",
        chunk_ids[is_duplicate],
        np.rec.fromarrays([keys, global_first[group_ids]], dtype=_REPEAT_DTYPE)[
            is_duplicate
        ],
    )


def _doc_range_per_key(
    keys: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each distinct key, return the index of one occurrence and the minimum and maximum doc id."""
    order = np.argsort(keys)
    starts = arrays.find_run_starts(keys[order])
    doc_ids = doc_ids[order]
    return (
        order[starts],
        np.minimum.reduceat(doc_ids, starts),
        np.maximum.reduceat(doc_ids, starts),
    )


def _doc_ids(
    chunk: pa.Table, words: TokenizedTexts, positions: np.ndarray
) -> np.ndarray:
    return np.repeat(chunk["doc_id"].to_numpy(), words.counts)[positions]


def _pack_by_target(
    target_col: str, targets: np.ndarray, values: np.ndarray, **constant_cols: object
) -> pa.Table:
    """Pack the values into one binary row per target, adding `constant_cols` to every row."""
    order = np.argsort(targets, kind="stable")
    starts = arrays.find_run_starts(targets[order])
    packets = arrays.as_binary(np.asarray(values[order]), np.append(starts, len(order)))
    constant_cols = {
        name: pa.repeat(value, len(starts)) for name, value in constant_cols.items()
    }
    return pa.table(
        {target_col: targets[order[starts]], "packet": packets, **constant_cols}
    )


def _unpack(packets: pa.Table, dtype: np.dtype | str) -> tuple[np.ndarray, np.ndarray]:
    values, offsets = arrays.flatten(packets["packet"], dtype)
    return values, np.repeat(packets["chunk"].to_numpy(), np.diff(offsets))


def _remove_byte_ranges(
    words: TokenizedTexts,
    starts: np.ndarray,
    ends: np.ndarray,
    span_offsets: np.ndarray,
) -> pa.Array:
    """Rebuild the texts without the given byte ranges."""
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[words.text_bounds[1:] - 1] = False
    for start, end in zip(starts.tolist(), ends.tolist()):
        keep_mask[start:end] = False
    offsets = (
        words.text_bounds
        - np.arange(len(span_offsets))
        - arrays.sizes_to_offsets(ends - starts)[span_offsets]
    )
    return arrays.as_binary(words.data[keep_mask], offsets).cast(pa.string())
