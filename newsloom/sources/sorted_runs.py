"""Runs of rows sorted by key hash, where a point lookup reads a few kilobytes regardless of the row count.

Spark hash-partitions a run into segments and sorts each one. A segment is a single file with three sections:

1. small blocks of rows, each a compressed Arrow batch;
2. a fixed-size index entry per block, holding its offset and a Bloom filter;
3. the fence keys (the maximum hash of each block), followed by the block count.

A lookup routes each key to its segment, locates its block using the fence keys, and checks the Bloom
filter before reading the block. Parquet's own statistics are not suitable: a reader has to fetch them
for every block, and with blocks this small they make up a large share of the file.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsloom.functions.common import record
from newsloom.sources import blobs

ROWS_PER_SEGMENT = 1 << 20
ROWS_PER_BLOCK = 256

# Ten bits per row and five hash functions give a false positive rate of about 1%.
_BLOOM_FILTER_BITS = 10 * ROWS_PER_BLOCK
_BLOOM_FILTER_HASHES = 5

_INDEX_ENTRY_DTYPE = np.dtype(
    [
        ("offset", "<i8"),
        ("size", "<i4"),
        ("plain_size", "<i4"),
        ("filter", "u1", _BLOOM_FILTER_BITS // 8),
    ]
)
_FENCE_DTYPE = np.dtype("<i8")
_HASH_COLUMN = "_hash"


def segment_count(rows: int) -> int:
    """Return the number of segments needed for the given row count."""
    return math.ceil(rows / ROWS_PER_SEGMENT)


def write(rows: DataFrame, key: str, folder: str, segments: int) -> None:
    """Write a sorted run with the given number of segments. `folder` must be a fully qualified URI."""
    arrow_schema = _segment_schema(rows.schema)

    def write_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data_batches = (
            batch.filter(batch[_HASH_COLUMN].is_valid()).cast(arrow_schema)
            for batch in batches
        )
        with blobs.create_file(f"{folder}/{TaskContext.get().partitionId()}") as stream:
            _write_blocks(stream, _slice_into_blocks(data_batches))
        yield from ()

    hashed_df = rows.withColumn(_HASH_COLUMN, xxhash64(key)).withColumn(
        "_segment", pmod(_HASH_COLUMN, lit(segments))
    )
    # A null-hash placeholder row forces empty segments to be written too, so a missing file is always an error.
    placeholders_df = rows.sparkSession.range(segments, numPartitions=1).toDF(
        "_segment"
    )
    segmented_df = hashed_df.unionByName(placeholders_df, allowMissingColumns=True)
    segmented_df = segmented_df.repartitionById(
        segments, col("_segment").cast("int")
    ).sortWithinPartitions(_HASH_COLUMN)
    segmented_df.drop("_segment").mapInArrow(write_segment, "nothing int").collect()


def find(
    keys: DataFrame, key: str, runs: Mapping[str, int], schema: StructType
) -> DataFrame:
    """Return each row whose key hash matches one of `keys`, once. `runs` maps run folders to segment counts."""
    arrow_schema = _segment_schema(schema)
    num_partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_segment = (
                pa.table(batch)
                .group_by("segment", use_threads=False)
                .aggregate([(_HASH_COLUMN, "list")])
            )
            for segment_path, segment_hashes in zip(
                by_segment["segment"].to_pylist(), by_segment[f"{_HASH_COLUMN}_list"]
            ):
                with blobs.open_file(segment_path) as file:
                    yield from search_segment(
                        file, segment_hashes.values.to_numpy(), arrow_schema
                    )

    runs_col = array(
        *(
            record(folder=lit(folder), segments=lit(count))
            for folder, count in runs.items()
        )
    )
    hashes_df = keys.select(xxhash64(key).alias(_HASH_COLUMN)).distinct()
    routed_df = hashes_df.select(_HASH_COLUMN, inline(runs_col)).selectExpr(
        f"folder || '/' || string(pmod({_HASH_COLUMN}, segments)) AS segment",
        # With more partitions than segments, split each segment into hash ranges to spread it across tasks.
        f"shiftrightunsigned({_HASH_COLUMN}, 48) * ceil({num_partitions} / segments) DIV 65536 AS stretch",
        _HASH_COLUMN,
    )
    lookups_df = routed_df.repartition(
        num_partitions, "segment", "stretch"
    ).sortWithinPartitions("segment", _HASH_COLUMN)
    return lookups_df.mapInArrow(search_partition, schema)


def search_segment(
    file: pa.NativeFile, hashes: np.ndarray, arrow_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Read the rows with the given hashes from one segment."""
    fences_end = file.size() - _FENCE_DTYPE.itemsize
    num_blocks = int(
        np.frombuffer(file.read_at(_FENCE_DTYPE.itemsize, fences_end), _FENCE_DTYPE)[0]
    )
    fences_start = fences_end - num_blocks * _FENCE_DTYPE.itemsize
    fences = np.frombuffer(
        file.read_at(fences_end - fences_start, fences_start), _FENCE_DTYPE
    )

    # Rows with the same key may span several blocks.
    hashes_by_block: dict[int, list[int]] = {}
    for key_hash, first_block, last_block in zip(
        hashes.tolist(),
        fences.searchsorted(hashes),
        fences.searchsorted(hashes, "right"),
    ):
        for block_index in range(first_block, min(last_block + 1, num_blocks)):
            hashes_by_block.setdefault(block_index, []).append(key_hash)
    for block_index, block_hashes in hashes_by_block.items():
        entry = np.frombuffer(
            file.read_at(
                _INDEX_ENTRY_DTYPE.itemsize,
                fences_start - (num_blocks - block_index) * _INDEX_ENTRY_DTYPE.itemsize,
            ),
            _INDEX_ENTRY_DTYPE,
        )[0]
        if (
            np.unpackbits(entry["filter"])[_bloom_bit_positions(np.array(block_hashes))]
            .all(axis=1)
            .any()
        ):
            uncompressed = pa.decompress(
                file.read_at(entry["size"], entry["offset"]),
                entry["plain_size"],
                "zstd",
            )
            block = pa.ipc.read_record_batch(uncompressed, arrow_schema)
            yield block.filter(
                pc.is_in(block[_HASH_COLUMN], pa.array(block_hashes))
            ).drop_columns(_HASH_COLUMN)


def _segment_schema(schema: StructType) -> pa.Schema:
    return pa.schema(
        [
            *(field.with_nullable(True) for field in to_arrow_schema(schema)),
            (_HASH_COLUMN, pa.int64()),
        ]
    )


def _slice_into_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, ROWS_PER_BLOCK)
            for start in range(0, len(batch), ROWS_PER_BLOCK)
        )


def _write_blocks(stream: pa.NativeFile, blocks: Iterable[pa.RecordBatch]) -> None:
    index_entries, fences, offset = [], [], 0
    for block in blocks:
        hashes = block[_HASH_COLUMN].to_numpy()
        bloom_bits = np.zeros(_BLOOM_FILTER_BITS, bool)
        bloom_bits[_bloom_bit_positions(hashes)] = True
        uncompressed = block.serialize()
        compressed_size = stream.write(pa.compress(uncompressed, "zstd"))
        index_entries.append(
            (offset, compressed_size, uncompressed.size, np.packbits(bloom_bits))
        )
        fences.append(hashes[-1])
        offset += compressed_size
    stream.write(
        np.array(index_entries, _INDEX_ENTRY_DTYPE).tobytes()
        + np.array([*fences, len(fences)], _FENCE_DTYPE).tobytes()
    )


def _bloom_bit_positions(hashes: np.ndarray) -> np.ndarray:
    """Return the Bloom filter bit positions for each hash.

    Hashes in a block share their high bits and their remainder modulo the segment count, so they are remixed first.
    """
    multipliers = np.uint64(0x9E3779B97F4A7C15) ** np.arange(
        1, _BLOOM_FILTER_HASHES + 1, dtype=np.uint64
    )
    return (hashes.view(np.uint64)[:, None] * multipliers >> 32) % _BLOOM_FILTER_BITS
