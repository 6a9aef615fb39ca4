"""Near-duplicate detection with SimHash (Charikar, 2002), using exact tile-by-tile comparison.

The Hamming distance between two fingerprints is at least the difference of their popcounts.
Fingerprints are therefore grouped into tiles by popcount, and an equi-join pairs only the tiles whose
popcounts are within the radius. Within a tile pair, all fingerprints are compared by XOR and popcount.

A single popcount over all 64 bits would still leave a third of all pairs as candidates. The same bound
holds for the sum over sections of the fingerprint, so popcounts are taken per section, with enough
sections that about one tile of fingerprints shares the same counts. Comparisons per fingerprint then
grow only as O(log^2 n) in the corpus size, with no false negatives. When many near-duplicates skew
a few cells, the number of sections is increased for as long as the estimated cost keeps falling.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
)

from newsloom.llm import arrays
from newsloom.llm.inputs import prepare_texts
from newsloom.llm.words import iter_text_chunks, extract_words
from newsloom.operators import graph
from newsloom.operators.joins import lookup_join, salted_join, shuffle_partitions
from newsloom.sources.scratch import SizedFrame, materialize

FINGERPRINT_BITS = 64

# Half this many sections is already enough to split 10^12 random fingerprints into tile-sized cells.
_MAX_SECTIONS = 32

# Approximate overhead of joining two tiles, measured in fingerprint comparisons.
_TILE_PAIR_COST = 4096

_SHINGLES_PER_BATCH = 1 << 15
_EDGES_PER_FOREST = 1 << 18


@dataclass(frozen=True)
class SimHashConfig:
    """Shingle length (`shingle_words`) and maximum Hamming distance (`radius`). `tile_size` does not affect results."""

    radius: int = 2
    shingle_words: int = 3
    seed: int = 42
    tile_size: int = 1024


def find_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return doc_id, hex `fingerprint`, `component_id` and a `kept` flag for every document.

    `component_id` is the minimum doc_id in the connected component, and that document is the one kept.
    Null and wordless texts have fingerprint zero, which matches like any other. Documents with a null id
    are dropped, and rows sharing an id count as one document. Duplicate fingerprints are compared only once.
    """
    doc_fingerprints = materialize(fingerprints(docs, config))
    by_fingerprint = doc_fingerprints.frame.groupBy("fingerprint")
    distinct_fingerprints = materialize(
        by_fingerprint.agg(F.min("doc_id").alias("least_id"), count("*").alias("count"))
    )
    edges = materialize(
        graph.symmetrize_edges(
            find_spanning_edges(distinct_fingerprints, config).withColumn(
                "weight", lit(1)
            )
        )
    )
    labels = graph.connected_components(edges).toDF("fingerprint", "label")
    labelled = materialize(
        distinct_fingerprints.frame.hint("merge").join(labels, "fingerprint")
    ).frame
    components = labelled.groupBy("label").agg(
        F.min("least_id").alias("reached"), count("*").alias("count")
    )
    component_ids = salted_join(
        labelled.select("fingerprint", "label"),
        components.drop("count"),
        "label",
        counts=components,
    )
    fingerprint_components = distinct_fingerprints.frame.join(
        component_ids, "fingerprint", "left"
    )
    doc_components = salted_join(
        doc_fingerprints.frame.hint("merge"),
        fingerprint_components,
        "fingerprint",
        counts=distinct_fingerprints.frame,
        spread_by="doc_id",
    )
    return doc_components.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "coalesce(reached, least_id) AS component_id",
        "doc_id = coalesce(reached, least_id) AS kept",
    )


def fingerprints(docs: DataFrame, config: SimHashConfig = SimHashConfig()) -> DataFrame:
    """Compute each doc_id's bigint `fingerprint`, setting the bits that are set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Repeated shingles all count, and a text
    shorter than a shingle is treated as one shingle. Long texts are processed in 1 MB chunks.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches_by_bytes(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": _compute_fingerprints(batch["text"], config),
                }
            )

    return prepare_texts(docs).mapInArrow(
        fingerprint_batches, "doc_id bigint, fingerprint bigint"
    )


def find_spanning_edges(
    distinct_fingerprints: SizedFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return (src, dst) edges with the same connected components as the full set of fingerprint pairs within the radius."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_buffer, num_edges = [], 0
        for batch in batches:
            (left_values, left_offsets), (right_values, right_offsets) = (
                arrays.flatten_list_column(batch[side]) for side in ("one", "other")
            )
            for left, right in zip(
                np.split(left_values, left_offsets[1:-1]),
                np.split(right_values, right_offsets[1:-1]),
            ):
                matches = np.flatnonzero(
                    np.bitwise_count((left[:, None] ^ right).view(np.uint64))
                    <= config.radius
                )
                if len(matches):
                    edge_buffer.append(
                        np.stack(
                            [left[matches // len(right)], right[matches % len(right)]]
                        )
                    )
                    num_edges += len(matches)
                if num_edges > _EDGES_PER_FOREST:
                    yield _spanning_forest(np.hstack(edge_buffer))
                    edge_buffer, num_edges = [], 0
        if edge_buffer:
            yield _spanning_forest(np.hstack(edge_buffer))

    return (
        candidate_tile_pairs(distinct_fingerprints, config)
        .mapInArrow(compare_tiles, "src bigint, dst bigint")
        .distinct()
    )


def candidate_tile_pairs(
    distinct_fingerprints: SizedFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return the pairs of tiles (`one`, `other`) whose popcounts are within the radius of each other.

    A cell holds the fingerprints with the same per-section popcounts. Skewed cells are hash-partitioned
    into several tiles, so each join key compares just one tile against a stream of others.
    """
    sections, cells = _partition_into_cells(distinct_fingerprints, config)
    with_cell = distinct_fingerprints.frame.select(
        "fingerprint", sections.cell("fingerprint").alias("cell")
    )
    with_tile_counts = lookup_join(with_cell, cells, "cell", counts=cells.frame)
    by_tile = with_tile_counts.groupBy(
        "cell", expr("pmod(xxhash64(fingerprint), tiles) AS tile")
    )
    tiles = materialize(by_tile.agg(collect_list("fingerprint").alias("other"))).frame

    cell_offsets = lit(sections.steps(config.radius)).cast("array<bigint>")
    source_tiles = tiles.toDF("from_cell", "from_tile", "one").withColumn(
        "step", explode(cell_offsets)
    )
    with_neighbours = lookup_join(
        source_tiles.withColumn("cell", col("from_cell") + col("step")), cells, "cell"
    )
    probes = with_neighbours.selectExpr(
        "cell",
        "explode(sequence(if(step = 0, from_tile, 0), tiles - 1)) AS tile",
        "one",
    )
    # This stage is compute-heavy for its data size, so set the partition count explicitly instead of by size.
    repartitioned = probes.repartition(
        shuffle_partitions(tiles.sparkSession), "cell", "tile"
    )
    return repartitioned.join(tiles.hint("merge"), ["cell", "tile"]).select(
        "one", "other"
    )


def _partition_into_cells(
    distinct_fingerprints: SizedFrame, config: SimHashConfig
) -> tuple[BitSections, SizedFrame]:
    """Choose the sections by estimated cost, and return them with each cell's fingerprint `count` and number of `tiles`."""
    min_sections = len(
        BitSections.for_size(distinct_fingerprints.rows, config.tile_size).widths
    )
    best_cost = math.inf
    for sections in map(BitSections.even, range(min_sections, _MAX_SECTIONS + 1, 2)):
        cell_counts = distinct_fingerprints.frame.groupBy(
            sections.cell("fingerprint").alias("cell")
        ).count()
        with_tile_counts = cell_counts.selectExpr(
            "*", f"ceil(count / {config.tile_size}) AS tiles"
        )
        cells = materialize(
            with_tile_counts, pairs="coalesce(sum(double(count) * count), 0)"
        )
        cost = len(sections.steps(config.radius)) * (
            cells.totals["pairs"] + _TILE_PAIR_COST * cells.rows
        )
        if cost >= best_cost:
            break
        best, best_cost = (sections, cells), cost
        if cells.totals["pairs"] <= 2 * config.tile_size * distinct_fingerprints.rows:
            break
    return best


@dataclass(frozen=True)
class BitSections:
    """A split of the fingerprint into contiguous bit ranges, whose popcounts are the digits of a mixed-radix cell id."""

    widths: tuple[int, ...]

    @classmethod
    def even(cls, num_sections: int) -> BitSections:
        """Split the fingerprint into `num_sections` sections of roughly equal width."""
        return cls(
            tuple(
                end - start
                for start, end in pairwise(
                    FINGERPRINT_BITS * i // num_sections
                    for i in range(num_sections + 1)
                )
            )
        )

    @classmethod
    def for_size(cls, num_fingerprints: int, tile_size: int) -> BitSections:
        """Choose the fewest sections for which a random fingerprint's expected cell size is at most `tile_size`."""
        for sections in map(cls.even, range(1, _MAX_SECTIONS + 1)):
            collision_probability = math.prod(
                math.comb(2 * width, width) / 4**width for width in sections.widths
            )
            if num_fingerprints * collision_probability <= tile_size:
                break
        return sections

    @property
    def strides(self) -> list[int]:
        """The place value of each section's popcount in the cell id."""
        return [
            math.prod(width + 1 for width in self.widths[:i])
            for i in range(len(self.widths))
        ]

    def cell(self, fingerprint_col: str) -> Column:
        """Compute the cell id from the named bigint fingerprint column."""
        masks = (
            ((1 << width) - 1) << (end - width)
            for width, end in zip(self.widths, accumulate(self.widths))
        )
        signed_masks = (
            mask - (mask >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)
            for mask in masks
        )
        popcounts = (
            bit_count(col(fingerprint_col).bitwiseAND(lit(mask).cast("bigint")))
            for mask in signed_masks
        )
        return sum(
            popcount.cast("bigint") * stride
            for popcount, stride in zip(popcounts, self.strides)
        )

    def steps(self, radius: int) -> list[int]:
        """Return the non-negative cell id offsets reachable within `radius` bit flips; symmetry covers the negative ones."""
        offsets = {0}
        for _ in range(radius):
            offsets |= {
                offset + sign * stride
                for offset in offsets
                for stride in self.strides
                for sign in (1, -1)
            }
        return sorted(offset for offset in offsets if offset >= 0)


def _compute_fingerprints(texts: pa.Array, config: SimHashConfig) -> np.ndarray:
    margins = sum(
        _bit_vote_margins(chunk, config)
        for chunk in iter_text_chunks(texts, config.shingle_words - 1)
    )
    return np.packbits(margins > 0, bitorder="little").view("<i8")


def _bit_vote_margins(texts: pa.Array, config: SimHashConfig) -> np.ndarray:
    """Hash each shingle as a slice of the whitespace-normalized text, and return ones minus zeros for each text and bit."""
    words, offsets = extract_words(pc.ascii_lower(texts))
    data, word_starts = arrays.flatten(pc.binary_join_element_wise(words, b"", b" "))
    n_words = np.diff(offsets)
    n_shingles = np.where(
        n_words > 0, np.maximum(n_words - config.shingle_words + 1, 1), 0
    )
    first_words = arrays.concat_ranges(offsets[:-1], n_shingles)
    row_ids = arrays.offsets_to_row_ids(arrays.sizes_to_offsets(n_shingles))
    shingle_ends = (
        word_starts[
            np.minimum(first_words + config.shingle_words, offsets[row_ids + 1])
        ]
        - 1
    )

    text_bytes = data.tobytes()
    votes = np.zeros((len(texts), FINGERPRINT_BITS), np.int64)
    for start in range(0, len(first_words), _SHINGLES_PER_BATCH):
        batch = slice(start, start + _SHINGLES_PER_BATCH)
        shingles = map(
            text_bytes.__getitem__,
            map(
                slice,
                word_starts[first_words[batch]].tolist(),
                shingle_ends[batch].tolist(),
            ),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(config.seed)), "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
            -1, FINGERPRINT_BITS
        )
        # Sum four 16-bit counters at a time as one uint64; a batch is too small for any of them to overflow.
        row_starts = arrays.find_run_starts(row_ids[batch])
        votes[row_ids[batch][row_starts]] += np.add.reduceat(
            bits.astype(np.uint16).view(np.uint64), row_starts
        ).view(np.uint16)
    return 2 * votes - n_shingles[:, None]


def _spanning_forest(edges: np.ndarray) -> pa.RecordBatch:
    """Reduce a 2 x N edge array to one edge from each non-root fingerprint to the minimum of its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"src": nodes[non_roots], "dst": nodes[roots[non_roots]]})
