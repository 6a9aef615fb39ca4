"""Approximate nearest-neighbour search by cosine similarity for every row of a large vector table.

A k-means tree partitions the space into cells of roughly equal size, and each point searches its own cell.
One such iteration shuffles every vector once, regardless of table size. It misses neighbours across
cell boundaries, so each iteration builds a new tree with different boundaries. Recall is measured
after every iteration, and the search continues until it meets the target.

When new trees stop improving recall, points also probe other cells: those whose boundary is closer than `reach`
times the distance to the k-th neighbour in the point's own block. `reach` increases up to 1, where the result is exact.

No tree can separate identical vectors, so oversized cells are also salted into blocks. Duplicates
match each other within their own block, at distance 0, and do not probe other blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import count, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    desc,
    isnotnull,
    lit,
)

from newsloom.functions.vectors import (
    top_k_per_row,
    from_matrix,
    is_nonzero,
    to_matrix,
    l2_normalize,
)
from newsloom.operators.joins import DEFAULT_BROADCAST_BYTES, shuffle_partitions
from newsloom.operators.ordering import top_per_group
from newsloom.operators.recall import SimilarityFn, RecallBenchmark
from newsloom.sources.scratch import SizedFrame, materialize

CELL_SIZE = 1000
SEARCH_RADIUS = 0.0
TARGET_RECALL = 0.95

# The search radius grows by one step after any iteration that finds at most this fraction of the missing neighbours.
_MIN_GAIN = 0.1
_SEARCH_RADIUS_STEP = 0.15

# The children of node n are numbered from n * _BRANCHING_FACTOR + 1; the root is 0.
_BRANCHING_FACTOR = 256
_MAX_DEPTH = 5
_BLOCK_BITS = 21
_SAMPLES_PER_CHILD = 64
_KMEANS_ITERATIONS = 8
_MATMUL_BATCH_ROWS = 512
_EPSILON = 1e-9


@dataclass
class CellTree:
    """A k-means tree: `centres` holds each internal node's child centroids, and `blocks` each cell's block count."""

    centres: dict[int, np.ndarray] = field(default_factory=dict)
    blocks: dict[int, int] = field(default_factory=dict)

    def shared(self, spark: SparkSession) -> Callable[[], CellTree]:
        """Broadcast the tree as plain data and return a function that rebuilds it inside a task."""
        broadcast_data = spark.sparkContext.broadcast((self.centres, self.blocks))
        return lambda: CellTree(*broadcast_data.value)

    def cells_of(self, points: np.ndarray, node: int = 0) -> np.ndarray:
        """Return the leaf cell under `node` that contains each point."""
        if node not in self.centres:
            return np.full(len(points), node)
        cells = (
            node * _BRANCHING_FACTOR
            + 1
            + _nearest_centroids(points, self.centres[node])
        )
        for child in self.centres.keys() & set(cells.tolist()):
            in_child = cells == child
            cells[in_child] = self.cells_of(points[in_child], child)
        return cells

    def cells_near(
        self, points: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell with the indices of the points that are inside it or within their radius of its boundary."""
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if node not in self.centres:
                yield node, rows
                continue
            centres = self.centres[node]
            distances = _squared_distances(points[rows], centres)
            nearest = distances.argmin(axis=1)
            centre_distances = np.sqrt(
                np.maximum(_squared_distances(centres[nearest], centres), 0)
            )
            in_range = (
                distances - distances.min(axis=1, keepdims=True)
                < 2 * centre_distances * radii[rows, None]
            )
            in_range[np.arange(len(rows)), nearest] = True
            children = np.flatnonzero(in_range.any(axis=0)).tolist()
            stack += [
                (node * _BRANCHING_FACTOR + 1 + child, rows[in_range[:, child]])
                for child in children
            ]


def find_nearest_neighbors(
    rows: DataFrame,
    key: str,
    k: int,
    reach: float = SEARCH_RADIUS,
    cell_size: int = CELL_SIZE,
    target_recall: float = TARGET_RECALL,
) -> DataFrame:
    """Return the `k` nearest neighbours of each row with a non-zero `vector`, as (`key`, other, similarity)."""
    spark = rows.sparkSession
    normalized = rows.where(is_nonzero("vector")).select(
        col(key).alias("id"), l2_normalize("vector").alias("vector")
    )
    points = materialize(normalized, dimensions="coalesce(max(size(vector)), 1)")
    # Increase the cell size if the tree would otherwise exceed the broadcast size limit.
    max_cells = DEFAULT_BROADCAST_BYTES // (16 * points.totals["dimensions"])
    cell_size = max(cell_size, points.rows // max_cells)
    benchmark = RecallBenchmark.of(points, _make_cosine_scorer, k)
    top_k = None
    recall = 0.0
    expected_rows = points.rows * min(k, points.rows - 1)
    for iteration in count():
        hash_exprs = (
            f"xxhash64(id, {iteration}) AS salt",
            f"xxhash64(vector, {iteration}) AS fingerprint",
        )
        salted = points.bounding(points.frame.selectExpr("*", *hash_exprs))
        top_k = _merged(
            _search(
                salted, _build_cell_tree(salted, cell_size).shared(spark), k, reach
            ),
            top_k,
            k,
        )
        previous_recall = recall
        recall = benchmark.measure(top_k.frame).share
        if reach >= 1 or (recall >= target_recall and top_k.rows == expected_rows):
            return top_k.frame.withColumnRenamed("id", key)
        if recall >= target_recall or recall - previous_recall <= _MIN_GAIN * (
            1 - previous_recall
        ):
            reach = min(reach + _SEARCH_RADIUS_STEP, 1)


def _merged(found: DataFrame, previous: SizedFrame | None, k: int) -> SizedFrame:
    """Merge the new pairs with `previous`, materialize the top `k` per id, and release `previous`."""
    pairs = (found.union(previous.frame) if previous else found).repartition("id")
    deduplicated = pairs.groupBy("id", "other").agg(
        F.max("similarity").alias("similarity")
    )
    top_k = materialize(
        top_per_group(deduplicated, ["id"], [desc("similarity"), "other"], k).drop(
            "rank"
        )
    )
    if previous:
        previous.release()
    return top_k


def _make_cosine_scorer(probes: pa.RecordBatch) -> SimilarityFn:
    probe_vectors = to_matrix(probes["vector"])
    return lambda rows: probe_vectors @ to_matrix(rows["vector"]).T


def _search(
    points: SizedFrame, tree: Callable[[], CellTree], k: int, reach: float
) -> DataFrame:
    """Return each point's top candidate pairs from its own block and from every block it probes."""
    id_type = points.frame.schema["id"].dataType.simpleString()
    pair_schema = f"id {id_type}, other {id_type}, similarity double"
    num_partitions = shuffle_partitions(points.frame.sparkSession)

    def search_block(block: pa.Table) -> pa.Table:
        return pa.table(_search_within_block(pa.concat_batches(block.to_batches()), k))

    def search_and_route(block: pa.Table) -> pa.Table:
        return _search_and_route_block(block, tree(), k, reach)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _search_routed_queries(batches, k)

    by_block = (
        _assign_cells(points.frame, tree)
        .repartition(num_partitions, "block")
        .groupBy("block")
    )
    if not reach:
        return by_block.applyInArrow(search_block, pair_schema)
    routed = by_block.applyInArrow(
        search_and_route,
        f"block bigint, id {id_type}, vector array<double>, bar double",
    )
    sorted_by_block = routed.repartition(num_partitions, "block").sortWithinPartitions(
        "block", isnotnull("bar")
    )
    return sorted_by_block.mapInArrow(search_partition, pair_schema)


def _build_cell_tree(points: SizedFrame, cell_size: int) -> CellTree:
    """Split oversized cells level by level, running k-means on a bounded sample of each cell's distinct vectors."""
    spark = points.frame.sparkSession
    tree = CellTree()
    assigned = points.frame.withColumn("cell", lit(0))
    cell_stats = [(0, points.rows, points.rows)]
    for _ in range(_MAX_DEPTH):
        oversized_cells = [
            (
                cell,
                n_distinct,
                min(_BRANCHING_FACTOR, math.ceil(n_distinct / cell_size)),
            )
            for cell, _, n_distinct in cell_stats
            if n_distinct > 3 * cell_size
        ]
        if not oversized_cells:
            break
        split_plan = spark.createDataFrame(
            pa.table(
                list(zip(*oversized_cells, strict=True)),
                ["cell", "different", "children"],
            )
        )
        sample = assigned.join(broadcast(split_plan), "cell").where(
            f"pmod(fingerprint, different) < children * {_SAMPLES_PER_CHILD}"
        )
        by_cell = (
            sample.selectExpr("bigint(cell)", "children", "fingerprint", "vector")
            .distinct()
            .groupBy("cell")
        )
        for row in by_cell.applyInArrow(
            _split_cell, "cell bigint, centres array<array<double>>"
        ).collect():
            tree.centres[row.cell] = np.array(row.centres)
        assigned = _assign_cells(points.frame, tree.shared(spark))
        cell_stats = (
            assigned.groupBy("cell")
            .agg(F.count("*"), approx_count_distinct("fingerprint", 0.1))
            .collect()
        )
    tree.blocks = {
        cell: min(math.ceil(size / (4 * cell_size)), 1 << _BLOCK_BITS)
        for cell, size, _ in cell_stats
    }
    return tree


def _split_cell(sample: pa.Table) -> pa.Table:
    points = to_matrix(sample.sort_by("fingerprint")["vector"])
    centres = points[: sample["children"][0].as_py()]
    for _ in range(_KMEANS_ITERATIONS):
        _, assignments, cluster_sizes = np.unique(
            _nearest_centroids(points, centres), return_inverse=True, return_counts=True
        )
        centres = (
            np.stack([np.bincount(assignments, coords) for coords in points.T], axis=1)
            / cluster_sizes[:, None]
        )
    return pa.table({"cell": sample["cell"][:1], "centres": [centres.tolist()]})


def _assign_cells(points: DataFrame, tree: Callable[[], CellTree]) -> DataFrame:
    """Add each point's `cell` and `block` as columns."""

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            cells, get_block_count = (
                tree().cells_of(to_matrix(batch["vector"])),
                tree().blocks.get,
            )
            blocks = (cells << _BLOCK_BITS) + batch["salt"].to_numpy() % [
                get_block_count(cell, 1) for cell in cells.tolist()
            ]
            yield batch.append_column("cell", pa.array(cells)).append_column(
                "block", pa.array(blocks)
            )

    return points.mapInArrow(
        assign_partition, f"{points.schema.toDDL()}, cell bigint, block bigint"
    )


def _search_and_route_block(
    block: pa.Table, tree: CellTree, k: int, reach: float
) -> pa.Table:
    """Emit a block's members and route each as a query to other blocks that may hold closer neighbours.

    `bar` is the similarity threshold set by the query's k-th neighbour in its own block. It is null for member rows.
    """
    block_id = block["block"][0].as_py()
    points = to_matrix(block["vector"])
    thresholds = np.maximum(
        _top_k_neighbors(points, points, k, skip_self=True)[1][:, -1], -2
    )
    radii = np.where(
        thresholds < -1.5, 4, reach * np.sqrt(np.maximum(2 - 2 * thresholds, 0))
    )
    query_indices = np.flatnonzero(thresholds < 1 - _EPSILON)
    source_chunks = [np.arange(len(points))]
    target_chunks = [np.full(len(points), block_id)]
    for cell, rows in tree.cells_near(points[query_indices], radii[query_indices]):
        other_blocks = np.setdiff1d(
            (cell << _BLOCK_BITS) + np.arange(tree.blocks.get(cell, 0)), block_id
        )
        source_chunks.append(np.tile(query_indices[rows], len(other_blocks)))
        target_chunks.append(np.repeat(other_blocks, len(rows)))
    source_rows = np.concatenate(source_chunks)
    target_blocks = np.concatenate(target_chunks)
    return pa.table(
        {
            "block": target_blocks,
            "id": block["id"].take(source_rows),
            "vector": from_matrix(points[source_rows]),
            "bar": pa.array(thresholds[source_rows], mask=target_blocks == block_id),
        }
    )


def _search_routed_queries(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Search one block at a time, holding its members in memory and streaming any number of queries against them."""
    for (_, is_query), runs in groupby(_split_block_runs(batches), key=itemgetter(0)):
        if not is_query:
            members = pa.concat_batches([rows for _, rows in runs])
            points = to_matrix(members["vector"])
            yield _search_within_block(members, k)
            continue
        for _, queries in runs:
            thresholds = queries["bar"].to_numpy(zero_copy_only=False)[:, None]
            yield _build_neighbor_pairs(
                queries,
                members,
                *_top_k_neighbors(to_matrix(queries["vector"]), points, k),
                bars=thresholds,
            )


def _split_block_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """Split batches wherever the block changes, or a block's member rows end and its query rows begin."""
    for batch in filter(len, batches):
        run_keys = 2 * batch["block"].to_numpy() + batch["bar"].is_valid().to_numpy(
            zero_copy_only=False
        )
        boundaries = [0, *(np.flatnonzero(np.diff(run_keys)) + 1).tolist(), len(batch)]
        for start, stop in pairwise(boundaries):
            yield divmod(int(run_keys[start]), 2), batch.slice(start, stop - start)


def _search_within_block(members: pa.RecordBatch, k: int) -> pa.RecordBatch:
    points = to_matrix(members["vector"])
    return _build_neighbor_pairs(
        members, members, *_top_k_neighbors(points, points, k, skip_self=True), bars=-2
    )


def _build_neighbor_pairs(
    queries: pa.RecordBatch,
    members: pa.RecordBatch,
    neighbor_indices: np.ndarray,
    similarities: np.ndarray,
    bars: np.ndarray | int,
) -> pa.RecordBatch:
    rows, cols = np.nonzero(similarities > bars)
    neighbor_ids = members["id"].take(neighbor_indices[rows, cols])
    return pa.record_batch(
        {
            "id": queries["id"].take(rows),
            "other": neighbor_ids,
            "similarity": similarities[rows, cols],
        }
    )


def _top_k_neighbors(
    queries: np.ndarray, points: np.ndarray, k: int, skip_self: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    neighbor_indices = np.empty((len(queries), k), np.int64)
    similarities = np.empty((len(queries), k))
    for start in range(0, len(queries), _MATMUL_BATCH_ROWS):
        chunk = slice(start, start + _MATMUL_BATCH_ROWS)
        dot_products = queries[chunk] @ points.T
        if skip_self:
            np.fill_diagonal(dot_products[:, chunk], -np.inf)
        neighbor_indices[chunk], similarities[chunk] = top_k_per_row(dot_products, k)
    return neighbor_indices, similarities


def _nearest_centroids(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half_squared_norms = (centres**2).sum(axis=1) / 2
    chunks = np.split(
        points, range(_MATMUL_BATCH_ROWS, len(points), _MATMUL_BATCH_ROWS)
    )
    return np.concatenate(
        [(chunk @ centres.T - half_squared_norms).argmax(axis=1) for chunk in chunks]
    )


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centres.T
        + (centres**2).sum(axis=1)
    )
