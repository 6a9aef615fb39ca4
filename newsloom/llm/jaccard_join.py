"""Similarity self-join of documents on the Jaccard similarity of their word n-grams.

1. Exact duplicates are collapsed, and each text gets MinHash band hashes, sized for a target recall.
2. A shuffle on the band hashes finds the LSH buckets with several texts. Those texts are the
   candidates. Any that share too few n-grams with the union of all other candidates are pruned.
3. Candidates are grouped into families by leader, the minimum id hash across their buckets, and each
   family is split into blocks of bounded size. A tile is a pair of blocks that share a bucket, and a
   task verifies it on the full n-gram sets. Pairs never become rows, and a set is shuffled once per tile.
4. Each tile returns link counts and a spanning forest, whose connected components are the clusters.

A large family of near-duplicates would still need a quadratic number of tiles. However, two texts that
each contain most of a template must overlap heavily. Texts close enough to their family's template for
this bound to guarantee every link form a core, whose links are counted without pairwise verification.

When only the clusters are needed, any texts known to be connected can be a core. An initial pass then
compares each block with the first blocks only, which also connects most of a loosely similar family.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, greatest, lit, size

from newsloom.llm import arrays
from newsloom.llm.inputs import prefilter_by_ids, prepare_texts
from newsloom.llm.minhash import LshBanding, hash_shingles, compute_jaccard_matrix
from newsloom.operators import graph
from newsloom.operators.joins import salted_join
from newsloom.sources.scratch import SizedFrame, materialize

# Minimum number of shingles a text counts as in a block. This also bounds the number of texts per block.
_MIN_DOC_WEIGHT = 512

# Small enough for the shingles to stay in the CPU cache across all hash functions.
_SIGNATURE_SLICE_BYTES = 512 << 10


def cluster_near_duplicates(
    docs: DataFrame,
    ngram: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    block_shingles: int = 1 << 19,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents by linking pairs whose word n-gram sets have a Jaccard similarity of at least `threshold`.

    Texts are lowercased and split on ASCII whitespace. A text with fewer than `ngram` words is linked
    only to texts with the same words, and all blank and null texts are linked to each other.
    There are no false positives. A pair exactly at the threshold is found with probability `recall`,
    and more similar pairs with much higher probability.

    Returns doc_id, class_id (the minimum id in the document's connected component), class_size,
    n_links (the number of other documents linked to it, including exact duplicates) and kept (doc_id = class_id).
    If `count_links` is false, n_links is omitted and links that cannot change a cluster are not verified.
    Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    texts = prepare_texts(docs)
    signatures = materialize(
        _compute_signatures(texts, ngram, LshBanding.for_recall(threshold, recall))
    ).frame
    unique_docs = signatures.groupBy("digest").agg(
        expr("min(doc_id) AS doc_id"),
        expr("count(*) AS count"),
        expr("first(bands) AS bands"),
    )
    unique_docs = materialize(unique_docs).frame

    candidates, buckets = _find_candidates(unique_docs)
    unpruned_sets = materialize(
        _with_shingle_sets(
            prefilter_by_ids(texts, candidates).join(candidates.frame, "doc_id"), ngram
        )
    )
    shingle_sets = materialize(_prune_unmatchable(unpruned_sets.frame, threshold)).frame
    unpruned_sets.release()
    members = _assign_blocks(
        _with_core_flag(shingle_sets, threshold, block_shingles), block_shingles
    )
    linked = _links(
        members.frame,
        _replicate_to_tiles(
            members.frame, buckets, shingle_sets, first_only=not count_links
        ),
        threshold,
    )
    if not count_links and members.totals["later"]:
        remaining = _assign_blocks(
            _regroup_by_component(
                members.frame.where("part > 0"), linked, block_shingles
            ),
            block_shingles,
        ).frame
        linked = linked.union(
            _links(
                remaining,
                _replicate_to_tiles(remaining, buckets, shingle_sets),
                threshold,
            )
        )
    clusters = _build_clusters(signatures, unique_docs, linked)
    return clusters if count_links else clusters.drop("n_links")


def _compute_signatures(texts: DataFrame, ngram: int, banding: LshBanding) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches_by_bytes(batches, _SIGNATURE_SLICE_BYTES):
            shingles, offsets = hash_shingles(batch["text"], ngram)
            digests = [
                xxhash.xxh3_128_digest(doc_shingles.tobytes())
                for doc_shingles in np.split(shingles, offsets[1:-1])
            ]
            bands = arrays.as_lists(
                banding.hashes(shingles, offsets).ravel(),
                np.arange(len(offsets)) * banding.bands,
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "digest": digests, "bands": bands}
            )

    return texts.mapInArrow(
        hash_batches, "doc_id bigint, digest binary, bands array<bigint>"
    )


def _find_candidates(unique_docs: DataFrame) -> tuple[SizedFrame, DataFrame]:
    """Return the texts that share an LSH bucket, with their leader and shared bands, and the buckets with their sizes.

    Leaders are chosen by hash, so a bucket's texts have few distinct leaders regardless of id order.
    """
    doc_bands = unique_docs.selectExpr(
        "doc_id", "count AS copies", "explode(bands) AS band"
    )
    buckets = doc_bands.groupBy("band").agg(
        expr("count(*) AS count"), expr("min(xxhash64(doc_id)) AS leader")
    )
    buckets = materialize(buckets.where("count > 1")).frame
    shared_bands = salted_join(
        doc_bands, buckets.drop("count"), "band", counts=buckets, spread_by="doc_id"
    )
    by_doc = shared_bands.groupBy("doc_id", "copies")
    return (
        materialize(
            by_doc.agg(
                expr("min(leader) AS leader"), expr("collect_list(band) AS bands")
            )
        ),
        buckets,
    )


def _with_shingle_sets(candidates: DataFrame, ngram: int) -> DataFrame:
    """Replace `text` with its distinct `shingles` and add the `weight` used to size blocks."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches_by_bytes(batches):
            shingles, offsets = hash_shingles(batch["text"], ngram)
            doc_sets = [
                arrays.distinct(doc_shingles)[0]
                for doc_shingles in np.split(shingles.view(np.int64), offsets[1:-1])
            ]
            column = arrays.as_lists(
                np.concatenate(doc_sets),
                arrays.sizes_to_offsets(list(map(len, doc_sets))),
            )
            yield batch.drop_columns("text").append_column("shingles", column)

    shingle_sets = candidates.mapInArrow(
        shingle_batches,
        f"{candidates.drop('text').schema.toDDL()}, shingles array<bigint>",
    )
    return shingle_sets.withColumn(
        "weight", greatest(size("shingles"), lit(_MIN_DOC_WEIGHT))
    )


def _prune_unmatchable(shingle_sets: DataFrame, threshold: float) -> DataFrame:
    """Drop texts that cannot reach the threshold because too many of their shingles occur in no other candidate.

    This clears, at linear cost, the hot buckets of pages that share only boilerplate.
    """
    by_shingle = shingle_sets.selectExpr(
        "doc_id", "explode(shingles) AS shingle"
    ).groupBy("shingle")
    doc_freqs = by_shingle.agg(
        expr("min(doc_id) AS doc_id"), expr("count(*) AS holders")
    )
    unshared_counts = (
        doc_freqs.where("holders = 1")
        .groupBy("doc_id")
        .agg(expr("count(*) AS unshared"))
    )
    can_match = f"coalesce(unshared, 0) <= {1 - threshold}D * size(shingles) + 1e-6"
    return (
        shingle_sets.join(unshared_counts, "doc_id", "left")
        .where(can_match)
        .drop("unshared")
    )


def _with_core_flag(
    shingle_sets: DataFrame, threshold: float, block_shingles: int
) -> DataFrame:
    """Add a `core` flag marking the texts in the core of a family that spans multiple blocks."""
    by_leader = shingle_sets.groupBy("leader").agg(
        _num_blocks_expr(block_shingles), expr("count(*) AS count")
    )
    large_families = materialize(by_leader.where("parts > 1"))
    members = shingle_sets.drop("shingles")
    if not large_families.rows:
        return members.withColumn("core", lit(False))
    core_ids = materialize(
        _find_core_members(shingle_sets, large_families.frame, threshold)
    ).frame
    return members.join(
        core_ids.withColumn("core", lit(True)), "doc_id", "left"
    ).fillna({"core": False})


def _regroup_by_component(
    members: DataFrame, linked: DataFrame, block_shingles: int
) -> DataFrame:
    """Turn each large connected component of `members` into a core, using the links found so far."""
    labelled = members.select("doc_id", "copies", "leader", "bands", "weight").join(
        _label_components(linked), "doc_id", "left"
    )
    labelled = materialize(
        labelled.withColumn("label", coalesce("label", "doc_id"))
    ).frame
    is_large = expr(f"4 * sum(weight) > {block_shingles} AS core")
    components = labelled.groupBy("label").agg(is_large, expr("count(*) AS count"))
    flagged = salted_join(
        labelled,
        components.drop("count"),
        "label",
        counts=components,
        spread_by="doc_id",
    )
    return flagged.withColumn("leader", expr("if(core, label, leader)")).drop("label")


def _assign_blocks(members: DataFrame, block_shingles: int) -> SizedFrame:
    """Assign each text a `family` and a block index, `part`, within it. Each core is a separate family."""
    agg_exprs = [
        "count(*) AS count",
        "min(doc_id) AS family",
        "sum(copies) AS family_copies",
    ]
    families = materialize(
        members.groupBy("leader", "core").agg(
            _num_blocks_expr(block_shingles), *map(expr, agg_exprs)
        )
    ).frame
    with_family = salted_join(
        members, families, ["leader", "core"], counts=families, spread_by="doc_id"
    )
    return materialize(
        with_family.withColumn("part", _block_index_expr()), later="count_if(part > 0)"
    )


def _num_blocks_expr(block_shingles: int) -> Column:
    return expr(f"int(least(count(*), ceil(sum(weight) / {block_shingles}))) AS parts")


def _block_index_expr() -> Column:
    return expr("int(pmod(xxhash64(doc_id, 1), parts))")


def _find_core_members(
    shingle_sets: DataFrame, large_families: DataFrame, threshold: float
) -> DataFrame:
    """Return the ids of texts close to their family's template: the shingles in most texts of its first block."""
    members = shingle_sets.select("doc_id", "leader", "shingles")
    members = salted_join(
        members, large_families, "leader", counts=large_families, spread_by="doc_id"
    ).withColumn("part", _block_index_expr())

    def build_template(block: pa.Table) -> pa.Table:
        shingles, counts = arrays.distinct(
            arrays.flatten_list_column(block["shingles"])[0]
        )
        majority_shingles = shingles[2 * counts > len(block)]
        column = arrays.as_lists(
            majority_shingles, np.array([0, len(majority_shingles)])
        )
        return (
            block.select(["leader", "parts"])
            .slice(0, 1)
            .append_column("template", column)
        )

    first_blocks = members.where("part = 0").groupBy("leader")
    templates = first_blocks.applyInArrow(
        build_template, "leader bigint, parts int, template array<bigint>"
    )
    block_templates = templates.selectExpr(
        "leader", "explode(sequence(0, parts - 1)) AS part", "template"
    )
    # x and y are linked if their overlap reaches t / (1 + t) of |x| + |y|, and it is at least |x∩T| + |y∩T| - |T|.
    min_overlap = f"{threshold / (1 + threshold)}D * size(shingles) + 1e-6"
    is_near_template = f"size(array_intersect(shingles, template)) - size(template) / 2 >= {min_overlap}"
    return (
        members.join(block_templates, ["leader", "part"])
        .where(is_near_template)
        .select("doc_id")
    )


def _replicate_to_tiles(
    members: DataFrame,
    buckets: DataFrame,
    shingle_sets: DataFrame,
    first_only: bool = False,
) -> DataFrame:
    """Replicate each shingle set to the tiles that pair its block with the blocks of the families in its buckets.

    With `first_only`, at least one of a tile's two blocks must be the first block of its family.
    """
    doc_bands = members.selectExpr(
        "doc_id", "family", "part", "parts", "core", "explode(bands) AS band"
    )
    band_families = doc_bands.selectExpr(
        "band", "family AS host", "parts AS host_parts"
    ).distinct()
    collisions = salted_join(
        doc_bands, band_families, "band", counts=buckets, spread_by="doc_id"
    )
    comparisons = collisions.where("NOT core OR host != family").select(
        "doc_id", "family", "part", "host", "host_parts"
    )
    doc_block = "struct(family, part)"
    host_block = "struct(host AS family, host_part AS part)"
    return (
        shingle_sets.join(comparisons.distinct(), "doc_id")
        .withColumn(
            "host_part",
            expr(
                f"explode(sequence(0, if({first_only} AND part > 0, 0, host_parts - 1)))"
            ),
        )
        .selectExpr(
            f"least({doc_block}, {host_block}) AS left_block",
            f"greatest({doc_block}, {host_block}) AS right_block",
            f"{doc_block} <= {host_block} AS on_left",
            f"{doc_block} >= {host_block} AS on_right",
            "doc_id",
            "copies",
            "shingles",
        )
    )


def _links(members: DataFrame, tiles: DataFrame, threshold: float) -> DataFrame:
    """Return the union of the links verified in the tiles and the links implied within each core."""
    core_links = members.where("core").selectExpr(
        "doc_id", "family_copies - copies AS links", "family AS root"
    )
    return materialize(_verify(tiles, threshold)).frame.unionByName(core_links)


def _label_components(linked: DataFrame) -> DataFrame:
    edges = linked.where("doc_id != root").selectExpr(
        "doc_id AS src", "root AS dst", "1 AS weight"
    )
    return graph.connected_components(materialize(graph.symmetrize_edges(edges))).toDF(
        "doc_id", "label"
    )


def _verify(tiles: DataFrame, threshold: float) -> DataFrame:
    """For each tile, count each text's `links` and find its `root`, the minimum id in its connected component."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        ids = tile["doc_id"].to_numpy()
        copies = tile["copies"].to_numpy()
        left, right = (
            np.flatnonzero(tile[side].to_numpy()) for side in ("on_left", "on_right")
        )
        adjacency = np.zeros((len(ids), len(ids)), bool)
        adjacency[np.ix_(left, right)] = (
            compute_jaccard_matrix(
                *arrays.flatten_list_column(tile["shingles"]), left, right
            )
            >= threshold
        )
        np.fill_diagonal(adjacency, False)
        src, dst = np.nonzero(adjacency | adjacency.T)

        link_counts = np.zeros(len(ids), np.int64)
        roots = np.arange(len(ids))
        np.add.at(link_counts, src, copies[dst])
        while (roots[src] != roots[dst]).any():
            np.minimum.at(roots, roots[src], roots[dst])
            while (roots != roots[roots]).any():
                roots = roots[roots]
        has_links = link_counts > 0
        return pa.table(
            {
                "doc_id": ids[has_links],
                "links": link_counts[has_links],
                "root": ids[roots[has_links]],
            }
        )

    return tiles.groupBy("left_block", "right_block").applyInArrow(
        verify_tile, "doc_id bigint, links bigint, root bigint"
    )


def _build_clusters(
    signatures: DataFrame, unique_docs: DataFrame, linked: DataFrame
) -> DataFrame:
    """Merge the spanning forests of all tiles and propagate each text's results to its exact duplicates."""
    link_counts = linked.groupBy("doc_id").agg(expr("sum(links) AS links"))
    labelled = unique_docs.join(_label_components(linked), "doc_id", "left").join(
        link_counts, "doc_id", "left"
    )
    labelled = materialize(
        labelled.selectExpr(
            "digest",
            "doc_id",
            "count",
            "coalesce(label, doc_id) AS label",
            "coalesce(links, 0) + count - 1 AS n_links",
        )
    ).frame
    clusters = labelled.groupBy("label").agg(
        expr("min(doc_id) AS class_id"),
        expr("sum(count) AS class_size"),
        expr("count(*) AS count"),
    )
    clustered = salted_join(
        labelled, clusters.drop("count"), "label", counts=clusters, spread_by="doc_id"
    )
    by_digest = clustered.select("digest", "class_id", "class_size", "n_links")
    documents = signatures.select("doc_id", "digest")
    documents = salted_join(
        documents, by_digest, "digest", counts=labelled, spread_by="doc_id"
    )
    return documents.selectExpr(
        "doc_id", "class_id", "class_size", "n_links", "doc_id = class_id AS kept"
    )
