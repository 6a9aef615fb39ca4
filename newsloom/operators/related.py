"""Related articles: find pairs with high TF-IDF cosine similarity without an all-pairs comparison.

Each distinct vector (a "text") gets a signature of terms sampled in proportion to their squared
weights (P-MinHash; Moulton and Jiang, 2018). Articles that match on a band of two hashes share a
bucket. Oversized buckets are split on additional hashes, as in an LSH forest, so the work per article
stays constant as the archive grows. Cosines are computed exactly, so no reported similarity is an estimate.

In a large archive, most texts in a bucket share little beyond its two hashes. Only compact sketches are
therefore shuffled to the buckets; full vectors are joined only where sketches cannot rule out a neighbour.

In a cluster of near-duplicates, most members have the same few central texts as nearest neighbours,
and splitting separates most members from them. A second stage therefore compares all members of
each oversized bucket with its most frequently selected neighbours.

The number of bands and the bucket size only control the cost of one LSH pass. Pairs near the
threshold and pairs in oversized buckets need more work. Recall is therefore measured after each pass,
and passes with new hash seeds and larger buckets are added until the target recall is reached.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, collect_list, desc, explode, expr, struct

from newsloom.functions.outlines import encode_sketches, decode_sketches
from newsloom.functions.vectors import top_k_per_row, from_matrix, hash_to_uniform
from newsloom.operators.joins import fits_broadcast, lookup_join, shuffle_partitions
from newsloom.operators.ordering import top_per_group
from newsloom.operators.recall import SimilarityFn, RecallBenchmark
from newsloom.sources.scratch import SizedFrame, materialize

NUM_BANDS = 32
BUCKET_SIZE = 256
TARGET_RECALL = 0.9

_HASHES_PER_BAND = 2
_MAX_SPLIT_BUCKETS_PER_TEXT = 3
_MAX_DOUBLINGS = 2
_ID_BYTES = 24
_PRODUCTS_PER_BATCH = 1 << 21
_SKETCHES_PER_BATCH = 2048
# Upper bound on the rounding error from multiplying sketches in single precision.
_ROUNDING_TOLERANCE = 1e-3
# Fallback when too few probes have neighbours for a reliable recall estimate. This many bands find
# 90% of the pairs at a cosine of 0.5, even if each text's high-weight terms have low weight in the other.
_MAX_BANDS_WITHOUT_RECALL_ESTIMATE = 128
# The cosine similarity of two articles that differ only in terms no other article contains.
_SHARED_SQUARED_NORM_SQL = (
    "aggregate(entries.weight, 0D, (total, weight) -> total + weight * weight)"
)


def find_related_articles(
    weights: DataFrame,
    k: int = 5,
    at_least: float = 0.5,
    target_recall: float = TARGET_RECALL,
    bands: int = NUM_BANDS,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return up to `k` neighbours per article in `terms.compute_tfidf` with cosine >= `at_least`, best first."""
    articles = materialize(_normalize_vectors(weights))
    texts = materialize(_deduplicate_vectors(articles.frame, k))
    vectors = articles.frame.selectExpr("news_id AS text_id", "entries")
    benchmark = RecallBenchmark.of(
        articles.bounding(vectors.toDF("id", "entries")),
        _make_cosine_scorer,
        k,
        at_least,
    )

    known_pairs = texts.frame.where(
        f"size(copies) > 1 AND shared_mass >= {at_least}"
    ).selectExpr("text_key", "explode(copies) AS other_id", "shared_mass AS similarity")
    for pass_index in count():
        candidates = _run_lsh_pass(
            texts,
            vectors,
            known_pairs,
            pass_index,
            k,
            at_least,
            bands,
            bucket_size << min(pass_index, _MAX_DOUBLINGS),
        )
        article_pairs = lookup_join(
            articles.frame.select("news_id", "text_key"), candidates, "text_key"
        )
        neighbours = top_per_group(
            article_pairs.where("other_id != news_id"),
            ["news_id"],
            [desc("similarity"), "other_id"],
            k,
        )
        recall_estimate = benchmark.measure(
            neighbours.withColumnRenamed("news_id", "id")
        )
        has_enough_bands = (
            pass_index + 1
        ) * bands >= _MAX_BANDS_WITHOUT_RECALL_ESTIMATE
        if recall_estimate.surely >= target_recall or (
            has_enough_bands and recall_estimate.share >= (1 + target_recall) / 2
        ):
            return neighbours.select("news_id", "other_id", "similarity")
        known_pairs = candidates.frame


def _run_lsh_pass(
    texts: SizedFrame,
    vectors: DataFrame,
    known_pairs: DataFrame,
    pass_index: int,
    k: int,
    at_least: float,
    bands: int,
    bucket_size: int,
) -> SizedFrame:
    """Bucket the texts using this pass's hash seeds, and merge the resulting candidates with `known_pairs`."""
    seeds = range(
        pass_index * bands * _HASHES_PER_BAND,
        (pass_index + 1) * bands * _HASHES_PER_BAND,
    )
    signature_udf = arrow_udf(
        lambda entries: _minhash_signatures(entries, seeds), "array<int>"
    )
    sketch_col = arrow_udf(lambda entries: encode_sketches(entries), "binary")(
        "entries"
    ).alias("outline")
    all_signatures = vectors.where("size(entries) > 0").select(
        "text_id", signature_udf("entries").alias("signature"), sketch_col
    )
    signatures = materialize(all_signatures.join(texts.frame, "text_id", "left_semi"))

    def merge_candidates(
        memberships: DataFrame, previous_pairs: DataFrame
    ) -> SizedFrame:
        assignments = materialize(
            _refine_buckets(memberships, at_least, bands, bucket_size).join(
                texts.frame, "text_id"
            )
        )
        candidates = _select_top_candidates(
            _compare_within_buckets(assignments, vectors, k, at_least).union(
                previous_pairs
            ),
            k,
        )
        assignments.release()
        return candidates

    memberships, oversized_memberships = _assign_buckets(
        signatures.frame, bands, bucket_size
    )
    candidates = merge_candidates(memberships, known_pairs)
    if oversized_memberships is not None:
        first_stage = candidates
        split_assignments = _collect_buckets_by_text(
            _assign_split_buckets(oversized_memberships, first_stage.frame, bucket_size)
        ).join(signatures.frame, "text_id")
        candidates = merge_candidates(
            split_assignments.withColumn("bucket", explode("buckets")),
            first_stage.frame,
        )
        first_stage.release()
    signatures.release()
    return candidates


def _make_cosine_scorer(probes: pa.RecordBatch) -> SimilarityFn:
    """Build an inverted index of the probes and return a function that scores a batch of vectors against them."""

    def to_coo(rows: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        flat_entries = rows["entries"].flatten()
        row_indices = np.repeat(
            np.arange(len(rows)), pc.list_value_length(rows["entries"]).to_numpy()
        )
        return (
            row_indices,
            flat_entries.field("term").to_numpy(),
            flat_entries.field("weight").to_numpy(),
        )

    order = np.argsort(to_coo(probes)[1])
    probe_indices, probe_terms, probe_weights = (
        column[order] for column in to_coo(probes)
    )

    def compute_cosines(rows: pa.RecordBatch) -> np.ndarray:
        row_indices, terms, weights = to_coo(rows)
        starts = np.searchsorted(probe_terms, terms)
        sizes = np.searchsorted(probe_terms, terms, "right") - starts
        dot_products = np.zeros(len(probes) * len(rows))
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(sizes) // _PRODUCTS_PER_BATCH)) + 1
        )
        for chunk in np.split(np.arange(len(sizes)), split_points):
            entry_indices = np.repeat(chunk, sizes[chunk])
            postings = (
                starts[entry_indices]
                + np.arange(len(entry_indices))
                - np.repeat(np.cumsum(sizes[chunk]) - sizes[chunk], sizes[chunk])
            )
            np.add.at(
                dot_products,
                probe_indices[postings] * len(rows) + row_indices[entry_indices],
                probe_weights[postings] * weights[entry_indices],
            )
        return dot_products.reshape(len(probes), -1)

    return compute_cosines


def _normalize_vectors(weights: DataFrame) -> DataFrame:
    """L2-normalize each article's weights, then drop the terms that occur in no other article."""
    shared_entries_sql = "collect_list(if(doc_freq > 1, struct(xxhash64(term) AS term, tfidf AS weight), NULL))"
    singleton_weights_sql = "collect_list(if(doc_freq > 1, NULL, tfidf))"
    # Sum the squares in sorted order so that duplicates get exactly the same norm.
    norm_sql = f"sqrt(aggregate(sort_array({shared_entries_sql}.weight || {singleton_weights_sql}), 0D, (total, weight) -> total + weight * weight))"
    by_article = weights.where("term != '' AND tfidf > 0").groupBy("news_id")
    return by_article.agg(
        expr(f"sort_array({shared_entries_sql}) AS entries"),
        expr(f"{norm_sql} AS length"),
    ).selectExpr(
        "news_id",
        "unhex(concat(lpad(hex(xxhash64(entries, length)), 16, '0'), hex(xxhash64(length, entries)))) AS text_key",
        "transform(entries, entry -> struct(entry.term AS term, entry.weight / length AS weight)) AS entries",
    )


def _deduplicate_vectors(articles: DataFrame, k: int) -> DataFrame:
    """Deduplicate vectors, identifying each by its lowest article ID. Any k + 1 `copies` suffice as neighbours."""
    keyed = articles.where("size(entries) > 0").selectExpr(
        "news_id", "text_key", f"{_SHARED_SQUARED_NORM_SQL} AS shared_mass"
    )
    by_text = top_per_group(keyed, ["text_key"], ["news_id"], k + 1).groupBy("text_key")
    aggregations = (
        "min(news_id) AS text_id",
        "collect_list(news_id) AS copies",
        "max(shared_mass) AS shared_mass",
    )
    return by_text.agg(*map(expr, aggregations))


def _minhash_signatures(entries: pa.ListArray, seeds: range) -> pa.ListArray:
    """Compute P-MinHash signatures: for each seed, the hash of the term with the smallest exponential variate."""
    flat_entries = entries.flatten()
    terms, term_indices = np.unique(
        flat_entries.field("term").to_numpy(), return_inverse=True
    )
    scales = (flat_entries.field("weight").to_numpy() ** -2).astype(np.float32)
    term_hashes = terms[term_indices] & 0x7FFFFFFF
    starts = entries.offsets.to_numpy()[:-1] - entries.offsets[0].as_py()
    signatures = np.empty((len(entries), len(seeds)), np.int32)
    for i, seed in enumerate(seeds):
        variates = (
            -np.log(hash_to_uniform(terms, seed)).astype(np.float32)[term_indices]
            * scales
        )
        # Positive floats sort like their bit patterns, so the minimum packed value identifies the argmin term.
        packed = (variates.view(np.int32).astype(np.int64) << 32) | term_hashes
        signatures[:, i] = np.minimum.reduceat(packed, starts) & 0x7FFFFFFF
    return from_matrix(signatures)


def _assign_buckets(
    texts: DataFrame, bands: int, bucket_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return each text's `bucket` per band, and the memberships of any oversized buckets that were split."""
    n_hashes = bands * _HASHES_PER_BAND
    depths = [_HASHES_PER_BAND]
    while depths[-1] < n_hashes:
        depths.append(min(n_hashes, 2 * depths[-1] - 1))
    bucket_keys = [
        f"xxhash64(band, slice(signature, band * {_HASHES_PER_BAND} + 1, {depth}))"
        for depth in depths
    ]
    # Texts with identical signatures can only be split by salting the bucket key.
    bucket_keys.append(
        f"xxhash64(bucket, pmod(xxhash64(text_id, bucket), ceil(2 * count / {bucket_size})))"
    )

    memberships = (
        texts.selectExpr("text_id", "outline", "signature || signature AS signature")
        .selectExpr("*", f"explode(sequence(0, {bands - 1})) AS band")
        .selectExpr("*", f"{bucket_keys[0]} AS bucket")
    )
    oversized_memberships, pending = None, memberships
    for finer_key in bucket_keys[1:]:
        oversized_buckets = materialize(
            pending.groupBy("bucket").count().where(f"count > {bucket_size}")
        )
        if not oversized_buckets.rows:
            break
        with_counts = lookup_join(memberships, oversized_buckets, "bucket", "left")
        if oversized_memberships is None:
            oversized_memberships = with_counts.where("count IS NOT NULL").select(
                "text_id", "bucket", "count"
            )
        memberships = with_counts.withColumn(
            "bucket", expr(f"if(count IS NULL, bucket, {finer_key})")
        ).drop("count")
        pending = (
            lookup_join(pending, oversized_buckets, "bucket")
            .withColumn("bucket", expr(finer_key))
            .drop("count")
        )
    return memberships, oversized_memberships


def _refine_buckets(
    memberships: DataFrame, at_least: float, bands: int, bucket_size: int
) -> DataFrame:
    """Split buckets into connected components by sketch similarity, and return each text's components as `buckets`."""
    bucket_members = _collect_bucket_members(memberships, "text_id", "outline")
    components = bucket_members.mapInArrow(
        lambda batches: _prefilter_candidates(batches, at_least), "texts array<bigint>"
    )
    # Merge identical components, as well as small ones with the same first text (at most one per band).
    bucket_key_sql = f"if(size(texts) * {bands} <= {bucket_size}, xxhash64(texts[0]), xxhash64(texts)) AS bucket"
    return _collect_buckets_by_text(
        components.selectExpr(bucket_key_sql, "texts").selectExpr(
            "explode(texts) AS text_id", "bucket"
        )
    )


def _collect_buckets_by_text(memberships: DataFrame) -> DataFrame:
    return memberships.groupBy("text_id").agg(expr("collect_set(bucket) AS buckets"))


def _collect_bucket_members(memberships: DataFrame, *fields: str) -> DataFrame:
    """Collect the `members` of each bucket with more than one member, sorted by `fields`."""
    return (
        memberships.select("bucket", *fields)
        .repartition(shuffle_partitions(memberships.sparkSession), "bucket")
        .groupBy("bucket")
        .agg(collect_list(struct(*fields)).alias("members"))
        .where("size(members) > 1")
        .selectExpr("sort_array(members) AS members")
    )


def _prefilter_candidates(
    batches: Iterator[pa.RecordBatch], at_least: float
) -> Iterator[pa.RecordBatch]:
    """Batch-multiply the sketches of equal-sized buckets, and yield groups of `texts` that may be similar."""
    for batch in batches:
        members = batch["members"].flatten()
        sizes = pc.list_value_length(batch["members"]).to_numpy()
        ids = members.field("text_id").to_numpy()
        starts = np.cumsum(sizes) - sizes
        components = []
        for size in np.unique(sizes):
            member_indices = starts[sizes == size, None] + np.arange(size)
            step = max(_SKETCHES_PER_BATCH // size, 1)
            for chunk in np.split(
                member_indices, range(step, len(member_indices), step)
            ):
                sketches = decode_sketches(
                    members.field("outline").take(chunk.ravel())
                ).reshape(*chunk.shape, -1)
                components.append(
                    _connected_components(
                        ids[chunk],
                        sketches @ sketches.mT >= at_least - _ROUNDING_TOLERANCE,
                    )
                )
        if components:
            yield pa.record_batch({"texts": pa.concat_arrays(components)})


def _connected_components(ids: np.ndarray, links: np.ndarray) -> pa.ListArray:
    """Return the connected components of two or more `ids`. `links` holds one adjacency matrix per bucket."""
    size = ids.shape[1]
    labels = None
    min_labels = np.tile(np.arange(size, dtype=np.int32), (len(ids), 1))
    while not np.array_equal(labels, min_labels):
        labels = np.take_along_axis(min_labels, min_labels, axis=1)
        min_labels = np.minimum(
            labels, np.where(links, labels[:, None], size).min(axis=2)
        )
    labels = (labels + size * np.arange(len(ids))[:, None]).ravel()
    order = np.argsort(labels, kind="stable")
    sizes = np.bincount(labels)
    offsets = np.r_[0, np.cumsum(sizes[sizes > 1])].astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, ids.ravel()[order[sizes[labels[order]] > 1]]
    )


def _assign_split_buckets(
    oversized_memberships: DataFrame, candidates: DataFrame, bucket_size: int
) -> DataFrame:
    """Assign each text to one sub-bucket of each of its largest buckets, and replicate a bucket's hub texts to all."""
    in_degrees = candidates.groupBy(expr("other_id AS text_id")).agg(
        expr("count(*) AS chosen")
    )
    hub_candidates = oversized_memberships.join(in_degrees, "text_id")
    hubs = top_per_group(
        hub_candidates, ["bucket"], [desc("chosen"), "text_id"], bucket_size
    )
    n_parts_sql = f"ceil(count / {bucket_size})"
    assignments = top_per_group(
        oversized_memberships,
        ["text_id"],
        [desc("count"), "bucket"],
        _MAX_SPLIT_BUCKETS_PER_TEXT,
    ).selectExpr("text_id", "bucket", f"pmod(xxhash64(text_id), {n_parts_sql}) AS part")
    replicated_hubs = hubs.selectExpr(
        "text_id", "bucket", f"explode(sequence(0, {n_parts_sql} - 1)) AS part"
    )
    return assignments.union(replicated_hubs).selectExpr(
        "text_id", "xxhash64(bucket, part) AS bucket"
    )


def _select_top_candidates(candidates: DataFrame, k: int) -> SizedFrame:
    """Keep the top k + 1 candidates per text, since one of them may be the article itself."""
    deduplicated = candidates.groupBy("text_key", "other_id").agg(
        expr("max(similarity) AS similarity")
    )
    return materialize(
        top_per_group(
            deduplicated, ["text_key"], [desc("similarity"), "other_id"], k + 1
        ).drop("rank")
    )


def _compare_within_buckets(
    assignments: SizedFrame, vectors: DataFrame, k: int, at_least: float
) -> DataFrame:
    """Join the vectors to their buckets, and return the top (text_key, other_id, similarity) rows in each."""
    assigned_ids = SizedFrame(
        assignments.frame.select("text_id"),
        assignments.rows,
        _ID_BYTES * assignments.rows,
    )
    if fits_broadcast(assigned_ids):
        vectors = lookup_join(vectors, assigned_ids, "text_id", "left_semi")
    memberships = assignments.frame.join(vectors, "text_id").withColumn(
        "bucket", explode("buckets")
    )
    buckets = _collect_bucket_members(
        memberships, "text_id", "text_key", "copies", "entries"
    )
    matches = buckets.mapInArrow(
        lambda batches: _compare(batches, k, at_least),
        "text_key binary, copies array<bigint>, similarity double",
    )
    return matches.selectExpr("text_key", "explode(copies) AS other_id", "similarity")


def _compare(
    batches: Iterator[pa.RecordBatch], k: int, at_least: float
) -> Iterator[pa.RecordBatch]:
    """Compute pairwise cosines per bucket, and yield the `copies` of each member's top `k` neighbours."""
    for batch in filter(len, batches):
        members = batch["members"].flatten()
        entries = members.field("entries")
        member_indices = pc.list_parent_indices(entries).to_numpy()
        terms, weights = (
            entries.flatten().field(name).to_numpy() for name in ("term", "weight")
        )
        offsets = np.r_[0, np.cumsum(pc.list_value_length(batch["members"]).to_numpy())]
        query_indices = []
        neighbour_indices = []
        similarities = []
        for start, end in pairwise(offsets):
            entry_slice = slice(*np.searchsorted(member_indices, [start, end]))
            cosines = _pairwise_cosines(
                member_indices[entry_slice] - start,
                terms[entry_slice],
                weights[entry_slice],
                end - start,
            )
            columns, top_cosines = top_k_per_row(cosines, min(k, end - start - 1))
            rows, positions = np.nonzero(top_cosines >= at_least)
            query_indices.append(start + rows)
            neighbour_indices.append(start + columns[rows, positions])
            similarities.append(top_cosines[rows, positions])
        yield pa.record_batch(
            {
                "text_key": members.field("text_key").take(
                    np.concatenate(query_indices)
                ),
                "copies": members.field("copies").take(
                    np.concatenate(neighbour_indices)
                ),
                "similarity": np.concatenate(similarities),
            }
        )


def _pairwise_cosines(
    rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_rows: int
) -> np.ndarray:
    """Compute pairwise cosines of sparse unit vectors, using a dense matrix of the terms shared by two or more."""
    _, term_indices, term_counts = np.unique(
        terms, return_inverse=True, return_counts=True
    )
    columns = np.cumsum(term_counts > 1)
    is_shared = (term_counts > 1)[term_indices]
    dense = np.zeros((n_rows, columns[-1]))
    dense[rows[is_shared], columns[term_indices[is_shared]] - 1] = weights[is_shared]
    cosines = dense @ dense.T
    np.fill_diagonal(cosines, -np.inf)
    return cosines
