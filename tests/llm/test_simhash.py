from __future__ import annotations

import random
import re

import pytest
import xxhash

from newsloom.llm import queries, simhash
from newsloom.llm.simhash import SimHashConfig
from newsloom.sources.scratch import materialize, measure
from tests.llm.corpus import (
    ascii_lower,
    make_documents_df,
    replace_words,
    read_column_by_key,
    generate_text,
    with_ignored_rows,
)
from tests.support import data_dir, frame, collect_tuples


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def label_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find, edge))
        parent[max_root] = min_root
    return {node: find(node) for node in nodes}


def find_pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= radius
    ]


def brute_force(texts):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    component_ids = label_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 2)
    )
    return [
        (
            doc_id,
            f"{fingerprints[doc_id]:016x}",
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in sorted(texts)
    ]


def test_query_matches_brute_force(spark):
    assert collect_tuples(
        queries.simhash_components(spark, data_dir("sf0.01"))
    ) == brute_force(read_column_by_key("documents"))


def test_edge_cases_and_near_duplicate_cluster_match_brute_force(spark, either_join):
    edge_cases = [
        None,
        "",
        " \t\n",
        "One",
        "oNE",
        "a  B",
        "a\vb",
        "É b c",
        "é b c",
        "a b",
        "a b c d",
        generate_text(1, 40_000),
    ]
    near_duplicates = [
        replace_words(generate_text(2, 900), range(offset, 900, 180), offset)
        for offset in range(90)
    ]
    texts = dict(enumerate([*edge_cases, *near_duplicates, *near_duplicates[:30]], -5))
    expected = brute_force(texts)
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 10
    assert (
        collect_tuples(
            simhash.find_near_duplicates(
                make_documents_df(spark, with_ignored_rows(texts)),
                SimHashConfig(tile_size=3),
            )
        )
        == expected
    )


@pytest.mark.parametrize("texts", [{}, {1: "alone"}])
def test_handles_empty_or_single_document_input(spark, texts):
    assert collect_tuples(
        simhash.find_near_duplicates(make_documents_df(spark, texts.items()))
    ) == brute_force(texts)


@pytest.mark.parametrize(("radius", "tile_size"), [(0, 16), (2, 1), (2, 4096), (3, 8)])
def test_spanning_edges_preserve_components_for_any_tile_size(spark, radius, tile_size):
    rng = random.Random(radius)
    values = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(60))]
    for _ in range(700):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    fingerprints = {value - (value >> 63 << 64): value for value in values}
    distinct_fingerprints = measure(
        frame(spark, "fingerprint bigint", zip(fingerprints))
    )
    edges = collect_tuples(
        simhash.find_spanning_edges(
            distinct_fingerprints, SimHashConfig(radius=radius, tile_size=tile_size)
        )
    )
    assert label_connected_components(
        fingerprints, edges
    ) == label_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, radius)
    )


@pytest.mark.parametrize("in_crowd", ["false", "id % 3 = 0"])
def test_comparisons_per_fingerprint_stay_bounded_as_corpus_grows(spark, in_crowd):
    near_duplicate_expr = "xxhash64(0) ^ (xxhash64(id, 1) & xxhash64(id, 2) & xxhash64(id, 3) & xxhash64(id, 4))"

    def comparisons_per_fingerprint(num_rows):
        fingerprints_df = spark.range(num_rows).selectExpr(
            f"if({in_crowd}, {near_duplicate_expr}, xxhash64(id)) AS fingerprint"
        )
        pairs_df = simhash.candidate_tile_pairs(materialize(fingerprints_df.distinct()))
        return pairs_df.selectExpr("sum(size(one) * size(other))").first()[0] / num_rows

    assert (
        comparisons_per_fingerprint(2_000_000)
        < 3 * comparisons_per_fingerprint(100_000)
        < 30_000
    )
