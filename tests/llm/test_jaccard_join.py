from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from newsloom.llm import jaccard_join, queries
from newsloom.llm.inputs import prefilter_by_ids
from newsloom.llm.jaccard_join import cluster_near_duplicates
from newsloom.llm.minhash import LshBanding, hash_shingles
from newsloom.sources.scratch import measure
from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    read_column_by_key,
    generate_text,
    with_ignored_rows,
)
from tests.support import data_dir, collect_tuples


def brute_force(texts):
    words = {doc_id: (text or "").lower().split() for doc_id, text in texts.items()}
    shingles = {
        doc_id: {tuple(doc_words[i : i + 5]) for i in range(max(len(doc_words) - 4, 1))}
        for doc_id, doc_words in words.items()
    }
    link_counts, clusters = dict.fromkeys(texts, 0), {
        doc_id: {doc_id} for doc_id in texts
    }
    for left, right in combinations(texts, 2):
        if 5 * len(shingles[left] & shingles[right]) >= 4 * len(
            shingles[left] | shingles[right]
        ):
            link_counts[left] += 1
            link_counts[right] += 1
            merged = clusters[left] | clusters[right]
            clusters |= dict.fromkeys(merged, merged)
    return [
        (n, min(clusters[n]), len(clusters[n]), link_counts[n], n == min(clusters[n]))
        for n in sorted(texts)
    ]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    template = generate_text(1, 200)
    chain_words = generate_text(2, 400).split()
    long_text = generate_text(3, 60_000)
    near_duplicates = [
        replace_words(
            template, rng.sample(range(200), rng.choice([0, 1, 1, 1, 2, 4, 6])), n
        )
        for n in range(150)
    ]
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    at_threshold = [
        generate_text(4, 104),
        generate_text(4, 84),
        generate_text(5, 104),
        generate_text(5, 83),
    ]
    edge_cases = [
        None,
        "",
        " \n",
        "one two",
        "One\ttwo",
        "two one",
        "a a a a a",
        "a a a a a a a",
        long_text,
        replace_words(long_text, [9]),
    ]
    all_texts = (
        near_duplicates
        + chain
        + at_threshold
        + edge_cases
        + [generate_text(100 + n, 50) for n in range(30)]
    )
    return dict(zip(rng.sample(range(-500, 500), len(all_texts)), all_texts))


@pytest.mark.parametrize("block_shingles", [1 << 19, 5000])
def test_clusters_and_link_counts_match_brute_force(spark, texts, block_shingles):
    result_df = cluster_near_duplicates(
        make_documents_df(spark, with_ignored_rows(texts)),
        block_shingles=block_shingles,
    )
    assert collect_tuples(result_df) == brute_force(texts)


def test_boilerplate_and_dense_clusters_skip_blockwise_verification(spark, monkeypatch):
    template = generate_text(1, 200)
    boilerplate = generate_text(2, 150)
    verified_tiles = []
    texts = {n: replace_words(template, [n], n) for n in range(200)}
    texts |= {n: f"{boilerplate} {generate_text(n, 50)}" for n in range(200, 400)}
    verify = jaccard_join._verify
    monkeypatch.setattr(
        jaccard_join,
        "_verify",
        lambda tiles, threshold: verified_tiles.append(tiles)
        or verify(tiles, threshold),
    )
    assert collect_tuples(
        cluster_near_duplicates(
            make_documents_df(spark, texts.items()), block_shingles=10_000
        )
    ) == brute_force(texts)
    assert verified_tiles[0].count() == 0


def test_query_matches_brute_force(spark):
    assert collect_tuples(
        queries.jaccard_join(spark, data_dir("sf0.001"))
    ) == brute_force(read_column_by_key("documents", size="sf0.001"))


def test_clustering_loosely_similar_documents_scales_near_linearly(spark, monkeypatch):
    rng = random.Random(0)
    template = generate_text(1, 200)
    verified_tiles = []
    costs = []
    verify = jaccard_join._verify
    monkeypatch.setattr(
        jaccard_join,
        "_verify",
        lambda tiles, threshold: verified_tiles.append(tiles)
        or verify(tiles, threshold),
    )
    for size in (600, 1200):
        texts = {
            n: replace_words(template, rng.sample(range(200), 3), n)
            for n in range(size)
        }
        result_df = cluster_near_duplicates(
            make_documents_df(spark, texts.items()),
            block_shingles=60_000,
            count_links=False,
        )
        assert collect_tuples(result_df) == [
            (*row[:3], row[4]) for row in brute_force(texts)
        ]
        costs.append(
            sum(verified_tiles.pop().count() for _ in range(len(verified_tiles)))
        )
    assert costs[1] < 2.6 * costs[0]


def test_prefilter_keeps_all_candidates_with_few_false_positives(spark):
    docs = spark.range(50_000).toDF("doc_id")
    passed_ids = {
        doc_id
        for (doc_id,) in collect_tuples(
            prefilter_by_ids(docs, measure(docs.where("doc_id < 5000")))
        )
    }
    assert passed_ids >= set(range(5000)) and len(passed_ids) < 7000


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(cluster_near_duplicates(make_documents_df(spark, []))) == []


def test_selects_most_selective_banding_that_meets_target_recall():
    banding = LshBanding.for_recall(0.8, 0.9999)
    assert (
        LshBanding(banding.bands - 1, banding.rows).recall(0.8)
        < 0.9999
        <= banding.recall(0.8)
    )
    assert LshBanding(256 // (banding.rows + 1), banding.rows + 1).recall(0.8) < 0.9999


def test_band_collision_rate_at_threshold_matches_theoretical_recall():
    banding = LshBanding.for_recall(0.8, 0.9)
    pairs = pa.array(
        generate_text(seed, num_words) for seed in range(2000) for num_words in (54, 44)
    )
    bands = banding.hashes(*hash_shingles(pairs, 5))
    assert np.mean((bands[0::2] == bands[1::2]).any(axis=1)) == pytest.approx(
        banding.recall(0.8), abs=0.025
    )
