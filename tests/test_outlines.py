"""Tests for pruning candidate article pairs with vector sketches. All texts are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from newsloom.functions.outlines import encode_sketches, decode_sketches
from newsloom.functions.vectors import normalize_rows
from newsloom.operators import related
from tests.support import frame, collect_tuples


def test_sketches_are_compact_and_upper_bound_cosine_similarity():
    rng = np.random.default_rng(0)
    terms = rng.integers(-(2**63), 2**63, 3000)
    weights = np.zeros((120, len(terms)))
    for row, size in zip(weights, [1, 2, 20, 80, 300, 3000] * 20):
        row[rng.choice(min(3 * size, len(terms)), size, replace=False)] = rng.lognormal(
            size=size
        )
    vectors = normalize_rows(weights)
    sparse_vectors = pa.array(
        [
            [{"term": terms[n], "weight": row[n]} for n in np.flatnonzero(row)]
            for row in vectors
        ]
    )
    sketches = encode_sketches(sparse_vectors[1:])
    assert np.all(
        decode_sketches(sketches) @ decode_sketches(sketches).T
        >= vectors[1:] @ vectors[1:].T - 1e-5
    )
    assert len(sketches[2].as_py()) < 100


def test_vectors_of_dissimilar_texts_in_same_bucket_are_not_shuffled(
    spark, monkeypatch
):
    rng = random.Random(0)
    shuffled_count = spark.sparkContext.accumulator(0)
    original_compare = related._compare

    def counting_compare(batches, *args):
        for batch in batches:
            shuffled_count.add(len(batch["members"].flatten()))
            yield from original_compare([batch], *args)

    monkeypatch.setattr(related, "_compare", counting_compare)
    documents = [
        {"topic": 2.0, **{f"w{n}": 1.0 for n in rng.sample(range(9000), 20)}}
        for _ in range(200)
    ]
    documents += [{**term_weights, "more": 0.5} for term_weights in documents[:50]]
    rows = [
        (news_id, term, weight, 2)
        for news_id, term_weights in enumerate(documents)
        for term, weight in term_weights.items()
    ]
    related_df = related.find_related_articles(
        frame(spark, "news_id bigint, term string, tfidf double, doc_freq int", rows)
    )
    near_duplicate_pairs = [(n, n + 200) for n in range(50)] + [
        (n + 200, n) for n in range(50)
    ]
    assert collect_tuples(related_df, "news_id", "other_id") == near_duplicate_pairs
    assert shuffled_count.value == len(near_duplicate_pairs)
