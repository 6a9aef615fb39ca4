from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import strategies as st

from newsloom.llm import queries
from newsloom.llm.hashed_ngrams import HeadVocabulary, fit_head_vocabulary
from newsloom.llm.inputs import prepare_texts
from newsloom.llm.resampling import ResamplingConfig, resample
from tests.llm.corpus import (
    ascii_lower,
    make_documents_df,
    read_column_by_key,
    generate_text,
    with_ignored_rows,
)
from tests.support import data_dir, frame, collect_tuples


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def hash_ngrams_to_buckets(text, num_buckets):
    words = tokenize(text)
    return [
        zlib.crc32(ngram.encode()) % num_buckets
        for ngram in [*words, *map(" ".join, zip(words, words[1:]))]
    ]


def brute_force(texts, target_texts, config=ResamplingConfig()):
    num_buckets = config.buckets
    features = {
        doc_id: hash_ngrams_to_buckets(text, num_buckets)
        for doc_id, text in texts.items()
    }
    corpus_counts = Counter(
        bucket for buckets in features.values() for bucket in buckets
    )
    target_counts = Counter(
        bucket
        for text in target_texts
        for bucket in hash_ngrams_to_buckets(text, num_buckets)
    )
    corpus_total = corpus_counts.total() + num_buckets
    target_total = target_counts.total() + num_buckets
    ratios = {
        bucket: (target_counts[bucket] + 1) * corpus_total / ((n + 1) * target_total)
        for bucket, n in corpus_counts.items()
    }
    log_ratios = {
        bucket: math.floor(1000 * math.log(ratio)) for bucket, ratio in ratios.items()
    }
    rows = {}
    for doc_id, buckets in features.items():
        weight = sum(map(log_ratios.get, buckets)) // max(len(buckets), 1)
        id_hash = int(
            hashlib.sha256(f"{config.seed}:{doc_id}".encode()).hexdigest()[:8], 16
        )
        rows[doc_id] = (
            len(buckets),
            weight,
            weight + math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32))),
        )
    eligible_ids = [
        doc_id
        for doc_id, text in texts.items()
        if len(tokenize(text)) >= config.min_words
    ]
    sampled_ids = sorted(eligible_ids, key=lambda doc_id: (-rows[doc_id][2], doc_id))[
        : config.percent * len(eligible_ids) // 100
    ]
    ranks = {doc_id: rank for rank, doc_id in enumerate(sampled_ids, 1)}
    return [
        (doc_id, *rows[doc_id], ranks.get(doc_id), len(tokenize(texts[doc_id])))
        for doc_id in sorted(texts)
    ]


def test_query_matches_brute_force(spark):
    expected = brute_force(
        read_column_by_key("documents"),
        read_column_by_key("benchmark", "item_id").values(),
    )
    assert (
        collect_tuples(queries.importance_resampling(spark, data_dir("sf0.01")))
        == expected
    )
    scores = [row[3] for row in expected if row[4]]
    assert len(set(scores)) < len(scores)


@pytest.mark.parametrize("head_size", [0, 5, 30_000])
def test_edge_case_texts_match_brute_force_for_any_head_size(spark, head_size):
    edge_cases = [
        None,
        "",
        "?!",
        "One",
        "É é_x 3.14 İ b\x00c",
        "x" * 5000 + " y " + "z" * 33,
        "to be " * 200_000,
    ]
    texts = dict(
        enumerate(
            [*edge_cases, *(generate_text(seed, 10 + seed) for seed in range(40))], -3
        )
    )
    target_texts = [generate_text(5, 300), None, generate_text(5, 300)]
    config = ResamplingConfig(percent=50, buckets=97, head_size=head_size)
    result_df = resample(
        make_documents_df(spark, with_ignored_rows(texts)),
        frame(spark, "text string", zip(target_texts)),
        config,
    )
    assert collect_tuples(result_df) == brute_force(texts, target_texts, config)


@pytest.mark.parametrize(
    "texts", [{}, {1: None}, {n: generate_text(n, 25) for n in range(8)}]
)
def test_handles_empty_target_or_corpus(spark, texts):
    result_df = resample(
        make_documents_df(spark, texts.items()), frame(spark, "text string", [])
    )
    assert collect_tuples(result_df) == brute_force(texts, [])


def test_head_vocabulary_contains_most_frequent_unigrams_and_bigrams(spark):
    texts = prepare_texts(
        make_documents_df(
            spark, [(n, f"of the rare{n} of the the") for n in range(200)]
        )
    )
    vocabulary = fit_head_vocabulary(texts, 1000, size=2)
    assert vocabulary.words.to_pylist() == [b"the", b"of"]
    assert vocabulary.pair_buckets.tolist() == [
        zlib.crc32(bigram) % 1000 for bigram in (b"of the", b"the the")
    ]


@for_all(st.text("abA0 .é\n", max_size=90))
def test_head_and_tail_ngrams_match_reference_buckets(text):
    vocabulary = HeadVocabulary.of(
        [b"a", b"b", "é".encode()], [(b"a", b"b"), (b"a", b"unlisted")], 1009
    )
    (features,) = vocabulary.features(pa.array([text]))
    assert [*features.words, *features.pairs] == hash_ngrams_to_buckets(text, 1009)
