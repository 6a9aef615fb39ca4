"""Tests that processing multi-megabyte texts in chunks gives the same results as processing them whole."""

from __future__ import annotations

import re
import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from newsloom.llm import simhash
from newsloom.llm.hashed_ngrams import HeadVocabulary
from newsloom.llm.words import iter_text_chunks
from tests.llm.corpus import generate_text
from tests.llm.test_resampling import hash_ngrams_to_buckets
from tests.llm.test_simhash import fingerprint

MEGABYTE = 1 << 20
HEAD_VOCABULARY = HeadVocabulary.of([b"ba", b"de"], [(b"ba", b"de")], 10_000)
EDGE_CASE_TEXTS = {
    "no word": " " * 2 * MEGABYTE,
    "one word": "É" * MEGABYTE,
    "two words after a gap": " " * 2 * MEGABYTE + "a b",
    "long words": " ".join(f"Word{n}" * 60_000 for n in range(13)),
    "long gaps": ("\n" * (MEGABYTE // 2)).join("A b C d e F g h i j k".split()),
}


def word_ngrams(text, width):
    words = re.findall(r"[^ \n]+", text)
    return [
        words[i : i + width] for i in range(max(len(words) - width + 1, bool(words)))
    ]


@settings(deadline=None, max_examples=500)
@for_all(
    st.lists(st.text("ab]é \n", max_size=60), max_size=4),
    st.integers(0, 3),
    st.integers(1, 12),
)
def test_every_ngram_appears_in_exactly_one_chunk(texts, overlap, max_bytes):
    batches = [
        batch.to_pylist()
        for batch in iter_text_chunks(
            pa.array(["skipped", *texts])[1:], overlap, max_bytes=max_bytes
        )
    ]
    for text, *chunks in zip(texts, *batches, strict=True):
        assert [
            ngram for chunk in chunks for ngram in word_ngrams(chunk, overlap + 1)
        ] == word_ngrams(text, overlap + 1)


@pytest.mark.parametrize("case", EDGE_CASE_TEXTS)
def test_fingerprints_and_buckets_are_independent_of_chunk_boundaries(case):
    texts = ["before it", EDGE_CASE_TEXTS[case], "", "and one after it"]
    assert simhash._compute_fingerprints(pa.array(texts), simhash.SimHashConfig()).view(
        "<u8"
    ).tolist() == list(map(fingerprint, texts))
    batches = list(HEAD_VOCABULARY.features(pa.array(texts)))
    expected = [hash_ngrams_to_buckets(text, HEAD_VOCABULARY.buckets) for text in texts]
    assert sorted(
        bucket for batch in batches for bucket in [*batch.words, *batch.pairs]
    ) == sorted(sum(expected, []))
    assert sum(batch.n_words + batch.n_pairs for batch in batches).tolist() == list(
        map(len, expected)
    )


@pytest.mark.parametrize(
    "read",
    [
        lambda texts: simhash._compute_fingerprints(texts, simhash.SimHashConfig()),
        lambda texts: all(HEAD_VOCABULARY.features(texts)),
    ],
)
def test_peak_memory_does_not_grow_with_text_size(read):
    line = generate_text(1, 12).replace(" ", "") + " "

    def measure_peak_memory(megabytes):
        texts = pa.array([line * (megabytes * MEGABYTE // len(line))])
        tracemalloc.start()
        try:
            read(texts)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(8) < 1.2 * measure_peak_memory(3)
