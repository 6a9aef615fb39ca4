from __future__ import annotations

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from newsloom.llm import arrays
from newsloom.llm.words import ALPHANUMERIC, TokenizedTexts

TEXTS = st.lists(st.text("ab\x00é \t\n\xa0", max_size=60), min_size=1, max_size=6)


def decode_words(words: TokenizedTexts) -> list[str]:
    return [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_splits_on_ascii_whitespace_and_hashes_words_without_collisions(texts):
    words = TokenizedTexts.of(pa.array(["skipped", *texts]).slice(1))
    expected = [re.findall("[^ \t-\r]+", text) for text in texts]
    assert decode_words(words) == sum(expected, [])
    assert words.counts.tolist() == list(map(len, expected))
    word_hash_pairs = set(zip(decode_words(words), words.hashes))
    assert (
        len(word_hash_pairs) == len(set(words.hashes)) == len(set(decode_words(words)))
    )


def test_alphanumeric_tokenization_excludes_typographic_punctuation():
    words = TokenizedTexts.of(pa.array(["«Été»—l’an\xa02024, “ça” ₂"]), ALPHANUMERIC)
    assert decode_words(words) == ["Été", "l", "an", "2024", "ça", "₂"]


def test_splits_batches_by_byte_size_on_row_boundaries():
    batch = pa.record_batch({"text": ["a" * size for size in (3, 3, 50, 0, 4, 4, 4)]})
    chunks = list(
        arrays.split_batches_by_bytes([batch.slice(0, 0), batch], max_bytes=10)
    )
    assert [len(chunk) for chunk in chunks] == [3, 2, 2]
