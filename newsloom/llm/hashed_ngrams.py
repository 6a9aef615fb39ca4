"""CRC-32 feature hashing of unigrams and bigrams, using a head-tail vocabulary.

A small set of frequent words and bigrams (the head) makes up much of any text. The head is counted once
and broadcast with each word's CRC state and each bigram's bucket. Everything else (the tail) is hashed
directly. Both paths produce the same buckets, so the size of the head does not affect results.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from newsloom.llm import arrays
from newsloom.llm.words import (
    ALPHANUMERIC,
    build_byte_class_table,
    iter_text_chunks,
    extract_words,
)
from newsloom.sources.scratch import materialize

_WORD_BYTES = build_byte_class_table(
    string.ascii_lowercase + string.digits, beyond_ascii=True
)

# Longer words are excluded from the head to limit its size in bytes, and are hashed individually.
_SHORT_WORD_BYTES = 32

_UINT32_MASK = 0xFFFFFFFF
_CRC_TABLE = np.array(
    [zlib.crc32(bytes([byte]), _UINT32_MASK) ^ _UINT32_MASK for byte in range(256)],
    np.uint32,
)


@dataclass(frozen=True)
class _EncodedTexts:
    """Dictionary-encoded text chunks: `codes` index into `words`, as do each bigram's `firsts` and `seconds`."""

    words: pa.Array
    codes: np.ndarray
    firsts: np.ndarray
    seconds: np.ndarray
    n_words: np.ndarray
    n_pairs: np.ndarray

    @classmethod
    def in_turns(cls, texts: pa.Array) -> Iterator[_EncodedTexts]:
        for chunk_idx, chunk in enumerate(iter_text_chunks(texts, 1, ALPHANUMERIC)):
            words, bounds = extract_words(pc.ascii_lower(chunk), _WORD_BYTES)
            encoded = words.dictionary_encode()
            n_pairs = np.maximum(np.diff(bounds) - 1, 0)
            codes = encoded.indices.to_numpy().astype(np.int64)
            pair_starts = arrays.concat_ranges(bounds[:-1], n_pairs)
            firsts = codes[pair_starts]
            seconds = codes[pair_starts + 1]
            # Chunks overlap by one word, which was already counted and is only needed to form its bigram.
            unigram_codes, n_words = (
                (seconds, n_pairs) if chunk_idx else (codes, np.diff(bounds))
            )
            yield cls(
                encoded.dictionary, unigram_codes, firsts, seconds, n_words, n_pairs
            )


@dataclass(frozen=True)
class NgramFeatures:
    """Unigram and bigram hash buckets for a batch of texts, in order, with the count of each per text."""

    words: np.ndarray
    pairs: np.ndarray
    n_words: np.ndarray
    n_pairs: np.ndarray

    def totals(self, bucket_weights: np.ndarray) -> np.ndarray:
        """Sum the integer `bucket_weights` over each text's features."""
        feature_groups = (self.words, self.n_words), (self.pairs, self.n_pairs)
        return sum(
            arrays.row_sums(bucket_weights[buckets], arrays.sizes_to_offsets(counts))
            for buckets, counts in feature_groups
        )


@dataclass(frozen=True)
class HeadVocabulary:
    """Frequent `words` with their CRC `states`, and frequent bigrams (`pairs` of word IDs) with their buckets."""

    buckets: int
    words: pa.Array
    states: np.ndarray
    pairs: np.ndarray
    pair_buckets: np.ndarray

    @classmethod
    def of(
        cls, words: list[bytes], pairs: list[tuple[bytes, bytes]], buckets: int
    ) -> HeadVocabulary:
        """Build a vocabulary by hashing the short words and the bigrams made up of them."""
        words = [word for word in words if len(word) <= _SHORT_WORD_BYTES]
        word_ids = {word: idx for idx, word in enumerate(words)}
        pairs = [
            (first, second)
            for first, second in pairs
            if first in word_ids and second in word_ids
        ]
        return cls(
            buckets,
            pa.array(words, pa.binary()),
            np.array([zlib.crc32(word) for word in words], np.uint32),
            np.array(
                [word_ids[first] << 32 | word_ids[second] for first, second in pairs],
                np.int64,
            ),
            np.array(
                [zlib.crc32(b" ".join(pair)) % buckets for pair in pairs], np.int64
            ),
        )

    def features(self, texts: pa.Array) -> Iterator[NgramFeatures]:
        """Hash every unigram and bigram to its bucket, in chunks of about one megabyte per text."""
        return map(self._hashed, _EncodedTexts.in_turns(texts))

    def _hashed(self, encoded: _EncodedTexts) -> NgramFeatures:
        head_word_ids = (
            pc.index_in(encoded.words, value_set=self.words)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        states = np.append(self.states, np.uint32(0))[head_word_ids]
        tail = np.flatnonzero(head_word_ids < 0)
        states[tail] = update_crc32(states[tail], encoded.words, tail)

        first, second = encoded.firsts, encoded.seconds
        head_pair_ids = arrays.find_positions(
            head_word_ids[first] << 32 | head_word_ids[second], self.pairs
        )
        pair_buckets = np.append(self.pair_buckets, 0)[head_pair_ids]
        tail = np.flatnonzero(head_pair_ids < 0)
        states_after_space = ~_update_crc_registers(~states, ord(" "))
        pair_buckets[tail] = (
            update_crc32(states_after_space[first[tail]], encoded.words, second[tail])
            % self.buckets
        )
        return NgramFeatures(
            (states % self.buckets).astype(np.int64)[encoded.codes],
            pair_buckets,
            encoded.n_words,
            encoded.n_pairs,
        )


def fit_head_vocabulary(texts: DataFrame, buckets: int, size: int) -> HeadVocabulary:
    """Select the top `size` words and top `size` bigrams, counting only those that recur within a chunk."""

    def count_frequent_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for encoded in (
            chunk
            for batch in arrays.split_batches_by_bytes(batches)
            for chunk in _EncodedTexts.in_turns(batch["text"])
        ):
            pairs = encoded.firsts << 32 | encoded.seconds + 1
            keys, counts = arrays.distinct(np.concatenate([encoded.codes << 32, pairs]))
            keys = keys[counts > 3]
            counts = counts[counts > 3]
            seconds = pa.array((keys & _UINT32_MASK) - 1, mask=keys & _UINT32_MASK == 0)
            columns = {
                "first": encoded.words.take(keys >> 32),
                "second": encoded.words.take(seconds),
                "n": counts,
            }
            yield pa.record_batch(columns)

    partial_counts = texts.select("text").mapInArrow(
        count_frequent_ngrams, "first binary, second binary, n bigint"
    )
    ngram_counts = materialize(
        partial_counts.groupBy("first", "second").agg(F.sum("n").alias("n"))
    )
    ranked = ngram_counts.frame.orderBy(desc("n"), "first", "second")
    words, pairs = (
        ranked.where(f"second IS {null_check}").limit(size).toArrow()
        for null_check in ("NULL", "NOT NULL")
    )
    ngram_counts.release()
    pair_columns = (pairs[name].to_pylist() for name in ("first", "second"))
    return HeadVocabulary.of(
        words["first"].to_pylist(), list(zip(*pair_columns)), buckets
    )


def update_crc32(
    states: np.ndarray, words: pa.Array, indices: np.ndarray
) -> np.ndarray:
    """Compute `zlib.crc32(words[indices[i]], states[i])` for every i, vectorized byte by byte for short words."""
    data, bounds = arrays.flatten(words)
    starts = bounds[indices]
    sizes = np.diff(bounds)[indices]
    registers = ~states
    active = np.flatnonzero(sizes <= _SHORT_WORD_BYTES)
    for offset in range(_SHORT_WORD_BYTES):
        active = active[sizes[active] > offset]
        registers[active] = _update_crc_registers(
            registers[active], data[starts[active] + offset]
        )
    result = ~registers
    for i in np.flatnonzero(sizes > _SHORT_WORD_BYTES):
        result[i] = zlib.crc32(data[starts[i] : starts[i] + sizes[i]], int(states[i]))
    return result


def _update_crc_registers(
    registers: np.ndarray, octets: np.ndarray | int
) -> np.ndarray:
    return _CRC_TABLE.take(registers.astype(np.uint8) ^ octets) ^ (registers >> 8)
