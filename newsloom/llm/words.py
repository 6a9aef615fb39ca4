"""Vectorized tokenization of text batches into word offsets and 64-bit hashes."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsloom.llm import arrays

WHITESPACE = " \t\n\v\f\r"


def build_byte_class_table(chars: str, beyond_ascii: bool) -> bytes:
    """Build a `bytes.translate` table that maps the given ASCII characters to 1, and the others to 0."""
    return bytes(
        chr(byte) in chars if byte < 128 else beyond_ascii for byte in range(256)
    )


NOT_WHITESPACE = bytes(
    1 - flag for flag in build_byte_class_table(WHITESPACE, beyond_ascii=False)
)
ALPHANUMERIC = build_byte_class_table(
    string.ascii_letters + string.digits, beyond_ascii=True
)
PUNCTUATION = build_byte_class_table(string.punctuation, beyond_ascii=False)

# Odd multipliers of SplitMix64.
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, in order. Text `i` covers word indices `bounds[i]` to `bounds[i + 1]`, exclusive."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array | pa.ChunkedArray, byte_class: bytes = NOT_WHITESPACE
    ) -> TokenizedTexts:
        """Tokenize texts into runs of bytes in `byte_class`. In `data`, a space follows each text."""
        data, text_bounds, starts, ends = _find_word_boundaries(texts, byte_class)
        return cls(
            data,
            text_bounds,
            starts,
            ends,
            np.searchsorted(starts, text_bounds),
            _hash_words(data, starts, ends),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every n-gram of `width` words that lies within a single text."""
        return arrays.concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - width + 1, 0)
        )

    def fingerprints(
        self, start_indices: np.ndarray, width: int, seed: int = 0
    ) -> np.ndarray:
        """Hash the n-gram of `width` words at each of `start_indices`. Different seeds give unrelated hashes."""
        multiplier = np.uint64(_GOLDEN_RATIO_64 * (2 * seed + 1) % 2**64)
        result = np.zeros(len(start_indices), np.uint64)
        for offset in range(width):
            result *= multiplier
            result += self.hashes[offset:].take(start_indices)
        return mix64(result)


def extract_words(
    texts: pa.Array, byte_class: bytes = NOT_WHITESPACE
) -> tuple[pa.Array, np.ndarray]:
    """Return all words as one binary array, and the offsets of each text's words in it."""
    data, text_bounds, starts, ends = _find_word_boundaries(texts, byte_class)
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    is_in_word = np.repeat(np.arange(len(run_lengths)) & 1 == 1, run_lengths)
    return arrays.as_binary(
        data[is_in_word], arrays.sizes_to_offsets(ends - starts)
    ), np.searchsorted(starts, text_bounds)


def iter_text_chunks(
    texts: pa.Array,
    overlap: int,
    byte_class: bytes = NOT_WHITESPACE,
    max_bytes: int = arrays.SLICE_BYTES,
) -> Iterator[pa.Array]:
    """Yield arrays holding each text's next chunk of about `max_bytes`, or '' once that text is exhausted.

    Chunks are split at word boundaries. Each repeats the last `overlap` words of the previous chunk, and none
    is shorter than `overlap + 1` words unless its text is. Every n-gram of that length therefore lies in exactly
    one chunk, and the per-word arrays are bounded by the chunk size.
    """
    data, bounds = arrays.flatten(texts)
    starts, ends = bounds[:-1], bounds[1:]
    if not (ends - starts > max_bytes).any():
        yield texts
        return
    escaped_chars = re.escape(bytes(byte for byte in range(256) if byte_class[byte]))
    word_char = b"[%b]" % escaped_chars
    separator = b"[^%b]" % escaped_chars
    word = b"(?:%b++%b++)" % (word_char, separator)
    boundary_pattern = re.compile(
        b"%b*+%b(%b{%d})(?=%b)" % (separator, word, word, overlap, word_char)
    )
    while (starts < ends).any():
        chunk_ends, next_starts = ends.copy(), ends.copy()
        for row in np.flatnonzero(ends - starts > max_bytes):
            if match := boundary_pattern.match(
                data.data, starts[row] + max_bytes, ends[row]
            ):
                next_starts[row], chunk_ends[row] = match.span(1)
        chunk_bytes = np.concatenate(
            [data[start:end] for start, end in zip(starts, chunk_ends)]
        )
        yield arrays.as_binary(
            chunk_bytes, arrays.sizes_to_offsets(chunk_ends - starts)
        ).cast(texts.type)
        starts = next_starts


def _find_word_boundaries(
    texts: pa.Array | pa.ChunkedArray, byte_class: bytes
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the texts' bytes with a space after each text, the text offsets, and the word start and end offsets."""
    empty, space = (pa.scalar(value, texts.type) for value in ("", " "))
    data, text_bounds = arrays.flatten(pc.binary_join_element_wise(texts, empty, space))
    word_mask = np.frombuffer((b" " + data.tobytes()).translate(byte_class), bool)
    if byte_class == ALPHANUMERIC:
        word_mask = _mask_unicode_punctuation(word_mask, data)
    starts, ends = (
        np.flatnonzero(word_mask[1:] != word_mask[:-1]).reshape(-1, 2).T.copy()
    )
    return data, text_bounds, starts, ends


def _mask_unicode_punctuation(word_mask: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Clear the mask for U+0080 to U+00BF and U+2000 to U+203F: typographic spaces, quotes and dashes."""
    lead_offsets = np.flatnonzero(data | 0x20 == 0xE2)
    sizes = np.where(
        data[lead_offsets] == 0xC2, 2, 3 * (data[lead_offsets + 1] == 0x80)
    )
    word_mask = word_mask.copy()
    word_mask[arrays.concat_ranges(lead_offsets + 1, sizes)] = False
    return word_mask


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash words in 8-byte blocks; most words fit in a single block."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        word_bytes = blocks[offsets] << (8 * np.maximum(8 - remaining, 0)).view(
            np.uint64
        )
        return mix64(
            word_bytes + remaining.view(np.uint64) * np.uint64(_GOLDEN_RATIO_64)
        )

    hashes = hash_blocks(starts, ends - starts)
    long_words = np.flatnonzero(ends - starts > 8)
    num_extra_blocks = (ends[long_words] - starts[long_words] - 1) // 8
    word_indices = np.repeat(long_words, num_extra_blocks)
    offsets = starts[word_indices] + 8 * arrays.concat_ranges(1, num_extra_blocks)
    np.add.at(hashes, word_indices, hash_blocks(offsets, ends[word_indices] - offsets))
    return hashes
