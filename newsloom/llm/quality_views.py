"""The two co-training views of a document, each a set of hashed binary features.

The content view covers a text's words and punctuation. The metadata view covers the page's
source and layout, and uses none of its words.
"""

from __future__ import annotations

import string
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from newsloom.llm import arrays
from newsloom.llm.words import ALPHANUMERIC, PUNCTUATION, TokenizedTexts

# Features are identified by 31 hash bits. With a million distinct words, about one in two thousand collides.
NUM_HASH_BUCKETS = 1 << 31

VIEWS = ("content", "metadata")

_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".,;:'\"()-",
    "!?",
)

# Numeric values are thermometer-encoded, one feature per factor of sqrt(2), so a linear model can fit any curve.
_QUANTIZATION_STEPS = 64


def content_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Extract hashed features for each text's lowercased words, punctuation runs and rate of consecutive repeated words."""
    words = TokenizedTexts.of(pc.utf8_lower(texts), ALPHANUMERIC)
    punctuation = TokenizedTexts.of(texts, PUNCTUATION)
    bigram_starts = words.window_starts(2)
    repeat_counts = np.diff(
        np.searchsorted(
            bigram_starts[
                words.hashes[bigram_starts] == words.hashes[bigram_starts + 1]
            ],
            words.bounds,
        )
    )
    return _merge_feature_hashes(
        len(texts),
        (arrays.offsets_to_row_ids(words.bounds), words.hashes),
        (arrays.offsets_to_row_ids(punctuation.bounds), punctuation.hashes),
        _steps(0, 32 * repeat_counts / (words.counts + 8)),
    )


def metadata_features(pages: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Extract hashed features for each page's source, language, declared and actual size, layout and compressibility."""
    data, offsets = arrays.flatten(pages["text"])
    texts = np.split(data, offsets[1:-1])
    sizes = np.diff(offsets)
    byte_classes = np.array([_classify_character(chr(byte)) for byte in range(256)])
    histograms = np.array([np.bincount(text, minlength=256) for text in texts], float)
    class_fractions = (
        histograms
        @ np.eye(byte_classes.max() + 1)[byte_classes]
        / (sizes[:, None] + 32)
    )
    compressor = zstandard.ZstdCompressor(-1)
    compressibility = 1 - np.array(
        [len(compressor.compress(text)) for text in texts]
    ) / (sizes + 1)
    numeric_features = [
        sizes / 8,
        pages["n_chars"].fill_null(0).to_numpy() / 8,
        32 * compressibility,
        *(256 * class_fractions.T),
    ]

    tags = [
        f"{name}={value}"
        for name in ("source", "lang")
        for value in pages[name].to_pylist()
    ]
    categorical_features = np.tile(np.arange(len(pages)), 2), np.array(
        [zlib.crc32(tag.encode()) for tag in tags]
    )
    return _merge_feature_hashes(
        len(pages),
        categorical_features,
        *(_steps(i, values) for i, values in enumerate(numeric_features)),
    )


def _classify_character(character: str) -> int:
    matching_classes = (
        i for i, members in enumerate(_BYTE_CLASSES) if character in members
    )
    return next(matching_classes, len(_BYTE_CLASSES) + character.isascii())


def _steps(feature_index: int, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    levels = np.minimum(2 * np.log2(np.maximum(values, 1)), _QUANTIZATION_STEPS).astype(
        np.int64
    )
    return np.repeat(np.arange(len(values)), levels), arrays.concat_ranges(
        feature_index * _QUANTIZATION_STEPS, levels
    )


def _merge_feature_hashes(
    num_rows: int, *feature_groups: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge (row ids, hashes) pairs into each row's distinct hash buckets, returned as a flat array and its offsets."""
    keys, _ = arrays.distinct(
        np.concatenate(
            [
                row_ids * NUM_HASH_BUCKETS + (hashes % NUM_HASH_BUCKETS).astype(int)
                for row_ids, hashes in feature_groups
            ]
        )
    )
    return (keys % NUM_HASH_BUCKETS).astype(np.int32), np.searchsorted(
        keys, np.arange(num_rows + 1) * NUM_HASH_BUCKETS
    )
