"""On-disk storage for token ids, compressed per document with a shared zstandard dictionary.

Short documents compress poorly on their own, but packing them into a large frame prevents random access.
A dictionary trained on token id arrays gives both good compression and random access. A store is a folder:

    dictionary.zdict   the shared dictionary
    shard-000000.bin   MAGIC, the dictionary's SHA-256, then one frame per document, ordered by doc_id
    index/             Parquet: doc_id, shard, offset, size, start, n_tokens
    manifest.json      token dtype, totals and the dictionary's SHA-256; written last as the commit marker

A frame contains little-endian unsigned token ids and a checksum. `start` is the document's global
token offset: the total number of tokens in all preceding documents.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import string
from collections.abc import Callable, Iterator
from itertools import chain, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from newsloom.llm import arrays, segments
from newsloom.llm.inputs import prepare_texts
from newsloom.llm.words import WHITESPACE
from newsloom.operators.joins import lookup_join
from newsloom.sources import blobs, files
from newsloom.sources.scratch import materialize, scratch_scope

MAGIC = b"TOKENZD1"

# Approximate size limit for the sampled slices of token ids, since the dictionary is trained in a single process.
SAMPLE_BYTES = 32 << 20
_SLICE_BYTES = 4096

_SHARD_INDEX_SCHEMA = "doc_id bigint, shard int, offset bigint, size bigint, start bigint, n_tokens bigint"
# Latin and Cyrillic letters. All normalizers map these independently of adjacent letters.
_LETTERS = list(
    filter(str.isalpha, map(chr, [*range(0x41, 0x130), *range(0x400, 0x460)]))
)
_TOKENIZER_TEST_TEXT = "It's 3.5 m to Москва,  is it?!\n\n\n    Well... e.g. A.B., naïve\tÉTÉ ΟΔΟΣ \u0301x\u00a0 (b), c.'s 世界."


class Encoder:
    """A `tokenizers` wrapper that encodes word by word if that yields identical ids, and whole texts otherwise."""

    def __init__(self, tokenizer_json: str) -> None:
        # Each task has a single core, so the library's own threads would only cause contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.dtype = segments.select_id_dtype(
            max(self.tokenizer.get_vocab().values()) + 1
        )
        self.spellings = self._letter_spellings()
        self.plain_word = re.compile(
            f"[ \n]?([{''.join(map(chr, self.spellings))}]+)"
            if self.spellings
            else "(?!)"
        )
        split_table = np.zeros((256, 256), bool)
        split_table[:, list(WHITESPACE.encode())] = True
        split_table[np.ix_(list(string.ascii_letters.encode()), list(b".,"))] = True
        self.segments = segments.SegmentEncoder(
            split_table, self._word_ids, self.dtype, memo_entries=900_000
        )
        if not self._separates_words():
            self.segments = segments.SegmentEncoder(
                np.zeros_like(split_table), self._ids, self.dtype
            )

    def serialize(self, texts: pa.Array, end_id: int) -> list[np.ndarray]:
        """Encode each text, without special tokens, and append `end_id`."""
        ids, offsets = self.segments.encode(texts)
        return np.split(
            np.insert(ids, offsets[1:], end_id),
            (offsets + np.arange(len(offsets)))[1:-1],
        )

    def _ids(self, texts: list[str]) -> Iterator[list[int]]:
        for start in range(0, len(texts), 1024):
            encodings = self.tokenizer.encode_batch_fast(
                texts[start : start + 1024], add_special_tokens=False
            )
            yield from (encoding.ids for encoding in encodings)

    def _word_ids(self, words: list[str]) -> Iterator[list[int]]:
        """Encode words. Letter-only words bypass normalization and pre-tokenization, which dominate the runtime."""
        matches = list(map(self.plain_word.fullmatch, words))
        fallback_ids = self._ids(
            [word for word, match in zip(words, matches) if not match]
        )
        tokenize = self.tokenizer.model.tokenize
        for match in matches:
            yield (
                [token.id for token in tokenize(match[1].translate(self.spellings))]
                if match
                else next(fallback_ids)
            )

    def _letter_spellings(self) -> dict[int, str]:
        """Map each letter to its normalized, pre-tokenized form, skipping letters that are dropped or split a word."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        translation_table = {}
        for letter in _LETTERS if pre_tokenizer else []:
            parts = pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(f"a{letter}a") if normalizer else f"a{letter}a"
            )
            if len(parts) == 1 and (match := re.fullmatch("a(.+)a", parts[0][0])):
                translation_table[ord(letter)] = match[1]
        return translation_table

    def _separates_words(self) -> bool:
        """Check that the tokenizer drops whitespace and that no token spans it or joins a word to a period or comma."""
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        test_text = " ".join([_TOKENIZER_TEST_TEXT, *added_tokens])
        whitespace_ids, expected_ids = self._ids([WHITESPACE, test_text])
        return (
            not whitespace_ids
            and expected_ids == self.segments.encode(pa.array([test_text]))[0].tolist()
        )


def write(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    dictionary_bytes: int = 112_640,
    sample_documents: int = 2000,
    level: int = 3,
) -> None:
    """Tokenize every document and write a token store to `path`, which must be a new or empty folder.

    Writes one shard per shuffle partition. The dictionary is trained on at most `sample_documents`
    whole documents, sampled by hash. If their token ids exceed `SAMPLE_BYTES`, slices from across those
    documents are sampled instead, also by hash. A null or empty text is stored as just `end_id`. Rows
    with a null id are dropped, and rows sharing an id count as one document.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    dtype = Encoder(tokenizer_json).dtype
    if not 0 <= end_id <= np.iinfo(dtype).max:
        raise ValueError(f"the end id {end_id} does not fit the tokenizer's ids")
    get_encoder = segments.cache_per_worker(spark, tokenizer_json, Encoder)

    def serialize(texts: pa.Array) -> list[np.ndarray]:
        return get_encoder().serialize(texts, end_id)

    texts = prepare_texts(docs)
    folder = blobs.create_output_folder(spark, path)
    dictionary = _train_dictionary(texts, serialize, dictionary_bytes, sample_documents)
    with blobs.create_file(f"{folder}/dictionary.zdict") as stream:
        stream.write(dictionary)

    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    entries = sorted_texts.withColumn("shard", spark_partition_id()).mapInArrow(
        lambda batches: _write_shard(batches, folder, serialize, dictionary, level),
        _SHARD_INDEX_SCHEMA,
    )
    with scratch_scope(spark):
        materialized = materialize(entries, tokens="coalesce(sum(n_tokens), 0)")
        _with_global_offsets(materialized.frame).write.parquet(f"{folder}/index")
    manifest = {
        "dtype": dtype.str,
        "end_id": end_id,
        "documents": materialized.rows,
        "tokens": materialized.totals["tokens"],
        "tokenizer_sha256": hashlib.sha256(tokenizer_json.encode()).hexdigest(),
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
    }
    with blobs.create_file(f"{folder}/manifest.json") as stream:
        stream.write(json.dumps(manifest, indent=2).encode())


def index(spark: SparkSession, path: str) -> DataFrame:
    """Read a store's offset index."""
    return spark.read.schema(_SHARD_INDEX_SCHEMA).parquet(f"{path}/index")


def read(
    spark: SparkSession,
    path: str,
    entries: DataFrame | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read documents as doc_id, start and ids, using one positional read per document.

    Pass a subset of the `index` rows as `entries` to read only those documents.
    `ids` is an array or, if `packed` is set, a binary of little-endian unsigned 32-bit integers.
    Raises an error on a mismatched dictionary, a shard from another store or a corrupt frame.
    """
    fs, hadoop_path = files.resolve_path(spark, path)
    folder = fs.makeQualified(hadoop_path).toString()
    manifest = json.loads(blobs.read_file(f"{folder}/manifest.json"))
    dictionary = blobs.read_file(f"{folder}/dictionary.zdict")
    if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(f"the dictionary of {path} is not the one in its manifest")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        header = _shard_header(dictionary)
        for batch in batches:
            for sub_batch in (
                batch.slice(start, 512) for start in range(0, len(batch), 512)
            ):
                decompressed = map(
                    decompressor.decompress, _read_frames(sub_batch, folder, header)
                )
                ids, offsets = arrays.flatten(
                    pa.array(decompressed, pa.large_binary()), manifest["dtype"]
                )
                to_arrow, dtype = (
                    (arrays.as_binary, "<u4") if packed else (arrays.as_lists, np.int32)
                )
                yield sub_batch.select(["doc_id", "start"]).append_column(
                    "ids", to_arrow(ids.astype(dtype), offsets)
                )

    selected_entries = index(spark, path) if entries is None else entries
    return selected_entries.select(
        "doc_id", "start", "shard", "offset", "size"
    ).mapInArrow(
        read_partition,
        f"doc_id bigint, start bigint, ids {'binary' if packed else 'array<int>'}",
    )


def _train_dictionary(
    texts: DataFrame,
    serialize: Callable[[pa.Array], list[np.ndarray]],
    size: int,
    sample_documents: int,
) -> bytes:
    num_buckets = texts.count() // sample_documents + 1
    sampled_ids = texts.where(f"pmod(xxhash64(doc_id), {num_buckets}) = 0")
    sampled_ids = (
        sampled_ids.select("doc_id").orderBy(xxhash64("doc_id")).limit(sample_documents)
    )

    def tokenize_and_slice(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for sub_batch in arrays.split_batches_by_bytes(batches):
            for doc_id, ids in zip(
                sub_batch["doc_id"].to_pylist(), serialize(sub_batch["text"])
            ):
                id_bytes = ids.tobytes()
                doc_slices = [
                    id_bytes[offset : offset + _SLICE_BYTES]
                    for offset in range(0, len(id_bytes), _SLICE_BYTES)
                ]
                yield pa.record_batch(
                    {
                        "doc_id": [doc_id] * len(doc_slices),
                        "place": np.arange(len(doc_slices)),
                        "ids": doc_slices,
                    }
                )

    sampled_texts = texts.join(broadcast(sampled_ids), "doc_id", "left_semi")
    slices = sampled_texts.mapInArrow(
        tokenize_and_slice, "doc_id bigint, place bigint, ids binary"
    )
    # A document's last slice may be nearly empty, so allow one extra slice per document.
    max_slices = SAMPLE_BYTES // _SLICE_BYTES + sample_documents
    samples = (
        slices.orderBy(xxhash64("doc_id", "place"))
        .limit(max_slices)
        .toArrow()["ids"]
        .to_pylist()
    )
    try:
        return zstandard.train_dictionary(size, samples, k=64, d=6).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data, so fall back to using the samples as a raw-content dictionary.
        return (bytes(8) + b"".join(samples))[:size]


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    serialize: Callable[[pa.Array], list[np.ndarray]],
    dictionary: bytes,
    level: int,
) -> Iterator[pa.RecordBatch]:
    """Stream a sorted partition to its shard file, and yield its index rows with `start` relative to the shard."""
    sub_batches = arrays.split_batches_by_bytes(batches, segments.BATCH_BYTES)
    first_batch = next(sub_batches, None)
    if first_batch is None:
        return
    compressor = zstandard.ZstdCompressor(
        level,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    with blobs.create_file(
        _shard_path(folder, first_batch["shard"][0].as_py())
    ) as stream:
        offset, start = stream.write(_shard_header(dictionary)), 0
        for batch in chain([first_batch], sub_batches):
            encoded_docs = serialize(batch["text"])
            frames = [compressor.compress(ids.tobytes()) for ids in encoded_docs]
            stream.write(b"".join(frames))
            offsets = offset + arrays.sizes_to_offsets(list(map(len, frames)))
            starts = start + arrays.sizes_to_offsets(list(map(len, encoded_docs)))
            offset, start = offsets[-1], starts[-1]
            yield pa.record_batch(
                [
                    batch["doc_id"],
                    batch["shard"],
                    offsets[:-1],
                    np.diff(offsets),
                    starts[:-1],
                    np.diff(starts),
                ],
                names=["doc_id", "shard", "offset", "size", "start", "n_tokens"],
            )


def _with_global_offsets(entries: DataFrame) -> DataFrame:
    """Add the token count of all preceding shards to `start`. The running sum only processes one row per shard."""
    shard_totals = entries.groupBy("shard").agg(expr("sum(n_tokens) AS tokens"))
    shard_offsets = materialize(
        shard_totals.selectExpr(
            "shard", "sum(tokens) OVER (ORDER BY shard) - tokens AS before"
        )
    )
    return (
        lookup_join(entries, shard_offsets, "shard")
        .withColumn("start", expr("start + before"))
        .select(entries.columns)
    )


def _read_frames(
    entries: pa.RecordBatch, folder: str, header: bytes
) -> Iterator[bytes]:
    locations = zip(
        *(entries[name].to_numpy().tolist() for name in ("shard", "offset", "size"))
    )
    for shard, group in groupby(locations, key=lambda location: location[0]):
        with blobs.open_file(_shard_path(folder, shard)) as stream:
            if stream.read_at(len(header), 0) != header:
                raise ValueError(
                    f"{_shard_path(folder, shard)} was not written with this store's dictionary"
                )
            yield from (stream.read_at(size, offset) for _, offset, size in group)


def _shard_header(dictionary: bytes) -> bytes:
    return MAGIC + hashlib.sha256(dictionary).digest()


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:06d}.bin"
