"""SentencePiece encoding and decoding as column functions, built on the transducers in `piece_transducer`.

Both are row-wise and require no shuffle. The results match the SentencePiece library.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from newsloom.llm import arrays, piece_model, segments
from newsloom.llm.inputs import clean_text
from newsloom.llm.piece_model import PieceModel
from newsloom.llm.piece_transducer import SPACE, Lexicon, Normaliser, build_path_decoder


class TransducerCascade:
    """The compiled transducers for one model, used within executor tasks."""

    def __init__(self, content: bytes) -> None:
        self.model = PieceModel.parse(content)
        self.normaliser, self.lexicon = Normaliser(self.model), Lexicon(self.model)
        find_path = build_path_decoder(self.model, self.lexicon)
        self.segments = segments.SegmentEncoder(
            self.lexicon.cuts(),
            lambda texts: map(find_path, texts),
            segments.select_id_dtype(len(self.model.pieces)),
        )
        self.surfaces = pa.array(
            map(self._surface, self.model.pieces), pa.large_binary()
        )
        self.is_control = np.array(
            [piece.kind == piece_model.CONTROL for piece in self.model.pieces]
        )
        codecs.register_error(
            "replace_each_byte", lambda error: ("\ufffd", error.start + 1)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode non-null texts as lists of piece ids."""
        ids, offsets = self.segments.encode(self.normaliser.apply(texts))
        if not self.lexicon.byte_ids:
            # Without byte fallback, consecutive unknown characters collapse into one token.
            is_repeated_unknown = (ids == self.lexicon.unknown_id) & (
                np.roll(ids, 1) == self.lexicon.unknown_id
            )
            is_repeated_unknown[offsets[offsets < len(ids)]] = False
            ids = ids[~is_repeated_unknown]
            offsets = arrays.sizes_to_offsets(~is_repeated_unknown)[offsets]
        return arrays.as_lists(ids.astype(np.int32), offsets)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode lists of piece ids to text by inverting the lexicon, which gives exactly one path per list."""
        unknown_id = self.lexicon.unknown_id
        ids = pc.list_flatten(id_lists).fill_null(unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, unknown_id)
        offsets = arrays.sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        data, byte_offsets = arrays.flatten(self.surfaces.take(ids))

        def decode_row(start: int, end: int) -> str:
            # Bytes separated by a control piece must not combine into one character.
            control_offsets = byte_offsets[start:end][self.is_control[ids[start:end]]]
            split_points = [
                byte_offsets[start] + self._prefix_bytes(ids[start:end]),
                *control_offsets,
                byte_offsets[end],
            ]
            chunks = (
                data[max(chunk_start, split_points[0]) : chunk_end].tobytes()
                for chunk_start, chunk_end in pairwise(split_points)
            )
            return "".join(chunk.decode(errors="replace_each_byte") for chunk in chunks)

        return pa.array(
            [decode_row(start, end) for start, end in pairwise(offsets)], pa.string()
        )

    def _prefix_bytes(self, ids: np.ndarray) -> int:
        """Count the leading spaces that the normalizer added or would have trimmed."""
        num_spaces = 0
        for piece in (self.model.pieces[piece_id] for piece_id in ids):
            if piece.kind != piece_model.CONTROL:
                num_spaces += piece.text.startswith(SPACE) and (
                    self.model.adds_prefix or self.model.trims_spaces
                )
                if piece.text != SPACE or not self.model.trims_spaces:
                    break
        return num_spaces

    def _surface(self, piece: piece_model.Piece) -> bytes:
        if piece.kind == piece_model.BYTE:
            return bytes([int(piece.text[1:-1], 16)])
        special_surfaces = {
            piece_model.CONTROL: "",
            piece_model.UNKNOWN: self.model.unknown_surface,
        }
        return special_surfaces.get(piece.kind, piece.text.replace(SPACE, " ")).encode()


@dataclass(frozen=True)
class SentencePiece:
    """A SentencePiece tokenizer. The model bytes are shipped to the executors, so only the driver needs the file."""

    spark: SparkSession
    content: bytes

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> SentencePiece:
        """Load a unigram or BPE `.model` file, failing fast if it is unsupported."""
        content = Path(path).read_bytes()
        PieceModel.parse(content)
        return cls(spark, content)

    def encode(self, text_col: str) -> Column:
        """Encode the named text column as an array of piece ids. Null or empty text yields an empty array."""
        get_cascade = segments.cache_per_worker(
            self.spark, self.content, TransducerCascade
        )

        @arrow_udf("array<int>")
        def piece_ids(texts: pa.Array) -> pa.Array:
            batches = arrays.split_batches_by_bytes(
                [pa.record_batch({"text": texts})], segments.BATCH_BYTES
            )
            return pa.concat_arrays(
                [get_cascade().encode(batch["text"]) for batch in batches]
            )

        return piece_ids(clean_text(text_col))

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of ids to text. A null array yields empty text; null or out-of-range ids map to the unknown piece."""
        get_cascade = segments.cache_per_worker(
            self.spark, self.content, TransducerCascade
        )

        @arrow_udf("string")
        def piece_text(id_lists: pa.Array) -> pa.Array:
            return get_cascade().decode(id_lists)

        return piece_text(ids)

    def tokenize(self, docs_df: DataFrame) -> DataFrame:
        """Encode every row, including those with a null or duplicate id, and check the round trip in the same pass.

        Returns doc_id, ids, n_tokens and round_trip, which is true if decoding reproduces the input text.
        It is false if the normalizer changes the text or the text contains the space marker U+2581.
        """
        get_cascade = segments.cache_per_worker(
            self.spark, self.content, TransducerCascade
        )

        def encode_and_verify(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in arrays.split_batches_by_bytes(batches, segments.BATCH_BYTES):
                ids = get_cascade().encode(batch["text"])
                is_lossless = pc.equal(get_cascade().decode(ids), batch["text"])
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "ids": ids, "round_trip": is_lossless}
                )

        texts_df = docs_df.select(
            col("doc_id").cast("bigint"), clean_text().alias("text")
        )
        encoded_df = texts_df.mapInArrow(
            encode_and_verify, "doc_id bigint, ids array<int>, round_trip boolean"
        )
        return encoded_df.selectExpr(
            "doc_id", "ids", "bigint(size(ids)) AS n_tokens", "round_trip"
        )
