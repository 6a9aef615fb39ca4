"""Parser for the vocabulary and normalization rules in a SentencePiece `.model` file."""

from __future__ import annotations

import struct
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

# Model type and piece type enum values from the public model format.
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6


@dataclass(frozen=True)
class Piece:
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """A parsed model. A piece's id is its index in `pieces`. `rewrites` are normalization rules, applied by longest match."""

    pieces: list[Piece]
    kind: int
    unknown_surface: str
    rewrites: dict[str, str]
    adds_prefix: bool
    trims_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a unigram or BPE model. Raises `ValueError` for unsupported features that would encode incorrectly."""
        model_fields = list(_iter_protobuf_fields(content))
        trainer_spec, normalizer_spec = (
            dict(_iter_protobuf_fields(dict(model_fields).get(field_number, b"")))
            for field_number in (2, 3)
        )
        entries = (
            dict(_iter_protobuf_fields(value))
            for field_number, value in model_fields
            if field_number == 1
        )
        model = cls(
            pieces=[
                Piece(entry[1].decode(), entry.get(2, 0.0), entry.get(3, NORMAL))
                for entry in entries
            ],
            kind=trainer_spec.get(3, UNIGRAM),
            unknown_surface=trainer_spec.get(44, " ⁇ ".encode()).decode(),
            rewrites=_parse_charsmap(normalizer_spec.get(2, b"")),
            adds_prefix=bool(normalizer_spec.get(3, True)),
            trims_spaces=bool(normalizer_spec.get(4, True)),
        )
        if model.kind not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models are supported")
        if trainer_spec.get(24) or not normalizer_spec.get(5, True):
            raise ValueError(
                "only models that mark the space before a word are supported"
            )
        if model.kind == BPE and any(piece.kind == UNUSED for piece in model.pieces):
            raise ValueError("unused pieces are supported only in unigram models")
        return model


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield (field number, value) pairs from a protobuf message with varint, float and length-delimited fields."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            value |= (message[pos] & 0x7F) << shift
            pos, shift = pos + 1, shift + 7
            if message[pos - 1] < 0x80:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        elif wire_type in (2, 5):
            size = read_varint() if wire_type == 2 else 4
            value, pos = message[pos : pos + size], pos + size
            yield field_number, (
                value if wire_type == 2 else struct.unpack("<f", value)[0]
            )
        else:
            raise ValueError("not a SentencePiece model")


def _parse_charsmap(charsmap: bytes) -> dict[str, str]:
    """Parse normalization rules from a precompiled charsmap: a double-array trie of sources, then NUL-terminated targets."""
    if not charsmap:
        return {}
    (trie_size,) = struct.unpack_from("<I", charsmap)
    units = struct.unpack_from(f"<{trie_size // 4}I", charsmap, 4)
    targets = charsmap[4 + trie_size :]
    children = defaultdict(list)
    for index, unit in enumerate(units):
        if unit & 0xFF and not unit >> 31:
            children[index ^ (unit & 0xFF)].append(index)
    rules, stack = {}, [(0, b"")]
    while stack:
        index, source = stack.pop()
        base = index ^ (units[index] >> 10 << (8 if units[index] & 0x200 else 0))
        if units[index] & 0x100:
            start = units[base] & 0x7FFFFFFF
            rules[source.decode()] = targets[start : targets.index(0, start)].decode()
        stack += [
            (child, source + bytes([units[child] & 0xFF])) for child in children[base]
        ]
    return rules
