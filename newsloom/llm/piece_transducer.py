"""A SentencePiece model as a cascade of weighted finite-state transducers.

    text ∘ Normaliser ∘ Lexicon ∘ MergeFilter

Weights are in the tropical semiring: they are summed along a path, the minimum total is chosen, and infinity
means that there is no arc. Composing the cascade with a text yields a lattice whose shortest path is the encoding.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsloom.llm import piece_model
from newsloom.llm.piece_model import Piece, PieceModel

SPACE = "▁"

# Arcs are built lazily and cached. At this size, the cache is cleared and rebuilt on demand.
_MAX_CACHED_ARCS = 160_000

# The score bonus SentencePiece gives a user-defined piece in a unigram model for each byte after the first.
_BONUS_PER_BYTE = 0.1

_NEVER_MATCH = r"[^\s\S]"


class Arc(NamedTuple):
    """A weighted transition that consumes `text` (`length` characters) and emits `ids`."""

    text: str
    length: int
    weight: float
    ids: tuple[int, ...]


_START_ARC = Arc("", 0, 0.0, ())


class Normaliser:
    """Applies the model's rewrite rules and whitespace handling. Unweighted, since every text has exactly one path.

    User-defined pieces pass through unchanged.
    """

    def __init__(self, model: PieceModel) -> None:
        self.rules = model.rewrites
        self.adds_prefix = model.adds_prefix
        self.trims_spaces = model.trims_spaces
        self.longest = max(map(len, self.rules), default=0)
        single_chars = _build_char_class(
            {source for source in self.rules if len(source) == 1}
        )
        continuation_chars = _build_char_class(
            {char for source in self.rules for char in source[1:]}
        )
        self.stretch = re.compile(
            f"(?s)(?P<symbol>{_build_user_defined_pattern(model)})|.{continuation_chars}+|{single_chars}"
        )

    def apply(self, texts: pa.Array) -> pa.Array:
        """Normalize texts and replace spaces with the `SPACE` marker."""
        if self.rules:
            texts = pa.array(
                [self.stretch.sub(self._rewrite, text) for text in texts.to_pylist()],
                texts.type,
            )
        if self.trims_spaces:
            texts = pc.utf8_rtrim(
                pc.utf8_ltrim(pc.replace_substring_regex(texts, "  +", " "), " "),
                f" {SPACE}",
            )
        if self.adds_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
            )
        return pc.replace_substring(texts, " ", SPACE)

    def _rewrite(self, match: re.Match) -> str:
        if match["symbol"]:
            return match[0]
        text, pos, output = match[0], 0, []
        while pos < len(text):
            candidates = (text[pos : pos + size] for size in range(self.longest, 0, -1))
            source = next(filter(self.rules.__contains__, candidates), text[pos])
            output.append(self.rules.get(source, source))
            pos += len(source)
        return "".join(output)


class Lexicon(dict):
    """Maps a state plus an input character to the next state and the arcs that end there, longest first.

    A state is the longest suffix of the input so far that is a prefix of some piece. An out-of-vocabulary
    character gets a fallback arc that emits its UTF-8 bytes, or the unknown id if the model has no byte pieces.
    """

    def __init__(self, model: PieceModel) -> None:
        super().__init__()
        indexed_pieces = list(enumerate(model.pieces))
        self.arcs = {
            piece.text: Arc(
                piece.text,
                len(piece.text),
                _compute_piece_weight(piece, model),
                (piece_id,),
            )
            for piece_id, piece in indexed_pieces
            if piece.kind in (piece_model.NORMAL, piece_model.USER_DEFINED)
        }
        self.states = {
            text[:size] for text in self.arcs for size in range(len(text) + 1)
        } | {""}
        self.byte_ids = {
            int(piece.text[1:-1], 16): piece_id
            for piece_id, piece in indexed_pieces
            if piece.kind == piece_model.BYTE
        }
        self.unknown_id = next(
            piece_id
            for piece_id, piece in indexed_pieces
            if piece.kind == piece_model.UNKNOWN
        )
        self.fallback_weight = (
            max((arc.weight for arc in self.arcs.values()), default=0.0) + 10
        )

    def __missing__(self, key: str) -> tuple[str, list[Arc]]:
        if len(self) >= _MAX_CACHED_ARCS:
            self.clear()
        suffixes = [key[start:] for start in range(len(key) + 1)]
        arcs = [self.arcs[suffix] for suffix in suffixes if suffix in self.arcs]
        if key[-1] not in self.arcs:
            ids = (
                tuple(self.byte_ids[byte] for byte in key[-1].encode())
                if self.byte_ids
                else (self.unknown_id,)
            )
            arcs.append(Arc(key[-1], 1, self.fallback_weight, ids))
        self[key] = next(filter(self.states.__contains__, suffixes)), arcs
        return self[key]

    def cuts(self) -> np.ndarray:
        """Return a mask of the adjacent byte pairs that no arc spans, where a lattice can be split safely."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for first, second in {
            pair for text in self.arcs for pair in pairwise(text.encode())
        }:
            can_split[first, second] = False
        return can_split


class MergeFilter(dict):
    """Maps a (previous piece, next piece) pair to its transition weight: 0 if the model allows it, else infinity.

    BPE scores are merge priorities and cannot be summed. However, a sequence is the BPE encoding of its
    text if and only if every adjacent pair of pieces is the encoding of that pair's text (Berglund
    et al., 2024), so this acceptor leaves exactly one path. For unigram models it allows every transition.
    """

    def __init__(self, model: PieceModel) -> None:
        super().__init__()
        self.merges = model.kind == piece_model.BPE
        self.scores = {
            piece.text: piece.score
            for piece in model.pieces
            if piece.kind == piece_model.NORMAL
        }
        self.histories: dict[str, list[tuple[float, str, str]]] = {}

    def __missing__(self, pair: tuple[str, str]) -> float:
        if len(self) >= _MAX_CACHED_ARCS:
            self.clear()
        weight = self[pair] = (
            0.0 if not self.merges or self._allows(*pair) else math.inf
        )
        return weight

    def _allows(self, left: str, right: str) -> bool:
        """Replay both pieces' merges in score order and check that no merge across their boundary takes priority."""
        right_history = self._history(right)
        if right_history[-1][1] != right or not left:
            return right_history[-1][1] == right
        left_history, i, j = self._history(left), 0, 0
        while True:
            (left_score, _, left_symbol), (right_score, right_symbol, _) = (
                left_history[i],
                right_history[j],
            )
            boundary_score = self.scores.get(left_symbol + right_symbol, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)

    def _history(self, text: str) -> list[tuple[float, str, str]]:
        """Return a piece's merge history as one (next merge score, first symbol, last symbol) tuple per step."""
        if text not in self.histories:
            symbols, history = list(text), []
            while True:
                scores = [
                    self.scores.get(first + second, -math.inf)
                    for first, second in pairwise(symbols)
                ]
                best_score = max(scores, default=-math.inf)
                history.append((best_score, symbols[0], symbols[-1]))
                if best_score == -math.inf:
                    break
                pos = scores.index(best_score)
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            self.histories[text] = history
        return self.histories[text]


def build_path_decoder(
    model: PieceModel, lexicon: Lexicon
) -> Callable[[str], list[int]]:
    """Return a function that maps a normalized text to its piece ids.

    BPE matches user-defined pieces first (leftmost-longest) and never merges them with other pieces.
    Every path therefore includes their arcs, so only the segments between them are searched.
    """
    search = partial(shortest_path, lexicon=lexicon, merge_filter=MergeFilter(model))
    if (
        model.kind != piece_model.BPE
        or _build_user_defined_pattern(model) == _NEVER_MATCH
    ):
        return search
    symbol_pattern = re.compile(f"({_build_user_defined_pattern(model)})")

    def search_between_symbols(text: str) -> list[int]:
        first, *rest = symbol_pattern.split(text)
        ids = search(first)
        for symbol, segment in zip(rest[::2], rest[1::2]):
            ids += [*lexicon.arcs[symbol].ids, *search(segment)]
        return ids

    return search_between_symbols


def shortest_path(text: str, lexicon: Lexicon, merge_filter: MergeFilter) -> list[int]:
    """Compose a normalized text with the lexicon and merge filter, and return the ids on the minimum-weight path.

    The lattice is acyclic, so one forward pass relaxes every arc. The filter has a single state at each
    position, so positions can serve as lattice states. Ties go to the path with the longer last piece.
    With BPE, only one arc into each position has finite weight, so the remaining arcs can be skipped.
    """
    state = ""
    distances = [0.0]
    backpointers = [_START_ARC]
    is_bpe = merge_filter.merges
    for char in text:
        state, arcs = lexicon[state + char]
        min_distance, best_arc = math.inf, None
        for arc in arcs:
            piece, length, weight, _ = arc
            distance = distances[-length] + weight
            if (
                distance < min_distance
                and distance + merge_filter[backpointers[-length].text, piece]
                < min_distance
            ):
                min_distance, best_arc = distance, arc
                if is_bpe:
                    break
        distances.append(min_distance)
        backpointers.append(best_arc)

    ids, pos = [], len(text)
    while pos:
        ids += backpointers[pos].ids[::-1]
        pos -= backpointers[pos].length
    return ids[::-1]


def _compute_piece_weight(piece: Piece, model: PieceModel) -> float:
    """Return a unigram piece's negative log probability, or its negated length bonus if user-defined. BPE pieces cost 1."""
    if model.kind != piece_model.UNIGRAM:
        return 1.0
    return (
        -_BONUS_PER_BYTE * (len(piece.text.encode()) - 1)
        if piece.kind == piece_model.USER_DEFINED
        else -piece.score
    )


def _build_user_defined_pattern(model: PieceModel) -> str:
    """Build a regex that matches the longest user-defined piece at a position."""
    texts = [
        piece.text for piece in model.pieces if piece.kind == piece_model.USER_DEFINED
    ]
    return (
        "|".join(map(re.escape, sorted(texts, key=len, reverse=True))) or _NEVER_MATCH
    )


def _build_char_class(chars: set[str]) -> str:
    """Build a regex character class, collapsing consecutive code points into ranges."""
    if not chars:
        return _NEVER_MATCH
    code_points = set(map(ord, chars))
    range_starts, range_ends = (
        sorted(point for point in code_points if point + step not in code_points)
        for step in (-1, 1)
    )
    return (
        "["
        + "".join(
            f"\\U{start:08x}-\\U{end:08x}"
            for start, end in zip(range_starts, range_ends)
        )
        + "]"
    )
