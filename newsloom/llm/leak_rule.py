"""Rules for deciding whether a span of a document leaks a benchmark item."""

from __future__ import annotations

import math
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress
from typing import NamedTuple


class BenchmarkItem(NamedTuple):
    """A tokenized benchmark item: its words, their IDF weights and the words of its answer, if any."""

    words: list[Hashable]
    weights: list[float]
    answer: list[Hashable]


class LeakEvidence(NamedTuple):
    """The fraction of an item's words matched in a window, the IDF-weighted fraction, and whether the answer is nearby."""

    overlap: float
    weighted_overlap: float
    has_answer: bool


@dataclass(frozen=True)
class LeakRule:
    """Detects leaks by aligning an item to a window twice its length, as up to `max_clauses` common subsequences in any order.

    An item has leaked if the aligned words account for `min_overlap` of its IDF weight, or for
    `min_overlap_with_answer` when the answer is nearby, or if `min_quote` consecutive words match.

    Short matches are weak evidence. A partial match needs `min_words` aligned words, or `min_quote` if the
    item's answer is missing, as happens when a different question uses the same template. Shorter matches
    count only if they cover the whole item, or reach `min_overlap` and include the answer. Even then they
    need `min_item_words` words, rare enough not to co-occur by chance anywhere in the corpus.
    """

    min_overlap: float = 0.65
    min_overlap_with_answer: float = 0.4
    min_quote: int = 13
    min_words: int = 8
    min_item_words: int = 3
    max_clauses: int = 3
    min_clause_words: int = 4

    def judge(
        self, item: BenchmarkItem, region: list[Hashable], corpus_passages: int
    ) -> LeakEvidence | None:
        """Return the evidence for the best-matching window of `region`, or None if there is no leak."""
        region_words = set(region)
        total_weight = sum(item.weights)
        upper_bound = sum(
            compress(item.weights, map(region_words.__contains__, item.words))
        )
        if (
            upper_bound < self.min_overlap_with_answer * total_weight
            and not self._is_quoted(item, region)
        ):
            return None
        is_exact_match = upper_bound == total_weight and _contains_phrase(
            region, item.words
        )
        matched_weight, num_matched = (
            (total_weight, len(item.words))
            if is_exact_match
            else self._best_alignment(item, region)
        )
        answer = item.answer or item.words[-max(4, len(item.words) // 5) :]
        evidence = LeakEvidence(
            num_matched / len(item.words),
            matched_weight / total_weight,
            _contains_phrase(region, answer),
        )
        # IDF is 1 + log(passages per occurrence), so subtracting the word count leaves the sum of the logs.
        is_rare = matched_weight - num_matched >= math.log(corpus_passages) - 1e-6
        return (
            evidence
            if self._suffices(item, num_matched, evidence, is_rare)
            or self._is_quoted(item, region)
            else None
        )

    def aligned(
        self, words: Sequence[Hashable], window: Sequence[Hashable]
    ) -> list[int]:
        """Return the indices of `words` matched in `window` by repeatedly taking the LCS of the unmatched words."""
        unmatched, remaining_window, matched = list(range(len(words))), list(window), []
        for clause_idx in range(self.max_clauses):
            pairs = dict(align_lcs([words[pos] for pos in unmatched], remaining_window))
            if clause_idx and len(pairs) < self.min_clause_words:
                break
            matched += [unmatched[item_idx] for item_idx in pairs]
            used_indices = set(pairs.values())
            unmatched = [
                pos for item_idx, pos in enumerate(unmatched) if item_idx not in pairs
            ]
            remaining_window = [
                word
                for window_idx, word in enumerate(remaining_window)
                if window_idx not in used_indices
            ]
        return sorted(matched)

    def _best_alignment(
        self, item: BenchmarkItem, region: list[Hashable]
    ) -> tuple[float, int]:
        """Return the total weight and count of the aligned words in the best-matching window."""
        size = len(item.words)
        stride = max(len(item.words) // 2, 1)
        windows = [
            region[start : start + 2 * size]
            for start in range(0, max(len(region) - 2 * size, 0) + stride, stride)
        ]
        best = 0.0, 0
        upper_bounds = [
            sum(compress(item.weights, map(set(window).__contains__, item.words)))
            for window in windows
        ]
        for i in sorted(
            range(len(upper_bounds)), key=upper_bounds.__getitem__, reverse=True
        ):
            if upper_bounds[i] <= best[0]:
                break
            positions = self.aligned(item.words, windows[i])
            best = max(
                best, (sum(item.weights[pos] for pos in positions), len(positions))
            )
        return best

    def _is_quoted(self, item: BenchmarkItem, region: list[Hashable]) -> bool:
        return not set(_iter_ngrams(item.words, self.min_quote)).isdisjoint(
            _iter_ngrams(region, self.min_quote)
        )

    def _suffices(
        self,
        item: BenchmarkItem,
        num_matched: int,
        evidence: LeakEvidence,
        is_rare: bool,
    ) -> bool:
        overlap = evidence.weighted_overlap
        is_answered = bool(item.answer) and evidence.has_answer
        if num_matched >= (
            self.min_quote if item.answer and not is_answered else self.min_words
        ):
            return overlap >= (
                self.min_overlap_with_answer
                if evidence.has_answer
                else self.min_overlap
            )
        is_full_match = num_matched == len(item.words) or (
            is_answered and overlap >= self.min_overlap
        )
        return (
            is_full_match
            and num_matched >= self.min_item_words
            and (is_rare or num_matched >= self.min_words)
        )


def align_lcs(
    item: Sequence[Hashable], window: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return the index pairs of a longest common subsequence (LCS), using a bit-parallel algorithm (Hyyrö, 2004)."""
    match_masks: dict[Hashable, int] = {}
    for pos, word in enumerate(item):
        match_masks[word] = match_masks.get(word, 0) | 1 << pos
    shared_indices = [
        window_idx for window_idx, word in enumerate(window) if word in match_masks
    ]
    rows = [full_mask := (1 << len(item)) - 1]
    for window_idx in shared_indices:
        matches = rows[-1] & match_masks[window[window_idx]]
        rows.append((rows[-1] + matches | rows[-1] - matches) & full_mask)

    # A cleared bit marks an item position where the LCS grew. Backtrack along the most recently cleared bits.
    pairs, item_end = [], len(item)
    for step in range(len(shared_indices), 0, -1):
        item_idx = (~rows[step] & (1 << item_end) - 1).bit_length() - 1
        if item_idx >= 0 and rows[step - 1] >> item_idx & 1:
            pairs.append((item_idx, shared_indices[step - 1]))
            item_end = item_idx
    return pairs[::-1]


def _iter_ngrams(words: list[Hashable], length: int) -> Iterator[tuple]:
    return zip(*(words[start:] for start in range(length)))


def _contains_phrase(words: list[Hashable], phrase: list[Hashable]) -> bool:
    starts = compress(range(len(words)), map(phrase[0].__eq__, words))
    return any(words[start : start + len(phrase)] == phrase for start in starts)
