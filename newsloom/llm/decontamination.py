"""Benchmark decontamination: find documents that contain benchmark items, verbatim or paraphrased.

1. Corpus passages are vectorized with TF-IDF, and a randomized SVD gives their latent space (`latent`).
2. Benchmark passages are projected into that space, and each overlapping corpus passage is matched
   against them by cosine similarity (`probes`). Short quotes barely affect cosine similarity, so
   every word n-gram of the minimum quote length is also looked up.
3. The region around each candidate is verified by matching the item's words as longest common
   subsequences and its answer as a phrase (`leak_rule`).

The corpus is scanned twice, plus once per benchmark block. It is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsloom.llm import arrays, latent
from newsloom.llm.inputs import clean_text, prepare_texts
from newsloom.llm.latent import (
    SLICE_BYTES,
    LatentSpace,
    Passages,
    hashes_to_term_ids,
    tokenize_texts,
)
from newsloom.llm.leak_rule import BenchmarkItem, LeakRule
from newsloom.llm.probes import ProbeIndex
from newsloom.llm.segments import cache_per_worker
from newsloom.llm.words import TokenizedTexts
from newsloom.operators.ordering import first_per_group
from newsloom.sources.scratch import materialize
from newsloom.sources.tables import empty_frame

LEAKS_SCHEMA = (
    "doc_id bigint, item_id bigint, start bigint, found_by string, cosine double, "
    "overlap double, weighted_overlap double, has_answer boolean"
)


@dataclass(frozen=True)
class Settings(LeakRule):
    """Leak detection settings. `LeakRule` is applied to passages that reach `min_cosine` or start a quote.

    The benchmark is processed in blocks of about `benchmark_block_bytes` to limit the data sent to executors.
    The latent space is fitted on the corpus only, so an item's leaks do not depend on blocks or other items.
    """

    passage_words: int = 32
    rank: int = 128
    power_iterations: int = 0
    min_cosine: float = 0.3
    benchmark_block_bytes: int = 8 << 20


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return the strongest match for each document and benchmark item it leaks. See `LEAKS_SCHEMA`.

    `start` is a zero-based word offset. `found_by` is `cosine`, or `quote` if only the quote lookup
    found the match, in which case `cosine` is null.

    `benchmark` has item_id, text and optionally answer. If an item has no answer, its last words are
    used instead, as in a completion task. Case and punctuation are ignored. Items and documents
    without words never match. Items with the same ID, or a null ID, are reported together. Documents
    with a null ID are dropped, and rows with the same ID count as one document.
    """
    return _search_benchmark_blocks(prepare_texts(docs), benchmark, settings)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Aggregate `find_leaks` for every document: doc_id, contaminated, item_ids (sorted) and maximum overlap.

    `found_by` is `quote` if the cosine search found none of the document's leaks, and null if it has no leaks.
    """
    texts = prepare_texts(docs)
    agg_exprs = [
        "sort_array(collect_list(item_id)) AS items",
        "max(overlap) AS overlap",
        "min(found_by) AS found_by",
    ]
    leaks = (
        _search_benchmark_blocks(texts, benchmark, settings)
        .groupBy("doc_id")
        .agg(*map(expr, agg_exprs))
    )
    joined = texts.select("doc_id").join(leaks, "doc_id", "left")
    return joined.selectExpr(
        "doc_id",
        "overlap IS NOT NULL AS contaminated",
        "coalesce(items, array()) AS item_ids",
        "overlap",
        "found_by",
    )


def _search_benchmark_blocks(
    texts: DataFrame, benchmark: DataFrame, settings: Settings
) -> DataFrame:
    answer = clean_text("answer") if "answer" in benchmark.columns else lit("")
    items = benchmark.select(
        col("item_id").cast("bigint"),
        clean_text().alias("text"),
        answer.alias("answer"),
    )
    items = materialize(items.distinct())
    space = items.rows and latent.fit_latent_space(
        texts, settings.passage_words, settings.rank, settings.power_iterations
    )
    n_blocks = math.ceil(items.bytes / settings.benchmark_block_bytes) if space else 0

    leak_dfs = [empty_frame(texts.sparkSession, LEAKS_SCHEMA)]
    for block in range(n_blocks):
        block_items = items.frame.where(
            f"pmod(xxhash64(item_id, text, answer), {n_blocks}) = {block}"
        ).toArrow()
        if len(block_items):
            leak_dfs.append(_search(texts, block_items, space, settings))
    evidence_order = [
        desc("overlap"),
        desc("weighted_overlap"),
        desc("has_answer"),
        "found_by",
        "start",
    ]
    return first_per_group(
        reduce(DataFrame.union, leak_dfs), ["doc_id", "item_id"], evidence_order
    )


def _search(
    texts: DataFrame, items: pa.Table, space: LatentSpace, settings: Settings
) -> DataFrame:
    """Search for one benchmark block and materialize the result, so only one index is in use at a time."""
    schema = to_arrow_schema(StructType.fromDDL(LEAKS_SCHEMA))
    get_searcher = cache_per_worker(
        texts.sparkSession,
        (items, vars(space)),
        lambda payload: BenchmarkSearcher.of(
            payload[0], LatentSpace(**payload[1]), settings
        ),
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches_by_bytes(batches, SLICE_BYTES):
            leaks = get_searcher().leaks(
                batch["doc_id"].to_numpy(), tokenize_texts(batch["text"])
            )
            yield pa.RecordBatch.from_pylist(
                [dict(zip(schema.names, leak)) for leak in leaks], schema
            )

    return materialize(texts.mapInArrow(search_partition, LEAKS_SCHEMA)).frame


@dataclass(frozen=True)
class BenchmarkSearcher:
    """Searches a task's documents for the items of one indexed benchmark block."""

    settings: Settings
    item_ids: list[int | None]
    answers: TokenizedTexts
    index: ProbeIndex

    @classmethod
    def of(
        cls, items: pa.Table, space: LatentSpace, settings: Settings
    ) -> BenchmarkSearcher:
        """Build a searcher from a table of item_id, text and answer."""
        probes = Passages.of(
            tokenize_texts(items["text"]),
            2 * settings.passage_words,
            2 * settings.passage_words,
        )
        index = ProbeIndex.of(probes, space, settings.min_quote)
        return cls(
            settings,
            items["item_id"].to_pylist(),
            tokenize_texts(items["answer"]),
            index,
        )

    def leaks(self, doc_ids: np.ndarray, words: TokenizedTexts) -> list[tuple]:
        """Search a batch of documents and return one `LEAKS_SCHEMA` row per document and leaked item."""
        passages = Passages.of(
            words, self.settings.passage_words, max(self.settings.passage_words // 2, 1)
        )
        quote_candidates = (
            (passage, probe, None) for passage, probe in self.index.quoted(passages)
        )
        probes = self.index.probes
        checked_regions = set()
        first_matches = {}
        best_matches = {}
        for passage, probe, cosine in chain(
            self.index.similar(passages, self.settings.min_cosine), quote_candidates
        ):
            doc_idx = passages.owner[passage]
            item_idx = probes.owner[probe]
            key = int(doc_ids[doc_idx]), self.item_ids[item_idx]
            if key in best_matches and best_matches[key][0].overlap == 1:
                continue
            start = int(passages.starts[passage] - words.bounds[doc_idx])
            item_start = max(
                start - int(probes.starts[probe] - probes.words.bounds[item_idx]), 0
            )
            # Candidates whose estimated item start falls in the same item-sized window share one region.
            window_size = max(
                int(probes.words.bounds[item_idx + 1] - probes.words.bounds[item_idx]),
                self.settings.passage_words,
            )
            window_idx = item_start // window_size
            if (doc_idx, item_idx, window_idx) in checked_regions:
                continue
            checked_regions.add((doc_idx, item_idx, window_idx))
            region = _get_word_hashes(words, doc_idx)[
                max(window_idx - 2, 0) * window_size : (window_idx + 4) * window_size
            ]
            if evidence := self.settings.judge(
                self._item(item_idx), region.tolist(), self.index.space.passages
            ):
                first_matches.setdefault(
                    key, ("quote" if cosine is None else "cosine", cosine)
                )
                best_matches[key] = max(best_matches.get(key, ()), (evidence, start))
        return [
            (*key, start, *first_matches[key], *evidence)
            for key, (evidence, start) in best_matches.items()
        ]

    def _item(self, item_idx: int) -> BenchmarkItem:
        hashes = _get_word_hashes(self.index.probes.words, item_idx)
        weights = self.index.space.idf[hashes_to_term_ids(hashes)]
        return BenchmarkItem(
            hashes.tolist(),
            weights.tolist(),
            _get_word_hashes(self.answers, item_idx).tolist(),
        )


def _get_word_hashes(words: TokenizedTexts, text_idx: int) -> np.ndarray:
    return words.hashes[words.bounds[text_idx] : words.bounds[text_idx + 1]]
