"""Term distribution divergence between the sources of each language, and each source's distinctive terms.

Tasks count terms with Arrow kernels, and Spark merges the partial counts. Each (lang, source) group
then gets a smoothed probability for each term, in parts per billion. Probabilities p and q are compared
by triangular discrimination, (p - q)² / (p + q). All calculations use exact integer arithmetic.

Sums over terms are computed in columnar shards of bounded size, each holding a subset of a language's
terms for two blocks of its sources. Terms missing from both sources all contribute the same constant,
so they are not processed individually.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from newsloom.llm import arrays
from newsloom.llm.inputs import clean_text
from newsloom.operators.joins import lookup_join, shuffle_partitions
from newsloom.operators.ordering import top_per_group
from newsloom.sources.scratch import SizedFrame, materialize

# All ASCII characters except letters.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"

SCALE = 10**9
GROUP_COLUMNS = ["lang", "source"]

_COUNTS_SCHEMA = (
    "lang string, source string, term string, occurrences bigint, documents bigint"
)
# A task flushes its partial counts once its buffer exceeds this many rows.
_MAX_BUFFERED_ROWS = 1_000_000


@dataclass(frozen=True)
class Settings:
    """Divergence audit settings.

    Each language keeps terms that occur in at least `min_documents` documents, and `smoothing` is added to
    each of their counts. A shard holds about `terms_per_shard` terms for two blocks of about
    `sources_per_block` sources; these two settings do not affect results.
    """

    min_documents: int = 10
    smoothing: int = 2
    top_terms: int = 10
    terms_per_shard: int = 4096
    sources_per_block: int = 256


def audit_source_divergence(
    docs: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Compare the sources within each language, returning lang, source, part, item, value and rank.

    When `part` is `pair`, `item` is another source in the same language and `value` is their divergence
    over all retained terms. When `part` is `term`, the items are the group's `top_terms` among terms it
    uses with a higher probability than its language overall. Ranks start at 1 and are ordered by
    descending value, with ties broken by item.

    Terms are runs of letters and non-ASCII characters, with A to Z lowercased. The operator is row-wise:
    IDs are not read, and duplicate rows all count. A null text, lang or source is treated as an empty string.
    Groups without terms still get pair rows, whose value is 0 if the language has no retained terms.
    """
    term_window = "OVER (PARTITION BY lang, term)"
    counts = term_counts(docs).selectExpr(
        *GROUP_COLUMNS,
        "term",
        "if(term = '', 0, occurrences) AS occurrences",
        f"sum(occurrences) {term_window} AS in_lang",
        f"term != '' AND source = min(source) {term_window} AS is_first",
        f"term = '' OR sum(documents) {term_window} >= {settings.min_documents} AS is_kept",
    )
    filtered_counts = materialize(counts.where("is_kept").drop("is_kept")).frame
    group_stats = _compute_group_stats(filtered_counts, settings)

    shares = lookup_join(
        filtered_counts.where("term != ''"),
        group_stats,
        GROUP_COLUMNS,
        counts=group_stats.frame,
    ).selectExpr(
        "*",
        f"{_smoothed_probability_sql('occurrences', 'total', settings)} AS p",
        f"{_smoothed_probability_sql('in_lang', 'lang_total', settings)} AS q",
    )
    overrepresented_terms = shares.where("p > q").selectExpr(
        *GROUP_COLUMNS,
        "'term' AS part",
        "term AS item",
        "(p - q) * (p - q) DIV (p + q) AS value",
    )
    rank_expr = "row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS rank"
    pairs = _compute_pairwise_divergences(
        shares, group_stats.frame, settings
    ).selectExpr(*GROUP_COLUMNS, "'pair' AS part", "item", "value", rank_expr)
    return pairs.union(
        top_per_group(
            overrepresented_terms,
            GROUP_COLUMNS,
            [desc("value"), "item"],
            settings.top_terms,
        )
    )


def term_counts(docs: DataFrame) -> DataFrame:
    """Count `occurrences` and `documents` per group and term. Every group includes the empty term as a sentinel."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.Table] = []
        for part in arrays.split_batches_by_bytes(batches):
            buffer.append(_count_batch_terms(part))
            if sum(map(len, buffer)) > _MAX_BUFFERED_ROWS:
                yield from _merged(buffer)
                buffer = []
        if buffer:
            yield from _merged(buffer)

    partial_counts = docs.select(
        *(clean_text(name).alias(name) for name in [*GROUP_COLUMNS, "text"])
    ).mapInArrow(count_partition, _COUNTS_SCHEMA)
    # Partition by term rather than by group, so the per-language counts need no second shuffle.
    grouped = partial_counts.repartition("lang", "term").groupBy(*GROUP_COLUMNS, "term")
    return grouped.agg(
        *(F.sum(name).alias(name) for name in ("occurrences", "documents"))
    )


def _count_batch_terms(part: pa.RecordBatch) -> pa.Table:
    """Count terms using dictionary encoding. A separator is appended to each text to produce the empty term."""
    empty, space = (pa.scalar(value, part["text"].type) for value in ("", " "))
    token_lists = pc.split_pattern_regex(
        pc.ascii_lower(pc.binary_join_element_wise(part["text"], empty, space)),
        SEPARATORS,
    )
    encoded = {name: pc.dictionary_encode(part[name]) for name in GROUP_COLUMNS}
    encoded["term"] = pc.dictionary_encode(token_lists.flatten())
    tokens = pa.table(
        {"row": pc.list_parent_indices(token_lists), "term": encoded["term"].indices}
    )
    row_counts = tokens.group_by(["row", "term"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    for name in GROUP_COLUMNS:
        row_counts = row_counts.append_column(
            name, encoded[name].indices.take(row_counts["row"])
        )
    sums = row_counts.group_by(list(encoded), use_threads=False).aggregate(
        [("count_all", "sum"), ("row", "count")]
    )
    keys = {
        name: values.dictionary.take(sums[name]) for name, values in encoded.items()
    }
    return pa.table(
        {**keys, "occurrences": sums["count_all_sum"], "documents": sums["row_count"]}
    )


def _merged(counts: list[pa.Table]) -> list[pa.RecordBatch]:
    by_term = pa.concat_tables(counts).group_by(
        [*GROUP_COLUMNS, "term"], use_threads=False
    )
    sums = by_term.aggregate([("occurrences", "sum"), ("documents", "sum")])
    return sums.rename_columns(
        {"occurrences_sum": "occurrences", "documents_sum": "documents"}
    ).to_batches()


def _compute_group_stats(filtered_counts: DataFrame, settings: Settings) -> SizedFrame:
    """Compute each group's row `count`, smoothed `total` over retained terms, and language-level statistics."""
    group_aggs = [
        "sum(occurrences) AS total",
        "count(*) AS count",
        "count_if(is_first) AS first_uses",
    ]
    group_stats = materialize(
        filtered_counts.groupBy(*GROUP_COLUMNS).agg(*map(expr, group_aggs))
    )
    lang_aggs = [
        "count(*) AS n_sources",
        "sum(first_uses) AS n_terms",
        "sum(total) AS lang_total",
    ]
    lang_stats = group_stats.frame.groupBy("lang").agg(*map(expr, lang_aggs))
    smoothed_totals = {
        name: col(name) + settings.smoothing * col("n_terms")
        for name in ("total", "lang_total")
    }
    return materialize(
        lookup_join(
            group_stats.frame, group_stats.bounding(lang_stats), "lang"
        ).withColumns(smoothed_totals)
    )


def _smoothed_probability_sql(count: str, total: str, settings: Settings) -> str:
    """Build SQL for a smoothed probability. Uses decimal, as the product overflows 64 bits at ten billion occurrences."""
    return f"1 + cast({count} + {settings.smoothing} AS decimal(20)) * {SCALE} DIV greatest({total}, 1)"


def _compute_pairwise_divergences(
    shares: DataFrame, group_stats: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the divergence (`value`) between each group and every other source (`item`) in its language."""
    n_shards_expr = f"greatest(ceil(n_terms / {settings.terms_per_shard}), 1)"
    n_blocks_expr = f"ceil(n_sources / {settings.sources_per_block})"
    common_columns = [
        *GROUP_COLUMNS,
        "n_terms",
        "n_sources",
        f"pmod(xxhash64(source), {n_blocks_expr}) AS block",
    ]
    term_rows = shares.selectExpr(
        *common_columns, "term", "p", f"pmod(xxhash64(term), {n_shards_expr}) AS shard"
    )
    # Each shard gets a null-term row with the group's default probability for terms it does not use.
    default_rows = group_stats.selectExpr(
        *common_columns,
        "NULL AS term",
        f"{_smoothed_probability_sql('0', 'total', settings)} AS p",
        f"explode(sequence(0, {n_shards_expr} - 1)) AS shard",
    )
    replicated = term_rows.union(default_rows).selectExpr(
        "*", f"explode(sequence(0, {n_blocks_expr} - 1)) AS partner"
    )
    keyed = replicated.selectExpr(
        "* EXCEPT (n_sources)",
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
    )
    partition_key = ["lang", "shard", "low", "high"]
    grouped = keyed.repartition(
        shuffle_partitions(shares.sparkSession), *partition_key
    ).groupBy(*partition_key)
    partial_sums = grouped.applyInArrow(
        _compute_shard_divergences,
        "lang string, source string, item string, value bigint",
    )
    symmetric_pairs = partial_sums.selectExpr(
        "lang", "stack(2, source, item, item, source) AS (source, item)", "value"
    )
    return symmetric_pairs.groupBy(*GROUP_COLUMNS, "item").agg(
        F.sum("value").alias("value")
    )


def _compute_shard_divergences(shard: pa.Table) -> pa.Table:
    """Compute the shard's partial divergence for each unordered pair of sources, relative to a baseline.

    The baseline is what a term contributes when neither source uses it. The first shard of each language
    adds that baseline for all of the language's terms.
    """
    sources, terms = (
        pc.dictionary_encode(shard[name].combine_chunks())
        for name in ("source", "term")
    )
    source_ids = sources.indices.to_numpy()
    term_ids = terms.indices.fill_null(-1).to_numpy()
    default_rows = np.flatnonzero(term_ids < 0)
    default_rows = default_rows[np.argsort(source_ids[default_rows])]
    term_rows = np.flatnonzero(term_ids >= 0)
    p, block, partner = (shard[name].to_numpy() for name in ("p", "block", "partner"))

    shares = np.tile(p[default_rows], (len(terms.dictionary), 1))
    has_term = np.zeros(shares.shape, bool)
    (
        shares[term_ids[term_rows], source_ids[term_rows]],
        has_term[term_ids[term_rows], source_ids[term_rows]],
    ) = (p[term_rows], True)
    baseline = _triangular_discrimination(p[default_rows, None], p[default_rows])
    source_indices = np.arange(len(default_rows))
    values = np.zeros_like(baseline)
    for i in source_indices:
        source_terms = np.flatnonzero(has_term[:, i])
        deltas = (
            _triangular_discrimination(
                shares[source_terms, i, None], shares[source_terms]
            )
            - baseline[i]
        )
        # Count a term used by both sources only once, for the source with the higher index.
        values[i] = deltas.sum(
            axis=0, where=~has_term[source_terms] | (source_indices < i)
        )

    is_first_shard = shard["shard"][0].as_py() == 0
    values = values + values.T + is_first_shard * shard["n_terms"][0].as_py() * baseline
    i, j = np.nonzero(
        np.triu(partner[default_rows, None] == block[default_rows], 1)
        & (is_first_shard | (values != 0))
    )
    pair_columns = {
        "source": sources.dictionary.take(i),
        "item": sources.dictionary.take(j),
    }
    return pa.table(
        {
            "lang": pa.repeat(shard["lang"][0], len(i)),
            **pair_columns,
            "value": values[i, j],
        }
    )


def _triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)
