from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from newsloom.llm import divergence
from newsloom.llm.divergence import Settings
from tests.llm.corpus import CONFLICTING_COLUMNS, ascii_lower, generate_text
from tests.support import frame, collect_tuples


def brute_force(rows, min_documents):
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))
        counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))
    vocabularies = {
        lang: [term for term, n in doc_freqs[lang].items() if n >= min_documents]
        for lang in counts
    }
    return sorted(
        row
        for lang in counts
        for row in audit_language(lang, counts[lang], vocabularies[lang])
    )


def audit_language(lang, counts, vocabulary):
    def smoothed_distribution(term_counts):
        total = sum(term_counts[term] + 2 for term in vocabulary)
        return {
            term: 1 + 10**9 * (term_counts[term] + 2) // total for term in vocabulary
        }

    def term_divergence(p, q, term):
        return (p[term] - q[term]) ** 2 // (p[term] + q[term])

    baseline = smoothed_distribution(sum(counts.values(), Counter()))
    distributions = {
        source: smoothed_distribution(term_counts)
        for source, term_counts in counts.items()
    }
    for source, p in distributions.items():
        pairs = [
            (-sum(term_divergence(p, q, term) for term in vocabulary), other)
            for other, q in distributions.items()
            if other != source
        ]
        terms = [
            (-term_divergence(p, baseline, term), term)
            for term in vocabulary
            if counts[source][term] and p[term] > baseline[term]
        ]
        for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
            yield from (
                (lang, source, part, item, -value, rank)
                for rank, (value, item) in enumerate(ranked, 1)
            )


def pages(spark, rows):
    conflicting_columns = dict.fromkeys(
        [*CONFLICTING_COLUMNS, "term", "item", "p"], lit("clash")
    )
    return frame(spark, "lang string, source string, text string", rows).withColumns(
        conflicting_columns
    )


@pytest.mark.parametrize("sizes", [{}, {"terms_per_shard": 20, "sources_per_block": 2}])
def test_edge_case_groups_match_brute_force_for_any_shard_size(
    spark, either_join, sizes
):
    rows = [
        ("en", f"s{n % 7 if n % 3 else 0}", generate_text(n, 60)) for n in range(60)
    ]
    rows += [
        ("en", None, "BA ba9de É"),
        ("en", "", None),
        ("en", "mute", "1 2 3"),
        ("en", "é", ""),
    ]
    rows += [(None, "a", "x y"), ("", "b", "x y"), (None, "c", "x y")] * 2 + [
        ("de", "alone", "wort")
    ] * 3
    rows += [("fr", "a", "rare"), ("fr", "b", None), ("en", "long", "ki lo " * 300_000)]
    assert collect_tuples(
        divergence.audit_source_divergence(
            pages(spark, rows), Settings(min_documents=3, **sizes)
        )
    ) == brute_force(rows, 3)


def test_empty_input_returns_no_rows(spark):
    result = divergence.audit_source_divergence(pages(spark, []))
    assert result.dtypes[2:] == [
        ("part", "string"),
        ("item", "string"),
        ("value", "bigint"),
        ("rank", "int"),
    ]
    assert collect_tuples(result) == []


def test_very_large_term_counts_do_not_lose_precision(spark, monkeypatch):
    counts = {
        "a": Counter(the=7 * 10**12 + 1, rare=11),
        "b": Counter(the=10**11, of=3 * 10**12),
    }
    rows = [
        ("en", source, term, n, 10)
        for source, term_counts in counts.items()
        for term, n in [*term_counts.items(), ("", 1)]
    ]
    schema = (
        "lang string, source string, term string, occurrences bigint, documents bigint"
    )
    monkeypatch.setattr(
        divergence, "term_counts", lambda docs: frame(spark, schema, rows)
    )
    assert collect_tuples(
        divergence.audit_source_divergence(pages(spark, []))
    ) == sorted(audit_language("en", counts, ["the", "of", "rare"]))
