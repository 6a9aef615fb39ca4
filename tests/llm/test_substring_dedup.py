from __future__ import annotations

import random

import pytest

from newsloom.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.corpus import make_documents_df, generate_text, with_ignored_rows
from tests.support import collect_tuples


def brute_force(texts, window):
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        words = (text or "").split()
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        rows.append(
            (
                doc_id,
                [word for i, word in enumerate(words) if i not in removed],
                len(words),
                len(removed),
            )
        )
        seen.update(ngrams)
    return rows


@pytest.mark.parametrize("window", [13, 6, 1])
def test_remaining_words_match_brute_force(spark, window):
    rng = random.Random(window)
    long_text = generate_text(0, 100_000)
    # With a two-word vocabulary, blocks repeat in many different contexts, so only some candidate matches extend.
    two_word_texts = [
        " ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(150)
    ]
    overlapping_texts = [
        f"{generate_text(n, n % 9)} {generate_text(7, 10 + n % 7)}\n{generate_text(-n, n % 5)}"
        for n in range(100, 200)
    ]
    all_texts = [
        *two_word_texts,
        *overlapping_texts,
        None,
        "",
        " \t",
        long_text,
        long_text.upper(),
        f"x {long_text}",
        "same " * 500,
    ]
    texts = dict(
        zip(rng.sample(range(-(2**62), 2**62, 2**50), len(all_texts)), all_texts)
    )
    deduplicated_df = remove_duplicate_substrings(
        make_documents_df(spark, with_ignored_rows(texts)), window, chunk_bytes=100_000
    )
    assert [
        (row[0], row[1].split(), *row[2:4]) for row in collect_tuples(deduplicated_df)
    ] == brute_force(texts, window)


def test_removes_entire_duplicate_span_and_records_source_id(spark):
    passage = generate_text(1, 60)
    short_passage = generate_text(2, 13)
    rows = [
        (1, f"a b c {passage} d"),
        (2, f"{short_passage} {short_passage}"),
        (3, f"Öne\n{passage}\n\ntwo {short_passage}"),
        (4, passage),
    ]
    assert collect_tuples(
        remove_duplicate_substrings(make_documents_df(spark, rows)),
        "doc_id",
        "text",
        "repeats",
    ) == [
        (*rows[0], []),
        (*rows[1], []),
        (
            3,
            "Öne\n\n\ntwo ",
            [
                {"start": 1, "length": 60, "source_id": 1},
                {"start": 62, "length": 13, "source_id": 2},
            ],
        ),
        (4, "", [{"start": 0, "length": 60, "source_id": 1}]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_tuples(remove_duplicate_substrings(make_documents_df(spark, []))) == []
    )
