"""Tests for benchmark decontamination. All benchmark items are synthetic."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from newsloom.llm import decontamination, latent, queries
from newsloom.llm.decontamination import BenchmarkSearcher, Settings
from newsloom.llm.inputs import prepare_texts
from newsloom.llm.leak_rule import align_lcs
from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    read_column_by_key,
    generate_text,
    with_ignored_rows,
)
from tests.support import data_dir, frame, collect_tuples

ITEM_SCHEMA = "item_id bigint, text string, answer string"


def embed_passage(passage, seed, before=57):
    return f"{generate_text(seed, before)} {passage} {generate_text(-seed, 40)}"


def find_overlapping_pairs(texts, items, ngram_size):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return {
            tuple(words[start : start + ngram_size])
            for start in range(len(words) - ngram_size + 1)
        }

    doc_ngrams, item_ngrams = (
        {n: extract_ngrams(text) for n, text in table.items()}
        for table in (texts, items)
    )
    return sorted(
        (doc_id, item_id)
        for doc_id in doc_ngrams
        for item_id in item_ngrams
        if doc_ngrams[doc_id] & item_ngrams[item_id]
    )


def test_finds_all_verbatim_items_without_false_positives(spark):
    def read_normalized_texts(table, key):
        rows = pq.read_table(f"{data_dir('sf0.1')}/{table}.parquet").to_pylist()
        return {
            row[key]: f" {' '.join(re.findall(r'[^\W_]+', row['text'].lower()))} "
            for row in rows
        }

    items = read_normalized_texts("benchmark", "item_id")
    texts = read_normalized_texts("documents", "doc_id")
    expected = [
        (doc_id, [n for n, item in items.items() if item in text])
        for doc_id, text in sorted(texts.items())
    ]
    assert sum(bool(item_ids) for _, item_ids in expected) > 100
    assert (
        collect_tuples(
            queries.benchmark_leaks(spark, data_dir("sf0.1")), "doc_id", "item_ids"
        )
        == expected
    )


def test_finds_paraphrases_when_benchmark_size_far_exceeds_svd_rank(spark):
    rng = random.Random(0)
    items = {
        n: generate_text(10_000 + n, rng.choice([12, 20, 40, 60, 150]))
        for n in range(1200)
    }
    paraphrases = {
        n: replace_words(items[n], range(1, len(items[n].split()), 4), n)
        for n in range(300)
    }
    texts = {
        n: embed_passage(paraphrases.get(n, ""), n + 1, rng.randrange(90))
        for n in range(600)
    }
    settings = Settings(benchmark_block_bytes=300_000)
    leaks_df = decontamination.find_leaks(
        make_documents_df(spark, texts.items()),
        frame(spark, ITEM_SCHEMA, items.items()),
        settings,
    )
    actual = collect_tuples(leaks_df, "doc_id", "item_id")
    assert all(doc_id == item_id < 300 for doc_id, item_id in actual)
    assert len(actual) >= 0.95 * 300


def test_finds_all_short_quotes_of_long_items_in_long_documents(spark):
    rng = random.Random(1)
    items = {n: generate_text(10_000 + n, rng.randint(45, 150)) for n in range(450)}
    texts = {}
    for n, item in items.items():
        words, length = item.split(), 12 + n % 9
        start = rng.randint(0, len(words) - length)
        texts[n] = embed_passage(
            " ".join(words[start : start + length]), n + 1, rng.randint(500, 1500)
        )
    expected = find_overlapping_pairs(texts, items, 13)
    assert 400 <= len(expected) < 450
    leaks_df = decontamination.find_leaks(
        make_documents_df(spark, texts.items()),
        frame(spark, ITEM_SCHEMA, items.items()),
    )
    actual = collect_tuples(leaks_df, "doc_id", "item_id")
    assert (
        actual == expected
    ), f"found {len(set(actual) & set(expected))} of {len(expected)}"


@pytest.mark.parametrize("length", [5, 13, 40])
def test_quote_at_any_offset_matches_every_item_containing_it(spark, length):
    words = generate_text(1, length).split()
    quote = " ".join(words)
    items = {
        1: f"{quote} {generate_text(2, 140)}",
        2: f"{generate_text(3, 140)} {quote}",
        3: f"{generate_text(4, 61)} {quote} {generate_text(5, 90)}",
    }
    texts = {n: embed_passage(quote, 100 + n, before=n) for n in range(34)} | {
        40: quote,
        41: f"{generate_text(6, 99)} {quote}",
    }
    texts |= {50: " ".join(words[:3]), 51: " ".join(words[3:]), 52: ""}
    docs_df = make_documents_df(spark, texts.items()).coalesce(1)
    settings = Settings(min_quote=length)
    leaks_df = decontamination.find_leaks(
        docs_df, frame(spark, ITEM_SCHEMA, items.items()), settings
    )
    assert collect_tuples(leaks_df, "doc_id", "item_id") == [
        (doc_id, n) for doc_id in texts if doc_id < 50 for n in items
    ]


def test_loose_paraphrase_requires_answer_and_edge_case_rows_are_handled(spark):
    question = generate_text(1, 30)
    paraphrase = replace_words(question, range(0, 30, 2))
    texts = {
        1: embed_passage(f"{paraphrase}. Answer: Lake Vostok.", 11),
        2: embed_passage(f"{paraphrase}. Answer: Lake Ladoga.", 12),
        3: embed_passage("Lake Vostok", 13),
        4: embed_passage(", ".join(question.upper().split()), 14, before=200_000),
        5: embed_passage("“Who wrote Ulysses?”", 15),
        6: " ".join(reversed(question.split())),
        7: None,
        8: "",
        9: f"It began {generate_text(1, 15)} and broke off.",
    }
    items = [(1, question, "lake Vostok")] * 2 + [
        (None, "Who wrote Ulysses?", None),
        (3, None, "a"),
        (4, "?!", None),
    ]
    flagged_df = decontamination.flag_contaminated(
        make_documents_df(spark, with_ignored_rows(texts)),
        frame(spark, ITEM_SCHEMA, items),
    )
    clean = (False, [], None)
    expected = [
        (True, [1], 0.5),
        clean,
        clean,
        (True, [1], 1.0),
        (True, [], 1.0),
        clean,
        clean,
        clean,
    ]
    expected.append((True, [1], 0.5))
    assert collect_tuples(flagged_df.drop("found_by")) == [
        (doc_id, *values) for doc_id, values in zip(texts, expected)
    ]


def test_handles_empty_documents_or_benchmark(spark):
    no_items_df = frame(spark, ITEM_SCHEMA, [])
    one_item_df = frame(spark, ITEM_SCHEMA, [(1, "a b c")])
    assert collect_tuples(
        decontamination.flag_contaminated(
            make_documents_df(spark, [(1, "a b c")]), no_items_df
        )
    ) == [(1, False, [], None, None)]
    assert (
        collect_tuples(
            decontamination.flag_contaminated(make_documents_df(spark, []), one_item_df)
        )
        == []
    )


def test_lcs_alignment_matches_dynamic_programming_reference():
    rng = random.Random(0)
    for _ in range(200):
        left, right = (rng.choices(range(4), k=rng.randrange(70)) for _ in range(2))
        row = [0] * (len(right) + 1)
        for word in left:
            prev_row, row = row, [0]
            for j, candidate in enumerate(right):
                row.append(
                    prev_row[j] + 1
                    if word == candidate
                    else max(row[-1], prev_row[j + 1])
                )
        pairs = align_lcs(left, right)
        assert len(pairs) == row[-1] and all(left[i] == right[j] for i, j in pairs)
        assert all(list(indices) == sorted(set(indices)) for indices in zip(*pairs))


def test_randomized_svd_of_sparse_matrix_matches_exact_svd():
    rng = np.random.default_rng(0)
    dense = (rng.random((300, 80)) < 0.2) * rng.random((300, 80)) * 0.8 ** np.arange(80)
    vectors, values = latent.randomized_svd(
        lambda x: dense.T @ (dense @ x), 80, 5, power_iterations=1
    )
    _, exact_values, exact_vectors = np.linalg.svd(dense)
    assert values == pytest.approx(exact_values[:5], rel=1e-3)
    assert np.abs(exact_vectors[:5] @ vectors) == pytest.approx(np.eye(5), abs=1e-2)


def test_ignores_short_or_common_word_overlap_and_detects_reordered_clauses(spark):
    cause = "because the northern glaciers melted faster than any survey had predicted in that unusually warm decade"
    effect = "the coastal villages moved their harbours inland and rebuilt every warehouse on tall concrete pillars"
    question_prefix = "Which long river flows slowly through the old capital city of"
    items = [
        (1, "Yes", None),
        (2, "What is the capital of France", "Paris"),
        (3, f"{cause}, {effect}", None),
    ]
    items += [(4, f"{question_prefix} Hungary", "Danube"), (5, "ba de ki", None)]
    passages = {
        1: "yes we can",
        2: "What is the capital of Peru? Nobody knew.",
        3: "What is the capital of France?",
        4: "What's the capital of France? Paris, of course.",
        5: f"{effect.replace('moved', 'shifted').replace('tall', 'high')} {cause.replace('because', 'since')}",
        6: f"{question_prefix} Poland? The Vistula.",
        7: "ba de ki",
    }
    texts = {n: embed_passage(passages.get(n, ""), n) for n in range(1, 100)}
    leaks_df = decontamination.find_leaks(
        make_documents_df(spark, texts.items()), frame(spark, ITEM_SCHEMA, items)
    )
    assert collect_tuples(leaks_df, "doc_id", "item_id", "found_by") == [
        (3, 2, "cosine"),
        (4, 2, "cosine"),
        (5, 3, "cosine"),
    ]
    passage_leaks_df = decontamination.find_leaks(
        make_documents_df(spark, list(passages.items())[:6]),
        frame(spark, ITEM_SCHEMA, items),
    )
    assert collect_tuples(passage_leaks_df, "doc_id", "item_id") == [
        (3, 2),
        (4, 2),
        (5, 3),
    ]


def perturb_words(words, rng):
    """Replace, delete and insert words, at rates up to well beyond the leak rule's limit, and often swap the halves."""
    edit_rate, result = rng.uniform(0.1, 0.4), []
    for word in words:
        result += (
            rng.choice([[f"x{word}"], [], [f"x{word}", "also"]])
            if rng.random() < edit_rate
            else [word]
        )
    split_index = rng.choice([0, len(result) // 2])
    return " ".join(result[split_index:] + result[:split_index])


@pytest.fixture(scope="module")
def large_suite(spark):
    """Build 20,000 items from excerpts of the test documents, and insert paraphrases of 300 into other documents."""
    rng = random.Random(0)
    texts = [
        re.findall(r"[^\W_]+", text.lower())
        for text in read_column_by_key("documents", size="sf0.1").values()
    ]
    texts = [words for words in texts if len(set(words)) > max(60, len(words) / 4)]
    excerpts = (
        text[start : start + rng.choice([12, 20, 40, 60])]
        for text in texts[800:]
        for start in range(0, len(text), 60)
    )
    items = [words for words in excerpts if len(words) >= 12][:20_000]
    paraphrases = [perturb_words(items[n], rng) * (n < 300) for n in range(800)]
    docs = [
        " ".join([*words[:45], item, *words[45:200]])
        for words, item in zip(texts, paraphrases)
    ]
    latent_space = latent.fit_latent_space(
        prepare_texts(make_documents_df(spark, enumerate(docs))),
        Settings.passage_words,
        Settings.rank,
    )
    items_table = pa.table(
        {
            "item_id": range(20_000),
            "text": list(map(" ".join, items)),
            "answer": [""] * 20_000,
        }
    )
    return docs, items_table, latent_space


def is_contaminated_reference(item_words, doc_words, idf):
    """Check every window by brute force, using a dynamic programming table whose cells hold the LCS index pairs."""

    def compute_lcs(item_positions, doc_positions):
        row = [()] * (len(doc_positions) + 1)
        for item_pos in item_positions:
            prev_row, row = row, [()]
            for n, doc_pos in enumerate(doc_positions):
                is_equal = item_words[item_pos] == doc_words[doc_pos]
                row.append(
                    (*prev_row[n], (item_pos, doc_pos))
                    if is_equal
                    else max(prev_row[n + 1], row[-1], key=len)
                )
        return dict(row[-1])

    def compute_coverage(start):
        item_positions, doc_positions = list(range(len(item_words))), [
            n
            for n in range(start, start + 2 * len(item_words))
            if n in shared_positions
        ]
        for clause in range(3):
            if len(pairs := compute_lcs(item_positions, doc_positions)) >= (
                4 if clause else 0
            ):
                item_positions, doc_positions = [
                    n for n in item_positions if n not in pairs
                ], [n for n in doc_positions if n not in pairs.values()]
        return 1 - math.fsum(idf[item_positions]) / math.fsum(idf)

    shared_positions = {n for n, word in enumerate(doc_words) if word in item_words}
    has_answer = (
        f" {' '.join(item_words[-max(4, len(item_words) // 5) :])} "
        in f" {' '.join(doc_words)} "
    )
    return len(shared_positions) >= 8 and any(
        compute_coverage(start) >= (0.4 if has_answer else 0.65)
        for start in sorted(shared_positions)
    )


def test_cosine_search_alone_approximates_brute_force_on_20_000_items(large_suite):
    docs, items, latent_space = large_suite
    expected = set()
    for n, item in enumerate(items["text"][:300].to_pylist()):
        idf = latent_space.idf[
            latent.hashes_to_term_ids(latent.tokenize_texts(pa.array([item])).hashes)
        ]
        if is_contaminated_reference(item.split(), docs[n].split(), idf):
            expected.add(n)

    def search_leaks(num_items):
        leaks = BenchmarkSearcher.of(items[:num_items], latent_space, Settings()).leaks(
            np.arange(800), latent.tokenize_texts(pa.array(docs))
        )
        return sorted(leak[:4] for leak in leaks if leak[1] < 300)

    full_benchmark_leaks = search_leaks(20_000)
    assert full_benchmark_leaks == search_leaks(300)
    cosine_matches = {
        doc_id
        for doc_id, item_id, _, found_by in full_benchmark_leaks
        if doc_id == item_id and found_by == "cosine"
    }
    assert 150 < len(expected) < 290
    assert len(cosine_matches & expected) >= 0.9 * len(expected) and len(
        cosine_matches - expected
    ) <= 0.02 * len(expected)


def test_clean_passages_have_low_candidate_rate_on_20_000_items(large_suite):
    docs, items, latent_space = large_suite
    shuffled_docs = [
        " ".join(random.Random(0).sample(words := text.split(), len(words)))
        for text in docs[300:]
    ]
    passages = latent.Passages.of(
        latent.tokenize_texts(pa.array(shuffled_docs)), 32, 16
    )
    candidates = list(
        BenchmarkSearcher.of(items, latent_space, Settings()).index.similar(
            passages, Settings.min_cosine
        )
    )
    assert len(candidates) < 0.05 * len(passages.sizes)
