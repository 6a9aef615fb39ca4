from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.ml.feature import IDF, CountVectorizer, StopWordsRemover, Tokenizer

from newsloom.operators import sketches, terms
from newsloom.sources import files
from newsloom.sources.batches import publish_table
from tests.support import (
    make_articles_df,
    assert_same_rows,
    parse_timestamp,
    frame,
    collect_dicts,
    collect_tuples,
)


@pytest.fixture(scope="module")
def stop(spark):
    return terms.stop_list(
        frame(spark, "stop_words", [("И",), ("и",), ("на",), (None,)])
    )


def test_tfidf_matches_mllib(spark, either_join):
    news_df = make_articles_df(
        spark, "Город и парк парк", "Город на  Волге", "город парк, музей", "и на", ""
    )
    tokenized_df = Tokenizer(inputCol="text", outputCol="words").transform(news_df)
    stop_words = StopWordsRemover.loadDefaultStopWords("russian")
    filtered_df = StopWordsRemover(
        inputCol="words", outputCol="filtered", stopWords=stop_words
    ).transform(tokenized_df)
    vectorizer_model = CountVectorizer(inputCol="filtered", outputCol="tf").fit(
        filtered_df
    )
    tf_df = vectorizer_model.transform(filtered_df)
    expected = [
        {
            "news_id": row.news_id,
            "term": vectorizer_model.vocabulary[term_index],
            "tfidf": float(weight),
        }
        for row in IDF(inputCol="tf", outputCol="tfidf")
        .fit(tf_df)
        .transform(tf_df)
        .collect()
        for term_index, weight in zip(row.tfidf.indices, row.tfidf.values)
    ]
    vocabulary = terms.fit_vocabulary(
        news_df, terms.stop_list(terms.default_stop_words(spark))
    )
    assert_same_rows(
        collect_dicts(
            terms.compute_tfidf(news_df, vocabulary).select("news_id", "term", "tfidf")
        ),
        expected,
    )


@pytest.mark.parametrize("inline_bytes", [terms.INLINE_STOP_LIST_BYTES, 0])
def test_stop_word_removal_preserves_order_and_duplicates(
    spark, stop, monkeypatch, inline_bytes
):
    monkeypatch.setattr(terms, "INLINE_STOP_LIST_BYTES", inline_bytes)
    tokenized_df = terms.tokenize(
        make_articles_df(spark, "я И ты и, я на", "и", None), stop
    )
    assert collect_tuples(tokenized_df, "news_id", "filtered") == [
        (1, ["я", "ты", "и,", "я"]),
        (2, []),
        (3, []),
    ]


def test_vocabulary_keeps_top_terms_by_count_then_code_point(spark, stop):
    vocabulary = terms.fit_vocabulary(
        make_articles_df(spark, "я я я ё ё б б а", "z z и и и и", None), stop, size=3
    )
    assert collect_tuples(
        terms.with_term_index(vocabulary.frame),
        "term_index",
        "term",
        "occurrences",
        "idf",
    ) == [
        (0, "я", 3, pytest.approx(math.log(2))),
        (1, "z", 2, pytest.approx(math.log(2))),
        (2, "б", 2, pytest.approx(math.log(2))),
    ]


def test_trends_compare_with_previous_calendar_week(spark, stop):
    days_and_texts = [
        ("01", "мост"),
        ("07", "парк"),
        ("08", "мост мост"),
        ("22", "мост"),
    ]
    rows = [
        {"published_at": parse_timestamp(f"2024-01-{day}"), "text": text}
        for day, text in days_and_texts
    ]
    trends_df = terms.find_trending_terms(frame(spark, "news", rows), stop).where(
        "term = 'мост'"
    )
    weekly_rows = collect_tuples(trends_df, "week", "previous_articles", "growth")
    assert [row[1:] for row in weekly_rows] == [(0, 2 / 3), (1, 1.5), (0, 1.0)]


@pytest.fixture(scope="module")
def zipf_texts():
    rng = random.Random(3)
    return [
        " ".join(f"w{int(60_000 ** rng.random())}" for _ in range(500))
        for _ in range(600)
    ]


def test_frequent_term_estimates_are_within_error_bound(spark, stop, zipf_texts):
    counts = Counter(" ".join(zipf_texts).split())
    total = counts.total()
    actual = collect_dicts(
        sketches.estimate_frequent_terms(
            make_articles_df(spark, *zipf_texts, "и  " * 5000, None), stop
        )
    )
    assert {term for term, count in counts.items() if count >= 0.001 * total} <= {
        row["term"] for row in actual
    }
    for row in actual:
        assert row["total"] == total
        assert (
            abs(row["estimate"] - counts[row["term"]])
            <= 0.0005 * total
            <= counts[row["term"]]
        )


def test_vocabulary_growth_estimates_are_within_error_bound(spark, zipf_texts):
    texts_by_month = {
        "2023-11": [None],
        "2023-12": [""],
        "2024-01": zipf_texts[:100],
        "2024-03": zipf_texts[100:],
    }
    rows = [
        {"published_at": parse_timestamp(f"{month}-01"), "text": text}
        for month, texts in texts_by_month.items()
        for text in texts
    ]
    actual = collect_tuples(
        sketches.estimate_vocabulary_growth(
            frame(spark, "news", [*rows, {"text": "undated"}])
        )
    )
    seen_words = set()
    for (month, texts), row in zip(texts_by_month.items(), actual, strict=True):
        words = [word for text in texts if text is not None for word in text.split(" ")]
        seen_words.update(words)
        expected_estimates = pytest.approx(len(set(words)), rel=0.05), pytest.approx(
            len(seen_words), rel=0.05
        )
        assert row == (month, len(texts), len(words), *expected_estimates)


@pytest.mark.parametrize("stored", [0, 3, 50_000])
def test_url_bloom_filter_is_compact_and_has_no_false_negatives(
    spark, tmp_path, stored
):
    ids_df = spark.range(stored + 20_000)
    urls_df = ids_df.selectExpr(
        "'https://news.example/' || id AS url", f"id < {stored} AS is_stored"
    )
    bloom_filter = publish_table(
        sketches.build_url_bloom_filter(urls_df.where("is_stored")), str(tmp_path)
    )
    assert files.total_bytes(spark, str(tmp_path)) <= 4 * stored + 4096
    confusion_matrix = Counter(
        collect_tuples(
            sketches.probe_url_bloom_filter(urls_df, bloom_filter),
            "is_stored",
            "maybe_stored",
        )
    )
    assert confusion_matrix[True, True] == stored
    assert confusion_matrix[False, False] >= 0.98 * 20_000
