"""Tests for reports on inputs small enough to verify by hand. All articles are synthetic."""

from __future__ import annotations

import math
from datetime import date

import pytest

from newsloom.operators import (
    coverage,
    gazetteer,
    morphology,
    terms,
    tone,
    tone_reports,
)
from tests.support import make_articles_df, parse_timestamp, frame, collect_tuples

JANUARY = parse_timestamp("2024-01-05 10:00")
MARCH = parse_timestamp("2024-03-01 10:00")


@pytest.fixture(scope="module")
def index(spark):
    entries = [("place", name, name) for name in ("мост", "парк", "порт")]
    return gazetteer.build_index(frame(spark, "gazetteer", entries))


@pytest.fixture(scope="module")
def model(spark):
    """Return a tone model in which each training word doubles the odds of its label."""
    return tone.fit(
        frame(
            spark,
            "tone_examples",
            [(1, "открыт", "positive"), (2, "рухнул", "negative")],
        )
    )


@pytest.fixture(scope="module")
def news(spark):
    rows = [
        (
            1,
            "https://a.example/1",
            None,
            JANUARY,
            "мост открыт\nмост открыт открыт",
            10,
        ),
        (2, "https://b.example/2", None, MARCH, "мост рухнул", 3),
        (3, "https://b.example/3", None, None, "парк рухнул", 8),
        (4, "https://b.example/4", None, MARCH, "тихо", None),
    ]
    return frame(spark, "news", rows)


def test_burst_threshold_is_four_times_trailing_28_day_mean(spark):
    daily_counts = [
        (date(2024, 1, 1), 22),
        (date(2024, 1, 29), 3),
        (date(2024, 1, 30), 3),
        (date(2024, 6, 1), 2),
    ]
    daily_df = frame(
        spark,
        "kind string, entity string, day date, articles bigint",
        [("k", "e", *day) for day in daily_counts],
    )
    actual = collect_tuples(
        coverage.detect_bursts(daily_df), "day", "previous_articles", "is_burst"
    )
    assert [row[1:] for row in actual] == [
        (0, True),
        (22, False),
        (3, True),
        (0, False),
    ]


def test_coverage_counts_undated_articles_and_lists_unmatched_entries(news, index):
    assert collect_tuples(coverage.dictionary_coverage(news, index)) == [
        ("place", "мост", 3, 2, JANUARY, MARCH, 1),
        ("place", "парк", 1, 1, None, None, 2),
        ("place", "порт", 0, 0, None, None, 3),
    ]


def test_entity_keywords_sum_tfidf_weights_across_articles(
    spark, news, index, either_join
):
    vocabulary = terms.fit_vocabulary(
        news, terms.stop_list(frame(spark, "stop_words", [("рухнул",)]))
    )
    assert collect_tuples(coverage.entity_keywords(news, index, vocabulary)) == [
        ("place", "мост", 1, "открыт", pytest.approx(3 * math.log(5 / 2)), 1),
        ("place", "мост", 2, "мост", pytest.approx(3 * math.log(5 / 3)), 2),
        ("place", "парк", 1, "парк", pytest.approx(math.log(5 / 2)), 1),
    ]


def test_rollup_averages_only_analyzed_sentences(spark, news):
    stored_scores = [
        (1, "place", True, 0.25),
        (1, "place", True, 0.75),
        (99, "person", True, 0.875),
        (1, "place", None, 1),
    ]
    rows = [
        (n, *row[:2], "", row[2], [{"label": "x", "score": row[3]}])
        for n, row in enumerate(stored_scores)
    ]
    assert collect_tuples(
        tone_reports.rollup_stored_scores(frame(spark, "mention_sentences", rows), news)
    ) == [
        ("x", "all", "all", 3, 0.625),
        ("x", "person", "all", 1, 0.875),
        ("x", "person", "unknown", 1, 0.875),
        ("x", "place", "2024-01", 2, 0.5),
        ("x", "place", "all", 2, 0.5),
    ]


def test_aggregates_comments_by_dominant_article_tone(news, index, model):
    assert collect_tuples(
        tone_reports.summarize_comments_by_tone(
            news, tone_reports.score_mention_sentences(news, index, model)
        )
    ) == [
        ("negative", 2, 2, 5.5, 5.5, 8),
        ("none", 1, 0, None, None, None),
        ("positive", 1, 1, 10.0, 10.0, 10),
    ]


def test_ranks_most_positive_and_most_negative_sentences(news, index, model):
    extremes_df = tone_reports.select_extreme_sentences(
        tone_reports.score_entity_sentences(news, index, model), k=2
    )
    assert collect_tuples(
        extremes_df.where("entity = 'мост'"), "side", "rank", "sentence", "score"
    ) == [
        ("negative", 1, "мост рухнул", pytest.approx(2 / 3)),
        ("negative", 2, "мост открыт", pytest.approx(1 / 3)),
        ("positive", 1, "мост открыт открыт", pytest.approx(4 / 5)),
        ("positive", 2, "мост открыт", pytest.approx(2 / 3)),
    ]


def test_compares_site_tone_with_all_other_sites(news, index, model, either_join):
    site_a_tone = (1 / 3 + 3 / 5) / 2
    site_b_tone = -1 / 3
    assert collect_tuples(tone_reports.compare_tone_by_site(news, index, model)) == [
        (
            "place",
            "мост",
            "a.example",
            2,
            pytest.approx(site_a_tone),
            pytest.approx(site_a_tone - site_b_tone),
        ),
        (
            "place",
            "мост",
            "b.example",
            1,
            pytest.approx(site_b_tone),
            pytest.approx(site_b_tone - site_a_tone),
        ),
        ("place", "парк", "b.example", 1, pytest.approx(site_b_tone), None),
    ]


def test_lemmatizes_out_of_vocabulary_words_by_longest_suffix_match(spark):
    forms = [
        ("Стёклами", "стекло", "noun", None, "ins"),
        ("домами", "дом", "noun", None, "ins"),
        ("вами", "", "noun"),
    ]
    news_df = make_articles_df(
        spark, "Стеклами, стёклами, веслами, котами, вами; ABCами"
    )
    readings_df = morphology.word_readings(
        news_df, frame(spark, "word_forms", forms * 2)
    )
    assert collect_tuples(readings_df, "word", "lemma", "source", "occurrences") == [
        ("abcами", "abcами", "none", 1),
        ("вами", "вами", "none", 1),
        ("веслами", "весло", "guess", 1),
        ("котами", "кот", "guess", 1),
        ("котами", "кото", "guess", 1),
        ("стеклами", "стекло", "lexicon", 2),
    ]
