"""Tests for word disambiguation when the vocabulary exceeds the broadcast limit. Texts and lexicon are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import expr

from newsloom.operators import context_readings, gazetteer
from newsloom.operators.joins import BROADCAST_BYTES_KEY
from tests.support import make_articles_df, frame, collect_tuples

FORMS = [
    ("стали", "сталь", "noun", "f", "gen"),
    ("стали", "стать", "verb"),
    ("меди", "медь", "noun", "f", "gen"),
]
FORMS += [
    ("пели", "петь", "verb"),
    ("из", "из", "function"),
    ("дети", "дети", "noun", None, "nom"),
]
TEXTS = [
    "Дети стали",
    "из СТАЛИ",
    "Дети пели. " * 30,
    "Из меди. " * 30,
    " ".join(f"w{n}" for n in range(30)),
]


@pytest.fixture(scope="module")
def readings(spark):
    spark.conf.set(BROADCAST_BYTES_KEY, "1024")
    try:
        return context_readings.disambiguate_readings(
            make_articles_df(spark, *TEXTS), frame(spark, "word_forms", FORMS)
        )
    finally:
        spark.conf.unset(BROADCAST_BYTES_KEY)


def test_disambiguates_common_and_rare_words_without_shuffle(readings, capsys):
    actual = collect_tuples(
        readings.where("news_id < 3"), "news_id", "pos", "lemma", "gram_case"
    )
    assert actual == [
        (1, 0, "дети", "nom"),
        (1, 1, "стать", None),
        (2, 0, "из", None),
        (2, 1, "сталь", "gen"),
    ]
    readings.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_head_noun_lookup_does_not_shuffle_tokens_by_word(spark, readings, capsys):
    index = gazetteer.build_index(
        frame(spark, "gazetteer", [("place", "Сталь", "сталь")])
    )
    places_df = context_readings.place_mentions_with_head_noun(
        make_articles_df(spark, *TEXTS), index, readings
    )
    assert collect_tuples(places_df, "news_id", "head", "gram_case") == [
        (1, None, None),
        (2, "сталь", "gen"),
    ]
    places_df.explain()
    assert not [
        line for line in capsys.readouterr().out.splitlines() if "Join [word#" in line
    ]


def test_head_noun_lookup_filters_out_non_place_nouns_before_shuffle(spark, readings):
    index = gazetteer.build_index(
        frame(spark, "gazetteer", [("place", "С", "из сталь"), ("person", "М", "медь")])
    )
    guarded_df = readings.withColumn(
        "lemma", expr("if(word IN ('меди', 'дети'), raise_error('moved'), lemma)")
    )
    places_df = context_readings.place_mentions_with_head_noun(
        make_articles_df(spark, *TEXTS), index, guarded_df
    )
    assert collect_tuples(places_df, "news_id", "n_tokens", "head", "gram_case") == [
        (2, 2, "сталь", "gen")
    ]
