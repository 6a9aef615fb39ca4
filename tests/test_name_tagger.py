"""Tests for a published name tagger on unseen articles. The inline sentences are synthetic."""

from __future__ import annotations

import pytest

from newsloom.jobs import analyze, train
from newsloom.operators import gazetteer, mentions, name_tagger
from newsloom.plans import entities, sql
from newsloom.plans import store as store_queries
from newsloom.sources import models
from newsloom.sources.store import NewsStore
from newsloom.sources.tables import load
from tests.support import (
    make_articles_df,
    data_dir,
    frame,
    run_sql,
    stop_before_finishing,
    collect_tuples,
)

SPAN_COLUMNS = ["news_id", "sent_no", "pos", "n_tokens"]
HELD_OUT_ENTITY_FILTER = "kind <=> 'person' AND pmod(hash(entity), 3) = 0"
HELD_OUT_ARTICLE_FILTER = "pmod(hash(news_id), 3) = 0"


@pytest.fixture(scope="module")
def news(spark):
    return load(spark, data_dir("sf0.01"), "news")


@pytest.fixture(scope="module")
def entries(spark):
    return load(spark, data_dir("sf0.01"), "gazetteer")


@pytest.fixture(scope="module")
def index(spark, entries):
    park_df = frame(spark, "gazetteer", [("place", "парк", "парк Юрия Гагарина")])
    return gazetteer.build_index(
        entries.where(f"NOT ({HELD_OUT_ENTITY_FILTER})").union(park_df)
    )


@pytest.fixture(scope="module")
def tagger(spark, news, index, tmp_path_factory):
    model_dir = train.train_name_tagger(
        news.where(f"NOT ({HELD_OUT_ARTICLE_FILTER})"),
        index,
        str(tmp_path_factory.mktemp("tagger")),
    )
    return models.load_name_tagger(spark, model_dir)


def test_finds_held_out_persons_in_unseen_articles(news, entries, index, tagger):
    unseen_df = news.where(HELD_OUT_ARTICLE_FILTER)
    full_index = gazetteer.build_index(entries)
    predicted_spans = set(
        collect_tuples(
            tagger.find(unseen_df, index).where("n_tokens > 1"), *SPAN_COLUMNS
        )
    )
    held_out_spans = set(
        collect_tuples(
            mentions.entity_mentions(unseen_df, full_index).where(
                f"{HELD_OUT_ENTITY_FILTER} AND n_tokens > 1"
            ),
            *SPAN_COLUMNS,
        )
    )
    true_spans = set(
        collect_tuples(
            mentions.find_spans(unseen_df, full_index, names=True).where(
                "kind = 'person'"
            ),
            *SPAN_COLUMNS,
        )
    )
    new_spans = predicted_spans - set(
        collect_tuples(mentions.entity_mentions(unseen_df, index), *SPAN_COLUMNS)
    )
    assert len(held_out_spans & predicted_spans) > 0.9 * len(held_out_spans) > 80
    assert len(new_spans & true_spans) > 0.9 * len(new_spans)


def test_tags_standalone_surname_when_article_contains_full_name(
    spark, index, tagger, either_join
):
    articles_df = make_articles_df(
        spark,
        "Так что Герман Греф и не был. Греф промолчал, а у Грефа не спросили.",
        "Меркель не пришла. Так что Ангела Меркель и не была.",
        "Так что парк Юрия Гагарина и не был.",
        "",
        None,
    )
    actual = collect_tuples(tagger.find(articles_df, index), *SPAN_COLUMNS, "name")
    assert [row[-1] for row in actual] == [
        "Герман Греф",
        "Греф",
        "Грефа",
        "Меркель",
        "Ангела Меркель",
    ]


def test_tagging_is_independent_of_batch_composition(news, index, tagger):
    sample_filter = "pmod(hash(news_id), 90) = 0"
    sample_spans = collect_tuples(tagger.find(news.where(sample_filter), index))
    assert sample_spans and sample_spans == collect_tuples(
        tagger.find(news, index).where(sample_filter)
    )


def test_extraction_stores_tagger_only_sentences_exactly_once_after_interruption(
    spark, tmp_path, index, tagger
):
    articles_df = make_articles_df(
        spark,
        "Так что Ангела Меркель и не была. Всё так. Меркель не пришла в парк Юрия Гагарина.",
    )
    assert collect_tuples(
        mentions.routed_sentences(articles_df, index), "sent_no", "kind"
    ) == [(2, "place")]
    store = NewsStore(spark, str(tmp_path))
    store.import_news(articles_df)
    with stop_before_finishing("extracted"):
        analyze.extract_pending(store, index, tagger)
    analyze.extract_pending(store, index, tagger)
    assert collect_tuples(store.sentences(), "sent_no", "kind") == [
        (0, "person"),
        (2, "person"),
        (2, "place"),
    ]


def test_tagger_trained_without_positive_examples_finds_no_names(spark, index):
    empty_tagger = name_tagger.fit(make_articles_df(spark, "нет имён", None), index)
    assert (
        collect_tuples(
            empty_tagger.find(
                make_articles_df(spark, "Так что Герман Греф и не был"), index
            )
        )
        == []
    )


def test_tagged_extraction_is_union_of_baseline_and_tagged_sentences(spark):
    input_dir = data_dir("sf0.001")
    tagged_keys = set(
        collect_tuples(
            entities.name_tagger_apply_saved(spark, input_dir), "news_id", "sent_no"
        )
    )
    baseline_rows = {
        tuple(row.values())
        for row in run_sql(sql.build_statement("extract_pending"), input_dir)
    }
    pending_sql = f"""SELECT news_id, sent_no, 'person' AS kind, sentence, is_analyzed
                  FROM ({sql.build_statement("split_sentences")}) JOIN news USING (news_id) WHERE NOT is_analyzed"""
    tagged_rows = {
        tuple(row.values())
        for row in run_sql(pending_sql, input_dir)
        if (row["news_id"], row["sent_no"]) in tagged_keys
    }
    assert tagged_rows - baseline_rows
    assert collect_tuples(
        store_queries.extract_pending_tagged(spark, input_dir)
    ) == sorted(baseline_rows | tagged_rows)


def test_tagging_plan_has_single_join_to_weights(news, tagger, capsys):
    tagger._tagged(name_tagger.capitalized_words(news, tagger.usage)).explain()
    assert capsys.readouterr().out.count("Join") == 1
