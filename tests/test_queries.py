"""Tests that run the catalog queries on full tables and compare the results with reference SQL."""

from __future__ import annotations

import math
from collections import defaultdict
from operator import itemgetter

import numpy as np
import pytest

from newsloom.functions.vectors import normalize_rows
from newsloom.plans import sql
from newsloom.plans.catalog import catalog
from tests.support import (
    assert_same_rows,
    connect,
    data_dir,
    fetch_dicts,
    collect_dicts,
    run_sql,
)

QUERIES = catalog()


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.mark.parametrize("name", [name for name in QUERIES if name in sql.names()])
def test_query_matches_reference_sql(spark, folder, name, capsys):
    result_df = QUERIES[name](spark, folder)
    expected = run_sql(sql.build_statement(name), folder)
    assert expected
    assert_same_rows(collect_dicts(result_df), expected)

    result_df.explain()
    plan = capsys.readouterr().out
    assert not [
        node
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]


def test_ingest_inserts_new_listed_articles_with_unused_ids(spark, folder):
    inserted_rows = collect_dicts(QUERIES["ingest_batch"](spark, folder))
    new_ids = (
        {row.pop("news_id") for row in inserted_rows}
        - {row["news_id"] for row in run_sql("FROM news", folder)}
        - {None}
    )
    assert len(new_ids) == len(inserted_rows)
    assert_same_rows(
        inserted_rows, run_sql(sql.build_statement("listed_new_articles"), folder)
    )


def test_end_to_end_pipeline_matches_reference_sql(spark, folder):
    with connect(folder) as connection:
        new_articles_sql = sql.build_statement("listed_new_articles")
        connection.execute(
            f"CREATE TABLE added AS SELECT row_number() OVER () AS news_id, * FROM ({new_articles_sql})"
        )
        connection.execute("CREATE OR REPLACE VIEW news AS FROM added")
        expected = fetch_dicts(
            connection,
            f"""SELECT url, sent_no, kind, sentence, label, score
                FROM ({sql.build_statement("extract_stream")}) JOIN news USING (news_id)
                JOIN ({sql.build_statement("text_tone")}) scores ON scores.text = sentence AND rank = 1""",
        )
    assert_same_rows(collect_dicts(QUERIES["pages_to_tone"](spark, folder)), expected)


def test_concurrent_workers_match_reference_sql(spark, folder):
    with connect(folder) as connection:
        connection.execute(
            f"""CREATE TABLE stored AS SELECT news_id AS old_news_id, * FROM news UNION ALL BY NAME
                SELECT -row_number() OVER () AS news_id, * FROM ({sql.build_statement("listed_new_articles")});
                CREATE OR REPLACE VIEW news AS FROM stored"""
        )
        expected = fetch_dicts(
            connection,
            f"""WITH sentences AS (SELECT sentence_id AS old_sentence_id, * FROM mention_sentences
                                   UNION ALL BY NAME FROM ({sql.build_statement("extract_pending")}))
                SELECT url, old_news_id, old_sentence_id, sent_no, kind,
                    s.is_analyzed OR NOT s.is_analyzed AS is_analyzed, if(NOT s.is_analyzed, label, NULL) AS label
                FROM news FULL JOIN sentences s USING (news_id)
                LEFT JOIN (FROM ({sql.build_statement("text_tone")}) WHERE rank = 1) t ON t.text = coalesce(sentence, '')""",
        )
    assert_same_rows(
        collect_dicts(QUERIES["concurrent_store_jobs"](spark, folder)), expected
    )


def test_comment_quantiles_are_within_rank_error_tolerance(spark, folder):
    counts_by_entity = defaultdict(list)
    for row in run_sql(
        sql.build_statement("entity_articles") + " WHERE comment_count IS NOT NULL",
        folder,
    ):
        counts_by_entity[row["kind"], row["entity"]].append(row["comment_count"])
    actual = collect_dicts(QUERIES["comment_quantiles_by_entity"](spark, folder))
    assert len(actual) == len(counts_by_entity)
    for row in actual:
        sorted_counts = sorted(counts_by_entity[row["kind"], row["entity"]])
        assert row["articles"] == len(sorted_counts)
        for percentile in (50, 90, 99):
            min_rank = max(1, (percentile - 1) * len(sorted_counts) // 100)
            max_rank = math.ceil((percentile + 1) * len(sorted_counts) / 100)
            assert row[f"p{percentile}"] in sorted_counts[min_rank - 1 : max_rank]


def test_monitor_stream_matches_reference_sql(spark, folder):
    with connect(folder) as connection:
        connection.execute(
            f"""CREATE TABLE stored AS SELECT news_id AS old_news_id, * FROM news UNION ALL BY NAME
                SELECT -row_number() OVER () AS news_id, false AS is_analyzed, *
                FROM ({sql.build_statement("ingest_stream")})"""
        )
        connection.execute("CREATE OR REPLACE VIEW news AS FROM stored")
        expected = fetch_dicts(
            connection,
            f"""WITH sentences AS (FROM mention_sentences UNION ALL BY NAME FROM ({sql.build_statement("extract_pending")})),
                fresh AS (FROM ({sql.build_statement("text_tone")}) WHERE rank <= 4 AND label = 'negative')
                SELECT url, old_news_id, n.is_analyzed OR NOT n.is_analyzed AS is_analyzed,
                    count(*) FILTER (kind = 'person') AS n_person, count(*) FILTER (kind = 'place') AS n_place,
                    count(s.is_analyzed) AS n_scored,
                    coalesce(sum(CASE s.is_analyzed WHEN false THEN fresh.score
                        WHEN true THEN list_sum([e.score FOR e IN tonality IF e.label = 'negative'])
                    END), 0) AS negative
                FROM news n LEFT JOIN sentences s USING (news_id) LEFT JOIN fresh ON fresh.text = coalesce(sentence, '')
                GROUP BY url, old_news_id, n.is_analyzed""",
        )
    assert_same_rows(collect_dicts(QUERIES["monitor_stream"](spark, folder)), expected)


def test_corrections_match_reference_sql_before_and_after_upsert(spark, folder):
    with connect(folder) as connection:
        connection.execute(
            f"""CREATE TABLE earlier AS SELECT sentence_id AS old_sentence_id, * FROM mention_sentences
                UNION ALL BY NAME FROM ({sql.build_statement("extract_pending")});
                CREATE TABLE merged AS SELECT news_id, m.text, m.text IS NOT DISTINCT FROM n.text AS is_analyzed
                FROM ({sql.build_statement("news_upsert_latest")}) m JOIN news n ON news_id = old_news_id;
                CREATE OR REPLACE VIEW news AS FROM merged"""
        )
        expected = fetch_dicts(
            connection,
            f"""WITH sentences AS (
                    SELECT e.*, if(n.is_analyzed, 'kept', 'withdrawn') AS status
                    FROM earlier e JOIN news n USING (news_id)
                    UNION ALL BY NAME SELECT *, 'added' AS status FROM ({sql.build_statement("extract_pending")}))
                SELECT news_id, status, old_sentence_id, sent_no, kind, sentence,
                    if(NOT is_analyzed AND status != 'withdrawn', label, NULL) AS label
                FROM sentences LEFT JOIN (FROM ({sql.build_statement("text_tone")}) WHERE rank = 1)
                    ON text = coalesce(sentence, '')""",
        )
    assert {row["status"] for row in expected} == {"kept", "withdrawn", "added"}
    assert_same_rows(
        collect_dicts(QUERIES["article_corrections"](spark, folder)), expected
    )


def test_learned_neighbors_are_nearest_among_returned_words(spark, folder):
    actual = sorted(
        collect_dicts(QUERIES["person_neighbors_learned"](spark, folder)),
        key=itemgetter("query", "rank"),
    )
    vocabulary = {
        word
        for row in run_sql(sql.build_statement("tokenize_words"), folder)
        for word in row["words"]
    } - {""}
    watchlist = {
        row["name"]
        for row in run_sql("SELECT lower(trim(surname)) AS name FROM persons", folder)
    }
    expected = [
        (query, rank) for query in sorted(watchlist & vocabulary) for rank in (1, 2)
    ]
    assert [(row["query"], row["rank"]) for row in actual] == expected
    word_vectors = {
        (row[column], tuple(row[f"{column}_vector"]))
        for row in actual
        for column in ("query", "word")
    }
    assert len(word_vectors) == len(dict(word_vectors))

    query_vectors, neighbor_vectors = (
        normalize_rows(np.array([row[f"{column}_vector"] for row in actual]))
        for column in ("query", "word")
    )
    cosines = query_vectors @ neighbor_vectors.T
    assert [row["similarity"] for row in actual] == pytest.approx(cosines.diagonal())
    for i, row in enumerate(actual):
        closer_words = {
            other["word"]
            for other, cosine in zip(actual, cosines[i])
            if cosine > row["similarity"] + 1e-9
        }
        assert len(closer_words - {row["query"]}) < row["rank"]
