"""Fuzz tests comparing the text queries with their reference SQL on synthetic, malformed articles and dictionaries."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from newsloom.plans import sql
from newsloom.plans.catalog import catalog
from newsloom.sources import schemas
from tests.support import arrow_table, assert_same_rows, collect_dicts, run_sql

# DuckDB does not implement the Unicode final sigma rule, so that case is tested against MLlib instead.
WORDS = """
    мост мосту Мостами МОСТ Мост гора горе Ёлка елки Ёлкиного Иван Ивана Ивановна Ивановичем Ович Львовну Ёвна
    Петровёму А Б Ё а и им их г ул его мама гамма Хам хамам Wi ΣΟ é 7 ² 🙂 за\u0301мок Ѐа
""".split()
SEPARATORS = [" "] * 12 + [
    ".",
    ". ",
    ". ",
    "!",
    "?.",
    ", ",
    "-",
    "  ",
    "\t",
    "\n",
    "\r",
    "\r\n",
    "\v",
    "\f",
    "\xa0",
    "«",
    "",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(12)

    def random_text(max_words):
        parts = [
            rng.choice(pool)
            for _ in range(rng.randint(0, max_words))
            for pool in (SEPARATORS, WORDS)
        ]
        return rng.choice(
            [None]
            + ["".join(parts[rng.randint(0, 1) :]) + rng.choice(["", *SEPARATORS])] * 20
        )

    def random_entries(count):
        kinds = ["person", "person", "place", "place", "given_name", "Place", None]
        return [
            (rng.choice(kinds), rng.choice([None, *"abcdefgh"]), random_text(5))
            for _ in range(count)
        ]

    tables = {
        "news": [
            {
                "news_id": 7 * n - 900,
                "url": "u",
                "text": random_text(60),
                "is_analyzed": False,
            }
            for n in range(400)
        ],
        "gazetteer": random_entries(60)
        + [
            ("given_name", name, phrase)
            for name in "xy"
            for phrase in ("иван", "иван ёлка")
        ],
        "gazetteer_additions": random_entries(30),
        "persons": [(n, random_text(2)) for n in range(20)],
        "stop_words": [("И",), ("",), (None,), ("мост,",)],
    }
    root = tmp_path_factory.mktemp("tables")
    for table in schemas.TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(table, tables.get(table, [])), root / f"{table}.parquet"
        )
    return str(root)


@pytest.mark.parametrize(
    "name",
    [
        "match_tokens",
        "entity_mentions",
        "name_shapes",
        "fact_sentences",
        "sentence_facts",
        "gazetteer_backfill",
        "person_article_search",
        "tokenize_words",
        "corpus_line_tfidf",
    ],
)
def test_query_matches_reference_sql(spark, folder, name):
    expected = run_sql(sql.build_statement(name), folder)
    assert expected
    assert_same_rows(collect_dicts(catalog()[name](spark, folder)), expected)
