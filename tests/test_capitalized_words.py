"""Tests for the capitalized words used to train the name tagger. Sentences and names are fictional."""

from __future__ import annotations

from unittest.mock import patch

from newsloom.operators import gazetteer, name_tagger
from tests.support import make_articles_df, frame, collect_tuples


def test_word_context_and_roles_are_materialized_in_one_table(spark):
    entries = [
        ("person", "Иван Петров", "иван петров"),
        ("place", "Парк", "парк юрия гагарина"),
    ]
    index = gazetteer.build_index(frame(spark, "gazetteer", entries))
    news_df = make_articles_df(
        spark, "«Иван Петров», Ёж-Уж и xЯ идут в парк Юрия Гагарина", None
    )
    with patch.object(
        name_tagger, "materialize", wraps=name_tagger.materialize
    ) as materialize_spy:
        name_tagger.fit(news_df, index)
    (words_df,) = (
        call.args[0]
        for call in materialize_spy.call_args_list
        if "pos" in call.args[0].columns
    )
    assert collect_tuples(
        words_df,
        "pos",
        "token",
        "before",
        "run",
        "shape_after",
        "role",
        "role_before",
        "in_place",
    ) == [
        (0, "Иван", "^", 1, "title", 1, None, False),
        (1, "Петров", "иван", 1, "", 3, 1, False),
        (2, "Ёж", "петров", 2, "-", -1, None, False),
        (3, "Уж", "еж", 2, "", -1, None, False),
        (9, "Юрия", "парк", 3, "title", 0, None, True),
        (10, "Гагарина", "юрия", 3, "", -1, 0, True),
    ]
