"""Tests that person name extraction avoids redundant computation. All names are fictional."""

from __future__ import annotations

import re
from itertools import product
from unittest.mock import patch

from newsloom.functions import inflection
from newsloom.operators import person_names
from tests.support import make_articles_df, frame, collect_tuples


def test_name_regex_is_evaluated_once_per_sentence(spark, capsys):
    news_df = make_articles_df(
        spark, "Иван Петров встретил А.Б. Сидорову. Никого нет.", None
    )
    with patch.object(
        person_names, "materialize", wraps=person_names.materialize
    ) as materialize_spy:
        person_names.extract_normalized_names(news_df)
    candidates_df = materialize_spy.call_args_list[0].args[0]
    expected = [
        (0, 0, "Иван Петров", False),
        (0, 1, "А.Б. Сидорову", True),
        (1, 0, "Никого", False),
    ]
    assert (
        collect_tuples(candidates_df, "sent_no", "name_no", "candidate", "is_inside")
        == expected
    )
    candidates_df.explain()
    assert capsys.readouterr().out.count(person_names._NAME) == 1


def test_join_on_stem_does_not_stem_every_word_occurrence(spark, capsys):
    stem_counts_df = person_names.count_lowercase_stems(
        make_articles_df(spark, "Вот книга и книги", None)
    )
    joined_df = stem_counts_df.join(frame(spark, "stem string", [("книг",)]), "stem")
    joined_df.explain()
    assert capsys.readouterr().out.count("regexp_replace") == 1
    assert collect_tuples(joined_df) == [("книг", 2)]


def test_trie_pattern_matches_only_listed_endings():
    endings = ["ин", "ина", "иной", "ов", "ова"]
    pattern = inflection._build_trie_pattern(endings)
    candidates = (
        "".join(letters)
        for length in range(5)
        for letters in product("инаовй", repeat=length)
    )
    assert sorted(word for word in candidates if re.fullmatch(pattern, word)) == endings
    assert pattern.count("ин") == 1
