"""Tests for fuzzy matching of misspelt mentions. All persons and articles are fictional."""

from __future__ import annotations

from collections import defaultdict
from os.path import commonprefix

from newsloom.operators import gazetteer, misspellings
from newsloom.plans import entities, sql
from tests.support import make_articles_df, data_dir, frame, run_sql, collect_tuples


def is_one_edit(word, target):
    prefix_len = len(commonprefix([word, target]))
    suffixes_match = any(
        word[prefix_len + a :] == target[prefix_len + b :]
        for a, b in ((1, 1), (0, 1), (1, 0))
    )
    return len(target) >= 4 and word != target and suffixes_match


def test_query_matches_brute_force_comparison_of_spans_and_keys(spark):
    input_dir = data_dir("sf0.001")
    keys_by_pattern = defaultdict(list)
    exact_spans = defaultdict(list)
    expected = []
    for key in run_sql(
        f"{sql.build_statement('gazetteer_keys')} WHERE kind != 'given_name'", input_dir
    ):
        stems, entry = key["match_key"].split(), (
            key["kind"],
            key["entity"],
            key["match_key"],
        )
        for offset, stem in enumerate(stems):
            keys_by_pattern[(*stems[:offset], None, *stems[offset + 1 :])].append(
                (stem, *entry)
            )
    for mention in run_sql(sql.build_statement("entity_mentions"), input_dir):
        exact_spans[mention["news_id"], mention["sent_no"]].append(
            (mention["pos"], mention["pos"] + mention["n_tokens"])
        )
    pattern_shapes = {(len(key), key.index(None)) for key in keys_by_pattern}
    for row in run_sql(sql.build_statement("match_tokens"), input_dir):
        sentence_key, stems = (row["news_id"], row["sent_no"]), row["stems"]
        for pos, size, offset in (
            (pos, *shape)
            for shape in pattern_shapes
            for pos in range(len(stems) - shape[0] + 1)
        ):
            if not any(
                start <= pos and pos + size <= end
                for start, end in exact_spans[sentence_key]
            ):
                candidates = keys_by_pattern.get(
                    (
                        *stems[pos : pos + offset],
                        None,
                        *stems[pos + offset + 1 : pos + size],
                    ),
                    [],
                )
                fuzzy_matches = (
                    entry
                    for target, *entry in candidates
                    if is_one_edit(stems[pos + offset], target)
                )
                expected += [
                    (*sentence_key, pos, *entry, size, row["tokens"][pos + offset])
                    for entry in fuzzy_matches
                ]
    assert expected and collect_tuples(
        entities.misspelt_mentions(spark, input_dir)
    ) == sorted(expected)


def test_finds_single_edit_in_long_stem_outside_exact_mentions(spark, either_join):
    kind_by_phrase = {
        "Иван Петров": "person",
        "планетарий": "place",
        "дом Петрова": "place",
        "Иван Ветров": "person",
    }
    index = gazetteer.build_index(
        frame(
            spark,
            "gazetteer",
            [(kind, name, name) for name, kind in kind_by_phrase.items()] * 2,
        )
    )
    matching_texts = ["у Ивана Петрва", "ИВВАН, Петров", "в планитарии, в планет𝐀рии"]
    non_matching_texts = [
        "Иван Петров",
        "Иван Пертов",
        "Ивон Петрав",
        "том Петрова",
        "Петрва",
        None,
    ]
    mentions_df = misspellings.find_misspelt_mentions(
        make_articles_df(spark, *matching_texts, *non_matching_texts), index
    )
    assert collect_tuples(mentions_df, "news_id", "pos", "entity", "written") == [
        (1, 1, "Иван Петров", "Петрва"),
        (2, 0, "Иван Петров", "ИВВАН"),
        (3, 1, "планетарий", "планитарии"),
    ]
