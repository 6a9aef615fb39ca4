"""Tests for sequence models. All texts and lexicon entries are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from newsloom.functions.lattice import Lattice
from newsloom.jobs import train
from newsloom.operators import context_readings, gazetteer, tone
from newsloom.plans import sql, terms
from newsloom.plans import tone as tone_queries
from newsloom.sources import models
from tests.support import (
    make_articles_df,
    data_dir,
    frame,
    collect_dicts,
    run_sql,
    collect_tuples,
)


def test_sequence_model_is_at_least_as_accurate_as_naive_bayes_on_held_out_examples(
    spark,
):
    folder = data_dir("sf0.01")
    confusion_matrix = run_sql(sql.build_statement("tone_cross_validation"), folder)
    num_examples = sum(row["examples"] for row in confusion_matrix)
    bayes_accuracy = (
        sum(
            row["examples"]
            for row in confusion_matrix
            if row["label"] == row["predicted"]
        )
        / num_examples
    )
    predictions = collect_dicts(tone_queries.tone_sequence_classifier(spark, folder))
    accuracy = np.mean([row["predicted"] == row["label"] for row in predictions])
    assert len(predictions) == num_examples and accuracy >= bayes_accuracy
    assert np.mean([row["confidence"] for row in predictions]) == pytest.approx(
        accuracy, abs=0.15
    )


def test_saved_sequence_model_handles_negation(spark, tmp_path, without_broadcast):
    posts = [
        ("Это хорошо", "positive"),
        ("это плохо!", "negative"),
        ("стол", "neutral"),
        (None, "skip"),
        ("", None),
    ]
    posts += [("это не хорошо", "negative"), ("совсем не плохо", "positive")]
    examples_df = frame(
        spark, "tone_examples", [(n, *post) for n, post in enumerate(posts * 20)]
    )
    model = models.load_tone_model(
        spark,
        train.train_tone_model(examples_df, str(tmp_path), tone.SEQUENCE_FEATURES),
    )
    phrases_df = frame(
        spark,
        "id int, sentence string",
        enumerate(["ХОРОШО", "не хорошо", "плохо", "Не плохо"]),
    )
    labels = [
        label
        for _, label in collect_tuples(
            tone.with_tone_prediction(model.score(phrases_df, ["id"])), "id", "label"
        )
    ]
    assert labels == ["positive", "negative", "negative", "positive"]


def test_forward_backward_matches_brute_force_sum_over_paths():
    rng = np.random.default_rng(0)
    sequences = [
        [
            {"link": rng.integers(2), "tags": rng.permutation(4)[: rng.integers(1, 4)]}
            for _ in range(length)
        ]
        for length in (3, 1, 5, 2)
    ]
    lattice = Lattice(pa.array(sequences))
    transitions = rng.random((2, 4, 4)) + 0.01
    emissions = rng.random(4) + 0.01
    expected_posteriors = []
    expected_counts = np.zeros((2, 4, 4))
    for tokens in sequences:
        paths = np.array(list(product(*(token["tags"] for token in tokens))))
        links = [token["link"] for token in tokens[1:]]
        path_probs = emissions[paths].prod(axis=1) * transitions[
            links, paths[:, :-1], paths[:, 1:]
        ].prod(axis=1)
        path_probs /= path_probs.sum()
        expected_posteriors += [
            path_probs[paths[:, position] == tag].sum()
            for position, token in enumerate(tokens)
            for tag in token["tags"]
        ]
        np.add.at(
            expected_counts, (links, paths[:, :-1], paths[:, 1:]), path_probs[:, None]
        )
    actual_posteriors, actual_counts = lattice.posteriors(
        emissions[lattice.tags], transitions
    )
    assert actual_posteriors == pytest.approx(
        expected_posteriors
    ) and actual_counts == pytest.approx(expected_counts)


def test_disambiguates_noun_and_verb_from_context(spark, either_join):
    forms = [
        ("стали", "сталь", "noun", "f", "gen"),
        ("стали", "стать", "verb"),
        ("меди", "медь", "noun", "f", "gen"),
    ]
    forms += [
        ("пели", "петь", "verb"),
        ("из", "из", "function"),
        ("дети", "дети", "noun", None, "nom"),
    ]
    texts = [
        "Дети стали",
        "из СТАЛИ",
        "дети пели " * 3000,
        "Из меди. " * 30,
        None,
        "?!",
        "iron",
    ]
    readings_df = context_readings.disambiguate_readings(
        make_articles_df(spark, *texts), frame(spark, "word_forms", forms * 2)
    )
    actual = collect_tuples(readings_df, "news_id", "pos", "lemma", "word_class")
    assert len(actual) == 6065
    assert [actual[1], actual[3], actual[-1]] == [
        (1, 1, "стать", "verb"),
        (2, 1, "сталь", "noun"),
        (7, 0, "iron", None),
    ]
    index = gazetteer.build_index(
        frame(spark, "gazetteer", [("place", "Сталь", "сталь")])
    )
    places_df = context_readings.place_mentions_with_head_noun(
        make_articles_df(spark, *texts), index, readings_df
    )
    assert collect_tuples(places_df, "news_id", "head", "gram_case") == [
        (1, None, None),
        (2, "сталь", "gen"),
    ]


def test_disambiguation_beats_most_frequent_reading_baseline_on_labeled_sentences(
    spark,
):
    cases = ("nom", "gen", "dat", "ins", "prep")
    case_governors = ("вот", "у", "к", "за", "о")
    paradigms = {stem: ("noun", "а ы е ой е") for stem in ("школ", "вод", "стен")}
    paradigms |= {
        "нов": ("adjective", "ая ой ой ой ой"),
        "площад": ("noun", "ь и и ью и"),
    }
    forms = [
        (stem + ending, stem, word_class, "f", case)
        for stem, (word_class, endings) in paradigms.items()
        for case, ending in zip(cases, endings.split())
    ]
    forms += [
        ("мост" + ending, "мост", "noun", "m", case)
        for case, ending in zip(cases, ["", "а", "у", "ом", "е"])
    ]
    rng = random.Random(0)
    corpus = []
    case_counts = defaultdict(Counter)
    for form, _, _, gender, case in rng.choices(
        [entry for entry in forms if entry[2] == "noun"], k=600
    ):
        adjectives = [
            entry[0]
            for entry in forms
            if entry[2:] == ("adjective", gender, case) and rng.random() < 0.4
        ]
        corpus.append(" ".join([case_governors[cases.index(case)], *adjectives, form]))
        for word in (*adjectives, form):
            case_counts[word][case] += 1

    labeled_texts = {
        "к новой школе": "dat",
        "о новой площади": "prep",
        "у площади": "gen",
        "о воде": "prep",
    }
    labeled_texts |= {
        "к стене": "dat",
        "за новой стеной": "ins",
        "у новой площади": "gen",
        "к площади": "dat",
    }
    lexicon_df = frame(
        spark,
        "word_forms",
        [*forms, *((word, word, "function") for word in case_governors)],
    )
    readings_df = context_readings.disambiguate_readings(
        make_articles_df(spark, *labeled_texts, *corpus), lexicon_df
    )
    actual = collect_tuples(
        readings_df.where(f"news_id <= {len(labeled_texts)} AND pos > 0"),
        "news_id",
        "word",
        "gram_case",
    )
    expected_cases = [
        list(labeled_texts.values())[news_id - 1] for news_id, _, _ in actual
    ]
    assert [case for _, _, case in actual] == expected_cases
    assert (
        np.mean(
            [
                case_counts[word].most_common(1)[0][0] == case
                for (_, word, _), case in zip(actual, expected_cases)
            ]
        )
        < 0.6
    )


def test_selected_readings_are_valid_candidates_and_respect_grammatical_agreement(
    spark,
):
    folder = data_dir("sf0.01")
    candidates_by_word = defaultdict(set)
    readings_by_sentence = defaultdict(list)
    for word, *reading, _, _ in map(
        dict.values, run_sql(sql.build_statement("word_readings"), folder)
    ):
        candidates_by_word[word].add(tuple(reading))
    for news_id, sent_no, _, word, *reading in collect_tuples(
        terms.readings_in_context(spark, folder)
    ):
        assert tuple(reading) in candidates_by_word[word]
        readings_by_sentence[news_id, sent_no].append((word, *reading[1:]))

    readings_by_text = {}
    matches_by_tag = defaultdict(list)
    for row in run_sql(sql.build_statement("split_sentences"), folder):
        readings = readings_by_sentence[row["news_id"], row["sent_no"]]
        tokens = re.findall(r"([^\W_]+)([\W_]*)", row["sentence"])
        assert (
            len(readings) == len(tokens)
            and readings_by_text.setdefault(row["sentence"], readings) == readings
        )
        for (left, right), (token, separator) in zip(
            pairwise(readings[1:]), tokens[1:]
        ):
            candidate_pairs = (
                product(candidates_by_word[left[0]], candidates_by_word[right[0]])
                if token[0].isupper() and separator.isspace()
                else []
            )
            class_pairs = ("adjective", "noun"), ("given", "surname")
            agreeing_pairs = {
                (a[1:], b[1:])
                for a, b in candidate_pairs
                if (a[1], b[1]) in class_pairs and a[2:] == b[2:] and all(a[2:])
            }
            if len(agreement_tags := {first[1:] for first, _ in agreeing_pairs}) == 1:
                matches_by_tag[agreement_tags.pop()].append(
                    (left[1:], right[1:]) in agreeing_pairs
                )
    assert len(matches_by_tag) > 4 and all(
        np.mean(matches) >= 0.9
        for matches in matches_by_tag.values()
        if len(matches) >= 30
    )
