"""Tests for the quality classifier. The spam and toxic examples are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from newsloom.llm import arrays, logistic, quality, queries
from newsloom.llm.inputs import TABLE_SCHEMAS, load, load_documents
from tests.llm.corpus import make_documents_df, read_column_by_key, generate_text
from tests.support import data_dir, frame, collect_dicts, collect_tuples


@pytest.fixture(scope="module")
def labels(spark):
    return load(spark, data_dir("sf0.1"), "labels").selectExpr(
        "doc_id", "quality", "1 - toxic AS civility"
    )


@pytest.fixture(scope="module")
def model(spark, labels):
    docs = load_documents(spark, data_dir("sf0.1"))
    return quality.co_train(
        docs,
        labels.where("doc_id % 4 != 1"),
        ("quality", "civility"),
        max_labelled=2800,
    )


def test_predicts_held_out_labels_with_calibrated_scores(spark, model, labels):
    scored_df = model.score(load_documents(spark, data_dir("sf0.1")))
    held_out = collect_dicts(scored_df.join(labels.where("doc_id % 4 = 1"), "doc_id"))
    for criterion in model.judges:
        y_true, scores = (
            np.array([row[name] for row in held_out])
            for name in (criterion, f"{criterion}_score")
        )
        assert (scores[y_true == 1] >= 0.5).mean() > 0.99
        assert (scores[y_true == 0] < 0.5).mean() > 0.93
        assert abs(scores.mean() - y_true.mean()) < 0.01


def test_co_training_produces_pseudo_labels_for_each_view(model):
    assert min(model.judges["quality"].pseudo_labels.values()) > 1000


def test_scores_every_row_including_edge_cases(spark, model):
    all_caps_text = "!! ".join(generate_text(1, 200).upper().split())
    rows = [
        (None, all_caps_text, None, None, None),
        (1, None, "en", "s", -1),
        (2, "", None, "s", 2**62),
    ]
    rows += [(3, all_caps_text, "en", None, 5)] * 2 + [
        (4, "word " * 500_000, "xx", "new", None)
    ]
    docs = frame(spark, TABLE_SCHEMAS["documents"], rows)
    scored = collect_tuples(model.score(docs))
    assert [row[0] for row in scored] == [None, 1, 2, 3, 3, 4]
    assert all(0 <= score <= 1 for row in scored for score in row[1:3])
    assert [row[3] for row in scored if row[0] in (None, 3, 4)] == [False] * 4
    assert collect_tuples(model.keep(docs), "doc_id") == [
        row[:1] for row in scored if row[3]
    ]


def test_content_view_learns_words_seen_only_in_unlabelled_documents(spark):
    def make_text(doc_id):
        spam = "casino bonus " if doc_id < 100 else "cheap pills "
        return generate_text(doc_id, 40) + (f" {spam}" if doc_id % 2 else "")

    rows = [
        (n, make_text(n), "en", "spam.example" if n % 2 else "paper.example", 300)
        for n in range(400)
    ]
    label_rows = [(n, 1 - n % 2) for n in range(100)] + [
        (0, None),
        (1, 1),
        (None, 0),
        (999, 0),
    ]
    model = quality.co_train(
        frame(spark, TABLE_SCHEMAS["documents"], rows),
        frame(spark, "doc_id bigint, quality int", label_rows),
    )
    unseen_df = make_documents_df(
        spark,
        [(1, generate_text(1000, 40)), (2, generate_text(1001, 40) + " cheap pills")],
    )
    assert collect_tuples(model.score(unseen_df), "doc_id", "kept") == [
        (1, True),
        (2, False),
    ]


@pytest.mark.parametrize("rows", [[], [(1, "a"), (2, None)]])
def test_missing_class_gives_null_scores_and_keeps_all_rows(spark, rows):
    docs = make_documents_df(spark, rows)
    model = quality.co_train(docs, frame(spark, TABLE_SCHEMAS["labels"], [(1, 0, 0)]))
    assert collect_tuples(model.score(docs)) == [
        (doc_id, None, True) for doc_id, _ in rows
    ]


def test_newton_solver_recovers_known_weights():
    rng = np.random.default_rng(0)
    features = rng.standard_normal((20_000, 2))
    targets = rng.random(20_000) < logistic.sigmoid(features @ [2, -1] + 0.5)
    assert logistic.fit_dense(features, targets, penalty=0.1) == pytest.approx(
        [2, -1, 0.5], abs=0.08
    )


def test_detects_spam_with_large_vocabulary(spark):
    rng = random.Random(0)

    def make_text(doc_id):
        prefix, vocab_size = ("junk", 1000) if doc_id % 2 else ("fine", 10**6)
        return " ".join(
            [
                generate_text(doc_id, 30),
                *(f"{prefix}{rng.randrange(vocab_size):06d}" for _ in range(8)),
            ]
        )

    docs = make_documents_df(spark, [(n, make_text(n)) for n in range(10_000)])
    model = quality.co_train(
        docs,
        frame(
            spark, "doc_id bigint, quality int", [(n, 1 - n % 2) for n in range(8000)]
        ),
    )
    is_kept = np.array(
        [
            flag
            for _, flag in collect_tuples(
                model.score(docs.where("doc_id >= 8000")), "doc_id", "kept"
            )
        ]
    )
    assert is_kept[1::2].mean() < 0.01 and is_kept[0::2].mean() > 0.99
    assert (model.judges["quality"].views["content"].weights < -0.1).sum() >= 1000


def test_sparse_fit_scores_match_dense_fit():
    rng = np.random.default_rng(0)
    dense_features = rng.random((1500, 400)) < 0.05
    labels = rng.random(1500) < logistic.sigmoid(
        dense_features[:, :40] @ rng.normal(0, 3, 40)
    )
    sparse_features = logistic.IncidenceMatrix.of(
        np.nonzero(dense_features)[1],
        arrays.sizes_to_offsets(dense_features.sum(axis=1)),
        np.arange(400),
    )
    train_mask = np.arange(1500) < 1000
    penalties = logistic.compute_feature_penalties(sparse_features, labels, train_mask)
    dense_weights = logistic.fit_dense(
        dense_features[train_mask].astype(float), labels[train_mask], penalties[:-1]
    )
    scores = logistic.sigmoid(
        sparse_features.times(
            logistic.fit_sparse(sparse_features, labels, train_mask, penalties)
        )
    )
    assert scores == pytest.approx(
        logistic.sigmoid(dense_features @ dense_weights[:-1] + dense_weights[-1]),
        abs=0.02,
    )


def test_query_scores_every_document_and_agrees_with_labels(spark):
    is_kept = dict(
        collect_tuples(
            queries.quality_scores(spark, data_dir("sf0.01")), "doc_id", "kept"
        )
    )
    assert is_kept.keys() == read_column_by_key("documents").keys()
    quality_labels = read_column_by_key("labels", column="quality")
    toxic_labels = read_column_by_key("labels", column="toxic")
    assert (
        np.mean(
            [
                is_kept[doc_id] == (quality_labels[doc_id] and not toxic_labels[doc_id])
                for doc_id in quality_labels
            ]
        )
        > 0.95
    )
