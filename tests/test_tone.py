"""All labelled posts, people and articles in these tests are fictional."""

from __future__ import annotations

import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from newsloom.functions import text
from newsloom.jobs import train
from newsloom.operators import gazetteer, targeted_tone, tone, tone_reports
from newsloom.sources import models
from newsloom.sources.tables import load
from tests.support import (
    make_articles_df,
    assert_same_rows,
    data_dir,
    frame,
    collect_dicts,
    collect_tuples,
)

EXAMPLES = [
    (1, "хорошо отлично", "positive"),
    (2, "Плохо, ужасно!", "negative"),
    (3, "сегодня вторник", "neutral"),
    (4, "спасибо привет", "speech"),
    (5, "ааа ббб", "skip"),
    (6, None, "positive"),
    (7, "хорошо", None),
]


@pytest.fixture(scope="module")
def model(spark):
    return tone.fit(frame(spark, "tone_examples", EXAMPLES))


def scores(model, spark, *texts):
    scored_df = model.score(
        make_articles_df(spark, *texts), ["news_id"], "text"
    ).orderBy("news_id")
    return [
        dict(top_scores)
        for (top_scores,) in scored_df.select(tone.top_labels()).collect()
    ]


def test_keeps_top_four_labels_without_renormalizing_and_breaks_ties_by_label(
    spark, model, either_join
):
    positive_scores, oov_scores, null_scores = scores(
        model, spark, "ХОРОШО, отлично", "неведомо", None
    )
    assert list(positive_scores) == ["positive", "negative", "neutral", "skip"]
    assert list(positive_scores.values()) == pytest.approx([0.5, 0.125, 0.125, 0.125])
    assert (
        oov_scores
        == null_scores
        == pytest.approx(
            dict.fromkeys(["negative", "neutral", "positive", "skip"], 0.2)
        )
    )


def test_very_long_text_has_finite_scores(spark, model):
    assert scores(model, spark, "плохо " * 5000) == [
        {"negative": 1.0, "neutral": 0.0, "positive": 0.0, "skip": 0.0}
    ]


def test_scores_match_mllib_naive_bayes(spark):
    examples_df = tone.filter_labelled(
        load(spark, data_dir("sf0.001"), "tone_examples")
    )
    fitted_model = tone.fit(examples_df)
    label_index = array_position(lit(fitted_model.labels), col("label")) - 1
    tokenized_df = examples_df.withColumns(
        {"tokens": text.tone_tokens("text"), "label": label_index}
    )
    features_df = (
        CountVectorizer(inputCol="tokens", outputCol="features")
        .fit(tokenized_df)
        .transform(tokenized_df)
    )
    expected = NaiveBayes().fit(features_df).transform(features_df).collect()
    assert_same_rows(
        collect_dicts(
            fitted_model.score(examples_df, ["example_id"], "text").select(
                "example_id", "tonality.score"
            )
        ),
        [
            {"example_id": row.example_id, "score": row.probability.tolist()}
            for row in expected
        ],
    )


def test_model_round_trip_preserves_features_and_special_character_labels(
    spark, tmp_path
):
    labels = ["it's ${x} \\", "", "плохой"]
    examples_df = frame(
        spark,
        "tone_examples",
        zip(range(3), ["прекрасный", "обычный", "ужасный"], labels),
    )
    loaded_model = models.load_tone_model(
        spark, train.train_tone_model(examples_df, str(tmp_path), tone.SUBWORD_FEATURES)
    )
    assert [
        next(iter(top_scores))
        for top_scores in scores(
            loaded_model, spark, "прекрасными", "обычного", "ужасную"
        )
    ] == labels


def test_distilled_model_agrees_with_teacher_on_held_out_sentences(spark):
    dataset_dir = data_dir("sf0.1")
    sentences_df = (
        load(spark, dataset_dir, "mention_sentences")
        .drop("tonality")
        .withColumn("is_analyzed", lit(True))
    )
    teacher = tone.fit(load(spark, dataset_dir, "tone_examples"))
    teacher_scores_df = teacher.score(
        sentences_df, ["sentence_id", "is_analyzed"], keep=["sentence"]
    )
    is_train = F.hash("sentence") % 4 != 0
    student = tone_reports.distill_model(teacher_scores_df.where(is_train))
    drift_df = tone_reports.compute_rescore_drift(
        teacher_scores_df.where(~is_train).withColumn("kind", lit("person")), student
    )
    assert (
        drift_df.selectExpr(
            "sum(if(old_label = new_label, n_sentences, 0)) / sum(n_sentences)"
        ).first()[0]
        > 0.7
    )


def test_model_distilled_from_stored_scores_beats_majority_class_baseline(spark):
    sentences_df = load(spark, data_dir("sf0.1"), "mention_sentences")
    is_train = F.hash("sentence") % 4 != 0
    drift_rows = collect_dicts(
        tone_reports.compute_rescore_drift(
            sentences_df.where(~is_train),
            tone_reports.distill_model(sentences_df.where(is_train)),
        )
    )
    agreement_count = sum(
        row["n_sentences"] for row in drift_rows if row["old_label"] == row["new_label"]
    )
    assert agreement_count > 1.1 * sum(
        row["n_sentences"] for row in drift_rows if row["old_label"] == "neutral"
    )
    with pytest.raises(ValueError, match="to learn from"):
        tone_reports.distill_model(sentences_df.where("NOT is_analyzed"))


def test_targeted_tone_separates_opposite_sentiments_within_clause(spark, model):
    index = gazetteer.build_index(
        frame(
            spark, "gazetteer", [("person", name, name) for name in ("Петров", "Орлов")]
        )
    )
    mixed_tone_texts = [
        "Мэр хорошо встретил Петрова и плохо принял Орлова",
        "Петров пел хорошо и отлично и Орлов плохо",
        "отлично Петров ужасно Орлов",
        "Петров отлично Орлов ужасно",
        "отлично пел Петров, Орлов ужасно",
        "отлично пел Петров и Орлов ужасно",
    ]
    news_df = make_articles_df(spark, *mixed_tone_texts, "ужасно пели Петров и Орлов")
    scored_df = targeted_tone.score_mention_tone(news_df, index, model)
    labels = [
        label for *_, label in collect_tuples(scored_df, "news_id", "pos", "label")
    ]
    assert labels == ["positive", "negative"] * len(mixed_tone_texts) + ["negative"] * 2


def test_targeted_tone_scores_each_mention_from_its_own_context(spark, model):
    entries = [("person", name, name) for name in ("Петров", "Орлов Плохо")]
    index = gazetteer.build_index(frame(spark, "gazetteer", entries))
    news_df = make_articles_df(
        spark,
        "Вот, Петров играл, и отлично, но, увы, ужасно пел Орлов, Плохо. Петров",
        "Тихо.",
    )
    scored_df = targeted_tone.score_mention_tone(news_df, index, model)
    assert collect_tuples(
        scored_df.where("sent_no = 0"), "pos", "entity", "context", "label"
    ) == [
        (1, "Петров", "Вот играл и отлично", "positive"),
        (9, "Орлов Плохо", "но увы ужасно пел", "negative"),
    ]
    assert collect_tuples(scored_df.where("sent_no = 1"), "context", "positive") == [
        ("", pytest.approx(0.2))
    ]
