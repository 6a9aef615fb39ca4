"""Document quality classifier, co-trained (Blum and Mitchell, 1998) on a few labels and an unlabelled corpus.

One classifier uses a document's content features and another its page metadata. In each round both
score all unlabelled documents and add some high-confidence predictions to a shared training set as
pseudo-labels. Their calibrated log odds are then blended with weights fitted on held-out labels.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from newsloom.llm import arrays, logistic
from newsloom.llm.inputs import clean_text
from newsloom.llm.logistic import Classifier
from newsloom.llm.quality_views import VIEWS, content_features, metadata_features
from newsloom.operators.ordering import top_per_group
from newsloom.sources.scratch import materialize, scratch_scope

_METADATA_TYPES = {"source": "string", "lang": "string", "n_chars": "bigint"}


@dataclass(frozen=True)
class CriterionClassifier:
    """Model for one criterion: the per-view classifiers, their blend weights and per-view pseudo-label counts."""

    views: Mapping[str, Classifier]
    blend: np.ndarray
    pseudo_labels: Mapping[str, int]

    def probabilities(self, features: pa.RecordBatch) -> np.ndarray:
        """Predict the probability that each row meets the criterion."""
        margins = [
            self.views[view].margins(*arrays.flatten(features[view], np.int32))
            for view in VIEWS
        ]
        return logistic.sigmoid(
            np.column_stack(margins) @ self.blend[:-1] + self.blend[-1]
        )


@dataclass(frozen=True)
class QualityModel:
    """One classifier per criterion, or None if the labels lacked a class and none could be trained."""

    judges: Mapping[str, CriterionClassifier | None]

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return doc_id, `<criterion>_score` and kept for every row, including rows with a null or duplicate id.

        A row is kept unless one of its scores is below the threshold. A criterion without a classifier
        has null scores. Null metadata, or a missing metadata column, is treated as an ordinary value.
        """
        scored = docs.select("doc_id", self._scores(docs).alias("scores"))
        score_columns = [
            col("scores")[i].alias(f"{name}_score")
            for i, name in enumerate(self.judges)
        ]
        return scored.select(
            "doc_id",
            *score_columns,
            _meets_threshold(col("scores"), threshold).alias("kept"),
        )

    def keep(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to the rows that `score` marks as kept, preserving all columns. Requires no shuffle."""
        return docs.where(_meets_threshold(self._scores(docs), threshold))

    def _scores(self, docs: DataFrame) -> Column:
        @arrow_udf("array<double>")
        def quality_scores(pages: pa.Array) -> pa.Array:
            batch_scores = []
            for features in map(
                _extract_features,
                arrays.split_batches_by_bytes(
                    [pa.RecordBatch.from_struct_array(pages)]
                ),
            ):
                nan_scores = np.full(len(features), np.nan)
                scores = [
                    classifier.probabilities(features) if classifier else nan_scores
                    for classifier in self.judges.values()
                ]
                batch_scores.append(np.column_stack(scores).ravel())
            flat_scores = pa.array(np.concatenate(batch_scores), from_pandas=True)
            return arrays.as_lists(
                flat_scores, np.arange(len(pages) + 1) * len(self.judges)
            )

        return quality_scores(struct(*_page_columns(docs)))


def co_train(
    docs: DataFrame,
    labels: DataFrame,
    criteria: Sequence[str] = ("quality",),
    num_rounds: int = 2,
    confidence: float = 0.97,
    max_labelled: int = 8000,
    max_pseudo_labels: int = 500,
) -> QualityModel:
    """Train a quality model from `labels`: doc_id plus one column per criterion (1 if met, 0 if not, or null).

    Classifiers are fitted on at most `max_labelled` labelled documents, sampled by hash. Each round
    adds at most `max_pseudo_labels` pseudo-labels per view and class, sampled by hash from all documents
    to which that view assigns a calibrated probability of at least `confidence`. Conflicting labels
    and labels without a matching document are ignored. Duplicate texts count once.
    """
    consensus_columns = [
        when(F.min(name) == F.max(name), F.min(name).cast("int") > 0)
        for name in criteria
    ]
    valid_labels = (
        labels.groupBy("doc_id")
        .agg(array(*consensus_columns).alias("truth"))
        .where("array_max(truth) IS NOT NULL")
    )
    with scratch_scope(docs.sparkSession):
        features = materialize(_build_feature_table(docs)).frame
        matched_labels = (
            features.select("doc_id", "page").distinct().join(valid_labels, "doc_id")
        )
        labelled = materialize(
            matched_labels.groupBy("page").agg(expr("min_by(truth, doc_id) AS truth"))
        )
        sample = labelled.frame.where(
            _hash_sample_filter(col("page"), max_labelled, labelled.rows)
        )
        examples = _collect_sample(
            features, sample.orderBy(xxhash64("page")).limit(max_labelled)
        )

        pseudo_label_tables: list[pa.Table] = []
        classifiers = [
            _fit_criterion_classifier(i, examples, pseudo_label_tables)
            for i in range(len(criteria))
        ]
        for round_index in range(num_rounds if any(classifiers) else 0):
            candidates = _confident_predictions(features, classifiers, confidence).join(
                labelled.frame, "page", "left_anti"
            )
            pseudo_label_tables.append(
                _collect_sample(
                    features,
                    _sample_pseudo_labels(candidates, round_index, max_pseudo_labels),
                )
            )
            classifiers = [
                _fit_criterion_classifier(i, examples, pseudo_label_tables)
                for i in range(len(criteria))
            ]
    return QualityModel(dict(zip(criteria, classifiers)))


def _meets_threshold(scores: Column, threshold: float) -> Column:
    return coalesce(array_min(scores) >= threshold, lit(True))


def _page_columns(docs: DataFrame) -> list[Column]:
    metadata = {
        name: col(name) if name in docs.columns else lit(None)
        for name in _METADATA_TYPES
    }
    return [
        clean_text().alias("text"),
        *(
            metadata[name].try_cast(dtype).alias(name)
            for name, dtype in _METADATA_TYPES.items()
        ),
    ]


def _extract_features(pages: pa.RecordBatch) -> pa.RecordBatch:
    view_features = content_features(pages["text"]), metadata_features(pages)
    return pa.record_batch(
        {
            view: arrays.as_binary(*features)
            for view, features in zip(VIEWS, view_features)
        }
    )


def _build_feature_table(docs: DataFrame) -> DataFrame:
    """Compute both feature views once for all rounds. Duplicate texts share the same `page` hash."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches_by_bytes(batches):
            yield _extract_features(batch).append_column(
                "doc_id", batch["doc_id"]
            ).append_column("page", batch["page"])

    pages = docs.select(col("doc_id").cast("bigint"), *_page_columns(docs)).withColumn(
        "page", xxhash64("text")
    )
    return pages.mapInArrow(
        featurize, "content binary, metadata binary, doc_id bigint, page bigint"
    )


def _hash_sample_filter(
    key: Column, sample_size: int, total_rows: Column | int
) -> Column:
    """Downsample by hash to about twice `sample_size` rows, so that few are shuffled for the final limit."""
    return (
        pmod(xxhash64(key, lit("draw")), greatest(lit(total_rows), lit(1)))
        < 2 * sample_size
    )


def _collect_sample(features: DataFrame, sampled_pages: DataFrame) -> pa.Table:
    """Collect a bounded sample, joined to its features deduplicated by page, in deterministic order."""
    sample = materialize(sampled_pages).frame
    sample_features = features.join(
        broadcast(sample.select("page")), "page", "left_semi"
    )
    deduplicated = top_per_group(
        sample_features, ["page"], ["doc_id", "metadata"], 1
    ).select("page", *VIEWS)
    sort_keys = [(name, "ascending") for name in sample.drop("truth").columns]
    return deduplicated.join(broadcast(sample), "page").toArrow().sort_by(sort_keys)


def _confident_predictions(
    features: DataFrame,
    classifiers: Sequence[CriterionClassifier | None],
    confidence: float,
) -> DataFrame:
    """Return each predicted `label` that reaches `confidence`, with the predicting view in `teacher`."""
    min_margin = math.log(confidence / (1 - confidence))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for view in VIEWS:
                view_features = arrays.flatten(batch[view], np.int32)
                for criterion_index, classifier in enumerate(classifiers):
                    margins = (
                        classifier.views[view].margins(*view_features)
                        if classifier
                        else np.zeros(len(batch))
                    )
                    constants = {"criterion": criterion_index, "teacher": view}
                    columns = {
                        name: pa.repeat(value, len(batch))
                        for name, value in constants.items()
                    }
                    predictions = pa.record_batch(
                        {"page": batch["page"], **columns, "label": margins > 0}
                    )
                    yield predictions.filter(np.abs(margins) >= min_margin)

    schema = "page bigint, criterion bigint, teacher string, label boolean"
    return features.drop("doc_id").mapInArrow(predict, schema).distinct()


def _sample_pseudo_labels(
    candidates: DataFrame, round_index: int, max_pseudo_labels: int
) -> DataFrame:
    group_keys = ["criterion", "teacher", "label"]
    candidates = materialize(candidates).frame
    sample_key = xxhash64("page", lit(round_index))
    with_counts = candidates.join(
        broadcast(candidates.groupBy(*group_keys).count()), group_keys
    )
    downsampled = with_counts.where(
        _hash_sample_filter(sample_key, max_pseudo_labels, col("count"))
    )
    return top_per_group(
        downsampled, group_keys, [sample_key], max_pseudo_labels
    ).select("page", *group_keys)


def _fit_criterion_classifier(
    criterion_index: int, examples: pa.Table, pseudo_label_tables: Sequence[pa.Table]
) -> CriterionClassifier | None:
    labels = pa.array(
        [values[criterion_index] for values in examples["truth"].to_pylist()],
        pa.bool_(),
    )
    labelled = examples.append_column("label", labels).filter(labels.is_valid())
    if len(labelled["label"].unique()) < 2:
        return None
    pseudo_labelled = [
        table.filter(pc.field("criterion") == criterion_index)
        for table in pseudo_label_tables
    ]
    train_tables = (
        table.select(["page", *VIEWS, "label"])
        for table in [labelled, *pseudo_labelled]
    )
    train_set = pa.concat_tables(train_tables, promote_options="default")
    view_classifiers = {}
    held_out_margins = []
    for view in VIEWS:
        view_classifiers[view], margins = logistic.fit_calibrated(
            *arrays.flatten(train_set[view], np.int32),
            labels=train_set["label"].to_numpy(),
            folds=train_set["page"].to_numpy() % logistic.NUM_FOLDS,
            trusted=np.arange(len(train_set)) < len(labelled),
        )
        held_out_margins.append(margins)
        # Arrow's memory pool would otherwise hold its copies of the sample until the application exits.
        pa.default_memory_pool().release_unused()
    pseudo_label_counts = Counter(
        teacher for table in pseudo_labelled for teacher in table["teacher"].to_pylist()
    )
    return CriterionClassifier(
        view_classifiers,
        logistic.fit_platt_scaling(
            np.column_stack(held_out_margins), labelled["label"].to_numpy()
        ),
        pseudo_label_counts,
    )
