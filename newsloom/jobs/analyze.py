"""Process the store's two work queues: articles pending extraction and sentences pending tone scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from newsloom.operators import mentions, tone
from newsloom.operators.joins import lookup_join
from newsloom.operators.name_tagger import NameTagger
from newsloom.operators.ordering import with_surrogate_ids
from newsloom.operators.phrases import SENTENCE_KEY, PhraseIndex
from newsloom.operators.tone import ToneModel
from newsloom.sources.batches import BatchTable, retried
from newsloom.sources.scratch import materialize, measure, scratch_scope
from newsloom.sources.store import NewsStore

_SENTENCE_IDENTITY_COLUMNS = [*SENTENCE_KEY, "kind", "sentence"]


@retried
def extract_pending(
    store: NewsStore, index: PhraseIndex, tagger: NameTagger | None = None
) -> None:
    """Extract and store the person and place sentences of all pending articles, then mark the articles as processed.

    If the job is interrupted between the two writes, the articles stay pending and a rerun skips the
    sentences already stored. Sentences written by a concurrent job are not duplicated either.
    """
    sentence_table = store.sentence_rows.pinned()
    pending = store.pending_news()
    pending_ids = measure(
        pending.rows.select("news_id", "revision"),
        least="min(news_id)",
        edited="max(revision) > 0",
    )
    if not pending_ids.rows:
        return
    withdrawn_table = store.withdrawn.pinned()
    with scratch_scope(store.spark):
        # IDs are monotonically increasing, so predicate pushdown lets Parquet skip older articles' sentences.
        recent = store.standing(sentence_table.read()).where(
            col("news_id") >= pending_ids.totals["least"]
        )
        existing = lookup_join(
            recent.where("sent_no IS NOT NULL"), pending_ids, "news_id", "left_semi"
        )
        extracted = routed_sentences(pending.rows, index, tagger)
        if pending_ids.totals["edited"]:
            # A job that raced with an edit may have stored stale sentences from the previous revision.
            extracted = materialize(extracted).frame
            withdrawn_table.append(
                existing.join(extracted, _SENTENCE_IDENTITY_COLUMNS, "left_anti")
            )
        append_sentences(
            sentence_table,
            extracted.join(existing, _SENTENCE_IDENTITY_COLUMNS, "left_anti"),
        )
        pending.finish(pending_ids.frame)


def routed_sentences(
    news: DataFrame, index: PhraseIndex, tagger: NameTagger | None = None
) -> DataFrame:
    """Route sentences by dictionary matches and name patterns, plus any names detected by the optional `tagger`."""
    return (
        tagger.routed_sentences(news, index)
        if tagger
        else mentions.routed_sentences(news, index)
    )


def append_sentences(
    sentences: BatchTable, new_sentences: DataFrame, tag: str = ""
) -> None:
    """Assign surrogate IDs to routed sentences and append them as pending tone scoring."""
    table = sentences.pinned()
    with_ids = with_surrogate_ids(
        new_sentences, "sentence_id", [*SENTENCE_KEY, "kind"], table.greatest_id()
    )
    table.append(with_ids.withColumn("is_analyzed", lit(False)), tag)


@retried
def score_pending(store: NewsStore, model: ToneModel) -> None:
    """Store the top tone labels of all pending person and place sentences, which also marks them as processed."""
    pending = store.pending_sentences()
    if not pending.rows.isEmpty():
        pending.finish(best_tones(pending.rows, model))


def best_tones(sentences: DataFrame, model: ToneModel) -> DataFrame:
    """Score sentences and return the top labels for each `sentence_id`."""
    return model.score(sentences, ["sentence_id"]).withColumn(
        "tonality", tone.top_labels("tonality")
    )
