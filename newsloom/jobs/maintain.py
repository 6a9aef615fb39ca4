"""Table maintenance: corrections, repair, compaction, and backfills after dictionary changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from newsloom.jobs import analyze, ingest
from newsloom.operators import housekeeping, mentions
from newsloom.operators.joins import lookup_join
from newsloom.operators.name_tagger import NameTagger
from newsloom.operators.phrases import PhraseIndex, split_sentences, with_tokens
from newsloom.operators.tone import ToneModel
from newsloom.site_profile import DEFAULT_SITE, SiteProfile
from newsloom.sources.batches import BatchTable, retried
from newsloom.sources.scratch import materialize, scratch_scope
from newsloom.sources.store import NewsStore

MENTION_COLUMNS = ["news_id", "sent_no", "pos", "n_tokens", "kind", "entity"]
_MENTION_CHANGES_SCHEMA = "news_id bigint, sent_no int, pos int, n_tokens int, kind string, entity string, sign bigint"


def apply_corrections(
    store: NewsStore,
    fetches: DataFrame,
    index: PhraseIndex,
    model: ToneModel,
    site: SiteProfile = DEFAULT_SITE,
    tagger: NameTagger | None = None,
) -> int:
    """Apply article edits: withdraw the outdated sentences, then extract and score the new text.

    Pending articles are extracted first, so that the withdrawn table keeps a complete history.
    Returns a watermark: a sentence has a higher ID if and only if it was extracted after the upsert.
    """
    analyze.extract_pending(store, index, tagger)
    ingest.upsert_latest(store, fetches, site)
    watermark_id = store.sentence_rows.greatest_id()
    analyze.extract_pending(store, index, tagger)
    analyze.score_pending(store, model)
    return watermark_id


@retried
def repair_sentences(store: NewsStore) -> None:
    """Quarantine orphaned, unfinished and duplicate sentences, recording the reason in `verdict`.

    Readers exclude quarantined rows, so this is a single append of only the invalid rows and can run
    concurrently with other jobs. Sentences that `extract_pending` stored for a still-pending article
    are kept, because that job will complete them.
    """
    # Snapshot sentences before articles, so that a sentence committed in between is not mistaken for an orphan.
    quarantine = store.quarantine.pinned()
    sentences = store.sentences()
    news = store.news()
    with scratch_scope(store.spark):
        classified = housekeeping.classify_stored_sentences(sentences, news).where(
            "verdict != 'unfinished' OR sent_no IS NULL"
        )
        invalid = materialize(
            classified.where("verdict != 'keep'").select(
                "sentence_id", "verdict", "kept_id"
            )
        )
        if invalid.rows:
            quarantine.append(lookup_join(sentences, invalid, "sentence_id"))


def compact_store(store: NewsStore) -> None:
    """Merge the ledgers and edits into the base rows, and compact the small batches written by polling jobs.

    Raises `CommitConflictError` if another job appends to a table while it is being rewritten. An extraction
    or scoring run that finishes during compaction may see its rows as pending again, but writes no duplicates.
    """
    # Pending articles keep their revision, which tells extraction to check for stale sentences.
    revision = expr("if(NOT is_analyzed, revision, 0)")
    store.articles.pinned().replace(store.revisions().withColumn("revision", revision))
    compact_sentences(store)
    for table in (store.withdrawn, store.rejects, store.quarantine):
        table.compact()


def compact_sentences(store: NewsStore) -> None:
    """Rewrite the active sentences with their scores, reclaiming the space used by soft-deleted rows."""
    store.sentence_rows.pinned().replace(store.sentences())


class MentionChangeLog:
    """Entity mentions of all articles, stored as a log of signed changes so that updates write only the delta."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = BatchTable(
            spark, path, _MENTION_CHANGES_SCHEMA, fold=_aggregate_net_changes
        )

    def read(self) -> DataFrame:
        """Return the current mentions."""
        return self.table.read().select(*MENTION_COLUMNS)

    def rebuild(self, news: DataFrame, index: PhraseIndex) -> None:
        """Recompute the mentions of all articles and overwrite the log."""
        self.table.replace(_extract_signed_mentions(news, index))

    def update(
        self, news: DataFrame, index: PhraseIndex, edits: PhraseIndex | None = None
    ) -> DataFrame:
        """Sync the stored mentions with a dictionary, and return the `added` and `removed` mentions.

        New entries can also remove mentions: longer matches override shorter ones, and places override people.
        If the log is up to date except for the dictionary entries in `edits`, pass them to re-extract
        and diff only the articles that contain those entries.
        """
        existing = self.table.changes()
        if edits:
            matches = edits.find(with_tokens(split_sentences(news)), ["news_id"])
            affected_ids = materialize(matches.select("news_id").distinct())
            news, existing = (
                lookup_join(df, affected_ids, "news_id", "left_semi")
                for df in (news, existing)
            )
        retractions = existing.withColumn("sign", -col("sign"))
        changes = materialize(
            _aggregate_net_changes(
                _extract_signed_mentions(news, index).unionByName(retractions)
            )
        )
        if changes.rows:
            self.table.append(changes.frame)
        return changes.frame.selectExpr(
            *MENTION_COLUMNS, "if(sign > 0, 'added', 'removed') AS change"
        )


def _extract_signed_mentions(news: DataFrame, index: PhraseIndex) -> DataFrame:
    return mentions.entity_mentions(news, index).selectExpr(
        *MENTION_COLUMNS, "1L AS sign"
    )


def _aggregate_net_changes(signed: DataFrame) -> DataFrame:
    return (
        signed.groupBy(*MENTION_COLUMNS)
        .agg(expr("sum(sign) AS sign"))
        .where("sign != 0")
    )
