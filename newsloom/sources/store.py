"""The store shared by the ingestion, extraction and scoring jobs.

Articles and sentences are append-only. Progress is tracked in narrow ledger tables (extracted article
ids, sentence scores, and withdrawn or quarantined sentences) that are merged on read. Flagging or
deleting a row never rewrites other rows, and updating an article only appends a new revision.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit

from newsloom.operators.edits import DIGESTS_SCHEMA, content_digests
from newsloom.operators.joins import lookup_join
from newsloom.operators.ordering import first_per_group
from newsloom.sources import files, schemas
from newsloom.sources.batches import (
    COMPACTION_FAN_IN,
    Batch,
    BatchTable,
    CommitConflictError,
    superseded,
)
from newsloom.sources.keyed import KeyedTable
from newsloom.sources.revised import VersionedTable
from newsloom.sources.scratch import SizedFrame, materialize

_FOLDERS = "articles sentences extracted scores urls withdrawn rejects quarantine streams receipts notices".split()
_VERSION_KEY = ["news_id", "revision"]
_WATERMARK_TAG_PREFIX = "through_"

# Up to this many bytes of articles, scanning their URLs is cheaper than indexing them.
MAX_UNINDEXED_BYTES = 64 << 20


@dataclass(frozen=True)
class WorkQueue:
    """A job's pending `rows`, the `ledger` snapshot they were computed from, and the `tag` to commit them with.

    The tag is a watermark that lets later runs skip batches that are already processed, so the cost
    of a run is proportional to the data that has arrived since the previous one.
    """

    rows: DataFrame
    ledger: BatchTable
    tag: str

    @classmethod
    def of(
        cls, table: BatchTable, ledger: BatchTable, key_columns: Sequence[str]
    ) -> WorkQueue:
        """Queue the rows whose `is_analyzed` is false (not null) and that are missing from the ledger.

        The first key column must be an id.
        """
        ledger = ledger.pinned()
        ledger_batches = ledger.batches()
        new_batches, tag = _batches_since_watermark(table, ledger_batches)
        new_df = (
            table.latest_of(new_batches)
            if isinstance(table, VersionedTable)
            else table.rows_of(new_batches)
        )
        unanalyzed_df = new_df.where("NOT is_analyzed")
        processed_df = ledger.rows_of(
            batch
            for batch in ledger_batches
            if not batch.tag.startswith(_WATERMARK_TAG_PREFIX)
        )
        if new_batches and max(new_batches[0].first, 1) <= _get_watermark(
            ledger_batches
        ):
            # Compaction merged new rows with processed ones. Ids increase, so predicate pushdown skips most of the ledger.
            min_id = unanalyzed_df.agg(coalesce(F.min(key_columns[0]), lit(0))).first()[
                0
            ]
            processed_df = ledger.rows_of(ledger_batches).where(
                col(key_columns[0]) >= min_id
            )
        return cls(
            unanalyzed_df.join(processed_df, list(key_columns), "left_anti"),
            ledger,
            tag,
        )

    def finish(self, entries: DataFrame) -> None:
        """Commit the ledger entries for all queued rows, or raise `CommitConflictError` if another job committed first."""
        self.ledger.append(entries, self.tag)


def _get_watermark(entries: list[Batch]) -> int:
    return max(
        (
            int(entry.tag.removeprefix(_WATERMARK_TAG_PREFIX))
            for entry in entries
            if entry.tag.startswith(_WATERMARK_TAG_PREFIX)
        ),
        default=0,
    )


def _batches_since_watermark(
    table: BatchTable, entries: list[Batch]
) -> tuple[list[Batch], str]:
    """Return the table's batches after the ledger's watermark, and the tag that advances the watermark past them."""
    batches = table.batches()
    watermark = _get_watermark(entries)
    return [
        batch for batch in batches if batch.number > watermark
    ], f"{_WATERMARK_TAG_PREFIX}{batches[-1].number if batches else 0}"


def _with_analyzed_flag(articles_df: DataFrame, extracted_df: DataFrame) -> DataFrame:
    joined_df = articles_df.join(
        extracted_df.distinct().withColumn("_done", lit(True)), _VERSION_KEY, "left"
    )
    return joined_df.withColumn("is_analyzed", coalesce("_done", "is_analyzed")).select(
        articles_df.columns
    )


def _get_latest_revisions(entries: DataFrame) -> DataFrame:
    return first_per_group(entries, ["news_id"], [desc("revision")])


class NewsStore:
    """A store under one root folder. A missing folder is treated as an empty store; an unreadable one is an error.

    In addition to the standard columns, an article has the `fetch_id` it was parsed from and a sentence
    has a `sent_no`. Both are null in imported rows. An article's `revision` increases with each update.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        unexpected_names = [
            name for name in files.list_names(spark, root) if name not in _FOLDERS
        ]
        if unexpected_names:
            raise OSError(f"{root} is not a news store: it holds {unexpected_names[0]}")
        self.spark = spark
        self.root = root
        self.receipts = f"{root}/receipts"
        self.notices = f"{root}/notices"
        articles_schema = f"{schemas.NEWS_SCHEMA}, fetch_id bigint, revision bigint"
        self.articles = VersionedTable(
            spark,
            f"{root}/articles",
            articles_schema,
            ids="news_id",
            defaults={"revision": 0},
        )
        sentences_schema = f"{schemas.SENTENCES_SCHEMA}, sent_no int"
        self.sentence_rows = BatchTable(
            spark,
            f"{root}/sentences",
            sentences_schema,
            folder_per="kind",
            ids="greatest(sentence_id, news_id)",
        )
        self.withdrawn = BatchTable(spark, f"{root}/withdrawn", sentences_schema)
        self.rejects = BatchTable(
            spark, f"{root}/rejects", f"{schemas.FETCHES_SCHEMA}, error string"
        )
        self.quarantine = BatchTable(
            spark,
            f"{root}/quarantine",
            f"{self.sentence_rows.schema}, verdict string, kept_id bigint",
            fold=lambda df: df.distinct(),
        )

    # Each ledger is scoped to one generation of its table, so overwriting the table with the ledger
    # applied also starts an empty ledger in the same atomic commit.
    @property
    def extracted(self) -> BatchTable:
        """The ids and revisions of the articles whose sentences have been extracted."""
        return self._extracted_of(self.articles)

    @property
    def scores(self) -> BatchTable:
        """The tonality of the sentences that have been scored."""
        return self._scores_of(self.sentence_rows)

    @property
    def urls(self) -> KeyedTable:
        """The URL index of the articles, which may lag behind by a few small batches.

        Each index batch keeps only the latest revision of an article, so a frequently updated
        article is no more expensive to look up than any other.
        """
        index_schema = f"url string, news_id bigint, revision bigint, fetch_id bigint, is_analyzed boolean, {DIGESTS_SCHEMA}"
        return KeyedTable(
            self.spark,
            f"{self.root}/urls/revisions_{self.articles.generation()}",
            index_schema,
            _get_latest_revisions,
        )

    def queue_tables(self) -> list[BatchTable]:
        """List the tables and ledgers that determine which rows are pending."""
        return [self.articles, self.extracted, self.sentence_rows, self.scores]

    def tables(self) -> list[BatchTable]:
        """List all tables and current ledgers."""
        data_tables = [
            self.articles,
            self.sentence_rows,
            self.withdrawn,
            self.rejects,
            self.quarantine,
        ]
        return [*data_tables, self.extracted, self.scores, self.urls]

    def greatest_news_id(self) -> int:
        """Return the id high-water mark. Higher ids collide with neither articles nor sentences of deleted articles."""
        return max(self.articles.greatest_id(), self.sentence_rows.greatest_id())

    def urls_near(self, urls_df: DataFrame) -> DataFrame:
        """Return a superset of the stored URLs that match a `url` in `urls_df`. Small lookups read little data."""
        return self._entries_near(urls_df).select("url")

    def versions_of(self, requested_urls: SizedFrame) -> DataFrame:
        """Return the current index entry of each article in `requested_urls`, without reading article text."""
        entries_df = lookup_join(
            self._entries_near(requested_urls.frame), requested_urls, "url", "left_semi"
        )
        latest = materialize(_get_latest_revisions(entries_df), least="min(news_id)")
        extracted_df = self.extracted.read().where(
            col("news_id") >= latest.totals["least"]
        )
        return _with_analyzed_flag(
            latest.frame, lookup_join(extracted_df, latest, _VERSION_KEY, "left_semi")
        )

    def index_urls(self, width: int = COMPACTION_FAN_IN) -> None:
        """Update the URL index if the unindexed articles exceed `MAX_UNINDEXED_BYTES` or are about to be compacted."""
        index = self.urls.pinned()
        unindexed_batches, tag = _batches_since_watermark(
            self.articles, index.batches()
        )
        unindexed_bytes = sum(
            files.total_bytes(self.spark, batch.folder) for batch in unindexed_batches
        )
        if unindexed_bytes > MAX_UNINDEXED_BYTES or (
            unindexed_batches and len(self.articles.batches()) >= width
        ):
            with suppress(CommitConflictError):
                index.append(
                    self._entries(self.articles.latest_of(unindexed_batches)), tag
                )

    def news(self) -> DataFrame:
        """Return the latest version of each article, with its current `is_analyzed` flag."""
        return self.revisions().drop("revision")

    def revisions(self) -> DataFrame:
        """Return the same rows as `news`, including the `revision` column."""
        articles = self.articles.viewed()
        return _with_analyzed_flag(articles.read(), self._extracted_of(articles).read())

    def fetched_news(self) -> DataFrame:
        """Return the articles that were parsed from fetched pages rather than imported."""
        return self.news().where("fetch_id IS NOT NULL")

    def pending_news(self) -> WorkQueue:
        """Return the articles pending extraction."""
        return WorkQueue.of(self.articles, self.extracted, _VERSION_KEY)

    def sentences(self) -> DataFrame:
        """Return all active sentences (see `standing`), with their current `is_analyzed` and `tonality`."""
        sentence_table = self.sentence_rows.viewed()
        scores_df = (
            self._scores_of(sentence_table)
            .read()
            .dropDuplicates(["sentence_id"])
            .withColumnRenamed("tonality", "_scored")
        )
        updated_columns = {
            "is_analyzed": expr("_scored IS NOT NULL OR is_analyzed"),
            "tonality": coalesce("_scored", "tonality"),
        }
        active_df = self.standing(sentence_table.read())
        return (
            active_df.join(scores_df, "sentence_id", "left")
            .withColumns(updated_columns)
            .drop("_scored")
        )

    def standing(self, sentences_df: DataFrame) -> DataFrame:
        """Filter out sentences that were withdrawn by an article update or quarantined by a repair."""
        withdrawn_df, quarantined_df = (
            table.changes().select("sentence_id")
            for table in (self.withdrawn, self.quarantine)
        )
        return sentences_df.join(
            withdrawn_df.union(quarantined_df), "sentence_id", "left_anti"
        )

    def extracted_sentences(self) -> DataFrame:
        """Return the sentences that were extracted in this store rather than imported."""
        return self.sentences().where("sent_no IS NOT NULL")

    def pending_sentences(self) -> WorkQueue:
        """Return the sentences pending scoring, from both collections."""
        queue = WorkQueue.of(self.sentence_rows, self.scores, ["sentence_id"])
        return WorkQueue(self.standing(queue.rows), queue.ledger, queue.tag)

    def superseded(self) -> list[str]:
        """List the folders that a retention policy may delete once active readers have finished."""
        ledgers = [self.extracted, self.scores, self.urls]
        parent_folders = [ledger.path.rpartition("/")[0] for ledger in ledgers]
        generation_folders = {
            f"{parent}/{name}"
            for parent in parent_folders
            for name in files.list_names(self.spark, parent)
        }
        batch_folders = [
            folder
            for table in self.tables()
            for folder in superseded(self.spark, table.path)
        ]
        return sorted(
            batch_folders
            + list(generation_folders - {ledger.path for ledger in ledgers})
        )

    def import_news(self, news_df: DataFrame) -> None:
        """Import articles from a legacy store. Repeated calls are no-ops."""
        self._import(self.articles, news_df)

    def import_sentences(self, sentences_df: DataFrame) -> None:
        """Import sentences from a legacy store. Repeated calls are no-ops."""
        self._import(self.sentence_rows, sentences_df)

    def _extracted_of(self, article_table: BatchTable) -> BatchTable:
        path = f"{self.root}/extracted/{article_table.generation()}"
        return BatchTable(
            self.spark,
            path,
            "news_id bigint, revision bigint",
            defaults={"revision": 0},
        )

    def _scores_of(self, sentence_table: BatchTable) -> BatchTable:
        path = f"{self.root}/scores/{sentence_table.generation()}"
        return BatchTable(
            self.spark, path, f"sentence_id bigint, tonality {schemas.TONALITY_TYPE}"
        )

    def _entries_near(self, urls_df: DataFrame) -> DataFrame:
        index = self.urls.pinned()
        unindexed_batches, _ = _batches_since_watermark(self.articles, index.batches())
        return index.near(urls_df).unionByName(
            self._entries(self.articles.rows_of(unindexed_batches))
        )

    @staticmethod
    def _entries(articles_df: DataFrame) -> DataFrame:
        return articles_df.select(
            "url", *_VERSION_KEY, "fetch_id", "is_analyzed", content_digests()
        )

    @staticmethod
    def _import(table: BatchTable, df: DataFrame) -> None:
        if table.has("import"):
            return
        if table.batches():
            raise ValueError(
                f"{table.path} has rows already, whose ids imported ones could repeat"
            )
        table.append(df, tag="import")
