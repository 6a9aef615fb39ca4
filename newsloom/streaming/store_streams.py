"""Streaming jobs for ingestion, edits, extraction and scoring that write to the news store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from newsloom.jobs import analyze, ingest
from newsloom.operators import articles, edits
from newsloom.operators.joins import lookup_join
from newsloom.operators.name_tagger import NameTagger
from newsloom.operators.ordering import first_per_group
from newsloom.operators.phrases import PhraseIndex
from newsloom.operators.tone import ToneModel
from newsloom.site_profile import DEFAULT_SITE, SiteProfile
from newsloom.sources.batches import BatchTable
from newsloom.sources.scratch import materialize
from newsloom.sources.store import NewsStore
from newsloom.streaming.base import StreamJob


class StoreStream(StreamJob):
    """Base class for jobs that checkpoint inside the store, so the checkpoint and the data stay in sync."""

    # These jobs read their work from the store's queues; a new batch only acts as a trigger.
    reads_followed_batches = False

    def __init__(self, store: NewsStore) -> None:
        super().__init__(store.spark, f"{store.root}/streams/{self.name}")
        self.store = store


class IngestStream(StoreStream):
    """Store the first valid fetch to arrive for each URL, deduplicating against the full history."""

    name = "ingest"
    inputs = ("article_pages",)

    def __init__(self, store: NewsStore, site: SiteProfile = DEFAULT_SITE) -> None:
        super().__init__(store)
        self.site = site

    def prepare(self, fetches: DataFrame) -> DataFrame:
        return articles.validate_fetches(fetches, self.site)

    def process(self, batch_df: DataFrame, tag: str) -> None:
        ingest.store_parsed_fetches(self.store, batch_df)
        self.store.index_urls(self.merge_width)

    def written_tables(self) -> list[BatchTable]:
        return [self.store.articles, self.store.urls, self.store.rejects]


class MonitorStream(IngestStream):
    """Ingest, extract and score each micro-batch of pages before the next, and maintain all store tables."""

    name = "monitor"

    def __init__(
        self,
        store: NewsStore,
        index: PhraseIndex,
        model: ToneModel,
        site: SiteProfile = DEFAULT_SITE,
        tagger: NameTagger | None = None,
    ) -> None:
        super().__init__(store, site)
        self.index = index
        self.model = model
        self.tagger = tagger

    def process(self, batch_df: DataFrame, tag: str) -> None:
        super().process(batch_df, tag)
        analyze.extract_pending(self.store, self.index, self.tagger)
        analyze.score_pending(self.store, self.model)

    def written_tables(self) -> list[BatchTable]:
        return self.store.tables()


class EditStream(StoreStream):
    """Upsert articles as refetches arrive, and record every insert and edit in a change log.

    A fetch is ignored if a newer fetch of the same URL arrived before it. Articles are compared using
    the URL index, so a micro-batch reads no stored text and writes only changed rows. When an article
    is rewritten, its sentences are retracted and it is requeued for extraction.
    """

    name = "edits"
    inputs = ("article_pages",)

    def __init__(self, store: NewsStore, site: SiteProfile = DEFAULT_SITE) -> None:
        super().__init__(store)
        self.site = site
        schema = (
            "url string, newest struct<fetched_at: timestamp_ntz, fetch_id: bigint>"
        )
        self.latest_fetches = self.own_url_table(
            f"{self.folder}/latest_fetches", schema, _get_latest_fetch_times
        )
        self.record = self.own_table("changes", store.articles.schema)

    def prepare(self, fetches: DataFrame) -> DataFrame:
        return articles.accepted_fetches(articles.validate_fetches(fetches, self.site))

    def process(self, batch_df: DataFrame, tag: str) -> None:
        """Write the articles, the change log and the fetch times, in that order. A retry skips completed writes."""
        pages_df = materialize(batch_df).frame
        snapshot = self.store.articles.pinned()
        batch_latest = materialize(
            _get_latest_fetch_times(
                pages_df.selectExpr("url", "struct(fetched_at, fetch_id) AS newest")
            )
        )
        previous_df = lookup_join(
            self.latest_fetches.near(batch_latest.frame),
            batch_latest,
            "url",
            "left_semi",
        )
        fresh_fetches = materialize(
            edits.drop_stale_fetches(
                pages_df, materialize(_get_latest_fetch_times(previous_df))
            )
        )
        if not snapshot.has(tag):
            self.store.index_urls(self.merge_width)
            stored_df = materialize(self.store.versions_of(batch_latest)).frame
            changes = materialize(
                edits.changes(
                    fresh_fetches.frame, stored_df, self.store.greatest_news_id()
                )
            )
            ingest.withdraw_sentences(self.store, changes.frame.where("is_rewrite"))
            upserts_df = first_per_group(
                lookup_join(pages_df, changes, "fetch_id"),
                ["news_id", "fetch_id"],
                ["fetched_at"],
            )
            snapshot.revise(upserts_df, tag)
        snapshot = self.store.articles.pinned()
        self.record.append(
            lookup_join(
                snapshot.rows_of(snapshot.since(tag)),
                fresh_fetches,
                "fetch_id",
                "left_semi",
            ),
            tag,
        )
        self.latest_fetches.append(batch_latest.frame, tag)

    def written_tables(self) -> list[BatchTable]:
        return [
            *super().written_tables(),
            self.store.articles,
            self.store.urls,
            self.store.withdrawn,
        ]

    def tidy(self) -> None:
        self.store.index_urls(self.merge_width)
        super().tidy()

    def result(self) -> DataFrame:
        """Return the change log: each article's state after every change, with `action` set to `inserted` or `edited`."""
        return self.record.read().withColumn(
            "action", expr("if(revision = 0, 'inserted', 'edited')")
        )


def _get_latest_fetch_times(fetches: DataFrame) -> DataFrame:
    return fetches.groupBy("url").agg(F.max("newest").alias("newest"))


class ExtractStream(StoreStream):
    """Store the sentences of pending articles that mention persons or places, and mark the articles as extracted."""

    name = "extract"
    inputs = ("news",)

    def __init__(
        self, store: NewsStore, index: PhraseIndex, tagger: NameTagger | None = None
    ) -> None:
        super().__init__(store)
        self.index = index
        self.tagger = tagger

    def prepare(self, news_df: DataFrame) -> DataFrame:
        return news_df.where("NOT is_analyzed").select("news_id", "text")

    def process(self, batch_df: DataFrame, tag: str) -> None:
        analyze.append_sentences(
            self.store.sentence_rows,
            analyze.routed_sentences(batch_df, self.index, self.tagger),
            tag,
        )
        self.store.extracted.append(batch_df, tag)

    def written_tables(self) -> list[BatchTable]:
        return [self.store.sentence_rows, self.store.extracted]

    def catch_up(
        self, table: BatchTable, notifications_df: DataFrame, tag: str
    ) -> None:
        """Process the store's pending queue directly, since any change to the articles may have added to it."""
        analyze.extract_pending(self.store, self.index, self.tagger)


class ScoreStream(StoreStream):
    """Store the top-scoring tone labels for pending sentences as they arrive."""

    name = "score"
    inputs = ("mention_sentences",)

    def __init__(self, store: NewsStore, model: ToneModel) -> None:
        super().__init__(store)
        self.model = model

    def prepare(self, sentences_df: DataFrame) -> DataFrame:
        return sentences_df.where("NOT is_analyzed").select("sentence_id", "sentence")

    def process(self, batch_df: DataFrame, tag: str) -> None:
        self.store.scores.append(analyze.best_tones(batch_df, self.model), tag)

    def written_tables(self) -> list[BatchTable]:
        return [self.store.scores]

    def catch_up(
        self, table: BatchTable, notifications_df: DataFrame, tag: str
    ) -> None:
        """Process the store's pending queue, which excludes sentences already scored by a batch job."""
        analyze.score_pending(self.store, self.model)
