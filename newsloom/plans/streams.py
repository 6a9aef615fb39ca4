"""Queries that replay the tables through a streaming job, with restarts, and return its final state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from newsloom.operators import tone
from newsloom.plans.inputs import (
    create_scratch_store,
    dictionary,
    fitted_tone_model,
    stop_list,
)
from newsloom.sources.scratch import output_path
from newsloom.sources.tables import load
from newsloom.streaming.base import StreamJob
from newsloom.streaming.entity_streams import (
    EpisodeStream,
    NegativeToneAlertStream,
    WindowStream,
)
from newsloom.streaming.link_streams import (
    FetchLagStream,
    NewLinksStream,
    UrlIndexStream,
)
from newsloom.streaming.replay import DEFAULT_NUM_WAVES, replay
from newsloom.streaming.store_streams import (
    EditStream,
    ExtractStream,
    IngestStream,
    MonitorStream,
    ScoreStream,
)
from newsloom.streaming.term_streams import DocFrequencyStream


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles added by streaming ingest, deduplicated by URL across all history.

    Listings are not used. The first valid fetch is kept, and a rejected fetch does not block later ones.
    """
    store = create_scratch_store(spark, data_dir, news=True)
    _replay_inputs(IngestStream(store), data_dir)
    return store.fetched_news().select(
        "url", "fetch_id", "title", "published_at", "text", "comment_count"
    )


def monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor stream and return every stored article with its sentence counts and tone.

    Each micro-batch of pages is ingested, extracted and scored while the store compacts its batches and
    cleans up old ones. `old_news_id` is null for new articles, and `negative` is the sum of negative scores.
    """
    store = create_scratch_store(spark, data_dir, news=True, sentences=True)
    job = MonitorStream(
        store, dictionary(spark, data_dir), fitted_tone_model(spark, data_dir)
    )
    job.merge_width, job.free_after_seconds = 2, 0
    _replay_inputs(job, data_dir, waves=5)
    negative_score_expr = "aggregate(tonality, 0D, (sum, entry) -> sum + if(entry.label = 'negative', nvl(entry.score, 0), 0))"
    sentences_by_article = store.sentences().groupBy("news_id")
    totals = sentences_by_article.agg(
        expr("count_if(kind = 'person') AS n_person"),
        expr("count_if(kind = 'place') AS n_place"),
        expr("count_if(is_analyzed) AS n_scored"),
        expr(f"sum(if(is_analyzed, {negative_score_expr}, 0)) AS negative"),
    )
    news_with_totals = store.news().join(totals, "news_id", "left")
    metric_exprs = [
        f"coalesce({col_name}, 0) AS {col_name}" for col_name in totals.columns[1:]
    ]
    return news_with_totals.selectExpr(
        "url",
        "if(fetch_id IS NULL, news_id, NULL) AS old_news_id",
        "is_analyzed",
        *metric_exprs,
    )


def article_edits_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change log of article inserts and updates from refetches, with the resulting values.

    Fetches older than one already processed are skipped, and fetches with no changes write no row.
    `old_news_id` is null for articles inserted by the stream.
    """
    job = EditStream(create_scratch_store(spark, data_dir, news=True))
    max_existing_id = job.store.greatest_news_id()
    _replay_inputs(job, data_dir)
    old_id_expr = f"if(news_id <= {max_existing_id}, news_id, NULL) AS old_news_id"
    value_cols = ["title", "published_at", "text", "comment_count", "is_analyzed"]
    return job.result().selectExpr(
        "url", old_id_expr, "fetch_id", "action", *value_cols
    )


def extract_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract person and place sentences from pending articles as they arrive.

    The result matches `extract_pending` regardless of micro-batch boundaries.
    """
    store = create_scratch_store(spark, data_dir)
    _replay_inputs(ExtractStream(store, dictionary(spark, data_dir)), data_dir)
    return store.extracted_sentences().select("news_id", "sent_no", "kind", "sentence")


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pending sentences as they arrive and return the top four tone labels for each.

    The result matches `score_pending` regardless of micro-batch boundaries.
    """
    store = create_scratch_store(spark, data_dir)
    _replay_inputs(ScoreStream(store, fitted_tone_model(spark, data_dir)), data_dir)
    return tone.explode_ranked_labels(store.scores.read(), ["sentence_id"])


def new_links_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fetch queue from the first occurrence of each link that is not already stored.

    Links are deduplicated across listings and the state never expires, so the fetcher receives each link once.
    """
    job = NewLinksStream(
        spark, output_path(spark, "stream"), load(spark, data_dir, "news")
    )
    _replay_inputs(job, data_dir)
    return job.result()


def url_index_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each poll, the number of links stored at poll time and the links still to fetch.

    Results are exact and come from an index of stored URLs. A link is requested by every poll that
    contains it until a valid page has been fetched.
    """
    news = load(spark, data_dir, "news")
    job = UrlIndexStream(
        spark, output_path(spark, "stream"), output_path(spark, "url-index"), news
    )
    _replay_inputs(job, data_dir, in_time=True)
    return job.result()


def link_fetch_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join listed links to pages fetched within one hour and compute the fetch lag.

    One row per link. `page_fetch_id` and `lag_seconds` are null if no page was fetched in that interval.
    """
    job = FetchLagStream(spark, output_path(spark, "stream"))
    _replay_inputs(job, data_dir)
    return job.result()


def doc_frequency_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update term counts and IDF values incrementally as articles arrive.

    One row per distinct term seen. Unlike the vocabulary, the number of terms is not capped.
    """
    job = DocFrequencyStream(
        spark, output_path(spark, "stream"), stop_list(spark, data_dir)
    )
    _replay_inputs(job, data_dir)
    return job.result()


def entity_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the coverage of each person and place over seven-day sliding windows.

    A window starts every midnight, so each article is counted in seven windows, however late it arrives.
    """
    job = WindowStream(spark, output_path(spark, "stream"), dictionary(spark, data_dir))
    _replay_inputs(job, data_dir)
    return job.result()


def entity_episodes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the coverage of each person and place into episodes.

    An episode ends after a gap of more than 48 hours. A late-arriving article can merge two episodes.
    """
    job = EpisodeStream(
        spark, output_path(spark, "stream"), dictionary(spark, data_dir)
    )
    _replay_inputs(job, data_dir)
    return job.result()


def negative_tone_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per entity and day as soon as the entity is mentioned in three negative sentences.

    Each alert includes the triggering article and the count reached with that article.
    """
    index = dictionary(spark, data_dir)
    model = fitted_tone_model(spark, data_dir)
    job = NegativeToneAlertStream(spark, output_path(spark, "stream"), index, model)
    _replay_inputs(job, data_dir)
    return job.result()


def _replay_inputs(
    job: StreamJob, data_dir: str, waves: int = DEFAULT_NUM_WAVES, in_time: bool = False
) -> None:
    replay(
        job,
        *(load(job.spark, data_dir, table, spread=True) for table in job.inputs),
        waves=waves,
        in_time=in_time,
    )
