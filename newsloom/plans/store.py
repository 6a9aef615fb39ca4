"""Queries that run a batch job on a copy of the store and return the resulting changes."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from newsloom.jobs import ingest, maintain, train
from newsloom.jobs.stages import STAGE_INPUTS, Locations, run_stages
from newsloom.jobs.workers import run_worker
from newsloom.operators import housekeeping, tone
from newsloom.operators.joins import lookup_join
from newsloom.plans.inputs import create_scratch_store, dictionary, fitted_tone_model
from newsloom.sources import json_export
from newsloom.sources.scratch import measure, output_path
from newsloom.sources.store import NewsStore
from newsloom.sources.tables import load


def ingest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one ingest pass and return the articles added to the store.

    Each listed link that is not already stored is ingested from its first valid fetch, assigned a
    new id and marked as pending extraction.
    """
    store = create_scratch_store(spark, data_dir, news=True)
    _run(store, data_dir, "ingest")
    new_articles = store.fetched_news()
    return new_articles.select(
        "url",
        "news_id",
        "title",
        "published_at",
        "text",
        "comment_count",
        "is_analyzed",
    )


def extract_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the person and place sentences from pending articles.

    One row per sentence and `kind`. Persons include both gazetteer matches and pattern-matched
    names.
    """
    store = create_scratch_store(spark, data_dir, news=True, sentences=True)
    _run(store, data_dir, "extract")
    return store.extracted_sentences().select(
        "news_id", "sent_no", "kind", "sentence", "is_analyzed"
    )


def extract_pending_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract sentences from pending articles with a published name tagger enabled.

    The tagger is trained on the analyzed articles. In addition to the rows of `extract_pending`, it finds
    sentences with a standalone surname, or with a name that has no gazetteer part and matches no pattern.
    """
    store = create_scratch_store(spark, data_dir, news=True, sentences=True)
    tagger_path = output_path(spark, "name-tagger")
    train.train_name_tagger(
        store.articles.read().where("is_analyzed"),
        dictionary(spark, data_dir),
        tagger_path,
    )
    run_stages(
        spark,
        replace(
            _prepare_locations(store, data_dir, with_model=False),
            name_tagger=tagger_path,
        ),
        ["extract"],
    )
    return store.extracted_sentences().select(
        "news_id", "sent_no", "kind", "sentence", "is_analyzed"
    )


def score_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pending sentences and return the top four tone labels stored for each.

    One row per sentence and `rank`. The scores are probabilities over all labels, so the top four
    sum to less than 1.
    """
    store = create_scratch_store(spark, data_dir, sentences=True)
    pending = store.pending_sentences().rows
    _run(store, data_dir, "score")
    return tone.explode_ranked_labels(
        store.sentences().join(pending, "sentence_id", "left_semi"), ["sentence_id"]
    )


def pages_to_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest, extraction and scoring in order and return the scored sentences of new articles.

    One row per sentence and `kind`, with its top label. The store's existing backlog is also
    processed but is excluded from the result.
    """
    store = create_scratch_store(spark, data_dir, news=True, sentences=True)
    _run(store, data_dir, "ingest", "extract", "score")
    sentences = store.extracted_sentences().join(
        store.fetched_news().select("news_id", "url"), "news_id"
    )
    top_label_exprs = [
        "get(tonality, 0).label AS label",
        "get(tonality, 0).score AS score",
    ]
    return sentences.selectExpr("url", "sent_no", "kind", "sentence", *top_label_exprs)


def concurrent_store_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two concurrent workers per stage and return the final contents of the store.

    One row per sentence, plus one per article without sentences. The old ids are null for records the
    workers added, and `label` is the top tone label of each sentence they scored.
    """
    store = create_scratch_store(spark, data_dir, news=True, sentences=True)
    locations = _prepare_locations(store, data_dir, with_model=True)
    with ThreadPoolExecutor(2 * len(STAGE_INPUTS)) as pool:
        futures = [
            pool.submit(run_worker, spark, locations, stage, poll_seconds=0.3)
            for stage in [*STAGE_INPUTS] * 2
        ]
    for future in futures:
        future.result()

    articles = store.articles.read().selectExpr(
        "news_id", "url", "if(fetch_id IS NULL, news_id, NULL) AS old_news_id"
    )
    labels = store.scores.read().selectExpr(
        "sentence_id", "get(tonality, 0).label AS label"
    )
    old_id_expr = "if(sent_no IS NULL, sentence_id, NULL) AS old_sentence_id"
    labelled = store.sentences().join(labels, "sentence_id", "left")
    sentences = labelled.selectExpr(
        "news_id", old_id_expr, "sent_no", "kind", "is_analyzed", "label"
    )
    unmatched_articles = articles.join(
        sentences.select("news_id").distinct(), "news_id", "left_anti"
    )
    combined = lookup_join(sentences, measure(articles), "news_id", "left").unionByName(
        unmatched_articles, allowMissingColumns=True
    )
    return combined.select(*articles.columns[1:], *sentences.columns[1:])


def news_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest valid fetch of each page and return all articles with the action applied.

    `action` is `kept`, `updated` or `inserted`. An article whose text changed is marked as pending
    extraction again.
    """
    store = create_scratch_store(spark, data_dir, news=True)
    max_existing_id = store.news().agg(F.max("news_id")).scalar()
    ingest.upsert_latest(store, load(spark, data_dir, "article_pages", spread=True))
    merged = store.news().withColumn(
        "old_news_id", when(col("news_id") <= max_existing_id, col("news_id"))
    )
    action_expr = "CASE WHEN old_news_id IS NULL THEN 'inserted' WHEN fetch_id IS NULL THEN 'kept' ELSE 'updated' END"
    return merged.selectExpr(
        "url",
        "old_news_id",
        f"{action_expr} AS action",
        "title",
        "published_at",
        "text",
        "comment_count",
        "is_analyzed",
    )


def article_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate edits to the stored articles and return their sentences.

    `status` is `withdrawn` for an edited article's previous sentences, `added` for its current ones, and
    `kept` otherwise. `label` is the top tone label of each sentence scored in this run.
    """
    store = create_scratch_store(spark, data_dir, news=True, sentences=True)
    fetches = load(spark, data_dir, "article_pages", spread=True)
    model = fitted_tone_model(spark, data_dir)
    max_existing_id = maintain.apply_corrections(
        store, fetches, dictionary(spark, data_dir), model
    )
    active_sentences = store.sentences().selectExpr(
        "*", f"if(sentence_id > {max_existing_id}, 'added', 'kept') AS status"
    )
    sentences = active_sentences.unionByName(
        store.withdrawn.read().withColumn("status", lit("withdrawn"))
    )
    existing_article_ids = measure(load(spark, data_dir, "news").select("news_id"))
    existing_article_sentences = lookup_join(
        sentences, existing_article_ids, "news_id", "left_semi"
    )
    labels = store.scores.read().selectExpr(
        "sentence_id", "get(tonality, 0).label AS label"
    )
    old_id_expr = "if(sent_no IS NULL, sentence_id, NULL) AS old_sentence_id"
    labelled = existing_article_sentences.join(labels, "sentence_id", "left")
    return labelled.selectExpr(
        "news_id", "status", old_id_expr, "sent_no", "kind", "sentence", "label"
    )


def sentence_store_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the store and return each sentence's `verdict`, read from the store and its quarantine table.

    `orphan` means the parent article is missing, `unfinished` means the sentence will be re-extracted,
    and `duplicate` means it duplicates the row identified by `kept_id`.
    """
    store = create_scratch_store(spark, data_dir, news=True, sentences=True)
    maintain.repair_sentences(store)
    maintain.compact_sentences(store)
    valid_sentences = store.sentences().selectExpr(
        "sentence_id", "'keep' AS verdict", "sentence_id AS kept_id"
    )
    return valid_sentences.union(
        store.quarantine.read().select(*valid_sentences.columns)
    )


def backlog_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pending, done and unflagged articles and sentences by month.

    The queues are `news`, `person` and `place`. Unflagged items have a null flag and are never
    processed by any job.
    """
    return housekeeping.backlog(
        load(spark, data_dir, "news"), load(spark, data_dir, "mention_sentences")
    )


def news_export_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the articles as JSON Lines partitioned by month and read them back.

    All values round-trip unchanged. The result includes the `month` partition column, which is
    `unknown` for undated articles.
    """
    path = output_path(spark, "news-export")
    json_export.export_news(load(spark, data_dir, "news"), path)
    return json_export.read_news_export(spark, path)


def _run(store: NewsStore, data_dir: str, *stages: str) -> None:
    run_stages(
        store.spark,
        _prepare_locations(store, data_dir, with_model="score" in stages),
        stages,
    )


def _prepare_locations(store: NewsStore, data_dir: str, with_model: bool) -> Locations:
    spark = store.spark
    locations = Locations(
        store=store.root,
        listings=f"{data_dir}/listing_pages.parquet",
        pages=f"{data_dir}/article_pages.parquet",
        gazetteer=f"{data_dir}/gazetteer.parquet",
        tone_model=output_path(spark, "tone-model"),
    )
    if with_model:
        train.train_tone_model(
            load(spark, data_dir, "tone_examples", spread=True), locations.tone_model
        )
    return locations
