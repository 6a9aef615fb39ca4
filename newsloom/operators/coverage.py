"""News coverage metrics for persons and places: volume, bursts, co-occurrences and keywords."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    expr,
    lit,
    to_date,
    unix_date,
)

from newsloom.functions import text
from newsloom.functions.common import to_millionths
from newsloom.operators import mentions, terms
from newsloom.operators.joins import lookup_join
from newsloom.operators.ordering import top_per_group
from newsloom.operators.phrases import PhraseIndex, split_sentences, with_tokens
from newsloom.sources.scratch import SizedFrame, materialize, measure

ENTITY_KEY = ["kind", "entity"]


def entity_articles(
    news: DataFrame, index: PhraseIndex, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per entity and article that mentions it, with the number of `mentions`."""
    matches = mentions.entity_mentions(news, index, keep_columns)
    return matches.groupBy("news_id", *ENTITY_KEY, *keep_columns).agg(
        expr("count(*) AS mentions")
    )


def daily_coverage(news: DataFrame, index: PhraseIndex) -> DataFrame:
    """Aggregate each entity's dated articles by `day`. Even a hot key produces only one row per day."""
    dated = entity_articles(
        news.where("published_at IS NOT NULL"), index, ["published_at"]
    )
    return dated.groupBy(*ENTITY_KEY, to_date("published_at").alias("day")).agg(
        expr("sum(mentions) AS mentions"),
        expr("count(*) AS articles"),
        expr("min(published_at) AS first_at"),
        expr("max(published_at) AS last_at"),
    )


def dictionary_coverage(news: DataFrame, index: PhraseIndex) -> DataFrame:
    """Rank all dictionary entities by article count, including those with no matches."""
    entities = index.phrases.frame.where("kind != 'given_name'").select(*ENTITY_KEY)
    counts = materialize(
        entity_articles(news, index, ["published_at"])
        .unionByName(entities, allowMissingColumns=True)
        .groupBy(*ENTITY_KEY)
        .agg(
            expr("coalesce(sum(mentions), 0) AS mentions"),
            expr("count(news_id) AS articles"),
            expr("min(published_at) AS first_published"),
            expr("max(published_at) AS last_published"),
        )
    )
    ranks = counts.frame.groupBy("kind", "articles").agg(
        expr(
            "int(sum(count(*)) OVER (PARTITION BY kind ORDER BY articles DESC) - count(*) + 1) AS rank"
        )
    )
    return lookup_join(
        counts.frame, counts.bounding(ranks), ["kind", "articles"]
    ).select(*counts.frame.columns, "rank")


def detect_bursts(
    daily: DataFrame, days: int = 28, factor: int = 4, min_articles: int = 3
) -> DataFrame:
    """Flag `daily_coverage` rows that reach both `min_articles` and `factor` times the mean of the preceding `days`."""
    trailing_window = (
        Window.partitionBy(*ENTITY_KEY)
        .orderBy(unix_date("day"))
        .rangeBetween(-days, -1)
    )
    previous_articles = coalesce(F.sum("articles").over(trailing_window), lit(0)).alias(
        "previous_articles"
    )
    return daily.select(*ENTITY_KEY, "day", "articles", previous_articles).selectExpr(
        "*",
        f"articles >= {min_articles} AND articles * {days} >= previous_articles * {factor} AS is_burst",
    )


def sentence_cooccurrences(
    news: DataFrame, index: PhraseIndex, margins: bool = False
) -> DataFrame:
    """Return one row per sentence and (`person`, `place`) pair. `margins` adds rows with null as a wildcard."""
    wildcard_sql = "array(NULL)" if margins else "array()"
    return (
        mentions.entities_per_sentence(news, index, ["published_at"])
        .selectExpr(
            "news_id",
            "published_at",
            f"explode(persons || {wildcard_sql}) AS person",
            "places",
        )
        .selectExpr(
            "news_id",
            "published_at",
            "person",
            f"explode(places || {wildcard_sql}) AS place",
        )
    )


def person_place_pairs(news: DataFrame, index: PhraseIndex) -> DataFrame:
    """Count the sentences in which each person and place co-occur, and compute the pair's `lift`.

    The pair counts, both marginals and the grand total are computed in a single aggregation.
    """
    counts = materialize(
        sentence_cooccurrences(news, index, margins=True)
        .groupBy("person", "place")
        .agg(
            expr("count(*) AS n_sentences"),
            expr("count(DISTINCT news_id) AS articles"),
            expr("max(published_at) AS last_published"),
        ),
        sentences="coalesce(max(n_sentences), 0)",
    )
    pairs = counts.frame.where("person IS NOT NULL AND place IS NOT NULL")
    marginals = measure(counts.frame.where("person IS NULL OR place IS NULL"))
    for column in ("person", "place"):
        marginal = marginals.frame.where(f"{column} IS NOT NULL").selectExpr(
            column, f"double(n_sentences) AS of_{column}"
        )
        pairs = lookup_join(pairs, marginals.bounding(marginal), column)
    lift_sql = (
        f"n_sentences * {counts.totals['sentences']}D / (of_person * of_place) AS lift"
    )
    return pairs.selectExpr(
        "person", "place", "n_sentences", "articles", lift_sql, "last_published"
    )


def entity_keywords(
    news: DataFrame, index: PhraseIndex, vocabulary: SizedFrame, k: int = 10
) -> DataFrame:
    """Return each entity's top `k` terms by TF-IDF across the articles that mention it.

    The entity-term table is by far the largest intermediate, so it is keyed by hashes instead of strings.
    """
    entity_id_sql = "xxhash64(kind, entity)"
    term_id_sql = "xxhash64(term) AS term_id"
    article_entities = (
        mentions.entity_mentions(news, index)
        .groupBy("news_id")
        .agg(expr(f"collect_set({entity_id_sql}) AS named"))
    )
    idf_lookup = vocabulary.bounding(
        vocabulary.frame.where("term != ''").selectExpr(term_id_sql, "term", "idf")
    )
    term_counts = terms.count_words(
        news.select("news_id", "text").join(article_entities, "news_id"), ["named"]
    )
    doc_freqs = vocabulary.frame.selectExpr(term_id_sql, "doc_freq AS count")
    entity_terms = (
        lookup_join(
            term_counts.selectExpr(term_id_sql, "tf", "named"),
            idf_lookup,
            "term_id",
            "left_semi",
            doc_freqs,
        )
        .selectExpr("term_id", "tf", "explode(named) AS entity_id")
        .groupBy("entity_id", "term_id")
        .agg(expr("sum(tf) AS tf"), expr("count(*) AS articles"))
    )
    weighted = lookup_join(
        entity_terms, idf_lookup, "term_id", counts=doc_freqs
    ).selectExpr("*", "tf * idf AS weight")
    top_terms = top_per_group(
        weighted, ["entity_id"], [to_millionths(col("weight")).desc(), "term"], k
    )
    entity_names = index.phrases.bounding(
        index.phrases.frame.selectExpr(
            f"{entity_id_sql} AS entity_id", *ENTITY_KEY
        ).distinct()
    )
    return lookup_join(top_terms, entity_names, "entity_id").select(
        *ENTITY_KEY, "rank", "term", "weight", "articles"
    )


def comment_quantiles(
    news: DataFrame, index: PhraseIndex, accuracy: int = 2000
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of comment counts for each entity's articles."""
    articles = entity_articles(
        news.where("comment_count IS NOT NULL"), index, ["comment_count"]
    )
    quantiles = articles.groupBy(*ENTITY_KEY).agg(
        expr("count(*) AS articles"),
        expr(
            f"percentile_approx(comment_count, array(0.5, 0.9, 0.99), {accuracy}) AS points"
        ),
    )
    return quantiles.selectExpr(
        *ENTITY_KEY,
        "articles",
        "points[0] AS p50",
        "points[1] AS p90",
        "points[2] AS p99",
    )


def propose_unlisted_persons(candidates: DataFrame) -> DataFrame:
    """Aggregate the names from `name_shapes` into proposed dictionary entries."""
    return merge_spellings(candidates.withColumn("name_key", text.match_key("name")))


def merge_spellings(keyed_names: DataFrame) -> DataFrame:
    """Return the most frequent `name` per `name_key`, with counts of its mentions, articles and spellings."""
    counts = keyed_names.groupingSets(
        [["name_key", "name"], ["name_key", "news_id"]], "name_key", "name", "news_id"
    )
    return (
        counts.agg(expr("count(*) AS n"))
        .groupBy("name_key")
        .agg(
            expr("min(if(name IS NULL, NULL, struct(-n, name))).name AS name"),
            expr("sum(if(name IS NULL, 0, n)) AS mentions"),
            expr("count(news_id) AS articles"),
            expr("count(name) AS spellings"),
        )
    )


def search_persons(news: DataFrame, persons: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` articles for each person by number of surname matches, in any inflection."""
    watchlist = persons.select(
        "person_id", text.match_key("surname").alias("match_key")
    )
    index = PhraseIndex.of(watchlist.select("match_key").distinct())
    matches = index.find(
        with_tokens(split_sentences(news, ["published_at"])),
        ["news_id", "published_at"],
    )
    hits = materialize(
        matches.groupBy("news_id", "match_key", "published_at").agg(
            expr("count(*) AS hits")
        )
    ).frame
    idf_by_key = hits.groupBy("match_key").agg(
        terms.smoothed_idf(count("*"), news.count()).alias("idf")
    )
    top_hits = top_per_group(
        hits,
        ["match_key"],
        [desc("hits"), desc_nulls_last("published_at"), "news_id"],
        k,
    )
    results = materialize(
        top_hits.join(idf_by_key, "match_key").selectExpr("*", "hits * idf AS score")
    )
    return lookup_join(watchlist, results, "match_key").select(
        "person_id", "rank", "news_id", "hits", "score"
    )
