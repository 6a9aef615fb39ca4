"""Streaming jobs that track news coverage of persons and places, including late-arriving articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, to_date

from newsloom.operators import coverage, tone_reports
from newsloom.operators.coverage import ENTITY_KEY
from newsloom.operators.joins import lookup_join
from newsloom.operators.ordering import top_per_group, with_sessions
from newsloom.operators.phrases import PhraseIndex
from newsloom.operators.tone import ToneModel
from newsloom.sources.scratch import materialize
from newsloom.streaming.base import StreamJob


class EntityStream(StreamJob):
    """Base class for jobs that process dictionary entity mentions in articles with a publication date."""

    inputs = ("news",)

    def __init__(self, spark: SparkSession, folder: str, index: PhraseIndex) -> None:
        super().__init__(spark, folder)
        self.index = index

    def prepare(self, news_df: DataFrame) -> DataFrame:
        return news_df.where("published_at IS NOT NULL").select(
            "news_id", "published_at", "text"
        )


class WindowStream(EntityStream):
    """Count mentions and articles per entity in sliding windows of `days` days, one starting each midnight."""

    name = "entity_windows"

    def __init__(
        self, spark: SparkSession, folder: str, index: PhraseIndex, days: int = 7
    ) -> None:
        super().__init__(spark, folder, index)
        self.days = days
        schema = "window_start date, kind string, entity string, mentions bigint, articles bigint"
        self.counts = self.own_table("counts", schema, _sum_window_counts)

    def process(self, batch_df: DataFrame, tag: str) -> None:
        daily_df = coverage.daily_coverage(batch_df, self.index)
        exploded_df = daily_df.selectExpr(
            "*", f"explode(sequence(0, {self.days - 1})) AS age"
        )
        self.counts.append(
            _sum_window_counts(
                exploded_df.selectExpr("*", "date_sub(day, age) AS window_start")
            ),
            tag,
        )

    def result(self) -> DataFrame:
        """Return the counts for all windows, including open ones."""
        return self.counts.read()


class EpisodeStream(EntityStream):
    """Sessionize each entity's articles into episodes with no gap longer than `gap_days` days.

    A late article can extend an episode or merge two. Superseded episodes are retracted by rows
    with a negative count, written in the same batch as their replacement.
    """

    name = "entity_episodes"

    def __init__(
        self, spark: SparkSession, folder: str, index: PhraseIndex, gap_days: int = 2
    ) -> None:
        super().__init__(spark, folder, index)
        self.gap_days = gap_days
        schema = "kind string, entity string, started_at timestamp_ntz, ended_at timestamp_ntz, articles bigint"
        self.episodes = self.own_table("episodes", schema, _merge_episode_deltas)

    def process(self, batch_df: DataFrame, tag: str) -> None:
        daily_df = coverage.daily_coverage(batch_df, self.index)
        intervals = materialize(
            daily_df.selectExpr(
                *ENTITY_KEY, "first_at AS started_at", "last_at AS ended_at", "articles"
            )
        )
        affected_keys = intervals.bounding(
            intervals.frame.select(*ENTITY_KEY).distinct()
        )
        existing_df = _merge_episode_deltas(
            lookup_join(self.episodes.changes(), affected_keys, ENTITY_KEY, "left_semi")
        )
        sessionized_df = with_sessions(
            intervals.frame.unionByName(existing_df),
            ENTITY_KEY,
            "started_at",
            "ended_at",
            24 * self.gap_days,
        )
        merged_df = sessionized_df.groupBy(*ENTITY_KEY, "session").agg(
            expr("min(started_at) AS started_at"),
            expr("max(ended_at) AS ended_at"),
            expr("sum(articles) AS articles"),
        )
        retractions_df = existing_df.withColumn("articles", -col("articles"))
        self.episodes.append(
            _merge_episode_deltas(
                merged_df.drop("session").unionByName(retractions_df)
            ),
            tag,
        )

    def result(self) -> DataFrame:
        """Return the current episodes, including open ones."""
        return self.episodes.read()


class NegativeToneAlertStream(EntityStream):
    """Log one alert per entity and day, for the article at which its negative sentence count reaches `threshold`."""

    name = "negative_alerts"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        index: PhraseIndex,
        model: ToneModel,
        threshold: int = 3,
    ) -> None:
        super().__init__(spark, folder, index)
        self.model = model
        self.threshold = threshold
        # Running count after each article, up to the one that triggers the alert. That row doubles
        # as the alert, so the alert and its count are written atomically.
        self.log = self.own_table(
            "log",
            "kind string, entity string, day date, news_id bigint, n_negative bigint",
        )

    def process(self, batch_df: DataFrame, tag: str) -> None:
        key_cols = [*ENTITY_KEY, "day"]
        negative_df = tone_reports.score_entity_sentences(
            batch_df, self.index, self.model
        ).where("label = 'negative'")
        article_counts_df = negative_df.groupBy(
            "news_id", *ENTITY_KEY, to_date("published_at").alias("day")
        ).count()
        # Each article adds at least one to the count, so only the first `threshold` can trigger the alert.
        candidates = materialize(
            top_per_group(article_counts_df, key_cols, ["news_id"], self.threshold)
        )
        logged_df = lookup_join(
            self.log.read(),
            candidates.bounding(candidates.frame.select(*key_cols)),
            key_cols,
            "left_semi",
        )
        previous_counts = candidates.bounding(
            logged_df.groupBy(*key_cols).agg(F.max("n_negative").alias("before"))
        )
        running_total_sql = "coalesce(before, 0) + sum(count) OVER (PARTITION BY kind, entity, day ORDER BY news_id)"
        totals_df = lookup_join(
            candidates.frame, previous_counts, key_cols, "left"
        ).selectExpr("*", f"{running_total_sql} AS n_negative")
        self.log.append(totals_df.where(f"n_negative - count < {self.threshold}"), tag)

    def result(self) -> DataFrame:
        """Return the alerts raised so far."""
        return self.log.read().where(f"n_negative >= {self.threshold}")


def _sum_window_counts(counts: DataFrame) -> DataFrame:
    by_window = counts.groupBy("window_start", *ENTITY_KEY)
    return by_window.agg(
        expr("sum(mentions) AS mentions"), expr("sum(articles) AS articles")
    )


def _merge_episode_deltas(signed: DataFrame) -> DataFrame:
    by_episode = signed.groupBy(*ENTITY_KEY, "started_at", "ended_at")
    return by_episode.agg(expr("sum(articles) AS articles")).where("articles != 0")
