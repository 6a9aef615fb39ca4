"""A merge-on-read table that supports row-level updates."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.operators.joins import lookup_join
from newsloom.sources import files
from newsloom.sources.batches import REVISED_MARKER, Batch, BatchTable
from newsloom.sources.scratch import measure


@dataclass(frozen=True)
class VersionedTable(BatchTable):
    """A batch table where an update appends a row with the same `key` and a higher `revision`, starting from 0.

    An update writes only the changed row, in the same atomic commit as any inserts. The updated keys and their
    latest revisions act as a deletion vector, which scans use to filter out superseded rows. No shuffle is
    needed while it is small enough to broadcast; overwriting the table with its current rows clears it.
    """

    key: str = "news_id"

    def read(self) -> DataFrame:
        """Return the latest revision of each row."""
        return self.latest_of(self.batches())

    def latest_of(self, batches: Iterable[Batch]) -> DataFrame:
        """Return the latest revision of each row within the given batches."""
        return self._merged(self.rows_of(batches))

    def revise(self, df: DataFrame, tag: str = "") -> None:
        """Append rows that include updates to existing keys."""
        files.make_folder(self.spark, f"{self.path}/{REVISED_MARKER}")
        self.append(df, tag)

    def appended(self, announced_df: DataFrame, from_start: bool) -> DataFrame:
        """Return each row once to a stream consumer: its revision when the consumer started, or else revision 0."""
        appended_df = super().appended(announced_df, from_start)
        return (
            self._merged(appended_df)
            if from_start
            else appended_df.where("revision = 0")
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        if REVISED_MARKER not in files.list_names(self.spark, self.path):
            return df
        latest_revisions = measure(
            df.where("revision > 0")
            .groupBy(self.key)
            .agg(F.max("revision").alias("_latest"))
        )
        return (
            lookup_join(df, latest_revisions, self.key, "left")
            .where("revision = coalesce(_latest, 0)")
            .select(df.columns)
        )
