"""Base class for streaming jobs: file source, trigger and exactly-once micro-batch processing.

Articles may arrive arbitrarily late and URLs are retained indefinitely, so there are no watermarks, and
state is stored in queryable tables rather than executor memory. Spark replays an incomplete micro-batch
with the same batch ID; every write is tagged with that ID, which makes it idempotent.

After each micro-batch, a job compacts the small batches in its output tables and deletes superseded
files, so it can run indefinitely without separate maintenance.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from newsloom.sources import schemas
from newsloom.sources.batches import COMPACTION_FAN_IN, BatchTable, retried
from newsloom.sources.keyed import KeyedTable
from newsloom.sources.scratch import scratch_scope

POLL_SECONDS = 60


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and state tables under `folder`."""

    name: str
    # Input table names, in the order in which `start` takes their directories.
    inputs: tuple[str, ...]
    reads_followed_batches = True
    merge_width = COMPACTION_FAN_IN
    # Retention period for superseded files, which gives in-flight readers time to finish.
    free_after_seconds: float = 3600

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._own_tables: list[BatchTable] = []

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply row-level transformations to the input streams and select the data that `process` needs."""

    @abstractmethod
    def process(self, batch_df: DataFrame, tag: str) -> None:
        """Process one prepared micro-batch. Must be idempotent for a given tag."""

    def start(
        self,
        *input_dirs: str,
        poll_seconds: int | None = POLL_SECONDS,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Resume from the checkpoint and poll for files; without `poll_seconds`, stop after the available ones."""
        streams = [
            self._read(input_dir, table, files_per_batch)
            for input_dir, table in zip(input_dirs, self.inputs, strict=True)
        ]
        return self._launch(self.prepare(*streams), self.process, "inbox", poll_seconds)

    def follow(
        self, table: BatchTable, poll_seconds: int | None = POLL_SECONDS
    ) -> StreamingQuery:
        """Stream from a table in the store, consuming every batch that another job appends to it.

        The job starts from the current snapshot. Later batches must be retained until it has consumed them.
        """

        def handle_batch(notifications_df: DataFrame, tag: str) -> None:
            self.catch_up(table, notifications_df, tag)

        return self._launch(
            table.announcements(self.reads_followed_batches),
            handle_batch,
            "store",
            poll_seconds,
        )

    def catch_up(
        self, table: BatchTable, notifications_df: DataFrame, tag: str
    ) -> None:
        """Process the rows appended to the source table by the batches in `notifications_df`."""
        self.process(
            self.prepare(
                table.appended(notifications_df, from_start=tag.endswith("_0"))
            ),
            tag,
        )

    def drain(self, *input_dirs: str, files_per_batch: int | None = None) -> None:
        """Process all available files and block until finished."""
        self.start(
            *input_dirs, poll_seconds=None, files_per_batch=files_per_batch
        ).awaitTermination()

    def own_table(
        self,
        name: str,
        schema: str,
        fold: Callable[[DataFrame], DataFrame] | None = None,
    ) -> BatchTable:
        """Register a table for which this job is the only writer."""
        self._own_tables.append(
            BatchTable(self.spark, f"{self.folder}/{name}", schema, fold)
        )
        return self._own_tables[-1]

    def own_url_table(
        self,
        path: str,
        schema: str,
        fold: Callable[[DataFrame], DataFrame] | None = None,
    ) -> KeyedTable:
        """Register a URL-keyed lookup table for which this job is the only writer."""
        table = KeyedTable(self.spark, path, schema, fold)
        self._own_tables.append(table)
        return table

    def written_tables(self) -> list[BatchTable]:
        """Return the tables that this job compacts and cleans up."""
        return self._own_tables

    def tidy(self) -> None:
        """Compact small batches and delete those superseded by this run once their retention period expires."""
        for table in self.written_tables():
            table.merge_recent(self.merge_width)
            table.free_superseded(self.free_after_seconds)

    def _read(
        self, input_dir: str, table_name: str, files_per_batch: int | None
    ) -> DataFrame:
        reader = self.spark.readStream.schema(schemas.TABLE_SCHEMAS[table_name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(input_dir, recursiveFileLookup=True)

    def _launch(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, str], None],
        source: str,
        poll_seconds: int | None,
    ) -> StreamingQuery:
        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                retried(handler)(batch_df, f"{self.name}_{source}_{batch_id}")
                self.tidy()

        trigger = (
            {"processingTime": f"{poll_seconds} seconds"}
            if poll_seconds
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(run_batch).trigger(**trigger)
        return writer.start(checkpointLocation=f"{self.folder}/checkpoints/{source}")
