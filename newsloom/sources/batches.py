"""Atomic commits on plain directories.

Each write goes to a new numbered directory and becomes visible only once a commit marker of the
same name exists in `done/`. A job that fails midway therefore leaves the previous state readable.
No data files are renamed, so object stores work too.

Writers use optimistic concurrency control. Each batch has one commit slot for its successor, and
only the writer that claims it commits; the others raise `CommitConflictError`. If that writer fails
between claiming the slot and writing its marker, the next writer completes the commit.

Long-running jobs compact small batches into larger ones. A job can delete the superseded directories
that it wrote itself; `superseded` lists those of earlier runs for use by a retention policy.
"""

from __future__ import annotations

import logging
import re
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field, replace
from functools import wraps
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from newsloom.sources import files
from newsloom.sources.tables import MIN_SPLIT_BYTES, empty_frame

log = logging.getLogger(__name__)

COMMIT_MARKERS_DIR = "done"
FOLLOWED_MARKER = "followed"
REVISED_MARKER = "revised"
BATCH_NAME_PATTERN = re.compile(
    r"(?P<folder>(?P<number>\d{10})-(?P<mode>full|part|from(?P<first>\d+))-(?P<tag>\w*)-[0-9a-f]{8})"
    r"(?:\.(?P<greatest>-?\d+))?"
)

# Number of similarly sized batches that triggers compaction.
COMPACTION_FAN_IN = 8
COMPACTED_FILE_BYTES = 64 << 20


class CommitConflictError(RuntimeError):
    """A write was not committed because the table changed after the writer took its snapshot."""


def retried[**Arguments, Result](
    attempt: Callable[Arguments, Result],
) -> Callable[Arguments, Result]:
    """Retry a read-modify-write function until it commits. Each conflict means another writer made progress."""

    @wraps(attempt)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        while True:
            try:
                return attempt(*args, **kwargs)
            except CommitConflictError as conflict:
                log.info("%s; going on with what is left", conflict)

    return wrapper


@dataclass(frozen=True)
class Batch:
    """A committed write that contains and supersedes the writes numbered `first` to `number`.

    An appended batch contains only its own rows. A full batch overwrites the table, while a compacted
    batch only rewrites existing rows. `tag` identifies the work that produced it, and `greatest` is
    the table's id high-water mark.
    """

    folder: str
    marker: str
    first: int
    number: int
    full: bool
    tag: str
    greatest: int | None

    @classmethod
    def named(cls, path: str, name: str) -> Batch:
        """Parse a commit marker name into a batch of the table at `path`."""
        match = BATCH_NAME_PATTERN.fullmatch(name)
        folder = f"{path}/{match['folder']}"
        marker = f"{path}/{COMMIT_MARKERS_DIR}/{name}"
        is_full = match["mode"] == "full"
        first_number = 0 if is_full else int(match["first"] or match["number"])
        max_id = match["greatest"] and int(match["greatest"])
        return cls(
            folder,
            marker,
            first_number,
            int(match["number"]),
            is_full,
            match["tag"],
            max_id,
        )


@dataclass
class _TrackedBatch:
    """A batch written by this run, with the time it was first seen to be superseded."""

    batch: Batch
    idle_since: float | None = None


_tracked_batches: dict[str, list[_TrackedBatch]] = {}


def list_committed_batches(spark: SparkSession, path: str) -> list[Batch]:
    """List the committed batches under `path`, oldest first.

    A missing directory has no batches. Unexpected entries raise an error, because treating such a
    directory as empty would make every known article look new.
    """
    markers = files.list_names(spark, f"{path}/{COMMIT_MARKERS_DIR}")
    names = [*files.list_names(spark, path), *markers]
    unexpected = [
        name
        for name in names
        if name not in (COMMIT_MARKERS_DIR, FOLLOWED_MARKER, REVISED_MARKER)
        and not BATCH_NAME_PATTERN.fullmatch(name)
    ]
    if unexpected:
        raise OSError(f"{path} is not a folder of batches: it holds {unexpected[0]}")
    return _sort_batches(Batch.named(path, name) for name in markers)


def filter_live_batches(batches: Iterable[Batch]) -> list[Batch]:
    """Return the batches that have not been superseded, oldest first."""
    live: list[Batch] = []
    for batch in _sort_batches(batches):
        while live and live[-1].number >= batch.first:
            live.pop()
        live.append(batch)
    return live


def superseded(spark: SparkSession, path: str) -> list[str]:
    """List paths that new readers will not open: superseded batches, unneeded markers and abandoned writes."""
    committed = list_committed_batches(spark, path)
    latest_number = committed[-1].number if committed else 0
    attempts = [
        Batch.named(path, name)
        for name in files.list_names(spark, path)
        if BATCH_NAME_PATTERN.fullmatch(name)
    ]
    folders = {batch.folder for batch in attempts if batch.number <= latest_number}
    folders -= {batch.folder for batch in filter_live_batches(committed)}
    return sorted(
        folders
        | {
            batch.marker
            for batch in set(committed) - _batches_requiring_markers(committed)
        }
    )


def _sort_batches(batches: Iterable[Batch]) -> list[Batch]:
    return sorted(batches, key=lambda batch: (batch.number, -batch.first))


def _batches_requiring_markers(committed: list[Batch]) -> set[Batch]:
    """Return the batches whose commit markers must be retained.

    Besides the live batches, these are the first batch (records how the table was initialized), the
    latest full batch (defines the generation) and each stream's last tagged batch (may be replayed).
    """
    full_batches = [batch for batch in committed if batch.full]
    last_by_job = {
        batch.tag.rstrip("0123456789"): batch for batch in committed if batch.tag
    }
    return {
        *filter_live_batches(committed),
        *committed[:1],
        *full_batches[-1:],
        *last_by_job.values(),
    }


@dataclass(frozen=True)
class _PendingBatch:
    """An uncommitted batch, with the latest committed batch at the time its write began."""

    spark: SparkSession
    path: str
    name: str
    after: list[Batch]

    @classmethod
    def begin(
        cls, spark: SparkSession, path: str, mode: str, tag: str, committed: list[Batch]
    ) -> _PendingBatch:
        predecessor = committed[-1:]
        number = (predecessor[0].number if predecessor else 0) + (
            not mode.startswith("from")
        )
        name = f"{number:010d}-{mode}-{tag}-{uuid4().hex[:8]}"
        if not BATCH_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"a tag may hold only letters, digits and underscores: {tag!r}"
            )
        return cls(spark, path, name, predecessor)

    @property
    def folder(self) -> str:
        return f"{self.path}/{self.name}"

    def finish(self, max_id: int | None = None) -> Batch:
        marker_name = self.name if max_id is None else f"{self.name}.{max_id}"
        if list_committed_batches(self.spark, self.path)[-1:] == self.after:
            winning_batch = Batch.named(
                self.path,
                files.claim(
                    self.spark, _next_commit_path(self.path, self.after), marker_name
                ),
            )
            files.write_marker(self.spark, winning_batch.marker)
            if winning_batch.folder == self.folder:
                return winning_batch
        fs, batch_path = files.resolve_path(self.spark, self.folder)
        fs.delete(batch_path, True)
        raise CommitConflictError(
            f"another job wrote to {self.path} meanwhile; this write was not published"
        )


def _compaction_task_count(spark: SparkSession, total_bytes: int) -> int:
    """Choose a task count that produces large files without leaving most cores idle."""
    return 1 + max(
        total_bytes // COMPACTED_FILE_BYTES,
        min(total_bytes // MIN_SPLIT_BYTES, spark.sparkContext.defaultParallelism - 1),
    )


def _next_commit_path(path: str, committed: list[Batch]) -> str:
    return f"{committed[-1].folder if committed else path}/_next"


def _recover_and_list_batches(spark: SparkSession, path: str) -> list[Batch]:
    """List committed batches for a writer, first completing any commit that claimed its slot but has no marker."""
    committed = list_committed_batches(spark, path)
    for name in files.list_names(spark, _next_commit_path(path, committed)):
        committed.append(Batch.named(path, name))
        files.write_marker(spark, committed[-1].marker)
    return committed


@contextmanager
def publish(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new output directory and commit it as a full overwrite if the block exits without an error."""
    pending = _PendingBatch.begin(
        spark, path, "full", "", _recover_and_list_batches(spark, path)
    )
    yield pending.folder
    pending.finish()


def get_published_path(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest model or export published under `path`."""
    batches = list_committed_batches(spark, path)
    if not batches:
        raise FileNotFoundError(f"nothing has been published under {path}")
    return batches[-1].folder


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table stored as a sequence of atomically committed batches.

    With `fold`, the table is merge-on-read: batches hold deltas, such as partial counts, which `fold`
    merges into the current rows. The cost of an update then scales with the delta, not the table.
    Folding already folded rows with later deltas must equal folding all the deltas at once.

    With `folder_per`, each batch is partitioned by that column.
    With `ids`, a SQL expression, its maximum value is recorded in the commit markers.
    `defaults` maps column names to the values that replace nulls on read.
    """

    spark: SparkSession
    path: str
    schema: str
    fold: Callable[[DataFrame], DataFrame] | None = None
    folder_per: str | None = None
    ids: str | None = None
    defaults: Mapping[str, int] = field(default_factory=dict)
    snapshot: list[Batch] | None = field(default=None, kw_only=True)

    def pinned(self) -> Self:
        """Return a snapshot for a single write, which raises `CommitConflictError` if another commits first."""
        return (
            replace(self, snapshot=_recover_and_list_batches(self.spark, self.path))
            if self.snapshot is None
            else self
        )

    def viewed(self) -> Self:
        """Return a snapshot that stays consistent across multiple reads."""
        return replace(self, snapshot=self._finished())

    def read(self) -> DataFrame:
        """Return the current rows; later writes are not visible in the returned DataFrame."""
        return self.fold(self.changes()) if self.fold else self.changes()

    def changes(self) -> DataFrame:
        """Return the rows of the live batches without applying `fold`, so callers can filter them first."""
        return self.rows_of(self.batches())

    def batches(self) -> list[Batch]:
        """List the table's live batches."""
        return filter_live_batches(self._finished())

    def rows_of(self, batches: Iterable[Batch]) -> DataFrame:
        """Read the given batches."""
        return self.rows_in([batch.folder for batch in batches])

    def rows_in(self, folders: list[str]) -> DataFrame:
        """Read the given directories of the table."""
        if not folders:
            return empty_frame(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema)
        df = reader.parquet(
            *folders, recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )
        return df.fillna(dict(self.defaults)) if self.defaults else df

    def announcements(self, retain_batches: bool = True) -> DataFrame:
        """Return a stream of committed batch names. `retain_batches` permanently disables the writer's cleanup."""
        if retain_batches:
            files.make_folder(self.spark, f"{self.path}/{FOLLOWED_MARKER}")
        return self.spark.readStream.text(
            files.make_folder(self.spark, f"{self.path}/{COMMIT_MARKERS_DIR}")
        )

    def appended(self, markers_df: DataFrame, from_start: bool) -> DataFrame:
        """Return the rows added by a micro-batch of `announcements`, or the initial snapshot if `from_start`."""
        batches = [Batch.named(self.path, row.value) for row in markers_df.collect()]
        return self.rows_of(
            filter_live_batches(batches)
            if from_start
            else (batch for batch in batches if batch.first == batch.number)
        )

    def greatest_id(self) -> int:
        """Return the high-water mark of `ids`, or 0. Data is scanned only if the latest marker lacks the value."""
        batches = self.batches()
        if batches and batches[-1].greatest is None:
            return (
                self.rows_of(batches)
                .selectExpr(f"greatest(max({self.ids}), 0)")
                .first()[0]
            )
        return batches[-1].greatest if batches else 0

    def generation(self) -> int:
        """Return a number that changes whenever the table is overwritten."""
        return max(
            (batch.number for batch in self._finished() if batch.full), default=0
        )

    def has(self, tag: str) -> bool:
        """Return whether a batch with this tag has been committed."""
        return any(batch.tag == tag for batch in self._finished())

    def since(self, tag: str) -> list[Batch]:
        """List the live batches, starting with the one that contains the rows written under `tag`."""
        start_number = min(
            batch.number for batch in self._finished() if batch.tag == tag
        )
        return [batch for batch in self.batches() if batch.number >= start_number]

    def append(self, rows: DataFrame, tag: str = "") -> None:
        """Append rows. Tagged appends are idempotent: a tag that is already committed is skipped."""
        table = self.pinned()
        if not (tag and table.has(tag)):
            table._write(rows, "part", tag)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        self.pinned()._write(rows, "full")

    def compact(self) -> None:
        """Rewrite the table as one batch."""
        table = self.pinned()
        if len(table.batches()) > 1:
            table.replace(table.read())

    def merge_recent(self, fan_in: int = COMPACTION_FAN_IN) -> None:
        """Compact the newest batches once `fan_in` of them have accumulated, skipping much larger older ones.

        A batch is rewritten only when the later batches total at least half its size, so both write
        amplification and the number of batches grow logarithmically with table size.
        On a commit conflict, compaction is deferred to the next call.
        """
        table = self.pinned()
        batches = table.batches()
        sizes = (
            [files.total_bytes(self.spark, batch.folder) for batch in batches]
            if len(batches) >= fan_in
            else []
        )
        while sizes and sizes[0] > 2 * sum(sizes[1:]):
            batches, sizes = batches[1:], sizes[1:]
        if len(sizes) >= max(fan_in, 2):
            df = self.rows_of(batches)
            df = (
                self.fold(df)
                if self.fold
                else df.coalesce(_compaction_task_count(self.spark, sum(sizes)))
            )
            last_tag = next((batch.tag for batch in reversed(batches) if batch.tag), "")
            with suppress(CommitConflictError):
                table._write(df, f"from{batches[0].first}", last_tag)

    def free_superseded(self, retention_seconds: float) -> None:
        """Delete batches written by this run once they have been superseded for `retention_seconds`.

        The retention period lets in-flight reads finish. Nothing is deleted if a stream follows the table.
        """
        if FOLLOWED_MARKER in files.list_names(self.spark, self.path):
            return
        committed = list_committed_batches(self.spark, self.path)
        now = time.monotonic()
        live = filter_live_batches(committed)
        requiring_markers = _batches_requiring_markers(committed)
        tracked = _tracked_batches.get(self.path, [])
        for entry in [entry for entry in tracked if entry.batch not in live]:
            entry.idle_since = entry.idle_since or now
            if now - entry.idle_since >= retention_seconds:
                fs, batch_path = files.resolve_path(self.spark, entry.batch.folder)
                fs.delete(batch_path, True)
                if entry.batch not in requiring_markers:
                    fs.delete(
                        files.resolve_path(self.spark, entry.batch.marker)[1], False
                    )
                    tracked.remove(entry)

    def _finished(self) -> list[Batch]:
        return (
            list_committed_batches(self.spark, self.path)
            if self.snapshot is None
            else self.snapshot
        )

    def _write(self, rows: DataFrame, mode: str, tag: str = "") -> None:
        typed_df = rows.to(StructType.fromDDL(self.schema))
        metrics = Observation()
        observed_df = typed_df.observe(
            metrics, expr("count(*) AS rows"), expr(f"max({self.ids or 0}) AS greatest")
        )
        pending = _PendingBatch.begin(
            self.spark, self.path, mode, tag, self._finished()
        )
        self._writer(observed_df).parquet(pending.folder)
        self._complete(pending.folder, metrics.get["rows"])
        batch = pending.finish(
            max(self.greatest_id(), metrics.get["greatest"] or 0) if self.ids else None
        )
        _tracked_batches.setdefault(self.path, []).append(_TrackedBatch(batch))
        action = {"full": "left", "part": "added"}.get(mode, "merged")
        log.info("%s %d rows in %s", action, metrics.get["rows"], self.path)

    def _complete(self, folder: str, rows: int) -> None:
        """Pre-commit hook for subclasses to add files to a batch; `rows` is the batch's row count."""

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        if self.folder_per:
            return rows.selectExpr(
                "*", f"{self.folder_per} AS collection"
            ).write.partitionBy("collection")
        return rows.write


def publish_table(rows: DataFrame, path: str) -> DataFrame:
    """Publish `rows` as Parquet, replacing the previous version, and return the saved copy."""
    spark = rows.sparkSession
    with publish(spark, path) as folder:
        rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)
