"""A table whose lookup cost scales with the number of keys requested, not with the table size."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame

from newsloom.sources import files, sorted_runs
from newsloom.sources.batches import BatchTable

_SORTED_RUN_PREFIX = "sorted_in_"


@dataclass(frozen=True)
class KeyedTable(BatchTable):
    """A batch table that stores each large batch as a sorted run by `key`, alongside the Parquet files used for scans.

    Compacting batches also merges their runs, so a lookup reads a logarithmic number of runs.
    """

    key: str = "url"
    # Up to this many rows, a full scan of a batch is cheaper than an indexed lookup.
    scanned_rows: ClassVar[int] = 1 << 14

    def near(self, keys_df: DataFrame) -> DataFrame:
        """Return a small superset of the rows that match the given keys, without applying `fold`."""
        unindexed_batches, runs = [], {}
        for batch in self.batches():
            run_name = next(
                (
                    name
                    for name in files.list_names(self.spark, batch.folder)
                    if name.startswith(_SORTED_RUN_PREFIX)
                ),
                None,
            )
            if run_name:
                runs[files.address(self.spark, f"{batch.folder}/{run_name}")] = int(
                    run_name.removeprefix(_SORTED_RUN_PREFIX)
                )
            else:
                unindexed_batches.append(batch)
        scanned_df = self.rows_of(unindexed_batches)
        return (
            scanned_df.union(
                sorted_runs.find(keys_df, self.key, runs, scanned_df.schema)
            )
            if runs
            else scanned_df
        )

    def _complete(self, folder: str, row_count: int) -> None:
        if row_count > self.scanned_rows:
            num_segments = sorted_runs.segment_count(row_count)
            run_folder = files.make_folder(
                self.spark, f"{folder}/{_SORTED_RUN_PREFIX}{num_segments}"
            )
            sorted_runs.write(
                self.rows_in([folder]), self.key, run_folder, num_segments
            )
