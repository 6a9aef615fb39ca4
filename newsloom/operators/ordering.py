"""Ranking and window operations that avoid shuffling a large group into a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lag,
    last,
    lit,
    max_by,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from newsloom.sources.scratch import materialize

NUM_ID_BUCKETS = 1 << 16


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with a 1-based `rank` column.

    Spark also applies the limit before the shuffle, so a skewed group shuffles at most `k` rows per task.
    """
    ranked = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(col("rank") <= k)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order_by, 1).drop("rank")


def with_sessions(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap_hours: int,
) -> DataFrame:
    """Sessionize time intervals per key, starting a new `session` after a gap of more than `gap_hours`.

    All intervals of a key are processed in one task, so pre-aggregate events by calendar period.
    """
    window_prefix = f"PARTITION BY {', '.join(keys)} ORDER BY {start_col}, {end_col} ROWS BETWEEN UNBOUNDED PRECEDING"
    exceeds_gap = f"{start_col} > max({end_col}) OVER ({window_prefix} AND 1 PRECEDING) + INTERVAL {gap_hours} HOURS"
    flagged = intervals.selectExpr("*", f"{exceeds_gap} AS _after_pause")
    session_id = f"count_if(_after_pause) OVER (PARTITION BY {', '.join(keys)} ORDER BY {start_col}, {end_col})"
    return flagged.selectExpr(*intervals.columns, f"{session_id} AS session")


def with_surrogate_ids(
    df: DataFrame, id_col: str, unique_key: Sequence[str], id_offset: int
) -> DataFrame:
    """Assign each row a unique surrogate id greater than `id_offset`.

    Rows are numbered within hash buckets, which avoids a global sort and keeps the ids
    deterministic across task retries.
    """
    bucketed = df.withColumn("_lane", pmod(xxhash64(*unique_key), lit(NUM_ID_BUCKETS)))
    row_num = (
        row_number()
        .over(Window.partitionBy("_lane").orderBy(*unique_key))
        .cast("bigint")
    )
    numbered = bucketed.withColumn(
        id_col, row_num * NUM_ID_BUCKETS + col("_lane")
    ).drop("_lane")
    return numbered.withColumn(id_col, col(id_col) + id_offset)


@dataclass(frozen=True)
class BlockedWindow:
    """A skew-resistant window over rows that are range-partitioned into evenly sized blocks.

    Window functions run within each block. A key that spans several blocks receives a carry-over
    aggregate from the preceding ones. Each block needs at most one such value.
    """

    rows: DataFrame
    key: str
    order: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, key: str, order_by: Sequence[str]) -> BlockedWindow:
        """Range-partition `df` into blocks. `key` must be non-null, and `order_by` unique within each key."""
        partitioned = df.repartitionByRange(key, *order_by).withColumn(
            "_block", spark_partition_id()
        )
        return cls(materialize(partitioned).frame, key, order_by)

    def with_previous(self, output_col: str, value: Column) -> BlockedWindow:
        """Add the previous row's `value`, or null for a key's first row. `value` must be non-null."""
        block_window = Window.partitionBy(self.key, "_block").orderBy(*self.order)
        df = self._with_carry(max_by(value, struct(*self.order)), last)
        previous = coalesce(lag(value).over(block_window), "_carry")
        return replace(self, rows=df.withColumn(output_col, previous).drop("_carry"))

    def with_running_sum(self, output_col: str, value: Column) -> BlockedWindow:
        """Add the running sum of `value` per key, including the current row."""
        block_window = Window.partitionBy(self.key, "_block").orderBy(*self.order)
        running_sum = F.sum(value).over(
            block_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        df = self._with_carry(F.sum(value), F.sum)
        return replace(
            self,
            rows=df.withColumn(
                output_col, running_sum + coalesce("_carry", lit(0))
            ).drop("_carry"),
        )

    def with_running_max(self, output_col: str, value: Column) -> BlockedWindow:
        """Add the running maximum of `value` per key, including the current row."""
        running_max = F.max(value).over(
            Window.partitionBy(self.key, "_block").orderBy(*self.order)
        )
        df = self._with_carry(F.max(value), F.max)
        return replace(
            self,
            rows=df.withColumn(output_col, greatest(running_max, "_carry")).drop(
                "_carry"
            ),
        )

    def where(self, condition: str) -> BlockedWindow:
        """Filter rows by a SQL condition, preserving their block assignment."""
        return replace(self, rows=self.rows.where(condition)).stored()

    def stored(self) -> BlockedWindow:
        """Materialize the intermediate result, since each subsequent step scans the rows twice."""
        return replace(self, rows=materialize(self.rows).frame)

    def _with_carry(
        self, block_agg: Column, combine: Callable[[str], Column]
    ) -> DataFrame:
        block_aggs = self.rows.groupBy(self.key, "_block").agg(
            block_agg.alias("_summary")
        )
        block_bounds = block_aggs.groupBy("_block").agg(
            F.min(self.key).alias("_first"),
            F.max(self.key).alias("_last"),
            max_by("_summary", self.key).alias("_summary"),
        )
        boundary_keys = block_bounds.selectExpr(
            "*", f"explode(array_distinct(array(_first, _last))) AS {self.key}"
        )
        preceding_blocks = (
            Window.partitionBy(self.key)
            .orderBy("_block")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carries = boundary_keys.select(
            self.key,
            "_block",
            combine("_summary").over(preceding_blocks).alias("_carry"),
        )
        return self.rows.join(broadcast(carries), [self.key, "_block"], "left")
