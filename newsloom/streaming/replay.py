"""Backfill a streaming job by replaying archived tables in arrival order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from newsloom.sources import files
from newsloom.sources.scratch import scratch_path
from newsloom.streaming.base import StreamJob

DEFAULT_NUM_WAVES = 3

# Each wave spans only a few input partitions, so it has few files. Small row groups let all cores read them in parallel.
ROW_GROUP_BYTES = 2 << 20


def replay(
    job: StreamJob,
    *tables: DataFrame,
    waves: int = DEFAULT_NUM_WAVES,
    in_time: bool = False,
) -> None:
    """Split the tables into `waves` chunks, resuming the job and running it to completion after each one.

    Each table is range-partitioned on its first column (the ID, hashed if it is a string). With `in_time`, all
    tables are split at the same `fetched_at` boundaries instead.
    """
    spark = job.spark
    if in_time:
        epoch_seconds = expr(
            "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', fetched_at)"
        )
        fetch_times_df = reduce(
            DataFrame.union, (df.select("fetched_at") for df in tables)
        )
        wave_cols = [_wave_number(fetch_times_df, epoch_seconds, waves)] * len(tables)
    else:
        wave_cols = [_wave_number(df, _arrival_order_key(df), waves) for df in tables]
    staging_dirs = [scratch_path(spark, "waves") for _ in tables]
    for df, wave, staging_dir in zip(tables, wave_cols, staging_dirs, strict=True):
        writer = df.withColumn("wave", wave).write.option(
            "parquet.block.size", ROW_GROUP_BYTES
        )
        writer.partitionBy("wave").parquet(staging_dir)

    input_dirs = [f"{job.folder}/inbox/{name}" for name in job.inputs]
    for input_dir in input_dirs:
        files.make_folder(spark, input_dir)
    for wave in (f"wave={i}" for i in range(waves)):
        for staging_dir, input_dir in zip(staging_dirs, input_dirs, strict=True):
            if wave in files.list_names(spark, staging_dir):
                files.move(spark, f"{staging_dir}/{wave}", f"{input_dir}/{wave}")
        job.drain(*input_dirs)


def _arrival_order_key(df: DataFrame) -> Column:
    col_name, dtype = df.dtypes[0]
    return F.hash(col_name) if dtype == "string" else col(col_name)


def _wave_number(df: DataFrame, order_key: Column, waves: int) -> Column:
    """Split the range of `order_key` in `df` into equal-width buckets and return each row's bucket index."""
    low, high = df.agg(F.min(order_key), F.max(order_key)).first()
    boundaries = (
        []
        if low is None
        else [low + (high - low + 1) * wave // waves for wave in range(1, waves)]
    )
    return sum(((order_key >= boundary).cast("int") for boundary in boundaries), lit(0))
