"""Tests that streaming steps run in parallel across cores. All pages are synthetic."""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql.functions import spark_partition_id

from newsloom.sources.batches import BatchTable
from newsloom.streaming.replay import replay


def make_incompressible_pages_df(spark, megabytes):
    """Return a single-partition DataFrame of incompressible pages."""
    html_expr = "array_join(transform(sequence(1, 8), n -> sha2(id || ' ' || n, 512)), '') AS html"
    return spark.range(megabytes * 1024, numPartitions=1).selectExpr(
        "id AS fetch_id", html_expr
    )


def test_replayed_single_partition_batch_is_read_by_multiple_tasks(spark, tmp_path):
    job = SimpleNamespace(
        spark=spark, folder=str(tmp_path), inputs=["pages"], drain=lambda inbox: None
    )
    replay(job, make_incompressible_pages_df(spark, 12), waves=1)
    spark.conf.set("spark.sql.files.minPartitionNum", "3")
    try:
        partition_counts = (
            spark.read.parquet(f"{tmp_path}/inbox/pages")
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    counts = [count for _, count in partition_counts]
    assert sum(counts) == 12 * 1024 and max(counts) < 0.6 * sum(counts)


def test_batch_merge_writes_files_in_parallel(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "fetch_id bigint, html string")
    for _ in range(2):
        table.append(make_incompressible_pages_df(spark, 3))
    table.merge_recent(2)
    assert len(table.batches()) == 1 and table.read().count() == 6 * 1024
    assert len(table.read().inputFiles()) == min(
        2, spark.sparkContext.defaultParallelism
    )
