"""Run pipeline stages in sequence, checkpointing each to Parquet so that an interrupted run can resume."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from newsloom.sources import files
from newsloom.sources.batches import list_committed_batches, publish, get_published_path
from newsloom.sources.scratch import scratch_scope
from newsloom.sources.tables import repartition_if_needed

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 20


def prepare_input(docs: DataFrame) -> DataFrame:
    """Repartition a small input across all cores, and use small Arrow batches unless the session configures a size.

    The operators process 1-2 MB slices. Spark's default batch size is 64 MB, and both the executor and
    the Python worker retain that memory for their whole lifetime.
    """
    conf = docs.sparkSession.conf
    conf.set(ARROW_BATCH_BYTES_KEY, conf.get(ARROW_BATCH_BYTES_KEY, str(BATCH_BYTES)))
    return repartition_if_needed(docs, "doc_id")


def run_stages(
    docs: DataFrame, stages: Sequence[Stage], data_dir: str, output_dir: str
) -> DataFrame:
    """Publish each stage's result under `<output_dir>/<name>`, resuming after the last committed stage.

    A result written by this call is deleted once the next one is published, so at most two exist at a time.
    An output directory is tied to one input: a completed run is not repeated, even if `docs` has changed.
    """
    spark, previous_path = docs.sparkSession, None
    completed_stages = (
        i
        for i, (name, _) in enumerate(stages, 1)
        if list_committed_batches(spark, f"{output_dir}/{name}")
    )
    if num_completed := max(completed_stages, default=0):
        docs = spark.read.parquet(
            get_published_path(spark, f"{output_dir}/{stages[num_completed - 1][0]}")
        )
    for name, stage in stages[num_completed:]:
        with scratch_scope(spark), publish(spark, f"{output_dir}/{name}") as stage_path:
            result = stage(spark, docs, data_dir)
            result.write.parquet(stage_path)
        if previous_path:
            fs, resolved_path = files.resolve_path(spark, previous_path)
            fs.delete(resolved_path, True)
        docs = spark.read.schema(result.schema).parquet(stage_path)
        previous_path = stage_path
    return docs
