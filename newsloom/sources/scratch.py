"""Intermediate tables in the cluster's shared checkpoint folder.

A DataFrame that is reused or built in a loop is materialized as Parquet. This truncates its lineage,
tolerates executor loss, and yields its actual size, which is used to choose a join strategy.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from newsloom.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_output_folder: ContextVar[str | None] = ContextVar("output_folder", default=None)
_application_folders: dict[str, str] = {}


@dataclass(frozen=True)
class SizedFrame:
    """A DataFrame with its measured size and any additional aggregates requested.

    `release` deletes the backing scratch table; the DataFrame must not be read afterwards.
    """

    frame: DataFrame
    rows: int
    bytes: int
    totals: Mapping[str, Any] = field(default_factory=dict)
    release: Callable[[], object] = lambda: None

    def bounding(self, derived_df: DataFrame) -> SizedFrame:
        """Reuse this size as the estimate for a DataFrame at most a few times as large, such as an aggregate of it."""
        return replace(self, frame=derived_df)


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="newsloom-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str = "table") -> str:
    """Return a unique path that is cleaned up when the enclosing `scratch_scope` or the application ends."""
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{prefix}-{uuid4().hex}"


def output_path(spark: SparkSession, name: str) -> str:
    """Return the path for a model, list or store: `name` under the `keeping_outputs` folder, or a scratch path."""
    output_folder = _output_folder.get()
    return f"{output_folder}/{name}" if output_folder else scratch_path(spark, name)


@contextmanager
def keeping_outputs(spark: SparkSession, folder: str) -> Iterator[None]:
    """Point `output_path` at a new or empty folder within the block, so outputs persist after the application ends."""
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    token = _output_folder.set(folder)
    try:
        yield
    finally:
        _output_folder.reset(token)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in the block on exit, invalidating any DataFrames that depend on them."""
    scope_folder = _create_unique_folder(spark)
    token = _scope_folder.set(scope_folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs, hadoop_path = files.resolve_path(spark, scope_folder)
        fs.delete(hadoop_path, True)


def materialize(frame: DataFrame, **totals: str) -> SizedFrame:
    """Write a DataFrame to scratch and read it back. `totals` are SQL aggregates observed during the write."""
    spark = frame.sparkSession
    path = scratch_path(spark)
    observation = Observation()
    frame.observe(observation, *_build_metric_columns(frame, totals)).write.parquet(
        path
    )

    def release() -> None:
        fs, hadoop_path = files.resolve_path(spark, path)
        fs.delete(hadoop_path, True)

    return replace(
        _to_sized_frame(spark.read.schema(frame.schema).parquet(path), observation.get),
        release=release,
    )


def measure(frame: DataFrame, **totals: str) -> SizedFrame:
    """Measure the size of a DataFrame that is cheap to recompute, without materializing it."""
    return _to_sized_frame(
        frame, frame.select(*_build_metric_columns(frame, totals)).first().asDict()
    )


def _create_unique_folder(spark: SparkSession) -> str:
    return files.make_folder(spark, f"{get_shared_root(spark)}/newsloom-{uuid4().hex}")


def _get_application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        app_folder = _create_unique_folder(spark)
        fs, hadoop_path = files.resolve_path(spark, app_folder)
        fs.deleteOnExit(hadoop_path)
        _application_folders[app_id] = app_folder
    return _application_folders[app_id]


def _build_metric_columns(frame: DataFrame, totals: Mapping[str, str]) -> list[Column]:
    row_size_sql = " + ".join(
        _byte_size_sql(f"`{column.name}`", column.dataType) for column in frame.schema
    )
    aggregates = {
        "_rows": "count(*)",
        "_bytes": f"coalesce(sum(16L + {row_size_sql}), 0)",
        **totals,
    }
    return [expr(f"{aggregate} AS `{name}`") for name, aggregate in aggregates.items()]


def _to_sized_frame(frame: DataFrame, metrics: Mapping[str, Any]) -> SizedFrame:
    totals = dict(metrics)
    return SizedFrame(frame, totals.pop("_rows"), totals.pop("_bytes"), totals)


def _byte_size_sql(value_sql: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's in-memory size within a row, in bytes."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"(16L + coalesce(octet_length({value_sql}), 0))"
    if isinstance(data_type, StructType):
        return (
            "(16L + "
            + " + ".join(
                _byte_size_sql(f"{value_sql}.`{subfield.name}`", subfield.dataType)
                for subfield in data_type
            )
            + ")"
        )
    if isinstance(data_type, ArrayType):
        element_size_sql = _byte_size_sql("item", data_type.elementType)
        if element_size_sql == "8L":
            return f"(24L + 8L * coalesce(array_size({value_sql}), 0))"
        return f"coalesce(aggregate({value_sql}, 24L, (total, item) -> total + {element_size_sql}), 8L)"
    return "8L"
