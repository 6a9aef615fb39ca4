"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsloom.sources import files, schemas


def data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts; `schema` is a DDL string or table name, and missing values are null."""
    spark_schema = StructType.fromDDL(schemas.TABLE_SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def frame(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(
        arrow_table(schema, rows), schemas.TABLE_SCHEMAS.get(schema, schema)
    )


def make_articles_df(spark: SparkSession, *texts: str | None) -> DataFrame:
    """Create a DataFrame of unanalyzed articles with the given texts and sequential IDs starting at 1."""
    rows = [
        {
            "news_id": news_id,
            "url": f"https://news.example/{news_id}",
            "text": text,
            "is_analyzed": False,
        }
        for news_id, text in enumerate(texts, 1)
    ]
    return frame(spark, "news", rows)


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a deterministically sorted list of tuples."""
    rows = collect_dicts(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def connect(dataset_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in schemas.TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{dataset_dir}/{table}.parquet')"
        )
    return connection


def run_sql(statement: str, dataset_dir: str) -> list[dict]:
    with connect(dataset_dir) as connection:
        return fetch_dicts(connection, statement)


def fetch_dicts(connection: duckdb.DuckDBPyConnection, statement: str) -> list[dict]:
    cursor = connection.execute(statement)
    column_names = [column[0] for column in cursor.description]
    return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that two results contain the same rows in any order, within floating-point tolerance."""
    if actual and expected:
        assert list(actual[0]) == list(expected[0])
    actual_rows, expected_rows = (
        sorted((tuple(row.values()) for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row} (of {len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(expected_rows)


def _sort_key(value: Any) -> tuple:
    if isinstance(value, (tuple, list)):
        items = sorted(value, key=lambda item: isinstance(item, float))
        return "list", tuple(map(_sort_key, items))
    if isinstance(value, dict):
        return _sort_key(tuple(value.values()))
    return ("",) if value is None else (type(value).__name__, value)


def _is_close(got: Any, wanted: Any) -> bool:
    if isinstance(got, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-12)
    return got == wanted


def article_html(
    title: str, *paragraphs: str, date: str = "5 декабря 2023 9:05", comments: str = "7"
) -> str:
    body = "".join(f'<p class="body">{paragraph}</p>' for paragraph in paragraphs)
    header = f'<h1 class="title">{title}</h1><time class="date">{date}</time>'
    return f'{header}{body}<span class="comments">{comments}</span>'


def listing_html(*hrefs: str) -> str:
    return "".join(
        f'<div class="item"><a href="/rubric/">R</a><a href="{href}">A</a></div>'
        for href in hrefs
    )


class SimulatedCrash(Exception):
    """Raised to simulate an application crash in the middle of a job."""


@contextmanager
def stop_before_finishing(table: str, step: str = "claim") -> Iterator[None]:
    """Simulate a crash after a batch of `table` is written but before `step` (`claim` or `write_marker`) runs."""
    original_step = getattr(files, step)

    def fail_on_target_table(spark: SparkSession, path: str, *args: str) -> str | None:
        if f"/{table}/" in path:
            raise SimulatedCrash("stopped on purpose")
        return original_step(spark, path, *args)

    with patch.object(files, step, fail_on_target_table), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
