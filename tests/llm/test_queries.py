"""Compare queries that have a SQL equivalent against DuckDB on full tables."""

from __future__ import annotations

import duckdb
import pytest

from newsloom.llm import queries, sql
from newsloom.llm.inputs import TABLE_SCHEMAS
from tests.support import assert_same_rows, data_dir, fetch_dicts, collect_dicts

STATEMENTS = {
    queries.exact_dedup: sql.EXACT_DEDUP,
    queries.warc_captures: sql.WARC_CAPTURES,
    queries.substring_dedup: sql.SUBSTRING_DEDUP,
    queries.source_divergence: sql.SOURCE_DIVERGENCE,
}


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, query):
    folder = data_dir("sf0.01")
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        assert_same_rows(
            collect_dicts(query(spark, folder)),
            fetch_dicts(connection, STATEMENTS[query]),
        )
