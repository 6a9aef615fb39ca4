"""Synthetic documents for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import data_dir, frame

SYLLABLES = "ba de ki lo mu na pe ri so tu va we xi yo zu ñé".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "digest count kept label ids chunk shard start kind value part page scores _key _lane rejected_id".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words of one to four syllables, so that short words repeat frequently."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_words(text: str, positions: Iterable[int], marker: object = "x") -> str:
    """Replace the words at the given positions with unique tokens."""
    words = text.split()
    for position in positions:
        words[position] = f"new{marker}at{position}"
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns that collide with the operators' internal names."""
    return frame(spark, "doc_id bigint, text string", rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("clash"))
    )


def with_ignored_rows(
    texts: dict[int, str | None],
) -> list[tuple[int | None, str | None]]:
    """Return the texts plus rows that must be ignored: a duplicate, a null text for an existing ID, and a null ID."""
    doc_id, text = next((doc_id, text) for doc_id, text in texts.items() if text)
    return [*texts.items(), (doc_id, text), (doc_id, None), (None, text)]


def read_column_by_key(
    table: str, key: str = "doc_id", column: str = "text", size: str = "sf0.01"
) -> dict:
    """Read one column of a test data table into a dict keyed by `key`, without Spark."""
    arrow_table = pq.read_table(f"{data_dir(size)}/{table}.parquet")
    return dict(zip(arrow_table[key].to_pylist(), arrow_table[column].to_pylist()))


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()
