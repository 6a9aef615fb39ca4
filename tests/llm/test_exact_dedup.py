from __future__ import annotations

import hashlib
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from newsloom.llm import queries
from newsloom.llm.exact_dedup import DigestIndex
from tests.llm.corpus import (
    make_documents_df,
    read_column_by_key,
    generate_text,
    with_ignored_rows,
)
from tests.support import data_dir, collect_tuples

LONG_TEXT = generate_text(0, 200_000)
FIRST_BATCH = {
    5: "a b",
    3: "ab",
    4: "a\tb",
    9: "A b",
    8: "a\xa0b",
    7: None,
    6: "",
    -1: " \v\f\r\n",
    20: LONG_TEXT,
    21: LONG_TEXT + "!",
}


@pytest.fixture(scope="module")
def path(tmp_path_factory):
    return str(tmp_path_factory.mktemp("digests"))


@pytest.fixture(scope="module")
def first_batch(spark, path):
    with DigestIndex.open(spark, path, buckets=3) as index:
        result_df = index.add(make_documents_df(spark, with_ignored_rows(FIRST_BATCH)))
    assert not spark.catalog.tableExists(index.table)
    return collect_tuples(result_df)


def test_keeps_longest_duplicate_and_breaks_ties_by_lowest_id(first_batch):
    assert [row[:4] for row in first_batch] == [
        (-1, -1, 3, True),
        (3, 4, 3, False),
        (4, 4, 3, True),
        (5, 4, 3, False),
        (6, -1, 3, False),
        (7, -1, 3, False),
        (8, 8, 1, True),
        (9, 9, 1, True),
        (20, 20, 1, True),
        (21, 21, 1, True),
    ]
    assert first_batch[1][4] == hashlib.sha256(b"ab").hexdigest()


def test_reopened_index_deduplicates_new_batches_idempotently(spark, path, first_batch):
    index = DigestIndex.open(spark, path, buckets=7)
    assert index.buckets == 3
    batch = make_documents_df(spark, [(1, "a      b"), (30, "fresh"), (31, "fresh")])
    for _ in range(2):
        actual = [row[:4] for row in collect_tuples(index.add(batch))]
        assert actual == [(1, 4, 1, False), (30, 30, 2, True), (31, 30, 2, False)]
    assert collect_tuples(index.entries(), "keep_id") == [
        (-1,),
        (4,),
        (8,),
        (9,),
        (20,),
        (21,),
        (30,),
    ]


def test_index_is_sorted_and_not_shuffled_in_sort_merge_join(
    spark, path, first_batch, capsys
):
    index = DigestIndex.open(spark, path)
    for file in index.entries().inputFiles():
        digests = pq.read_table(urlparse(file).path)["digest"].to_pylist()
        assert digests == sorted(digests)
    index.unseen(
        spark.range(9).selectExpr("unhex(sha2(string(id), 256)) AS digest")
    ).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "LeftAnti" in plan
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize("buckets", [2, 5])
def test_merging_into_new_index_compacts_to_one_file_per_bucket(
    spark, tmp_path, buckets
):
    old_index = DigestIndex.open(spark, str(tmp_path / "old"), buckets=2)
    for start_id in (0, 40):
        old_index.add(
            make_documents_df(
                spark, [(n, f"text {n}") for n in range(start_id, start_id + 40)]
            )
        )
    new_index = DigestIndex.open(spark, str(tmp_path / "new"), buckets)
    new_index.absorb(old_index)
    assert (
        len(old_index.entries().inputFiles()),
        len(new_index.entries().inputFiles()),
    ) == (4, buckets)
    new_index.absorb(old_index)
    assert collect_tuples(new_index.entries()) == collect_tuples(old_index.entries())
    assert collect_tuples(
        new_index.add(
            make_documents_df(spark, [(n + 100, f"text{n}") for n in range(81)])
        ).where("kept"),
        "doc_id",
    ) == [(180,)]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        collect_tuples(
            DigestIndex.open(spark, str(tmp_path)).add(make_documents_df(spark, []))
        )
        == []
    )


def test_query_matches_pairwise_comparison(spark):
    texts = read_column_by_key("documents")
    expected = []
    normalized = {
        doc_id: b"".join(text.encode().split())
        for doc_id, text in sorted(texts.items())
    }
    for doc_id, content in normalized.items():
        duplicate_ids = [
            other_id for other_id in normalized if normalized[other_id] == content
        ]
        keep_id = max(duplicate_ids, key=lambda other_id: len(texts[other_id]))
        expected.append(
            (
                doc_id,
                keep_id,
                len(duplicate_ids),
                doc_id == keep_id,
                hashlib.sha256(content).hexdigest(),
            )
        )
    assert collect_tuples(queries.exact_dedup(spark, data_dir("sf0.01"))) == expected
