"""Tests for the corpus pipeline. The documents, low-quality texts and benchmark item defined here are synthetic."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from newsloom.llm.inputs import TABLE_SCHEMAS, load
from newsloom.llm.staging import run_stages
from newsloom.sources.scratch import materialize
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    replace_words,
    read_column_by_key,
    generate_text,
)
from tests.support import arrow_table, data_dir, stop_before_finishing, collect_tuples

BENCHMARK_ITEM = generate_text(999, 30)
CLEAN_TEXTS = {n: generate_text(n, 150) + "." for n in range(60)} | {
    60: None,
    61: generate_text(61, 50_000) + ".",
}
LOW_QUALITY_TEXTS = {
    n: "$$$ ".join(generate_text(n, 150).upper().split()) for n in range(100, 130)
}
DUPLICATE_AND_CONTAMINATED_TEXTS = {
    200: CLEAN_TEXTS[1],
    201: replace_words(CLEAN_TEXTS[2], [70]),
    202: f"{generate_text(202, 70)} {BENCHMARK_ITEM} {generate_text(203, 70)}.",
}


def write_tables(folder, **rows_by_table):
    for table in ("documents", "labels", "benchmark"):
        pq.write_table(
            arrow_table(TABLE_SCHEMAS[table], rows_by_table.get(table, [])),
            folder / f"{table}.parquet",
        )
    return str(folder)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rows = [
        (doc_id, text, "en", None, len(text or ""))
        for doc_id, text in (
            CLEAN_TEXTS | LOW_QUALITY_TEXTS | DUPLICATE_AND_CONTAMINATED_TEXTS
        ).items()
    ]
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        documents=[
            *rows,
            rows[3],
            (None, generate_text(300, 150) + ".", None, None, None),
        ],
        labels=[(n, int(n in CLEAN_TEXTS), 0) for n in [*range(40), *range(100, 120)]],
        benchmark=[(1, BENCHMARK_ITEM)],
    )


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, folder):
    docs = load(spark, folder, "documents").withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("clash"))
    )
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs, folder)).frame
        assert filtered_df.columns == docs.columns
        dropped_ids.append(
            [
                doc_id
                for (doc_id,) in collect_tuples(
                    docs.exceptAll(filtered_df).select("doc_id", "text"), "doc_id"
                )
            ]
        )
        docs = filtered_df
    assert dropped_ids == [list(LOW_QUALITY_TEXTS), [None, 3, 200], [201], [202]]
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert collect_tuples(encoded_df, "doc_id", "round_trip") == [
        (doc_id, True) for doc_id in CLEAN_TEXTS
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        collect_tuples(corpus_pipeline.run_pipeline(spark, write_tables(tmp_path)))
        == []
    )


def test_removes_duplicates_and_benchmark_contamination_but_retains_most_documents(
    spark,
):
    texts = read_column_by_key("documents", size="sf0.001")
    encoded = collect_tuples(
        corpus_pipeline.run_pipeline(spark, data_dir("sf0.001")), "doc_id", "round_trip"
    )
    retained_texts = [texts[doc_id] for doc_id, round_trip in encoded if round_trip]
    assert (
        len(encoded)
        == len({"".join(text.split()) for text in retained_texts})
        > 0.6 * len(texts)
    )
    benchmark_items = read_column_by_key(
        "benchmark", "item_id", size="sf0.001"
    ).values()
    assert any(item in text for item in benchmark_items for text in texts.values())
    assert not any(item in text for item in benchmark_items for text in retained_texts)


def test_interrupted_run_resumes_from_last_checkpoint_and_deletes_earlier_checkpoints(
    spark, tmp_path
):
    calls = []

    def make_add_stage(increment):
        return f"plus{increment}", lambda spark, df, folder: calls.append(
            increment
        ) or df.selectExpr(f"id + {increment} AS id")

    stages = [
        make_add_stage(1),
        make_add_stage(10),
        make_add_stage(100),
        make_add_stage(1000),
    ]
    with stop_before_finishing("plus100"):
        run_stages(spark.range(1), stages, "", str(tmp_path))
    for _ in range(2):
        assert collect_tuples(
            run_stages(spark.range(1), stages, "", str(tmp_path))
        ) == [(1111,)]
    assert calls == [1, 10, 100, 100, 1000]
    assert not list(tmp_path.glob("plus1/**/*.parquet"))
