"""Turn raw documents into training tokens: filter by quality, deduplicate, decontaminate, tokenize.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing the `documents`,
`labels` and `benchmark` tables. All but the last return the retained rows with their columns
unchanged. Null text is treated as empty, and empty input produces empty output. The stages that
compare documents drop rows with a null id and keep one row per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsloom.llm.decontamination import find_leaks
from newsloom.llm.exact_dedup import DigestIndex
from newsloom.llm.inputs import load, exclude_ids
from newsloom.llm.jaccard_join import cluster_near_duplicates
from newsloom.llm.pieces import SentencePiece
from newsloom.llm.queries import (
    SENTENCEPIECE_MODEL,
    resolve_tokenizer_path,
    train_quality_model,
)
from newsloom.llm.staging import prepare_input, run_stages
from newsloom.sources.scratch import scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the co-trained classifier labels as low quality or toxic."""
    docs = prepare_input(docs)
    return train_quality_model(spark, docs, sf_dir).keep(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents ignoring whitespace, keeping the longest and breaking ties by lowest id."""
    with DigestIndex.open(spark, scratch_path(spark, "digests")) as index:
        return exclude_ids(docs, index.add(docs).where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return exclude_ids(
        docs,
        cluster_near_duplicates(prepare_input(docs), count_links=False).where(
            "NOT kept"
        ),
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or paraphrased."""
    return exclude_ids(
        docs, find_leaks(prepare_input(docs), load(spark, sf_dir, "benchmark"))
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece, returning doc_id, ids, n_tokens and round_trip (whether ids decode to the text)."""
    return SentencePiece.from_file(
        spark, resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    ).tokenize(prepare_input(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run all stages on `documents`, writing each result to Parquet and reading it back.

    If `output` is set, the final result persists after the application exits, and an interrupted run
    resumes after its last completed stage. Otherwise, the shared scratch directory is used.
    """
    return run_stages(
        load(spark, sf_dir, "documents"),
        STAGES,
        sf_dir,
        output or scratch_path(spark, "pipeline"),
    )
