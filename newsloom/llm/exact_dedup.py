"""Exact deduplication against a persistent index of text digests.

Two texts are duplicates if they are identical after removing all ASCII whitespace. Only the new batch's
digests are shuffled, never the index: it is a table bucketed and sorted by digest, so each batch is
repartitioned to match its buckets and combined with it in a sort-merge join.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, lit, replace, sha2, unhex

from newsloom.functions.common import sql_string
from newsloom.llm.inputs import prepare_texts
from newsloom.llm.words import WHITESPACE
from newsloom.operators.joins import salted_join, shuffle_partitions
from newsloom.sources import files
from newsloom.sources.scratch import materialize

_BUCKETS_MARKER = "buckets-"


def text_digest(text: Column) -> Column:
    """Compute the 32-byte SHA-256 digest of a text with its whitespace removed."""
    for character in WHITESPACE:
        text = replace(text, lit(character))
    return unhex(sha2(text, 256))


@dataclass(frozen=True)
class DigestIndex:
    """Maps the `digest` of every text seen so far to the `keep_id` of its canonical document.

    The index is stored in its own directory and persists across sessions. It supports one writer at a time,
    and IDs must be unique across batches. While open, it is registered in the catalog as an external table.
    Exiting a `with` block drops the catalog entry without affecting its files or DataFrames that read them.
    """

    spark: SparkSession
    table: str
    buckets: int

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, buckets: int | None = None
    ) -> DigestIndex:
        """Open the index at `path`, creating it if it does not exist.

        A new index has `buckets` buckets, by default one per shuffle partition. Size it for the expected
        corpus, at roughly ten million texts per bucket. An existing index keeps its bucket count; to
        change it, `absorb` the index into a new one.
        """
        index_dir = files.make_folder(spark, path)
        markers = [
            name
            for name in files.list_names(spark, index_dir)
            if name.startswith(_BUCKETS_MARKER)
        ]
        if markers:
            buckets = int(markers[0].removeprefix(_BUCKETS_MARKER))
        else:
            buckets = buckets or shuffle_partitions(spark)
            files.write_marker(spark, f"{index_dir}/{_BUCKETS_MARKER}{buckets}")
        table = f"digest_index_{hashlib.sha256(index_dir.encode()).hexdigest()[:16]}_{buckets}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} (digest binary, keep_id bigint) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS "
            f"LOCATION {sql_string(files.make_folder(spark, f'{index_dir}/digests'))}"
        )
        return cls(spark, table, buckets)

    def __enter__(self) -> DigestIndex:
        return self

    def __exit__(self, *_: object) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")

    def entries(self) -> DataFrame:
        """Refresh the index table and return its current entries."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return rows whose `digest` is not in the index, partitioned by bucket. Input digests must be unique."""
        return df.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest", "left_anti"
        )

    def absorb(self, other: DigestIndex) -> None:
        """Merge in the entries of another index without modifying it. On conflict, this index's entry is kept.

        Every batch adds a file to each bucket. Absorbing an old index into a new one compacts it to a single
        sorted file per bucket, and can increase the bucket count. Safe to retry after a failure.
        """
        self.unseen(other.entries()).write.insertInto(self.table)

    def add(self, docs: DataFrame) -> DataFrame:
        """Append a batch's new texts to the index and return whether each document is kept.

        A text already in the index keeps its canonical document. Among new duplicates, the one with the most
        code points is kept, with ties broken by lowest ID. All blank and null texts count as duplicates.
        This is idempotent: adding a batch again, even after a failure, appends nothing twice and returns
        the same result.

        Returns doc_id, keep_id, group_size (the number of equal texts in this batch), kept and text_sha256.
        Rows with a null ID are dropped, and rows with the same ID count as one document.
        """
        text = col("text")
        digests = prepare_texts(docs).select(
            "doc_id", text_digest(text).alias("digest"), length(text).alias("length")
        )
        digests = materialize(digests).frame
        digest_groups = digests.groupBy("digest").agg(
            expr("min(struct(-length, doc_id)).doc_id AS keep_id"),
            expr("count(*) AS count"),
        )
        digest_groups = materialize(digest_groups).frame
        self.unseen(digest_groups.select("digest", "keep_id")).write.insertInto(
            self.table
        )

        canonical_ids = digest_groups.drop("keep_id").join(
            self.entries().hint("merge"), "digest"
        )
        return salted_join(
            digests, canonical_ids, "digest", counts=digest_groups, spread_by="doc_id"
        ).selectExpr(
            "doc_id",
            "keep_id",
            "count AS group_size",
            "doc_id = keep_id AS kept",
            "lower(hex(digest)) AS text_sha256",
        )
