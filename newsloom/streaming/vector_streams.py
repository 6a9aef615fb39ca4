"""Streaming ingestion of word vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsloom.sources.batches import BatchTable
from newsloom.sources.word_index import WordIndex
from newsloom.streaming.base import StreamJob


class WordIndexStream(StreamJob):
    """Add incoming word vectors to a persistent index, deduplicated by word."""

    name = "word_index"
    inputs = ("imported_vectors",)

    def __init__(self, spark: SparkSession, folder: str, index_path: str) -> None:
        super().__init__(spark, folder)
        self.index = WordIndex(spark, index_path)

    def prepare(self, vectors_df: DataFrame) -> DataFrame:
        return vectors_df

    def process(self, batch_df: DataFrame, tag: str) -> None:
        self.index.add(batch_df)

    def written_tables(self) -> list[BatchTable]:
        return [self.index]
