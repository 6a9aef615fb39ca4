"""Plain-text corpus export: all article bodies concatenated in id order, with no separator.

Concatenating the files in name order gives the corpus. Files are split at article boundaries by size
alone, so a line may span any number of files. If no body has a line break, the corpus is one line.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from newsloom.functions.common import evaluate_once
from newsloom.operators.joins import lookup_join, shuffle_partitions
from newsloom.sources import blobs, files
from newsloom.sources.batches import publish, get_published_path
from newsloom.sources.scratch import materialize

# Roll over to a new file after the article that reaches this size. Each file is read in full by one task.
TARGET_FILE_BYTES = 32 << 20

_LINE_END_REGEX = r"r'\r\n|[\r\n]'"
_CONCAT_FRAGMENTS_SQL = (
    "array_join(sort_array(collect_list(struct(file_no, text))).text, '') AS text"
)


def export_corpus(news_df: DataFrame, path: str, n_files: int | None = None) -> None:
    """Write the corpus as UTF-8 text from `n_files` id-range partitions, replacing the previous export."""
    spark = news_df.sparkSession
    bodies_df = news_df.where("text != ''").selectExpr(
        "news_id", "binary(text) AS body"
    )
    sorted_df = bodies_df.repartitionByRange(
        n_files or shuffle_partitions(spark), "news_id"
    ).sortWithinPartitions("news_id")
    with publish(spark, path) as folder:
        folder_uri = files.make_folder(spark, folder)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            bodies = (
                body
                for batch in batches
                for body in batch["body"].to_numpy(zero_copy_only=False)
            )
            for file_index, first_body in enumerate(bodies):
                file_name = (
                    f"part-{TaskContext.get().partitionId():07d}-{file_index:05d}.txt"
                )
                bytes_written = 0
                with blobs.create_file(f"{folder_uri}/{file_name}") as file:
                    for body in chain([first_body], bodies):
                        bytes_written += file.write(body)
                        if bytes_written >= TARGET_FILE_BYTES:
                            break
                yield pa.record_batch({"size": [bytes_written]})

        sorted_df.mapInArrow(write_partition, "size bigint").write.format("noop").mode(
            "append"
        ).save()


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest export published under `path` as rows of `line_no` and `text`."""
    return CorpusLines.of(spark, get_published_path(spark, path)).whole()


@dataclass(frozen=True)
class CorpusLines:
    """The `count` lines of a corpus, numbered from 0 and represented as per-file `fragments`.

    A line ends at LF, CR or CRLF. Only a file's first and last fragment can belong to a longer line.
    """

    fragments: DataFrame
    count: int

    @classmethod
    def of(cls, spark: SparkSession, folder: str) -> CorpusLines:
        """Read text files in name order. The unpartitioned windows that number lines process one row per file."""
        contents_df = spark.read.load(folder, "binaryFile").selectExpr(
            "path", "string(content) AS content"
        )
        preceding_window = (
            "OVER (ORDER BY path ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        )
        file_stats_df = (
            contents_df.selectExpr(
                "path",
                f"regexp_count(content, {_LINE_END_REGEX}) AS line_ends",
                r"content RLIKE r'\S\s' AS ends_a_word",
                r"startswith(content, '\n') AS first_is_lf",
                r"endswith(content, '\r') AS last_is_cr",
                r"endswith(content, '\n') AS last_is_lf",
            )
            .selectExpr(
                "*",
                "row_number() OVER (ORDER BY path) AS file_no",
                "int(first_is_lf AND lag(last_is_cr, 1, false) OVER (ORDER BY path)) AS skip",
            )
            .selectExpr(
                "*",
                f"coalesce(sum(line_ends - skip) {preceding_window}, 0) AS first_line",
                f"coalesce(max(if(ends_a_word OR line_ends > skip, file_no, NULL)) {preceding_window}, 0) AS word_began_in",
            )
        )
        unterminated_line_sql = "max_by(int(NOT (last_is_cr OR last_is_lf)), file_no)"
        file_stats_df = materialize(
            file_stats_df,
            lines=f"coalesce(sum(line_ends - skip) + {unterminated_line_sql}, 0)",
        )
        line_count = file_stats_df.totals["lines"]
        fragments_df = lookup_join(contents_df, file_stats_df, "path").selectExpr(
            "*", f"posexplode(split(content, {_LINE_END_REGEX})) AS (place, text)"
        )
        fragments_df = fragments_df.where("place >= skip").selectExpr(
            "first_line + place - skip AS line_no",
            "text",
            "file_no",
            "word_began_in",
            "place = skip AS is_first",
            "place = line_ends AS is_last",
        )
        return cls(fragments_df.where(col("line_no") < line_count), line_count)

    def whole(self) -> DataFrame:
        """Return one row of `line_no` and `text` per line. Use `pieces` if a line may be too long for one row."""
        return self._inner().union(
            self._edges().groupBy("line_no").agg(expr(_CONCAT_FRAGMENTS_SQL))
        )

    def pieces(self) -> tuple[DataFrame, DataFrame]:
        """Return the interior lines of each file, and the remaining lines split into pieces at word boundaries.

        Splitting on the whitespace character after a word preserves tokenization. Fragments are split
        this way next to each file boundary, and the parts on both sides of the boundary are concatenated.
        """
        head_split_sql = (
            r"if(is_first, split(text, r'(?<=\S)\s', 2), array(NULL, text))"
        )
        tail_split_sql = r"if(is_last, split(reverse(parts[1]), r'\s(?=\S)', 2), array(NULL, reverse(parts[1])))"
        split_df = self._edges().select(
            "*", evaluate_once(parts=expr(f"{head_split_sql} || array(NULL)"))
        )
        split_df = split_df.select(
            "*", evaluate_once(backwards=expr(f"{tail_split_sql} || array(NULL)"))
        )
        # Number the pieces so that a file's tail is grouped with the heads of the files its last word spans.
        pieces_df = split_df.selectExpr(
            "line_no",
            "file_no",
            "NOT is_first OR file_no = 1 AS opens_line",
            """stack(3, 2 * word_began_in + 1, parts[0], 2 * file_no, reverse(backwards[1]),
                        2 * file_no + 1, reverse(backwards[0])) AS (piece, text)""",
            "text = '' AS is_empty",
        )
        # An empty piece would be tokenized as an empty word, which is only correct for an empty line.
        pieces_df = pieces_df.where(
            "text != '' OR (text = '' AND is_empty AND opens_line)"
        )
        return self._inner(), pieces_df.groupBy("line_no", "piece").agg(
            expr(_CONCAT_FRAGMENTS_SQL)
        ).drop("piece")

    def _inner(self) -> DataFrame:
        return self.fragments.where("NOT (is_first OR is_last)").select(
            "line_no", "text"
        )

    def _edges(self) -> DataFrame:
        return self.fragments.where("is_first OR is_last")
