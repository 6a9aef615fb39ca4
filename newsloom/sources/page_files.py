"""Read and write pages as a folder of `<page_id>.html` files, the format that fetchers and browsers save."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession

from newsloom.sources import blobs, files
from newsloom.sources.batches import publish


def save_pages(pages_df: DataFrame, path: str) -> str:
    """Write one UTF-8 file per non-empty page from the executors, and return the new folder."""
    spark = pages_df.sparkSession
    with publish(spark, path) as folder:
        folder_uri = files.make_folder(spark, folder)

        def write_partition(rows: Iterator[Row]) -> None:
            for page_id, html in rows:
                with blobs.create_file(f"{folder_uri}/{page_id}.html") as stream:
                    stream.write(html.encode())

        pages_df.where("html != ''").select("page_id", "html").foreachPartition(
            write_partition
        )
    return folder


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read each HTML file in a folder as one row with page_id, html and n_bytes."""
    files_df = spark.read.format("binaryFile").load(folder, pathGlobFilter="*.html")
    return files_df.selectExpr(
        "try_cast(regexp_extract(path, '([^/]*)[.]html$', 1) AS bigint) AS page_id",
        "make_valid_utf8(string(content)) AS html",
        "length AS n_bytes",
    )
