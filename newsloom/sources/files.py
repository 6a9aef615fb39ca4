"""File and directory operations on any Hadoop file system available to the Spark session."""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List a directory's entries by name, skipping those Spark treats as hidden. Return [] if it is missing."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # A Py4J call per entry would be slow, so fetch the listing from the JVM as one `{uri,uri}` string.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    names = re.findall(r"/([^/]+)(?:,[\w+.-]+:(?=/)|}$)", listing)
    return sorted(name for name in names if not name.startswith(("_", ".")))


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under `path`."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def count_row_groups(spark: SparkSession, file: str) -> int:
    """Count the row groups of a Parquet file, which are the smallest splits that a task can read."""
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    return (
        reader.readFooter(
            spark._jsc.hadoopConfiguration(), resolve_path(spark, file)[1]
        )
        .getBlocks()
        .size()
    )


def address(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, including the scheme."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create a directory and any missing parents, and return its fully qualified URI."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {folder}")
    return address(spark, folder)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to `target`, which must not exist yet."""
    fs, source_path = resolve_path(spark, source)
    if not fs.rename(source_path, resolve_path(spark, target)[1]):
        raise OSError(f"cannot move {source} to {target}")


def write_marker(spark: SparkSession, path: str) -> None:
    """Atomically create a marker file containing its own name. Safe with concurrent writers."""
    folder, _, name = path.rpartition("/")
    (fs, temp_path), (_, marker_path) = resolve_path(
        spark, f"{folder}/_{uuid4().hex}"
    ), resolve_path(spark, path)
    stream = fs.create(temp_path, False)
    stream.write(name.encode())
    stream.close()
    if not fs.rename(temp_path, marker_path):
        fs.delete(temp_path, False)
        if not fs.exists(marker_path):
            raise OSError(f"cannot create {path}")


def claim(spark: SparkSession, slot: str, name: str) -> str:
    """Atomically store `name` in `slot` if it is unclaimed (put-if-absent), and return the stored name.

    A temporary directory containing the name is renamed to the slot. Only the first rename takes effect;
    a later one fails or leaves its directory hidden inside the slot. This requires atomic directory
    renames, as provided by POSIX file systems, HDFS and hierarchical object stores.
    """
    temp_dir = f"{slot}-{uuid4().hex}"
    fs, temp_path = resolve_path(spark, temp_dir)
    fs.create(resolve_path(spark, f"{temp_dir}/{name}")[1], False).close()
    if not fs.rename(temp_path, resolve_path(spark, slot)[1]):
        fs.delete(temp_path, True)
    claims = list_names(spark, slot)
    if len(claims) != 1:
        raise OSError(
            f"{slot} holds {len(claims)} claims; its file system may not rename folders atomically"
        )
    return claims[0]
