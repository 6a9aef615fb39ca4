"""Binary file I/O for Spark tasks on shared cluster storage.

Uses Arrow file systems, so a path can be local (a shared mount) or on HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from newsloom.sources import files


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create an output directory and return its fully qualified URI. Raise `FileExistsError` if it is not empty."""
    if files.list_names(spark, path):
        raise FileExistsError(f"{path} is not empty")
    return files.make_folder(spark, path)


def open_file(address: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_uri(address)
    return filesystem.open_input_file(path)


def read_file(address: str) -> bytes:
    """Read a small file fully into memory."""
    with open_file(address) as stream:
        return stream.read()


@contextmanager
def create_file(address: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a hidden temporary file, and rename it to `address` on success.

    A failed attempt leaves nothing visible to readers, and a retry overwrites the entire file.
    """
    filesystem, path = _resolve_uri(address)
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _resolve_uri(address: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI, which is not percent-encoded, to an Arrow file system and path."""
    if address.startswith("file:") or "://" not in address:
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", address)
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", address), safe=":/@"))
