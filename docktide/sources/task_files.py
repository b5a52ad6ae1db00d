"""Executor-side file I/O on shared storage, for formats that have no Spark writer or streaming reader."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from docktide.storage import glob_paths, qualified_path


def require_empty_output_dir(spark: SparkSession, output_dir: str) -> str:
    """Return the directory's qualified path. Raises ``FileExistsError`` if it is not empty, to avoid mixing runs."""
    if glob_paths(spark, f"{output_dir}/*"):
        raise FileExistsError(f"Will not write into {output_dir}: it is not empty")
    return qualified_path(spark, output_dir)


@contextmanager
def create_file(address: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``address`` on success.

    A failed task therefore never exposes a partial file to readers, and its retry overwrites any completed files.
    """
    file_system, path = _resolve_filesystem(address)
    parent_dir = path.rpartition("/")[0]
    file_system.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def open_file(address: str) -> pa.NativeFile:
    file_system, path = _resolve_filesystem(address)
    return file_system.open_input_file(path)


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path to an Arrow file system and path, percent-encoding it and mapping s3a/s3n to s3."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", address), safe=":/@"))
