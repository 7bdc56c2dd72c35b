"""Read and write binary files on shared storage directly from Spark tasks."""

from collections.abc import Iterator
from contextlib import contextmanager
from io import BufferedReader
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from quotelake.sources.files import Folder

BUFFER_BYTES = 1 << 20


def create_output_dir(spark: SparkSession, location: str) -> str:
    """Return the output directory's full URL. Raises if it is non-empty; never deletes data."""
    folder = Folder.at(spark, location)
    if folder.names():
        raise FileExistsError(f"{folder.url} is not empty")
    return folder.url


def part_file_name(extension: str) -> str:
    """Return the current task's part file name, which is stable across task attempts."""
    return f"part-{TaskContext.get().partitionId():07d}.{extension}"


@contextmanager
def create_file(url: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success.

    Readers never see a partial file, and a retried task replaces its output atomically.
    """
    filesystem, path = _resolve_filesystem(url)
    folder, _, name = path.rpartition("/")
    tmp_path = f"{folder}/.{name}.{uuid4().hex}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(
        tmp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(tmp_path, path)


def open_file(url: str, buffer_bytes: int = BUFFER_BYTES) -> BufferedReader:
    """Open a file for buffered random-access reads."""
    filesystem, path = _resolve_filesystem(url)
    return BufferedReader(filesystem.open_input_file(path), buffer_bytes)


def _resolve_filesystem(url: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop-style (not percent-encoded) URL."""
    scheme, _, rest = url.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )
