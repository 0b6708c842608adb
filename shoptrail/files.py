"""File utilities for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    # Fetch the listing as one string: a JVM call per entry is slow for a long-running stream's directories.
    listing = (
        _get_java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\n")
    )
    return sorted(path.rpartition("/")[2] for path in listing.splitlines())


def folder_depth(spark: SparkSession, path: str) -> int:
    """Return a directory's depth from the root. For a file or glob, use the nearest non-glob parent directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    folder = fs.makeQualified(hadoop_path)
    while re.search(r"[*?\[{]", folder.toUri().getPath()) or fs.isFile(folder):
        folder = folder.getParent()
    return folder.depth()


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files under a directory, recursively."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write text to a new UTF-8 file. Fails if the file already exists."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to a new file. Fails if the file already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_app_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a unique temporary directory under ``parent`` that is deleted when the application exits."""
    folder = _create_unique_folder(spark, parent)
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def new_block_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique temporary directory under ``parent`` that is deleted when the ``with`` block exits."""
    folder = _create_unique_folder(spark, parent)
    try:
        yield folder
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, folder)
        fs.delete(hadoop_path, True)


def _create_unique_folder(spark: SparkSession, parent: str) -> str:
    folder = f"{parent.rstrip('/')}/shoptrail-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    return folder


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)
