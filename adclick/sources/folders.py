"""File and folder operations on any Hadoop-compatible file system, via Spark's Hadoop client."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

_COMPLETION_MARKER = "_COMPLETE"


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with its scheme and authority, so it resolves identically in every process."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def estimate_file_bytes(table: DataFrame) -> int:
    """Estimate a table's input size as file count times the first file's size, without reading data."""
    files = table.inputFiles()
    if not files:
        return 0
    fs, hadoop_path = _get_filesystem_and_path(table.sparkSession, unquote(min(files)))
    return len(files) * fs.getFileStatus(hadoop_path).getLen()


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Raise `FileExistsError` if any output path already exists, to prevent overwriting it."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"output folder already exists: {path}")


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return sorted glob matches relative to `folder`, or an empty list if the folder is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{folder}/{pattern}")
    depth = pattern.count("/") + 1
    matches = (
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )
    return sorted("/".join(path.split("/")[-depth:]) for path in matches)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder. Fails if the target exists."""
    require_absent(spark, target)
    fs, hadoop_path = _get_filesystem_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder under `parent` and delete it on exit."""
    temp_folder = f"{parent}/temporary-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_folder)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_folder
    finally:
        fs.delete(hadoop_path, True)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file. Fails if it exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(
            _get_jvm_class(spark, "org.apache.commons.io.IOUtils").toByteArray(stream)
        )
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON file. Fails if it exists."""
    write_bytes(spark, path, json.dumps(content).encode())


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a small JSON file."""
    return json.loads(read_bytes(spark, path))


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Mark a folder as fully written. The marker is a single empty file, so it appears atomically."""
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{folder}/{_COMPLETION_MARKER}")
    fs.create(hadoop_path, False).close()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the completion marker written by `mark_complete`."""
    return exists(spark, f"{folder}/{_COMPLETION_MARKER}")


def list_complete_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the immediate subfolders that have a completion marker."""
    return [
        path.split("/")[0] for path in find(spark, folder, f"*/{_COMPLETION_MARKER}")
    ]
