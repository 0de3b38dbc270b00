"""Streaming binary file I/O from Spark tasks, in a folder shared by all executors."""

import io
import uuid
from collections.abc import Callable, Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from adclick.llm.tasks import Batches, map_batches
from adclick.sources import folders


def write_files(
    df: DataFrame,
    encode: Callable[[Batches], Iterator[tuple[bytes, int]]],
    folder: str,
    suffix: str,
    max_bytes: int,
) -> dict[str, int]:
    """Encode each partition and write the resulting chunks to files in a new folder.

    `encode` yields (bytes, count) chunks. Returns each file's name and total count, in partition
    order. Files roll over after the chunk that reaches `max_bytes`. Each task attempt writes to
    unique staging paths, and only files from attempts that Spark accepted are committed.
    """
    spark = df.sparkSession
    folder = folders.qualify_path(spark, folder)
    folders.require_absent(spark, folder)

    def write_partition(batches: Batches) -> Batches:
        chunks, file_idx = encode(batches), 0
        while chunk := next(chunks, None):
            attempt_id, total = uuid.uuid4().hex, 0
            file_system, path = _resolve_filesystem(f"{staging}/{attempt_id}")
            with file_system.open_output_stream(path, compression=None) as stream:
                while chunk:
                    stream.write(chunk[0])
                    total += chunk[1]
                    chunk = next(chunks, None) if stream.tell() < max_bytes else None
            name = f"part-{TaskContext.get().partitionId():07d}-{file_idx:05d}{suffix}"
            yield pa.record_batch(
                {"name": [name], "attempt": [attempt_id], "total": [total]}
            )
            file_idx += 1

    with folders.temporary_folder(spark, folder) as staging:
        manifest = map_batches(
            df, write_partition, "name STRING, attempt STRING, total BIGINT"
        )
        files = sorted(manifest.collect())
        for name, attempt_id, _ in files:
            folders.rename(spark, f"{staging}/{attempt_id}", f"{folder}/{name}")
    return {name: total for name, _, total in files}


def read_files(
    spark: SparkSession,
    paths: Sequence[str],
    decode: Callable[[str, io.BufferedReader], Batches],
    ddl: str,
) -> DataFrame:
    """Read files with `decode(path, stream)`. Spark lists the files and assigns them to tasks."""

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for path in batch["path"].to_pylist():
                file_system, fs_path = _resolve_filesystem(path)
                with file_system.open_input_stream(fs_path, compression=None) as stream:
                    try:
                        yield from decode(path, io.BufferedReader(stream, 2**20))
                    except (EOFError, OSError, ValueError) as error:
                        raise ValueError(f"cannot read {path}: {error}") from error

    paths_df = spark.read.format("binaryFile").load(list(paths)).select("path")
    return map_batches(paths_df, read_partition, ddl)


def read_exactly(stream: io.BufferedReader, n_bytes: int) -> bytes:
    """Read exactly `n_bytes` from the stream, raising EOFError if it is truncated."""
    content = stream.read(n_bytes)
    if len(content) != n_bytes:
        raise EOFError("the file is cut short")
    return content


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow filesystem and a path within it."""
    scheme, _, rest = path.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
