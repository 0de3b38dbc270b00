"""Read and write WARC web archives (ISO 28500) as DataFrames of records.

Records follow `RECORD_SCHEMA`. The content block consists of `http_head` (null unless the block is
an HTTP message) followed by `payload`. Header fields without a dedicated column are stored as
lines in `other_fields`.
"""

import io
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

from adclick.llm.task_files import read_exactly, read_files, write_files
from adclick.llm.tasks import Batches, text_slices

# Maps each dedicated column to its standard WARC header field name.
_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
_CONCURRENT_TO = "WARC-Concurrent-To"
_COLUMNS = {name.lower(): column for column, name in _FIELDS.items()}

RECORD_SCHEMA = StructType(
    [StructField(column, StringType()) for column in _FIELDS]
    + [
        StructField(column, ArrayType(StringType()))
        for column in ("concurrent_to", "other_fields")
    ]
    + [StructField(column, BinaryType()) for column in ("http_head", "payload")]
)

_CONTROL_CHARACTER = re.compile(r"[\x00-\x1f\x7f]")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_BYTES_PER_BATCH = 4 * 2**20
_RECORDS_PER_BATCH = 4096


def write_records(
    records: DataFrame,
    folder: str,
    max_file_bytes: int = 256 * 2**20,
    gzip_level: int = 3,
) -> None:
    """Write all rows, including duplicates, to `*.warc.gz` files in a new folder without a shuffle.

    Each record is a separate gzip member. Null or missing columns are omitted from the header, a
    null payload is written as empty, and extra columns are ignored. Control characters in header
    values are percent-encoded to prevent header injection. Empty input produces a folder with no
    files.
    """

    def encode(batches: Batches) -> Iterator[tuple[bytes, int]]:
        for batch in batches:
            for chunk in text_slices(batch["payload"]):
                for record in batch[chunk].to_pylist():
                    yield zlib.compress(
                        _serialize_record(record), gzip_level, _GZIP_WINDOW
                    ), 1

    payload = coalesce(col("payload").cast("binary"), lit(b"")).alias("payload")
    header_cols = [name for name in RECORD_SCHEMA.names[:-1] if name in records.columns]
    write_files(
        records.select(*header_cols, payload),
        encode,
        folder,
        ".warc.gz",
        max_file_bytes,
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped WARC archives at a file, folder or glob path.

    Each file is streamed by one task in batches of a few megabytes. A corrupt file raises an error
    that includes its name.
    """
    schema = to_arrow_schema(RECORD_SCHEMA)

    def decode(_: str, stream: io.BufferedReader) -> Batches:
        if stream.peek(2).startswith(_GZIP_MAGIC):
            stream = io.BufferedReader(pa.CompressedInputStream(stream, "gzip"), 2**20)
        records, n_bytes = [], 0
        while record := _read_next_record(stream):
            records.append(record)
            n_bytes += len(record["payload"])
            if n_bytes >= _BYTES_PER_BATCH or len(records) >= _RECORDS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(records, schema)
                records, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    return read_files(spark, [path], decode, RECORD_SCHEMA.toDDL())


def _serialize_record(record: dict) -> bytes:
    block = (record.get("http_head") or b"") + record["payload"]
    lines = [
        f"{name}: {record[column]}"
        for column, name in _FIELDS.items()
        if record.get(column)
    ]
    lines += [
        f"{_CONCURRENT_TO}: {record_id}"
        for record_id in record.get("concurrent_to") or ()
        if record_id
    ]
    lines += filter(None, record.get("other_fields") or ())
    if _CONTROL_CHARACTER.search("".join(lines)):
        lines = [
            _CONTROL_CHARACTER.sub(lambda match: quote(match[0]), line)
            for line in lines
        ]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"%b\r\n\r\n%b\r\n\r\n" % (header.encode(), block)


def _read_next_record(stream: io.BufferedReader) -> dict | None:
    while (version := stream.readline(64)).isspace():
        pass
    if not version:
        return None
    if not version.startswith(b"WARC/"):
        raise ValueError(f"a record begins with {version!r}")

    record = {"concurrent_to": [], "other_fields": []}
    content_length = ""
    for line in _read_header_lines(stream):
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        if name in _COLUMNS:
            record[_COLUMNS[name]] = value
        elif name == _CONCURRENT_TO.lower():
            record["concurrent_to"].append(value)
        elif name == "content-length":
            content_length = value
        else:
            record["other_fields"].append(line)
    if not content_length.isdecimal():
        raise ValueError("a record has no readable Content-Length")

    block = read_exactly(stream, int(content_length))
    payload_offset = 0
    if record.get("content_type", "").lower().startswith("application/http"):
        blank_line = _BLANK_LINE.search(block)
        payload_offset = blank_line.end() if blank_line else len(block)
        record["http_head"] = block[:payload_offset]
    record["payload"] = block[payload_offset:]
    return record


def _read_header_lines(stream: io.BufferedReader) -> list[str]:
    """Read header fields up to the next blank line, unfolding indented continuation lines."""
    lines = []
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if lines and line[0] in " \t":
            lines[-1] += " " + line.lstrip(" \t")
        else:
            lines.append(line)
    return lines
