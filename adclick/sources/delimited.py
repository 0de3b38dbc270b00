"""Read and write CSV and TSV files: raw logs, lookups, and the outputs of the text stages.

Values containing a separator or a quote are quoted, with backslash escapes, and whitespace is never
trimmed. Line breaks and byte order marks are written as visible two-character escape sequences.
This keeps every row on one line, so files of any size can be split across tasks and text
round-trips unchanged. Empty strings are read as null.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, lit, split, when
from pyspark.sql.types import StructType

from adclick.functions.fields import is_non_blank, named_fields
from adclick.functions.literals import sql_name, sql_string_literal
from adclick.schema import (
    FILLER_FIELDS,
    LOG_FIELDS,
    LOOKUP_FIELDS,
    TOKEN_FIELDS,
    UNLABELLED_FIELDS,
    raw_schema,
)

COMMA = ","
TAB = "\t"

_CSV_OPTIONS = {
    "quote": '"',
    "escape": "\\",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_ESCAPE_MARKER = "\N{SYMBOL FOR ESCAPE}"
_ESCAPES = {
    _ESCAPE_MARKER: f"{_ESCAPE_MARKER}e",
    "\n": f"{_ESCAPE_MARKER}n",
    "\r": f"{_ESCAPE_MARKER}r",
    "\ufeff": f"{_ESCAPE_MARKER}b",
}
# Unescapes to an empty string. Prevents a whitespace-only row from being skipped as a blank line.
_EMPTY_PLACEHOLDER = f"{_ESCAPE_MARKER}-"
_OUTPUT_FILE_GLOB = "*.{csv,csv.gz}"
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 250_000,
}


def output_file_pattern(folder: str) -> str:
    """Return the glob pattern for the files that `write_delimited` writes to a folder."""
    return f"{folder}/{_OUTPUT_FILE_GLOB}"


def write_delimited(
    table: DataFrame,
    folder: str,
    separator: str,
    header: bool = True,
    compact: bool = False,
) -> None:
    """Write `*.csv` files into a new folder. Fails if the folder exists.

    `compact` writes `*.csv.gz` instead. Gzip is not splittable, so rows per file are capped.
    """
    escaped = table.withColumns(
        {name: _escape_column(name) for name in _get_string_columns(table)}
    )
    name = table.columns[0]
    first_value = coalesce(col(sql_name(name)).cast("string"), lit(""))
    is_blank = (F.ascii(first_value) <= ord(" ")) & first_value.rlike(
        r"^[\x00-\x20]+\z"
    )
    guarded_value = when(
        is_blank, concat(lit(_EMPTY_PLACEHOLDER), first_value)
    ).otherwise(first_value)
    writer = escaped.withColumn(name, guarded_value).write.options(
        **_CSV_OPTIONS, lineSep="\n"
    )
    if compact:
        writer = writer.options(**_GZIP_OPTIONS)
    writer.csv(folder, mode="errorifexists", sep=separator, header=header)


def read_delimited(
    spark: SparkSession,
    pattern: str,
    schema: StructType | None,
    separator: str,
    header: bool = True,
    multiline: bool = False,
) -> DataFrame:
    """Read delimited files matching a path or glob pattern, with LF or CRLF line endings.

    Without a schema, column names come from the header and all columns are strings. Every header
    must match the schema, and a truncated row or unparseable value fails the job. `multiline` is
    for external files with line breaks inside quotes; each such file is read by a single task.
    """
    # Disable column pruning, which would let truncated rows go undetected.
    strict_options = {
        "mode": "FAILFAST",
        "columnPruning": False,
        "enforceSchema": not header,
    }
    options = {"header": header, "multiLine": multiline, **strict_options}
    return _read_csv(spark, pattern, schema, separator, **options)


def read_raw(
    spark: SparkSession, pattern: str, fields: Sequence[str], quoted: bool = False
) -> DataFrame:
    """Read headerless TSV files as string columns, named by position.

    Missing fields are null and extra ones are ignored. By default, files are parsed as plain
    server output: every non-blank line is a row, quotes are literal, and a token field extends to
    the end of the line. Use `quoted` for `write_delimited` output, which can contain any text.
    """
    if quoted:
        return _read_csv(spark, pattern, raw_schema(fields), TAB)
    split_limit = len(fields) if fields[-1] in TOKEN_FIELDS else len(fields) + 1
    return split_plain_lines(spark, pattern, split_limit).select(
        *named_fields("pieces", fields)
    )


def split_plain_lines(spark: SparkSession, pattern: str, split_limit: int) -> DataFrame:
    """Split each non-blank line on tabs into a `pieces` array of at most `split_limit` elements."""
    reader, path = _create_reader(spark, pattern)
    lines = reader.text(path).filter(is_non_blank("value"))
    return lines.select(split("value", TAB, split_limit).alias("pieces"))


@dataclass(frozen=True)
class RawFiles:
    """Paths of a log and its lookups for `read_raw`. Each is a file, a folder or a glob pattern."""

    log: str
    lookups: Mapping[str, str]
    quoted: bool = False

    def read_log(self, spark: SparkSession) -> DataFrame:
        """Read the twelve fields of a click log."""
        return read_raw(spark, self.log, LOG_FIELDS, self.quoted)

    def read_unlabelled_log(
        self, spark: SparkSession, fillers: bool = True
    ) -> DataFrame:
        """Read the ten fields of an unlabelled log, skipping two leading fields if `fillers` is set."""
        fields = (*FILLER_FIELDS, *UNLABELLED_FIELDS) if fillers else UNLABELLED_FIELDS
        return read_raw(spark, self.log, fields, self.quoted).select(*UNLABELLED_FIELDS)

    def read_lookups(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Read the lookup tables, keyed by name."""
        return {
            name: read_raw(spark, pattern, LOOKUP_FIELDS[name], self.quoted)
            for name, pattern in self.lookups.items()
        }

    def fingerprint(self, spark: SparkSession) -> str:
        """Return a hash of the file metadata that changes when a file is added, removed or rewritten."""
        files = spark.read.format("binaryFile").load([self.log, *self.lookups.values()])
        checksum_expr = (
            "sum(CAST(xxhash64(path, length, modificationTime) AS DECIMAL(38)))"
        )
        return str(files.selectExpr(checksum_expr).first()[0])


def _create_reader(spark: SparkSession, pattern: str) -> tuple[DataFrameReader, str]:
    """Return a reader and load path. CSV globs use `pathGlobFilter` to avoid per-file status calls."""
    folder, _, file_glob = pattern.rpartition("/")
    if folder and file_glob in (_OUTPUT_FILE_GLOB, "*.csv"):
        return spark.read.option("pathGlobFilter", file_glob), folder
    return spark.read, pattern


def _read_csv(
    spark: SparkSession,
    pattern: str,
    schema: StructType | None,
    separator: str,
    **options,
) -> DataFrame:
    reader, path = _create_reader(spark, pattern)
    table = reader.options(**_CSV_OPTIONS, **options).csv(path, schema, sep=separator)
    return table.withColumns(
        {name: _unescape_column(name) for name in _get_string_columns(table)}
    )


def _get_string_columns(table: DataFrame) -> list[str]:
    return [name for name, dtype in table.dtypes if dtype == "string"]


def _escape_column(name: str) -> Column:
    return _replace_substrings(name, list(_ESCAPES.items()), if_holding=list(_ESCAPES))


def _unescape_column(name: str) -> Column:
    replacements = [
        (escape, original) for original, escape in reversed(_ESCAPES.items())
    ]
    return _replace_substrings(
        name, [(_EMPTY_PLACEHOLDER, ""), *replacements], if_holding=[_ESCAPE_MARKER]
    )


def _replace_substrings(
    name: str, replacements: Sequence[tuple[str, str]], if_holding: Sequence[str]
) -> Column:
    """Apply `replacements` in order to values that contain any substring in `if_holding`.

    Few values need a change, and searching is much cheaper than replacing.
    """
    value = replaced = sql_name(name)
    for old, new in replacements:
        replaced = (
            f"replace({replaced}, {sql_string_literal(old)}, {sql_string_literal(new)})"
        )
    has_match = " OR ".join(
        f"contains({value}, {sql_string_literal(substring)})"
        for substring in if_holding
    )
    return expr(f"if({has_match}, {replaced}, {value})")
