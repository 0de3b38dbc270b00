"""Test helpers for comparing Spark results with DuckDB and inspecting plans and output files."""

import io
import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from adclick.session import BROADCAST_BYTES_SETTING
from adclick.sources.scratch import application_folder

# Settings that disable broadcast joins and make every stored table count as large.
NO_BROADCAST_SETTINGS = {
    BROADCAST_BYTES_SETTING: "1",
    "spark.sql.autoBroadcastJoinThreshold": "1",
}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect(config={"memory_limit": "4GB"}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    table = _cast_timestamps_to_utc(table)
    expected = _cast_timestamps_to_utc(expected)
    assert _get_column_types(table) == _get_column_types(expected), (
        _get_column_types(table),
        _get_column_types(expected),
    )
    assert table.num_rows == expected.num_rows, (table.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        _sorted_rows(table), _sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of every path under a folder."""
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}


def list_scratch_files(spark: SparkSession) -> set[Path]:
    """Return the intermediate Parquet files written by the session's jobs."""
    return set(Path(application_folder(spark)).rglob("part-*.parquet"))


def count_rows_with_column(column: str, files: set[Path]) -> int:
    """Count the rows in the Parquet files whose schema includes `column`."""
    footers = map(pq.read_metadata, files)
    return sum(footer.num_rows for footer in footers if column in footer.schema.names)


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _cast_timestamps_to_utc(table: pa.Table) -> pa.Table:
    utc_type = pa.timestamp("us", "UTC")
    dtypes = {
        name: utc_type if pa.types.is_timestamp(dtype) else dtype
        for name, dtype in _get_column_types(table)
    }
    return table.cast(pa.schema(dtypes))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    floats_last = sorted(
        _get_column_types(table), key=lambda column: pa.types.is_floating(column[1])
    )
    sorted_table = table.sort_by([(name, "ascending") for name, _ in floats_last])
    return list(
        zip(*(column.to_pylist() for column in sorted_table.columns), strict=True)
    )


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-15)
    return got == wanted
