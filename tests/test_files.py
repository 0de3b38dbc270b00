"""Tests for delimited file I/O and scratch storage. The malformed input is synthetic."""

from collections import Counter
from itertools import product
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException

from adclick.functions.literals import create_literal_df
from adclick.schema import raw_schema, typed_schema
from adclick.sources.delimited import (
    COMMA,
    TAB,
    RawFiles,
    read_delimited,
    write_delimited,
)
from adclick.sources.scratch import materialize, scratch_folder, scratch_scope
from adclick.sources.tables import spread
from tests.comparing import settings
from tests.tables import make_log_line


@pytest.mark.parametrize(
    ("separator", "header"), [(COMMA, True), (TAB, True), (TAB, False)]
)
def test_special_characters_round_trip(spark, tmp_path, separator, header):
    special_chars = 'n- \t,"\\\n\r\0#é\ufeff\N{SYMBOL FOR ESCAPE}'
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(special_chars, repeat=length)
    ]
    rows = [
        (text, None, last)
        for text in ["\ufeff1", *texts, None]
        for last in (text, None)
    ]
    df = create_literal_df(spark, rows, "a STRING, b STRING, c STRING")
    write_delimited(df, str(tmp_path / "out"), separator, header)

    loaded_df = read_delimited(
        spark, f"{tmp_path}/out/*.csv", df.schema, separator, header
    )
    assert Counter(map(tuple, loaded_df.collect())) == Counter(rows)


def test_write_fails_if_output_directory_exists(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        write_delimited(spark.range(1), str(tmp_path), COMMA)


def test_read_rejects_header_schema_mismatch(spark, tmp_path):
    (tmp_path / "part.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_delimited(spark, str(tmp_path), raw_schema("ab"), COMMA).collect()


def test_large_file_is_read_as_multiple_partitions(spark, tmp_path):
    df = spark.range(0, 20_000, numPartitions=1).selectExpr(
        "id", "concat(id, '\\n,') AS text"
    )
    write_delimited(df, f"{tmp_path}/out", COMMA)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        loaded_df = read_delimited(spark, f"{tmp_path}/out/*.csv", df.schema, COMMA)
        assert len(loaded_df.inputFiles()) == 1 < loaded_df.rdd.getNumPartitions()
        assert sorted(loaded_df.collect()) == df.collect()


def test_read_infers_column_names_from_header_and_accepts_crlf(spark, tmp_path):
    (tmp_path / "part.csv").write_bytes(b'b,a.1\r\n007,"x,y"\r\n')
    df = read_delimited(spark, f"{tmp_path}/*.csv", None, COMMA)
    assert [row.asDict() for row in df.collect()] == [{"b": "007", "a.1": "x,y"}]


def test_multiline_option_reads_quoted_newlines(spark, tmp_path):
    (tmp_path / "part.csv").write_text('a,b\n1,"x\ny"\n')
    df = read_delimited(spark, str(tmp_path), raw_schema("ab"), COMMA, multiline=True)
    assert df.collect() == [("1", "x\ny")]


@pytest.mark.parametrize(
    ("row", "column"), [("7", "ad_id"), ("7,0.x", "pair_rate_norm")]
)
def test_malformed_row_raises_instead_of_returning_nulls(spark, tmp_path, row, column):
    (tmp_path / "part.csv").write_text(f"ad_id,pair_rate_norm\n6,0.5\n{row}\n")
    df = read_delimited(
        spark, str(tmp_path), typed_schema(["ad_id", "pair_rate_norm"]), COMMA
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        df.select(column).collect()


def test_raw_files_are_split_on_tabs_only(spark, tmp_path):
    line_with_quote = make_log_line(ad_id='"7', user_id="9\textra")
    (tmp_path / "log").write_text(f"{line_with_quote}\r\n\n \t\n1\t\t3\n")
    (tmp_path / "queries").write_text('1\t"4|5\t6\\\n2\n')
    (tmp_path / "users").write_text("1\t2\t3\textra\n")
    lookup_paths = {"query_dim": f"{tmp_path}/queries", "user_dim": f"{tmp_path}/users"}
    raw_files = RawFiles(f"{tmp_path}/log", lookup_paths)

    full_row, short_row = raw_files.read_log(spark).collect()
    assert (full_row.ad_id, full_row.advertiser_id, full_row.user_id) == (
        '"7',
        "1",
        "9",
    )
    assert short_row[:4] == ("1", None, "3", None)
    lookup_dfs = raw_files.read_lookups(spark)
    assert lookup_dfs["query_dim"].collect() == [("1", '"4|5\t6\\'), ("2", None)]
    assert lookup_dfs["user_dim"].collect() == [("1", "2", "3")]


def test_reads_unlabelled_log_with_or_without_placeholder_fields(spark, tmp_path):
    fields = tuple("abcdefghij")
    (tmp_path / "ten").write_text("\t".join(fields))
    (tmp_path / "twelve").write_text("\t".join(("x", "y", *fields)))
    unpadded_df = RawFiles(f"{tmp_path}/ten", {}).read_unlabelled_log(
        spark, fillers=False
    )
    padded_df = RawFiles(f"{tmp_path}/twelve", {}).read_unlabelled_log(spark)
    assert unpadded_df.collect() == padded_df.collect() == [fields]


def test_spread_repartitions_only_scans_with_a_few_splits(spark):
    parallelism = spark.sparkContext.defaultParallelism
    for n_splits, expected in [
        (1, 1),
        (2, max(2, min(parallelism, 8))),
        (parallelism + 1, parallelism + 1),
    ]:
        assert (
            spread(spark.range(0, 100, numPartitions=n_splits)).rdd.getNumPartitions()
            == expected
        )


def test_materialize_writes_to_checkpoint_directory(spark):
    materialized_df = materialize(spark.range(5), "numbers")
    assert materialized_df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def get_table_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    before_dir = get_table_dir(materialize(spark.range(1), "before"))
    with scratch_scope(spark):
        scoped_dir = get_table_dir(materialize(spark.range(1), "inside"))
    after_dir = get_table_dir(materialize(spark.range(1), "after"))
    assert [path.exists() for path in (before_dir, scoped_dir, after_dir)] == [
        True,
        False,
        True,
    ]


def test_scratch_folder_requires_checkpoint_directory_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "rates")
