"""Tests for importing raw text files. The malformed lines are synthetic."""

import pytest

from adclick.plans.importing import import_raw_tables


def test_import_writes_typed_tables_and_returns_column_stats(spark, tmp_path):
    (tmp_path / "users").write_text('"1\té\t 3\n \t\n2\t\tx\n3\t1\t4\tsurplus\n007\n')
    (tmp_path / "queries").write_text("")
    patterns = {"user_dim": f"{tmp_path}/users", "query_dim": f"{tmp_path}/queries"}

    assert sorted(import_raw_tables(spark, patterns, f"{tmp_path}/out").collect()) == [
        ("query_dim", "query_id", 0, 0, 0, 0),
        ("query_dim", "query_tokens", 0, 0, 0, 0),
        ("user_dim", "age", 4, 1, 2, 7),
        ("user_dim", "gender", 4, 1, 2, 2),
        ("user_dim", "user_id", 4, 1, 0, 7),
    ]
    users = spark.read.parquet(f"{tmp_path}/out/user_dim.parquet").collect()
    assert users == [
        ('"1', "é", 3),
        ("2", None, None),
        ("3", "1", 4),
        ("007", None, None),
    ]
    with pytest.raises(FileExistsError):
        import_raw_tables(spark, patterns, f"{tmp_path}/out")
