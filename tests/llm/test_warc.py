"""Tests for exact WARC round trips, third-party WARC files and capture assembly.

All pages, URLs and corrupt files are synthetic.
"""

import gzip
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, length

from adclick.functions.literals import create_literal_df
from adclick.llm.captures import (
    assemble_captures,
    extract_page_id,
    build_page_records,
    resolve_revisits,
)
from adclick.llm.warc import read_records, write_records
from tests.llm.corpus import with_clashing_columns

NOON = datetime(2025, 3, 3, 12, tzinfo=UTC)
NESTED_WARC_TEXT = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type: request\r\nWARC-Record-ID: <a>\r\nWARC-Concurrent-To: <b>\r\n"
    b"WARC-Concurrent-To: <c>\r\nX-Note: one\r\n two\r\nContent-Type: application/http\r\n"
    b"Content-Length: 13\r\n\r\nGET /\r\n\r\nbody\r\n\r\n"
)


def make_page_records(spark, pages):
    pages_df = create_literal_df(
        spark, pages, "page_id BIGINT, url STRING, html STRING"
    )
    return build_page_records(with_clashing_columns(pages_df), NOON)


def make_links_df(spark, rows):
    ddl = "record_id STRING, record_type STRING, concurrent_to ARRAY<STRING>"
    return with_clashing_columns(create_literal_df(spark, rows, ddl))


def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path):
    large, small = "é" * 50, "x" * 99
    pages = [
        (7, "a", large),
        (3, "b", large),
        (None, "c", large),
        (4, "d", small),
        (5, "e", small),
    ]
    pages += [
        (1, None, None),
        (2, "f\r\nWARC-Type: forged", NESTED_WARC_TEXT * 50_000),
        (7, "a", large),
    ]
    output_dir = tmp_path / "a folder"
    write_records(
        make_page_records(spark, pages).coalesce(2), str(output_dir), max_file_bytes=500
    )
    captures = resolve_revisits(assemble_captures(read_records(spark, str(output_dir))))
    actual = captures.select(
        extract_page_id(col("metadata")),
        "response.record_type",
        "response.target_uri",
        extract_page_id(col("original.metadata")),
        col("original.response.payload").cast("string"),
        length("response.payload"),
    ).collect()

    assert sorted(actual, key=lambda row: row.target_uri) == [
        (7, "revisit", "a", 3, large, 0),
        (1, "response", "about:blank", 1, "", 0),
        (3, "response", "b", 3, large, 100),
        (None, "revisit", "c", 3, large, 0),
        (4, "response", "d", 4, small, 99),
        (5, "response", "e", 5, small, 99),
        (
            2,
            "response",
            "f%0D%0AWARC-Type: forged",
            2,
            NESTED_WARC_TEXT * 50_000,
            38 * 50_000,
        ),
    ]
    files = sorted(output_dir.iterdir())
    assert len(files) > 2 and all(path.name.endswith(".warc.gz") for path in files)
    first_member = zlib.decompressobj(31).decompress(files[0].read_bytes())
    assert (
        first_member.startswith(b"WARC/1.1\r\n")
        and first_member.count(b"WARC-Record-ID") == 1
    )
    assert b"WARC-Date: 2025-03-03T12:00:00Z\r\n" in first_member


def test_reads_plain_and_gzipped_third_party_files(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(THIRD_PARTY_WARC)
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(THIRD_PARTY_WARC * 2))
    columns = ("record_type", "concurrent_to", "other_fields", "http_head", "payload")
    actual = read_records(spark, str(tmp_path)).select(*columns).collect()
    expected_row = (
        "request",
        ["<b>", "<c>"],
        ["X-Note: one two"],
        b"GET /\r\n\r\n",
        b"body",
    )
    assert actual == [expected_row] * 3


@pytest.mark.parametrize(
    "content", [THIRD_PARTY_WARC[:-9], gzip.compress(THIRD_PARTY_WARC)[:-30], b"<html>"]
)
def test_corrupt_file_error_includes_filename(spark, tmp_path, content):
    (tmp_path / "broken.warc").write_bytes(content)
    with pytest.raises(Exception, match=r"cannot read .*broken\.warc"):
        read_records(spark, str(tmp_path)).collect()


def test_groups_records_linked_in_either_direction_without_data_loss(spark):
    rows = [
        ("1q", "request", ["1r"]),
        ("1r", "response", None),
        ("1m", "metadata", ["1q", None]),
    ]
    rows += [
        ("2q", "request", []),
        ("2r", "revisit", ["2q"]),
        ("2s", "response", ["2q"]),
    ]
    rows += [
        ("2m", "metadata", ["2r"]),
        ("2n", "metadata", ["2r"]),
        ("2x", None, ["2n"]),
    ]
    rows += [
        ("3q", "request", ["lost"]),
        ("3q", "request", ["lost"]),
        (None, "resource", None),
    ]

    def get_record_ids(capture):
        main_ids = [
            record and record.record_id
            for record in (capture.request, capture.response)
        ]
        record_lists = (capture.metadata, capture.others)
        return (
            *main_ids,
            *([record.record_id for record in records] for records in record_lists),
        )

    captures = (
        assemble_captures(make_links_df(spark, rows)).orderBy("capture_id").collect()
    )
    assert list(map(get_record_ids, captures)) == [
        ("1q", "1r", ["1m"], []),
        ("2q", "2r", ["2m", "2n"], ["2s", "2x"]),
        ("3q", None, [], []),
        (None, None, [], []),
    ]
    assert captures[-1].response.record_type == "resource"


def test_oversized_capture_is_split_across_rows(spark):
    rows = [("a", "response", None)] + [
        (f"m{i}", "metadata", ["a"]) for i in range(999)
    ]
    captures = assemble_captures(make_links_df(spark, rows), max_records=100).collect()
    sizes = [len(capture.metadata) for capture in captures]
    assert {capture.capture_id for capture in captures} == {"a"}
    assert sum(sizes) == 999 and max(sizes) < 150


def test_empty_input_returns_no_captures(spark, tmp_path):
    write_records(make_page_records(spark, []), f"{tmp_path}/out")
    assert (
        resolve_revisits(
            assemble_captures(read_records(spark, f"{tmp_path}/out"))
        ).collect()
        == []
    )
