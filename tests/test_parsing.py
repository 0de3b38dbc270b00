"""Test field casting and the parsing and validation of raw log lines. Malformed input is synthetic."""

from adclick.functions.fields import distinct_tokens, integer, text
from adclick.functions.literals import create_literal_df
from adclick.operators.parsing import parse_lines, validate_lines
from adclick.plans.stages import validate_and_store_lines
from adclick.sources.tables import read_table
from tests.tables import WEEK_START, make_log_line, make_typed_df


def apply_parser(spark, parser, values):
    df = create_literal_df(spark, [(value,) for value in values], "raw STRING")
    return dict(df.select("raw", parser("raw")).collect())


def make_raw_lines_df(spark, texts):
    rows = [
        (1, line_no, WEEK_START, WEEK_START, text) for line_no, text in enumerate(texts)
    ]
    return make_typed_df(spark, "file_id line_no log_hour arrived_at line_text", rows)


def test_integer_parser_accepts_only_ascii_integers_in_int32_range(spark):
    valid = {" 2": 2, "+2": 2, "02  ": 2, "-0": 0, "7": 7, "-2147483648": -(2**31)}
    invalid = [
        "x",
        "1.5",
        "1.",
        "1e2",
        "2147483648",
        "２",
        "-",
        " ",
        "1 2",
        "\t1",
        "1\n",
        "\t",
    ]
    expected = {**valid, **dict.fromkeys([*invalid, "", None])}
    assert apply_parser(spark, integer, expected) == expected


def test_non_empty_ids_are_preserved_verbatim(spark):
    expected = {"7": "7", "007": "007", "7 ": "7 ", " ": " ", "NULL": "NULL", "": None}
    assert apply_parser(spark, text, expected) == expected


def test_tokens_are_distinct_untrimmed_and_never_empty(spark):
    expected = {"1|2|1": ["1", "2"], "|1|| 1|": ["1", " 1"], "|": [], None: []}
    assert apply_parser(spark, distinct_tokens, expected) == expected


def test_short_long_and_quoted_lines_are_parsed(spark):
    texts = [
        "2\t3",
        make_log_line(user_id="9\textra"),
        make_log_line(ad_id='"a', query_id='b"'),
        " \t",
        None,
    ]
    short, long, quoted = (
        parse_lines(make_raw_lines_df(spark, texts)).orderBy("line_no").collect()
    )
    assert (short.click, short.impression, short.display_url, short.user_id) == (
        2,
        3,
        None,
        None,
    )
    assert long.user_id == "9"
    assert (quoted.ad_id, quoted.advertiser_id, quoted.query_id) == ('"a', "1", 'b"')


def test_lines_are_deduplicated_by_key_not_by_text(spark):
    lines_df = make_raw_lines_df(spark, [make_log_line(), make_log_line()])
    assert parse_lines(lines_df.union(lines_df)).count() == 2


def test_validation_reports_first_matching_rejection_reason(spark):
    expected = {
        make_log_line(): None,
        make_log_line(click=" 0"): None,
        None: "blank",
        "\t" * 11: "blank",
        make_log_line(click="x") + "\t": "field_count",
        make_log_line(click="", ad_id=""): "bad_number",
        make_log_line(ad_id="", impression=0): "missing_id",
        make_log_line(click=2, ad_position=9): "bad_counts",
        make_log_line(click=0, impression=0): "bad_counts",
        make_log_line(ad_position=2): "bad_placement",
        make_log_line(ad_position=0): "bad_placement",
    }
    validated_df = validate_lines(make_raw_lines_df(spark, expected))
    assert dict(validated_df.select("line_text", "reason").collect()) == expected


def test_every_line_is_either_accepted_or_quarantined(spark, odd_dir, tmp_path):
    lines_df = read_table(spark, odd_dir, "log_lines")
    output_dirs = [str(tmp_path / "accepted"), str(tmp_path / "quarantine")]
    validate_and_store_lines(lines_df, *output_dirs)
    accepted, rejected = (spark.read.parquet(path).collect() for path in output_dirs)

    assert accepted and all(None not in row for row in accepted)
    stored_keys = sorted(row[:2] for row in accepted + rejected)
    assert stored_keys == sorted({row[:2] for row in lines_df.collect()})
