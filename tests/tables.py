"""Small log and lookup tables for tests. All data, including the corrupted text, is synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from adclick.functions.literals import create_literal_df
from adclick.schema import (
    ID_FIELDS,
    LOG_FIELDS,
    LOOKUP_KEYS,
    UNLABELLED_FIELDS,
    typed_schema,
)
from adclick.sources.tables import TABLE_SCHEMAS

HOT_QUERY = "1"
WEEK_START = datetime(2025, 3, 3, tzinfo=UTC)

# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
DIRTY_IDS = [
    None,
    "",
    "007",
    "7 ",
    " 7",
    "a,b",
    '"7',
    "7\\",
    "it's",
    "7\n7",
    "～",
    "\U0001f600",
]
DIRTY_NUMBERS = [
    None,
    "",
    " 1",
    "+1",
    "01 ",
    "0",
    "-1",
    "x",
    "1.5",
    "1e2",
    "3000000000",
    "２",
    "1\n",
]
DIRTY_TOKENS = [
    None,
    "",
    "|",
    "1||1|2",
    " 3|4 ",
    '"5|6',
    "7\t8",
    "9,1\\",
    "øvé|テヌ",
    "1\r\n2",
]
MALFORMED_LINES = [
    None,
    "",
    " \t ",
    "\t" * 11,
    "0 1 2",
    "1\t2\tu\ta",
    "\t".join(LOG_FIELDS),
    "\r",
]


def write(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write rows to `data_dir` as raw Parquet tables. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def make_typed_df(spark: SparkSession, columns: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with the given space-separated log columns and their standard types."""
    return create_literal_df(spark, rows, typed_schema(columns.split()).toDDL())


def make_log_line(**overrides) -> str:
    """Build a tab-separated log line, using valid defaults for fields that are not overridden."""
    return "\t".join(str(overrides.get(name, 1)) for name in LOG_FIELDS)


def make_dirty_tables() -> dict[str, list[dict]]:
    """Build all eight tables with a high-CTR hot query, duplicates and all types of dirty data."""
    rng = random.Random(7)
    log = [_make_log_row(rng, 12) for _ in range(1_200)]
    log += [log[0]] * 150 + rng.sample(log, 30)
    log += [dict.fromkeys(LOG_FIELDS), dict.fromkeys(LOG_FIELDS, "")]
    log += [
        {**log[1], "ad_id": "big", "click": "2147483647", "impression": "2147483647"}
    ] * 2
    unlabelled = [
        {"unused_0": "a\tb", **{name: row[name] for name in UNLABELLED_FIELDS}}
        for row in [_make_log_row(rng, 15) for _ in range(300)]
    ]
    lookups = {
        name: _make_lookup_rows(rng, name, key) for name, key in LOOKUP_KEYS.items()
    }
    return {
        "ad_log": log,
        "unlabelled_log": unlabelled + unlabelled[:20],
        "log_lines": _make_log_lines(rng),
        **lookups,
    }


def _make_log_row(rng: random.Random, n_ads: int) -> dict:
    ad_id = rng.randrange(n_ads)
    query_id = HOT_QUERY if rng.random() < 1 / 3 else rng.randrange(2, n_ads + 5)
    depth = rng.randint(1, 3)
    impressions = rng.randint(1, 6)
    click_probability = (0.5 if query_id == HOT_QUERY else 0.03) + ad_id % 3 / 30
    values = {
        "click": sum(rng.random() < click_probability for _ in range(impressions)),
        "impression": impressions,
        "display_url": 18_000_000_000_000_000_000 + ad_id % 5,
        "ad_id": ad_id,
        "advertiser_id": ad_id % 4,
        "ad_depth": depth,
        "ad_position": rng.randint(1, depth),
        "query_id": query_id,
        "keyword_id": ad_id + rng.randrange(3),
        "title_id": 2 * ad_id + rng.randrange(2) * (ad_id > 0),
        "description_id": ad_id,
        "user_id": rng.randrange(4 * n_ads),
    }
    row = {name: str(value) for name, value in values.items()}
    if rng.random() < 0.3:
        name = rng.choice(LOG_FIELDS)
        row[name] = rng.choice(DIRTY_IDS if name in ID_FIELDS else DIRTY_NUMBERS)
    return row


def _make_lookup_rows(
    rng: random.Random, table_name: str, key_column: str
) -> list[dict]:
    def make_row(identifier: str) -> dict:
        if table_name == "user_dim":
            gender = rng.choice(["1", "1", "2", "2", "0", "u", "U", "1 ", "", None])
            age = rng.choice([*"123456", *DIRTY_NUMBERS])
            return {key_column: identifier, "gender": gender, "age": age}
        valid_tokens = "|".join(str(rng.randrange(9)) for _ in range(3))
        tokens = rng.choice(DIRTY_TOKENS) if rng.random() < 0.4 else valid_tokens
        return {key_column: identifier, table_name.replace("dim", "tokens"): tokens}

    missing_ids = {"0"} if table_name == "user_dim" else {"5"}
    candidate_ids = [*(str(number) for number in range(55)), *DIRTY_IDS[1:], "3", "4"]
    rows = [
        make_row(identifier)
        for identifier in candidate_ids
        if identifier not in missing_ids
    ]
    return rows + rows[6:8]


def _make_log_lines(rng: random.Random) -> list[dict]:
    rows = []
    for file_no in range(16):
        log_hour = WEEK_START + timedelta(
            hours=23 * file_no // 5, minutes=20 * (file_no == 3)
        )
        delay = timedelta(
            hours=(1, 2, 1, 40)[file_no % 4], microseconds=file_no % 8 // 4
        )
        lines = [
            "\t".join(value or "" for value in _make_log_row(rng, 15).values())
            for _ in range(40)
        ]
        lines += [
            *rng.sample(MALFORMED_LINES, 3),
            "\t".join(lines[:2]),
            lines[0],
            make_log_line(click=5),
        ]
        if file_no == 9:
            lines = MALFORMED_LINES[:3]
        file_metadata = {"file_id": 5_000_000_000 + file_no, "log_hour": log_hour}
        rows += [
            {
                **file_metadata,
                "line_no": line_no,
                "arrived_at": log_hour + delay,
                "line_text": line,
            }
            for line_no, line in enumerate(lines, start=1)
        ]
    return rows + rows[:60]
