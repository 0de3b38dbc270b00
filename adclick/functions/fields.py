"""Expressions for parsing the text fields of logs and lookup tables."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from adclick.schema import NUMERIC_FIELDS

_INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"


def is_non_blank(line_col: str) -> Column:
    """Return whether a line is non-null and contains a character other than space or tab."""
    return expr(f"`{line_col}` IS NOT NULL AND `{line_col}` RLIKE r'[^ \\t]'")


def named_fields(array_col: str, names: Sequence[str]) -> list[Column]:
    """Map a split line to named columns by position. Empty and missing fields become null."""
    return [
        expr(f"nullif(get(`{array_col}`, {index}), '') AS `{name}`")
        for index, name in enumerate(names)
    ]


def text(name: str) -> Column:
    """Return the field unchanged, or null if it is empty."""
    return expr(f"nullif(`{name}`, '') AS `{name}`")


def integer(name: str) -> Column:
    """Parse the field as a 32-bit integer, or return null if it is invalid.

    Accepts ASCII digits with an optional sign and surrounding spaces. The regex rejects the tabs
    and control characters that a cast would trim. Nearly all values are one character long, so
    those skip the regex and rely on the cast alone.
    """
    is_parsable = f"octet_length(`{name}`) = 1 OR `{name}` RLIKE r'{_INTEGER_PATTERN}'"
    return expr(
        f"CASE WHEN {is_parsable} THEN try_cast(`{name}` AS INT) END AS `{name}`"
    )


def typed_field(name: str) -> Column:
    """Parse a raw field as an integer if it is in `NUMERIC_FIELDS`, otherwise as text."""
    return integer(name) if name in NUMERIC_FIELDS else text(name)


def distinct_tokens(name: str) -> Column:
    """Split a pipe-delimited string into distinct non-empty tokens. Null yields an empty array."""
    return expr(
        f"array_distinct(array_remove(split(coalesce(`{name}`, ''), r'\\|'), ''))"
    )
