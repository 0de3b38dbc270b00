"""Unpivot several id columns into one so they can be aggregated in a single shuffle."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from adclick.operators.joins import union_all
from adclick.sources.folders import estimate_file_bytes

_MAX_BYTES_IN_ONE_SCAN = 4 * 2**20


def plan_scan_groups(
    df: DataFrame, names: Iterable[str], stored: bool
) -> list[list[str]]:
    """Split `names` into groups that are each aggregated from a separate scan.

    A task keeps a partial aggregate for every distinct value it sees, which across all ids means
    several per row. If the input is `stored` (read directly from Parquet), scanning one id column
    at a time costs no extra, and each task only holds the values of that column.
    """
    if stored and estimate_file_bytes(df) > _MAX_BYTES_IN_ONE_SCAN:
        return [[name] for name in names]
    return [list(names)]


def unpivot_ids(
    df: DataFrame, keep: Sequence[str], ids: Sequence[str], stored: bool = False
) -> DataFrame:
    """Unpivot the `ids` columns into key_name and key_value, retaining the `keep` columns."""
    return union_all(
        df.unpivot(list(keep), group, "key_name", "key_value")
        for group in plan_scan_groups(df, ids, stored)
    )
