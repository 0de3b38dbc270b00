"""UTC hour and date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_HOUR_MICROS = 3_600_000_000
_DAY_MICROS = 24 * _HOUR_MICROS


def _floored_micros(name: str, interval_micros: int) -> str:
    return f"(unix_micros(`{name}`) - pmod(unix_micros(`{name}`), {interval_micros}))"


def utc_hour(name: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return expr(f"timestamp_micros({_floored_micros(name, _HOUR_MICROS)})")


def utc_date(name: str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = f"{_floored_micros(name, _DAY_MICROS)} DIV {_DAY_MICROS}"
    return expr(f"date_from_unix_date(CAST({epoch_days} AS INT))")
