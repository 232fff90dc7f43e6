"""Date expressions for claim months and timestamps."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    lit,
    octet_length,
    substring,
    unix_seconds,
    when,
)

# Years outside this range are treated as data entry errors.
PLAUSIBLE_YEARS = (2000, 2099)

_PADDED_INTEGER = r"\A\s*[+-]?[0-9]+\s*\z"
_SECONDS_PER_DAY = 24 * 60 * 60


def split_period(period: Column) -> dict[str, Column]:
    """Parse ``year`` and ``month`` from characters 1-4 and 6-7 of a string such as ``2021-03``.

    The separator, suffix and range are not validated. Non-integer parts become null.
    """
    return {
        "year": _parse_int_substring(period, 1, 4),
        "month": _parse_int_substring(period, 6, 2),
    }


def _parse_int_substring(period: Column, start: int, length: int) -> Column:
    part = substring(period, start, length)
    # A failed cast throws inside Spark and costs about 100x a successful one, so unusual strings
    # are checked by regex first. Standard ones skip the regex, which costs more than their cast.
    is_standard_format = period.startswith("20") & (
        octet_length(period) == len("YYYY-MM")
    )
    return when(is_standard_format | part.rlike(_PADDED_INTEGER), part.try_cast("int"))


def month_number(year: Column, month: Column) -> Column:
    """Return a month index counted from year 0, so that differences give elapsed months."""
    return year * 12 + month


def period_id(year: Column, month: Column) -> Column:
    """Return a chronological sort key, nulls first, unique for each ``split_period`` result."""
    return coalesce(year, lit(-1000)) * 1000 + coalesce(month, lit(-10))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
