"""Date expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    regexp_replace,
    trunc,
    unix_seconds,
    when,
)

_SECONDS_PER_DAY = 86_400


def parse_compact_date(text: Column) -> Column:
    """Parse an eight-digit ``yyyymmdd`` string as a date, returning null if it is invalid."""
    iso_date = regexp_replace(text, r"(\d{4})(\d\d)(\d\d)", "$1-$2-$3")
    return when(text.rlike(r"\A(?!0000)\d{8}\z"), iso_date.try_cast("date"))


def month_start(date: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(date, "month")


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before ``date``."""
    return trunc(date, "week")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
