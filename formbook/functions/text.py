"""Cleaning and parsing of raw text. Unparseable values become null instead of raising an error."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, nanvl, regexp_extract_all

# Unicode whitespace includes tabs, newlines and non-breaking spaces, which Spark's trim ignores.
_WHITESPACE_PATTERN = r"\p{IsWhite_Space}*+"
_NON_BLANK_PATTERN = r"(?s:.*)\P{IsWhite_Space}"
_DECIMAL_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"
_INTEGER_PATTERN = r"[+-]?\d++"


def extract_full_match(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a capture group if ``pattern`` matches the entire text, else return null."""
    return get(regexp_extract_all(text, lit(rf"\A{pattern}\z"), group), 0)


def clean_text(text: Column) -> Column:
    """Trim leading and trailing whitespace, returning null for blank text."""
    return _extract_trimmed(text, _NON_BLANK_PATTERN)


def finite_or_null(value: Column) -> Column:
    """Replace infinite and NaN values with null."""
    # x % inf is x if x is finite, else NaN. A conditional would evaluate the expression twice.
    return nanvl(value % math.inf, lit(None))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal as a double. A plain cast would accept ``6f``, ``nan`` and ``inf``."""
    return finite_or_null(_extract_trimmed(text, _DECIMAL_PATTERN).try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse an int. Padding and leading zeros are accepted; ``3.0`` and ``3A`` become null."""
    return _extract_trimmed(text, _INTEGER_PATTERN).try_cast("int")


def _extract_trimmed(text: Column, pattern: str) -> Column:
    return extract_full_match(
        text, f"{_WHITESPACE_PATTERN}({pattern}){_WHITESPACE_PATTERN}"
    )
