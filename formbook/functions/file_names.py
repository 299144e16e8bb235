"""Expressions that parse metadata from source file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, upper

from formbook.functions.dates import parse_compact_date
from formbook.functions.text import extract_full_match

# Base name formats: <track><yyyymmdd>tch.xml for a result chart and
# SIMD<yyyymmdd><track>_<country>[.xml].zip for a pre-race card.
CHART_SUFFIX = "tch.xml"
CHART_NAME_PATTERN = r"([A-Za-z0-9]+)(\d{8})tch\.xml"
CARD_NAME_PATTERN = r"SIMD(\d{8})([A-Za-z0-9]+)_([A-Za-z]{2,3})\.(?:xml\.)?zip"


def parse_chart_file_name(path: Column) -> dict[str, Column]:
    """Extract ``track_code`` and ``race_date`` from a result chart path; null if no match."""
    return {
        "track_code": upper(_extract_file_name_part(path, CHART_NAME_PATTERN, 1)),
        "race_date": parse_compact_date(
            _extract_file_name_part(path, CHART_NAME_PATTERN, 2)
        ),
    }


def parse_card_file_name(path: Column) -> dict[str, Column]:
    """Extract ``track_code``, ``race_date`` and ``country`` from a card path; null if no match."""
    return {
        "track_code": upper(_extract_file_name_part(path, CARD_NAME_PATTERN, 2)),
        "race_date": parse_compact_date(
            _extract_file_name_part(path, CARD_NAME_PATTERN, 1)
        ),
        "country": upper(_extract_file_name_part(path, CARD_NAME_PATTERN, 3)),
    }


def _extract_file_name_part(path: Column, pattern: str, group: int) -> Column:
    return extract_full_match(substring_index(path, "/", -1), pattern, group)
