"""Racing expressions: distances, race classes, odds, finishing positions and race keys."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    instr,
    lit,
    struct,
    substr,
    substring_index,
    try_divide,
    upper,
    when,
)

from formbook.columns import RACE
from formbook.functions.text import finite_or_null, parse_number

# Distance units per furlong: F is hundredths of a furlong, Y is yards.
UNITS_PER_FURLONG = {"F": 100.0, "Y": 220.0}
MAX_SPRINT_FURLONGS = 7

# Keywords that identify each race class, in order of precedence.
CLASS_KEYWORDS = {
    "Stakes": ("STAKES", "HANDICAP"),
    "Maiden Claiming": ("MAIDEN CLAIMING", "MCL"),
    "Maiden Special Weight": ("MAIDEN",),
    "Starter Allowance": ("STARTER",),
    "Optional Claiming": ("OPTIONAL CLAIMING", "OC"),
    "Allowance": ("ALLOWANCE",),
    "Claiming": ("CLAIMING", "CLM"),
}
DEFAULT_RACE_CLASS = "Other"

# Field-size bucket labels and their inclusive upper bounds.
FIELD_BUCKETS = {"<=6": 6, "7-8": 8, "9-10": 10, "11+": 20}


def distance_furlongs(distance: Column, unit: Column) -> Column:
    """Convert a distance to furlongs, returning null for an unknown unit."""
    return coalesce(
        *(
            when(unit == code, distance / units)
            for code, units in UNITS_PER_FURLONG.items()
        )
    )


def sprint_route(furlongs: Column) -> Column:
    """Return ``Sprint`` for up to seven furlongs and ``Route`` for longer or null distances."""
    return when(furlongs <= MAX_SPRINT_FURLONGS, "Sprint").otherwise("Route")


def race_class(type_text: Column) -> Column:
    """Return the first race class with a case-insensitive substring match on any of its keywords."""
    text = upper(type_text)
    matches = (
        when(reduce(operator.or_, map(text.contains, keywords)), name)
        for name, keywords in CLASS_KEYWORDS.items()
    )
    return coalesce(*matches, lit(DEFAULT_RACE_CLASS))


def decimal_odds(odds_text: Column) -> Column:
    """Parse text as decimal odds. Fractional ``9/5`` becomes 2.8; a plain number is used as is."""
    slash_pos = instr(odds_text, "/")
    numerator = parse_number(substring_index(odds_text, "/", 1))
    denominator = parse_number(substr(odds_text, slash_pos + 1))
    return when(
        slash_pos > 0, finite_or_null(try_divide(numerator, denominator) + 1)
    ).otherwise(numerator)


def implied_probability(odds: Column) -> Column:
    """Return the break-even probability of decimal odds, or null if the odds are zero."""
    return finite_or_null(try_divide(lit(1.0), odds))


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def won() -> Column:
    """Return 1 if the runner finished first, else 0."""
    return indicator(col("post_official_fin") == 1)


def in_the_money() -> Column:
    """Return 1 if the recorded finishing position is at most 3, else 0."""
    return indicator(col("post_official_fin") <= 3)


def race_key(key_columns: Sequence[str] = RACE) -> Column:
    """Build a readable race key such as ``2023-01-05_AAA_7``. It does not sort chronologically."""
    return concat_ws("_", *(col(name).cast("string") for name in key_columns))


def field_bucket(field_size: Column) -> Column:
    """Map a field size to ``struct(field_bucket, bucket_no)``, or null if it is out of range."""
    buckets = (
        when(
            field_size.between(1, upper_bound),
            struct(lit(name).alias("field_bucket"), lit(bucket_no).alias("bucket_no")),
        )
        for bucket_no, (name, upper_bound) in enumerate(FIELD_BUCKETS.items(), start=1)
    )
    return coalesce(*buckets)
