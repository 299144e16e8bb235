"""Morning-line (pre-race) odds: parsing, deduplication, joining to results and coverage metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    try_divide,
    when,
)

from formbook.columns import RACE, STARTER_KEY
from formbook.functions.racing import decimal_odds, implied_probability
from formbook.operators.groups import (
    first_row_per_group,
    first_row_per_group_in_bounded_tasks,
    salted_lookup_join,
)
from formbook.operators.skew import HotKeys, find_hot_values

DECIMAL_ODDS = "morning_line_decimal_odds"
IMPLIED_PROB = "morning_line_implied_prob"
LISTING_COLUMNS = (*STARTER_KEY, "program_num", "morning_line_odds_text")


def with_parsed_odds(lines: DataFrame) -> DataFrame:
    """Parse the odds text and add decimal odds and implied probability columns."""
    parsed = lines.withColumn(DECIMAL_ODDS, decimal_odds(col("morning_line_odds_text")))
    return parsed.withColumn(IMPLIED_PROB, implied_probability(col(DECIMAL_ODDS)))


def deduplicate_listings(
    lines: DataFrame, order_by: Sequence[str] = ("line_id",)
) -> DataFrame:
    """Build the odds table from each starter's first listing by ``order_by``, even if invalid."""
    deduplicated = first_row_per_group(
        lines.select(*order_by, *LISTING_COLUMNS), STARTER_KEY, order_by
    )
    return with_parsed_odds(deduplicated)


def deduplicate_persisted_listings(lines: DataFrame) -> DataFrame:
    """Skew-safe variant of ``deduplicate_listings`` that bounds the size of each task.

    ``lines`` is sampled for hot keys first, so it should be persisted.
    """
    listings = lines.select("line_id", *LISTING_COLUMNS)
    hot_keys = find_hot_values(listings, STARTER_KEY, ["line_id"])
    return with_parsed_odds(
        first_row_per_group_in_bounded_tasks(listings, hot_keys, ["line_id"])
    )


def with_odds(
    entries: DataFrame,
    odds: DataFrame,
    also: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left join both odds columns, plus the columns in ``also``, preserving the row count.

    Pass ``hot`` if the skewed starter keys are already known; otherwise they are detected here.
    """
    lookup = odds.select(*STARTER_KEY, *also, DECIMAL_ODDS, IMPLIED_PROB)
    return salted_lookup_join(
        entries,
        lookup,
        hot or find_hot_values(entries, STARTER_KEY, ["entry_id"]),
        "left",
    )


def compute_odds_coverage(entries: DataFrame, odds: DataFrame) -> DataFrame:
    """Return one row with the total, matched and usable-odds entry counts and the coverage ratio."""
    totals = _aggregate_by_starter(entries, odds).agg(
        F.sum("runners").alias("entries"),
        _sum_where(isnotnull("usable"), "runners").alias("matched"),
        _sum_where(col("usable"), "runners").alias("with_odds"),
    )
    return totals.fillna(0).withColumn("coverage", try_divide("with_odds", "entries"))


def summarize_missing_odds(entries: DataFrame, odds: DataFrame) -> DataFrame:
    """Per track, count entries with missing odds by reason, and listed starters that never ran."""
    starters = _aggregate_by_starter(entries, odds)
    usable = col("usable")
    races = starters.groupBy(*RACE).agg(
        (count("usable") > 0).alias("has_lines"),
        F.sum("runners").alias("entries"),
        _sum_where(usable.isNull(), "runners").alias("unlisted"),
        _sum_where(~usable, "runners").alias("unusable_odds"),
        _sum_where(usable, "runners").alias("with_odds"),
        count_if(col("runners") == 0).alias("lines_without_runner"),
    )
    return races.groupBy("track_code").agg(
        F.sum("entries").alias("entries"),
        _sum_where(~col("has_lines"), "unlisted").alias("race_not_listed"),
        _sum_where(col("has_lines"), "unlisted").alias("horse_not_listed"),
        F.sum("unusable_odds").alias("unusable_odds"),
        F.sum("with_odds").alias("with_odds"),
        F.sum("lines_without_runner").alias("lines_without_runner"),
    )


def _aggregate_by_starter(entries: DataFrame, odds: DataFrame) -> DataFrame:
    """Return ``runners`` and ``usable`` (null if unlisted) for each starter in either table.

    A union avoids a join, and partial aggregation collapses duplicates before the shuffle.
    """
    entry_flags = entries.select(*STARTER_KEY, lit(True).alias("ran"))
    odds_flags = odds.select(
        *STARTER_KEY, col(DECIMAL_ODDS).isNotNull().alias("usable")
    )
    return (
        entry_flags.unionByName(odds_flags, allowMissingColumns=True)
        .groupBy(*STARTER_KEY)
        .agg(count("ran").alias("runners"), bool_or("usable").alias("usable"))
    )


def _sum_where(condition: Column, column: str) -> Column:
    return F.sum(when(condition, col(column)).otherwise(0))
