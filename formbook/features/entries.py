"""Columns derived from an entry and its race alone: labels, race attributes and chronological order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from formbook.columns import RACE
from formbook.functions import racing
from formbook.operators.groups import with_group_aggregates
from formbook.operators.running import (
    WindowScope,
    RowOrdering,
    RunningSum,
    with_running_measures,
)
from formbook.operators.skew import HotKeys, global_hot_key

# ``entry_id`` is an entry's position in load order. It can be any sortable type.
RACE_ORDER = RowOrdering(step=RACE, tie_break=("entry_id",))
# The same ordering at day granularity, for features as of the start of a race day.
DAY_ORDER = RowOrdering(
    step=("race_date",), tie_break=("track_code", "race_number", "entry_id")
)


def with_labels(entries: DataFrame) -> DataFrame:
    """Add ``won``, ``in_the_money`` and ``race_key``."""
    return entries.withColumns(
        {
            "won": racing.won(),
            "in_the_money": racing.in_the_money(),
            "race_key": racing.race_key(),
        }
    )


def with_race_attributes(entries: DataFrame) -> DataFrame:
    """Add ``sprint_route``, plus ``distance_furlongs`` and ``race_class`` if they are missing."""
    derived_cols = {
        "distance_furlongs": racing.distance_furlongs(
            col("distance"), col("dist_unit")
        ),
        "race_class": racing.race_class(col("race_type_text")),
    }
    missing_cols = [
        value.alias(name)
        for name, value in derived_cols.items()
        if name not in entries.columns
    ]
    distance_bucket = racing.sprint_route(col("distance_furlongs"))
    return entries.select("*", *missing_cols).withColumn(
        "sprint_route", distance_bucket
    )


def with_field_size(entries: DataFrame, hot_keys: HotKeys | None = None) -> DataFrame:
    """Add ``field_size``, the number of rows in the entry's race."""
    with_counts = with_group_aggregates(
        entries, RACE, {"field_size": count("*")}, "entry_id", hot_keys
    )
    return with_counts.withColumn("field_size", col("field_size").cast("int"))


def with_row_order(entries: DataFrame) -> DataFrame:
    """Add ``row_order``, a zero-based chronological row number across all entries."""
    hot_keys = global_hot_key(entries, RACE_ORDER.row_id)
    aggregates = {"row_order": RunningSum(lit(1))}
    numbered = with_running_measures(
        entries, (), aggregates, RACE_ORDER, WindowScope.THROUGH_ROW, hot_keys
    )
    return numbered.withColumn("row_order", col("row_order") - 1)
