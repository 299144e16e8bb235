"""Feature table assembly and leakage-safe selection of model inputs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from formbook.columns import (
    FEATURES,
    LABEL_COLUMNS,
    POST_RACE_COLUMNS,
    RACE,
    STARTER_KEY,
)
from formbook.features.entries import (
    DAY_ORDER,
    with_field_size,
    with_labels,
    with_race_attributes,
    with_row_order,
)
from formbook.features.history import (
    HISTORY_COLUMNS,
    ENTITY_SPECS,
    hot_entry_keys,
    join_on_entry_id,
    build_entity_histories,
    build_entity_history,
)
from formbook.features.odds import with_odds
from formbook.features.splits import SplitDates, with_split
from formbook.operators.running import WindowScope
from formbook.operators.skew import HotKeys, Key


def build_feature_table(
    entries: DataFrame,
    odds: DataFrame,
    scope: WindowScope = WindowScope.EARLIER_STEPS,
    hot_keys: Mapping[Key, HotKeys] | None = None,
) -> DataFrame:
    """Return every entry with its labels, race attributes, odds and thirty history columns.

    An existing ``field_size`` column from the charts is preserved. Each feature group is computed
    from key columns only, so the full rows are shuffled just once, for the final join.
    """
    entries = with_race_attributes(entries)
    hot_keys = hot_keys or hot_entry_keys(entries)
    histories = build_entity_histories(entries, scope, hot_keys)
    odds_features = _build_odds_features(entries, odds, hot_keys)
    # Each join copies all accumulated columns, so join the narrow DataFrames first.
    joined = join_on_entry_id(
        odds_features, *reversed(histories), entries, rows=hot_keys[RACE].table_rows
    )
    columns = dict.fromkeys(
        ["entry_id", *entries.columns, *odds_features.columns, *HISTORY_COLUMNS]
    )
    return with_labels(joined.select(*(f"`{name}`" for name in columns)))


def build_morning_feature_table(
    entries: DataFrame, odds: DataFrame, cutoff_date: date
) -> DataFrame:
    """Build the feature table for races after ``cutoff_date``, using history from prior days only.

    Older entries contribute to the history features but are filtered out before the final join.
    """
    entries = with_race_attributes(entries)
    hot_keys = hot_entry_keys(entries)
    is_after_cutoff = col("race_date") > cutoff_date
    full_histories = (
        build_entity_history(
            entries,
            spec,
            WindowScope.EARLIER_STEPS,
            DAY_ORDER,
            hot_keys[(spec.key,)],
            ["race_date"],
        )
        for spec in ENTITY_SPECS
    )
    histories = (
        history.where(is_after_cutoff).drop("race_date") for history in full_histories
    )
    new_entries = entries.where(is_after_cutoff)
    odds_features = _build_odds_features(new_entries, odds, hot_keys)
    return with_labels(
        join_on_entry_id(
            new_entries, odds_features, *histories, rows=hot_keys[RACE].table_rows
        )
    )


def _build_odds_features(
    entries: DataFrame, odds: DataFrame, hot_keys: Mapping[Key, HotKeys]
) -> DataFrame:
    starters = entries.select("entry_id", *STARTER_KEY)
    if "field_size" not in entries.columns:
        starters = with_field_size(starters, hot_keys[RACE])
    # Force a sort-merge join: stored odds compress enough to be broadcast, but grow with entries.
    return with_odds(starters, odds.hint("merge"), hot=hot_keys[STARTER_KEY]).drop(
        *STARTER_KEY
    )


def build_ordered_feature_table(
    entries: DataFrame, odds: DataFrame, scope: WindowScope
) -> DataFrame:
    """Build the feature table with a ``row_order`` column, for consumers that need ordered rows."""
    row_numbers = with_row_order(entries).select("entry_id", "row_order")
    # Size both joins by the same row count so they are co-partitioned and the full rows stay put.
    hot_keys = hot_entry_keys(entries)
    feature_table = build_feature_table(entries, odds, scope, hot_keys)
    return join_on_entry_id(feature_table, row_numbers, rows=hot_keys[RACE].table_rows)


def check_no_target_leakage(features: Sequence[str]) -> None:
    """Raise ``ValueError`` if any feature is a post-race or label column."""
    leaking_features = [
        name
        for name in features
        if name.lower() in (*POST_RACE_COLUMNS, *LABEL_COLUMNS)
    ]
    if leaking_features:
        raise ValueError(
            f"Not known before the race, so no features: {', '.join(leaking_features)}"
        )


def select_model_inputs(
    feature_table: DataFrame,
    features: Sequence[str] = FEATURES,
    dates: SplitDates = SplitDates(),
    also: Sequence[str] = (),
) -> DataFrame:
    """Select ``features`` along with each entry's ID, race key, split and label.

    Splits are assigned after history is computed, so validation and test features reflect all
    earlier results. ``also`` lists extra columns to pass through for evaluation.
    """
    check_no_target_leakage(features)
    columns = dict.fromkeys(["entry_id", "race_key", "split", "won", *features, *also])
    return with_split(feature_table, dates).select(*columns)
