"""Race-level validation of stored results before they are used for training or backtesting."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    row_number,
    when,
)

from formbook.columns import RACE, STARTER_KEY
from formbook.functions.racing import race_key, won
from formbook.operators.groups import first_row_per_group, salted_lookup_join
from formbook.operators.skew import HotKeys, find_hot_values, repartition_by_size
from formbook.sources.storage import ScratchSpace, write_table

DUPLICATE_REASON = "repeat"

# Load metadata differs between two loads of the same row, so deduplication ignores it.
_LOAD_COLUMNS = ("entry_id", "loaded_at")


class ValidationResult(NamedTuple):
    clean: DataFrame
    quarantine: DataFrame
    report: DataFrame


def validate_results(entries: DataFrame, folder: str) -> ValidationResult:
    """Write ``clean_entries`` and ``quarantine`` to ``folder``, and reconcile row counts per race.

    Duplicates of a previously loaded row are quarantined with reason ``repeat``. The remaining rows
    of a race are either all clean or all quarantined with the reason from ``find_invalid_races``.
    """
    hot_keys = find_hot_values(entries, RACE, ["entry_id"])
    with ScratchSpace(entries.sparkSession, "validation") as scratch:
        validated = _validate_with_windows(
            entries.where(~hot_keys.match) if hot_keys.hashes else entries, hot_keys
        )
        if hot_keys.hashes:
            validated = validated.unionByName(
                _validate_with_joins(entries.where(hot_keys.match), hot_keys, scratch)
            )
        validated = scratch.store(validated)
        valid = validated.where(isnull("reason"))
        invalid = validated.where(isnotnull("reason"))
        clean = write_table(valid.drop("reason"), f"{folder}/clean_entries")
        quarantine = write_table(invalid, f"{folder}/quarantine")
    return ValidationResult(
        clean, quarantine, _build_report(entries, clean, quarantine)
    )


def _validate_with_windows(entries: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Add ``reason`` to non-skewed races. All windows share one shuffle and one sort."""
    partitioned = repartition_by_size(
        entries.repartition(*RACE), RACE, hot_keys.table_rows
    )
    dedup_window = Window.partitionBy(*_get_dedup_columns(entries)).orderBy("entry_id")
    starter_window = Window.partitionBy(*STARTER_KEY)
    race_window = Window.partitionBy(*RACE)
    is_first = col("_runs")
    failure_reason = _first_failure_reason(
        F.max("_named_rows").over(race_window),
        count_if(is_first).over(race_window),
        bool_or(won() == 1).over(race_window),
        bool_or(_is_unpaid_winner()).over(race_window),
    )
    return (
        partitioned.withColumn("_runs", row_number().over(dedup_window) == 1)
        .withColumn(
            "_named_rows",
            count_if(is_first & isnotnull("horse_name")).over(starter_window),
        )
        .select(
            *entries.columns,
            when(is_first, failure_reason).otherwise(DUPLICATE_REASON).alias("reason"),
        )
    )


def _validate_with_joins(
    entries: DataFrame, hot_keys: HotKeys, scratch: ScratchSpace
) -> DataFrame:
    """Add ``reason`` to skewed races that are too large for one task."""
    deduplicated = scratch.store(
        first_row_per_group(entries, _get_dedup_columns(entries), ["entry_id"])
    )
    duplicates = entries.join(deduplicated.select("entry_id"), "entry_id", "anti")
    validated = salted_lookup_join(
        deduplicated, find_invalid_races(deduplicated), hot_keys, "left"
    )
    return validated.unionByName(duplicates.withColumn("reason", lit(DUPLICATE_REASON)))


def _get_dedup_columns(entries: DataFrame) -> list[str]:
    """Return the columns that identify duplicate rows, starting with the starter key."""
    return [
        *STARTER_KEY,
        *(
            name
            for name in entries.columns
            if name not in (*STARTER_KEY, *_LOAD_COLUMNS)
        ),
    ]


def find_invalid_races(runners: DataFrame) -> DataFrame:
    """Return the races that are invalid for training or betting, with the first failure ``reason``.

    Dead heats and non-winners with a payoff do not fail validation.
    """
    starter_stats = runners.groupBy(*STARTER_KEY).agg(
        count("*").alias("rows"),
        count("horse_name").alias("named_rows"),
        bool_or(won() == 1).alias("won"),
        bool_or(_is_unpaid_winner()).alias("won_unpaid"),
    )
    reason = _first_failure_reason(
        F.max("named_rows"), F.sum("rows"), bool_or("won"), bool_or("won_unpaid")
    )
    return (
        starter_stats.groupBy(*RACE)
        .agg(reason.alias("reason"))
        .where(isnotnull("reason"))
    )


def _first_failure_reason(
    max_rows_per_horse: Column,
    runner_count: Column,
    has_winner: Column,
    has_unpaid_winner: Column,
) -> Column:
    return (
        when(max_rows_per_horse > 1, "horse_twice")
        .when(runner_count == 1, "lone_runner")
        .when(~has_winner, "no_winner")
        .when(has_unpaid_winner, "unpaid_winner")
    )


def _is_unpaid_winner() -> Column:
    return (won() == 1) & (coalesce("post_win_payoff", lit(0.0)) <= 0)


def _build_report(
    entries: DataFrame, clean: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Reconcile each race's input row count with the row counts in the output tables."""
    output_rows = quarantine.unionByName(clean, allowMissingColumns=True)
    output_rows = output_rows.select(
        *RACE, "reason", won().alias("won"), lit(True).alias("written")
    )
    input_rows = entries.select(*RACE, lit(False).alias("written"))
    is_written = col("written")
    is_duplicate = col("reason").eqNullSafe(DUPLICATE_REASON)
    return (
        output_rows.unionByName(input_rows, allowMissingColumns=True)
        .groupBy(race_key().alias("race_key"))
        .agg(
            count_if(~is_written).alias("entries"),
            count_if(is_duplicate).alias("repeated_rows"),
            count_if(~is_duplicate & (col("won") == 1)).alias("winners"),
            F.max(when(~is_duplicate, col("reason"))).alias("reason"),
            count_if(is_written & isnull("reason")).alias("clean_rows"),
            count("reason").alias("quarantined_rows"),
        )
    )
