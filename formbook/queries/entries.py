"""Queries for race entries, their attributes and labels, and their morning-line odds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formbook.columns import STARTER_KEY
from formbook.features import odds, splits
from formbook.features.entries import (
    with_field_size,
    with_labels,
    with_race_attributes,
    with_row_order,
)
from formbook.plans.result_validation import validate_results
from formbook.sources.storage import new_folder_path
from formbook.sources.tables import (
    MORNING_LINES_SCHEMA,
    RACE_ENTRIES_SCHEMA,
    TRACK_CODES_SCHEMA,
)
from formbook.sources.tracks import filter_us_thoroughbreds, usa_tracks


def us_thoroughbred_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries in Thoroughbred races at US tracks, with the track name and state."""
    track_codes = spark.read.schema(TRACK_CODES_SCHEMA).parquet(
        f"{data_dir}/track_codes.parquet"
    )
    tracks = usa_tracks(track_codes)
    entries = spark.read.schema(RACE_ENTRIES_SCHEMA).parquet(
        f"{data_dir}/race_entries.parquet"
    )
    us_entries = filter_us_thoroughbreds(entries, tracks)
    return us_entries.select("entry_id", *STARTER_KEY, "track_name", "state_code")


def race_result_validation(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write clean entries, quarantine duplicates and invalid races, and return a per-race report."""
    entries = spark.read.schema(RACE_ENTRIES_SCHEMA).parquet(
        f"{data_dir}/race_entries.parquet"
    )
    return validate_results(
        entries, folder or new_folder_path(spark, "validation")
    ).report


def entry_race_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's distance in furlongs, distance bucket, race class and field size."""
    entries = spark.read.schema(RACE_ENTRIES_SCHEMA).parquet(
        f"{data_dir}/race_entries.parquet"
    )
    enriched = with_field_size(with_race_attributes(entries))
    return enriched.select(
        "entry_id", "distance_furlongs", "sprint_route", "race_class", "field_size"
    )


def entry_labels_and_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's labels, race key and chronological row number."""
    entries = spark.read.schema(RACE_ENTRIES_SCHEMA).parquet(
        f"{data_dir}/race_entries.parquet"
    )
    labeled = with_labels(with_row_order(entries))
    return labeled.select("entry_id", "won", "in_the_money", "race_key", "row_order")


def morning_line_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first listing for each starter, with decimal odds and implied probability."""
    morning_lines = spark.read.schema(MORNING_LINES_SCHEMA).parquet(
        f"{data_dir}/morning_lines.parquet"
    )
    return odds.deduplicate_persisted_listings(morning_lines)


def entry_odds_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join entries to their morning-line ID and odds on the starter key."""
    morning_lines = morning_line_odds(spark, data_dir)
    entries = spark.read.schema(RACE_ENTRIES_SCHEMA).parquet(
        f"{data_dir}/race_entries.parquet"
    )
    entries_with_odds = odds.with_odds(entries, morning_lines, also=["line_id"])
    return entries_with_odds.select(
        "entry_id", "line_id", odds.DECIMAL_ODDS, odds.IMPLIED_PROB
    )


def odds_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of entries that have valid odds."""
    entries = spark.read.schema(RACE_ENTRIES_SCHEMA).parquet(
        f"{data_dir}/race_entries.parquet"
    )
    return odds.compute_odds_coverage(entries, morning_line_odds(spark, data_dir))


def odds_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per track, entries with missing odds by reason and listed starters that never ran."""
    entries = spark.read.schema(RACE_ENTRIES_SCHEMA).parquet(
        f"{data_dir}/race_entries.parquet"
    )
    return odds.summarize_missing_odds(entries, morning_line_odds(spark, data_dir))


def time_split_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training, validation and test splits, and return a summary of each."""
    entries = spark.read.schema(RACE_ENTRIES_SCHEMA).parquet(
        f"{data_dir}/race_entries.parquet"
    )
    written_splits = splits.write_splits(entries, new_folder_path(spark, "splits"))
    return splits.summarize_splits(written_splits)
