"""Point-in-time history of horses, jockeys and trainers, and the feature tables built on it.

Unless a query states that it uses earlier races only, history is computed over all preceding rows,
including rows of the same race that were loaded earlier.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from formbook.columns import STARTER_KEY
from formbook.features import history
from formbook.features.entries import with_race_attributes
from formbook.features.table import select_model_inputs, build_ordered_feature_table
from formbook.operators.running import WindowScope
from formbook.plans.etl import run_etl
from formbook.plans.history_refresh import HistoryTable
from formbook.queries.entries import morning_line_odds
from formbook.queries.inputs import load_deliveries, features
from formbook.sources.storage import materialize, new_folder_path, write_table
from formbook.sources.tables import MORNING_LINES_SCHEMA, RACE_ENTRIES_SCHEMA

FIRST_BUILD_AT = datetime(2023, 11, 1, tzinfo=timezone.utc)


def _load_row_history(
    spark: SparkSession, data_dir: str, role: history.EntitySpec
) -> DataFrame:
    entries = spark.read.schema(RACE_ENTRIES_SCHEMA).parquet(
        f"{data_dir}/race_entries.parquet"
    )
    entries = with_race_attributes(entries)
    return history.build_entity_history(entries, role, WindowScope.EARLIER_ROWS)


def horse_career_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry with its horse's prior starts, wins and top-three finishes."""
    return _load_row_history(spark, data_dir, history.HORSE).select(
        "entry_id", *history.HORSE_CAREER_COLUMNS
    )


def horse_recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry with its horse's recent speed and finishes, best speed and days of rest."""
    return _load_row_history(spark, data_dir, history.HORSE).select(
        "entry_id", *history.HORSE_FORM_COLUMNS
    )


def horse_context_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry with its horse's record for the same surface, distance bucket and track."""
    horse_history = _load_row_history(spark, data_dir, history.HORSE)
    return horse_history.select("entry_id", *history.HORSE_CONTEXT_COLUMNS)


def trainer_horse_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry with the prior starts and wins of its trainer-horse pair."""
    horse_history = _load_row_history(spark, data_dir, history.HORSE)
    return horse_history.select("entry_id", *history.TRAINER_HORSE_COLUMNS)


def jockey_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry with its jockey's prior mounts, rates and form over the last 50 mounts."""
    return _load_row_history(spark, data_dir, history.JOCKEY)


def trainer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry with its trainer's prior starts, win rate and form over the last 50 starts."""
    return _load_row_history(spark, data_dir, history.TRAINER)


def race_prior_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 30 history columns from earlier races only."""
    entries = spark.read.schema(RACE_ENTRIES_SCHEMA).parquet(
        f"{data_dir}/race_entries.parquet"
    )
    entries = with_race_attributes(entries)
    return history.build_history_table(entries, WindowScope.EARLIER_STEPS)


def same_race_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the horses, jockeys and trainers whose row-level history leaks a same-race result."""
    entries = spark.read.schema(RACE_ENTRIES_SCHEMA).parquet(
        f"{data_dir}/race_entries.parquet"
    )
    return history.detect_same_race_leakage(entries)


def starter_form_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each listed starter to its horse's form before race day, whether or not it ran."""
    morning_lines = spark.read.schema(MORNING_LINES_SCHEMA).parquet(
        f"{data_dir}/morning_lines.parquet"
    )
    starters = morning_lines.groupBy(*STARTER_KEY).agg(
        F.min("line_id").alias("line_id")
    )
    entries = spark.read.schema(RACE_ENTRIES_SCHEMA).parquet(
        f"{data_dir}/race_entries.parquet"
    )
    return history.join_form_as_of_race_day(
        starters.select("line_id", *STARTER_KEY), entries, "line_id"
    )


def pre_race_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 41 model input features, using earlier races only, with the label and split."""
    return select_model_inputs(features(spark, data_dir))


def feature_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize every entry with its labels, odds, chronological row number and history."""
    entries = spark.read.schema(RACE_ENTRIES_SCHEMA).parquet(
        f"{data_dir}/race_entries.parquet"
    )
    odds = morning_line_odds(spark, data_dir)
    feature_table = build_ordered_feature_table(entries, odds, WindowScope.EARLIER_ROWS)
    return materialize(
        feature_table.drop("distance", "dist_unit", "loaded_at"), "feature-table"
    )


def archives_to_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL on both archive types and write the feature table alongside its output tables."""
    folder = new_folder_path(spark, "archive-features")
    etl_result = run_etl(load_deliveries(spark, data_dir), folder)
    feature_table = build_ordered_feature_table(
        etl_result.identified_entries(), etl_result.odds, WindowScope.EARLIER_ROWS
    )
    return write_table(feature_table.drop("entry_id"), f"{folder}/feature_table")


def feature_table_refresh(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    first_build_at: datetime = FIRST_BUILD_AT,
) -> DataFrame:
    """Build the history table from entries loaded before ``first_build_at``, then merge the rest."""
    entries = spark.read.schema(RACE_ENTRIES_SCHEMA).parquet(
        f"{data_dir}/race_entries.parquet"
    )
    is_initial_load = col("loaded_at") < first_build_at
    history_table = HistoryTable(
        spark, folder or new_folder_path(spark, "history"), WindowScope.EARLIER_ROWS
    )
    history_table.create(entries.where(is_initial_load))
    history_table.merge(entries.where(~is_initial_load))
    return history_table.read()
