"""Sanity checks and descriptive reports on entries and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formbook.features import profiling, splits
from formbook.features.entries import with_race_attributes
from formbook.operators.running import WindowScope
from formbook.queries.inputs import features
from formbook.sources.tables import RACE_ENTRIES_SCHEMA


def entry_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, race count, date range and overall win rate of the entries table."""
    entries = spark.read.schema(RACE_ENTRIES_SCHEMA).parquet(
        f"{data_dir}/race_entries.parquet"
    )
    return profiling.table_summary(entries)


def race_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries per race class and rank the classes by descending count."""
    entries = spark.read.schema(RACE_ENTRIES_SCHEMA).parquet(
        f"{data_dir}/race_entries.parquet"
    )
    return profiling.race_class_counts(with_race_attributes(entries))


def field_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for field size, counting runners with a non-null name."""
    entries = spark.read.schema(RACE_ENTRIES_SCHEMA).parquet(
        f"{data_dir}/race_entries.parquet"
    )
    return profiling.field_size_stats(entries)


def field_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count races by field size, the number of runners with a non-null name."""
    entries = spark.read.schema(RACE_ENTRIES_SCHEMA).parquet(
        f"{data_dir}/race_entries.parquet"
    )
    return profiling.field_size_histogram(entries)


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries per calendar month."""
    entries = spark.read.schema(RACE_ENTRIES_SCHEMA).parquet(
        f"{data_dir}/race_entries.parquet"
    )
    return profiling.monthly_volume(entries)


def weekly_volume_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries per week within the training, validation and test splits."""
    entries = spark.read.schema(RACE_ENTRIES_SCHEMA).parquet(
        f"{data_dir}/race_entries.parquet"
    )
    return splits.count_weekly_entries(splits.with_split(entries))


def approx_monthly_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of races, horses, jockeys and trainers per month and overall."""
    entries = spark.read.schema(RACE_ENTRIES_SCHEMA).parquet(
        f"{data_dir}/race_entries.parquet"
    )
    return profiling.approximate_distincts(entries)


def feature_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by descending null rate in the feature table built with row-based windows."""
    return profiling.feature_missingness(
        features(spark, data_dir, WindowScope.EARLIER_ROWS)
    )
