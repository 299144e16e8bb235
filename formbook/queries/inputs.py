"""Helpers that load shared query inputs from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formbook.features.odds import deduplicate_persisted_listings
from formbook.features.table import build_feature_table
from formbook.models.dataset import ModelData
from formbook.operators.running import WindowScope
from formbook.plans.etl import Deliveries
from formbook.sources.tables import (
    ARCHIVES_SCHEMA,
    MORNING_LINES_SCHEMA,
    RACE_ENTRIES_SCHEMA,
    TRACK_CODES_SCHEMA,
)


def load_deliveries(spark: SparkSession, data_dir: str) -> Deliveries:
    """Load the result archives, pre-race card archives and track codes."""
    result_archives = spark.read.schema(ARCHIVES_SCHEMA).parquet(
        f"{data_dir}/result_archives.parquet"
    )
    card_archives = spark.read.schema(ARCHIVES_SCHEMA).parquet(
        f"{data_dir}/card_archives.parquet"
    )
    track_codes = spark.read.schema(TRACK_CODES_SCHEMA).parquet(
        f"{data_dir}/track_codes.parquet"
    )
    return Deliveries(result_archives, card_archives, track_codes)


def features(
    spark: SparkSession, data_dir: str, scope: WindowScope = WindowScope.EARLIER_STEPS
) -> DataFrame:
    """Build the feature table from the persisted race entries and morning lines."""
    morning_lines = spark.read.schema(MORNING_LINES_SCHEMA).parquet(
        f"{data_dir}/morning_lines.parquet"
    )
    odds = deduplicate_persisted_listings(morning_lines)
    entries = spark.read.schema(RACE_ENTRIES_SCHEMA).parquet(
        f"{data_dir}/race_entries.parquet"
    )
    return build_feature_table(entries, odds, scope)


def load_model_data(spark: SparkSession, data_dir: str) -> ModelData:
    """Return the materialized model inputs with their fitted preprocessing."""
    return ModelData.from_features(features(spark, data_dir))
