"""Streaming queries that run until they have processed all available input in a data directory.

Passing the ``folder`` of a previous run resumes from its checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formbook.models.rankers import newest_ranker
from formbook.plans.stages import Stages
from formbook.queries.history import pre_race_model_inputs
from formbook.queries.ingestion import usa_track_dimension
from formbook.sources.storage import new_folder_path, create_local_df
from formbook.sources.tables import (
    RACE_ENTRIES_SCHEMA,
    SAVED_RANKERS_SCHEMA,
    WIN_PREDICTIONS_SCHEMA,
    stream_files,
    stream_table,
)
from formbook.streaming.form import HorseForm, PersonForm
from formbook.streaming.ingest import ArchiveIngest, ChartIngest
from formbook.streaming.monitoring import BettingLedger, ModelMonitor
from formbook.streaming.odds import FirstListings, OddsJoin
from formbook.streaming.scoring import CardScoring


def stream_chart_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest each standalone chart exactly once as it arrives and return the entries table."""
    documents = stream_table(spark, data_dir, "chart_documents")
    tracks = usa_track_dimension(spark, data_dir)
    folder = folder or new_folder_path(spark, "chart-stream")
    return ChartIngest(documents, tracks, folder).catch_up()


def stream_archive_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest result archives as they arrive and return the per-archive ingestion log."""
    archives = stream_table(spark, data_dir, "result_archives")
    tracks = usa_track_dimension(spark, data_dir)
    folder = folder or new_folder_path(spark, "archive-stream")
    return ArchiveIngest(archives, tracks, folder).catch_up()


def stream_morning_line_dedup(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Deduplicate streamed morning lines, keeping each starter's first listing and listing count."""
    morning_lines = stream_table(spark, data_dir, "morning_lines")
    folder = folder or new_folder_path(spark, "line-stream")
    return FirstListings(morning_lines, folder).catch_up()


def stream_odds_join(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Join the results stream to the odds stream, regardless of arrival order."""
    entries = stream_table(spark, data_dir, "race_entries")
    morning_lines = stream_table(spark, data_dir, "morning_lines")
    folder = folder or new_folder_path(spark, "odds-stream")
    return OddsJoin(entries, morning_lines, folder).catch_up()


def stream_horse_form(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute each horse's current form from the entries stream."""
    entries = stream_table(spark, data_dir, "race_entries")
    folder = folder or new_folder_path(spark, "horse-stream")
    return HorseForm(entries, folder).catch_up()


def stream_jockey_trainer_form(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute each jockey's and trainer's career totals and current form from the entries stream."""
    entries = stream_table(spark, data_dir, "race_entries")
    folder = folder or new_folder_path(spark, "person-stream")
    return PersonForm(entries, folder).catch_up()


def stream_card_scoring(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream the persisted model inputs and score them with the latest saved ranker."""
    saved_rankers = spark.read.schema(SAVED_RANKERS_SCHEMA).parquet(
        f"{data_dir}/saved_rankers.parquet"
    )
    ranker = newest_ranker(saved_rankers)
    if ranker is None:
        schema = "entry_id bigint, race_key string, score double, pred_prob double"
        return create_local_df(spark, [], schema)
    stages = Stages(
        spark, folder or new_folder_path(spark, "scoring-stream"), run_id="streamed"
    )
    persisted_inputs = stages.table(
        "inputs", lambda: pre_race_model_inputs(spark, data_dir)
    )
    input_stream = stream_files(spark, stages.path("inputs"), persisted_inputs.schema)
    return CardScoring(input_stream, ranker, stages.folder).catch_up()


def stream_model_monitor(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute weekly calibration and loss metrics per model as predictions are logged."""
    predictions = stream_table(spark, data_dir, "win_predictions")
    entries = spark.read.schema(RACE_ENTRIES_SCHEMA).parquet(
        f"{data_dir}/race_entries.parquet"
    )
    folder = folder or new_folder_path(spark, "monitor-stream")
    return ModelMonitor(predictions, entries, folder).catch_up()


def stream_betting_ledger(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Aggregate daily bets, wins and profit per model, settling bets as results arrive."""
    entries = stream_table(spark, data_dir, "race_entries")
    predictions = spark.read.schema(WIN_PREDICTIONS_SCHEMA).parquet(
        f"{data_dir}/win_predictions.parquet"
    )
    folder = folder or new_folder_path(spark, "ledger-stream")
    return BettingLedger(entries, predictions, folder).catch_up()
