"""Queries that ingest raw archives and standalone charts into typed tables and audit each file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from formbook.columns import STARTER_KEY
from formbook.plans import etl
from formbook.plans.card_merge import CardTable
from formbook.plans.stages import Stages
from formbook.queries.inputs import load_deliveries
from formbook.sources import archives, audit, cards, charts
from formbook.sources.storage import new_folder_path
from formbook.sources.tables import (
    ARCHIVES_SCHEMA,
    CHART_DOCUMENTS_SCHEMA,
    RACE_ENTRIES_SCHEMA,
    TRACK_CODES_SCHEMA,
)
from formbook.sources.tracks import usa_tracks


def usa_track_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the US track dimension table used to filter every load."""
    track_codes = spark.read.schema(TRACK_CODES_SCHEMA).parquet(
        f"{data_dir}/track_codes.parquet"
    )
    return usa_tracks(track_codes)


def archive_member_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every member of every archive with its size and content hashes."""
    result_archives = spark.read.schema(ARCHIVES_SCHEMA).parquet(
        f"{data_dir}/result_archives.parquet"
    )
    card_archives = spark.read.schema(ARCHIVES_SCHEMA).parquet(
        f"{data_dir}/card_archives.parquet"
    )
    all_archives = result_archives.withColumn("source", lit("charts")).unionByName(
        card_archives.withColumn("source", lit("cards"))
    )
    return archives.member_manifest(all_archives, also=("source",))


def chart_member_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load status and runner count of each result archive member."""
    result_archives = spark.read.schema(ARCHIVES_SCHEMA).parquet(
        f"{data_dir}/result_archives.parquet"
    )
    tracks = usa_track_dimension(spark, data_dir)
    parsed_files = charts.read_chart_archives(result_archives, tracks)
    return audit.member_audit(parsed_files, "entry_rows")


def card_member_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load status and starter count of each nested ZIP in the pre-race archives."""
    card_archives = spark.read.schema(ARCHIVES_SCHEMA).parquet(
        f"{data_dir}/card_archives.parquet"
    )
    tracks = usa_track_dimension(spark, data_dir)
    parsed_files = cards.read_card_archives(card_archives, tracks)
    return audit.member_audit(parsed_files, "starter_rows")


def chart_file_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count chart files per track from file names only, and how many the US filter keeps and drops."""
    result_archives = spark.read.schema(ARCHIVES_SCHEMA).parquet(
        f"{data_dir}/result_archives.parquet"
    )
    tracks = usa_track_dimension(spark, data_dir)
    return charts.file_census(result_archives, tracks)


def chart_document_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each standalone chart's validation status and write failures to a quarantine table."""
    documents = spark.read.schema(CHART_DOCUMENTS_SCHEMA).parquet(
        f"{data_dir}/chart_documents.parquet"
    )
    tracks = usa_track_dimension(spark, data_dir)
    return etl.validate_documents(
        documents, tracks, new_folder_path(spark, "validation")
    )


def chart_race_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the conditions of every Thoroughbred race from the valid standalone charts."""
    documents = spark.read.schema(CHART_DOCUMENTS_SCHEMA).parquet(
        f"{data_dir}/chart_documents.parquet"
    )
    tracks = usa_track_dimension(spark, data_dir)
    parsed_files = charts.read_chart_documents(documents, tracks)
    return charts.chart_races(parsed_files, ["doc_id"])


def chart_runner_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each Thoroughbred runner, its connections and its result from valid standalone charts."""
    documents = spark.read.schema(CHART_DOCUMENTS_SCHEMA).parquet(
        f"{data_dir}/chart_documents.parquet"
    )
    tracks = usa_track_dimension(spark, data_dir)
    parsed_files = charts.read_chart_documents(documents, tracks)
    return charts.chart_runners(parsed_files, ["doc_id"])


def card_starters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every starter and its raw odds string from the valid pre-race cards."""
    card_archives = spark.read.schema(ARCHIVES_SCHEMA).parquet(
        f"{data_dir}/card_archives.parquet"
    )
    tracks = usa_track_dimension(spark, data_dir)
    parsed_files = cards.read_card_archives(card_archives, tracks)
    return cards.listed_starters(parsed_files)


def chart_entries_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the result archives into the persisted table of US Thoroughbred runners."""
    stages = Stages(spark, new_folder_path(spark, "chart-load"))
    result_archives = spark.read.schema(ARCHIVES_SCHEMA).parquet(
        f"{data_dir}/result_archives.parquet"
    )
    tracks = usa_track_dimension(spark, data_dir)
    return etl.load_chart_entries(result_archives, tracks, stages).table


def morning_lines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pre-race archives into the persisted odds table, one row per starter."""
    stages = Stages(spark, new_folder_path(spark, "card-load"))
    card_archives = spark.read.schema(ARCHIVES_SCHEMA).parquet(
        f"{data_dir}/card_archives.parquet"
    )
    tracks = usa_track_dimension(spark, data_dir)
    return etl.load_morning_lines(card_archives, tracks, stages).table


def archive_etl_run(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the ETL on the result and pre-race archives and return the load report for each."""
    output_dir = folder or new_folder_path(spark, "etl")
    return etl.run_etl(
        load_deliveries(spark, data_dir), output_dir, resume=folder is not None
    ).report


def chart_card_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the standalone charts into the entries table by race card and return the result."""
    table = CardTable(spark, folder or new_folder_path(spark, "merged-entries"))
    entries = spark.read.schema(RACE_ENTRIES_SCHEMA).parquet(
        f"{data_dir}/race_entries.parquet"
    )
    table.create(entries)
    documents = spark.read.schema(CHART_DOCUMENTS_SCHEMA).parquet(
        f"{data_dir}/chart_documents.parquet"
    )
    tracks = usa_track_dimension(spark, data_dir)
    table.merge(documents, tracks)
    return table.read().select(
        "origin",
        "source_id",
        "entry_idx",
        *STARTER_KEY,
        "jockey_key",
        "trainer_key",
        "post_official_fin",
        "post_speed_rating",
        "post_win_payoff",
    )
