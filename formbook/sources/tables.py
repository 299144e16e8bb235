"""Schemas of the input tables, each a Parquet file or folder at ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from formbook.session import get_shuffle_partitions

_BATCH_BYTES_PER_PARTITION = 64 * 2**20

ARCHIVES_SCHEMA = (
    "archive_id bigint, archive_name string, zip_bytes binary, received_at timestamp"
)

RACE_ENTRIES_SCHEMA = """
    entry_id bigint, race_date date, track_code string, race_number int, breed string,
    race_type_text string, age_restrictions string, purse double, distance double,
    dist_unit string, about_dist_flag string, course_id string, surface string,
    class_rating double, track_condition string, weather string, post_time string,
    horse_name string, program_num string, post_pos double, weight double, age double,
    sex string, meds string, equip string, claim_price double, jockey_key string,
    jockey_name string, trainer_key string, trainer_name string, post_official_fin double,
    post_speed_rating double, post_finish_time double, post_final_call_pos double,
    post_final_call_lengths double, post_dollar_odds double, post_win_payoff double,
    loaded_at timestamp"""

MORNING_LINES_SCHEMA = """
    line_id bigint, race_date date, track_code string, race_number int, horse_name string,
    program_num string, morning_line_odds_text string, posted_at timestamp"""

CHART_DOCUMENTS_SCHEMA = (
    "doc_id bigint, file_name string, xml_text string, received_at timestamp"
)

WIN_PREDICTIONS_SCHEMA = (
    "entry_id bigint, model_name string, pred_prob double, scored_at timestamp"
)

RANKER_LOGITS_SCHEMA = "entry_id bigint, run_no int, logit double"

TRACK_CODES_SCHEMA = """
    sheet_row bigint, country string, track_code string, track_name string,
    state_code string"""

SAVED_RANKERS_SCHEMA = """
    ranker_id bigint,
    inputs array<struct<
        feature: string, category: string, fill_value: double, center: double, spread: double>>,
    layers array<struct<weights: array<array<double>>, biases: array<double>>>"""

SCHEMAS = {
    "race_entries": RACE_ENTRIES_SCHEMA,
    "morning_lines": MORNING_LINES_SCHEMA,
    "result_archives": ARCHIVES_SCHEMA,
    "card_archives": ARCHIVES_SCHEMA,
    "chart_documents": CHART_DOCUMENTS_SCHEMA,
    "win_predictions": WIN_PREDICTIONS_SCHEMA,
    "ranker_logits": RANKER_LOGITS_SCHEMA,
    "track_codes": TRACK_CODES_SCHEMA,
    "saved_rankers": SAVED_RANKERS_SCHEMA,
}


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table as a streaming DataFrame."""
    # The file source treats a plain path as a folder; a glob also matches a single file.
    return stream_files(spark, f"{folder}/{{{name}.parquet}}", SCHEMAS[name])


def stream_files(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Stream Parquet files as they arrive at ``path``.

    A backlog is processed in micro-batches sized to the number of shuffle partitions.
    """
    max_bytes = _BATCH_BYTES_PER_PARTITION * get_shuffle_partitions(spark)
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_bytes)
        .parquet(path)
    )
