"""Track reference data and filters for Thoroughbred racing in the United States."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, monotonically_increasing_id, upper

from formbook.operators.groups import first_row_per_group

USA = "USA"
THOROUGHBRED = "TB"


def read_track_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV (with header) of country, code, name and state as a ``track_codes`` table."""
    schema = "country string, track_code string, track_name string, state_code string"
    # A multiLine CSV is not splittable, so the generated ids follow the file's row order.
    raw_df = spark.read.csv(
        path, schema=schema, header=True, multiLine=True, escape='"'
    )
    return raw_df.select(monotonically_increasing_id().alias("sheet_row"), "*")


def usa_tracks(track_codes: DataFrame) -> DataFrame:
    """Return US tracks deduplicated by upper-cased code, keeping the highest ``sheet_row``."""
    usa_tracks = track_codes.where(
        (col("country") == USA) & col("track_code").isNotNull()
    )
    deduplicated = first_row_per_group(
        usa_tracks.withColumn("track_code", upper("track_code")),
        ["track_code"],
        [desc("sheet_row")],
    )
    return deduplicated.select("track_code", "track_name", "state_code")


def with_usa_flag(df: DataFrame, tracks: DataFrame) -> DataFrame:
    """Add an ``is_usa`` column indicating whether the row's ``track_code`` is in ``tracks``."""
    usa_lookup = tracks.select("track_code", lit(True).alias("is_usa"))
    return df.join(usa_lookup, "track_code", "left").fillna({"is_usa": False})


def filter_us_thoroughbreds(entries: DataFrame, tracks: DataFrame) -> DataFrame:
    """Filter to Thoroughbred entries at ``tracks`` and add the track name and state."""
    return entries.where(col("breed") == THOROUGHBRED).join(tracks, "track_code")
