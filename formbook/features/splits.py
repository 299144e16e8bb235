"""Date-based train, validation and test splits."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from formbook.features.profiling import size_and_dates
from formbook.functions.dates import month_start, week_start
from formbook.sources.storage import create_local_df, write_table

TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")
MONTH_COLUMN = "month_start"


@dataclass(frozen=True)
class SplitDates:
    """Inclusive end date of each split. Each split starts the day after the previous one ends."""

    train_end: date = date(2023, 8, 31)
    validation_end: date = date(2023, 10, 31)
    test_end: date = date(2023, 12, 31)

    def __post_init__(self) -> None:
        if not self.train_end <= self.validation_end <= self.test_end:
            raise ValueError(
                f"The periods must end in the order {', '.join(SPLITS)}: {self}"
            )


def with_month(entries: DataFrame) -> DataFrame:
    """Add ``month_start``, the partition column for stored features."""
    return entries.withColumn(MONTH_COLUMN, month_start("race_date"))


def with_split(
    entries: DataFrame, dates: SplitDates = SplitDates(), date_column: str = "race_date"
) -> DataFrame:
    """Add the ``split`` column and drop entries after the test period."""
    entry_date = col(date_column)
    split = (
        when(entry_date <= dates.train_end, TRAIN)
        .when(entry_date <= dates.validation_end, VALIDATION)
        .otherwise(TEST)
    )
    return entries.where(entry_date <= dates.test_end).withColumn("split", split)


def filter_train_period(df: DataFrame, dates: SplitDates = SplitDates()) -> DataFrame:
    """Filter to the training period with a date predicate that is pushed down to the scan."""
    return df.where(col("race_date") <= dates.train_end)


def filter_splits(df: DataFrame, *splits: str) -> DataFrame:
    """Return the rows whose ``split`` is in ``splits``."""
    return df.where(col("split").isin(*splits))


def write_splits(
    entries: DataFrame, folder: str, dates: SplitDates = SplitDates()
) -> DataFrame:
    """Write all three splits to ``<folder>/entries/split=<name>`` in one pass and return them."""
    return write_table(
        with_split(entries, dates), f"{folder}/entries", partition_by=["split"]
    )


def summarize_splits(df: DataFrame) -> DataFrame:
    """Return the entry count, race count and date range of each split, including empty splits."""
    stats = df.groupBy("split").agg(*size_and_dates())
    splits = create_local_df(
        df.sparkSession, [(name,) for name in SPLITS], "split string"
    )
    return splits.join(stats, "split", "left").fillna(0, ["entries", "races"])


def count_weekly_entries(df: DataFrame) -> DataFrame:
    """Count entries per split and week (Monday to Sunday)."""
    by_week = df.groupBy("split", week_start("race_date").alias("week_start"))
    return by_week.agg(count("*").alias("entries"))
