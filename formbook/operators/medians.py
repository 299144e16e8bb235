"""Exact and approximate medians of many columns at once."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from formbook.operators.running import (
    WindowScope,
    RowOrdering,
    RunningSum,
    with_running_measures,
)
from formbook.sources.storage import cached


@dataclass(frozen=True)
class ColumnSummary:
    """Counts, median, mean and sum of squared deviations for a numeric column."""

    name: str
    values: int
    nulls: int
    distinct: int
    median: float
    mean: float
    squared_deviations: float


def summarize_columns(df: DataFrame, columns: Sequence[str]) -> list[ColumnSummary]:
    """Return summaries with exact medians in the order given, omitting all-null columns.

    Spark's ``median`` collects all distinct values of a column in one task. This builds a histogram
    instead and finds the median from its cumulative counts, split across tasks when needed.
    """
    value = col("value")
    weight = col("weight")
    non_null_count = col("values")
    histogram = (
        _unpivot(df, columns).groupBy("column", "value").agg(count("*").alias("weight"))
    )
    with cached(histogram):
        non_null_weight = F.sum(when(value.isNotNull(), weight))
        column_stats = histogram.groupBy("column").agg(
            non_null_weight.alias("values"),
            (F.sum(weight) - non_null_weight).alias("nulls"),
            (F.sum(value * weight) / non_null_weight).alias("mean"),
        )
        cumulative_df = with_running_measures(
            histogram.where(value.isNotNull()),
            ["column"],
            {"reached": RunningSum(weight)},
            RowOrdering(("value",)),
            WindowScope.THROUGH_ROW,
        )
        lower_median = F.min(when(2 * col("reached") >= non_null_count, value))
        upper_median = F.min(when(2 * col("reached") > non_null_count, value))
        summaries = (
            cumulative_df.join(broadcast(column_stats), "column")
            .groupBy(*column_stats.columns)
            .agg(
                count("*").alias("distinct"),
                (lower_median / 2 + upper_median / 2).alias("median"),
                F.sum(weight * (value - col("mean")) ** 2).alias("squared_deviations"),
            )
            .collect()
        )
    return [
        ColumnSummary(
            columns[row.column],
            row.values,
            row.nulls,
            row.distinct,
            row.median,
            row.mean,
            row.squared_deviations,
        )
        for row in sorted(summaries)
    ]


def approximate_medians(
    df: DataFrame, columns: Sequence[str], accuracy: int = 4000
) -> DataFrame:
    """Estimate each column's median in one pass, with relative rank error at most 1 / ``accuracy``.

    All-null columns are omitted from the result.
    """
    return (
        _unpivot(df, columns)
        .where(isnotnull("value"))
        .groupBy("column")
        .agg(
            count("*").alias("n_values"),
            percentile_approx("value", 0.5, accuracy).alias("approx_median"),
        )
        .withColumn("column", lit(list(columns))[col("column")])
    )


def _unpivot(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to one row per cell, with its ``column`` index and ``value``."""
    values = array(*columns).cast("array<double>")
    return df.select(posexplode(values).alias("column", "value"))
