"""Segment sizes stay bounded as a hot key grows, regardless of the shuffle partition count."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from formbook.operators import skew
from formbook.operators.running import (
    RollingMean,
    WindowScope,
    RowOrdering,
    RunningSum,
    with_running_measures,
)
from formbook.operators.skew import (
    MIN_ROWS_SETTING,
    SEGMENT,
    TASK_ROWS_SETTING,
    global_hot_key,
    find_hot_values,
    with_segments,
)

ROWS_PER_TASK = 200
ID_TIMELINE = RowOrdering(("id",))


@pytest.fixture(autouse=True)
def small_tasks(set_conf):
    set_conf("spark.sql.shuffle.partitions", "1")
    set_conf(MIN_ROWS_SETTING, "128")
    set_conf(TASK_ROWS_SETTING, ROWS_PER_TASK)


def make_synthetic_starts(spark, num_rows, num_trainers):
    return spark.range(num_rows).withColumn("trainer", col("id") % num_trainers)


@pytest.mark.parametrize("rows", [2000, 8000])
def test_segment_size_does_not_grow_with_table_size(spark, rows):
    starts_df = make_synthetic_starts(spark, rows, 2)
    for hot_keys in (
        find_hot_values(starts_df, ["trainer"], ["id"]),
        global_hot_key(starts_df, ["id"]),
    ):
        sizes_df = (
            with_segments(starts_df, hot_keys, ["id"])
            .groupBy(*hot_keys.key, SEGMENT)
            .count()
        )
        # Segment boundaries are estimated from a sample, so sizes vary slightly.
        assert sizes_df.agg(F.max("count")).first()[0] < 1.25 * ROWS_PER_TASK


def test_every_key_exceeding_task_row_limit_is_hot(spark):
    starts_df = make_synthetic_starts(spark, 20 * (ROWS_PER_TASK + 1), 20)
    assert len(find_hot_values(starts_df, ["trainer"], ["id"]).hashes) == 20


def test_segment_count_is_capped(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_SEGMENTS", 10)
    assert (
        find_hot_values(
            make_synthetic_starts(spark, 8000, 2), ["trainer"], ["id"]
        ).segment_rows
        == 800
    )


def test_hot_key_running_measures_are_exact_with_bounded_task_size(spark):
    measures = {"starts": RunningSum(lit(1)), "form": RollingMean(col("id"), 3)}
    starts_df = make_synthetic_starts(spark, 8000, 1)
    result_df = with_running_measures(
        starts_df, ["trainer"], measures, ID_TIMELINE, WindowScope.THROUGH_ROW
    )
    result_pdf = (
        result_df.withColumn("task", spark_partition_id()).toPandas().sort_values("id")
    )
    assert list(result_pdf.starts) == list(range(1, 8001))
    assert list(result_pdf.form) == [0, 0.5, *range(1, 7999)]
    # Segments are hash-partitioned, so a few may end up in the same task.
    assert result_pdf.task.value_counts().max() < 6 * ROWS_PER_TASK
