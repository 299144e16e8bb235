"""Task sizes stay bounded as tables grow, regardless of the session's shuffle partition count."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, concat, lit, spark_partition_id

from formbook.features.entries import with_field_size
from formbook.features.history import hot_entry_keys
from formbook.features.odds import deduplicate_listings, with_odds
from formbook.operators.skew import MIN_ROWS_SETTING, TASK_ROWS_SETTING
from formbook.queries import history
from tests.support.tables import assert_same_rows, collect_rows
from tests.test_query_plans import get_plan_operators

ROWS_PER_TASK = 200


@pytest.fixture
def one_shuffle_partition(set_conf):
    set_conf("spark.sql.shuffle.partitions", "1")
    set_conf(MIN_ROWS_SETTING, "128")


def assert_rows_match_with_small_tasks(df, expected):
    rows = collect_rows(df.withColumn("task", spark_partition_id()))
    partition_ids = [row.pop("task") for row in rows]
    assert (
        max(map(partition_ids.count, set(partition_ids)))
        < 2 * ROWS_PER_TASK
        < len(rows)
    )
    assert_same_rows(rows, expected)


@pytest.mark.parametrize(
    "query", [history.horse_context_history, history.pre_race_model_inputs]
)
def test_history_is_partitioned_by_size_without_extra_shuffles(
    spark, small_dir, query, set_conf, one_shuffle_partition
):
    baseline_df = query(spark, small_dir)
    num_shuffles = get_plan_operators(baseline_df).count("Exchange")
    expected = collect_rows(baseline_df)
    set_conf(TASK_ROWS_SETTING, ROWS_PER_TASK)
    partitioned_df = query(spark, small_dir)
    assert get_plan_operators(partitioned_df).count("Exchange") == num_shuffles
    assert_rows_match_with_small_tasks(partitioned_df, expected)


def make_synthetic_starters(spark):
    return spark.range(2000).selectExpr(
        "id AS entry_id",
        "date_add(DATE '2023-01-01', int(id / 500)) AS race_date",
        "string(int(id / 100)) AS track_code",
        "int(id / 5) AS race_number",
        "string(nullif(id % 5, 0)) AS horse_name",
    )


def test_with_field_size_bounds_task_size(spark, set_conf, one_shuffle_partition):
    expected = collect_rows(with_field_size(make_synthetic_starters(spark)))
    set_conf(TASK_ROWS_SETTING, ROWS_PER_TASK)
    assert_rows_match_with_small_tasks(
        with_field_size(make_synthetic_starters(spark)), expected
    )


def test_odds_join_bounds_task_size_with_null_horse_names(
    spark, set_conf, one_shuffle_partition
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    starters_df = make_synthetic_starters(spark)
    listing_columns = {
        "race_number": col("race_number").cast("long"),
        "program_num": lit("1"),
        "morning_line_odds_text": concat("entry_id", lit("/1")),
    }
    odds_df = deduplicate_listings(
        starters_df.where("entry_id % 7 > 0").withColumns(listing_columns), ["entry_id"]
    )
    expected = collect_rows(with_odds(starters_df, odds_df))
    set_conf(TASK_ROWS_SETTING, ROWS_PER_TASK)
    assert_rows_match_with_small_tasks(with_odds(starters_df, odds_df), expected)


def make_synthetic_inputs(spark):
    return spark.range(1000).selectExpr(
        "id AS entry_id", "string(id % 200) AS race_key", "double(id % 7) AS age"
    )


def test_feature_table_refresh_bounds_task_size(
    spark, small_dir, set_conf, one_shuffle_partition
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    expected = collect_rows(history.feature_table_refresh(spark, small_dir))
    set_conf(TASK_ROWS_SETTING, ROWS_PER_TASK)
    assert_rows_match_with_small_tasks(
        history.feature_table_refresh(spark, small_dir), expected
    )


def test_feature_table_row_numbering_adds_no_shuffle(
    spark, small_dir, set_conf, one_shuffle_partition, monkeypatch
):
    def overestimate_table_rows(entries_df):
        hot_key_items = hot_entry_keys(entries_df).items()
        return {
            key: replace(stats, table_rows=3 * stats.table_rows)
            for key, stats in hot_key_items
        }

    monkeypatch.setattr(
        "formbook.features.table.hot_entry_keys", overestimate_table_rows
    )
    monkeypatch.setattr(history, "materialize", lambda df, _: df)
    num_shuffles = get_plan_operators(
        history.feature_table_build(spark, small_dir)
    ).count("Exchange")
    set_conf(TASK_ROWS_SETTING, ROWS_PER_TASK)
    assert (
        get_plan_operators(history.feature_table_build(spark, small_dir)).count(
            "Exchange"
        )
        == num_shuffles
    )
