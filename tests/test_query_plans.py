"""Test the physical plan properties that determine whether the jobs scale."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from formbook.features.odds import DECIMAL_ODDS, deduplicate_listings, with_odds
from formbook.features.table import build_feature_table
from formbook.operators.skew import MIN_ROWS_SETTING, TASK_ROWS_SETTING
from formbook.queries import entries, evaluation, history, ingestion, profiling
from formbook.sources.storage import materialize


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


@pytest.mark.parametrize(
    "query",
    [
        entries.entry_labels_and_order,
        history.pre_race_model_inputs,
        evaluation.per_race_results,
        evaluation.favorite_backtest,
    ],
)
def test_features_and_metrics_stay_distributed_in_the_jvm(
    spark, small_dir, query, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_query_plan(query(spark, small_dir))
    assert not re.search("Python|Arrow|SinglePartition|Broadcast|Cartesian", plan)


def test_feature_table_does_not_broadcast_materialized_odds(spark, small_dir):
    odds_df = materialize(entries.morning_line_odds(spark, small_dir), "odds")
    features_df = build_feature_table(
        spark.read.parquet(f"{small_dir}/race_entries.parquet"), odds_df
    )
    assert "Broadcast" not in get_query_plan(features_df)


def test_each_feature_group_is_shuffled_by_entry_id_once(spark, small_dir, set_conf):
    set_conf("spark.sql.shuffle.partitions", "1000")
    set_conf(MIN_ROWS_SETTING, "1000")
    set_conf(TASK_ROWS_SETTING, "200")
    plan = get_query_plan(history.pre_race_model_inputs(spark, small_dir))
    assert len(re.findall(r"Arguments: hashpartitioning\(entry_id", plan)) == 5


def test_horse_windows_share_one_shuffle(spark, small_dir):
    assert (
        get_plan_operators(history.horse_context_history(spark, small_dir)).count(
            "Exchange"
        )
        == 1
    )


def test_scans_prune_columns_and_push_down_filters(spark, small_dir):
    volume_plan = get_query_plan(profiling.monthly_volume(spark, small_dir))
    assert "ReadSchema: struct<race_date:date>" in volume_plan
    assert "post_speed_rating" not in get_query_plan(
        history.horse_career_history(spark, small_dir)
    )
    assert "EqualTo(breed,TB)" in get_query_plan(
        entries.us_thoroughbred_entries(spark, small_dir)
    )


def test_duplicate_listings_are_dropped_before_the_shuffle(spark, small_dir):
    operators = get_plan_operators(entries.morning_line_odds(spark, small_dir))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_archive_members_are_listed_once_and_parsed_once(spark, small_dir):
    assert (
        get_plan_operators(ingestion.card_starters(spark, small_dir)).count(
            "MapInArrow"
        )
        == 2
    )
    assert (
        get_plan_operators(ingestion.chart_file_census(spark, small_dir)).count(
            "MapInArrow"
        )
        == 1
    )


def test_segment_boundaries_are_constant_folded(spark, odd_dir, split_hot_keys):
    plan = get_query_plan(history.trainer_history(spark, odd_dir))
    assert "_segment" in plan
    assert "from_json" not in plan


def test_odds_join_spreads_duplicate_starters_across_partitions(spark, set_conf):
    set_conf(MIN_ROWS_SETTING, "500")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.enabled", "false")
    runners_df = spark.range(60_000).selectExpr(
        "id AS entry_id",
        "DATE '2023-01-01' AS race_date",
        "'AAA' AS track_code",
        "1 AS race_number",
        "string(if(id % 3 = 0, 0, id)) AS horse_name",
        "'1' AS program_num",
        "'2/1' AS morning_line_odds_text",
    )
    joined_df = with_odds(runners_df, deduplicate_listings(runners_df, ["entry_id"]))
    partition_counts = (
        joined_df.groupBy(spark_partition_id()).agg(F.count(DECIMAL_ODDS)).collect()
    )
    assert sum(count for _, count in partition_counts) == 60_000
    assert max(count for _, count in partition_counts) < 60_000 / 5
