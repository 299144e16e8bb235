from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, struct, when

from formbook.columns import FEATURES
from formbook.features.entries import with_race_attributes
from formbook.features.history import (
    HISTORY_COLUMNS,
    HORSE,
    TRAINER,
    build_entity_history,
)
from formbook.features.splits import SplitDates
from formbook.features.table import build_feature_table, select_model_inputs
from formbook.features.splits import with_split
from formbook.operators.running import WindowScope
from formbook.queries import preprocessing, preprocessing_sql, profiling, profiling_sql
from formbook.queries.entries import morning_line_odds
from formbook.sources.tables import RACE_ENTRIES_SCHEMA
from tests.support.made_up import make_entry
from tests.support.tables import make_input_df, collect_rows, run_duckdb_query


def compute_history_columns(spark, rows, entity, scope):
    entries_df = with_race_attributes(make_input_df(spark, "race_entries", rows))
    return (
        build_entity_history(entries_df, entity, scope)
        .orderBy("entry_id")
        .toArrow()
        .to_pydict()
    )


def test_horse_history_features_over_five_starts(spark):
    starts = [
        (1, "D", 4, 80),
        (15, "T", 2, None),
        (32, "T", 5, 90),
        (60, "D", 1, 70),
        (70, "D", 3, 100),
    ]
    rows = [
        make_entry(
            day, day, finish, horse_name="A", surface=surface, post_speed_rating=speed
        )
        for day, surface, finish, speed in starts
    ]
    expected = {
        "horse_prior_starts": [0, 1, 2, 3, 4],
        "horse_prior_wins": [None, 0, 0, 0, 1],
        "horse_itm_pct": [None, 0, 1 / 2, 1 / 3, 1 / 2],
        "horse_avg_speed_last3": [None, 80, 80, 85, 80],
        "horse_avg_finish_last5": [None, 4, 3, 11 / 3, 3],
        "horse_best_speed_lifetime": [None, 80, 80, 90, 90],
        "horse_days_since_last_race": [None, 14, 17, 28, 10],
        "horse_surface_starts": [0, 0, 1, 1, 2],
        "horse_surface_win_pct": [None, None, 0, 0, 1 / 2],
    }
    history = compute_history_columns(spark, rows, HORSE, WindowScope.EARLIER_ROWS)
    assert {name: history[name] for name in expected} == expected


@pytest.mark.parametrize(
    ("scope", "starts", "win_rates"),
    [
        (WindowScope.EARLIER_ROWS, [0, 1, 2], [None, 1.0, 0.5]),
        (WindowScope.EARLIER_STEPS, [0, 0, 2], [None, None, 0.5]),
    ],
)
def test_trainer_history_includes_same_race_entries_only_with_row_scope(
    spark, scope, starts, win_rates
):
    rows = [
        make_entry(*args, trainer_key="T") for args in ((1, 1, 1), (2, 1, 2), (3, 2, 5))
    ]
    history = compute_history_columns(spark, rows, TRAINER, scope)
    assert (history["trainer_prior_starts"], history["trainer_win_pct"]) == (
        starts,
        win_rates,
    )


def test_outcomes_only_affect_features_of_later_races(spark, odd_dir):
    entries_df = spark.read.schema(RACE_ENTRIES_SCHEMA).parquet(
        f"{odd_dir}/race_entries.parquet"
    )
    odds_df = morning_line_odds(spark, odd_dir)
    race_key = struct("race_date", "track_code", "race_number")
    cutoff_key = struct(lit(date(2023, 5, 30)), lit("BB"), lit(1))
    modified_outcomes = {
        name: when(race_key >= cutoff_key, 1.0).otherwise(col(name))
        for name in ("post_official_fin", "post_speed_rating")
    }
    before, after = (
        collect_rows(
            build_feature_table(df, odds_df)
            .select("entry_id", (race_key > cutoff_key).alias("later"), *FEATURES)
            .orderBy("entry_id")
        )
        for df in (entries_df, entries_df.withColumns(modified_outcomes).repartition(5))
    )
    assert {
        old["later"] for old, new in zip(before, after, strict=True) if old != new
    } == {True}


@pytest.mark.parametrize(
    "column", ["post_dollar_odds", "POST_SPEED_RATING", "in_the_money"]
)
def test_rejects_outcome_columns_as_features(spark, column):
    with pytest.raises(ValueError, match=column):
        select_model_inputs(
            make_input_df(spark, "race_entries", []), ["post_pos", column]
        )


def test_rejects_out_of_order_split_dates():
    with pytest.raises(ValueError, match="order"):
        SplitDates(train_end=date(2023, 12, 1))


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir", "empty_dir"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, data):
    folder = request.getfixturevalue(data)
    exact_counts, approx_counts = (
        {row.pop("period"): row for row in rows}
        for rows in (
            run_duckdb_query(folder, profiling_sql.EXACT_MONTHLY_DISTINCTS),
            collect_rows(profiling.approx_monthly_distincts(spark, folder)),
        )
    )
    assert approx_counts.keys() == exact_counts.keys()
    for period, row in approx_counts.items():
        assert row["entries"] == exact_counts[period]["entries"]
        assert row == pytest.approx(exact_counts[period], rel=0.03)


def test_with_split_accepts_custom_date_column(spark):
    dates_df = spark.range(3).selectExpr(
        "add_months('2023-08-31', int(2 * id + 1)) AS day"
    )
    assert [row.split for row in with_split(dates_df, date_column="day").collect()] == [
        "validation",
        "test",
    ]


def test_approx_training_medians_are_within_rank_tolerance(spark, medium_dir):
    training_values_sql = f"""{preprocessing_sql.WITH_FEATURE_CELLS}
        SELECT feature, list(value) AS known FROM numbers
        WHERE split = 'train' AND value IS NOT NULL GROUP BY feature"""
    rows = run_duckdb_query(medium_dir, training_values_sql)
    train_values = {row["feature"]: np.array(row["known"]) for row in rows}
    approx_medians = preprocessing.approx_training_medians(spark, medium_dir).collect()
    assert sorted(row.feature for row in approx_medians) == sorted(train_values)
    for feature, count, median in approx_medians:
        assert count == len(train_values[feature])
        assert (
            max(
                sum(train_values[feature] < median), sum(train_values[feature] > median)
            )
            <= 0.501 * count
        )
