import math

import pytest
from pyspark.sql.functions import col
from formbook.evaluation.probability import approximate_auc
from formbook.plans.scorecard import evaluate_logged_predictions
from formbook.queries import evaluation, evaluation_sql
from tests.support.made_up import make_entry
from tests.support.tables import (
    assert_same_rows,
    make_input_df,
    collect_rows,
    run_duckdb_query,
)

# Runners in two races, as (day, probability, finish, payoff). The second race has tied probabilities.
RUNNERS = [
    (1, 0.5, 2, 0),
    (1, 0.3, 1, 7),
    (1, 0.2, 3, 0),
    (2, 0.4, 1, 5),
    (2, 0.4, 4, 0),
    (2, 0.1, 2, 0),
    (2, 0.1, 3, 0),
]


@pytest.fixture
def two_races(spark):
    entries = [
        make_entry(entry_id, day, finish, post_win_payoff=payoff)
        for entry_id, (day, _, finish, payoff) in enumerate(RUNNERS)
    ]
    valid_rows = [(entry_id, "m", runner[1]) for entry_id, runner in enumerate(RUNNERS)]
    invalid_rows = [(99, "m", 0.5), (0, "other", None), (1, "other", 1.01)]
    columns = ("entry_id", "model_name", "pred_prob")
    prediction_rows = [
        dict(zip(columns, row, strict=True)) for row in valid_rows + invalid_rows
    ]
    predictions_df = make_input_df(spark, "win_predictions", prediction_rows)
    return predictions_df, make_input_df(spark, "race_entries", entries)


def test_metrics_match_hand_computed_values(spark, two_races, tmp_path):
    metrics = evaluate_logged_predictions(*two_races, str(tmp_path))
    expected = {
        "model_name": "m",
        "log_loss": 0.536872,
        "brier_score": 0.188571,
        "roc_auc": 0.65,
        "top_rank_win_rate": 0.5,
        "top3_hit_rate": 1.0,
        "ndcg_at_3": 0.881251,
        "roi": 0.25,
        "n_races": 2,
    }
    assert_same_rows(metrics, [expected], tolerance=1e-6)

    races = (
        spark.read.parquet(str(tmp_path / "per_race_results"))
        .orderBy("race_key")
        .collect()
    )
    assert [(race.winner_pred_rank, race.bet_return) for race in races] == [
        (2, -2),
        (1, 3),
    ]
    rejected_rows = spark.read.parquet(str(tmp_path / "unusable_predictions")).collect()
    reasons = {row.entry_id: row.reason for row in rejected_rows}
    assert reasons == {99: "unknown_entry", 0: "no_probability", 1: "out_of_range"}


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir", "empty_dir"])
def test_approx_auc_is_within_tolerance(spark, request, data):
    folder = request.getfixturevalue(data)
    exact_rows = run_duckdb_query(folder, evaluation_sql.MODEL_METRICS)
    approx_rows = collect_rows(evaluation.approx_roc_auc(spark, folder))
    assert {
        row["model_name"]: row["approx_auc"] for row in approx_rows
    } == pytest.approx(
        {row["model_name"]: row["roc_auc"] for row in exact_rows}, abs=0.002
    )


def test_approx_auc_is_exact_for_tightly_clustered_probabilities(spark):
    stack_args = """
        'crowded', 0.1 + id * 1e-9, id >= 80,
        'spread', id / 100, id < 80,
        'lost', 0.5D, false"""
    scored_df = spark.range(100).selectExpr(
        f"stack(3, {stack_args}) AS (model_name, pred_prob, won)"
    )
    auc_df = approximate_auc(scored_df.withColumn("won", col("won").cast("int")))
    assert sorted(map(tuple, auc_df.collect())) == [
        ("crowded", 100, 20, 1.0),
        ("lost", 100, 0, None),
        ("spread", 100, 80, 0.0),
    ]
