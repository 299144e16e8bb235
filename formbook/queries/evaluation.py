"""Queries that evaluate logged predictions, logits and simple betting rules against race results."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from formbook.columns import RACE
from formbook.evaluation import (
    betting,
    intervals,
    market,
    probability,
    ranking,
    reports,
)
from formbook.evaluation.predictions import MODEL_KEY, join_valid_predictions
from formbook.features.entries import with_labels, with_race_attributes
from formbook.features.history import with_last_speed
from formbook.features.odds import DECIMAL_ODDS, with_odds
from formbook.functions.dates import month_start
from formbook.models.favorite import favorite_probabilities
from formbook.models.recalibration import fit_calibration_curves, recalibrate
from formbook.operators.groups import with_softmax
from formbook.plans.scorecard import evaluate_logged_predictions
from formbook.queries.entries import morning_line_odds
from formbook.sources.storage import new_folder_path, write_table
from formbook.sources.tables import (
    RACE_ENTRIES_SCHEMA,
    RANKER_LOGITS_SCHEMA,
    WIN_PREDICTIONS_SCHEMA,
)

# Logged predictions on or before this date are used for fitting; later ones are held out.
SETTLED_THROUGH = date(2023, 11, 30)

_RUNNER_COLUMNS = ("model_name", "entry_id", "race_key", "horse_name", "pred_prob")


def _load_scored_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = spark.read.schema(RACE_ENTRIES_SCHEMA).parquet(
        f"{data_dir}/race_entries.parquet"
    )
    entries = with_labels(entries)
    predictions = spark.read.schema(WIN_PREDICTIONS_SCHEMA).parquet(
        f"{data_dir}/win_predictions.parquet"
    )
    return join_valid_predictions(predictions, entries)


def _load_scored_with_subgroups(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = spark.read.schema(RACE_ENTRIES_SCHEMA).parquet(
        f"{data_dir}/race_entries.parquet"
    )
    entries = with_labels(with_race_attributes(entries))
    predictions = spark.read.schema(WIN_PREDICTIONS_SCHEMA).parquet(
        f"{data_dir}/win_predictions.parquet"
    )
    return join_valid_predictions(predictions, entries)


def _load_labeled_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    logits = spark.read.schema(RANKER_LOGITS_SCHEMA).parquet(
        f"{data_dir}/ranker_logits.parquet"
    )
    logits = logits.where(isnotnull("logit"))
    entries = spark.read.schema(RACE_ENTRIES_SCHEMA).parquet(
        f"{data_dir}/race_entries.parquet"
    )
    return with_labels(logits.join(entries, "entry_id"))


def _load_favorite_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = spark.read.schema(RACE_ENTRIES_SCHEMA).parquet(
        f"{data_dir}/race_entries.parquet"
    )
    odds = morning_line_odds(spark, data_dir)
    return betting.select_top_picks(favorite_probabilities(entries, odds))


def race_softmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each training run's logits to probabilities that sum to 1 per race."""
    group_keys = ["run_no", *RACE]
    probabilities = with_softmax(
        _load_labeled_logits(spark, data_dir),
        group_keys,
        "logit",
        "entry_id",
        "pred_prob",
    )
    return probabilities.select("run_no", "entry_id", "race_key", "pred_prob")


def race_nll_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training run's mean per-race NLL, flagging the best and median runs."""
    losses = ranking.race_loss(
        _load_labeled_logits(spark, data_dir), ["run_no"], "logit"
    )
    return reports.with_loss_rank(losses, "mean_nll", "run_no")


def rank_in_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the runners in every race by each model's predicted probability."""
    return ranking.with_rank_in_race(_load_scored_entries(spark, data_dir)).select(
        *_RUNNER_COLUMNS, "pred_rank"
    )


def top_picks_per_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's top three picks per race alongside the ideal top three."""
    return ranking.picks_and_ideal_picks(_load_scored_entries(spark, data_dir)).select(
        "model_name",
        "race_key",
        "pick_no",
        "entry_id",
        "horse_name",
        "pred_prob",
        "relevance",
        "ideal_entry_id",
        "ideal_relevance",
    )


def per_race_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics and the flat-bet return for each model and race."""
    return ranking.race_results(_load_scored_with_subgroups(spark, data_dir))


def evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return probability, ranking and betting metrics for every logged model."""
    predictions = spark.read.schema(WIN_PREDICTIONS_SCHEMA).parquet(
        f"{data_dir}/win_predictions.parquet"
    )
    entries = spark.read.schema(RACE_ENTRIES_SCHEMA).parquet(
        f"{data_dir}/race_entries.parquet"
    )
    return evaluate_logged_predictions(
        predictions, entries, new_folder_path(spark, "scores")
    )


def probability_metrics_by_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss, Brier score and exact ROC AUC for each model and track."""
    return probability.compute_probability_metrics(
        _load_scored_entries(spark, data_dir), ["model_name", "track_code"]
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC AUC to within 0.002 using a histogram."""
    return probability.approximate_auc(_load_scored_entries(spark, data_dir))


def calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with observed win rates, by probability bin."""
    return probability.compute_calibration(_load_scored_entries(spark, data_dir))


def baseline_lift(
    spark: SparkSession, data_dir: str, linear_model: str = "linear_v1"
) -> DataFrame:
    """Compare each model with the linear and favorite baselines and the target win rate."""
    scored = _load_scored_entries(spark, data_dir)
    favorites = _load_favorite_picks(spark, data_dir)
    return reports.baseline_lift(scored, favorites, linear_model)


def subgroup_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ranking metrics by surface, distance, race class and track."""
    return reports.subgroup_metrics(per_race_results(spark, data_dir))


def best_model_field_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics by field-size bucket for the model with the lowest log loss."""
    best_model_predictions = reports.of_best_model(
        _load_scored_with_subgroups(spark, data_dir)
    )
    return reports.field_bucket_metrics(ranking.race_results(best_model_predictions))


def cumulative_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's cumulative profit from a flat bet on its top pick in every race."""
    return betting.cumulative_returns(_load_scored_entries(spark, data_dir))


def undervalued_runners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runners whose predicted probability exceeds their morning-line implied probability."""
    scored_with_odds = with_odds(
        _load_scored_entries(spark, data_dir), morning_line_odds(spark, data_dir)
    )
    return betting.find_value_bets(
        scored_with_odds.select(*_RUNNER_COLUMNS, DECIMAL_ODDS)
    )


def value_bet_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's profit and maximum drawdown from value bets, by minimum edge."""
    scored_with_odds = with_odds(
        _load_scored_entries(spark, data_dir), morning_line_odds(spark, data_dir)
    )
    return betting.backtest_value_bets(scored_with_odds)


def lift_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for each model's ROI and its lift over the favorite."""
    picks = betting.select_top_picks(_load_scored_entries(spark, data_dir), MODEL_KEY)
    return intervals.bootstrap_lift_intervals(
        picks, _load_favorite_picks(spark, data_dir)
    )


def market_efficiency_test(
    spark: SparkSession, data_dir: str, fit_through: date = SETTLED_THROUGH
) -> DataFrame:
    """Fit each model's weight in a blend with the final odds, and evaluate it on held-out races."""
    return market.evaluate_market_efficiency(
        _load_scored_entries(spark, data_dir), fit_through
    )


def prediction_recalibration(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    fit_through: date = SETTLED_THROUGH,
) -> DataFrame:
    """Write each model's calibration ``curves`` and the recalibrated holdout ``predictions``."""
    scored = _load_scored_entries(spark, data_dir)
    in_fit_period = col("race_date") <= fit_through
    folder = folder or new_folder_path(spark, "recalibration")
    curves = write_table(
        fit_calibration_curves(scored.where(in_fit_period)), f"{folder}/curves"
    )
    holdout = scored.where(~in_fit_period).select(
        *MODEL_KEY, "entry_id", "race_key", "won", "pred_prob"
    )
    return write_table(recalibrate(holdout, curves), f"{folder}/predictions")


def favorite_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the win rate and ROI of betting on the morning-line favorite, by surface."""
    return betting.backtest(
        _load_favorite_picks(spark, data_dir).where(isnotnull("surface")), "surface"
    )


def last_speed_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest betting on the horse with the highest last-race speed rating, by month."""
    entries = spark.read.schema(RACE_ENTRIES_SCHEMA).parquet(
        f"{data_dir}/race_entries.parquet"
    )
    entries_with_speed = with_last_speed(entries).where(isnotnull("last_speed"))
    picks = betting.select_top_picks(entries_with_speed, score="last_speed")
    return betting.backtest(picks, month_start("race_date").alias("month_start"))
