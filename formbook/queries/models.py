"""Queries that predict win probabilities and compare baseline, saved and newly trained models.

A query returns an empty DataFrame if the splits it trains on lack the required labels. Passing the
``folder`` of a previous run on the same data reuses the boosting rounds, epochs and tables saved
there. Queries that train the neural ranker accept ``settings``, including the number of shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from formbook.columns import RACE
from formbook.features.entries import with_labels
from formbook.features.splits import (
    SPLITS,
    TEST,
    TRAIN,
    VALIDATION,
    SplitDates,
    filter_splits,
)
from formbook.features.table import select_model_inputs
from formbook.models.boosting import CURVE_SCHEMA, IMPORTANCE_SCHEMA
from formbook.models.favorite import favorite_probabilities
from formbook.models.forest import fit_forest
from formbook.models.linear import fit_conditional_logit, fit_logistic
from formbook.models.ranker_training import HISTORY_SCHEMA, RankerSettings
from formbook.models.rankers import hot_races, score_with_saved
from formbook.models.reliance import compute_feature_reliance
from formbook.models.strength import strength_ratings
from formbook.models.tuning import GRID_SCHEMA, SEED_SCHEMA, TuningSettings
from formbook.operators.fingerprint import fingerprint
from formbook.plans import training
from formbook.plans.comparison import ModelSettings, compare_models
from formbook.plans.race_day import publish_and_predict
from formbook.plans.rolling_retrain import rolling_backtest
from formbook.plans.stages import Stages
from formbook.plans.study import run_study
from formbook.plans.training import PREDICTION_COLUMNS
from formbook.queries.entries import morning_line_odds
from formbook.queries.history import pre_race_model_inputs
from formbook.queries.inputs import load_deliveries, features, load_model_data
from formbook.sources.storage import materialize, new_folder_path, create_local_df
from formbook.sources.tables import RACE_ENTRIES_SCHEMA, SAVED_RANKERS_SCHEMA

_PREDICTION_SCHEMA = "entry_id bigint, race_key string, won int, pred_prob double"
_UPCOMING_SCHEMA = """
    entry_id bigint, race_key string, horse_name string, morning_line_decimal_odds double,
    horse_prior_starts bigint, horse_avg_speed_last3 double, jockey_win_pct_last50 double,
    trainer_win_pct double, pred_prob double, pred_rank int, edge double"""
_COEFFICIENT_SCHEMA = """
    column_idx int, column_name string, coefficient double, objective double, races bigint"""


def favorite_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline win probabilities from morning-line odds alone, normalized per race."""
    entries = spark.read.schema(RACE_ENTRIES_SCHEMA).parquet(
        f"{data_dir}/race_entries.parquet"
    )
    odds = morning_line_odds(spark, data_dir)
    predictions = with_labels(favorite_probabilities(entries, odds))
    return predictions.select("entry_id", "race_key", "pred_prob")


def saved_ranker_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every entry with each saved ranker and persist the scores and win probabilities."""
    saved_rankers = spark.read.schema(SAVED_RANKERS_SCHEMA).parquet(
        f"{data_dir}/saved_rankers.parquet"
    )
    entries = spark.read.schema(RACE_ENTRIES_SCHEMA).parquet(
        f"{data_dir}/race_entries.parquet"
    )
    hot_keys = hot_races(with_labels(entries))
    return score_with_saved(
        pre_race_model_inputs(spark, data_dir), saved_rankers, hot_keys
    )


def ranker_feature_reliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each saved ranker degrades on the validation split without each feature."""
    validation_inputs = filter_splits(
        select_model_inputs(features(spark, data_dir), also=RACE), VALIDATION
    )
    saved_rankers = spark.read.schema(SAVED_RANKERS_SCHEMA).parquet(
        f"{data_dir}/saved_rankers.parquet"
    )
    return compute_feature_reliance(
        materialize(validation_inputs, "model-inputs"), saved_rankers
    )


def horse_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each horse's rating from head-to-head results, and its opponents' mean rating."""
    entries = spark.read.schema(RACE_ENTRIES_SCHEMA).parquet(
        f"{data_dir}/race_entries.parquet"
    )
    return strength_ratings(entries)


def logistic_win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression and predict win probabilities for the test split."""
    data = load_model_data(spark, data_dir)
    if not data.has_winners_and_losers(TRAIN):
        return create_local_df(spark, [], _PREDICTION_SCHEMA)
    model = fit_logistic(data.sparse_vectors(TRAIN))
    return model.transform(data.sparse_vectors(TEST)).select(*PREDICTION_COLUMNS)


def forest_win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest and predict win probabilities for the test split."""
    data = load_model_data(spark, data_dir)
    if not data.has_winners_and_losers(TRAIN):
        return create_local_df(spark, [], _PREDICTION_SCHEMA)
    model = fit_forest(data.sparse_vectors(TRAIN))
    return model.transform(data.sparse_vectors(TEST)).select(*PREDICTION_COLUMNS)


def boosted_win_model(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train boosted trees and return test-split win probabilities with the number of trees used."""
    data = load_model_data(spark, data_dir)
    if not data.has_winners_and_losers(TRAIN, VALIDATION):
        return create_local_df(spark, [], f"{_PREDICTION_SCHEMA}, best_round int")
    model = training.train_boosted_trees(
        data, folder or new_folder_path(spark, "boosted")
    )
    best_round = lit(model.best_round).alias("best_round")
    return model.transform(data.sparse_vectors(TEST)).select(
        *PREDICTION_COLUMNS, best_round
    )


def boosted_feature_importance(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the top 15 design matrix columns by split gain in the boosted trees."""
    data = load_model_data(spark, data_dir)
    if not data.has_winners_and_losers(TRAIN, VALIDATION):
        return create_local_df(spark, [], IMPORTANCE_SCHEMA)
    model = training.train_boosted_trees(
        data, folder or new_folder_path(spark, "boosted")
    )
    return model.importance(spark, data.design.names)


def boosted_training_history(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the training and validation loss after each boosting round."""
    data = load_model_data(spark, data_dir)
    if not data.has_winners_and_losers(TRAIN, VALIDATION):
        return create_local_df(spark, [], CURVE_SCHEMA)
    model = training.train_boosted_trees(
        data, folder or new_folder_path(spark, "boosted")
    )
    return model.loss_curve(spark)


def upcoming_race_predictions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Save the boosted model and rank runners in races after the test period.

    Predictions use only the data available on the morning of each race.
    """
    data = load_model_data(spark, data_dir)
    if not data.has_winners_and_losers(TRAIN, VALIDATION):
        return create_local_df(spark, [], _UPCOMING_SCHEMA)
    entries = spark.read.schema(RACE_ENTRIES_SCHEMA).parquet(
        f"{data_dir}/race_entries.parquet"
    )
    odds = morning_line_odds(spark, data_dir)
    folder = folder or new_folder_path(spark, "boosted")
    return publish_and_predict(data, entries, odds, SplitDates().test_end, folder)


def softmax_ranker_fit(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    settings: RankerSettings = RankerSettings(),
) -> DataFrame:
    """Train the neural ranker and predict test-split win probabilities that sum to 1 per race."""
    data = load_model_data(spark, data_dir)
    if not data.has_winners(TRAIN, VALIDATION):
        return create_local_df(spark, [], _PREDICTION_SCHEMA)
    run = training.train_ranker(
        data, folder or new_folder_path(spark, "network"), settings
    )
    return run.ranker.transform(filter_splits(data.inputs, TEST)).select(
        *PREDICTION_COLUMNS
    )


def ranker_training_history(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    settings: RankerSettings = RankerSettings(),
) -> DataFrame:
    """Return the loss curve and learning rates from training the neural ranker."""
    data = load_model_data(spark, data_dir)
    if not data.has_winners(TRAIN, VALIDATION):
        return create_local_df(spark, [], HISTORY_SCHEMA)
    run = training.train_ranker(
        data, folder or new_folder_path(spark, "network"), settings
    )
    return run.history(spark)


def ranker_grid_search(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    settings: TuningSettings = TuningSettings(seeds=(0,)),
) -> DataFrame:
    """Return the validation loss of four ranker configurations and of a longer refit of the best."""
    data = load_model_data(spark, data_dir)
    if not data.has_winners(TRAIN, VALIDATION):
        return create_local_df(spark, [], GRID_SCHEMA)
    folder = folder or new_folder_path(spark, "network")
    return training.train_tuned_ranker(data, folder, settings).grid_table(spark)


def ranker_seed_robustness(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    settings: TuningSettings = TuningSettings(),
) -> DataFrame:
    """Return the tuned ranker's test metrics for five seeds, with mean and standard deviation."""
    data = load_model_data(spark, data_dir)
    if not data.has_winners_and_losers(*SPLITS):
        return create_local_df(spark, [], SEED_SCHEMA)
    folder = folder or new_folder_path(spark, "network")
    tuning_result = training.train_tuned_ranker(data, folder, settings)
    return training.check_seeds(data, tuning_result, folder).seeds


def conditional_logit_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a conditional logit and return one interpretable coefficient per design matrix column.

    The model is the per-race softmax with no hidden layers.
    """
    data = load_model_data(spark, data_dir)
    if not data.has_winners(TRAIN):
        return create_local_df(spark, [], _COEFFICIENT_SCHEMA)
    model = fit_conditional_logit(data.sparse_vectors(TRAIN))
    rows = (
        (index, name, float(model.weights[index]), model.objective, model.races)
        for index, name in enumerate(data.design.names)
    )
    return create_local_df(spark, rows, _COEFFICIENT_SCHEMA)


def rolling_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly metrics for a logistic model retrained on the preceding eight months."""
    return rolling_backtest(
        features(spark, data_dir), new_folder_path(spark, "retraining")
    )


def model_comparison(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Evaluate the favorite baseline and the four trained models on the test split."""
    data = load_model_data(spark, data_dir)
    run_id = fingerprint([data.inputs], settings)
    stages = Stages(spark, folder or new_folder_path(spark, "comparison"), run_id)
    return compare_models(data, stages, settings).leaderboard.drop("is_best")


def archives_to_leaderboard(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Run the end-to-end pipeline from raw archives to the leaderboard and its reports."""
    folder = folder or new_folder_path(spark, "study")
    return run_study(load_deliveries(spark, data_dir), folder, settings=settings)
