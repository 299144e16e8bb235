"""Queries that fit preprocessing statistics on the training split and build feature vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formbook.columns import NUMERIC_FEATURES
from formbook.features.entries import with_race_attributes
from formbook.features.splits import (
    TEST,
    TRAIN,
    VALIDATION,
    filter_splits,
    filter_train_period,
)
from formbook.features.table import build_feature_table
from formbook.models import preprocessing
from formbook.models.races import race_records
from formbook.operators.medians import approximate_medians
from formbook.queries.entries import morning_line_odds
from formbook.queries.history import pre_race_model_inputs
from formbook.queries.inputs import load_model_data
from formbook.sources.storage import materialize, create_local_df
from formbook.sources.tables import RACE_ENTRIES_SCHEMA


def _load_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table for the training period.

    History features depend only on earlier rows, so later rows can be filtered out up front.
    """
    entries = spark.read.schema(RACE_ENTRIES_SCHEMA).parquet(
        f"{data_dir}/race_entries.parquet"
    )
    odds = morning_line_odds(spark, data_dir)
    return build_feature_table(filter_train_period(entries), filter_train_period(odds))


def numeric_preprocessing_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the imputation value, mean and scale of each numeric feature on the training split."""
    scaling_params = preprocessing.fit_scalings(
        _load_training_features(spark, data_dir)
    )
    return create_local_df(spark, scaling_params, preprocessing.SCALING_SCHEMA).drop(
        "train_null_share"
    )


def approx_training_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the training-split median of each numeric feature in a single pass."""
    medians = approximate_medians(
        _load_training_features(spark, data_dir), NUMERIC_FEATURES
    )
    return medians.withColumnRenamed("column", "feature")


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the one-hot encoding vocabulary of the categorical features from the training split."""
    entries = spark.read.schema(RACE_ENTRIES_SCHEMA).parquet(
        f"{data_dir}/race_entries.parquet"
    )
    train_entries = with_race_attributes(filter_train_period(entries))
    return preprocessing.build_category_vocabulary(train_entries)


def feature_shift_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each numeric feature's drift from the training split to validation and test."""
    inputs = pre_race_model_inputs(spark, data_dir).select("split", *NUMERIC_FEATURES)
    materialized_inputs = materialize(inputs, "numeric-features")
    scaling_params = preprocessing.fit_scalings(
        filter_splits(materialized_inputs, TRAIN)
    )
    return preprocessing.compute_feature_shift(
        filter_splits(materialized_inputs, VALIDATION, TEST), scaling_params
    )


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each entry as the numeric feature vector used by the models."""
    vectors = load_model_data(spark, data_dir).vectors(TRAIN, VALIDATION, TEST)
    return vectors.select("entry_id", "split", "won", "features")


def race_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per race with its runners, their feature vectors and the winner's index."""
    return race_records(
        load_model_data(spark, data_dir).vectors(TRAIN, VALIDATION, TEST)
    )
