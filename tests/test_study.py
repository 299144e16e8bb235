"""Test the models with their production settings on a season of data, and the related jobs."""

import re
import shutil

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col, log, when
from formbook.queries import inputs, models
from formbook.sources.storage import write_table

TRAINED_QUERIES = [
    models.logistic_win_model,
    models.forest_win_model,
    models.boosted_win_model,
    models.boosted_feature_importance,
    models.boosted_training_history,
    models.upcoming_race_predictions,
    models.softmax_ranker_fit,
    models.ranker_training_history,
    models.ranker_grid_search,
    models.ranker_seed_robustness,
    models.conditional_logit_fit,
    models.rolling_retrain_backtest,
    models.model_comparison,
    models.archives_to_leaderboard,
]


def mean_log_loss(predictions_df):
    likelihood = when(col("won") == 1, col("pred_prob")).otherwise(1 - col("pred_prob"))
    return predictions_df.agg(avg(-log(likelihood))).first()[0]


def with_plan_capture(plans, func):
    def wrapper(df, *args):
        explain = df.sparkSession._jvm.PythonSQLUtils.explainString
        plans.append(explain(df._jdf.queryExecution(), "formatted"))
        return func(df, *args)

    return wrapper


@pytest.mark.parametrize("query", TRAINED_QUERIES)
def test_empty_training_data_returns_no_rows(empty_dir, query, result_of):
    assert result_of(query, empty_dir) == []
