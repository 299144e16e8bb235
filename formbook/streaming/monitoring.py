"""Production model monitoring: weekly loss and calibration metrics, and betting results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from formbook.columns import RACE
from formbook.evaluation.betting import bet_return
from formbook.evaluation.predictions import join_valid_predictions
from formbook.evaluation.probability import total_log_loss, total_squared_error
from formbook.functions.dates import utc_date, week_start
from formbook.functions.racing import won
from formbook.operators.groups import first_row_per_group
from formbook.operators.pruning import near_ids
from formbook.sources.batch_tables import UpsertTable, by_week
from formbook.sources.storage import cached, create_local_df
from formbook.streaming.job import StreamJob

_WEEK_KEY = ("model_name", "week_start")
_BET_KEY = ("model_name", *RACE)
_DAY_KEY = ("model_name", "race_date")
_MEAN_COLUMNS = ("mean_prob", "win_rate", "log_loss", "brier_score")


class ModelMonitor(StreamJob):
    """Upserts metrics for streamed predictions into ``weeks``, per model and UTC week.

    Each batch prunes the ``entries`` scan to ids near its own.
    """

    def __init__(self, predictions: DataFrame, entries: DataFrame, folder: str):
        super().__init__(predictions, folder)
        self.outcomes = entries.select("entry_id", "post_official_fin")
        schema = _merge_weekly_metrics(
            _to_weekly_rows(predictions, self.outcomes)
        ).schema
        self.table = UpsertTable(
            self.spark, f"{folder}/weeks", _WEEK_KEY, schema, by_week("week_start")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        outcomes = near_ids(self.outcomes, batch_df, "entry_id")
        with cached(
            _merge_weekly_metrics(_to_weekly_rows(batch_df, outcomes))
        ) as weekly_metrics:
            existing = self.table.lookup(weekly_metrics.select(*_WEEK_KEY), batch_id)
            self.table.write(
                _merge_weekly_metrics(weekly_metrics.unionByName(existing)), batch_id
            )


def _to_weekly_rows(predictions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Convert each valid prediction to a partial weekly aggregate with an entry count of 1."""
    loss_args = (col("pred_prob"), won(), 1 - won())
    metrics = (
        col("pred_prob"),
        won(),
        total_log_loss(*loss_args),
        total_squared_error(*loss_args),
    )
    return join_valid_predictions(predictions, outcomes).select(
        "model_name",
        week_start(utc_date("scored_at")).alias("week_start"),
        lit(1).alias("entries"),
        *(
            metric.alias(name)
            for name, metric in zip(_MEAN_COLUMNS, metrics, strict=True)
        ),
    )


def _merge_weekly_metrics(weekly_metrics: DataFrame) -> DataFrame:
    entry_count = F.sum("entries")
    weighted_means = (
        (F.sum(col(name) * col("entries")) / entry_count).alias(name)
        for name in _MEAN_COLUMNS
    )
    return weekly_metrics.groupBy(*_WEEK_KEY).agg(
        entry_count.alias("entries"), *weighted_means
    )


class BettingLedger(StreamJob):
    """Upserts each model's picks into ``bets`` and daily totals into ``ledger`` as results arrive.

    A late-arriving runner can replace the pick, in which case that day's totals are recomputed.
    Each batch prunes the ``predictions`` scan to ids near its own.
    """

    def __init__(self, entries: DataFrame, predictions: DataFrame, folder: str):
        outcome_cols = won().alias("won"), bet_return().alias("bet_return")
        super().__init__(entries.select("entry_id", *RACE, *outcome_cols), folder)
        self.predictions = predictions.select("entry_id", "model_name", "pred_prob")
        bets = join_valid_predictions(
            self.predictions, create_local_df(self.spark, [], self.changes.schema)
        )
        self.bets = UpsertTable(
            self.spark, f"{folder}/bets", _BET_KEY, bets.schema, by_week()
        )
        self.table = UpsertTable(
            self.spark,
            f"{folder}/ledger",
            _DAY_KEY,
            _aggregate_daily_bets(bets).schema,
            by_week(),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        runners = join_valid_predictions(
            near_ids(self.predictions, batch_df, "entry_id"), batch_df
        )
        candidates = runners.unionByName(
            self.bets.lookup(batch_df.select(*RACE), batch_id)
        )
        self.bets.write(
            first_row_per_group(candidates, _BET_KEY, [desc("pred_prob"), "entry_id"]),
            batch_id,
        )
        self.table.write(
            _aggregate_daily_bets(
                self.bets.lookup(batch_df.select("race_date"), batch_id + 1)
            ),
            batch_id,
        )


def _aggregate_daily_bets(bets: DataFrame) -> DataFrame:
    return bets.groupBy(*_DAY_KEY).agg(
        count("*").alias("bets"),
        F.sum("won").alias("wins"),
        F.round(F.sum("bet_return"), 2).alias("profit"),
    )
