"""Evaluate logged predictions and write the results."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull

from formbook.evaluation.betting import DEFAULT_STAKE
from formbook.evaluation.predictions import (
    MODEL_KEY,
    OUTCOME_COLUMNS,
    validate_predictions,
)
from formbook.evaluation.ranking import race_results
from formbook.evaluation.reports import leaderboard
from formbook.features.entries import with_labels, with_race_attributes
from formbook.sources.storage import cached, write_table

log = logging.getLogger(__name__)


def evaluate_logged_predictions(
    predictions: DataFrame,
    entries: DataFrame,
    folder: str,
    by: Sequence[str] = MODEL_KEY,
    stake: float = DEFAULT_STAKE,
    probability_col: str = "pred_prob",
) -> DataFrame:
    """Write ``unusable_predictions``, ``per_race_results`` and ``metrics``; return ``metrics``."""
    predictions = predictions.withColumn("pred_prob", col(probability_col))
    labeled_entries = with_labels(with_race_attributes(entries))
    outcomes = labeled_entries.select("entry_id", "won", *OUTCOME_COLUMNS)
    with cached(validate_predictions(predictions, outcomes)) as validated:
        invalid = validated.where(isnotnull("reason")).select(
            *predictions.columns, "reason"
        )
        quarantine = write_table(invalid, f"{folder}/unusable_predictions")
        log.info("Set aside %d unusable predictions", quarantine.count())

        scored = validated.where(isnull("reason"))
        results = write_table(
            race_results(scored, by, stake), f"{folder}/per_race_results"
        )
        return write_table(leaderboard(scored, by, results), f"{folder}/metrics")
