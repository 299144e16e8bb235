"""Join predictions to actual race outcomes.

The metrics in this package take the resulting scored entries and ``by``, the grouping columns that
identify a prediction set (e.g. model, seed or month), so all sets are evaluated in one pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from formbook.columns import RACE
from formbook.functions.racing import won

MODEL_KEY = ("model_name",)

# Default tie-breaker for runners with equal probabilities. If a source lists runners in finishing
# order, use ("post_pos", "entry_id") to avoid leaking the result.
LOAD_ORDER = ("entry_id",)

# Race attributes used as dimensions in the subgroup reports.
SUBGROUP_COLUMNS = ("track_code", "surface", "sprint_route", "race_class")

# Entry columns required for evaluation, in addition to the entry id, race key and label.
OUTCOME_COLUMNS = tuple(
    dict.fromkeys((*RACE, *SUBGROUP_COLUMNS, "post_official_fin", "post_win_payoff"))
)


@dataclass(frozen=True)
class ScoredColumns:
    """Column name mapping for evaluating a table of scored entries."""

    probability: str = "pred_prob"
    race: tuple[str, ...] = RACE
    finish: str = "post_official_fin"
    payoff: str = "post_win_payoff"
    tie_break: tuple[str, ...] = LOAD_ORDER

    def under_usual_names(self, scored: DataFrame) -> DataFrame:
        """Copy the mapped columns to the standard names the metrics expect, and add ``won``."""
        standard_cols = {
            "pred_prob": col(self.probability),
            "post_official_fin": col(self.finish),
            "post_win_payoff": col(self.payoff),
        }
        return scored.withColumns(standard_cols).withColumn("won", won())


def is_valid_probability() -> Column:
    """Return true where ``pred_prob`` is between 0 and 1, inclusive."""
    return col("pred_prob").between(0, 1)


def join_valid_predictions(predictions: DataFrame, entries: DataFrame) -> DataFrame:
    """Inner-join predictions that have a valid probability to their entries."""
    return predictions.where(is_valid_probability()).join(entries, "entry_id")


def validate_predictions(predictions: DataFrame, entries: DataFrame) -> DataFrame:
    """Like ``join_valid_predictions``, but keep invalid predictions and flag each with a ``reason``."""
    reason = (
        when(isnull("pred_prob"), "no_probability")
        .when(~is_valid_probability(), "out_of_range")
        .when(isnull("_known"), "unknown_entry")
    )
    joined = predictions.join(
        entries.withColumn("_known", lit(True)), "entry_id", "left"
    )
    return joined.withColumn("reason", reason).drop("_known")
