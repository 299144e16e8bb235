"""Metrics for per-entry probabilities: log loss, Brier score, ROC AUC and calibration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    log,
    try_divide,
    when,
)

from formbook.evaluation.predictions import MODEL_KEY
from formbook.operators.groups import null_safe_join
from formbook.operators.running import (
    WindowScope,
    RowOrdering,
    RunningSum,
    with_running_measures,
)
from formbook.sources.storage import materialize

# Clip probabilities this far from 0 and 1 so that a confident wrong prediction has finite log loss.
PROBABILITY_EPSILON = 1e-6

PROBABILITY_METRICS = ("log_loss", "brier_score", "roc_auc")


def total_log_loss(probability: Column, winners: Column, losers: Column) -> Column:
    """Return the total log loss given winner and loser counts at one predicted probability."""
    clipped = least(
        greatest(probability, lit(PROBABILITY_EPSILON)), lit(1 - PROBABILITY_EPSILON)
    )
    return -(winners * log(clipped) + losers * log(1 - clipped))


def total_squared_error(probability: Column, winners: Column, losers: Column) -> Column:
    """Return the total squared error given winner and loser counts at one predicted probability."""
    return winners * (1 - probability) ** 2 + losers * probability**2


def compute_probability_metrics(
    scored: DataFrame, by: Sequence[str] = MODEL_KEY
) -> DataFrame:
    """Compute entry and winner counts, log loss, Brier score and exact ROC AUC.

    Entries are first aggregated by distinct probability. A running count of losers with a lower
    probability then gives the number of concordant pairs without enumerating them.
    """
    probability = col("pred_prob")
    winners = col("winners")
    losers = col("losers")
    counts_by_prob = materialize(
        scored.groupBy(*by, "pred_prob").agg(*_outcome_counts()), "levels"
    )
    aggregates = {"losers_below": RunningSum(losers)}
    cumulative = with_running_measures(
        counts_by_prob,
        by,
        aggregates,
        RowOrdering(("pred_prob",)),
        WindowScope.EARLIER_ROWS,
    )
    entry_count = F.sum(winners + losers)
    return cumulative.groupBy(*by).agg(
        entry_count.alias("entries"),
        F.sum(winners).alias("winners"),
        (F.sum(total_log_loss(probability, winners, losers)) / entry_count).alias(
            "log_loss"
        ),
        (F.sum(total_squared_error(probability, winners, losers)) / entry_count).alias(
            "brier_score"
        ),
        _area_under_curve().alias("roc_auc"),
    )


def approximate_auc(
    scored: DataFrame,
    by: Sequence[str] = MODEL_KEY,
    tolerance: float = 0.002,
    bins: int = 4096,
) -> DataFrame:
    """Approximate ROC AUC to within ``tolerance`` using a single-pass, fixed-size histogram.

    Only pairs within a bin of unequal probabilities can be misordered, so the histogram also gives
    an error bound. Groups whose probabilities are concentrated in too few bins to meet the
    tolerance fall back to the exact computation.
    """
    lower_bins = (
        Window.partitionBy(*by)
        .orderBy("bin")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_error_per_winner = when(col("mixed"), col("losers") / 2).otherwise(0.0)
    estimates = materialize(
        scored.groupBy(*by, floor(col("pred_prob") * bins).alias("bin"))
        .agg(
            *_outcome_counts(), (F.min("pred_prob") < F.max("pred_prob")).alias("mixed")
        )
        .withColumn("losers_below", F.sum("losers").over(lower_bins))
        .groupBy(*by)
        .agg(
            F.sum(col("winners") + col("losers")).alias("entries"),
            F.sum("winners").alias("winners"),
            _area_under_curve().alias("approx_auc"),
            coalesce(
                _pairwise_fraction(max_error_per_winner) > tolerance, lit(False)
            ).alias("too_coarse"),
        ),
        "auc-estimates",
    )
    within_tolerance = estimates.where(~col("too_coarse")).drop("too_coarse")
    fallback_groups = estimates.where(col("too_coarse")).select(*by)
    if fallback_groups.isEmpty():
        return within_tolerance
    exact = compute_probability_metrics(
        null_safe_join(scored, fallback_groups, by, "left_semi"), by
    )
    return within_tolerance.unionByName(
        exact.withColumnRenamed("roc_auc", "approx_auc").select(
            within_tolerance.columns
        )
    )


def compute_calibration(
    scored: DataFrame, by: Sequence[str] = MODEL_KEY, bins: int = 10
) -> DataFrame:
    """Compute the mean predicted probability and observed win rate in equal-width probability bins."""
    prob_bin = least(floor(col("pred_prob") * bins), lit(bins - 1)).cast("int")
    return scored.groupBy(*by, prob_bin.alias("prob_bin")).agg(
        count("*").alias("entries"),
        F.sum("won").alias("winners"),
        avg("pred_prob").alias("mean_prob"),
        avg("won").alias("win_rate"),
    )


def _outcome_counts() -> list[Column]:
    return [F.sum("won").alias("winners"), F.sum(1 - col("won")).alias("losers")]


def _area_under_curve() -> Column:
    return _pairwise_fraction(coalesce("losers_below", lit(0)) + col("losers") / 2)


def _pairwise_fraction(losers_per_winner: Column) -> Column:
    # Cast to double: the pair count overflows a 64-bit integer at around ten billion entries.
    total_pairs = F.sum("winners").cast("double") * F.sum("losers")
    return try_divide(F.sum(col("winners") * losers_per_winner), total_pairs)
