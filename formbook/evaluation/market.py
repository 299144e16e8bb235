"""Market efficiency test: whether a model adds information beyond the final odds.

A runner's blended score is ``model_weight`` times the model's log probability plus
``market_weight`` times the log probability implied by its final odds. Scores are normalized by
softmax within each race (Benter, 1994). A model that adds no information gets a weight near zero.
Final odds are known only after the start, so this is a diagnostic, not a usable betting strategy.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    greatest,
    hypot,
    least,
    lit,
    log,
    log1p,
    struct,
    when,
)

from formbook.columns import RACE
from formbook.evaluation.probability import PROBABILITY_EPSILON
from formbook.evaluation.ranking import race_loss
from formbook.operators.groups import with_group_aggregates, with_log_softmax
from formbook.operators.skew import HotKeys, find_hot_values
from formbook.sources.storage import ScratchSpace

_MODEL_COLUMN = "model_name"
_MODEL_RACE_KEY = (_MODEL_COLUMN, *RACE)
_PROBABILITY_SOURCES = ("model", "market")
_HESSIAN_PAIRS = (("model", "model"), ("model", "market"), ("market", "market"))
_MIN_STEP_SIZE = 1e-5


def evaluate_market_efficiency(scored: DataFrame, train_end: date) -> DataFrame:
    """Fit each model's blend on races through ``train_end`` and report mean losses on later races.

    The weights minimize the total race loss plus an L2 penalty of half their squared norm.
    ``model_loss`` and ``market_loss`` evaluate each source alone; all three losses are null if
    there are no test races. Only entries with positive final odds are used, and only races won by
    such an entry. In a dead heat, the winner loaded last is used. Models with no eligible training
    races are omitted.
    """
    with ScratchSpace(scored.sparkSession, "market-efficiency") as scratch:
        runners = scratch.store(_filter_races_with_winner(scored))
        is_train = col("race_date") <= train_end
        weights = _fit_blend_weights(runners.where(is_train), scratch)
        results = weights.join(
            _compute_test_losses(runners.where(~is_train), weights),
            _MODEL_COLUMN,
            "left",
        )
        leading_cols = (
            _MODEL_COLUMN,
            "fit_races",
            "test_races",
            "model_weight",
            "market_weight",
        )
        results = results.select(
            *leading_cols, "model_loss", "market_loss", "blend_loss"
        )
        return scratch.keep(results.fillna(0, "test_races"))


def _filter_races_with_winner(scored: DataFrame) -> DataFrame:
    log_probs = scored.where(col("post_dollar_odds") > 0).select(
        *_MODEL_RACE_KEY,
        "entry_id",
        "won",
        log(
            least(
                greatest("pred_prob", lit(PROBABILITY_EPSILON)),
                lit(1 - PROBABILITY_EPSILON),
            )
        ).alias("model"),
        (-log1p("post_dollar_odds")).alias("market"),
    )
    winner_agg = {"winner": F.max(when(col("won") == 1, col("entry_id")))}
    with_winner = with_group_aggregates(
        log_probs, _MODEL_RACE_KEY, winner_agg, "entry_id"
    ).dropna(subset="winner")
    return with_winner.withColumn("won", (col("entry_id") == col("winner")).cast("int"))


def _fit_blend_weights(runners: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Fit all models at once with Newton's method, halving steps that do not lower the objective."""
    hot_keys = find_hot_values(runners, _MODEL_RACE_KEY, ["entry_id"])
    initial_values = {
        f"{source}_{name}": lit(0.0)
        for source in _PROBABILITY_SOURCES
        for name in ("weight", "step")
    }
    state = (
        runners.groupBy(_MODEL_COLUMN)
        .agg(F.sum("won").alias("fit_races"))
        .withColumns(initial_values)
    )
    state = active = scratch.store(state.withColumn("objective", lit(float("inf"))))
    trial_weights = {
        f"{source}_weight": col(f"{source}_weight") + col(f"{source}_step")
        for source in _PROBABILITY_SOURCES
    }
    while not active.isEmpty():
        trials = _compute_newton_steps(
            runners, active.withColumns(trial_weights), hot_keys
        )
        is_improved = col("trial.objective") < col("objective")
        fallbacks = {name: col(name) for name in ("objective", *trial_weights)}
        fallbacks |= {
            f"{source}_step": col(f"{source}_step") / 2
            for source in _PROBABILITY_SOURCES
        }
        updates = {
            name: when(is_improved, col("trial")[name]).otherwise(fallback)
            for name, fallback in fallbacks.items()
        }
        state = scratch.store(
            state.join(trials, _MODEL_COLUMN, "left").withColumns(updates).drop("trial")
        )
        active = state.where(hypot("model_step", "market_step") > _MIN_STEP_SIZE)
    return state


def _compute_newton_steps(
    runners: DataFrame, weights: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return a ``trial`` struct per model with the given weights, their objective and Newton step.

    A race's gradient is the expected log probabilities minus the winner's, and its Hessian is the
    covariance of the log probabilities.
    """
    blended = _with_blend_score(runners, weights)
    normalized = with_log_softmax(
        blended, _MODEL_RACE_KEY, "blend", "entry_id", "log_share", hot_keys
    )
    prob = exp("log_share")
    won = col("won")
    model_cols = (_MODEL_COLUMN, "model_weight", "market_weight")
    mean = {source: F.sum(prob * col(source)) for source in _PROBABILITY_SOURCES}
    terms = {"loss": -F.sum(won * col("log_share"))}
    terms |= {
        f"{source}_slope": mean[source] - F.sum(won * col(source))
        for source in _PROBABILITY_SOURCES
    }
    terms |= {
        a + b: F.sum(prob * col(a) * col(b)) - mean[a] * mean[b]
        for a, b in _HESSIAN_PAIRS
    }
    per_race = normalized.groupBy(*model_cols, *RACE).agg(
        *(term.alias(name) for name, term in terms.items())
    )
    totals = per_race.groupBy(*model_cols).agg(
        *(F.sum(name).alias(name) for name in terms)
    )

    u = col("model_weight")
    v = col("market_weight")
    grad_u = col("model_slope") + u
    grad_v = col("market_slope") + v
    h_uu, h_uv, h_vv = (col(a + b) + int(a == b) for a, b in _HESSIAN_PAIRS)
    trial = struct(
        u,
        v,
        (col("loss") + (u * u + v * v) / 2).alias("objective"),
        ((h_uv * grad_v - h_vv * grad_u) / (h_uu * h_vv - h_uv * h_uv)).alias(
            "model_step"
        ),
        ((h_uv * grad_u - h_uu * grad_v) / (h_uu * h_vv - h_uv * h_uv)).alias(
            "market_step"
        ),
    )
    return totals.select(_MODEL_COLUMN, trial.alias("trial"))


def _with_blend_score(runners: DataFrame, weights: DataFrame) -> DataFrame:
    with_weights = runners.join(
        weights.select(_MODEL_COLUMN, "model_weight", "market_weight"), _MODEL_COLUMN
    )
    blend_score = sum(
        col(f"{source}_weight") * col(source) for source in _PROBABILITY_SOURCES
    )
    return with_weights.withColumn("blend", blend_score)


def _compute_test_losses(runners: DataFrame, weights: DataFrame) -> DataFrame:
    score_cols = [*_PROBABILITY_SOURCES, "blend"]
    id_cols = [*_MODEL_RACE_KEY, "entry_id", "won"]
    scores = _with_blend_score(runners, weights).unpivot(
        id_cols, score_cols, "kind", "score"
    )
    losses = race_loss(scores, [_MODEL_COLUMN, "kind"], "score")
    loss_aggs = (
        F.max(when(col("kind") == kind, col("mean_nll"))).alias(f"{kind}_loss")
        for kind in score_cols
    )
    return losses.groupBy(_MODEL_COLUMN).agg(
        F.max("races").alias("test_races"), *loss_aggs
    )
