"""Backtests of flat-stake win betting strategies: the top pick per race, or all value bets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from formbook.columns import RACE
from formbook.evaluation.predictions import MODEL_KEY, LOAD_ORDER
from formbook.features.odds import DECIMAL_ODDS
from formbook.functions.racing import race_key, won
from formbook.operators.groups import first_row_per_group, with_rank
from formbook.operators.running import (
    RunningMax,
    WindowScope,
    RowOrdering,
    RunningSum,
    with_running_measures,
)
from formbook.sources.storage import materialize

# Charts quote payoffs for a stake of 2. A different stake requires payoffs quoted for that stake.
DEFAULT_STAKE = 2.0

MIN_EDGES = (0.0, 0.25, 0.5, 1.0)

# Edges are rounded so that floating-point error cannot turn exactly fair odds into a value bet.
_EDGE_PRECISION = 9


def bet_return(stake: float = DEFAULT_STAKE) -> Column:
    """Return a bet's profit: the recorded payoff, regardless of finish position, minus the stake."""
    return greatest("post_win_payoff", lit(0.0)) - stake


def expected_edge() -> Column:
    """Return the expected profit per unit staked at morning-line odds, given ``pred_prob``."""
    return col("pred_prob") * col(DECIMAL_ODDS) - 1


def select_top_picks(
    scored: DataFrame,
    by: Sequence[str] = (),
    score: str = "pred_prob",
    tie_break: Sequence[str] = LOAD_ORDER,
) -> DataFrame:
    """Return the highest-scoring runner in each race."""
    return first_row_per_group(scored, [*by, *RACE], [desc(score), *tie_break])


def backtest(
    picks: DataFrame, group_col: Column | str, stake: float = DEFAULT_STAKE
) -> DataFrame:
    """Compute the bet count, win rate and ROI for each value of ``group_col``."""
    return picks.groupBy(group_col).agg(
        count("*").alias("n_races"),
        avg(won()).alias("top_rank_win_rate"),
        (avg(bet_return(stake)) / stake).alias("roi"),
    )


def cumulative_returns(
    scored: DataFrame, by: Sequence[str] = MODEL_KEY, stake: float = DEFAULT_STAKE
) -> DataFrame:
    """Return each bet's profit and the cumulative profit in race order, both rounded to cents."""
    picks = select_top_picks(scored, by).select(
        *by, *RACE, "entry_id", bet_return(stake).alias("profit")
    )
    aggregates = {"bet_no": RunningSum(lit(1)), "balance": RunningSum(col("profit"))}
    bets = with_running_measures(
        materialize(picks, "bets"),
        by,
        aggregates,
        RowOrdering(RACE),
        WindowScope.THROUGH_ROW,
    )
    return bets.select(
        *by,
        race_key().alias("race_key"),
        "bet_no",
        "entry_id",
        F.round("profit", 2).alias("bet_return"),
        F.round("balance", 2).alias("cumulative_return"),
    )


def find_value_bets(
    scored_with_odds: DataFrame, by: Sequence[str] = MODEL_KEY
) -> DataFrame:
    """Return entries with a positive ``edge``, the expected profit per unit at morning-line odds.

    ``value_rank`` ranks them by edge within each race.
    """
    with_edge = scored_with_odds.withColumn(
        "edge", F.round(expected_edge(), _EDGE_PRECISION)
    )
    value_bets = materialize(with_edge.where(col("edge") > 0), "bargains")
    return with_rank(value_bets, [*by, "race_key"], "edge", LOAD_ORDER, "value_rank")


def backtest_value_bets(
    scored_with_odds: DataFrame,
    by: Sequence[str] = MODEL_KEY,
    min_edges: Sequence[float] = MIN_EDGES,
    stake: float = DEFAULT_STAKE,
) -> DataFrame:
    """For each ``min_edge`` threshold, backtest betting on every runner whose edge exceeds it.

    ``max_drawdown`` is the largest peak-to-trough drop in the balance, which starts at 0 and is
    evaluated after each race. Amounts are rounded to cents. If no bets are placed, ``roi`` is null
    and all other metrics are 0.
    """
    strategy_key = [*by, "min_edge"]
    ordering = RowOrdering(RACE)
    threshold_stats = array(
        *(_aggregate_value_bets(float(min_edge), stake) for min_edge in set(min_edges))
    )
    per_race = scored_with_odds.groupBy(*by, *RACE).agg(
        threshold_stats.alias("settled")
    )
    races = per_race.select(*by, *RACE, inline("settled"))
    for aggregates in (
        {"balance": RunningSum(col("profit"))},
        {"peak": RunningMax(col("balance"))},
    ):
        materialized = materialize(races, "value-bets")
        races = with_running_measures(
            materialized, strategy_key, aggregates, ordering, WindowScope.THROUGH_ROW
        )
    profit = F.round(F.sum("profit"), 2)
    drawdown = greatest("peak", lit(0.0)) - col("balance")
    return races.groupBy(*strategy_key).agg(
        F.sum("bets").alias("bets"),
        count_if(col("bets") > 0).alias("races"),
        F.sum("wins").alias("wins"),
        profit.alias("profit"),
        try_divide(profit, F.sum("bets") * stake).alias("roi"),
        F.round(F.max(drawdown), 2).alias("max_drawdown"),
    )


def _aggregate_value_bets(min_edge: float, stake: float) -> Column:
    is_value_bet = F.round(expected_edge(), _EDGE_PRECISION) > min_edge
    return struct(
        lit(min_edge).alias("min_edge"),
        count_if(is_value_bet).alias("bets"),
        count_if(is_value_bet & (won() == 1)).alias("wins"),
        F.sum(when(is_value_bet, bet_return(stake)).otherwise(0.0)).alias("profit"),
    )
