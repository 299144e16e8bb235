"""DuckDB reference SQL for the ``evaluation`` queries."""

from formbook.queries.entries_sql import DESCRIBED_ENTRIES, ENTRY_ODDS_JOIN, RACE
from formbook.queries.models_sql import FAVORITE_BASELINE

_BET_RETURN = "if(post_win_payoff > 0, post_win_payoff, 0) - 2"
_RANKING_MEANS = """
count(*) AS n_races, avg(top1_correct) AS top_rank_win_rate, avg(top3_hit) AS top3_hit_rate,
avg(ndcg3) AS ndcg_at_3
"""

RANKED_PREDICTIONS = f"""
SELECT *,
    CASE post_official_fin WHEN 1 THEN 3 WHEN 2 THEN 2 WHEN 3 THEN 1 ELSE 0 END AS relevance,
    (row_number() OVER (race ORDER BY pred_prob DESC, entry_id))::INT AS pred_rank,
    (row_number() OVER (race ORDER BY relevance DESC, entry_id))::INT AS ideal_rank,
    least(greatest(pred_prob, 1e-6), 1 - 1e-6) AS clipped,
    -ln(if(won = 1, clipped, 1 - clipped)) AS loss,
    (pred_prob - won) ** 2 AS squared_error,
    {_BET_RETURN} AS bet_return
FROM win_predictions JOIN ({DESCRIBED_ENTRIES}) USING (entry_id)
WHERE pred_prob BETWEEN 0 AND 1
WINDOW race AS (PARTITION BY model_name, race_key)
"""


def _probability_metrics_sql(by: str) -> str:
    """Build the probability metrics query. AUC uses the winners' rank sum, averaging tied ranks."""
    return f"""
    SELECT {by}, count(*) AS entries, sum(won)::BIGINT AS winners, avg(loss) AS log_loss,
        avg(squared_error) AS brier_score,
        (sum(won * mid_rank) - winners * (winners + 1) / 2)
            / nullif(winners * (entries - winners), 0) AS roc_auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {by} ORDER BY pred_prob)
            + (count(*) OVER (PARTITION BY {by}, pred_prob) - 1) / 2 AS mid_rank
        FROM ({RANKED_PREDICTIONS})
    )
    GROUP BY {by}
    """


_LOG_SOFTMAX = f"""
SELECT *, below_peak - ln(sum(exp(below_peak)) OVER (PARTITION BY run_no, race_key)) AS log_prob
FROM (
    SELECT run_no, entry_id, race_key, won,
        logit - max(logit) OVER (PARTITION BY run_no, race_key) AS below_peak
    FROM ranker_logits JOIN ({DESCRIBED_ENTRIES}) USING (entry_id)
    WHERE logit IS NOT NULL
)
"""

_FAVORITES = f"""
SELECT * FROM ({FAVORITE_BASELINE}) JOIN ({DESCRIBED_ENTRIES}) USING (entry_id, race_key)
QUALIFY row_number() OVER (PARTITION BY race_key ORDER BY pred_prob DESC, entry_id) = 1
"""

RACE_SOFTMAX = f"""
SELECT run_no, entry_id, race_key, exp(log_prob) AS pred_prob FROM ({_LOG_SOFTMAX})
"""

RACE_NLL_BY_RUN = f"""
SELECT run_no, count(*) AS races, avg(loss) AS mean_nll,
    (row_number() OVER (ORDER BY avg(loss), run_no))::INT AS loss_rank,
    loss_rank = 1 AS is_best,
    loss_rank = count(*) OVER () // 2 + 1 AS is_median
FROM (
    SELECT run_no, -arg_max(log_prob, entry_id) AS loss FROM ({_LOG_SOFTMAX})
    WHERE won = 1
    GROUP BY run_no, race_key
)
GROUP BY run_no
"""

RANK_IN_RACE = f"""
SELECT model_name, entry_id, race_key, horse_name, pred_prob, pred_rank FROM ({RANKED_PREDICTIONS})
"""

TOP_PICKS_PER_RACE = f"""
WITH ranked AS ({RANKED_PREDICTIONS})
SELECT p.model_name, p.race_key, p.pred_rank AS pick_no, p.entry_id, p.horse_name, p.pred_prob,
    p.relevance, i.entry_id AS ideal_entry_id, i.relevance AS ideal_relevance
FROM ranked p JOIN ranked i
    ON p.model_name = i.model_name AND p.race_key = i.race_key AND p.pred_rank = i.ideal_rank
WHERE p.pred_rank <= 3
"""

PER_RACE_RESULTS = f"""
SELECT model_name, race_key, count(*) AS field_size,
    max(won) FILTER (pred_rank = 1) AS top1_correct,
    max(won) FILTER (pred_rank <= 3) AS top3_hit,
    sum(relevance / log2(pred_rank + 1)) FILTER (pred_rank <= 3)
        / nullif(sum(relevance / log2(ideal_rank + 1)) FILTER (ideal_rank <= 3), 0) AS ndcg3,
    min(pred_rank) FILTER (won = 1) AS winner_pred_rank,
    first(bet_return ORDER BY pred_rank) AS bet_return,
    first(track_code ORDER BY pred_rank) AS track_code,
    first(surface ORDER BY pred_rank) AS surface,
    first(sprint_route ORDER BY pred_rank) AS sprint_route,
    first(race_class ORDER BY pred_rank) AS race_class
FROM ({RANKED_PREDICTIONS})
GROUP BY model_name, race_key
"""

PROBABILITY_METRICS_BY_TRACK = _probability_metrics_sql("model_name, track_code")

MODEL_METRICS = f"""
SELECT model_name, log_loss, brier_score, roc_auc, top_rank_win_rate, top3_hit_rate, ndcg_at_3, roi,
    n_races
FROM ({_probability_metrics_sql("model_name")}) JOIN (
    SELECT model_name, {_RANKING_MEANS}, sum(bet_return) / (2 * count(*)) AS roi
    FROM ({PER_RACE_RESULTS})
    GROUP BY model_name
) USING (model_name)
"""

CALIBRATION_REPORT = f"""
SELECT model_name, least(floor(10 * pred_prob), 9)::INT AS prob_bin, count(*) AS entries,
    sum(won)::BIGINT AS winners, avg(pred_prob) AS mean_prob, avg(won) AS win_rate
FROM ({RANKED_PREDICTIONS})
GROUP BY model_name, prob_bin
"""

BASELINE_LIFT = f"""
WITH models AS (
    SELECT model_name, round_even(log_loss, 4) AS log_loss,
        round_even(top_rank_win_rate, 4) AS top_rank_win_rate, favorite_win_rate
    FROM ({MODEL_METRICS}) JOIN (
        SELECT model_name, round_even(avg(won), 4) AS favorite_win_rate
        FROM ({PER_RACE_RESULTS}) JOIN ({_FAVORITES}) USING (race_key)
        GROUP BY model_name
    ) USING (model_name)
)
SELECT * EXCLUDE (linear_loss),
    (linear_loss - log_loss) / nullif(linear_loss, 0) AS log_loss_gain,
    100 * (top_rank_win_rate - favorite_win_rate) AS win_rate_gain_pp,
    log_loss_gain > 0 AS beats_linear,
    win_rate_gain_pp > 0 AS beats_favorite,
    top_rank_win_rate >= 0.35 AS meets_target
FROM (
    SELECT *, (SELECT log_loss FROM models WHERE model_name = 'linear_v1') AS linear_loss
    FROM models
)
"""

SUBGROUP_METRICS = f"""
SELECT model_name, dimension, subgroup, {_RANKING_MEANS},
    (row_number() OVER (PARTITION BY model_name, dimension ORDER BY count(*) DESC, subgroup))::INT
        AS size_rank
FROM (
    SELECT *, unnest(['surface', 'sprint_route', 'race_class', 'track_code']) AS dimension,
        unnest([surface, sprint_route, race_class, track_code]) AS subgroup
    FROM ({PER_RACE_RESULTS})
)
WHERE subgroup IS NOT NULL
GROUP BY model_name, dimension, subgroup
"""

BEST_MODEL_FIELD_BUCKETS = f"""
SELECT field_bucket, bucket_no, model_name, {_RANKING_MEANS}
FROM ({PER_RACE_RESULTS})
JOIN (VALUES ('<=6', 1, 1, 6), ('7-8', 2, 7, 8), ('9-10', 3, 9, 10), ('11+', 4, 11, 20))
    buckets(field_bucket, bucket_no, smallest, largest) ON field_size BETWEEN smallest AND largest
WHERE model_name = (
    SELECT model_name FROM ({MODEL_METRICS}) ORDER BY round_even(log_loss, 4), model_name LIMIT 1)
GROUP BY field_bucket, bucket_no, model_name
"""

CUMULATIVE_RETURN = f"""
SELECT model_name, race_key, row_number() OVER so_far AS bet_no, entry_id,
    round(bet_return, 2) AS bet_return, round(sum(bet_return) OVER so_far, 2) AS cumulative_return
FROM ({RANKED_PREDICTIONS})
WHERE pred_rank = 1
WINDOW so_far AS (PARTITION BY model_name ORDER BY {RACE})
"""

UNDERVALUED_RUNNERS = f"""
SELECT model_name, entry_id, race_key, horse_name, pred_prob, morning_line_decimal_odds,
    round(pred_prob * morning_line_decimal_odds - 1, 9) AS edge,
    (row_number() OVER (PARTITION BY model_name, race_key ORDER BY edge DESC, entry_id))::INT
        AS value_rank
FROM ({RANKED_PREDICTIONS}) JOIN ({ENTRY_ODDS_JOIN}) USING (entry_id)
WHERE edge > 0
"""

VALUE_BET_BACKTEST = f"""
WITH strategies AS (
    SELECT model_name, unnest([0, 0.25, 0.5, 1]::DOUBLE[]) AS min_edge
    FROM (SELECT DISTINCT model_name FROM ({RANKED_PREDICTIONS}))
),
settled AS (
    SELECT model_name, min_edge, {RACE}, count(*) AS placed, sum(won) AS hits,
        sum({_BET_RETURN}) AS gain,
        sum(gain) OVER (PARTITION BY model_name, min_edge ORDER BY {RACE}) AS balance
    FROM strategies JOIN ({UNDERVALUED_RUNNERS}) USING (model_name)
    JOIN ({DESCRIBED_ENTRIES}) USING (entry_id)
    WHERE edge > min_edge
    GROUP BY model_name, min_edge, {RACE}
)
SELECT model_name, min_edge, coalesce(sum(placed), 0)::BIGINT AS bets, count(placed) AS races,
    coalesce(sum(hits), 0)::BIGINT AS wins, round(coalesce(sum(gain), 0), 2) AS profit,
    profit / nullif(2 * bets, 0) AS roi,
    round(coalesce(max(greatest(peak, 0) - balance), 0), 2) AS max_drawdown
FROM strategies LEFT JOIN (
    SELECT *, max(balance) OVER (PARTITION BY model_name, min_edge ORDER BY {RACE}) AS peak
    FROM settled
) USING (model_name, min_edge)
GROUP BY model_name, min_edge
"""

LIFT_MEANS_AND_ERRORS = f"""
SELECT model_name, measure, count(*) AS n_races, avg(value) AS estimate,
    stddev_pop(value) / sqrt(count(*)) AS std_error
FROM (
    SELECT model_name, unnest(['roi', 'roi_gain', 'win_rate_gain']) AS measure,
        unnest([bet_return / 2, (bet_return - ({_BET_RETURN})) / 2, top1_correct - won]) AS value
    FROM ({PER_RACE_RESULTS}) JOIN ({_FAVORITES}) USING (race_key)
)
GROUP BY model_name, measure
"""

FAVORITE_BACKTEST = f"""
SELECT surface, count(*) AS n_races, avg(won) AS top_rank_win_rate,
    sum({_BET_RETURN}) / (2 * count(*)) AS roi
FROM ({_FAVORITES})
WHERE surface IS NOT NULL
GROUP BY surface
"""

LAST_SPEED_RULE_BACKTEST = f"""
SELECT date_trunc('month', race_date)::DATE AS month_start, count(*) AS n_races,
    avg(won) AS top_rank_win_rate, sum({_BET_RETURN}) / (2 * count(*)) AS roi
FROM (
    SELECT * FROM (
        SELECT *, (max(struct_pack({RACE}, entry_id, post_speed_rating)) OVER (
            PARTITION BY horse_name ORDER BY {RACE}
            GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)).post_speed_rating AS last_speed
        FROM ({DESCRIBED_ENTRIES})
        WHERE horse_name IS NOT NULL
    )
    WHERE last_speed IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY race_key ORDER BY last_speed DESC, entry_id) = 1
)
GROUP BY month_start
"""

# Isotonic regression via the max-min formula: the fitted value at a point is the maximum, over all
# starts at or before it, of the minimum win rate of any interval from that start containing the point.
RECALIBRATED_PREDICTIONS = f"""
WITH scored AS MATERIALIZED ({RANKED_PREDICTIONS}),
points AS (
    SELECT model_name, pred_prob AS p, count(*) AS n, sum(won) AS w,
        sum(count(*)) OVER upwards AS n_through, sum(sum(won)) OVER upwards AS w_through
    FROM scored WHERE race_date <= DATE '2023-11-30' GROUP BY model_name, pred_prob
    WINDOW upwards AS (PARTITION BY model_name ORDER BY pred_prob)),
stretches AS (
    SELECT model_name, stop.p,
        min((stop.w_through - start.w_through + start.w)
            / (stop.n_through - start.n_through + start.n))
            OVER (PARTITION BY model_name, start.p ORDER BY stop.p DESC) AS least_rate
    FROM points start JOIN points stop USING (model_name) WHERE start.p <= stop.p),
curve AS (SELECT model_name AS name, p, max(least_rate) AS rate FROM stretches GROUP BY ALL)
SELECT model_name, entry_id, race_key, won, pred_prob,
    CASE WHEN below.p < above.p
        THEN below.rate + (pred_prob - below.p) / (above.p - below.p) * (above.rate - below.rate)
        ELSE coalesce(below.rate, above.rate) END AS calibrated_prob
FROM scored
ASOF LEFT JOIN curve below ON below.name = model_name AND below.p <= pred_prob
ASOF LEFT JOIN curve above ON above.name = model_name AND above.p >= pred_prob
WHERE race_date > DATE '2023-11-30'
"""
