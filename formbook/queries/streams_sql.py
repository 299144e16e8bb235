"""DuckDB SQL batch equivalents of the final output of the ``streams`` queries."""

from formbook.queries.entries_sql import (
    DESCRIBED_ENTRIES,
    ENTRY_ODDS_JOIN,
    MORNING_LINE_ODDS,
    RACE,
)
from formbook.queries.evaluation_sql import RANKED_PREDICTIONS
from formbook.queries.models_sql import SAVED_RANKER_SCORES

_ORDER_BY_NEWEST = (
    "ORDER BY race_date DESC, track_code DESC, race_number DESC, entry_id DESC"
)
_RECORD_AGGREGATES = (
    "count(*) AS starts, sum(won)::BIGINT AS wins, sum(in_the_money)::BIGINT AS itm"
)

COUNTED_FIRST_LISTINGS = f"""
SELECT * FROM ({MORNING_LINE_ODDS}) JOIN (
    SELECT min(line_id) AS line_id, count(*) AS listings FROM morning_lines
    GROUP BY {RACE}, horse_name
) USING (line_id)
"""

ENTRIES_WITH_ODDS = f"""
SELECT * FROM (SELECT entry_id, {RACE}, horse_name FROM race_entries)
JOIN ({ENTRY_ODDS_JOIN}) USING (entry_id)
"""

CURRENT_HORSE_FORM = f"""
SELECT horse_name, {_RECORD_AGGREGATES}, max(post_speed_rating) AS best_speed,
    max(race_date) AS last_race_date,
    list_avg(list(post_speed_rating {_ORDER_BY_NEWEST})[:3]) AS avg_speed_last3,
    list_avg(list(post_speed_rating {_ORDER_BY_NEWEST})[:5]) AS avg_speed_last5,
    list_avg(list(post_official_fin {_ORDER_BY_NEWEST})[:5]) AS avg_finish_last5
FROM ({DESCRIBED_ENTRIES})
WHERE horse_name IS NOT NULL
GROUP BY horse_name
"""

CURRENT_PERSON_FORM = f"""
SELECT role, person_key, {_RECORD_AGGREGATES}, avg(won) AS win_pct,
    if(count(*) >= 5, list_avg(list(won {_ORDER_BY_NEWEST})[:50]), NULL) AS win_pct_last50,
    max(race_date) AS last_race_date
FROM (
    SELECT *, unnest(['jockey', 'trainer']) AS role, unnest([jockey_key, trainer_key]) AS person_key
    FROM ({DESCRIBED_ENTRIES})
)
WHERE person_key IS NOT NULL
GROUP BY role, person_key
"""

NEWEST_RANKER_SCORES = f"""
SELECT entry_id, race_key, score, pred_prob FROM ({SAVED_RANKER_SCORES})
WHERE ranker_id = (SELECT max(ranker_id) FROM saved_rankers)
"""

WEEKLY_MODEL_MEASURES = f"""
SELECT model_name, date_trunc('week', make_timestamp(epoch_us(scored_at)))::DATE AS week_start,
    count(*) AS entries, avg(pred_prob) AS mean_prob, avg(won) AS win_rate, avg(loss) AS log_loss,
    avg(squared_error) AS brier_score
FROM ({RANKED_PREDICTIONS})
GROUP BY model_name, week_start
"""

DAILY_BETTING_LEDGER = f"""
SELECT model_name, race_date, count(*) AS bets, sum(won)::BIGINT AS wins,
    round(sum(bet_return), 2) AS profit
FROM ({RANKED_PREDICTIONS})
WHERE pred_rank = 1
GROUP BY model_name, race_date
"""
