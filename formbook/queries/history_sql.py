"""DuckDB SQL equivalents of the ``history`` queries."""

from formbook.columns import FEATURES
from formbook.features import history
from formbook.queries.entries_sql import (
    DESCRIBED_ENTRIES,
    ENTRY_ODDS_JOIN,
    MORNING_LINE_ODDS,
    RACE,
)

_PARTITION_KEYS = {
    "horse": "horse_name",
    "on_surface": "horse_name, surface",
    "at_distance": "horse_name, sprint_route",
    "at_track": "horse_name, track_code",
    "with_trainer": "horse_name, trainer_key",
    "jockey": "jockey_key",
    "trainer": "trainer_key",
}
_EARLIER_ROWS_FRAME = (
    f"ORDER BY {RACE}, entry_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)
_EARLIER_RACES_FRAME = (
    f"ORDER BY {RACE} GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)


def _rolling_mean_sql(
    key_col: str, count_col: str, window_size: int, mean_expr: str
) -> str:
    """Build a subquery that evaluates ``mean_expr`` over the last ``window_size`` prior rows.

    Prior rows are the first ``count_col`` rows that share the entry's ``key_col`` value.
    """
    return f"""(
        SELECT {mean_expr} FROM numbered p
        WHERE p.{key_col} = e.{key_col} AND p.{key_col}_no BETWEEN e.{count_col} - {window_size - 1} AND e.{count_col})"""


def _history_sql(frame: str) -> str:
    windows = ", ".join(
        f"{name} AS (PARTITION BY {key} {frame})"
        for name, key in _PARTITION_KEYS.items()
    )
    horse_cols = ("horse_name", "horse_prior_starts")
    win_rate = "if(count(*) >= 5, avg(p.won), NULL)"
    return f"""
    WITH numbered AS (
        SELECT *,
            horse_name IS NOT NULL AS named,
            row_number() OVER (PARTITION BY horse_name {_EARLIER_ROWS_FRAME}) AS horse_name_no,
            row_number() OVER (PARTITION BY jockey_key {_EARLIER_ROWS_FRAME}) AS jockey_key_no,
            row_number() OVER (PARTITION BY trainer_key {_EARLIER_ROWS_FRAME}) AS trainer_key_no
        FROM ({DESCRIBED_ENTRIES})
    ), totals AS (
        SELECT entry_id, race_date, horse_name, jockey_key, trainer_key,
            if(named, count(*) OVER horse, NULL) AS horse_prior_starts,
            if(named, sum(won) OVER horse, NULL)::BIGINT AS horse_prior_wins,
            if(named, sum(in_the_money) OVER horse, NULL)::BIGINT AS horse_prior_itm,
            if(named, max(post_speed_rating) OVER horse, NULL) AS horse_best_speed_lifetime,
            if(named, max(race_date) OVER horse, NULL) AS horse_prev_race_date,
            if(named AND surface IS NOT NULL, avg(won) OVER on_surface, NULL)
                AS horse_surface_win_pct,
            if(named AND surface IS NOT NULL, count(*) OVER on_surface, NULL)
                AS horse_surface_starts,
            if(named, avg(won) OVER at_distance, NULL) AS horse_distbucket_win_pct,
            if(named, count(*) OVER at_distance, NULL) AS horse_distbucket_starts,
            if(named, avg(won) OVER at_track, NULL) AS horse_track_win_pct,
            if(named, count(*) OVER at_track, NULL) AS horse_track_starts,
            if(jockey_key IS NULL, NULL, count(*) OVER jockey) AS jockey_prior_mounts,
            if(jockey_key IS NULL, NULL, sum(won) OVER jockey)::BIGINT AS jockey_prior_wins,
            if(jockey_key IS NULL, NULL, sum(in_the_money) OVER jockey)::BIGINT AS jockey_prior_itm,
            if(trainer_key IS NULL, NULL, count(*) OVER trainer) AS trainer_prior_starts,
            if(trainer_key IS NULL, NULL, sum(won) OVER trainer)::BIGINT AS trainer_prior_wins,
            if(named AND trainer_key IS NOT NULL, count(*) OVER with_trainer, NULL)
                AS trainer_horse_prior_starts,
            if(named AND trainer_key IS NOT NULL, sum(won) OVER with_trainer, NULL)::BIGINT
                AS trainer_horse_prior_wins
        FROM numbered
        WINDOW {windows}
    )
    SELECT entry_id, {", ".join(history.HISTORY_COLUMNS)}
    FROM (
        SELECT *,
            horse_prior_wins / horse_prior_starts AS horse_win_pct,
            horse_prior_itm / horse_prior_starts AS horse_itm_pct,
            (horse_prior_starts = 0)::INT AS horse_is_debut,
            (race_date - horse_prev_race_date)::INT AS horse_days_since_last_race,
            {_rolling_mean_sql(*horse_cols, 3, "avg(p.post_speed_rating)")} AS horse_avg_speed_last3,
            {_rolling_mean_sql(*horse_cols, 5, "avg(p.post_speed_rating)")} AS horse_avg_speed_last5,
            {_rolling_mean_sql(*horse_cols, 5, "avg(p.post_official_fin)")} AS horse_avg_finish_last5,
            jockey_prior_wins / jockey_prior_mounts AS jockey_win_pct,
            jockey_prior_itm / jockey_prior_mounts AS jockey_itm_pct,
            {_rolling_mean_sql("jockey_key", "jockey_prior_mounts", 50, win_rate)} AS jockey_win_pct_last50,
            trainer_prior_wins / trainer_prior_starts AS trainer_win_pct,
            {_rolling_mean_sql("trainer_key", "trainer_prior_starts", 50, win_rate)} AS trainer_win_pct_last50
        FROM totals e
    )
    """


ROW_PRIOR_HISTORY = _history_sql(_EARLIER_ROWS_FRAME)
RACE_PRIOR_HISTORY = _history_sql(_EARLIER_RACES_FRAME)


def _row_prior_sql(columns: tuple[str, ...]) -> str:
    return f"SELECT entry_id, {', '.join(columns)} FROM ({ROW_PRIOR_HISTORY})"


HORSE_CAREER_HISTORY = _row_prior_sql(history.HORSE_CAREER_COLUMNS)
HORSE_RECENT_FORM = _row_prior_sql(history.HORSE_FORM_COLUMNS)
HORSE_CONTEXT_HISTORY = _row_prior_sql(history.HORSE_CONTEXT_COLUMNS)
JOCKEY_HISTORY = _row_prior_sql(history.JOCKEY_COLUMNS)
TRAINER_HISTORY = _row_prior_sql(history.TRAINER_COLUMNS)
TRAINER_HORSE_HISTORY = _row_prior_sql(history.TRAINER_HORSE_COLUMNS)

FEATURE_TABLE = f"""
SELECT * EXCLUDE (distance, dist_unit, loaded_at, split, line_id),
    row_number() OVER (ORDER BY {RACE}, entry_id) - 1 AS row_order
FROM ({DESCRIBED_ENTRIES})
JOIN ({ENTRY_ODDS_JOIN}) USING (entry_id)
JOIN ({ROW_PRIOR_HISTORY}) USING (entry_id)
"""

PRE_RACE_MODEL_INPUTS = f"""
SELECT entry_id, race_key, split, won, {", ".join(FEATURES)}
FROM ({DESCRIBED_ENTRIES})
JOIN ({ENTRY_ODDS_JOIN}) USING (entry_id)
JOIN ({RACE_PRIOR_HISTORY}) USING (entry_id)
WHERE split IS NOT NULL
"""

REFRESHED_HISTORY = f"""
SELECT * FROM (
    SELECT entry_id,
        CASE
            WHEN late THEN 'inserted'
            WHEN bool_or(late) OVER (PARTITION BY {RACE})
                OR bool_or(late AND horse_name IS NOT NULL)
                    OVER (PARTITION BY horse_name {_EARLIER_ROWS_FRAME})
                OR bool_or(late AND jockey_key IS NOT NULL)
                    OVER (PARTITION BY jockey_key {_EARLIER_ROWS_FRAME})
                OR bool_or(late AND trainer_key IS NOT NULL)
                    OVER (PARTITION BY trainer_key {_EARLIER_ROWS_FRAME})
                THEN 'updated'
            ELSE 'unchanged'
        END AS action,
        field_size
    FROM (
        SELECT *, loaded_at >= TIMESTAMPTZ '2023-11-01 00:00:00+00' AS late
        FROM ({DESCRIBED_ENTRIES})
    )
) JOIN ({ROW_PRIOR_HISTORY}) USING (entry_id)
"""

SAME_RACE_LEAKAGE_AUDIT = f"""
SELECT role, entity_key, count(*) AS entries,
    count(*) FILTER (entry_id > first_id) AS exposed_rows,
    count(DISTINCT race_key) FILTER (entry_id > first_id) AS exposed_races,
    count(*) FILTER (entry_id > first_winner_id) AS saw_winner
FROM (
    SELECT *, min(entry_id) OVER mates AS first_id,
        min(entry_id) FILTER (won = 1) OVER mates AS first_winner_id
    FROM (
        SELECT entry_id, race_key, won, unnest(['horse', 'jockey', 'trainer']) AS role,
            unnest([horse_name, jockey_key, trainer_key]) AS entity_key
        FROM ({DESCRIBED_ENTRIES})
    )
    WHERE entity_key IS NOT NULL
    WINDOW mates AS (PARTITION BY role, entity_key, race_key)
)
GROUP BY role, entity_key
HAVING exposed_rows > 0
"""

STARTER_FORM_LOOKUP = f"""
SELECT line_id, o.race_date, o.track_code, o.race_number, o.horse_name,
    if(o.horse_name IS NULL, NULL, count(entry_id)) AS horse_prior_starts,
    avg(won) AS horse_win_pct,
    list_avg(list(post_speed_rating ORDER BY
        e.race_date DESC, e.track_code DESC, e.race_number DESC, entry_id DESC)[:3])
        AS horse_avg_speed_last3,
    max(post_speed_rating) AS horse_best_speed_lifetime,
    (o.race_date - max(e.race_date))::INT AS horse_days_since_last_race
FROM ({MORNING_LINE_ODDS}) o
LEFT JOIN ({DESCRIBED_ENTRIES}) e ON e.horse_name = o.horse_name AND e.race_date < o.race_date
GROUP BY line_id, o.race_date, o.track_code, o.race_number, o.horse_name
"""
