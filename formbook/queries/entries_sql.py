"""DuckDB reference SQL for the ``entries`` queries, plus fragments shared with other SQL modules."""

from formbook.queries.ingestion_sql import USA_TRACK_DIMENSION

RACE = "race_date, track_code, race_number"

DESCRIBED_ENTRIES = """
SELECT *,
    coalesce(post_official_fin = 1, false)::INT AS won,
    coalesce(post_official_fin <= 3, false)::INT AS in_the_money,
    strftime(race_date, '%Y-%m-%d') || '_' || track_code || '_' || race_number AS race_key,
    CASE dist_unit WHEN 'F' THEN distance / 100 WHEN 'Y' THEN distance / 220 END
        AS distance_furlongs,
    CASE WHEN distance_furlongs <= 7 THEN 'Sprint' ELSE 'Route' END AS sprint_route,
    CASE
        WHEN regexp_matches(upper(race_type_text), 'STAKES|HANDICAP') THEN 'Stakes'
        WHEN regexp_matches(upper(race_type_text), 'MAIDEN CLAIMING|MCL') THEN 'Maiden Claiming'
        WHEN regexp_matches(upper(race_type_text), 'MAIDEN') THEN 'Maiden Special Weight'
        WHEN regexp_matches(upper(race_type_text), 'STARTER') THEN 'Starter Allowance'
        WHEN regexp_matches(upper(race_type_text), 'OPTIONAL CLAIMING|OC') THEN 'Optional Claiming'
        WHEN regexp_matches(upper(race_type_text), 'ALLOWANCE') THEN 'Allowance'
        WHEN regexp_matches(upper(race_type_text), 'CLAIMING|CLM') THEN 'Claiming'
        ELSE 'Other'
    END AS race_class,
    CASE
        WHEN race_date <= DATE '2023-08-31' THEN 'train'
        WHEN race_date <= DATE '2023-10-31' THEN 'validation'
        WHEN race_date <= DATE '2023-12-31' THEN 'test'
    END AS split,
    (count(*) OVER (PARTITION BY race_date, track_code, race_number))::INT AS field_size
FROM race_entries
"""

STARTER_JOIN_CONDITION = """
e.race_date = o.race_date AND e.track_code = o.track_code AND e.race_number = o.race_number
AND e.horse_name IS NOT DISTINCT FROM o.horse_name
"""

_SPACE_PATTERN = r"[\s\v\x{85}\p{Z}]*"
_NUMBER_PATTERN = (
    rf"{_SPACE_PATTERN}([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?){_SPACE_PATTERN}"
)
_ODDS_PATTERN = f"^{_NUMBER_PATTERN}(?:/{_NUMBER_PATTERN})?$"

US_THOROUGHBRED_ENTRIES = f"""
SELECT entry_id, {RACE}, horse_name, track_name, state_code
FROM race_entries JOIN ({USA_TRACK_DIMENSION}) USING (track_code)
WHERE breed = 'TB'
"""

ENTRY_RACE_ATTRIBUTES = f"""
SELECT entry_id, distance_furlongs, sprint_route, race_class, field_size FROM ({DESCRIBED_ENTRIES})
"""

ENTRY_LABELS_AND_ORDER = f"""
SELECT entry_id, won, in_the_money, race_key,
    row_number() OVER (ORDER BY {RACE}, entry_id) - 1 AS row_order
FROM ({DESCRIBED_ENTRIES})
"""

MORNING_LINE_ODDS = f"""
SELECT line_id, {RACE}, horse_name, program_num, morning_line_odds_text,
    CASE
        WHEN NOT isfinite(a) OR NOT isfinite(b) OR b = 0 THEN NULL
        WHEN b IS NULL THEN a
        WHEN isfinite(a / b) THEN a / b + 1
    END AS morning_line_decimal_odds,
    CASE WHEN isfinite(1 / morning_line_decimal_odds) THEN 1 / morning_line_decimal_odds END
        AS morning_line_implied_prob
FROM (
    SELECT *,
        TRY_CAST(regexp_extract(morning_line_odds_text, '{_ODDS_PATTERN}', 1) AS DOUBLE) AS a,
        TRY_CAST(regexp_extract(morning_line_odds_text, '{_ODDS_PATTERN}', 2) AS DOUBLE) AS b
    FROM morning_lines
    QUALIFY line_id = min(line_id) OVER (PARTITION BY {RACE}, horse_name)
)
"""

ENTRY_ODDS_JOIN = f"""
SELECT entry_id, line_id, morning_line_decimal_odds, morning_line_implied_prob
FROM race_entries e LEFT JOIN ({MORNING_LINE_ODDS}) o ON {STARTER_JOIN_CONDITION}
"""

ODDS_COVERAGE = f"""
SELECT count(*) AS entries, count(line_id) AS matched,
    count(morning_line_decimal_odds) AS with_odds,
    avg((morning_line_decimal_odds IS NOT NULL)::INT) AS coverage
FROM ({ENTRY_ODDS_JOIN})
"""

ODDS_GAP_REPORT = f"""
SELECT track_code,
    count(*) FILTER (fate <> 'no runner') AS entries,
    count(*) FILTER (fate = 'no race') AS race_not_listed,
    count(*) FILTER (fate = 'no horse') AS horse_not_listed,
    count(*) FILTER (fate = 'unusable') AS unusable_odds,
    count(*) FILTER (fate = 'priced') AS with_odds,
    count(*) FILTER (fate = 'no runner') AS lines_without_runner
FROM (
    SELECT coalesce(e.track_code, o.track_code) AS track_code,
        CASE
            WHEN entry_id IS NULL THEN 'no runner'
            WHEN morning_line_decimal_odds IS NOT NULL THEN 'priced'
            WHEN line_id IS NOT NULL THEN 'unusable'
            WHEN listed THEN 'no horse'
            ELSE 'no race'
        END AS fate
    FROM (
        SELECT * FROM race_entries
        LEFT JOIN (SELECT DISTINCT {RACE}, true AS listed FROM morning_lines) USING ({RACE})
    ) e
    FULL JOIN ({MORNING_LINE_ODDS}) o ON {STARTER_JOIN_CONDITION}
)
GROUP BY track_code
"""

TIME_SPLIT_SUMMARY = f"""
SELECT split, count(entry_id) AS entries, count(DISTINCT race_key) AS races,
    min(race_date) AS first_date, max(race_date) AS last_date
FROM (VALUES ('train'), ('validation'), ('test')) splits(split)
LEFT JOIN ({DESCRIBED_ENTRIES}) USING (split)
GROUP BY split
"""

RACE_VALIDATION_REPORT = """
SELECT race_key, count(*) AS entries, count(*) FILTER (NOT runs) AS repeated_rows,
    count(*) FILTER (runs AND post_official_fin = 1) AS winners,
    CASE
        WHEN count(horse_name) FILTER (runs) > count(DISTINCT horse_name) THEN 'horse_twice'
        WHEN count(*) FILTER (runs) = 1 THEN 'lone_runner'
        WHEN winners = 0 THEN 'no_winner'
        WHEN count(*) FILTER (runs AND post_official_fin = 1 AND post_win_payoff > 0) < winners
            THEN 'unpaid_winner'
    END AS reason,
    if(reason IS NULL, entries - repeated_rows, 0) AS clean_rows,
    entries - clean_rows AS quarantined_rows
FROM (
    SELECT *, concat_ws('_', race_date, track_code, race_number) AS race_key,
        entry_id IN (
            SELECT first_id FROM (
                SELECT min(entry_id) AS first_id, * EXCLUDE (entry_id, loaded_at)
                FROM race_entries GROUP BY ALL
            )
        ) AS runs
    FROM race_entries
)
GROUP BY race_key
"""
