"""DuckDB SQL equivalents of the ``profiling`` queries."""

from formbook.columns import FEATURES
from formbook.queries.entries_sql import DESCRIBED_ENTRIES, RACE
from formbook.queries.history_sql import FEATURE_TABLE

_RACE_SIZES = f"SELECT count(horse_name) AS size FROM race_entries GROUP BY {RACE}"

ENTRY_TABLE_SUMMARY = f"""
SELECT count(*) AS entries, count(DISTINCT race_key) AS races, min(race_date) AS first_date,
    max(race_date) AS last_date, avg(won) AS win_rate
FROM ({DESCRIBED_ENTRIES})
"""

RACE_CLASS_COUNTS = f"""
SELECT race_class, count(*) AS entries,
    (row_number() OVER (ORDER BY count(*) DESC, race_class))::INT AS class_rank
FROM ({DESCRIBED_ENTRIES})
GROUP BY race_class
"""

FIELD_SIZE_STATS = f"""
SELECT count(*) AS races, avg(size) AS mean_size, stddev_samp(size) AS std_size,
    min(size) AS min_size, quantile_cont(size, 0.25) AS p25, quantile_cont(size, 0.5) AS p50,
    quantile_cont(size, 0.75) AS p75, max(size) AS max_size
FROM ({_RACE_SIZES})
"""

FIELD_SIZE_HISTOGRAM = f"""
SELECT size_bin::INT AS size_bin, count(size) AS races
FROM range(2, 19) bins(size_bin)
LEFT JOIN ({_RACE_SIZES}) ON size_bin = if(size = 19, 18, size)
GROUP BY size_bin
"""

MONTHLY_VOLUME = """
SELECT date_trunc('month', race_date)::DATE AS month_start, count(*) AS entries
FROM race_entries
GROUP BY month_start
"""

WEEKLY_VOLUME_BY_SPLIT = f"""
SELECT split, date_trunc('week', race_date)::DATE AS week_start, count(*) AS entries
FROM ({DESCRIBED_ENTRIES})
WHERE split IS NOT NULL
GROUP BY split, week_start
"""

EXACT_MONTHLY_DISTINCTS = f"""
SELECT coalesce(month, 'all') AS period, count(*) AS entries, count(DISTINCT race_key) AS races,
    count(DISTINCT horse_name) AS horses, count(DISTINCT jockey_key) AS jockeys,
    count(DISTINCT trainer_key) AS trainers
FROM (SELECT *, strftime(race_date, '%Y-%m') AS month FROM ({DESCRIBED_ENTRIES}))
GROUP BY ROLLUP (month)
"""

FEATURE_MISSINGNESS = f"""
SELECT feature, null_rows, null_rows / nullif(all_rows, 0) AS null_share,
    (row_number() OVER (ORDER BY null_rows DESC, feature))::INT AS missing_rank,
    missing_rank <= 10 AS in_top10
FROM (
    SELECT count(*) AS all_rows, unnest({list(FEATURES)}) AS feature,
        unnest([{", ".join(f"count(*) - count({name})" for name in FEATURES)}]) AS null_rows
    FROM ({FEATURE_TABLE})
)
"""
