"""Test model persistence and ranking upcoming races with data available on race morning."""

from datetime import date
from statistics import fmean
from formbook.features.entries import RACE_ORDER
from formbook.features.table import build_morning_feature_table
from formbook.queries.entries import morning_line_odds
from formbook.sources.tables import RACE_ENTRIES_SCHEMA
from tests.support.tables import assert_same_rows, read_rows


def reference_race_day_history(entry, sorted_entries):
    def get_prior_starts(key):
        matching = (
            row
            for row in sorted_entries
            if entry[key] is not None and row[key] == entry[key]
        )
        return [row for row in matching if row["race_date"] < entry["race_date"]]

    def win_rate(rows, min_starts=1):
        return (
            fmean(row["post_official_fin"] == 1 for row in rows)
            if len(rows) >= min_starts
            else None
        )

    starts = get_prior_starts("horse_name")
    has_name = entry["horse_name"] is not None
    speeds = [
        row["post_speed_rating"]
        for row in starts[-3:]
        if row["post_speed_rating"] is not None
    ]
    track_starts = [row for row in starts if row["track_code"] == entry["track_code"]]
    return {
        "entry_id": entry["entry_id"],
        "horse_prior_starts": len(starts) if has_name else None,
        "horse_track_starts": len(track_starts) if has_name else None,
        "horse_avg_speed_last3": fmean(speeds) if speeds else None,
        "jockey_win_pct_last50": win_rate(
            get_prior_starts("jockey_key")[-50:], min_starts=5
        ),
        "trainer_win_pct": win_rate(get_prior_starts("trainer_key")),
    }


def test_morning_features_use_only_prior_days(spark, odd_dir, split_hot_keys):
    cutoff_date = date(2023, 6, 30)
    rows = read_rows(odd_dir, "race_entries")
    rows.sort(key=lambda row: [row[name] for name in RACE_ORDER.order])
    expected = [
        reference_race_day_history(row, rows)
        for row in rows
        if row["race_date"] > cutoff_date
    ]
    entries_df = spark.read.schema(RACE_ENTRIES_SCHEMA).parquet(
        f"{odd_dir}/race_entries.parquet"
    )
    odds_df = morning_line_odds(spark, odd_dir)
    assert_same_rows(
        build_morning_feature_table(entries_df, odds_df, cutoff_date).select(
            *expected[0]
        ),
        expected,
    )
