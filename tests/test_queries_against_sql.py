"""Compare every query that can be expressed in SQL with its reference SQL run in DuckDB."""

import pytest

from formbook.operators.skew import MIN_ROWS_SETTING
from formbook.queries import (
    entries,
    entries_sql,
    evaluation,
    evaluation_sql,
    history,
    history_sql,
    ingestion,
    ingestion_sql,
    models,
    models_sql,
    preprocessing,
    preprocessing_sql,
    profiling,
    profiling_sql,
    streams,
    streams_sql,
)
from tests.support.tables import assert_same_rows, run_duckdb_query

BATCH_SQL = {
    ingestion.usa_track_dimension: ingestion_sql.USA_TRACK_DIMENSION,
    entries.us_thoroughbred_entries: entries_sql.US_THOROUGHBRED_ENTRIES,
    entries.race_result_validation: entries_sql.RACE_VALIDATION_REPORT,
    entries.entry_race_attributes: entries_sql.ENTRY_RACE_ATTRIBUTES,
    entries.entry_labels_and_order: entries_sql.ENTRY_LABELS_AND_ORDER,
    entries.morning_line_odds: entries_sql.MORNING_LINE_ODDS,
    entries.entry_odds_join: entries_sql.ENTRY_ODDS_JOIN,
    entries.odds_coverage: entries_sql.ODDS_COVERAGE,
    entries.odds_gap_report: entries_sql.ODDS_GAP_REPORT,
    entries.time_split_tables: entries_sql.TIME_SPLIT_SUMMARY,
    history.horse_career_history: history_sql.HORSE_CAREER_HISTORY,
    history.horse_recent_form: history_sql.HORSE_RECENT_FORM,
    history.horse_context_history: history_sql.HORSE_CONTEXT_HISTORY,
    history.trainer_horse_history: history_sql.TRAINER_HORSE_HISTORY,
    history.jockey_history: history_sql.JOCKEY_HISTORY,
    history.trainer_history: history_sql.TRAINER_HISTORY,
    history.race_prior_history: history_sql.RACE_PRIOR_HISTORY,
    history.same_race_leakage_audit: history_sql.SAME_RACE_LEAKAGE_AUDIT,
    history.starter_form_lookup: history_sql.STARTER_FORM_LOOKUP,
    history.pre_race_model_inputs: history_sql.PRE_RACE_MODEL_INPUTS,
    history.feature_table_build: history_sql.FEATURE_TABLE,
    history.feature_table_refresh: history_sql.REFRESHED_HISTORY,
    profiling.entry_table_summary: profiling_sql.ENTRY_TABLE_SUMMARY,
    profiling.race_class_counts: profiling_sql.RACE_CLASS_COUNTS,
    profiling.field_size_stats: profiling_sql.FIELD_SIZE_STATS,
    profiling.field_size_histogram: profiling_sql.FIELD_SIZE_HISTOGRAM,
    profiling.monthly_volume: profiling_sql.MONTHLY_VOLUME,
    profiling.weekly_volume_by_split: profiling_sql.WEEKLY_VOLUME_BY_SPLIT,
    profiling.feature_missingness: profiling_sql.FEATURE_MISSINGNESS,
    preprocessing.numeric_preprocessing_fit: preprocessing_sql.NUMERIC_PREPROCESSING_FIT,
    preprocessing.category_vocabulary: preprocessing_sql.CATEGORY_VOCABULARY,
    preprocessing.feature_shift_by_split: preprocessing_sql.FEATURE_SHIFT_BY_SPLIT,
    preprocessing.design_matrix: preprocessing_sql.DESIGN_MATRIX,
    preprocessing.race_groups: preprocessing_sql.RACE_GROUPS,
    models.favorite_baseline: models_sql.FAVORITE_BASELINE,
    models.saved_ranker_scoring: models_sql.SAVED_RANKER_SCORES,
    evaluation.race_softmax: evaluation_sql.RACE_SOFTMAX,
    evaluation.race_nll_by_run: evaluation_sql.RACE_NLL_BY_RUN,
    evaluation.rank_in_race: evaluation_sql.RANK_IN_RACE,
    evaluation.top_picks_per_race: evaluation_sql.TOP_PICKS_PER_RACE,
    evaluation.per_race_results: evaluation_sql.PER_RACE_RESULTS,
    evaluation.evaluate_predictions: evaluation_sql.MODEL_METRICS,
    evaluation.probability_metrics_by_track: evaluation_sql.PROBABILITY_METRICS_BY_TRACK,
    evaluation.calibration_report: evaluation_sql.CALIBRATION_REPORT,
    evaluation.baseline_lift: evaluation_sql.BASELINE_LIFT,
    evaluation.subgroup_metrics: evaluation_sql.SUBGROUP_METRICS,
    evaluation.best_model_field_buckets: evaluation_sql.BEST_MODEL_FIELD_BUCKETS,
    evaluation.cumulative_return: evaluation_sql.CUMULATIVE_RETURN,
    evaluation.undervalued_runners: evaluation_sql.UNDERVALUED_RUNNERS,
    evaluation.value_bet_backtest: evaluation_sql.VALUE_BET_BACKTEST,
    evaluation.prediction_recalibration: evaluation_sql.RECALIBRATED_PREDICTIONS,
    evaluation.favorite_backtest: evaluation_sql.FAVORITE_BACKTEST,
    evaluation.last_speed_rule_backtest: evaluation_sql.LAST_SPEED_RULE_BACKTEST,
}
STREAM_SQL = {
    streams.stream_morning_line_dedup: streams_sql.COUNTED_FIRST_LISTINGS,
    streams.stream_odds_join: streams_sql.ENTRIES_WITH_ODDS,
    streams.stream_horse_form: streams_sql.CURRENT_HORSE_FORM,
    streams.stream_jockey_trainer_form: streams_sql.CURRENT_PERSON_FORM,
    streams.stream_card_scoring: streams_sql.NEWEST_RANKER_SCORES,
    streams.stream_model_monitor: streams_sql.WEEKLY_MODEL_MEASURES,
    streams.stream_betting_ledger: streams_sql.DAILY_BETTING_LEDGER,
}
SQL_BY_QUERY = BATCH_SQL | STREAM_SQL


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_matches_sql_on_season_data(small_dir, query, result_of):
    expected = run_duckdb_query(small_dir, SQL_BY_QUERY[query])
    assert expected
    assert_same_rows(result_of(query, small_dir), expected)


@pytest.mark.parametrize("query", BATCH_SQL)
def test_matches_sql_on_edge_cases_with_hot_keys(odd_dir, query, result_of):
    settings = {
        MIN_ROWS_SETTING: "4",
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    expected = run_duckdb_query(odd_dir, SQL_BY_QUERY[query])
    assert expected
    assert_same_rows(result_of(query, odd_dir, settings), expected)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_matches_sql_on_empty_tables(empty_dir, query, result_of):
    assert_same_rows(
        result_of(query, empty_dir), run_duckdb_query(empty_dir, SQL_BY_QUERY[query])
    )
