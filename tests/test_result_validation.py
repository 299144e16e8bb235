"""Test quarantining of duplicate rows and invalid races."""

from datetime import date

from pyspark.sql import DataFrameWriter

from formbook.plans.result_validation import validate_results
from tests.support.tables import assert_same_rows, make_input_df
from tests.test_query_plans import get_plan_operators

# Synthetic rows: race number, horse, finish, payoff, expected quarantine reason (None if clean).
RUNNERS = [
    (1, "Ash", 1.0, 5.0, None),
    (1, "Ash", 1.0, 5.0, "repeat"),
    (1, "ASH", 1.0, 3.0, None),
    (1, None, 3.0, 9.0, None),
    (1, None, None, None, None),
    (1, None, None, None, "repeat"),
    (2, "Birch", 2.0, None, "horse_twice"),
    (2, "Birch", 3.0, None, "horse_twice"),
    (3, "Cedar", 2.0, None, "lone_runner"),
    (3, "Cedar", 2.0, None, "repeat"),
    (4, "Elm", None, None, "no_winner"),
    (4, "Fir", 0.0, 4.0, "no_winner"),
    (5, "Oak", 1.0, 4.0, "unpaid_winner"),
    (5, "Yew", 1.0, None, "unpaid_winner"),
]


def test_each_row_is_either_clean_or_quarantined_with_a_reason(
    spark, tmp_path, split_hot_keys
):
    card = {"race_date": date(2023, 5, 1), "track_code": "AAA"}
    columns = (
        "race_number",
        "horse_name",
        "post_official_fin",
        "post_win_payoff",
        "reason",
    )
    rows = [
        dict(zip(columns, runner, strict=True), entry_id=entry_id, **card)
        for entry_id, runner in enumerate(RUNNERS)
    ]
    expected_reasons = {row["entry_id"]: row["reason"] for row in rows if row["reason"]}
    entries_df = make_input_df(spark, "race_entries", rows)

    for _ in range(2):
        clean_df, quarantine_df, _ = validate_results(
            entries_df, str(tmp_path / "first")
        )
        assert {
            row.entry_id: row.reason for row in quarantine_df.collect()
        } == expected_reasons
        assert_same_rows(
            clean_df, entries_df.where(~entries_df.entry_id.isin(*expected_reasons))
        )

    revalidated = validate_results(clean_df, str(tmp_path / "second"))
    assert revalidated.quarantine.isEmpty()
    assert_same_rows(revalidated.clean, clean_df)


def test_unskewed_races_are_shuffled_and_sorted_once(spark, tmp_path, monkeypatch):
    card = {"race_date": date(2023, 5, 1), "track_code": "AAA"}
    columns = (
        "race_number",
        "horse_name",
        "post_official_fin",
        "post_win_payoff",
        "reason",
    )
    rows = [
        dict(zip(columns, runner, strict=True), entry_id=i, **card)
        for i, runner in enumerate(RUNNERS)
    ]
    original_parquet = DataFrameWriter.parquet
    operators = []

    def capture_operators(writer, *args, **kwargs):
        operators.extend(get_plan_operators(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_operators)
    clean_df, quarantine_df, _ = validate_results(
        make_input_df(spark, "race_entries", rows), str(tmp_path)
    )
    written_df = quarantine_df.unionByName(clean_df, allowMissingColumns=True).orderBy(
        "entry_id"
    )
    assert [row.reason for row in written_df.collect()] == [
        row["reason"] for row in rows
    ]
    assert (operators.count("Exchange"), operators.count("Sort")) == (1, 1)
