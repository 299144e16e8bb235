"""Deduplicating a large morning line table keeps task sizes bounded."""

import re

import pytest

from formbook.features.odds import deduplicate_listings, deduplicate_persisted_listings
from formbook.operators.skew import MIN_ROWS_SETTING, TASK_ROWS_SETTING
from formbook.queries.models import logistic_win_model
from formbook.queries.preprocessing import design_matrix
from formbook.queries.streams import stream_card_scoring
from formbook.sources.storage import materialize
from tests.support.tables import collect_rows
from tests.test_query_plans import get_query_plan
from tests.test_task_sizes import ROWS_PER_TASK, assert_rows_match_with_small_tasks


@pytest.fixture
def small_tasks(set_conf):
    set_conf("spark.sql.shuffle.partitions", "1")
    set_conf(MIN_ROWS_SETTING, "128")
    set_conf(TASK_ROWS_SETTING, ROWS_PER_TASK)


@pytest.mark.parametrize("copies", [0, 3000])
def test_deduplication_bounds_task_size_regardless_of_duplicates(
    spark, small_tasks, copies
):
    lines_df = spark.range(2400 + copies).selectExpr(
        "-id AS line_id",
        "DATE '2023-01-01' AS race_date",
        "'AAA' AS track_code",
        "int(if(id < 2400, id % 2000, 0) / 5) AS race_number",
        "string(nullif(if(id < 2400, id % 5, 0), 0)) AS horse_name",
        "'1' AS program_num",
        "concat(id, '/1') AS morning_line_odds_text",
    )
    deduplicated_df = deduplicate_persisted_listings(
        materialize(lines_df, "made-up-lines")
    )
    assert_rows_match_with_small_tasks(
        deduplicated_df, collect_rows(deduplicate_listings(lines_df))
    )


def raise_with_plan(df, *_, **__):
    raise InterruptedError(get_query_plan(df))
