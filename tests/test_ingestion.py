from functools import cache
from pathlib import Path

import pytest
from formbook.plans.card_merge import CardTable
from formbook.queries import history, ingestion, streams
from formbook.sources.tracks import usa_tracks
from tests.support import made_up
from tests.support.plain_parsing import Deliveries
from tests.support.tables import assert_same_rows, make_input_df, read_rows

QUERIES = [
    ingestion.archive_member_manifest,
    ingestion.chart_member_audit,
    ingestion.card_member_audit,
    ingestion.chart_file_census,
    ingestion.chart_document_validation,
    ingestion.chart_race_conditions,
    ingestion.chart_runner_details,
    ingestion.card_starters,
    ingestion.chart_entries_load,
    ingestion.morning_lines_load,
    ingestion.archive_etl_run,
    ingestion.chart_card_upsert,
    streams.stream_chart_ingest,
    streams.stream_archive_ingest,
]

get_reference_ingestion = cache(Deliveries)


@pytest.fixture(scope="module")
def tracks(spark):
    return usa_tracks(make_input_df(spark, "track_codes", made_up.TRACK_SHEET))


@pytest.mark.parametrize("query", QUERIES)
@pytest.mark.parametrize("data", ["medium_dir", "odd_dir", "empty_dir"])
def test_query_matches_reference_implementation(request, data, query, result_of):
    folder = request.getfixturevalue(data)
    assert_same_rows(
        result_of(query, folder),
        getattr(get_reference_ingestion(folder), query.__name__)(),
    )


def test_card_merge_is_order_independent_and_idempotent(
    spark, odd_dir, tracks, tmp_path
):
    entries_df = make_input_df(
        spark, "race_entries", read_rows(odd_dir, "race_entries")
    )
    oldest_doc = made_up.make_document(0, "BB20230101tch.xml", made_up.FULL_CHART_XML)
    first_doc, *remaining_docs = made_up.chart_documents()
    for batch in (remaining_docs[:4], [first_doc, oldest_doc], remaining_docs):
        table = CardTable(spark, str(tmp_path))
        table.create(entries_df)
        table.merge(make_input_df(spark, "chart_documents", batch), tracks)

    expected = get_reference_ingestion(odd_dir).chart_card_upsert()
    assert_same_rows(table.read().select(*expected[0]), expected)
    assert (
        table.read().where("origin = 'document' AND jockey_name = 'Jo Reed'").count()
        == 2
    )
