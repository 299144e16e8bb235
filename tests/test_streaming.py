"""Test streaming jobs with three out-of-order deliveries and a failure between write and commit."""

import random
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import from_arrow_schema
from formbook.queries import streams, streams_sql
from formbook.queries.history import pre_race_model_inputs
from formbook.queries.ingestion import usa_track_dimension
from formbook.sources.tables import stream_files
from formbook.streaming.form import HorseForm, PersonForm
from formbook.streaming.monitoring import BettingLedger, ModelMonitor
from formbook.streaming.odds import FirstListings, OddsJoin
from formbook.streaming.scoring import CardScoring
from tests.support.tables import assert_same_rows, collect_rows

NUM_DELIVERIES = 3


def run_with_restarts(spark, job_type, stream_tables, static_inputs, folder):
    """Restart the job after each delivery. The second fails after its write and is replayed."""

    class FailBeforeCommitJob(job_type):
        def store(self, changes, batch):
            super().store(changes, batch)
            raise InterruptedError("stopped before the commit")

    sources = {
        Path(folder, f"source-{i}"): table for i, table in enumerate(stream_tables)
    }

    def create_job(job_cls):
        stream_dfs = (
            stream_files(spark, str(path), from_arrow_schema(table.schema))
            for path, table in sources.items()
        )
        return job_cls(*stream_dfs, *static_inputs, str(Path(folder, "job")))

    for delivery in range(NUM_DELIVERIES):
        for path, table in sources.items():
            path.mkdir(exist_ok=True)
            shuffled_indices = random.Random(3).sample(range(len(table)), len(table))
            pq.write_table(
                table.take(shuffled_indices[delivery::NUM_DELIVERIES]),
                path / f"{delivery}.parquet",
            )
        if delivery == 1:
            with pytest.raises(
                StreamingQueryException, match="stopped before the commit"
            ):
                create_job(FailBeforeCommitJob).catch_up()
        else:
            job = create_job(job_type)
            job.catch_up()
    return job


EXPECTED_SQL_BY_JOB = {
    FirstListings: streams_sql.COUNTED_FIRST_LISTINGS,
    OddsJoin: streams_sql.ENTRIES_WITH_ODDS,
    HorseForm: streams_sql.CURRENT_HORSE_FORM,
    PersonForm: streams_sql.CURRENT_PERSON_FORM,
    CardScoring: streams_sql.NEWEST_RANKER_SCORES,
    ModelMonitor: streams_sql.WEEKLY_MODEL_MEASURES,
    BettingLedger: streams_sql.DAILY_BETTING_LEDGER,
}


@pytest.mark.parametrize(
    "query", [streams.stream_horse_form, streams.stream_card_scoring]
)
def test_rerun_from_checkpoint_does_not_reprocess_batches(
    spark, small_dir, tmp_path, query
):
    first_result = collect_rows(query(spark, small_dir, str(tmp_path)))
    files = set(tmp_path.rglob("*.parquet"))
    assert_same_rows(query(spark, small_dir, str(tmp_path)), first_result)
    assert set(tmp_path.rglob("*.parquet")) == files


def count_scanned_rows(df):
    """Execute ``df`` and count the rows output by its Parquet scans. The plan must not use AQE."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    leaves = map(leaves.apply, range(leaves.size()))
    scans = (leaf for leaf in leaves if leaf.nodeName().startswith("Scan parquet"))
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)
