"""Streaming ingestion of result charts, as standalone documents or in archives."""

from __future__ import annotations

from pyspark.sql import DataFrame

from formbook.operators.pruning import near_ids
from formbook.sources import charts
from formbook.sources.archives import MEMBER_ID
from formbook.sources.audit import archive_ledger
from formbook.sources.batch_tables import AppendTable
from formbook.sources.storage import cached, create_local_df
from formbook.streaming.job import StreamJob


class ChartIngest(StreamJob):
    """Appends the runners from standalone charts to ``entries``, once per ``doc_id``.

    ``documents`` records every processed chart; ``quarantine`` holds failed charts with a reason.
    """

    def __init__(self, documents: DataFrame, tracks: DataFrame, folder: str):
        super().__init__(documents, folder)
        self.tracks = tracks
        empty_df = create_local_df(self.spark, [], documents.schema)
        parsed = charts.read_chart_documents(empty_df, tracks)
        entries = charts.chart_entries(parsed, ["doc_id"])
        report = charts.document_report(parsed)
        failed = charts.failed_documents(empty_df, report)
        self.table = AppendTable(self.spark, f"{folder}/entries", entries.schema)
        self.documents = AppendTable(self.spark, f"{folder}/documents", report.schema)
        self.quarantine = AppendTable(self.spark, f"{folder}/quarantine", failed.schema)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        processed_docs = near_ids(
            self.documents.read(before=batch_id), batch_df, "doc_id"
        )
        new_docs = batch_df.join(processed_docs, "doc_id", "left_anti")
        with cached(charts.read_chart_documents(new_docs, self.tracks)) as parsed:
            report = charts.document_report(parsed)
            self.table.write(charts.chart_entries(parsed, ["doc_id"]), batch_id)
            self.quarantine.write(charts.failed_documents(batch_df, report), batch_id)
            self.documents.write(report, batch_id)


class ArchiveIngest(StreamJob):
    """Appends the runners from result archives to ``entries``, logging archives in ``ledger``."""

    def __init__(self, archives: DataFrame, tracks: DataFrame, folder: str):
        parsed = charts.read_chart_archives(archives, tracks)
        super().__init__(parsed, folder)
        entries = charts.chart_entries(parsed, MEMBER_ID)
        self.entries = AppendTable(self.spark, f"{folder}/entries", entries.schema)
        self.table = AppendTable(
            self.spark, f"{folder}/ledger", archive_ledger(parsed).schema
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.entries.write(charts.chart_entries(batch_df, MEMBER_ID), batch_id)
        self.table.write(archive_ledger(batch_df), batch_id)
