"""Upsert new and corrected charts into the stored entry table, replacing whole race cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull, isnull, lit

from formbook.columns import CARD_KEY
from formbook.features.entries import with_field_size, with_race_attributes
from formbook.operators.groups import first_row_per_group
from formbook.sources.audit import PARSED
from formbook.sources.batch_tables import UpsertTable
from formbook.sources.charts import chart_entries, read_chart_documents
from formbook.sources.storage import cached

STORED, DOCUMENT = "stored", "document"


class CardTable:
    """An entry table that keeps the chart with the highest ``doc_id`` for each card.

    A row's ``origin`` indicates whether its ``source_id`` is the ``entry_id`` of an initial entry
    or the ``doc_id`` of a chart. In addition to its runners, each chart writes a hidden marker row
    with a null ``entry_idx``. The marker replaces the card even if the chart has no runners, and
    prevents a late-arriving older chart from overwriting it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(spark, path, CARD_KEY)

    def create(self, entries: DataFrame) -> None:
        """Initialise the table from flat entries, conformed to the chart schema. Idempotent."""
        if self._table.next_batch() > 0:
            return
        initial_df = with_field_size(with_race_attributes(entries)).select(
            lit(STORED).alias("origin"),
            col("entry_id").alias("source_id"),
            lit(0).alias("entry_idx"),
            "*",
        )
        self._table.write(
            initial_df.drop(
                "entry_id", "loaded_at", "distance", "dist_unit", "sprint_route"
            ),
            0,
        )

    def merge(self, documents: DataFrame, tracks: DataFrame) -> None:
        """Upsert the cards of all valid ``documents``, writing only the affected cards.

        Merges are atomic, and the result does not depend on their order or batching.
        """
        valid_df = read_chart_documents(documents, tracks).where(
            col("status") == PARSED
        )
        current_versions = (
            self._table.read().where(isnull("entry_idx")).select(*CARD_KEY, "source_id")
        )
        updates_df = (
            first_row_per_group(valid_df, CARD_KEY, [desc("doc_id")])
            .join(current_versions, list(CARD_KEY), "left")
            .where(isnull("source_id") | (col("doc_id") > col("source_id")))
            .select(col("doc_id").alias("source_id"), *CARD_KEY, "races")
            .withColumn("origin", lit(DOCUMENT))
        )
        with cached(updates_df):
            runners_df = chart_entries(updates_df, ["origin", "source_id"])
            upsert_df = runners_df.unionByName(
                updates_df.drop("races"), allowMissingColumns=True
            )
            self._table.write(upsert_df, self._table.next_batch())

    def read(self) -> DataFrame:
        """Return the current entries, excluding marker rows."""
        return self._table.read().where(isnotnull("entry_idx"))
