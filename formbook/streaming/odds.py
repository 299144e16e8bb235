"""Streaming jobs that deduplicate odds listings and join them to race results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit, struct

from formbook.columns import STARTER_KEY
from formbook.features.odds import (
    DECIMAL_ODDS,
    IMPLIED_PROB,
    LISTING_COLUMNS,
    deduplicate_listings,
    with_odds,
    with_parsed_odds,
)
from formbook.sources.batch_tables import UpsertTable, by_week
from formbook.sources.storage import create_local_df
from formbook.streaming.job import StreamJob


class FirstListings(StreamJob):
    """Upserts each starter's first listing (lowest ``line_id``) and listing count into ``odds``."""

    def __init__(self, lines: DataFrame, folder: str):
        listings = lines.select("line_id", *LISTING_COLUMNS, lit(1).alias("listings"))
        super().__init__(listings, folder)
        schema = _deduplicate_and_count_listings(listings).schema
        self.table = UpsertTable(
            self.spark, f"{folder}/odds", STARTER_KEY, schema, by_week()
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        existing = self.table.lookup(batch_df.select(*STARTER_KEY), batch_id).select(
            *batch_df.columns
        )
        self.table.write(
            _deduplicate_and_count_listings(batch_df.union(existing)), batch_id
        )


def _deduplicate_and_count_listings(lines: DataFrame) -> DataFrame:
    listing = struct("line_id", "program_num", "morning_line_odds_text")
    starters = lines.groupBy(*STARTER_KEY).agg(
        F.min(listing).alias("first"), F.sum("listings").alias("listings")
    )
    return with_parsed_odds(starters.select("*", "first.*")).select(
        "line_id", *LISTING_COLUMNS, DECIMAL_ODDS, IMPLIED_PROB, "listings"
    )


class OddsJoin(StreamJob):
    """Upserts each result joined to its first line into ``entries``, regardless of arrival order.

    A stream-stream outer join would need a watermark and could not retract emitted rows. Instead,
    the two streams are unioned, and a new line updates the stored entries for its starter.
    """

    def __init__(self, entries: DataFrame, lines: DataFrame, folder: str):
        events = entries.select("entry_id", *STARTER_KEY).unionByName(
            lines.select("line_id", *LISTING_COLUMNS), allowMissingColumns=True
        )
        super().__init__(events, folder)
        empty_df = create_local_df(self.spark, [], events.schema)
        odds = deduplicate_listings(empty_df)
        self.odds = UpsertTable(
            self.spark, f"{folder}/odds", STARTER_KEY, odds.schema, by_week()
        )
        self.table = UpsertTable(
            self.spark,
            f"{folder}/entries",
            ["entry_id"],
            _join_odds(empty_df, odds).schema,
            by_week(),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        lines, entries = (
            batch_df.where(isnotnull(key)) for key in ("line_id", "entry_id")
        )
        line_keys = lines.select(*STARTER_KEY)
        batch_keys = batch_df.select(*STARTER_KEY)

        existing_odds = self.odds.lookup(line_keys, batch_id)
        self.odds.write(
            deduplicate_listings(
                lines.unionByName(existing_odds, allowMissingColumns=True)
            ),
            batch_id,
        )

        existing_entries = self.table.lookup(line_keys, batch_id)
        odds = self.odds.lookup(batch_keys, batch_id + 1)
        entries_to_upsert = entries.unionByName(
            existing_entries, allowMissingColumns=True
        )
        self.table.write(_join_odds(entries_to_upsert, odds), batch_id)


def _join_odds(entries: DataFrame, odds: DataFrame) -> DataFrame:
    return with_odds(entries.select("entry_id", *STARTER_KEY), odds, also=["line_id"])
