"""Base class for the streaming jobs.

Race results can arrive months late and none may be dropped, so the jobs use neither watermarks nor
Spark's state store. Instead, each micro-batch is merged with the affected partitions of the stored
tables. Its output is written under its batch ID and depends only on its own rows and on earlier
batches. Replaying a batch after a restart is therefore idempotent: no row is lost or duplicated.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from formbook.sources.batch_tables import AppendTable
from formbook.sources.storage import cached


class StreamJob(ABC):
    """Updates ``table`` from a stream of ``changes``, storing all its files under ``folder``."""

    table: AppendTable

    def __init__(self, changes: DataFrame, folder: str):
        self.spark = changes.sparkSession
        self.changes = changes
        self.folder = folder

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one cached micro-batch to the stored tables."""

    def _read_and_store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Materialize the cache so the source is read once and the planner knows the batch size.
            batch_df.count()
            self.store(batch_df, batch_id)

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query with a trigger such as ``processingTime="1 minute"``."""
        writer = self.changes.writeStream.foreachBatch(self._read_and_store)
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()

    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""
        return self.table.read()
