"""Streaming job that scores race cards as their runners arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, substring_index

from formbook.models.rankers import Ranker, with_race_probability
from formbook.sources.batch_tables import UpsertTable, by_week
from formbook.streaming.job import StreamJob


class CardScoring(StreamJob):
    """Upserts the score and win probability of each streamed model input into ``scores``.

    Each runner is scored once. If a runner arrives late, its race's probabilities are renormalized.
    """

    def __init__(self, inputs: DataFrame, ranker: Ranker, folder: str):
        scores = inputs.select("entry_id", "race_key", ranker.score().alias("score"))
        super().__init__(scores, folder)
        schema = scores.withColumn("pred_prob", col("score")).schema
        partitioning = by_week(substring_index("race_key", "_", 1).try_cast("date"))
        self.table = UpsertTable(
            self.spark, f"{folder}/scores", ["race_key"], schema, partitioning
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        existing = self.table.lookup(batch_df.select("race_key"), batch_id)
        race_scores = batch_df.unionByName(existing.drop("pred_prob"))
        self.table.write(with_race_probability(race_scores), batch_id)
