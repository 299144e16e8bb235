"""Streaming jobs that maintain the current form of horses, jockeys and trainers."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    col,
    collect_list,
    desc,
    inline,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from formbook.features.entries import RACE_ORDER
from formbook.features.history import (
    RECENT_FORM_WINDOW,
    JOCKEY,
    MIN_FORM_STARTS,
    TRAINER,
)
from formbook.functions.racing import in_the_money, won
from formbook.operators.groups import top_n_per_group
from formbook.sources.batch_tables import UpsertTable, by_hash
from formbook.sources.storage import cached, create_local_df
from formbook.streaming.job import StreamJob

NUM_BUCKETS = 32

_RUN_COLUMNS = (*RACE_ORDER.order, "post_official_fin", "post_speed_rating")
_TOTAL_AGGREGATES = {
    "starts": F.sum,
    "wins": F.sum,
    "itm": F.sum,
    "best_speed": F.max,
    "last_race_date": F.max,
}


class _FormJob(StreamJob):
    """Upserts one row per ``key`` into ``form``, with its totals and its ``depth`` latest runs.

    This is enough to merge out-of-order runs, so the state per key is bounded regardless of its
    number of runs. Both the totals and the latest runs are reduced map-side before the shuffle.

    The table is indexed, so a batch of a few race cards reads one Parquet page per key and layer,
    regardless of how many keys are stored. A bulk load scans the buckets that contain its keys.
    Choose ``buckets`` once, so that each bucket stays within a few tens of megabytes.
    """

    key: tuple[str, ...]
    depth: int
    columns: tuple[str, ...]

    def __init__(self, runs: DataFrame, folder: str, buckets: int = NUM_BUCKETS):
        super().__init__(
            runs.select(*self.key, *_RUN_COLUMNS).dropna(subset=self.key), folder
        )
        empty_df = create_local_df(self.spark, [], self.changes.schema)
        schema = self._merge(_with_initial_totals(empty_df), empty_df).schema
        path = f"{folder}/form"
        partitioning = by_hash(self.key, buckets)
        self.table = UpsertTable(
            self.spark, path, self.key, schema, partitioning, indexed=True
        )

    @abstractmethod
    def figures(self) -> dict[str, Column]:
        """Return the metric columns derived from the totals and ``latest`` (newest run first)."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            self.table.lookup(batch_df.select(*self.key), before=batch_id)
        ) as existing:
            totals = _with_initial_totals(batch_df).unionByName(
                existing, allowMissingColumns=True
            )
            runs = batch_df.unionByName(existing.select(*self.key, inline("latest")))
            self.table.write(self._merge(totals, runs), batch_id)

    def result(self) -> DataFrame:
        return self.table.read().select(*self.key, *self.columns)

    def _merge(self, totals: DataFrame, runs: DataFrame) -> DataFrame:
        sorted_runs = sort_array(collect_list(struct(*_RUN_COLUMNS)), asc=False)
        latest_runs = top_n_per_group(
            runs, self.key, list(map(desc, RACE_ORDER.order)), self.depth, "age"
        )
        return (
            totals.groupBy(*self.key)
            .agg(
                *(
                    agg_func(name).alias(name)
                    for name, agg_func in _TOTAL_AGGREGATES.items()
                )
            )
            .join(
                latest_runs.groupBy(*self.key).agg(sorted_runs.alias("latest")),
                list(self.key),
            )
            .withColumns(self.figures())
        )


def _with_initial_totals(runs: DataFrame) -> DataFrame:
    return runs.withColumns(
        {
            "starts": lit(1),
            "wins": won(),
            "itm": in_the_money(),
            "best_speed": col("post_speed_rating"),
            "last_race_date": col("race_date"),
        }
    )


class HorseForm(_FormJob):
    """Maintains each horse's career totals, best speed, and recent average speed and finish."""

    key = ("horse_name",)
    depth = 5
    columns = (
        *_TOTAL_AGGREGATES,
        "avg_speed_last3",
        "avg_speed_last5",
        "avg_finish_last5",
    )

    def figures(self) -> dict[str, Column]:
        return {
            "avg_speed_last3": _mean_of_first("latest.post_speed_rating", 3),
            "avg_speed_last5": _mean_of_first("latest.post_speed_rating", 5),
            "avg_finish_last5": _mean_of_first("latest.post_official_fin", 5),
        }


class PersonForm(_FormJob):
    """Maintains each jockey's and trainer's career totals, and overall and recent win rates."""

    key = ("role", "person_key")
    depth = RECENT_FORM_WINDOW
    columns = ("starts", "wins", "itm", "win_pct", "win_pct_last50", "last_race_date")

    def __init__(self, entries: DataFrame, folder: str, buckets: int = NUM_BUCKETS):
        role_cols = [col(role.key).alias(role.name) for role in (JOCKEY, TRAINER)]
        super().__init__(
            entries.unpivot(list(_RUN_COLUMNS), role_cols, *self.key), folder, buckets
        )

    def figures(self) -> dict[str, Column]:
        recent_wins = size(
            F.filter("latest.post_official_fin", lambda finish: finish == 1)
        )
        has_min_starts = col("starts") >= MIN_FORM_STARTS
        return {
            "win_pct": col("wins") / col("starts"),
            "win_pct_last50": when(has_min_starts, recent_wins / size("latest")),
        }


def _mean_of_first(array_col: str, count: int) -> Column:
    non_null_values = array_compact(F.slice(array_col, 1, count))
    total = aggregate(non_null_values, lit(0.0), lambda acc, x: acc + x)
    return try_divide(total, size(non_null_values))
