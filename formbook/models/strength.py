"""Bradley-Terry ratings that put all horses on one scale using head-to-head results.

Every pair of runners in a race forms a *comparison*, won by the one that finishes ahead; ties count
as half a win each. The difference between two ratings is the log odds of winning a comparison. Pairs
are never materialised as rows: they are aggregated within *tiles*, each of which pairs two small
groups of a race's runners.
"""

from __future__ import annotations

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    count,
    count_if,
    dense_rank,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    transform,
    when,
    xxhash64,
)

from formbook.columns import RACE
from formbook.models.duels import PairwiseComparisons, PairSide
from formbook.operators.minimize import to_array_rdd, minimize
from formbook.session import round_up_to_full_waves
from formbook.sources.storage import ScratchSpace

# A typical race fits in one group, and therefore in one tile.
_GROUP_RUNNERS = 64
_PARTICIPANTS_PER_TASK = 1_000_000


def strength_ratings(entries: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Return one row per horse with at least one comparison: its ``races``, comparison count
    (``duels``), ``duel_wins``, ``rating`` and mean ``opponent_rating`` over its comparisons.

    Ratings minimise the log loss of all comparisons plus an L2 penalty of half their sum of squares,
    which keeps the ratings of unbeaten horses finite. With this penalty, each rating's error is
    bounded by the largest absolute gradient component, so each is within ``tolerance``.

    Rows without a horse name or a finishing position of at least 1 are ignored. The rest are
    deduplicated per race and horse, keeping the first row loaded.
    """
    spark = entries.sparkSession

    def to_df(sums: RDD, column_name: str) -> DataFrame:
        schema = f"stable int, {column_name} array<double>"
        return spark.createDataFrame(
            sums.mapValues(np.ndarray.tolist), schema, verifySchema=False
        )

    with ScratchSpace(spark, "strength-ratings") as scratch:
        estimated_tasks = entries.count() / _PARTICIPANTS_PER_TASK
        num_tasks = (
            round_up_to_full_waves(spark, estimated_tasks) if estimated_tasks > 1 else 2
        )
        participants = scratch.store(
            _with_bucket_indices(_build_tile_participants(entries, scratch), num_tasks)
        )
        with PairwiseComparisons(participants, num_tasks) as comparisons:
            counts = scratch.store(to_df(comparisons.sum(lambda *_: 1.0), "duels"))

            def compute_gradient(point: DataFrame) -> DataFrame:
                values = to_array_rdd(point, "stable", "value").partitionBy(num_tasks)
                with_penalty = comparisons.sum(_log_loss_gradient, values).join(
                    values, num_tasks
                )
                return to_df(with_penalty.mapValues(sum), "slope")

            curvature_bounds = counts.withColumn(
                "curvature", transform("duels", lambda n: 1 + n / 2)
            )
            ratings = minimize(
                curvature_bounds, "stable", compute_gradient, tolerance, scratch
            )
            opponent_sums = comparisons.sum(
                lambda _, other: other.value, to_array_rdd(ratings, "stable", "value")
            )
            wins, opponent_sums = to_df(comparisons.sum(_result), "duel_wins"), to_df(
                opponent_sums, "faced"
            )
            stats = counts
            for metric_df in (wins, ratings, opponent_sums):
                stats = stats.join(metric_df.hint("merge"), "stable")
            exploded = posexplode(arrays_zip("duels", "duel_wins", "value", "faced"))
            stats = stats.select("stable", exploded.alias("stall", "horse"))
            horses = participants.groupBy("stable", "stall", "horse_name").agg(
                count_if(col("low") == col("high")).alias("races")
            )
            return scratch.keep(
                horses.join(stats.hint("merge"), ["stable", "stall"]).select(
                    "horse_name",
                    "races",
                    col("horse.duels").cast("long").alias("duels"),
                    "horse.duel_wins",
                    col("horse.value").alias("rating"),
                    (col("horse.faced") / col("horse.duels")).alias("opponent_rating"),
                )
            )


def _with_bucket_indices(participants: DataFrame, stables: int) -> DataFrame:
    """Add each horse's hash bucket (``stable``) and zero-based index within it (``stall``)."""
    bucket_id = pmod(xxhash64("horse_name"), lit(stables)).cast("int")
    index_in_bucket = (
        dense_rank().over(Window.partitionBy("stable").orderBy("horse_name")) - 1
    )
    bucketed = participants.withColumn("stable", bucket_id).repartitionById(
        stables, "stable"
    )
    return bucketed.withColumn("stall", index_in_bucket)


def _build_tile_participants(entries: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Replicate each runner that has an opponent to every tile (``race``, ``low``, ``high``) that
    includes its group. Within a tile, it is compared with runners that have a different ``side``.
    """
    runners = scratch.store(
        entries.where(isnotnull("horse_name") & (col("post_official_fin") >= 1))
        .groupBy(*RACE, "horse_name")
        .agg(F.min("entry_id").alias("runner"), min_by("post_official_fin", "entry_id"))
        .toDF(*RACE, "horse_name", "runner", "finish")
    )
    race_sizes = runners.groupBy(*RACE).agg(
        F.min("runner").alias("race"), count("*").alias("size")
    )
    num_groups = ceil(col("size") / _GROUP_RUNNERS)
    own_group = pmod(xxhash64("horse_name"), num_groups)
    other_group = col("other")
    return (
        runners.join(race_sizes.where(col("size") > 1), list(RACE))
        .withColumn("other", explode(sequence(lit(0), num_groups - 1)))
        .select(
            "race",
            least(own_group, other_group).alias("low"),
            greatest(own_group, other_group).alias("high"),
            when(own_group == other_group, col("runner"))
            .otherwise(own_group)
            .alias("side"),
            "horse_name",
            "finish",
        )
    )


def _log_loss_gradient(own: PairSide, other: PairSide) -> np.ndarray:
    """Return the gradient of a comparison's log loss: the win probability minus the outcome."""
    return 0.5 + 0.5 * np.tanh((own.value - other.value) / 2) - _result(own, other)


def _result(own: PairSide, other: PairSide) -> np.ndarray:
    return (1 + np.sign(other.finish - own.finish)) / 2
