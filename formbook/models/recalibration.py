"""Fit probability calibration curves on settled races and apply them to later predictions.

A model's *curve* is the isotonic regression of the win label on its predicted probability: the
non-decreasing function with the least squared error. It consists of *pools*, probability ranges that
share a win rate, with linear interpolation between them. Adjacent violators can be pooled in any
order, so each task first pools its own range, and only the resulting pools are merged per model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lead, row_number, struct, when

from formbook.operators.running import (
    RunningMax,
    WindowScope,
    RowOrdering,
    with_running_measures,
)
from formbook.sources.storage import ScratchSpace

_MODEL_COLUMN = "model_name"
_POOLS_SCHEMA = "model_name string, low double, high double, entries long, wins long"


def fit_calibration_curves(settled: DataFrame) -> DataFrame:
    """Fit each model's isotonic regression of ``won`` on ``pred_prob``, for use by ``recalibrate``.

    Returns one row per pool: the number of ``entries`` with probabilities from ``low`` to ``high``,
    their ``wins`` and ``win_rate``, and the ``next_low`` and ``next_rate`` of the next higher pool.
    """
    aggregates = count("*").alias("entries"), F.sum("won").alias("wins")
    points = settled.groupBy(_MODEL_COLUMN, col("pred_prob").alias("low")).agg(
        *aggregates
    )
    model_window = Window.partitionBy(_MODEL_COLUMN).orderBy("low")
    with ScratchSpace(settled.sparkSession, "calibration-pools") as scratch:
        partitioned = scratch.store(points).repartitionByRange(_MODEL_COLUMN, "low")
        pools = scratch.keep(
            _pool_within_partitions(partitioned.withColumn("high", col("low")))
        )
    return (
        _pool_within_partitions(pools.repartition(_MODEL_COLUMN))
        .withColumn("win_rate", col("wins") / col("entries"))
        .withColumn("is_lowest", row_number().over(model_window) == 1)
        .withColumn("next_low", lead("low").over(model_window))
        .withColumn("next_rate", lead("win_rate").over(model_window))
    )


def recalibrate(predictions: DataFrame, curves: DataFrame) -> DataFrame:
    """Add ``calibrated_prob``: the model's curve evaluated at ``pred_prob``, or null without a curve.

    A curve is constant below its lowest and above its highest pool. The calibrated probabilities
    are not normalised per race.
    """
    pool = struct("low", "high", "win_rate", "next_low", "next_rate").alias("_pool")
    lower_bound = (
        when(col("is_lowest"), float("-inf")).otherwise(col("low")).alias("pred_prob")
    )
    pools = curves.select(_MODEL_COLUMN, lower_bound, pool)
    combined = predictions.unionByName(pools, allowMissingColumns=True)
    combined = combined.withColumn("_is_prediction", isnull("_pool"))
    # As-of join: sort predictions and pools together, and match each prediction to the preceding pool.
    ordering = RowOrdering(("pred_prob", "_is_prediction"), ("entry_id",))
    measures = {"_last": RunningMax(col("_pool"))}
    matched = with_running_measures(
        combined, [_MODEL_COLUMN], measures, ordering, WindowScope.THROUGH_ROW
    )

    pool = col("_last")
    fraction = (col("pred_prob") - pool["high"]) / (pool["next_low"] - pool["high"])
    increment = when(
        fraction > 0, fraction * (pool["next_rate"] - pool["win_rate"])
    ).otherwise(0.0)
    calibrated = matched.withColumn("calibrated_prob", pool["win_rate"] + increment)
    return calibrated.where(col("_is_prediction")).drop(
        "_pool", "_is_prediction", "_last"
    )


def _pool_within_partitions(pools: DataFrame) -> DataFrame:
    """Run the pool adjacent violators algorithm (PAVA) within each partition."""

    def merge_pools(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_pools = []
        for batch in filter(len, batches):
            merged = _pool_adjacent_violators(
                pa.concat_batches([*pending_pools, batch])
            )
            last_model_start = (
                merged[_MODEL_COLUMN].index(merged[_MODEL_COLUMN][-1]).as_py()
            )
            yield merged[:last_model_start]
            pending_pools = [merged[last_model_start:]]
        yield from pending_pools

    projected = pools.select(_MODEL_COLUMN, "low", "high", "entries", "wins")
    return projected.sortWithinPartitions(_MODEL_COLUMN, "low").mapInArrow(
        merge_pools, _POOLS_SCHEMA
    )


def _pool_adjacent_violators(pools: pa.RecordBatch) -> pa.RecordBatch:
    model_ids = np.array(pools[_MODEL_COLUMN].dictionary_encode().indices)
    starts = np.arange(len(pools))
    entries = pools["entries"].to_numpy()
    wins = pools["wins"].to_numpy()
    while not (
        is_boundary := (np.diff(wins / entries) > 0) | (np.diff(model_ids[starts]) != 0)
    ).all():
        boundaries = np.flatnonzero(np.append(True, is_boundary))
        entries, wins = np.add.reduceat([entries, wins], boundaries, axis=1)
        starts = starts[boundaries]
    highs = pools["high"].take(np.append(starts[1:], len(pools)) - 1)
    columns = [
        pools[_MODEL_COLUMN].take(starts),
        pools["low"].take(starts),
        highs,
        entries,
        wins,
    ]
    return pa.record_batch(columns, pools.schema)
