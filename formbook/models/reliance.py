"""Feature ablation for saved networks: the increase in loss when one feature is set to null."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    desc,
    max_by,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from formbook.columns import RACE
from formbook.evaluation.ranking import race_loss
from formbook.models import network
from formbook.models.preprocessing import DesignColumn
from formbook.models.rankers import Ranker, saved_groups
from formbook.models.sparse import SparseRows
from formbook.operators.skew import HotKeys, find_hot_values, repartition_by_size
from formbook.sources.storage import materialize

_RUNNER_COLUMNS = ["entry_id", *RACE, "won"]
# Approximate size of a score list, in feature rows, once it is exploded to one row per feature.
_ROWS_PER_SCORE_LIST = 5


def compute_feature_reliance(inputs: DataFrame, saved_rankers: DataFrame) -> DataFrame:
    """Compute the mean race loss per saved network and feature, with and without the feature nulled.

    ``inputs`` are stored model inputs with the race columns. Races without a winner are excluded.
    Networks are not retrained, and features derived from the ablated one are unchanged, so
    mutually redundant features all appear unimportant.
    """
    hot_keys = find_hot_values(inputs, RACE, ["entry_id"])
    runners = _colocate_losers(inputs, hot_keys)
    scores = reduce(
        DataFrame.union,
        (_materialize_scores(runners, group) for group in saved_groups(saved_rankers)),
    )
    if not hot_keys.hashes:
        # Repartition before exploding, so an entry's scores are shuffled only once, as a single row.
        key = ["ranker_id", *RACE]
        estimated_rows = scores.count() * _ROWS_PER_SCORE_LIST
        scores = repartition_by_size(scores.repartition(*key), key, estimated_rows)
    variants = scores.select("*", posexplode("scores").alias("variant", "score")).drop(
        "scores"
    )
    losses = race_loss(variants, ["ranker_id", "variant"], "score")

    features = sort_array(array_distinct("inputs.feature"))
    feature_names = saved_rankers.select(
        "ranker_id", posexplode(features).alias("variant", "feature")
    )
    ranker_window = Window.partitionBy("ranker_id")
    loss = col("mean_nll")
    loss_increase_window = ranker_window.orderBy(desc("loss_increase"), "feature")
    return (
        losses.withColumn("base_loss", max_by(loss, "variant").over(ranker_window))
        .join(feature_names, ["ranker_id", "variant"])
        .select(
            "ranker_id", "feature", "races", "base_loss", loss.alias("blanked_loss")
        )
        .withColumn("loss_increase", F.round(col("blanked_loss") - col("base_loss"), 6))
        .withColumn("reliance_rank", row_number().over(loss_increase_window))
    )


def _colocate_losers(inputs: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Partition and sort so each race's losers are adjacent. Hot races are salted into several runs."""
    key = (
        [*RACE, pmod(xxhash64("entry_id"), hot_keys.pieces)]
        if hot_keys.hashes
        else RACE
    )
    partitioned = repartition_by_size(
        inputs.repartition(*key), key, hot_keys.table_rows
    )
    return partitioned.sortWithinPartitions(*RACE, "won")


def _materialize_scores(inputs: DataFrame, rankers: Mapping[int, Ranker]) -> DataFrame:
    """Materialise each network's ``scores`` for every winner and every run of a race's losers.

    A run of adjacent losers is reduced with log-sum-exp, which preserves their combined softmax
    weight. Each race therefore produces about two rows per network, regardless of field size.
    """
    scorers = {
        ranker_id: partial(
            _scores, ranker.design.columns, ranker.design.sparse.order, ranker.layers
        )
        for ranker_id, ranker in rankers.items()
    }

    def score_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            race, won = (
                batch[name].to_numpy(zero_copy_only=False) for name in ("race", "won")
            )
            continues_run = (race[1:] == race[:-1]) & (won[1:] != 1) & (won[:-1] != 1)
            starts = np.flatnonzero(np.r_[True, ~continues_run])
            runs = batch.select(_RUNNER_COLUMNS).take(starts)
            for ranker_id, scorer in scorers.items():
                run_scores = np.logaddexp.reduceat(
                    scorer(batch[f"vectors_{ranker_id}"]), starts
                )
                offsets = np.arange(len(starts) + 1) * run_scores.shape[1]
                score_lists = pa.ListArray.from_arrays(offsets, run_scores.ravel())
                ranker_runs = runs.append_column(
                    "ranker_id", pa.array(np.full(len(starts), ranker_id))
                )
                yield ranker_runs.append_column("scores", score_lists)

    vectors = (
        ranker.design.sparse.vector.alias(f"vectors_{n}")
        for n, ranker in rankers.items()
    )
    encoded = inputs.select(
        *_RUNNER_COLUMNS, to_json(struct(*RACE)).alias("race"), *vectors
    )
    schema = f"{inputs.select(_RUNNER_COLUMNS).schema.toDDL()}, ranker_id bigint, scores array<double>"
    return materialize(encoded.mapInArrow(score_runs, schema), "blanked-scores")


def _scores(
    columns: Sequence[DesignColumn],
    order: Sequence[int],
    layers: Sequence[network.Layer],
    vectors: pa.StructArray,
) -> np.ndarray:
    """Score each entry once per ablated feature, in name order, followed by the baseline score."""
    matrix = np.empty((len(vectors), len(columns)))
    matrix[:, order] = SparseRows.from_arrow(vectors).dense(np.arange(len(columns)))
    null_values = np.array([column.value_if_null for column in columns])
    features = np.array([column.feature for column in columns])
    masks = [*(features == name for name in np.unique(features)), False]
    return np.column_stack(
        [network.scores(layers, np.where(m, null_values, matrix)) for m in masks]
    )
