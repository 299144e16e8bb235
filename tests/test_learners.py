"""Test model training on synthetic races against NumPy reference implementations and holdout accuracy."""

from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from formbook.columns import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from formbook.features.splits import TRAIN, VALIDATION, filter_splits
from formbook.models import shards
from formbook.sources.storage import materialize, create_local_df

SCHEMA = (
    "entry_id bigint, race_key string, split string, won int, features array<double>"
)


def make_synthetic_rows():
    """Yield rows for races of 1 to 30 runners, including dead heats, void races and one race duplicated 150 times.

    Runner strength increases with feature 0 and the absolute value of feature 1. Feature 2 is constant.
    """
    rng = np.random.default_rng(5)
    for race_idx in range(500):
        field_size = rng.choice([1, 2, 6, 6, 8, 8, 30]) if race_idx else 6
        features = np.column_stack(
            [rng.normal(size=(field_size, 2)), np.zeros(field_size)]
        )
        strength = (
            features[:, 0] + 2 * np.abs(features[:, 1]) + rng.gumbel(size=field_size)
        )
        winners = np.argsort(-strength)[: {7: 0, 8: 2}.get(race_idx % 20, 1)]
        for runner_idx in list(range(field_size)) * (1 if race_idx else 150):
            split = TRAIN if race_idx < 350 else VALIDATION
            yield f"race {race_idx}", split, int(runner_idx in winners), features[
                runner_idx
            ].tolist()


@pytest.fixture(scope="module")
def races(spark):
    rows = [(entry_id, *row) for entry_id, row in enumerate(make_synthetic_rows())]
    df = materialize(
        create_local_df(spark, rows, SCHEMA).repartition(2), "made-up-races"
    )

    def build_split(split):
        _, race_keys, _, labels, features = zip(
            *(row for row in rows if row[2] == split), strict=True
        )
        arrays = {
            "keys": np.array(race_keys),
            "won": np.array(labels),
            "vectors": np.array(features),
        }
        return SimpleNamespace(rows=filter_splits(df, split), **arrays)

    return SimpleNamespace(
        rows=df, train=build_split(TRAIN), validation=build_split(VALIDATION)
    )


@pytest.fixture
def small_blocks(monkeypatch, set_conf):
    monkeypatch.setattr(shards, "BLOCK_BYTES", 2000)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "13")


def predictions(model, df):
    return model.transform(df).orderBy("entry_id").toArrow()["pred_prob"].to_numpy()


def log_loss(labels, probabilities):
    return -np.mean(np.log(np.where(labels == 1, probabilities, 1 - probabilities)))


def test_evicted_blocks_are_recomputed_from_last_checkpoint(spark):
    update_count = spark.sparkContext.accumulator(0)

    def sum_ids(block):
        return [block["id"].sum()]

    def double_ids(block):
        update_count.add(1)
        return {"id": 2 * block["id"]}

    with shards.ShardedDataset(spark.range(0, 100, numPartitions=2)) as dataset:
        for iteration in range(1, 11):
            dataset.update(double_ids)
            assert dataset.sum_blocks(sum_ids) == [4950 * 2**iteration]
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        update_count.value = 0
        assert dataset.sum_blocks(sum_ids) == [4950 * 2**10]
    assert update_count.value == 2 * 2


@pytest.fixture
def inputs(races):
    return races.rows.withColumns(
        dict.fromkeys(NUMERIC_FEATURES, lit(None).cast("double"))
        | dict.fromkeys(CATEGORICAL_FEATURES, lit("same"))
        | {"weight": col("features")[0], "age": col("features")[1]}
    )
