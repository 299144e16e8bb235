"""A document classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal.

The update rule follows McMahan et al., "Ad click prediction: a view from the trenches" (2013). In
each epoch, a fixed number of shards train on their own examples and their states are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, lit, pmod, xxhash64

from formbook.llm import arrays
from formbook.llm.frames import make_text_udf
from formbook.llm.words import SPLIT_PUNCTUATION_RULE, TokenizedBatch, limit_batch_bytes
from formbook.operators.skew import hash_sample
from formbook.sources.storage import cached

_REPETITION_LEVELS = 10
_BIAS_INDEX = 0
_STATE_SLICES = 64


@dataclass(frozen=True)
class ClassifierSettings:
    """Hyperparameters of the quality classifier.

    ``max_examples`` caps the number of labelled training documents, which are sampled by hash.
    ``alpha`` and ``beta`` set the per-feature learning rates, and ``l1`` and ``l2`` the
    regularization strengths.
    """

    max_ngram: int = 2
    hash_bits: int = 20
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.001
    l2: float = 0.001
    epochs: int = 3
    shards: int = 8
    max_examples: int = 50_000
    seed: int = 0


@dataclass(frozen=True)
class QualityClassifier:
    """A trained model with one weight per hashed feature."""

    weights: np.ndarray
    settings: ClassifierSettings

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1 predicted from the text alone.

        A null or blank text has no n-grams, so its score depends only on the intercept.
        """
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)
        settings = self.settings

        def predict_proba(texts: pa.Array) -> pa.Array:
            text_indices, features, values = _features(texts, settings)
            return pa.array(
                _sigmoid(np.bincount(text_indices, weights.value[features] * values))
            )

        return docs.withColumn("score", make_text_udf(predict_proba, "double")("text"))


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    settings: ClassifierSettings = ClassifierSettings(),
) -> QualityClassifier:
    """Train a classifier on the 0/1 column ``label`` of ``labels``, joined to ``docs`` on ``doc_id``.

    Null labels and ids are ignored, and multiple labels for one id are averaged. With no training
    examples, every score is 0.5. The model depends on the rows and settings, not on the cluster.
    """
    row_hash = xxhash64(lit(settings.seed), "doc_id", "text")
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(_sample_labels(labels, label, settings)), "doc_id")
        .withColumn("shard", pmod(row_hash, lit(settings.shards)).cast("int"))
        .repartitionById(settings.shards, "shard")
        .sortWithinPartitions(row_hash)
    )
    state = np.zeros((2, 2**settings.hash_bits), np.float32)
    with cached(examples):
        for _ in range(settings.epochs):
            state = _train_epoch(examples, state, settings)
    return QualityClassifier(_weights(*state, settings), settings)


def _sample_labels(
    labels: DataFrame, label: str, settings: ClassifierSettings
) -> DataFrame:
    """Return the ``max_examples`` labels with the smallest hashes.

    The labels are presampled so that only about twice that many need to be sorted.
    """
    mean_labels = (
        labels.groupBy("doc_id")
        .agg(avg(col(label).cast("double")).alias("label"))
        .dropna()
    )
    mean_labels = mean_labels.withColumn("seed", lit(settings.seed))
    key_cols = ["seed", "doc_id"]
    candidates = hash_sample(
        mean_labels, key_cols, 2 * settings.max_examples / max(mean_labels.count(), 1)
    )
    return (
        candidates.orderBy(xxhash64(*key_cols))
        .limit(settings.max_examples)
        .drop("seed")
    )


def _train_epoch(
    examples: DataFrame, state: np.ndarray, settings: ClassifierSettings
) -> np.ndarray:
    """Train each shard for one pass from ``state`` and return the example-weighted mean state.

    The states are averaged slice by slice on the executors, so the driver collects only one.
    """
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_state = broadcast_state.value.astype(float)
        n_examples = 0
        for batch in limit_batch_bytes(batches):
            _ftrl_update(*local_state, batch, settings)
            shard = batch["shard"][0].as_py()
            n_examples = n_examples + len(batch)
        slices = np.array_split(local_state.astype(np.float32).ravel(), _STATE_SLICES)
        for slice_index, values in enumerate(slices if n_examples else []):
            row = {
                "place": slice_index,
                "shard": shard,
                "seen": n_examples,
                "values": values.tobytes(),
            }
            yield pa.RecordBatch.from_pylist([row])

    def average_slices(slices: pa.Table) -> pa.Table:
        slices = slices.sort_by("shard")
        values = [
            np.frombuffer(blob.as_buffer(), np.float32) for blob in slices["values"]
        ]
        mean = np.average(values, axis=0, weights=slices["seen"]).astype(np.float32)
        return pa.table({"place": slices["place"][:1], "values": [mean.tobytes()]})

    shard_states = examples.mapInArrow(
        train_shard, "place long, shard long, seen long, values binary"
    )
    means = (
        shard_states.groupBy("place")
        .applyInArrow(average_slices, "place long, values binary")
        .collect()
    )
    broadcast_state.destroy()
    state_bytes = b"".join(values for _, values in sorted(means))
    return (
        np.frombuffer(state_bytes, np.float32).reshape(state.shape) if means else state
    )


def _ftrl_update(
    z: np.ndarray, n: np.ndarray, batch: pa.RecordBatch, settings: ClassifierSettings
) -> None:
    """Update the FTRL state in place, one example at a time.

    As in the paper, ``z`` holds the adjusted gradient sums and ``n`` the squared gradient sums.
    """
    text_indices, features, values = _features(batch["text"], settings)
    bounds = pairwise(arrays.sizes_to_offsets(np.bincount(text_indices)))
    for (start, end), label in zip(bounds, batch["label"].to_numpy(), strict=True):
        active_features = features[start:end]
        x = values[start:end]
        z_old = z[active_features]
        n_old = n[active_features]
        weights = _weights(z_old, n_old, settings)
        gradient = (_sigmoid(np.sum(weights * x)) - label) * x
        n[active_features] = n_new = n_old + gradient**2
        sigma = (np.sqrt(n_new) - np.sqrt(n_old)) / settings.alpha
        z[active_features] = z_old + gradient - sigma * weights


def _weights(z: np.ndarray, n: np.ndarray, settings: ClassifierSettings) -> np.ndarray:
    soft_thresholded = z - z.clip(-settings.l1, settings.l1)
    return -soft_thresholded / (
        (settings.beta + np.sqrt(n)) / settings.alpha + settings.l2
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _features(
    texts: pa.Array, settings: ClassifierSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse feature matrix of ``texts`` in COO format: rows, columns and values.

    Rows are ascending, and columns are distinct within a row. Runs of punctuation count as words,
    and each text's n-gram counts are L2-normalized. The specific n-grams that one spam text repeats
    generalize poorly to others, so the first columns are reserved: one for the intercept and, for
    each n, a one-hot encoding of the binned fraction of repeated n-grams.
    """
    words = TokenizedBatch(texts, SPLIT_PUNCTUATION_RULE)
    bits = settings.hash_bits
    rows = np.arange(len(texts))
    n_reserved = 1 + settings.max_ngram * _REPETITION_LEVELS
    columns_per_size = (2**bits - n_reserved) // settings.max_ngram
    indicators = [rows << bits | _BIAS_INDEX]
    coords = []
    counts = []
    for size in range(settings.max_ngram):
        hashes, totals = words.ngrams(size + 1)
        columns = n_reserved + size * columns_per_size + hashes % columns_per_size
        sorted_coords = np.sort(arrays.parent_indices(totals) << bits | columns)
        run_starts, run_sizes = arrays.find_runs(sorted_coords)
        coords.append(sorted_coords[run_starts])
        counts.append(run_sizes)
        n_distinct = np.bincount(coords[-1] >> bits, minlength=len(texts))
        level = _REPETITION_LEVELS * (totals - n_distinct) // np.maximum(totals, 1)
        indicators.append(
            (rows << bits | 1 + size * _REPETITION_LEVELS + level)[totals > 0]
        )

    indicators, coords, counts = map(np.concatenate, (indicators, coords, counts))
    norms = np.sqrt(np.bincount(coords >> bits, counts**2))
    values = np.append(np.ones(len(indicators)), counts / norms[coords >> bits])
    coords = np.append(indicators, coords)
    order = np.argsort(coords, kind="stable")
    return coords[order] >> bits, coords[order] & (2**bits - 1), values[order]
