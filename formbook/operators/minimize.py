"""Distributed minimisation of a smooth convex function with parameters for every row of a table.

The parameters stay on the executors. Each iteration evaluates the gradient at a new point, and the
next point combines the most recent gradient steps so as to minimise the norm of their combined
gradient (Anderson acceleration). This requires only a small Gram matrix. Previous iterates stay in
a cached RDD that preserves its partitioning, so each iteration shuffles only the latest one.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from formbook.sources.storage import ScratchSpace, checkpoint

MAX_PASSES = 1000

_HISTORY_SIZE = 8
_PASSES_PER_CHECKPOINT = 12
_PARAMETERS_PER_TASK = 200_000

# Per-key state: (curvature, {iteration: (value, gradient)}) for the retained iterates.
_History = tuple[np.ndarray, dict[int, tuple[np.ndarray, np.ndarray]]]


def minimize(
    params_df: DataFrame,
    key: str,
    gradient_fn: Callable[[DataFrame], DataFrame],
    tolerance: float,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each ``key`` and its ``value`` once every gradient component is within ``tolerance``.

    ``gradient_fn`` maps a DataFrame of ``key`` and ``value`` to one of ``key`` and ``slope``.
    ``params_df`` gives each key a ``curvature``: a global diagonal bound on the Hessian, so a plain
    gradient step always makes progress. That step is the fallback when an accelerated step fails to.

    If ``curvature`` is an array, each key represents one parameter per element, and its ``value``
    and ``slope`` are arrays too. This is much faster than one row per parameter.
    """
    spark = params_df.sparkSession
    curvatures = to_array_rdd(params_df, key, "curvature")
    value_type = (
        "array<double>"
        if dict(params_df.dtypes)["curvature"].startswith("array")
        else "double"
    )
    schema = params_df.select(
        key, col("curvature").cast(value_type).alias("value")
    ).schema
    num_partitions = max(
        1, math.ceil(curvatures.values().map(np.size).sum() / _PARAMETERS_PER_TASK)
    )
    state = curvatures.partitionBy(num_partitions).mapValues(
        lambda curvature: (curvature, {})
    )
    weights: dict[int, float] = {}
    with ExitStack() as stack:
        for iteration in range(MAX_PASSES):
            values = state.mapValues(
                partial(_combine_gradient_steps, weights)
            ).mapValues(np.ndarray.tolist)
            iterate_df = spark.createDataFrame(values, schema, verifySchema=False)
            gradients = to_array_rdd(gradient_fn(iterate_df), key, "slope").partitionBy(
                num_partitions
            )
            previous_state = state
            state = state.join(gradients, num_partitions).mapValues(
                partial(_append_to_history, iteration, weights)
            )
            stack.callback(state.persist(StorageLevel.MEMORY_AND_DISK).unpersist)
            if (iteration + 1) % _PASSES_PER_CHECKPOINT == 0:
                checkpoint(spark, state)

            max_gradient, gram = (
                state.values()
                .map(_compute_gradient_stats)
                .fold((0.0, 0.0), _merge_gradient_stats)
            )
            if max_gradient <= tolerance:
                return scratch.store(iterate_df)
            previous_state.unpersist()
            if len(weights) > 1 and gram[-1, -1] >= gram[-2, -2]:
                weights = {max(weights): 1.0}
            else:
                recent_iterations = [*weights, iteration][-_HISTORY_SIZE:]
                coefficients = _mixture(
                    gram[-len(recent_iterations) :, -len(recent_iterations) :]
                )
                weights = dict(zip(recent_iterations, coefficients, strict=True))
    raise ArithmeticError(
        f"The slopes are still above {tolerance} after {MAX_PASSES} passes"
    )


def to_array_rdd(df: DataFrame, key: str, column: str) -> RDD:
    """Return a pair RDD of each row's ``key`` and its ``column`` as a NumPy array."""
    return df.select(key, column).rdd.map(lambda row: (row[0], np.array(row[1], float)))


def _combine_gradient_steps(
    shares: Mapping[int, float], history: _History
) -> np.ndarray:
    """Sum the gradient steps weighted by ``shares`` (iteration to weight); zero if it is empty."""
    curvature, iterates = history
    weighted_sum = np.zeros_like(curvature)
    for iteration, weight in shares.items():
        value, gradient = iterates[iteration]
        weighted_sum += weight * (value - gradient / curvature)
    return weighted_sum


def _append_to_history(
    number: int, shares: Mapping[int, float], joined: tuple[_History, np.ndarray]
) -> _History:
    (curvature, iterates), gradient = joined
    retained = {iteration: iterates[iteration] for iteration in shares}
    return curvature, {
        **retained,
        number: (_combine_gradient_steps(shares, (curvature, retained)), gradient),
    }


def _compute_gradient_stats(history: _History) -> tuple[float, np.ndarray]:
    """Return the latest gradient's max norm and the gradients' curvature-scaled Gram matrix."""
    curvature, iterates = history
    gradients = np.array([gradient.ravel() for _, gradient in iterates.values()])
    return np.abs(gradients[-1]).max(initial=0), gradients / curvature @ gradients.T


def _merge_gradient_stats(one: tuple, other: tuple) -> tuple[float, np.ndarray]:
    return np.maximum(one[0], other[0]), one[1] + other[1]


def _mixture(gram: np.ndarray) -> list[float]:
    """Return the weights, summing to 1, that minimise the norm of the combined gradient."""
    scale = np.diag(gram) ** -0.5
    correlations = gram * np.outer(scale, scale) + 1e-10 * np.eye(len(scale))
    weights = scale * np.linalg.solve(correlations, scale)
    return (weights / weights.sum()).tolist()
