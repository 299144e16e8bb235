"""Bootstrap confidence intervals for the means of arbitrarily large groups.

Each resample draws as many rows as its group has, with replacement, without copying any rows.
Distinct values are counted and hashed into blocks, one multinomial draw allocates each resample's
rows across the blocks, and each block then samples from its own values. This is exactly equivalent
to the standard bootstrap, but task memory grows only with the square root of a group's cardinality.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    lit,
    pmod,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)
from pyspark.sql.types import StructType

from formbook.operators.groups import null_safe_join
from formbook.sources.storage import materialize

# A group with at most _BLOCK_SCALE ** 2 distinct values fits in a single block.
_BLOCK_SCALE = 32


@dataclass(frozen=True)
class BootstrapSettings:
    """Bootstrap options. ``confidence`` is the fraction of resampled means inside the interval."""

    resamples: int = 2000
    confidence: float = 0.95
    seed: int = 0


def bootstrap_means(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Return each group's ``size``, mean (``estimate``), ``std_error`` and confidence interval.

    The mean is exact and nulls are ignored. Draws are seeded by group and block, and sums are taken
    in sorted order, so results are identical regardless of row order, partitioning or task retries.
    """
    group_key = [*group_cols, "stream"]
    block_key = [*group_cols, "stream", "block"]

    def build_schema(ddl: str) -> StructType:
        return StructType([*df.select(*group_cols).schema, *StructType.fromDDL(ddl)])

    value_counts = _count_distinct_values(df, group_cols, value_col, settings.seed)
    block_sizes = value_counts.groupBy(*block_key).agg(F.sum("count").alias("size"))
    allocations = block_sizes.groupBy(*group_key).applyInPandas(
        lambda blocks_pdf: _allocate_draws(blocks_pdf, settings.resamples),
        build_schema("stream bigint, block bigint, size bigint, draws array<bigint>"),
    )
    cogrouped = value_counts.groupBy(*block_key).cogroup(
        materialize(allocations, "draws").groupBy(*block_key)
    )
    block_sums = cogrouped.applyInPandas(
        lambda counts_pdf, block_pdf: _resample_block(counts_pdf, block_pdf),
        build_schema(
            "stream bigint, block bigint, size bigint, total double, sums array<double>"
        ),
    )
    return block_sums.groupBy(*group_key).applyInPandas(
        lambda blocks_pdf: _summarize_resamples(
            blocks_pdf, group_cols, settings.confidence
        ),
        build_schema(
            "size bigint, estimate double, std_error double, ci_low double, ci_high double"
        ),
    )


def _count_distinct_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str, seed: int
) -> DataFrame:
    """Return each group's distinct values with their ``count``, ``block`` and RNG ``stream``."""
    stream = shiftrightunsigned(xxhash64(lit(seed), *group_cols), 1).alias("stream")
    values_df = df.select(
        *group_cols, stream, col(value_col).cast("double").alias("value")
    )
    group_key = [*group_cols, "stream"]
    counts_df = materialize(
        values_df.dropna(subset="value").groupBy(*group_key, "value").count(), "tallies"
    )
    num_blocks = ceil(sqrt(count("*")) / _BLOCK_SCALE).alias("blocks")
    joined_df = null_safe_join(
        counts_df, counts_df.groupBy(*group_key).agg(num_blocks), group_key
    )
    return joined_df.withColumn("block", pmod(xxhash64("value"), col("blocks"))).drop(
        "blocks"
    )


def _allocate_draws(blocks_pdf: pd.DataFrame, num_resamples: int) -> pd.DataFrame:
    blocks_pdf = blocks_pdf.sort_values("block")
    sizes = blocks_pdf["size"].to_numpy()
    rng = np.random.default_rng(blocks_pdf["stream"].iloc[0])
    draws = rng.multinomial(sizes.sum(), sizes / sizes.sum(), num_resamples)
    return blocks_pdf.assign(draws=list(np.ascontiguousarray(draws.T)))


def _resample_block(counts_pdf: pd.DataFrame, block_pdf: pd.DataFrame) -> pd.DataFrame:
    counts_pdf, (allocation,) = counts_pdf.sort_values("value"), block_pdf.itertuples()
    values = counts_pdf["value"].to_numpy()
    counts = counts_pdf["count"].to_numpy()
    probs = counts / counts.sum()
    rng = np.random.default_rng([allocation.stream, allocation.block + 1])
    sums = np.array(
        [(rng.multinomial(n, probs) * values).sum() for n in allocation.draws]
    )
    return block_pdf.drop(columns="draws").assign(
        total=math.fsum(values * counts), sums=[sums]
    )


def _summarize_resamples(
    blocks_pdf: pd.DataFrame, group_cols: Sequence[str], confidence: float
) -> pd.DataFrame:
    blocks_pdf, size = blocks_pdf.sort_values("block"), blocks_pdf["size"].sum()
    means = sum(blocks_pdf["sums"]) / size
    low, high = np.quantile(means, [(1 - confidence) / 2, (1 + confidence) / 2])
    estimate = math.fsum(blocks_pdf["total"]) / size
    key_pdf = blocks_pdf.head(1)[list(group_cols)]
    return key_pdf.assign(
        size=size, estimate=estimate, std_error=means.std(), ci_low=low, ci_high=high
    )
