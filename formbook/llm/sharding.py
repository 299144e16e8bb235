"""Uniform random shuffling into exact-size shards, using a hypergeometric communication matrix.

Implements Gustedt, "Efficient sampling of random permutations" (2008). The matrix specifies how
many rows each source block sends to each target. Each block is permuted and distributed according
to its matrix row, and each target then permutes the rows it receives.

For n rows there are about sqrt(n) blocks. A shard may be far too large for one task, so the targets
are roughly the same number of *cells*: contiguous slot ranges within a shard.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from formbook.llm.arrays import sizes_to_offsets, find_runs
from formbook.llm.frames import row_hash, unpack_row
from formbook.operators.running import (
    WindowScope,
    RowOrdering,
    RunningSum,
    with_running_measures,
)
from formbook.sources.storage import ScratchSpace

# NumPy's hypergeometric sampler only supports populations below this size.
_NUMPY_MAX_POPULATION = 10**9
_TAIL_STDDEVS = 12
# Only duplicate rows can make a block exceed the mean size by this factor.
_SKEW_FACTOR = 4


def shuffle_into_shards(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a random ``shard`` and a consecutive, zero-based ``slot`` within it.

    Shard sizes differ by at most one. Any schema is supported, and nulls are treated as ordinary
    values. Duplicate rows that would skew a block are salted to spread them across all blocks.
    The result depends only on the rows and ``seed``, not on partitioning, so task retries are
    deterministic. ``df`` is counted twice before the shuffle and must not change in the meantime.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    num_rows = df.count()
    num_blocks = math.isqrt(num_rows) + 1
    cells_per_shard = math.ceil(num_blocks / num_shards)
    shard_sizes = num_rows // num_shards + (
        np.arange(num_shards) < num_rows % num_shards
    )
    rows_per_cell = math.ceil(shard_sizes[0] / cells_per_shard)
    remaining_rows = shard_sizes[:, np.newaxis] - rows_per_cell * np.arange(
        cells_per_shard
    )
    cell_sizes = remaining_rows.clip(0, rows_per_cell).ravel()

    blocked_df, block_sizes = _assign_random_blocks(df, num_blocks, seed)
    matrix = CommunicationMatrix(sizes_to_offsets(block_sizes), cell_sizes, seed)

    block_window = Window.partitionBy("block").orderBy(xxhash64("block", "draw"))
    cell_window = Window.partitionBy("cell").orderBy(
        xxhash64(lit(seed), "block", "rank"), "block"
    )
    routed_df = blocked_df.withColumn("rank", row_number().over(block_window) - 1)
    routed_df = routed_df.withColumn(
        "cell", _lookup_target(matrix, col("block"), col("rank"))
    )
    slot = (
        col("cell") % cells_per_shard * rows_per_cell
        + row_number().over(cell_window)
        - 1
    )
    shard = call_function("div", col("cell"), lit(cells_per_shard)).cast("int")
    return unpack_row(routed_df, shard=shard, slot=slot)


def _assign_random_blocks(
    df: DataFrame, num_blocks: int, seed: int
) -> tuple[DataFrame, np.ndarray]:
    """Assign each ``row`` a ``block`` by its seeded hash, ``draw``. Also return the block sizes."""
    block = pmod("draw", lit(num_blocks))

    def count_rows_per_block(hashed_df: DataFrame) -> np.ndarray:
        sizes = np.zeros(num_blocks, np.int64)
        for block_id, size in hashed_df.groupBy(block).count().collect():
            sizes[block_id] = size
        return sizes

    hashed_df = df.select(struct("*").alias("row")).withColumn(
        "draw", row_hash(df.schema, seed)
    )
    sizes = count_rows_per_block(hashed_df)
    if skewed_blocks := np.flatnonzero(sizes > _SKEW_FACTOR * num_blocks).tolist():
        is_skewed = block.isin(skewed_blocks)
        hashed_df = hashed_df.where(~is_skewed).union(
            _rehash_duplicates(hashed_df.where(is_skewed))
        )
        sizes = count_rows_per_block(hashed_df)
    return hashed_df.withColumn("block", block), sizes


def _rehash_duplicates(hashed_df: DataFrame) -> DataFrame:
    """Salt each hash with a sequence number. Duplicates are interchangeable, so any order works."""
    with ScratchSpace(hashed_df.sparkSession, "numbered-copies") as scratch:
        stored_df = scratch.store(
            hashed_df.withColumn("place", monotonically_increasing_id())
        )
        measures = {"copy": RunningSum(lit(1))}
        ordering = RowOrdering(("place",))
        numbered_df = with_running_measures(
            stored_df, ["draw"], measures, ordering, WindowScope.THROUGH_ROW
        )
        return scratch.keep(
            numbered_df.select("row", xxhash64("draw", "copy").alias("draw"))
        )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write shuffled rows to a new Parquet table partitioned by shard, each file sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


@dataclass(frozen=True)
class CommunicationMatrix:
    """Row counts sent from each block to each target under a uniformly random permutation.

    The matrix is never materialized. The block range is bisected recursively, and each split samples
    the left half's per-target counts with its own seed, so any task can compute any matrix row.
    """

    block_offsets: np.ndarray
    target_sizes: np.ndarray
    seed: int

    def row(self, block: int) -> np.ndarray:
        """Return the number of rows that ``block`` sends to each target."""
        low = 0
        high = len(self.block_offsets) - 1
        capacities = self.target_sizes
        while high - low > 1:
            mid = (low + high) // 2
            rng = np.random.default_rng([self.seed % 2**64, low, high])
            left = _sample_multivariate_hypergeometric(
                rng, capacities, int(self.block_offsets[mid] - self.block_offsets[low])
            )
            low, high, capacities = (
                (low, mid, left) if block < mid else (mid, high, capacities - left)
            )
        return capacities


def _sample_multivariate_hypergeometric(
    rng: np.random.Generator, capacities: np.ndarray, nsample: int
) -> np.ndarray:
    """Sample ``nsample`` slots from ``capacities`` without replacement; return counts per target."""
    if capacities.sum() < _NUMPY_MAX_POPULATION:
        return rng.multivariate_hypergeometric(capacities, nsample)
    if len(capacities) == 1:
        return np.array([nsample])
    left, right = np.array_split(capacities, 2)
    left_count = _sample_large_hypergeometric(
        rng, int(left.sum()), int(right.sum()), nsample
    )
    return np.append(
        _sample_multivariate_hypergeometric(rng, left, left_count),
        _sample_multivariate_hypergeometric(rng, right, nsample - left_count),
    )


def _sample_large_hypergeometric(
    rng: np.random.Generator, ngood: int, nbad: int, nsample: int
) -> int:
    """Sample by inverse transform, truncating tails that are negligible in double precision."""
    mean = nsample * ngood // (ngood + nbad)
    half_width = _TAIL_STDDEVS * (
        math.isqrt(min(ngood, nbad, nsample, ngood + nbad - nsample)) // 2 + 1
    )
    support = np.arange(
        max(0, nsample - nbad, mean - half_width),
        min(ngood, nsample, mean + half_width) + 1,
    )
    k = support[:-1].astype(float)
    log_ratios = np.log(
        (ngood - k) * (nsample - k) / ((k + 1) * (nbad - nsample + k + 1))
    )
    log_weights = np.append(0, np.cumsum(log_ratios))
    weights = np.exp(log_weights - log_weights.max())
    return int(rng.choice(support, p=weights / weights.sum()))


def _lookup_target(matrix: CommunicationMatrix, block: Column, rank: Column) -> Column:
    """Map a row's block and rank to its target. Only these two columns are sent to Python."""
    bounds_cache = {}

    def assign_targets(blocks: pa.Array, ranks: pa.Array) -> pa.Array:
        blocks = blocks.to_numpy()
        ranks = ranks.to_numpy()
        targets = []
        for start, size in zip(*find_runs(blocks), strict=True):
            if blocks[start] not in bounds_cache:
                bounds_cache.clear()
                bounds_cache[blocks[start]] = np.cumsum(matrix.row(blocks[start]))
            bounds = bounds_cache[blocks[start]]
            targets.append(
                np.searchsorted(bounds, ranks[start : start + size], "right")
            )
        return pa.array(np.concatenate(targets))

    return arrow_udf(assign_targets, "long").asNondeterministic()(block, rank)
