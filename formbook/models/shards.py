"""Training rows cached on the executors as NumPy blocks, for iterative model fitting.

Each pass sends the current weights to the executors and returns a fixed-size aggregate. It runs on
a cached RDD because planning a DataFrame query would take longer than the pass itself. A lost block
is recomputed from the latest checkpoint or from the source table.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from formbook.models.sparse import SparseRows
from formbook.session import get_shuffle_partitions
from formbook.sources.storage import checkpoint, wide_rows

# Maps each column name to an array. Sparse vector columns are stored as ``SparseRows.parts``.
Block = dict[str, Any]
# Possibly nested lists of arrays and scalars that are summed element-wise.
Sums = Sequence[Any]
# ((job index, shard group index), the job's partial sum over that group of shards).
_TaskResult = tuple[tuple[int, int], Sums]

BLOCK_BYTES = 12 * 2**20
_TASKS_PER_MERGE = 64
_MAX_RESULTS_PER_JOB = 8
_UPDATES_PER_CHECKPOINT = 8
_UNCOMPRESSED_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER


class ShardedDataset:
    """A DataFrame cached as columnar blocks. Use as a context manager to release the cache.

    ``prepare`` transforms each block before it is cached. Adjacent rows with the same value in the
    ``keep_together`` column are never split across blocks. Disabling ``compressed`` uses more memory
    but avoids decompression on every pass. ``block_scale`` multiplies the target block size.
    """

    def __init__(
        self,
        rows: DataFrame,
        prepare: Callable[[Block], Block] = dict,
        keep_together: str | None = None,
        compressed: bool = True,
        block_scale: int = 1,
    ):
        block_bytes = block_scale * BLOCK_BYTES

        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in _rechunk_batches(batches, keep_together, block_bytes):
                columns = (column.combine_chunks() for column in table.columns)
                block = dict(
                    zip(table.column_names, map(_to_numpy, columns), strict=True)
                )
                yield pa.record_batch({"block": [pickle.dumps(prepare(block))]})

        with wide_rows(rows.sparkSession):
            serialized = rows.mapInArrow(serialize_blocks, "block binary").rdd
        self._level = (
            StorageLevel.MEMORY_AND_DISK if compressed else _UNCOMPRESSED_STORAGE_LEVEL
        )
        self._blocks = serialized.map(lambda row: pickle.loads(row.block)).persist(
            self._level
        )
        self._outdated: list[RDD] = []
        self._spark, self._updates = rows.sparkSession, 0

    def __enter__(self) -> ShardedDataset:
        return self

    def __exit__(self, *_) -> None:
        self.close()

    def close(self) -> None:
        """Unpersist all cached blocks."""
        self._outdated.append(self._blocks)
        self._release()

    @property
    def count(self) -> int:
        """The number of shards, which equals the number of tasks per pass."""
        return self._blocks.getNumPartitions()

    def sum_blocks(self, summarize: Callable[[Block], Sums]) -> Sums:
        """Return the element-wise sum of ``summarize`` over all blocks."""
        depth = max(1, math.ceil(math.log(self.count, _TASKS_PER_MERGE)))
        total = self._blocks.map(summarize).treeReduce(_add, depth)
        self._release()
        return total

    def sum_each(
        self, jobs: Sequence[Callable[[int, Iterator[Block]], Sums]]
    ) -> list[Sums]:
        """Call each job with every shard's index and blocks, and return one sum per job.

        All jobs run in a single pass, with one task per job and shard. Each job's results are added
        in shard order, so floating-point rounding does not depend on task scheduling. With many
        shards, results are pre-aggregated on the executors.
        """
        num_shards = num_groups = self.count

        def run_job(task_idx: int, blocks: Iterator[Block]) -> Iterator[_TaskResult]:
            job, shard = divmod(task_idx, num_shards)
            yield (job, shard), jobs[job](shard, blocks)

        results = self._blocks.context.union(
            [self._blocks] * len(jobs)
        ).mapPartitionsWithIndex(run_job)
        while num_groups > min(_TASKS_PER_MERGE, _MAX_RESULTS_PER_JOB):
            num_groups = math.ceil(num_groups / _TASKS_PER_MERGE)
            results = results.groupBy(
                _merge_group_key, len(jobs) * num_groups
            ).mapValues(_add_in_order)
        partials = sorted(results.collect(), key=itemgetter(0))
        self._release()
        return [
            _add_in_order(partials[job * num_groups : (job + 1) * num_groups])
            for job in range(len(jobs))
        ]

    def sum_by_key(
        self,
        summarize: Callable[[Block], Iterable[tuple[int, Any]]],
        finish: Callable[[int, Any], Any],
    ) -> list[Any]:
        """Sum the output of ``summarize`` by key and return ``finish(key, total)`` in key order.

        The sums are never collected to the driver, so they may be far larger than the results.
        """
        sums = self._blocks.flatMap(summarize).reduceByKey(_add, self.count)
        results_by_key = sums.map(lambda pair: (pair[0], finish(*pair))).collectAsMap()
        self._release()
        return [results_by_key[key] for key in sorted(results_by_key)]

    def update(self, transform: Callable[[Block], Block]) -> None:
        """Lazily apply ``transform`` to every block, as part of the next pass.

        Blocks are checkpointed periodically, so recovering a lost one replays only recent updates.
        The first update also checkpoints, which drops the source query plan from later tasks' lineage.
        """
        self._outdated.append(self._blocks)
        self._blocks = self._blocks.map(transform).persist(self._level)
        self._updates += 1
        if self._updates == 1 or self._updates % _UPDATES_PER_CHECKPOINT == 0:
            checkpoint(self._spark, self._blocks)

    def _release(self) -> None:
        while self._outdated:
            self._outdated.pop().unpersist()


def choose_shard_count(spark: SparkSession, wanted: float) -> int:
    """Round ``wanted`` up to at least two shards, capped at the number of shuffle partitions.

    Intended for sums, whose results do not depend on the partitioning.
    """
    return min(max(2, math.ceil(wanted)), get_shuffle_partitions(spark))


def predict_with(predict: Callable[[SparseRows], np.ndarray], vector: Column) -> Column:
    """Apply ``predict`` to batches of the sparse ``vector`` column as an Arrow UDF returning doubles."""

    def predict_batch(vectors: pa.Array) -> pa.Array:
        predictions = predict(SparseRows.from_arrow(vectors)) if len(vectors) else []
        return pa.array(predictions, pa.float64())

    return arrow_udf(predict_batch, "double")(vector)


def _to_numpy(column: pa.Array) -> np.ndarray | tuple:
    if pa.types.is_struct(column.type):
        return SparseRows.from_arrow(column).parts
    return column.to_numpy(zero_copy_only=False)


def _add(left: Any, right: Any) -> Any:
    if isinstance(left, list | tuple):
        return [_add(a, b) for a, b in zip(left, right, strict=True)]
    return left + right


def _merge_group_key(result: _TaskResult) -> tuple[int, int]:
    (job, group), _ = result
    return job, group // _TASKS_PER_MERGE


def _add_in_order(results: Iterable[_TaskResult]) -> Sums:
    return reduce(_add, (sums for _, sums in sorted(results, key=itemgetter(0))))


def _rechunk_batches(
    batches: Iterator[pa.RecordBatch], keep_together: str | None, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield tables of about ``block_bytes``, with boundaries independent of the input batch sizes."""
    pending = None
    for batch in map(pa.table, filter(len, batches)):
        pending = batch if pending is None else pa.concat_tables([pending, batch])
        values_per_row = sum(np.size(column[0].as_py()) for column in batch.flatten())
        rows_per_block = max(1, block_bytes // (8 * values_per_row))
        while (end := _group_end(pending, rows_per_block, keep_together)) < len(
            pending
        ):
            yield pending[:end]
            pending = pending[end:]
    if pending is not None:
        yield pending


def _group_end(rows: pa.Table, count: int, key: str | None) -> int:
    """Return the exclusive end offset of the ``key`` group that contains row ``count - 1``."""
    if key is None or count >= len(rows):
        return count
    keys = rows[key][count - 1 :].to_numpy()
    return count + np.count_nonzero(keys[1:] == keys[0])
