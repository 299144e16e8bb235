"""Repeated aggregation over all pairwise comparisons, shuffling about one number per runner.

Horses are hashed into *buckets* (``stable``), within which each has an index (``stall``). Tiles are
hashed into *blocks* (``meeting``). Both stay on the executors. In each pass, a bucket sends every
block a plain array with the values of the horses in that block, and receives their partial sums in
the same order. Horse names and race keys are never shuffled again.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

_TILE_KEY = ("race", "low", "high")
_PAIRS_PER_STEP = 2**18


class PairSide(NamedTuple):
    """Values and finishing positions for one side of a batch of pairwise comparisons."""

    value: np.ndarray
    finish: np.ndarray


# A comparison's contribution to a horse's sum, given its own side and the opponent's.
PairwiseTerm = Callable[[PairSide, PairSide], np.ndarray | float]
# (destination ID, (sender ID, payload)), where each ID identifies a bucket or a block.
_Message = tuple[int, tuple[int, np.ndarray]]
# The indices requested from each bucket, in bucket order, and batches of equally sized tiles.
# A batch holds each participant's position among the requested horses, its finish and its side.
_PairBlock = tuple[
    dict[int, np.ndarray], list[tuple[np.ndarray, np.ndarray, np.ndarray]]
]


class PairwiseComparisons:
    """Cached, partitioned pairwise comparisons among ``participants``. Use as a context manager.

    Each participant row has its tile key, ``side`` and ``finish``, and its horse's bucket
    (``stable``) and index within that bucket (``stall``).
    """

    def __init__(self, participants: DataFrame, num_partitions: int):
        def serialize_block(table):
            payload = pickle.dumps(_build_pair_block(table))
            return pa.table({"meeting": table["meeting"][:1], "tiles": [payload]})

        block_id = (
            pmod(xxhash64(*_TILE_KEY), lit(num_partitions)).cast("int").alias("meeting")
        )
        serialized = (
            participants.select(
                block_id, *_TILE_KEY, "side", "finish", "stable", "stall"
            )
            .repartitionById(num_partitions, "meeting")
            .groupBy("meeting")
            .applyInArrow(serialize_block, "meeting int, tiles binary")
        )
        self._tasks = num_partitions
        self._meetings = (
            serialized.rdd.map(tuple)
            .partitionBy(num_partitions)
            .mapValues(pickle.loads)
        )
        self._meetings.persist(StorageLevel.MEMORY_AND_DISK)
        self._routes = (
            self._meetings.flatMap(_emit_index_requests)
            .groupByKey(num_partitions)
            .mapValues(dict)
        )
        self._routes.persist(StorageLevel.MEMORY_AND_DISK)

    def __enter__(self) -> PairwiseComparisons:
        return self

    def __exit__(self, *_) -> None:
        self._meetings.unpersist()
        self._routes.unpersist()

    def sum(self, term: PairwiseTerm, values: RDD | None = None) -> RDD:
        """Sum ``term`` over each horse's comparisons, returning (bucket ID, array of sums) pairs.

        ``values`` has the same layout and defaults to zeros.
        """
        num_partitions, routes = self._tasks, self._routes
        values = (
            routes.mapValues(_init_zero_vector)
            if values is None
            else values.partitionBy(num_partitions)
        )
        messages = (
            routes.join(values, num_partitions)
            .flatMap(_send_values)
            .partitionBy(num_partitions)
        )
        sums = self._meetings.cogroup(messages, num_partitions).flatMap(
            partial(_sum_block_terms, term)
        )
        return routes.cogroup(
            sums.partitionBy(num_partitions), num_partitions
        ).mapValues(_merge_partial_sums)


def _build_pair_block(participants: pa.Table) -> _PairBlock:
    participants = participants.sort_by(
        [(name, "ascending") for name in (*_TILE_KEY, "stable", "stall")]
    )
    columns = {
        name: participants[name].to_numpy() for name in participants.column_names
    }
    horse_keys = columns["stable"].astype(np.int64) << 32 | columns["stall"]
    unique_keys, horse_idx = np.unique(horse_keys, return_inverse=True)
    bucket_ids, bucket_starts = np.unique(unique_keys >> 32, return_index=True)
    bucket_indices = np.split((unique_keys % 2**32).astype(np.int32), bucket_starts[1:])

    starts = np.flatnonzero(
        np.r_[True, np.any([np.diff(columns[name]) for name in _TILE_KEY], axis=0)]
    )
    sizes = np.diff(starts, append=len(participants))
    tile_batches = []
    for size in np.unique(sizes):
        tile_starts = starts[sizes == size]
        batch_size = max(1, _PAIRS_PER_STEP // size**2)
        for offset in range(0, len(tile_starts), batch_size):
            rows = tile_starts[offset : offset + batch_size, None] + np.arange(size)
            sides = columns["side"][rows]
            # Encode each side as the index of its first row in the tile, which fits in 1-2 bytes.
            side = (
                (sides[:, :, None] == sides[:, None])
                .argmax(-1)
                .astype(np.min_scalar_type(size))
            )
            tile_batches.append(
                (horse_idx[rows].astype(np.int32), columns["finish"][rows], side)
            )
    return dict(zip(bucket_ids.tolist(), bucket_indices, strict=True)), tile_batches


def _emit_index_requests(numbered: tuple[int, _PairBlock]) -> Iterator[_Message]:
    block_id, (requests, _) = numbered
    return ((bucket_id, (block_id, indices)) for bucket_id, indices in requests.items())


def _init_zero_vector(routes: dict[int, np.ndarray]) -> np.ndarray:
    return np.zeros(1 + max(indices[-1] for indices in routes.values()))


def _send_values(joined: tuple[int, tuple]) -> Iterator[_Message]:
    bucket_id, (routes, values) = joined
    for block_id, indices in routes.items():
        yield block_id, (bucket_id, values[indices])


def _sum_block_terms(
    term: PairwiseTerm, joined: tuple[int, tuple]
) -> Iterator[_Message]:
    block_id, ((block,), messages) = joined
    (requests, tile_batches), values_by_bucket = block, dict(messages)
    values = np.concatenate(
        [values_by_bucket[bucket_id] for bucket_id in requests], dtype=float
    )
    sums = np.zeros(len(values))
    for horse_idx, finish, side in tile_batches:
        value = values[horse_idx]
        is_opponent = side[:, :, None] != side[:, None]
        own = PairSide(value[:, :, None], finish[:, :, None])
        other = PairSide(value[:, None], finish[:, None])
        np.add.at(
            sums,
            horse_idx.ravel(),
            (term(own, other) * is_opponent).sum(axis=-1).ravel(),
        )
    bucket_ends = np.cumsum([len(indices) for indices in requests.values()])
    for bucket_id, partial_sums in zip(
        requests, np.split(sums, bucket_ends[:-1]), strict=True
    ):
        yield bucket_id, (block_id, partial_sums)


def _merge_partial_sums(joined: tuple[Iterable, Iterable]) -> np.ndarray:
    (routes,), messages = joined
    totals = _init_zero_vector(routes)
    for block_id, partial_sums in sorted(messages, key=lambda message: message[0]):
        totals[routes[block_id]] += partial_sums
    return totals
