"""Shuffle billions of small integer records as blocks, with one row per input batch and bucket.

One Spark row per n-gram of a corpus would cost several times the size of the text. Map tasks work
in small batches, so with very many buckets each block would be nearly empty. In that case the
shuffle has two stages: blocks first go to a relay partition, which merges the blocks for a subset
of the buckets and serializes them again.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from formbook.llm.arrays import find_runs, splitmix64, segment_sums

SHUFFLE_BLOCK_SCHEMA = "bucket int, width int, tally binary, fingerprints binary"

_SHUFFLE_BLOCK_ARROW_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "width": pa.int32(),
        "tally": pa.binary(),
        "fingerprints": pa.binary(),
    }
)
_MAX_DIRECT_BUCKETS = 4096
_MAX_TASKS = 2**15
_RELAY_BATCH_BYTES = 2**25


class FingerprintRecords(NamedTuple):
    """Fingerprints and their integer payload matrix, ``facts``, with one column per fingerprint."""

    fingerprints: np.ndarray
    facts: np.ndarray


class BucketContents(NamedTuple):
    """The data shuffled to one bucket. A field is None if no data of that kind was received.

    ``tally`` is a count matrix: the first row holds the counts and the other rows the payload.
    """

    entries: FingerprintRecords | None
    tally: np.ndarray | None


class Exchange:
    """A shuffle into ``buckets`` hash buckets, each of which is processed in memory."""

    def __init__(self, buckets: int):
        self._buckets = buckets
        self._tasks = min(buckets, _MAX_TASKS)
        self._relays = math.isqrt(buckets) if buckets > _MAX_DIRECT_BUCKETS else 0

    def pack_entries(self, entries: FingerprintRecords) -> pa.RecordBatch:
        """Serialize ``entries`` into shuffle blocks, partitioned by fingerprint."""
        return _serialize_blocks(
            *self._addressed(*entries), fingerprints=entries.fingerprints
        )

    def pack_tally(
        self, partition_keys: np.ndarray, count_matrix: np.ndarray
    ) -> pa.RecordBatch:
        """Serialize the columns of ``count_matrix`` into shuffle blocks.

        Each column goes to the same bucket as a fingerprint equal to its partition key.
        """
        return _serialize_blocks(
            *self._addressed(partition_keys, count_matrix[1:]), counts=count_matrix[0]
        )

    def deliver(
        self,
        blocks: DataFrame,
        handler: Callable[[BucketContents], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Shuffle ``blocks`` and return the result of ``handler`` for each non-empty bucket."""

        def process_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, bucket_blocks in groupby(_rows(batches), itemgetter("bucket")):
                yield handler(_deserialize_blocks(bucket_blocks))

        if self._relays:
            blocks = blocks.repartitionById(self._relays, "bucket").mapInArrow(
                _relay_blocks, SHUFFLE_BLOCK_SCHEMA
            )
        blocks = blocks.repartitionById(self._tasks, col("bucket") % self._tasks)
        if self._tasks < self._buckets:
            blocks = blocks.sortWithinPartitions("bucket")
        return blocks.mapInArrow(process_buckets, schema)

    def _addressed(
        self, partition_keys: np.ndarray, payload: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each record's destination in the next shuffle stage, and the payload.

        If the destination is a relay, the final bucket is prepended as the first payload row.
        """
        bucket = (splitmix64(partition_keys.view(np.uint64)) >> 32) * np.uint64(
            self._buckets
        ) >> 32
        if not self._relays:
            return bucket, payload
        return bucket % self._relays, np.vstack([bucket.view(np.int64), payload])


def to_count_matrix(payload: np.ndarray) -> np.ndarray:
    """Return a count matrix in which each column of ``payload`` has a count of 1."""
    return np.vstack([np.ones(payload.shape[1], np.int64), payload])


def merge_counts(count_matrix: np.ndarray) -> np.ndarray:
    """Merge columns with identical payloads, summing their counts."""

    def merge_adjacent(matrix: np.ndarray) -> np.ndarray:
        starts, sizes = find_runs(*matrix[1:])
        return np.vstack([segment_sums(matrix[0], sizes), matrix[1:, starts]])

    count_matrix = merge_adjacent(count_matrix)
    return merge_adjacent(count_matrix.take(np.lexsort(count_matrix[1:]), axis=1))


def _relay_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bytes_received = 0

    def assign_chunk(block: dict) -> int:
        nonlocal bytes_received
        bytes_received += len(block["tally"]) + len(block["fingerprints"] or b"")
        return bytes_received // _RELAY_BATCH_BYTES

    for _, blocks in groupby(_rows(batches), assign_chunk):
        entries, count_matrix = _deserialize_blocks(blocks)
        if entries is not None:
            yield _serialize_blocks(
                entries.facts[0], entries.facts[1:], fingerprints=entries.fingerprints
            )
        if count_matrix is not None:
            count_matrix = merge_counts(count_matrix)
            yield _serialize_blocks(
                count_matrix[1], count_matrix[2:], counts=count_matrix[0]
            )


def _serialize_blocks(
    bucket: np.ndarray,
    payload: np.ndarray,
    fingerprints: np.ndarray | None = None,
    counts: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Serialize records into one block per bucket, run-length encoding the payload."""
    bucket = bucket.astype(np.min_scalar_type(bucket.max(initial=0)))
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    payload = payload.take(order, axis=1)
    run_starts, run_sizes = find_runs(bucket, *payload)
    counts = run_sizes if counts is None else segment_sums(counts[order], run_sizes)
    runs = np.ascontiguousarray(np.vstack([counts, payload[:, run_starts]]).T).view(
        np.uint8
    )
    starts, _ = find_runs(bucket)
    # Transpose into byte planes (all first bytes, then all second bytes, and so on) so that the
    # shuffle codec can compress away the unused bytes.
    planes = [
        part.T.tobytes() for part in np.split(runs, run_starts.searchsorted(starts))[1:]
    ]
    fingerprint_bytes = [None] * len(starts)
    if fingerprints is not None:
        fingerprint_bytes = [
            part.tobytes() for part in np.split(fingerprints[order], starts)[1:]
        ]
    widths = [1 + len(payload)] * len(starts)
    return pa.record_batch(
        [bucket[starts].tolist(), widths, planes, fingerprint_bytes],
        _SHUFFLE_BLOCK_ARROW_SCHEMA,
    )


def _deserialize_blocks(blocks: Iterable[dict]) -> BucketContents:
    fingerprints = bytearray()
    entry_runs = []
    count_runs = []
    for block in blocks:
        planes = np.frombuffer(block["tally"], np.uint8).reshape(8 * block["width"], -1)
        fingerprints += block["fingerprints"] or b""
        (entry_runs if block["fingerprints"] else count_runs).append(
            planes.T.copy().view(np.int64)
        )
    entries = None
    if entry_runs:
        runs = np.concatenate(entry_runs).T
        entries = FingerprintRecords(
            np.frombuffer(fingerprints, np.int64), np.repeat(runs[1:], runs[0], 1)
        )
    return BucketContents(entries, np.concatenate(count_runs).T if count_runs else None)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())
