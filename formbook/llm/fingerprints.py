"""Corpus-wide matching of n-gram fingerprints and aggregation of the match counts.

Each fingerprint is processed by one task, so boilerplate shared by every document would cause heavy
skew. A small sample is therefore used to detect *hot* fingerprints and pick a *witness* for each:
the first sampled text that contains it. Other occurrences are compared with the witness map-side.
Sampling only affects where the work runs, not the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct

from formbook.llm.arrays import splitmix64
from formbook.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    BucketContents,
    FingerprintRecords,
    Exchange,
    merge_counts,
    to_count_matrix,
)
from formbook.llm.words import limit_batch_bytes
from formbook.session import get_shuffle_partitions

_FINGERPRINTS_PER_BUCKET = 1_500_000

# A fingerprint is hot once it fills this fraction of a bucket; it is then sampled about this often.
_HOT_KEY_FRACTION = 1 / 32
_HOT_KEY_SAMPLE_COUNT = 32
_MAX_HOT_KEYS = 2**18


class FingerprintMatcher(Protocol):
    """Strategy for matching equal fingerprints.

    ``owner`` lists the columns describing a fingerprint's source, and ``finding`` those of a match.
    """

    owner: Sequence[str]
    finding: Sequence[str]

    def entries(self, batch: pa.RecordBatch) -> FingerprintRecords:
        """Extract the fingerprints and their owner columns from a batch of texts."""

    def against_witnesses(
        self, owners: np.ndarray, witnesses: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the hot entries that their witnesses resolve, and the resulting matches."""

    def within_batch(
        self, entries: FingerprintRecords
    ) -> tuple[FingerprintRecords, FingerprintRecords]:
        """Return the unresolved entries and the matches resolved within the batch."""

    def across_batches(self, entries: FingerprintRecords) -> np.ndarray:
        """Return the matches, given all unresolved entries for a set of fingerprints."""


def count_fingerprint_matches(
    texts: DataFrame, estimated_fingerprints: int, matcher: FingerprintMatcher
) -> DataFrame:
    """Return each distinct match with its occurrence ``count``.

    ``estimated_fingerprints`` is a rough total that determines the number of buckets.

    Matches resolved within a batch depend on batch boundaries, so they are shuffled through their
    fingerprint's bucket. This keeps each bucket self-consistent even if a retried task batches its
    texts differently. Matches resolved by a witness do not depend on batching and can be routed to
    any bucket.
    """
    min_buckets = get_shuffle_partitions(texts.sparkSession)
    num_buckets = max(
        min_buckets, math.ceil(estimated_fingerprints / _FINGERPRINTS_PER_BUCKET)
    )
    exchange = Exchange(num_buckets)
    hot_keys = _find_hot_fingerprints(
        texts, matcher, _HOT_KEY_FRACTION * estimated_fingerprints / num_buckets
    )
    hot_keys = texts.sparkSession.sparkContext.broadcast(tuple(hot_keys))

    def partition_by_match(counts: np.ndarray) -> pa.RecordBatch:
        counts = merge_counts(counts)
        hashes = reduce(
            lambda acc, row: splitmix64(acc) + row, counts[1:].view(np.uint64)
        )
        return exchange.pack_tally(hashes, counts)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches):
            entries, hot_matches = _resolve_hot_fingerprints(
                matcher, matcher.entries(batch), *hot_keys.value
            )
            entries, local_matches = matcher.within_batch(entries)
            yield exchange.pack_entries(entries)
            yield exchange.pack_tally(
                local_matches.fingerprints, to_count_matrix(local_matches.facts)
            )
            yield partition_by_match(to_count_matrix(hot_matches))

    def match_bucket(bucket: BucketContents) -> pa.RecordBatch:
        partial_counts = [] if bucket.tally is None else [bucket.tally]
        if bucket.entries is not None:
            partial_counts.append(
                to_count_matrix(matcher.across_batches(bucket.entries))
            )
        return partition_by_match(np.hstack(partial_counts))

    def sum_counts(bucket: BucketContents) -> pa.RecordBatch:
        return pa.record_batch(
            list(merge_counts(bucket.tally)), ["count", *matcher.finding]
        )

    matches = exchange.deliver(
        texts.mapInArrow(map_partition, SHUFFLE_BLOCK_SCHEMA),
        match_bucket,
        SHUFFLE_BLOCK_SCHEMA,
    )
    return exchange.deliver(
        matches, sum_counts, _long_columns_ddl("count", *matcher.finding)
    )


def _find_hot_fingerprints(
    texts: DataFrame, matcher: FingerprintMatcher, min_frequency: float
) -> FingerprintRecords:
    """Return the top ``_MAX_HOT_KEYS`` fingerprints occurring about ``min_frequency`` times or more."""
    columns = "fingerprint", *matcher.owner

    def extract_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fingerprints, owners in map(matcher.entries, limit_batch_bytes(batches)):
            yield pa.record_batch([fingerprints, *owners], columns)

    hot_keys = (
        texts.sample(
            _HOT_KEY_SAMPLE_COUNT / max(min_frequency, _HOT_KEY_SAMPLE_COUNT), seed=0
        )
        .mapInArrow(extract_entries, _long_columns_ddl(*columns))
        .groupBy("fingerprint")
        .agg(
            count("*").alias("holders"), F.min(struct(*matcher.owner)).alias("witness")
        )
        .where(col("holders") >= _HOT_KEY_SAMPLE_COUNT // 2)
        .orderBy(desc("holders"))
        .limit(_MAX_HOT_KEYS)
        .select("fingerprint", "witness.*")
        .toArrow()
    )
    return FingerprintRecords(
        hot_keys[0].to_numpy(),
        np.array([column.to_numpy() for column in hot_keys.columns[1:]]),
    )


def _resolve_hot_fingerprints(
    matcher: FingerprintMatcher,
    entries: FingerprintRecords,
    hot_keys: np.ndarray,
    witnesses: np.ndarray,
) -> tuple[FingerprintRecords, np.ndarray]:
    """Compare hot entries with their witnesses and return the unresolved entries and the matches."""
    if not len(hot_keys):
        return entries, np.empty((len(matcher.finding), 0), np.int64)
    codes = pc.index_in(entries.fingerprints, pa.array(hot_keys))
    hot_indices = np.flatnonzero(codes.is_valid())
    witnesses = witnesses[:, codes.drop_null()]
    is_resolved, matches = matcher.against_witnesses(
        entries.facts[:, hot_indices], witnesses
    )
    return (
        FingerprintRecords(
            *(np.delete(field, hot_indices[is_resolved], axis=-1) for field in entries)
        ),
        matches,
    )


def _long_columns_ddl(*columns: str) -> str:
    return ", ".join(f"{name} long" for name in columns)
