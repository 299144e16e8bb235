"""Remove duplicate byte substrings of a minimum length from a corpus, using suffix arrays.

Identical windows of ``min_bytes`` bytes are adjacent in a suffix array, and all but the earliest
are removed. A suffix array of the whole corpus would not fit in one task, so windows are sharded:

1. Identical windows have the same anchor, so a window with a unique anchor cannot be a duplicate.
2. Each repeated anchor gets a partition key (``home``), derived from one of the text segments that
   contain it. The anchors of a passage therefore share a partition, and each copy of the passage
   is shuffled there as one chunk.
3. Each partition is deduplicated with its own suffix array. Small partitions share a shard.
4. A skewed partition, such as one for a licence text, is salted across several shards. The earliest
   occurrences in each are compared again in another round, with each window as its own anchor.

Hashes are only used for partitioning. A collision adds work but does not affect the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    isnotnull,
    isnull,
    length,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    when,
    xxhash64,
)

from formbook.llm import arrays
from formbook.llm.anchors import compute_anchor_runs
from formbook.llm.fingerprints import count_fingerprint_matches
from formbook.llm.frames import (
    TEXT_KEY,
    broadcast_if_small,
    join_on_text_key,
    select_keyed_texts,
    make_text_udf,
    with_struct_fields,
)
from formbook.llm.parcels import FingerprintRecords
from formbook.llm.suffix_array import DELIMITER, build_suffix_array
from formbook.llm.words import (
    byte_lengths,
    split_bytes,
    concat_texts,
    limit_batch_bytes,
)
from formbook.sources.storage import ScratchSpace

# A chunk is a slice of a document's text that begins at byte offset ``start``.
_CHUNKS_SCHEMA = "doc_id long, text_hash long, start long, home long, text binary"
# Rows with null text are duplicate spans; the rest are chunks for the next round.
_DEDUP_RESULTS_SCHEMA = "doc_id long, text_hash long, start long, end long, text binary"
_CLEANED_SCHEMA = "kept binary, n_bytes long, n_removed long, removed array<struct<start:long, end:long>>"

_MAX_DOC_ID = 2**63 - 1
_COMPARISON_BATCH_BYTES = 2**20


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 100, shard_bytes: int = 2**19
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that has an earlier occurrence.

    An occurrence is earlier if it is in a document with a smaller id or starts at a lower offset in
    the same text, even if the two overlap. Substrings are compared on the input and never span two
    documents. ``kept`` holds the remaining bytes, and ``text`` is replaced by their decoded form,
    with U+FFFD for partially removed characters. ``n_bytes`` and ``n_removed`` count input bytes,
    and ``removed`` lists the maximal removed spans as half-open ranges. ``shard_bytes`` is the
    target size of a suffix array and does not affect the result.

    A null text counts as zero bytes and stays null. Duplicate rows are treated as one document and
    all get the same result. Different texts with the same id are ordered by hash, and rows with a
    null id sort last.
    """
    if not 1 <= min_bytes <= shard_bytes // 4:
        raise ValueError("min_bytes must be from 1 to a quarter of shard_bytes")
    full_text_cols = lit(0).cast("long").alias("start"), col("text").cast("binary")
    chunks = select_keyed_texts(docs).select(*TEXT_KEY, *full_text_cols)
    duplicates = []
    with ScratchSpace(docs.sparkSession, "repeated-bytes") as scratch:
        for round_no in count():
            candidates = _partition_candidate_windows(
                chunks, min_bytes, shard_bytes, round_no, scratch
            )
            results = scratch.store(
                _find_duplicate_spans(candidates, min_bytes, shard_bytes, scratch)
            )
            duplicates.append(results.where(isnull("text")))
            chunks = results.where(isnotnull("text")).drop("end")
            if chunks.isEmpty():
                break
        spans = collect_set(struct("start", "end")).alias("spans")
        duplicates = scratch.keep(
            reduce(DataFrame.union, duplicates).groupBy(*TEXT_KEY).agg(spans)
        )
    joined, match_col = join_on_text_key(docs, duplicates)
    cleaned = with_struct_fields(
        joined,
        make_text_udf(_remove_spans, _CLEANED_SCHEMA)("text", col(match_col)["spans"]),
    )
    text = when(isnotnull("text"), make_valid_utf8(col("kept").cast("string")))
    return cleaned.withColumn("text", text).drop(match_col)


def _partition_candidate_windows(
    chunks: DataFrame,
    window: int,
    shard_bytes: int,
    round_no: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the candidate duplicate windows as smaller chunks with a partition key (``home``)."""
    # Once each window is its own anchor, a partition has at most this many distinct windows. They
    # fill at most a quarter of a shard, so every later round reduces the remaining work.
    segment_windows = shard_bytes // (4 * window)
    partitioner = _AnchorPartitioner(
        window, window if round_no else (window + 1) // 2, segment_windows, round_no
    )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _split_into_chunks(batch, window, segment_windows)
            for batch in limit_batch_bytes(batches)
        )

    chunks = chunks.withColumn("piece_id", xxhash64(*TEXT_KEY, "start", length("text")))
    total_bytes = chunks.agg(F.sum(length("text"))).first()[0] or 0
    estimated_anchors = 2 * total_bytes // (window - partitioner.anchor_bytes + 2)
    runs = count_fingerprint_matches(
        chunks.select("piece_id", "text"), estimated_anchors, partitioner
    )
    routes = collect_list(struct("first", "stop", "home")).alias("routes")
    routes = scratch.store(runs.repartition("piece_id").groupBy("piece_id").agg(routes))
    candidates = chunks.join(
        broadcast_if_small(routes.select("piece_id")), "piece_id", "left_semi"
    )
    return scratch.store(
        candidates.join(routes, "piece_id").mapInArrow(split_batches, _CHUNKS_SCHEMA)
    )


@dataclass(frozen=True)
class _AnchorPartitioner:
    """Assigns the same partition key to all runs of a repeated anchor."""

    window: int
    anchor_bytes: int
    stretch_windows: int
    seed: int
    owner = ("piece_id", "first", "stop")
    finding = (*owner, "home")

    def entries(self, batch: pa.RecordBatch) -> FingerprintRecords:
        runs = compute_anchor_runs(
            batch["text"], self.window, self.anchor_bytes, self.seed
        )
        run_keys = np.stack(
            [batch["piece_id"].to_numpy()[runs.text], runs.first, runs.stop]
        )
        return FingerprintRecords(
            runs.anchor.repeat(1 + runs.recurs),
            run_keys.repeat(1 + runs.recurs, axis=1),
        )

    def against_witnesses(
        self, runs: np.ndarray, representatives: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return np.ones(runs.shape[1], bool), np.vstack(
            [runs, self._stretches(representatives)]
        )

    def within_batch(
        self, records: FingerprintRecords
    ) -> tuple[FingerprintRecords, FingerprintRecords]:
        # The partition key depends on all runs of an anchor, so it cannot be resolved in one batch.
        return records, FingerprintRecords(
            np.empty(0, np.int64), np.empty((len(self.finding), 0), np.int64)
        )

    def across_batches(self, records: FingerprintRecords) -> np.ndarray:
        duplicate_idx, group_ids = arrays.find_duplicates(records.fingerprints)
        runs = records.facts[:, duplicate_idx]
        partition_keys = np.full(len(duplicate_idx), _MAX_DOC_ID)
        np.minimum.at(partition_keys, group_ids, self._stretches(runs))
        return np.vstack([runs, partition_keys[group_ids]])

    def _stretches(self, runs: np.ndarray) -> np.ndarray:
        return runs[0] + runs[1] // self.stretch_windows


def _split_into_chunks(
    batch: pa.RecordBatch, window: int, max_windows: int
) -> pa.RecordBatch:
    """Merge adjacent runs with the same partition key and split them into chunks of whole windows."""
    routes, row = batch["routes"].flatten(), arrays.parent_indices(
        arrays.list_sizes(batch["routes"])
    )
    order = np.lexsort((routes.field("first"), row))
    first, stop, partition_key = (
        routes.field(name).to_numpy()[order] for name in routes.type.names
    )
    gaps_before = np.cumsum(first != np.roll(stop, 1))
    starts, sizes = arrays.find_runs(row, partition_key, gaps_before)
    row, first, stop, partition_key = (
        row[starts],
        first[starts],
        stop[starts + sizes - 1],
        partition_key[starts],
    )

    chunk_counts = -((first - stop) // max_windows)
    row, stop, partition_key = (
        np.repeat(column, chunk_counts) for column in (row, stop, partition_key)
    )
    first = np.repeat(first, chunk_counts) + max_windows * arrays.concat_ranges(
        0, chunk_counts
    )
    end = np.minimum(first + max_windows, stop) + window - 1
    keys = {name: batch[name].take(row) for name in TEXT_KEY}
    start = batch["start"].to_numpy()[row] + first
    text = _slice_texts(batch["text"], row, first, end)
    return pa.record_batch(
        {**keys, "start": start, "home": partition_key, "text": text}
    )


def _slice_texts(
    texts: pa.Array, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    texts, slices = texts.to_pylist(), np.column_stack([rows, starts, ends]).tolist()
    return pa.array([texts[row][start:end] for row, start, end in slices], pa.binary())


def _find_duplicate_spans(
    chunks: DataFrame, window: int, shard_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Shard the chunks, salting skewed partitions, and find duplicates with suffix arrays."""
    partition_sizes = scratch.store(
        chunks.groupBy("home").agg(F.sum(length("text")).alias("home_bytes"))
    )
    total_bytes = partition_sizes.agg(F.sum("home_bytes")).first()[0] or 1
    num_salts = ceil(col("home_bytes") / shard_bytes)
    skewed_partitions = broadcast_if_small(
        partition_sizes.where(num_salts > 1).select("home", num_salts.alias("parts"))
    )
    # Duplicate rows produce identical chunks, so salt by file and row index to spread them out.
    row_location_hash = xxhash64("_metadata.file_name", "_metadata.row_index")
    sharded_chunks = (
        chunks.withColumn("place", row_location_hash)
        .join(skewed_partitions, "home", "left")
        .withColumn("part", xxhash64("home", pmod("place", "parts")))
        .withColumn("shard", pmod("part", lit(math.ceil(total_bytes / shard_bytes))))
        .select(
            "shard",
            "part",
            *TEXT_KEY,
            "start",
            isnotnull("parts").alias("is_split"),
            "text",
        )
    )

    def classify_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("part")
        starts, counts = arrays.find_runs(shard["part"].to_numpy())
        partition_bytes = arrays.segment_sums(
            byte_lengths(shard["text"].combine_chunks()), counts
        )
        groups = arrays.slice_by_weight(partition_bytes, shard_bytes)
        tables = (
            shard.slice(starts[group.start], counts[group].sum()) for group in groups
        )
        return pa.concat_tables(_classify_windows(table, window) for table in tables)

    return sharded_chunks.groupBy("shard").applyInArrow(
        classify_shard, _DEDUP_RESULTS_SCHEMA
    )


def _classify_windows(chunks: pa.Table, window: int) -> pa.Table:
    """Return the spans of duplicate windows, plus the unresolved spans of salted partitions."""
    texts = chunks["text"].combine_chunks()
    window_counts = np.maximum(byte_lengths(texts) - window + 1, 0)
    chunk_idx = arrays.parent_indices(window_counts)
    offset = arrays.concat_ranges(0, window_counts)
    doc_id = chunks["doc_id"]
    chunk_starts = chunks["start"].to_numpy()
    sort_keys = np.column_stack(
        [doc_id.fill_null(_MAX_DOC_ID), doc_id.is_null(), chunks["text_hash"]]
    )
    _, doc_rank = np.unique(sort_keys, axis=0, return_inverse=True)
    position = (doc_rank << 32 | chunk_starts)[chunk_idx] + offset
    group_ids = _kinds_of_windows(texts, chunks["part"].to_numpy(), window)
    earliest = np.full(len(group_ids), _MAX_DOC_ID)
    np.minimum.at(earliest, group_ids, position)
    is_duplicate = position > earliest[group_ids]

    def build_spans(mask: np.ndarray, with_text: bool) -> pa.Table:
        starts, sizes = arrays.find_runs(chunk_idx, mask)
        starts, sizes = starts[mask[starts]], sizes[mask[starts]] + window - 1
        row, first = chunk_idx[starts], offset[starts]
        text = pa.nulls(len(row), pa.binary())
        if with_text:
            text = _slice_texts(texts, row, first, first + sizes)
        keys = {name: chunks[name].take(row) for name in TEXT_KEY}
        start = chunk_starts[row] + first
        return pa.table({**keys, "start": start, "end": start + sizes, "text": text})

    # Duplicate rows have the same window at the same position, so only one copy is carried forward.
    earliest_idx = np.flatnonzero(
        ~is_duplicate & chunks["is_split"].to_numpy()[chunk_idx]
    )
    is_unresolved = np.zeros_like(is_duplicate)
    is_unresolved[
        earliest_idx[np.unique(group_ids[earliest_idx], return_index=True)[1]]
    ] = True
    return pa.concat_tables(
        [build_spans(is_duplicate, False), build_spans(is_unresolved, True)]
    )


def _kinds_of_windows(texts: pa.Array, parts: np.ndarray, window: int) -> np.ndarray:
    """Return a group id for each window of ``texts``, shared by identical windows in a partition.

    One suffix array is built per partition in ``parts``, over its distinct texts only.
    """
    partition_idx = arrays.parent_indices(arrays.find_runs(parts)[1])
    keys = partition_idx << 32 | texts.dictionary_encode().indices.to_numpy()
    _, distinct_idx, inverse_idx = np.unique(
        keys, return_index=True, return_inverse=True
    )
    data, offsets = concat_texts(texts.take(distinct_idx), b"  ")
    data = np.frombuffer(b" " + data[:-1], np.uint8)
    sizes = np.diff(offsets)
    symbols = data + np.uint16(1)
    symbols[offsets[:-1]] = symbols[offsets[1:] - 1] = DELIMITER
    starts = offsets[:-1] + 1
    counts = np.maximum(sizes - 1 - window, 0)

    group_ids = np.full(len(data), -1)
    group_ids[arrays.concat_ranges(starts, counts)] = 0
    suffixes = build_suffix_array(
        symbols, arrays.segment_sums(sizes, np.bincount(partition_idx[distinct_idx]))
    )
    window_starts = suffixes[group_ids[suffixes] == 0]
    group_ids[window_starts] = (
        np.cumsum(_differs_from_previous(data, window_starts, window)) - 1
    )
    return group_ids[arrays.concat_ranges(starts[inverse_idx], counts[inverse_idx])]


def _differs_from_previous(
    data: np.ndarray, starts: np.ndarray, size: int
) -> np.ndarray:
    windows = np.ndarray(max(len(data) - size + 1, 0), f"S{size}", data, strides=(1,))
    differs = np.ones(len(starts), bool)
    batch_size = 1 + _COMPARISON_BATCH_BYTES // size
    for first in range(1, len(starts), batch_size):
        batch = windows[starts[first - 1 : first + batch_size]]
        differs[first : first + batch_size] = batch[1:] != batch[:-1]
    return differs


def _remove_spans(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    # Add a separator byte after each text so that spans never merge across texts.
    (data, text_offsets), spans = concat_texts(texts, b" "), repeats.flatten()
    span_offsets = np.repeat(text_offsets[:-1], arrays.list_sizes(repeats))
    start, end = arrays.merge_spans(
        *(span_offsets + spans.field(f).to_numpy() for f in ("start", "end"))
    )
    keep_mask = np.ones(len(data), bool)
    keep_mask[text_offsets[1:] - 1] = keep_mask[
        arrays.concat_ranges(start, end - start)
    ] = False

    text_idx = text_offsets.searchsorted(start, "right") - 1
    span_counts = np.bincount(text_idx, minlength=len(texts))
    n_bytes = byte_lengths(texts)
    n_removed = arrays.segment_sums(end - start, span_counts)
    remaining_bytes = np.frombuffer(data, np.uint8)[keep_mask]
    return arrays.make_struct_array(
        kept=split_bytes(remaining_bytes, arrays.sizes_to_offsets(n_bytes - n_removed)),
        n_bytes=n_bytes,
        n_removed=n_removed,
        removed=arrays.make_struct_list_array(
            span_counts,
            start=start - text_offsets[text_idx],
            end=end - text_offsets[text_idx],
        ),
    )
