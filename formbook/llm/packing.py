"""Build training batches that minimize padding for a given number of length buckets."""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from formbook.llm import arrays
from formbook.llm.frames import TEXT_KEY, select_keyed_texts
from formbook.llm.tokenizing import Encoding
from formbook.llm.words import split_bytes, concat_texts, limit_batch_bytes
from formbook.sources.storage import ScratchSpace

_SEQUENCES_SCHEMA = (
    "doc_id long, text_hash long, piece long, n_tokens long, packed_ids binary"
)


def pack_into_batches(
    docs: DataFrame,
    encoding: Encoding,
    max_length: int = 2048,
    buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Tokenize ``docs`` and assign each sequence to a batch of similar-length sequences.

    Documents longer than ``max_length`` tokens are split into pieces rather than truncated. Each
    output row has ``doc_id``, ``piece``, ``n_tokens``, ``bucket``, the bucket's ``padded_length``,
    ``batch_id`` and ``slot`` (both consecutive from 0), and ``packed_ids``: the token ids as
    little-endian integers of the encoding's ``id_type``. Every batch except the last in a bucket
    holds as many padded sequences as fit into ``token_budget``.

    The order within a bucket is random and depends only on ``seed`` and the input rows. A null or
    empty text is encoded as just the end-of-text token. Duplicate rows and rows with a null id are
    packed like any other.
    """
    if buckets < 1 or not 1 <= max_length <= token_budget:
        raise ValueError(
            "Need at least one bucket, and 1 <= max_length <= token_budget"
        )
    with ScratchSpace(docs.sparkSession, "sequences") as scratch:
        sequences = scratch.keep(_encode_sequences(docs, encoding, max_length))
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    limits = optimal_bucket_limits(histogram, buckets) or [max_length]

    bucket_sizes = np.zeros(len(limits), np.int64)
    np.add.at(
        bucket_sizes, np.searchsorted(limits, list(histogram)), list(histogram.values())
    )
    capacities = token_budget // np.array(limits)
    batch_offsets = arrays.sizes_to_offsets(-(-bucket_sizes // capacities))

    def lookup_by_bucket(values: np.ndarray) -> Column:
        return lit(values.tolist())[col("bucket")]

    bucket = size(F.filter(lit(limits), lambda limit: limit < col("n_tokens")))
    ranked = _with_random_rank(
        sequences.withColumn("bucket", bucket), int(bucket_sizes.sum()), seed
    )
    batch_in_bucket = call_function("div", col("rank"), col("capacity"))
    return ranked.withColumn("capacity", lookup_by_bucket(capacities)).select(
        "doc_id",
        "piece",
        "n_tokens",
        "bucket",
        lookup_by_bucket(np.array(limits)).alias("padded_length"),
        (lookup_by_bucket(batch_offsets) + batch_in_bucket).alias("batch_id"),
        (col("rank") % col("capacity")).cast("int").alias("slot"),
        "packed_ids",
    )


def with_input_ids(packed: DataFrame) -> DataFrame:
    """Replace the binary ``packed_ids`` column with the decoded ``input_ids`` array."""

    def unpack(sequences: pa.Array, counts: pa.Array) -> pa.Array:
        data = concat_texts(sequences)[0]
        offsets = arrays.sizes_to_offsets(counts.to_numpy())
        ids = np.frombuffer(data, f"<u{len(data) // offsets[-1]}")
        return pa.ListArray.from_arrays(offsets, ids.astype(np.int32))

    ids = arrow_udf(unpack, "array<int>")("packed_ids", "n_tokens")
    return packed.withColumn("input_ids", ids).drop("packed_ids")


def build_padded_batches(packed: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per batch: ``doc_ids``, ``lengths`` and padded ``input_ids`` in slot order."""

    def pad_sequence(sequence: Column) -> Column:
        pad_count = (col("padded_length") - sequence["n_tokens"]).cast("int")
        return concat(sequence["input_ids"], array_repeat(lit(pad_id), pad_count))

    rows = sort_array(collect_list(struct("slot", "doc_id", "n_tokens", "input_ids")))
    return (
        with_input_ids(packed)
        .groupBy("batch_id", "bucket", "padded_length")
        .agg(rows.alias("rows"))
        .withColumns({"doc_ids": col("rows.doc_id"), "lengths": col("rows.n_tokens")})
        .withColumn("input_ids", transform("rows", pad_sequence))
        .drop("rows")
    )


def optimal_bucket_limits(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most ``buckets`` ascending length limits that minimize total padding.

    Each sequence is padded to the smallest limit that fits it. ``histogram`` maps each length to
    its number of sequences.
    """
    lengths = np.array(sorted(histogram), np.int64)
    cum_counts = arrays.sizes_to_offsets(
        np.array([histogram[length] for length in lengths], np.int64)
    )
    # cost[j] is the minimum padded size of the j shortest lengths, initially with a single bucket.
    cost = np.append(0, lengths) * cum_counts
    split_table = []
    for _ in range(min(buckets, len(lengths)) - 1):
        cost, splits = _compute_next_dp_row(cost, lengths, cum_counts)
        split_table.append(splits)
    ends = [len(lengths)]
    for splits in reversed(split_table):
        ends.append(splits[ends[-1]])
    return sorted(int(lengths[end - 1]) for end in ends if end)


def _compute_next_dp_row(
    cost: np.ndarray, lengths: np.ndarray, cum_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the next row of the DP table and the start of the last bucket for each entry.

    The optimal split point is non-decreasing in the end index, so divide and conquer finds all of
    them in O(n log n).
    """
    next_cost = np.zeros_like(cost)
    splits = np.zeros_like(cost)
    stack = [(1, len(lengths), 0, len(lengths) - 1)]
    while stack:
        first, last, low, high = stack.pop()
        if first <= last:
            end = (first + last) // 2
            starts = slice(low, min(high, end - 1) + 1)
            split_costs = cost[starts] + lengths[end - 1] * (
                cum_counts[end] - cum_counts[starts]
            )
            next_cost[end], splits[end] = split_costs.min(), low + split_costs.argmin()
            stack += [
                (first, end - 1, low, splits[end]),
                (end + 1, last, splits[end], high),
            ]
    return next_cost, splits


def _encode_sequences(
    docs: DataFrame, encoding: Encoding, max_length: int
) -> DataFrame:
    """Tokenize ``docs`` into sequences of at most ``max_length`` tokens.

    Token ids are stored and shuffled as bytes, which is several times cheaper than an array.
    """

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, counts = encoding.encode(batch["text"])
        piece_counts = -(-counts // max_length)
        text_indices = arrays.parent_indices(piece_counts)
        piece = arrays.concat_ranges(0, piece_counts)
        sizes = np.minimum(counts[text_indices] - piece * max_length, max_length)
        packed = split_bytes(ids, arrays.sizes_to_offsets(sizes) * ids.itemsize).cast(
            pa.binary()
        )
        keys = {name: batch[name].take(text_indices) for name in TEXT_KEY}
        return pa.record_batch(
            {**keys, "piece": piece, "n_tokens": sizes, "packed_ids": packed}
        )

    return select_keyed_texts(docs).mapInArrow(
        lambda batches: map(encode, limit_batch_bytes(batches)), _SEQUENCES_SCHEMA
    )


def _with_random_rank(sequences: DataFrame, row_count: int, seed: int) -> DataFrame:
    """Add a random, zero-based ``rank`` within each bucket.

    Rows are salted into cells and numbered per cell, then offset by the sizes of earlier cells.
    """
    row_hash = xxhash64(lit(seed), *TEXT_KEY, "piece")
    salted = sequences.withColumn(
        "cell", pmod(row_hash, lit(math.isqrt(row_count) + 1))
    )
    running_count = F.sum("count").over(Window.partitionBy("bucket").orderBy("cell"))
    cells = salted.groupBy("bucket", "cell").count()
    cells = cells.withColumn("before", running_count - col("count"))
    rank_in_cell = row_number().over(
        Window.partitionBy("bucket", "cell").orderBy(row_hash, *TEXT_KEY)
    )
    return salted.join(cells, ["bucket", "cell"]).withColumn(
        "rank", col("before") + rank_in_cell - 1
    )
