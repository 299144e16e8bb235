"""Route word windows from a large table of test texts to the index shards that may contain them.

With or without slop, a window can only match where its rarest term occurs. Each window is therefore
joined to the shards (``shelf`` column) that contain that term, which requires the segments' terms
but not their postings. Overlapping windows routed to the same shard are merged into one passage, so
no shard receives the same word occurrence twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    inline,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from formbook.llm import arrays
from formbook.llm.frames import broadcast_if_small, make_text_udf
from formbook.llm.words import (
    ALPHANUMERIC_LOWER_RULE,
    TokenizedBatch,
    limit_batch_bytes,
)
from formbook.sources.storage import ScratchSpace

_WORDS_SCHEMA = "item_no long, position long, opens_window boolean, term binary"


def route_windows(
    index: DataFrame, items: DataFrame, window_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Return ``shelf``, ``item_id`` and ``passages`` for each row of ``items`` and candidate shard."""
    items = scratch.store(items.withColumn("item_no", monotonically_increasing_id()))
    words = scratch.store(_hash_words(items, window_size))
    shard_term_counts = scratch.store(
        _count_terms_by_shard(index, scratch.store(words.select("term").distinct()))
    )
    term_totals = shard_term_counts.groupBy("term").agg(F.sum("count").alias("total"))

    window_spec = (
        Window.partitionBy("item_no")
        .orderBy("position")
        .rowsBetween(0, window_size - 1)
    )
    start_range = struct(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    routes = (
        words.join(term_totals, "term", "left")
        .fillna(0, "total")
        .withColumn(
            "rarest", F.min(struct("total", "position", "term")).over(window_spec)
        )
        .where(col("opens_window") & (col("rarest.total") > 0))
        .groupBy("item_no", "rarest.position", col("rarest.term").alias("term"))
        .agg(start_range.alias("windows"))
        .join(shard_term_counts, "term")
        .groupBy("item_no", "shelf")
        .agg(collect_list("windows").alias("windows"))
    )
    passages_udf = make_text_udf(
        lambda texts, windows: _extract_passages(texts, windows, window_size),
        "array<binary>",
    )
    passages = passages_udf("text", "windows").alias("passages")
    return routes.join(items, "item_no").select("shelf", "item_id", passages)


def _hash_words(items: DataFrame, window_size: int) -> DataFrame:
    """Explode items into hashed words. A hash collision can only route a window to extra shards."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches):
            words = TokenizedBatch(batch["text"], ALPHANUMERIC_LOWER_RULE)
            item_indices = arrays.parent_indices(words.counts)
            positions = arrays.concat_ranges(0, words.counts)
            is_window_start = (positions == 0) | (
                positions + window_size <= words.counts[item_indices]
            )
            columns = (
                batch["item_no"].take(item_indices),
                positions,
                is_window_start,
                words.values().cast(pa.binary()),
            )
            yield pa.record_batch(
                list(columns), ["item_no", "position", "opens_window", "term"]
            )

    words = items.select("item_no", "text").mapInArrow(tokenize, _WORDS_SCHEMA)
    return words.withColumn("term", xxhash64("term"))


def _count_terms_by_shard(index: DataFrame, terms: DataFrame) -> DataFrame:
    """Count the occurrences of each of ``terms`` per shard, omitting shards that lack the term."""
    return (
        index.select("shelf", inline(arrays_zip("terms", "counts")))
        .withColumn("term", xxhash64("terms"))
        .join(broadcast_if_small(terms), "term", "left_semi")
        .groupBy("term", "shelf")
        .agg(F.sum("counts").alias("count"))
    )


def _extract_passages(texts: pa.Array, windows: pa.Array, window_size: int) -> pa.Array:
    """Return the passages of each text covered by its ``windows``, merging overlapping spans."""
    words = TokenizedBatch(texts, ALPHANUMERIC_LOWER_RULE)
    flat_windows = windows.flatten()
    text_indices = arrays.parent_indices(arrays.list_sizes(windows))
    first, last = (flat_windows.field(name).to_numpy() for name in ("first", "last"))
    end = np.minimum(last + window_size, words.counts[text_indices])
    first, end = arrays.merge_spans(
        text_indices << 32 | first, text_indices << 32 | end
    )
    shift = words.offsets[first >> 32] - (first >> 32 << 32)
    byte_ranges = zip(
        words.starts[first + shift], words.ends[end + shift - 1], strict=True
    )
    passages = pa.array(
        [words.data[start:stop] for start, stop in byte_ranges], pa.binary()
    )
    passage_counts = np.bincount(first >> 32, minlength=len(texts))
    return pa.ListArray.from_arrays(arrays.sizes_to_offsets(passage_counts), passages)
