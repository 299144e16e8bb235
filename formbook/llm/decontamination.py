"""Detection of benchmark contamination in a training corpus, using a positional index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    greatest,
    isnotnull,
    lit,
    octet_length,
    sort_array,
    struct,
)

from formbook.llm import arrays
from formbook.llm.frames import TEXT_KEY, join_on_text_key
from formbook.llm.positional_index import (
    Phrases,
    Segment,
    get_indexed_documents,
    write_index,
)
from formbook.llm.window_routes import route_windows
from formbook.llm.words import BATCH_BYTES, byte_lengths
from formbook.sources.storage import ScratchSpace, new_folder_path

BROADCAST_THRESHOLD_BYTES = 4 * 2**20


def find_benchmark_matches(
    index: DataFrame,
    benchmark: DataFrame,
    window_size: int = 13,
    slop: int = 0,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Find where any ``window_size`` consecutive words of a benchmark ``text`` occur in the corpus.

    Shorter items are matched in full, and items with no words are skipped. ``slop`` is the maximum
    number of extra words allowed between a window's words. Overlapping or adjacent matches of the
    same item are merged, so each row is a maximal span: ``doc_id``, ``text_hash``, ``item_id``, and
    the half-open range of word positions from ``start`` to ``end``.

    A benchmark of at most ``broadcast_bytes`` is broadcast. Any larger one stays on the executors,
    and its windows are routed to the segments that contain their rarest terms. Both strategies read
    the postings once and return the same result.
    """
    if window_size < 1 or slop < 0:
        raise ValueError("window must be at least 1 and slop at least 0")
    items = benchmark.select("item_id", "text")
    content = concat_ws("", col("item_id").cast("string"), "text")
    size_bytes = items.agg(F.sum(1 + octet_length(content))).first()[0] or 0
    with ScratchSpace(index.sparkSession, "benchmark-passages") as scratch:
        if size_bytes <= broadcast_bytes:
            return scratch.keep(_search_broadcast(index, items, window_size, slop))
        routed = route_windows(index, items, window_size, scratch)
        return scratch.keep(_search_by_shard(index, routed, window_size, slop))


def build_contamination_report(
    index: DataFrame, matches: DataFrame, threshold_pct: int = 5
) -> DataFrame:
    """Report for each indexed row its ``n_words``, ``n_hit`` (words covered by ``matches``), the
    sorted ``item_ids`` that matched, and ``contaminated``, which is true if ``n_hit`` is positive
    and at least ``threshold_pct`` percent of ``n_words``.

    Items with a null ID count towards ``n_hit`` but are omitted from ``item_ids``.
    """

    def accumulate_coverage(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["end"])
        word_count = acc["words"] + end - greatest(acc["end"], span["start"])
        return struct(word_count.alias("words"), end.alias("end"))

    zero = lit(0).cast("long")
    spans = sort_array(collect_set(struct("start", "end")))
    covered_words = aggregate(
        spans, struct(zero.alias("words"), zero.alias("end")), accumulate_coverage
    )["words"]
    join_key = struct(*TEXT_KEY).alias("key")
    hits = matches.groupBy(join_key).agg(
        covered_words.alias("n_hit"), collect_set("item_id").alias("ids")
    )
    n_hit = coalesce("n_hit", zero)
    return (
        get_indexed_documents(index)
        .select("*", join_key)
        .join(hits, "key", "left")
        .select(
            *TEXT_KEY,
            "n_words",
            n_hit.alias("n_hit"),
            sort_array(coalesce("ids", array())).alias("item_ids"),
            ((n_hit > 0) & (100 * n_hit >= threshold_pct * col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def check_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 13,
    slop: int = 0,
    threshold_pct: int = 5,
) -> DataFrame:
    """Index ``docs`` in the shared folder and return the ``build_contamination_report`` result."""
    index = write_index(docs, new_folder_path(docs.sparkSession, "positional-index"))
    return build_contamination_report(
        index,
        find_benchmark_matches(index, benchmark, window_size, slop),
        threshold_pct,
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 13,
    slop: int = 0,
    threshold_pct: int = 5,
) -> DataFrame:
    """Return the uncontaminated rows of ``docs`` unchanged. The temporary index is deleted."""
    with ScratchSpace(docs.sparkSession, "contaminated") as scratch:
        index = write_index(docs, scratch.new_path())
        report = build_contamination_report(
            index,
            find_benchmark_matches(index, benchmark, window_size, slop),
            threshold_pct,
        )
        flagged = report.where(col("contaminated"))
        contaminated_keys = scratch.keep(flagged.select(*TEXT_KEY).distinct())
    clean_docs, _ = join_on_text_key(docs, contaminated_keys, "left_anti")
    return clean_docs


def _search_broadcast(
    index: DataFrame, items: DataFrame, window_size: int, slop: int
) -> DataFrame:
    ids, texts = (column.combine_chunks() for column in items.toArrow().columns)
    broadcast_queries = index.sparkSession.sparkContext.broadcast(
        (ids, *Phrases.windows_of(texts, window_size))
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, *phrase_fields = broadcast_queries.value
        for batch in batches:
            for segment in _iter_segments(batch, slop):
                yield _find_match_spans(segment, Phrases(*phrase_fields), item_ids)

    return index.mapInArrow(search_partition, _span_schema(items))


def _search_by_shard(
    index: DataFrame, routed: DataFrame, window_size: int, slop: int
) -> DataFrame:
    """Load the segments of each shard (``shelf``), then search them for the passages routed to it."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, segments = None, []
        for batch in batches:
            shards = np.array(batch["shelf"])
            is_item = np.array(batch["passages"].is_valid())
            for start, size in zip(*arrays.find_runs(shards, is_item), strict=True):
                if shards[start] != current_shard:
                    current_shard, segments = shards[start], []
                if not is_item[start]:
                    segments += _iter_segments(batch.slice(start, size), slop)
                    continue
                for phrases, item_ids in _iter_query_windows(
                    batch.slice(start, size), window_size
                ):
                    yield from (
                        _find_match_spans(segment, phrases, item_ids)
                        for segment in segments
                    )

    return (
        index.unionByName(routed, allowMissingColumns=True)
        .repartition("shelf")
        .sortWithinPartitions("shelf", isnotnull("passages"))
        .mapInArrow(search_partition, _span_schema(routed))
    )


def _iter_segments(batch: pa.RecordBatch, slop: int) -> Iterator[Segment]:
    return (Segment(batch.slice(i, 1), slop) for i in range(len(batch)))


def _iter_query_windows(
    items: pa.RecordBatch, window_size: int
) -> Iterator[tuple[Phrases, pa.Array]]:
    """Yield the ``passages`` windows and item IDs for each size-limited chunk of ``items``."""
    passage_counts = arrays.list_sizes(items["passages"])
    item_bytes = arrays.segment_sums(
        byte_lengths(items["passages"].flatten()), passage_counts
    )
    for chunk in arrays.slice_by_weight(item_bytes, BATCH_BYTES):
        phrases = Phrases.windows_of(items["passages"][chunk].flatten(), window_size)
        item_idx = arrays.parent_indices(passage_counts[chunk])[phrases.sources]
        yield phrases._replace(sources=item_idx), items["item_id"][chunk]


def _span_schema(items: DataFrame) -> str:
    id_type = items.schema["item_id"].dataType.simpleString()
    return f"doc_id long, text_hash long, item_id {id_type}, start long, end long"


def _find_match_spans(
    segment: Segment, phrases: Phrases, item_ids: pa.Array
) -> pa.RecordBatch:
    """Find matches and merge them per item by packing the item index into a position's high bits."""
    starts = ends = np.empty(0, np.int64)
    for phrase_idx, start, end in segment.find(phrases):
        item = phrases.sources[phrase_idx] << 32
        starts = np.append(starts, item | start)
        ends = np.append(ends, item | end)
        starts, ends = arrays.merge_spans(starts, ends)
    item, start = np.divmod(starts, 2**32)
    doc_idx = np.searchsorted(segment.origins, start, "right") - 1
    start -= segment.origins[doc_idx]
    key_columns = {
        name: segment.documents.field(name).take(doc_idx) for name in TEXT_KEY
    }
    span_columns = {"start": start, "end": start + ends - starts}
    return pa.record_batch(
        {**key_columns, "item_id": item_ids.take(item), **span_columns}
    )
