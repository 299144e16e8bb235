"""Remove passages that already occur in an earlier document, using suffix automata.

Reference text is partitioned into shards of bounded size, with one suffix automaton per shard.
Documents are streamed through the automata to compute matching statistics, and every maximal match
of at least ``min_words`` words is removed.

Matching every document against every shard would be quadratic in the corpus size. Instead, texts
are split into overlapping chunks, and a candidate generation pass over window fingerprints selects
the chunks to index and the shards to query for each chunk. The automata verify candidates by
comparing the actual words, so a 64-bit fingerprint collision cannot cause a word to be removed.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    floor,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from formbook.llm import arrays
from formbook.llm.fingerprints import count_fingerprint_matches
from formbook.llm.frames import (
    TEXT_KEY,
    KeySalter,
    join_on_text_key,
    select_keyed_texts,
    make_text_udf,
    with_struct_fields,
)
from formbook.llm.parcels import FingerprintRecords
from formbook.llm.suffix_automaton import SuffixAutomaton
from formbook.llm.words import TokenizedBatch, split_bytes, limit_batch_bytes
from formbook.sources.storage import ScratchSpace

_BYTES_PER_WORD = 6
_WINDOWS_PER_CHUNK = 256
_NEIGHBOURS_PER_SHARD = 16
_STREAMED_PIECES_PER_TASK = 2048

# Each fingerprint carries only one byte of the text hash to distinguish rows with the same id.
# Rows that collide on that byte get the same routes, which can only add comparisons.
_VARIANTS = 256
_CHUNK_KEY = ("doc_id", "variant", "piece")
_SOURCE_CHUNK_KEY = tuple(f"source_{name}" for name in _CHUNK_KEY)
_CHUNKS_SCHEMA = "doc_id long, text_hash long, piece long, shard long, is_reference boolean, text binary"
_MATCHES_SCHEMA = "doc_id long, text_hash long, start long, end long"
_CLEANED_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start:long, end:long>>"


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 13,
    shard_words: int = 100_000,
    broadcast_bytes: int = 2**22,
) -> DataFrame:
    """Remove every run of at least ``min_words`` words that occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization, always on the input
    texts. ``text`` is replaced by the remaining text, with its original spacing. ``n_words`` and
    ``n_removed`` count input words, and ``removed`` lists the maximal removed spans as half-open
    ranges of word indices.

    ``shard_words`` is the target size of one automaton. Automata are broadcast if the reference
    text totals at most ``broadcast_bytes``; they take about ten times the size of that text.
    Otherwise, each shard is sent only to the tasks that query it. Neither setting affects the
    result.

    Duplicates within a single text are kept, and rows with the same ``doc_id`` are not deduplicated
    against each other. Rows with a null id are excluded from matching. A null text stays null.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    texts = select_keyed_texts(docs).where(col("doc_id").isNotNull())
    texts = texts.withColumn("variant", pmod("text_hash", lit(_VARIANTS)))
    with ScratchSpace(docs.sparkSession, "repeated-passages") as scratch:
        candidates = scratch.store(_find_candidate_pairs(texts, min_words))
        chunks = scratch.store(
            _extract_chunks(texts, _routes(candidates, shard_words), min_words)
        )
        reference_chunks = chunks.where(col("is_reference"))
        query_chunks = chunks.where(~col("is_reference"))
        if _total_text_bytes(reference_chunks) <= broadcast_bytes:
            matches = _match_broadcast(reference_chunks, query_chunks, min_words)
        else:
            matches = _match_by_shard(
                reference_chunks, query_chunks, min_words, scratch
            )
        spans = collect_set(struct("start", "end")).alias("spans")
        matches = scratch.keep(matches.groupBy(*TEXT_KEY).agg(spans))
    joined, match_col = join_on_text_key(docs, matches)
    cleaned = make_text_udf(_remove_matched_words, _CLEANED_SCHEMA)(
        "text", col(match_col)["spans"]
    )
    return with_struct_fields(joined, cleaned).drop(match_col)


def _total_text_bytes(rows: DataFrame) -> int:
    return rows.agg(F.sum(octet_length("text"))).first()[0] or 0


def _find_candidate_pairs(texts: DataFrame, min_words: int) -> DataFrame:
    """Return (chunk, earlier source chunk) pairs that together cover every duplicate window."""
    return count_fingerprint_matches(
        texts,
        _total_text_bytes(texts) // _BYTES_PER_WORD,
        _EarlierSourceMatcher(min_words),
    )


@dataclass(frozen=True)
class _EarlierSourceMatcher:
    """Matches each window of a chunk to a chunk of an earlier document with the same fingerprint."""

    min_words: int
    owner = _CHUNK_KEY
    finding = _CHUNK_KEY + _SOURCE_CHUNK_KEY

    def entries(self, batch: pa.RecordBatch) -> FingerprintRecords:
        fingerprints, counts = TokenizedBatch(batch["text"]).ngrams(self.min_words)
        keys = [
            np.repeat(batch[name].to_numpy(), counts) for name in ("doc_id", "variant")
        ]
        return FingerprintRecords(
            fingerprints,
            np.stack([*keys, arrays.concat_ranges(0, counts) // _WINDOWS_PER_CHUNK]),
        )

    def against_witnesses(
        self, chunk_keys: np.ndarray, representatives: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_later = chunk_keys[0] > representatives[0]
        return is_later, np.vstack([chunk_keys, representatives]).compress(
            is_later, axis=1
        )

    def within_batch(
        self, records: FingerprintRecords
    ) -> tuple[FingerprintRecords, FingerprintRecords]:
        return _pair_with_sources(*records)

    def across_batches(self, records: FingerprintRecords) -> np.ndarray:
        return _pair_with_sources(*records)[1].facts


def _pair_with_sources(
    fingerprints: np.ndarray, chunk_keys: np.ndarray
) -> tuple[FingerprintRecords, FingerprintRecords]:
    """Split windows into unmatched and matched, by whether an earlier input document has them.

    Unmatched windows are deduplicated per chunk. Each matched window carries the key of its own
    chunk and the key of the earliest chunk that contains it.
    """
    duplicate_idx, group_ids = arrays.find_duplicates(fingerprints)
    order = np.lexsort((*chunk_keys[::-1, duplicate_idx], group_ids))
    duplicate_idx = duplicate_idx[order]
    group_ids = group_ids[order]
    starts, sizes = arrays.find_runs(group_ids)
    earliest_idx = np.repeat(duplicate_idx[starts], sizes)
    has_source = chunk_keys[0, duplicate_idx] > chunk_keys[0, earliest_idx]
    first_in_chunk, _ = arrays.find_runs(group_ids, *chunk_keys[:, duplicate_idx])
    keep_unmatched = np.ones(len(fingerprints), bool)
    keep_unmatched[duplicate_idx[has_source]] = keep_unmatched[
        np.delete(duplicate_idx, first_in_chunk)
    ] = False

    # Restore text order so that the windows of a passage form one run of identical chunk pairs.
    text_order = np.flatnonzero(has_source)[np.argsort(duplicate_idx[has_source])]
    matched_idx = duplicate_idx[text_order]
    source_idx = earliest_idx[text_order]
    return (
        FingerprintRecords(
            fingerprints[keep_unmatched], chunk_keys.compress(keep_unmatched, axis=1)
        ),
        FingerprintRecords(
            fingerprints[matched_idx],
            np.vstack([chunk_keys[:, matched_idx], chunk_keys[:, source_idx]]),
        ),
    )


def _routes(candidates: DataFrame, shard_words: int) -> DataFrame:
    """Return the shard assignments of each text's reference chunks and query chunks."""
    reference_words = (
        candidates.select(*_SOURCE_CHUNK_KEY).distinct().count() * _WINDOWS_PER_CHUNK
    )
    num_shards = max(1, math.ceil(reference_words / shard_words))
    chunk_group = floor(col("source_piece") / _NEIGHBOURS_PER_SHARD)
    shard = pmod(
        xxhash64("source_doc_id", "source_variant", chunk_group), lit(num_shards)
    )
    query_routes = candidates.select(
        *_CHUNK_KEY, shard.alias("shard"), lit(False).alias("is_reference")
    )
    all_routes = query_routes.union(
        candidates.select(*_SOURCE_CHUNK_KEY, shard, lit(True))
    )
    route = struct("piece", "shard", "is_reference")
    return all_routes.groupBy("doc_id", "variant").agg(
        collect_set(route).alias("routes")
    )


def _extract_chunks(texts: DataFrame, routes: DataFrame, min_words: int) -> DataFrame:
    """Return one row per route with the chunk's text, including all of its last window."""

    def slice_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches):
            run_starts, _ = arrays.find_runs(
                *(batch[name].to_numpy() for name in TEXT_KEY)
            )
            batch = batch.take(run_starts)
            words, flat_routes = (
                TokenizedBatch(batch["text"]),
                batch["routes"].flatten(),
            )
            text_idx = arrays.parent_indices(arrays.list_sizes(batch["routes"]))
            first = (
                words.offsets[text_idx]
                + flat_routes.field("piece").to_numpy() * _WINDOWS_PER_CHUNK
            )
            stop = np.minimum(
                first + _WINDOWS_PER_CHUNK + min_words - 1, words.offsets[text_idx + 1]
            )
            in_bounds = first < stop
            text_idx, flat_routes = text_idx[in_bounds], flat_routes.filter(in_bounds)
            byte_ranges = zip(
                words.starts[first[in_bounds]],
                words.ends[stop[in_bounds] - 1],
                strict=True,
            )
            chunk_texts = pa.array(
                [words.data[start:end] for start, end in byte_ranges], pa.binary()
            )
            keys = {name: batch[name].take(text_idx) for name in TEXT_KEY}
            route_columns = {
                name: flat_routes.field(name) for name in flat_routes.type.names
            }
            yield pa.record_batch({**keys, **route_columns, "text": chunk_texts})

    return texts.join(routes, ["doc_id", "variant"]).mapInArrow(
        slice_chunks, _CHUNKS_SCHEMA
    )


def _match_broadcast(
    reference_chunks: DataFrame, query_chunks: DataFrame, min_words: int
) -> DataFrame:
    """Build the automata on executors and broadcast them to avoid shuffling the query chunks."""

    def build_shard_automaton(key: tuple, chunks: pa.Table) -> pa.Table:
        automaton = pickle.dumps(tuple(_build_automaton(chunks)))
        return pa.table({"shard": [key[0].as_py()], "automaton": [automaton]})

    automaton_rows = (
        reference_chunks.groupBy("shard")
        .applyInArrow(build_shard_automaton, "shard long, automaton binary")
        .collect()
    )
    sc = reference_chunks.sparkSession.sparkContext
    automata = sc.broadcast(
        {shard: pickle.loads(automaton) for shard, automaton in automaton_rows}
    )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches):
            for shard in batch["shard"].unique():
                automaton = SuffixAutomaton(*automata.value[shard.as_py()])
                chunks = pa.table(batch.filter(pc.equal(batch["shard"], shard)))
                yield from _find_maximal_matches(
                    automaton, chunks, min_words
                ).to_batches()

    return query_chunks.mapInArrow(match_batches, _MATCHES_SCHEMA)


def _match_by_shard(
    reference_chunks: DataFrame,
    query_chunks: DataFrame,
    min_words: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Salt each shard's query chunks across tasks and replicate its reference chunks to each one."""

    def match_group(chunks: pa.Table) -> pa.Table:
        automaton = _build_automaton(chunks.filter(chunks["is_reference"]))
        queries = chunks.filter(pc.invert(chunks["is_reference"]))
        return _find_maximal_matches(automaton, queries, min_words)

    salter = KeySalter(
        query_chunks, "shard", lit(1), _STREAMED_PIECES_PER_TASK, scratch
    )
    salted_chunks = salter.deal([*TEXT_KEY, "piece"], "task").unionByName(
        salter.copy(reference_chunks, "task")
    )
    return salted_chunks.groupBy("task").applyInArrow(match_group, _MATCHES_SCHEMA)


def _build_automaton(chunks: pa.Table) -> SuffixAutomaton:
    return SuffixAutomaton.of(
        chunks["text"].combine_chunks(), chunks["doc_id"].to_numpy()
    )


def _find_maximal_matches(
    automaton: SuffixAutomaton, chunks: pa.Table, min_words: int
) -> pa.Table:
    """Return the matches of at least ``min_words`` words that the next word does not extend."""
    words = TokenizedBatch(chunks["text"].combine_chunks())
    match_lengths = automaton.matching_statistics(words, chunks["doc_id"].to_numpy())
    last_word = np.flatnonzero(
        (match_lengths >= min_words) & (np.diff(match_lengths, append=0) <= 0)
    )
    chunk_idx = np.searchsorted(words.offsets, last_word, "right") - 1
    end = (
        chunks["piece"].to_numpy()[chunk_idx] * _WINDOWS_PER_CHUNK
        + last_word
        + 1
        - words.offsets[chunk_idx]
    )
    keys = {name: chunks[name].take(chunk_idx) for name in TEXT_KEY}
    return pa.table({**keys, "start": end - match_lengths[last_word], "end": end})


def _remove_matched_words(texts: pa.Array, matches: pa.Array) -> pa.Array:
    """Remove the matched words along with their trailing whitespace."""
    words = TokenizedBatch(texts)
    spans = matches.flatten()
    # Leave a gap in the word indices after each text so that spans never merge across texts.
    padded_offsets = words.offsets + np.arange(len(texts) + 1)
    span_offsets = np.repeat(padded_offsets[:-1], arrays.list_sizes(matches))
    start, end = arrays.merge_spans(
        *(span_offsets + spans.field(f).to_numpy() for f in ("start", "end"))
    )
    text_idx = np.searchsorted(padded_offsets, start, "right") - 1
    start = start - padded_offsets[text_idx]
    end = end - padded_offsets[text_idx]

    text_ends = words.text_offsets[1:] - 1
    next_word_starts = np.append(words.starts, len(words.data))[
        words.offsets[text_idx] + end
    ]
    removed_starts = words.starts[words.offsets[text_idx] + start]
    removed_sizes = np.minimum(next_word_starts, text_ends[text_idx]) - removed_starts
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[text_ends] = keep_mask[
        arrays.concat_ranges(removed_starts, removed_sizes)
    ] = False
    span_counts = np.bincount(text_idx, minlength=len(texts))
    cleaned_sizes = (
        text_ends
        - words.text_offsets[:-1]
        - arrays.segment_sums(removed_sizes, span_counts)
    )
    cleaned_texts = split_bytes(
        np.frombuffer(words.data, np.uint8)[keep_mask],
        arrays.sizes_to_offsets(cleaned_sizes),
    )
    return arrays.make_struct_array(
        text=pc.if_else(texts.is_valid(), cleaned_texts.view(pa.large_string()), None),
        n_words=words.counts,
        n_removed=arrays.segment_sums(end - start, span_counts),
        removed=arrays.make_struct_list_array(span_counts, start=start, end=end),
    )
