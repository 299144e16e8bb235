"""A persistent positional inverted index of a corpus, for phrase and proximity search.

The index is partitioned by document, as in search engines: every few megabytes of text become a
*segment* with its own terms and postings. Building it therefore needs no shuffle, and the most
frequent term's posting list is spread over all tasks. A segment is one Parquet row:

- ``documents``: the ``doc_id``, ``text_hash`` and ``n_words`` of its texts, in concatenation order;
- ``terms`` and ``counts``: its distinct words and their frequencies;
- ``postings``: each term's ascending positions, concatenated and delta-encoded as 32-bit integers.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, inline, xxhash64

from formbook.llm import arrays
from formbook.llm.frames import TEXT_KEY, select_keyed_texts
from formbook.llm.words import (
    ALPHANUMERIC_LOWER_RULE,
    TokenizedBatch,
    limit_batch_bytes,
)

_SEGMENTS_SCHEMA = """
    documents array<struct<doc_id: long, text_hash: long, n_words: long>>,
    terms array<binary>, counts array<int>, postings binary"""

# Each row is several megabytes, so check the row group size starting from the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}
_CANDIDATE_BATCH_SIZE = 2**18
_SEGMENTS_PER_SHARD = 8


def write_index(docs: DataFrame, path: str) -> DataFrame:
    """Index every row of ``docs`` in a new table at ``path``, and return its segments."""

    def build_segment(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = TokenizedBatch(batch["text"], ALPHANUMERIC_LOWER_RULE)
        terms, term_ids = words.vocabulary()
        positions = np.sort(term_ids << 32 | np.arange(len(words))) & 0xFFFFFFFF
        keys = {name: batch[name] for name in TEXT_KEY}
        list_columns = {
            "documents": arrays.make_struct_array(**keys, n_words=words.counts),
            "terms": terms.cast(pa.binary()),
            "counts": np.bincount(term_ids).astype(np.int32),
        }
        row = {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in list_columns.items()
        }
        postings = np.diff(positions, prepend=0).astype("<i4").tobytes()
        return pa.record_batch({**row, "postings": [postings]})

    texts = select_keyed_texts(docs)
    segments = texts.mapInArrow(
        lambda batches: map(build_segment, limit_batch_bytes(batches)), _SEGMENTS_SCHEMA
    )
    segments.write.options(**_PARQUET_OPTIONS).parquet(path)
    return read_index(docs.sparkSession, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the segments of a stored index and add a shard id column, ``shelf``.

    A shard is a group of segments small enough for one task to hold in memory.
    """
    shard_in_file = floor(col("_metadata.row_index") / _SEGMENTS_PER_SHARD)
    shard_id = xxhash64("_metadata.file_name", shard_in_file)
    return (
        spark.read.schema(_SEGMENTS_SCHEMA).parquet(path).withColumn("shelf", shard_id)
    )


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return the ``doc_id``, ``text_hash`` and ``n_words`` of every indexed row."""
    return index.select(inline("documents"))


class Phrases(NamedTuple):
    """A batch of query phrases, with ``words`` stored as indices into ``terms``.

    Phrase ``p`` comes from text ``sources[p]`` and is ``words[starts[p] : starts[p] + sizes[p]]``.
    """

    terms: pa.Array
    words: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    sources: np.ndarray

    @classmethod
    def windows_of(cls, texts: pa.Array, size: int) -> Phrases:
        """Build one phrase per sliding window of ``size`` words.

        A text with at least one word but fewer than ``size`` becomes a single phrase.
        """
        words = TokenizedBatch(texts, ALPHANUMERIC_LOWER_RULE)
        counts = np.maximum(words.counts - size + 1, words.counts > 0)
        sources = arrays.parent_indices(counts)
        starts = arrays.concat_ranges(words.offsets[:-1], counts)
        sizes = np.minimum(words.counts, size)
        return cls(*words.vocabulary(), starts, sizes[sources], sources)


class Segment:
    """A searchable view of one row of the index.

    Positions are shifted to leave a gap of ``slop + 1`` between texts, so no match can span two.
    """

    def __init__(self, row: pa.RecordBatch, slop: int):
        self.documents = row["documents"].flatten()
        self._slop = slop
        self._terms = row["terms"].flatten().cast(pa.large_binary())
        self._counts = row["counts"].flatten().to_numpy()
        self._offsets = arrays.sizes_to_offsets(self._counts)
        self._lengths = self.documents.field("n_words").to_numpy()
        self.origins = slop + arrays.sizes_to_offsets(self._lengths + slop + 1)
        self._postings = row["postings"][0].as_buffer()

    @cached_property
    def _keys(self) -> np.ndarray:
        """All posting lists as one sorted array, ending in a sentinel larger than any key.

        Decoded lazily, only once the segment contains all the terms of some phrase.
        """
        positions = np.cumsum(np.frombuffer(self._postings, "<i4"))
        positions = arrays.concat_ranges(self.origins[:-1], self._lengths)[positions]
        return np.append((arrays.parent_indices(self._counts) << 32) + positions, 2**62)

    def find(
        self, phrases: Phrases
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield all matches in batches, as phrase indices and half-open position ranges.

        A phrase matches where its words appear in order, each as early as possible, with at most
        ``slop`` other words between them in total. Candidates come from the posting list of its
        rarest term and are then filtered by the other terms' lists, from rare to frequent.
        """
        term_ids = (
            pc.index_in(phrases.terms, self._terms)
            .fill_null(-1)
            .to_numpy()[phrases.words]
        )
        cum_missing = arrays.sizes_to_offsets(term_ids < 0)
        has_all_terms = (
            cum_missing[phrases.starts] == cum_missing[phrases.starts + phrases.sizes]
        )
        for size in np.unique(phrases.sizes[has_all_terms]):
            phrase_ids = np.flatnonzero(has_all_terms & (phrases.sizes == size))
            terms = term_ids[
                phrases.starts[phrase_ids, np.newaxis] + np.arange(size)
            ].astype(np.int64)
            candidate_counts = self._counts[terms].min(axis=1) * (self._slop + 1)
            for chunk in arrays.slice_by_weight(
                candidate_counts, _CANDIDATE_BATCH_SIZE
            ):
                phrase, start, end = self._in_order(
                    terms[chunk], *self._intersect(terms[chunk])
                )
                yield phrase_ids[chunk][phrase], start, end

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or a huge value if none."""
        return self._keys[np.searchsorted(self._keys, (terms << 32) + positions)] - (
            terms << 32
        )

    def _intersect(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrases and starts where every term is within ``slop`` of its own offset."""
        offsets = np.argsort(self._counts[terms], axis=1, kind="stable")
        terms_by_rarity = np.take_along_axis(terms, offsets, axis=1)
        counts = self._counts[terms_by_rarity[:, 0]]
        phrase = arrays.parent_indices(counts)
        postings = (
            self._keys[
                arrays.concat_ranges(self._offsets[terms_by_rarity[:, 0]], counts)
            ]
            & 0xFFFFFFFF
        )
        start = postings - offsets[phrase, 0]
        for rank in range(1, terms.shape[1]):
            expected = start + offsets[phrase, rank]
            actual = self._next(terms_by_rarity[phrase, rank], expected - self._slop)
            within_slop = actual <= expected + self._slop
            phrase = phrase[within_slop]
            start = start[within_slop]
        return phrase, start

    def _in_order(
        self, terms: np.ndarray, phrase: np.ndarray, start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Verify the word order from each position near a candidate start.

        With zero slop, every candidate is already a match.
        """
        size = terms.shape[1]
        if not self._slop:
            return phrase, start, start + size
        nearby_starts = np.maximum(start[:, np.newaxis] - np.arange(self._slop + 1), 0)
        phrase, start = np.divmod(
            np.unique(phrase[:, np.newaxis] << 32 | nearby_starts), 2**32
        )
        end = start
        for offset in range(size):
            end = self._next(terms[phrase, offset], end) + 1
            within_slop = end - start <= offset + 1 + (self._slop if offset else 0)
            phrase = phrase[within_slop]
            start = start[within_slop]
            end = end[within_slop]
        return phrase, start, end
