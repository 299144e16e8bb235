"""Split texts into words, either as a Spark expression or vectorized over an Arrow batch."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all

from formbook.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    splitmix64,
    slice_by_weight,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Limit on the text a task processes at a time, which keeps its temporary arrays near 100 MB.
BATCH_BYTES = 4 * 2**20

_WHITE_SPACE = string.whitespace.encode()
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizationRule:
    """Words are runs of bytes between ``separators``. Runs of ``marks`` form separate words."""

    separators: bytes = _WHITE_SPACE
    marks: bytes = b""
    lower_ascii: bool = False

    @property
    def byte_classes(self) -> bytes:
        return bytes(
            0 if b in self.separators else 2 if b in self.marks else 1
            for b in range(256)
        )


WHITESPACE_RULE = TokenizationRule()
WHITESPACE_LOWER_RULE = TokenizationRule(lower_ascii=True)
SPLIT_PUNCTUATION_RULE = TokenizationRule(marks=string.punctuation.encode())
ALPHANUMERIC_LOWER_RULE = TokenizationRule(
    separators=bytes(b for b in range(128) if not chr(b).isalnum()), lower_ascii=True
)


def split_on_whitespace(text: Column) -> Column:
    """Split ``text`` on ASCII whitespace into an array of words, which is empty for a null text."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def limit_batch_bytes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so each has at most ``BATCH_BYTES`` of ``text``, or a single oversized text."""
    for batch in batches:
        for row_slice in slice_by_weight(byte_lengths(batch["text"]), BATCH_BYTES):
            yield batch[row_slice]


def concat_texts(texts: pa.Array, terminator: bytes = b"") -> tuple[bytes, np.ndarray]:
    """Concatenate the texts, each followed by ``terminator``, and return the bytes and text offsets."""
    parts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return terminator.join([*parts, b""]), sizes_to_offsets(
        byte_lengths(texts) + len(terminator)
    )


def split_bytes(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of ``data`` between consecutive offsets, as a binary array."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class TokenizedBatch:
    """The words of a batch of texts, indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at byte ``text_offsets[t]`` and has
    ``counts[t]`` words, starting at word index ``offsets[t]``.
    """

    def __init__(self, texts: pa.Array, rule: TokenizationRule = WHITESPACE_RULE):
        data, self.text_offsets = concat_texts(texts, b" ")
        classes = np.frombuffer(data.translate(rule.byte_classes), np.uint8)
        boundaries = np.flatnonzero(np.diff(classes, prepend=np.uint8(0)) != 0)
        start_indices = np.flatnonzero(classes[boundaries] != 0)
        self.starts = boundaries[start_indices]
        self.ends = boundaries[start_indices + 1]
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)
        # The padding lets ``bytes_at`` load eight bytes at any position.
        self.data = (data.lower() if rule.lower_ascii else data) + bytes(8)

    def __len__(self) -> int:
        return len(self.starts)

    def values(self) -> pa.Array:
        """Return the words as a binary array."""
        gap_and_word_offsets = np.append(0, np.column_stack([self.starts, self.ends]))
        return split_bytes(self.data, gap_and_word_offsets).take(
            np.arange(1, 2 * len(self), 2)
        )

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index into them."""
        encoded = self.values().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)

    def bytes_at(self, positions: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes at each position as a little-endian integer."""
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return strided_view[positions] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word that is stable across batches."""
        lengths = self.ends - self.starts
        heads = self.bytes_at(self.starts, lengths)
        hashes = splitmix64(heads + lengths.view(np.uint64) * _ODD_MULTIPLIER)
        long_words = np.flatnonzero(lengths > 8)
        chunk_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, chunk_counts)
        byte_offsets = 8 * concat_ranges(1, chunk_counts)
        tails = self.bytes_at(
            self.starts[word_indices] + byte_offsets,
            lengths[word_indices] - byte_offsets,
        )
        np.add.at(
            hashes,
            word_indices,
            splitmix64(tails ^ splitmix64(byte_offsets.view(np.uint64))),
        )
        return hashes

    def ngrams(
        self, size: int, short_texts: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hash of each n-gram of ``size`` words, in order, and the count per text.

        With ``short_texts``, a text with at least one but fewer than ``size`` words is one n-gram.
        """
        hashes = self.hashes()
        rolling_hashes = np.zeros_like(hashes)
        padded = np.append(hashes, np.zeros(size, np.uint64))
        for shift in range(size):
            rolling_hashes *= _ODD_MULTIPLIER
            rolling_hashes += padded[shift : shift + len(hashes)]
        counts = np.maximum(self.counts - size + 1, 0)
        if short_texts:
            short_indices = np.flatnonzero((counts == 0) & (self.counts > 0))
            first_words = self.offsets[short_indices]
            positions = concat_ranges(0, self.counts[short_indices])
            ngram_starts = first_words[parent_indices(self.counts[short_indices])]
            counts[short_indices], rolling_hashes[first_words] = 1, 0
            np.add.at(
                rolling_hashes,
                ngram_starts,
                splitmix64(
                    hashes[ngram_starts + positions] + positions.view(np.uint64)
                ),
            )
        return (
            splitmix64(rolling_hashes[concat_ranges(self.offsets[:-1], counts)]).view(
                np.int64
            ),
            counts,
        )
