"""A bidirectional FM-index over a block of words, for lookups at edit distance one.

The words are concatenated with delimiters, and the index stores the Burrows-Wheeler transforms
(BWT) of that text and of its reverse. A pattern maps to a suffix array interval in each, and can be
extended by one symbol at either end (Lam et al., "High throughput short read alignment via
bi-directional BWT", 2009). Searches are vectorized: all of them advance one symbol per step.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from formbook.llm import arrays
from formbook.llm.suffix_array import DELIMITER, build_suffix_array


class _SearchStates(NamedTuple):
    """A batch of active searches. Each matches ``size`` suffixes, starting at rank ``low`` in the
    BWT being extended and at ``mirrored`` in the opposite one. ``cursor`` is its next symbol's index.
    """

    query: np.ndarray
    cursor: np.ndarray
    low: np.ndarray
    mirrored: np.ndarray
    size: np.ndarray

    def where(self, mask: np.ndarray) -> _SearchStates:
        indices = np.flatnonzero(mask)
        return _SearchStates(*(column[indices] for column in self))

    def moved(self, step: int) -> _SearchStates:
        return self._replace(cursor=self.cursor + step)

    @classmethod
    def of_all(cls, batches: Sequence[_SearchStates]) -> _SearchStates:
        return cls(*map(np.concatenate, zip(*batches, strict=True)))


class _BurrowsWheelerTransform:
    """The BWT for one direction of the index, stored as a wavelet matrix.

    Each level partitions the symbols by one more bit. Mapping an interval through the levels gives
    a symbol's rank and the count of smaller symbols, in time logarithmic in the alphabet size.
    """

    def __init__(self, text: np.ndarray, num_bits: int):
        suffixes = build_suffix_array(text)
        symbols, self._levels = text[suffixes - 1], []
        # Map each delimiter in the BWT to the index of the word that follows it.
        word_starts = suffixes[symbols == DELIMITER]
        self.words = np.flatnonzero(text == DELIMITER).searchsorted(word_starts) - 1
        for bit in reversed(range(num_bits)):
            is_zero = (symbols >> bit) & 1 == 0
            self._levels.append((bit, arrays.sizes_to_offsets(is_zero)))
            symbols = np.append(symbols[is_zero], symbols[~is_zero])
        self._symbols = symbols
        self._rank = np.empty(len(text), np.int64)
        self._rank[np.argsort(symbols, kind="stable")] = np.arange(len(text))

    def extend(self, states: _SearchStates, symbols: np.ndarray) -> _SearchStates:
        """Extend each pattern by its symbol. Patterns with no match get size 0."""
        low = states.low
        high = states.low + states.size
        mirrored = states.mirrored
        for bit, rank0 in self._levels:
            is_set = (symbols >> bit) & 1 == 1
            zeros_low = rank0[low]
            zeros_high = rank0[high]
            mirrored = mirrored + is_set * (zeros_high - zeros_low)
            low = np.where(is_set, rank0[-1] + low - zeros_low, zeros_low)
            high = np.where(is_set, rank0[-1] + high - zeros_high, zeros_high)
        first_rank = self._rank.take(low, mode="clip")
        return states._replace(low=first_rank, mirrored=mirrored, size=high - low)

    def branch(self, states: _SearchStates) -> tuple[_SearchStates, np.ndarray]:
        """Extend each pattern by every symbol that gives a match. Return the states and symbols."""
        for _, rank0 in self._levels:
            zeros_low = rank0[states.low]
            num_zeros = rank0[states.low + states.size] - zeros_low
            zeros = states._replace(low=zeros_low, size=num_zeros)
            ones = states._replace(
                low=rank0[-1] + states.low - zeros_low,
                mirrored=states.mirrored + num_zeros,
                size=states.size - num_zeros,
            )
            states = _SearchStates.of_all(
                [zeros.where(zeros.size), ones.where(ones.size)]
            )
        return states._replace(low=self._rank[states.low]), self._symbols[states.low]


class FmIndex:
    """A bidirectional FM-index over ``words``, which must be distinct and non-empty."""

    def __init__(self, words: Sequence[str]):
        self._count = len(words)
        self._alphabet = np.unique(_to_code_points(words))
        text, _ = self._delimited(words)
        num_bits = (len(self._alphabet) + 1).bit_length()
        self._length = len(text)
        self._leftwards = _BurrowsWheelerTransform(text, num_bits)
        self._rightwards = _BurrowsWheelerTransform(text[::-1], num_bits)

    def near(self, queries: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and word indices of all pairs exactly one code point insertion, deletion
        or substitution apart. One half of the query must match exactly, so two searches suffice.
        """
        text, delimiters = self._delimited(queries)
        midpoints = (delimiters[:-1] + delimiters[1:] + 1) // 2
        left = self._search(text, midpoints, 1)
        right = self._search(text, midpoints - 1, -1)
        left_word_ids = self._count - 1 - self._rightwards.words[left.low]
        word_ids = np.append(left_word_ids, self._leftwards.words[right.low])
        pairs = np.append(left.query, right.query) << 32 | word_ids
        # The BWT is cyclic, so drop matches on the empty word between the end and start of the text.
        return np.divmod(
            np.unique(pairs[(word_ids >= 0) & (word_ids < self._count)]), 2**32
        )

    def _delimited(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the encoded words and delimiter positions. Unknown code points share one symbol."""
        code_points = _to_code_points(words)
        unknown_symbol = len(self._alphabet) + 1
        symbols = 1 + self._alphabet.searchsorted(code_points)
        symbols[~np.isin(code_points, self._alphabet)] = unknown_symbol
        offsets = arrays.sizes_to_offsets(np.fromiter(map(len, words), np.int64))
        text = np.insert(
            symbols.astype(np.min_scalar_type(unknown_symbol)), offsets, DELIMITER
        )
        return text, offsets + np.arange(len(offsets))

    def _search(
        self, text: np.ndarray, midpoints: np.ndarray, step: int
    ) -> _SearchStates:
        """Match one half exactly, then the other from ``midpoints`` along ``step`` with one edit."""
        query_ids = np.arange(len(midpoints))
        zeros = np.zeros_like(midpoints)
        initial = _SearchStates(
            query_ids, midpoints - step, zeros, zeros, zeros + self._length
        )
        half = self._to_delimiter(initial, text, -step)
        flipped = half._replace(
            cursor=midpoints[half.query], low=half.mirrored, mirrored=half.low
        )
        edited = _SearchStates.of_all(
            [flipped.where([]), *self._edits(flipped, text, step)]
        )
        return self._to_delimiter(edited, text, step)

    def _towards(self, step: int) -> _BurrowsWheelerTransform:
        return self._rightwards if step > 0 else self._leftwards

    def _to_delimiter(
        self, states: _SearchStates, text: np.ndarray, step: int
    ) -> _SearchStates:
        """Return the searches that match exactly up to and including the next delimiter."""
        finished = [states.where([])]
        while len(states.query):
            expected = text[states.cursor]
            extended = self._towards(step).extend(states, expected)
            finished.append(
                extended.where((extended.size > 0) & (expected == DELIMITER))
            )
            states = extended.where(
                (extended.size > 0) & (expected != DELIMITER)
            ).moved(step)
        return _SearchStates.of_all(finished)

    def _edits(
        self, exact: _SearchStates, text: np.ndarray, step: int
    ) -> Iterator[_SearchStates]:
        """Yield the deletion, insertions and substitutions at each position of an exact match."""
        while len(exact.query):
            extended, symbols = self._towards(step).branch(exact)
            expected = text[extended.cursor]
            is_letter = symbols != DELIMITER
            yield exact.where(text[exact.cursor] != DELIMITER).moved(step)
            yield extended.where(is_letter & (symbols != expected))
            yield extended.where(
                is_letter & (symbols != expected) & (expected != DELIMITER)
            ).moved(step)
            exact = extended.where(is_letter & (symbols == expected)).moved(step)


def _to_code_points(words: Sequence[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
