"""A linear-chain conditional random field that labels words (Lafferty et al., 2001)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from formbook.llm import arrays
from formbook.llm.words import TokenizedBatch

_HASH_BITS = 18
_NGRAM_SIZES = (1, 2, 3)
_AFFIX_SIZES = (1, 2, 3, 4)
_LEXICON_MIN_COUNT = 3
_PREFIX, _SUFFIX, _NGRAM = (np.uint64(kind << 56) for kind in (1, 2, 3))


class WordSequences:
    """Texts as sequences of tokens: words lowercased and stripped of non-letters, dropping empty ones.

    ``forms`` holds the normalized form of each distinct word in the batch, and ``codes`` maps each
    token to its form. ``lengths`` is the token count per text, and ``positions`` is each token's
    index in ``words``.
    """

    def __init__(self, texts: pa.Array):
        self.words = TokenizedBatch(texts)
        vocabulary, codes = self.words.vocabulary()
        lowercased = pc.utf8_lower(vocabulary.view(pa.large_string()))
        has_non_letter = pc.invert(pc.utf8_is_alpha(lowercased))
        stripped = pc.replace_substring_regex(
            lowercased.filter(has_non_letter), r"\PL+", ""
        )
        self.forms = TokenizedBatch(
            pc.replace_with_mask(lowercased, has_non_letter, stripped)
        )
        has_letter = (self.forms.counts > 0)[codes]
        self.positions = np.flatnonzero(has_letter)
        self.codes = self.forms.offsets[codes[has_letter]]
        self.lengths = arrays.segment_sums(has_letter, self.words.counts)


class WordCrf(NamedTuple):
    """A CRF with log potentials ``weights[label, feature]`` and ``transitions[label, next label]``.

    A word's features are its hashed affixes and byte n-grams, the word itself, and its membership in
    each label's lexicon. The lexicons are stored as parallel arrays of sorted word hashes and labels.
    """

    weights: np.ndarray
    transitions: np.ndarray
    lexicon_words: np.ndarray
    lexicon_labels: np.ndarray

    def marginals(self, sequences: WordSequences) -> np.ndarray:
        """Return the marginal probability of each label at each token, given the whole text."""
        return _ForwardBackward(
            self._scores(sequences), sequences.lengths, self.transitions
        ).marginals()

    def gradient(
        self, sequences: WordSequences, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative log-likelihood gradient for ``labels``: expected minus observed counts."""
        lattice = _ForwardBackward(
            self._scores(sequences), sequences.lengths, self.transitions
        )
        errors = lattice.marginals()
        errors[np.arange(len(labels)), labels] -= 1
        form_ids, feature_ids = map(
            np.concatenate, zip(*self._features(sequences.forms), strict=True)
        )
        errors_by_form = (
            np.bincount(sequences.codes, error, len(sequences.forms))
            for error in errors.T
        )
        weight_grads = [
            np.bincount(feature_ids, error[form_ids], self.weights.shape[1])
            for error in errors_by_form
        ]
        transition_grads = lattice.expected_transitions()
        non_initial = np.flatnonzero(arrays.concat_ranges(0, sequences.lengths))
        np.subtract.at(
            transition_grads, (labels[non_initial - 1], labels[non_initial]), 1
        )
        return np.stack(weight_grads), transition_grads

    def _scores(self, sequences: WordSequences) -> np.ndarray:
        scores = np.zeros((len(self.weights), len(sequences.forms)))
        for form_ids, feature_ids in self._features(sequences.forms):
            for label_scores, label_weights in zip(scores, self.weights, strict=True):
                label_scores += np.bincount(
                    form_ids, label_weights[feature_ids], len(label_scores)
                )
        return np.ascontiguousarray(scores.T).take(sequences.codes, axis=0)

    def _features(
        self, forms: TokenizedBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield parallel arrays of form ids and feature ids for each feature template."""

        def hash_features(values: np.ndarray) -> np.ndarray:
            return (arrays.splitmix64(values) >> 64 - _HASH_BITS).view(np.int64)

        form_ids = np.arange(len(forms))
        lengths = forms.ends - forms.starts
        hashes = forms.hashes()
        for size in _AFFIX_SIZES:
            sizes = np.minimum(lengths, size)
            yield form_ids, hash_features(forms.bytes_at(forms.starts, sizes) | _PREFIX)
            yield form_ids, hash_features(
                forms.bytes_at(forms.ends - sizes, sizes) | _SUFFIX
            )
        for size in _NGRAM_SIZES:
            counts = np.maximum(lengths - size + 1, 0)
            ngrams = forms.bytes_at(arrays.concat_ranges(forms.starts, counts), size)
            yield arrays.parent_indices(counts), hash_features(ngrams | _NGRAM)
        yield form_ids, hash_features(hashes)
        match_starts = np.searchsorted(self.lexicon_words, hashes)
        match_counts = (
            np.searchsorted(self.lexicon_words, hashes, "right") - match_starts
        )
        matched_labels = self.lexicon_labels[
            arrays.concat_ranges(match_starts, match_counts)
        ]
        yield arrays.parent_indices(match_counts), 2**_HASH_BITS + matched_labels


def init_crf(texts: pa.Array, labels: np.ndarray, n_labels: int) -> WordCrf:
    """Create a CRF with zero weights and a lexicon of the frequent words in each label's ``texts``."""
    sequences = WordSequences(texts)
    word_hashes = sequences.forms.hashes()[sequences.codes]
    word_labels = np.repeat(labels, sequences.lengths)
    order = np.lexsort((word_labels, word_hashes))
    run_starts, counts = arrays.find_runs(word_hashes[order], word_labels[order])
    lexicon_indices = order[run_starts[counts >= _LEXICON_MIN_COUNT]]
    weights = np.zeros((n_labels, 2**_HASH_BITS + n_labels))
    return WordCrf(
        weights,
        np.zeros((n_labels, n_labels)),
        word_hashes[lexicon_indices],
        word_labels[lexicon_indices],
    )


def train(
    crf: WordCrf,
    batches: Iterable[tuple[WordSequences, np.ndarray]],
    learning_rate: float,
) -> None:
    """Train ``crf`` in place, taking one AdaGrad step per batch to maximize the label likelihood."""
    parameters = crf.weights, crf.transitions
    accumulators = [np.ones_like(param) for param in parameters]
    # A word's score sums dozens of weights, while a transition is a single weight and needs a higher rate.
    learning_rates = learning_rate, 10 * learning_rate
    for sequences, labels in batches:
        grads = crf.gradient(sequences, labels)
        for param, grad, accumulator, lr in zip(
            parameters, grads, accumulators, learning_rates, strict=True
        ):
            accumulator += grad**2
            param -= lr * grad / np.sqrt(accumulator)


class _ForwardBackward:
    """The forward-backward algorithm over a batch of sequences, rescaled at every time step.

    Tokens are packed in time-major order with the longest sequence first, so the sequences still
    active at a step form a contiguous slice that aligns with a prefix of the previous step's slice.
    """

    def __init__(
        self, scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
    ):
        active_counts = np.bincount(arrays.concat_ranges(0, lengths))
        self._step = arrays.parent_indices(active_counts)
        self._lane = arrays.concat_ranges(0, active_counts)
        self._bounds = arrays.sizes_to_offsets(active_counts)
        sequence_starts = arrays.sizes_to_offsets(lengths)[
            np.argsort(-lengths, kind="stable")
        ]
        self._links = sequence_starts[self._lane] + self._step
        self._moves = np.exp(transitions - transitions.max())
        self._emitted = scores.take(self._links, axis=0)
        self._emitted -= self._emitted.max(axis=1, keepdims=True)
        np.exp(self._emitted, out=self._emitted)
        self._forward = self._emitted.copy()
        self._backward = np.ones_like(scores)

        steps = list(pairwise(pairwise(self._bounds.tolist())))
        row_sum_matrix = np.ones_like(self._moves)
        for (prev_start, _), (start, end) in steps:
            alpha = self._forward[start:end]
            alpha *= self._forward[prev_start : prev_start + end - start].dot(
                self._moves
            )
            alpha /= alpha.dot(row_sum_matrix)
        for (prev_start, _), (start, end) in reversed(steps):
            beta = (self._emitted[start:end] * self._backward[start:end]).dot(
                self._moves.T
            )
            self._backward[prev_start : prev_start + end - start] = beta / beta.dot(
                row_sum_matrix
            )

    def marginals(self) -> np.ndarray:
        probabilities = np.empty_like(self._forward)
        probabilities[self._links] = self._forward * self._backward
        probabilities /= probabilities.sum(axis=1, keepdims=True)
        return probabilities

    def expected_transitions(self) -> np.ndarray:
        non_initial = np.flatnonzero(self._step)
        prev_alpha = self._forward[
            self._bounds[self._step[non_initial] - 1] + self._lane[non_initial]
        ]
        weighted_beta = self._emitted[non_initial] * self._backward[non_initial]
        weighted_beta /= np.sum(
            prev_alpha @ self._moves * weighted_beta, axis=1, keepdims=True
        )
        return prev_alpha.T @ weighted_beta * self._moves
