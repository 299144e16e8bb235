"""Out-of-distribution language detection based on n-gram coverage.

A classifier distributes probability only over its training languages, so it can be confident about
a text in an unseen language. Such texts are detected by their byte n-grams, which are missing from
the predicted language's profile.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from formbook.llm import arrays
from formbook.llm.word_crf import WordSequences
from formbook.llm.words import TokenizedBatch

_NGRAM_BYTES = 4
_HASH_BITS = 20
# Minimum document frequency, so a few mislabelled documents cannot add their n-grams to a profile.
_MIN_DOCUMENTS = 3


class NgramProfiles(NamedTuple):
    """The known hashed n-grams of each label and their expected coverage of unseen text."""

    is_known: np.ndarray
    usual_coverage: np.ndarray

    def familiarity(self, sequences: WordSequences, labels: np.ndarray) -> np.ndarray:
        """Return each text's ratio of observed to expected known n-grams, given its word labels.

        The ratio is about 1 for text in the training languages, including mixed-language text. It
        defaults to 1 when the expected count is zero.
        """
        form_idx, hashes = _hash_ngrams(sequences.forms)
        n_forms = len(sequences.forms)
        n_texts = len(sequences.lengths)
        known_counts = np.array(
            [
                np.bincount(form_idx, profile[hashes], n_forms)
                for profile in self.is_known
            ]
        )
        expected_per_word = (
            self.usual_coverage[labels] * np.bincount(form_idx)[sequences.codes]
        )
        text_idx = arrays.parent_indices(sequences.lengths)
        observed = np.bincount(
            text_idx, known_counts.take(labels * n_forms + sequences.codes), n_texts
        )
        expected = np.bincount(text_idx, expected_per_word, n_texts)
        return np.divide(observed, expected, out=np.ones(n_texts), where=expected > 0)


def fit_ngram_profiles(
    phrases: pa.Array, labels: np.ndarray, doc_ids: np.ndarray, n_labels: int
) -> NgramProfiles:
    """Fit a profile per label from the n-grams in at least ``_MIN_DOCUMENTS`` of its documents.

    ``doc_ids`` has one value per phrase. Expected coverage is a leave-one-document-out estimate.
    """
    is_known = np.zeros((n_labels, 2**_HASH_BITS), bool)
    expected_coverage = np.zeros(n_labels)
    for label in range(n_labels):
        sequences = WordSequences(phrases.filter(labels == label))
        word_idx, hashes = _hash_ngrams(
            TokenizedBatch(sequences.forms.values().take(sequences.codes))
        )
        ngram_doc_ids = np.repeat(doc_ids[labels == label], sequences.lengths)[word_idx]
        doc_freq = np.bincount(
            np.unique(hashes << 32 | ngram_doc_ids) >> 32, minlength=2**_HASH_BITS
        )
        is_known[label] = doc_freq >= _MIN_DOCUMENTS
        expected_coverage[label] = np.sum(doc_freq[hashes] > _MIN_DOCUMENTS) / max(
            len(hashes), 1
        )
    return NgramProfiles(is_known, expected_coverage)


def _hash_ngrams(words: TokenizedBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of each byte n-gram.

    The end of a word counts as one byte, and a word shorter than an n-gram yields a single n-gram.
    """
    sizes = words.ends - words.starts + 1
    ngram_counts = np.maximum(sizes - _NGRAM_BYTES + 1, 1)
    word_idx = arrays.parent_indices(ngram_counts)
    ngrams = words.bytes_at(
        arrays.concat_ranges(words.starts, ngram_counts),
        sizes.clip(0, _NGRAM_BYTES)[word_idx],
    )
    return word_idx, (arrays.splitmix64(ngrams) >> 64 - _HASH_BITS).view(np.int64)
