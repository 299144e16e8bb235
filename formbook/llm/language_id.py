"""Word-level language identification for texts that may contain code-switching.

A conditional random field (CRF) labels each word, and a document's language is the one with the
highest total probability over its words. Corpora only have document-level labels, so the CRF learns
language transitions from synthetic sequences built by concatenating phrases of labelled documents.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    length,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from formbook.llm import arrays
from formbook.llm.familiarity import NgramProfiles, fit_ngram_profiles
from formbook.llm.frames import make_text_udf, unpack_row, with_struct_fields
from formbook.llm.word_crf import WordSequences, WordCrf, train, init_crf
from formbook.llm.words import BATCH_BYTES
from formbook.sources.storage import create_local_df

UNDETERMINED = "und"

# Matches a phrase of about ten words and at most 100 characters.
_PHRASE_PATTERN = r"(?s)\S.{0,59}\S{0,40}"
# Oversample each language by about this factor, in case others cannot fill their quota.
_OVERSAMPLING_FACTOR = 2
_PHRASES_PER_CHAIN = 3
_CHAINS_PER_BATCH = 100
_RESULT_SCHEMA = """
    lang_pred string, score double, familiarity double,
    spans array<struct<start: long, end: long, lang: string>>"""


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings for the language identifier.

    ``max_phrases`` caps the labelled sample, which is split evenly across languages and collected
    to the driver. Training runs full epochs until it has made at least ``min_steps`` updates.
    ``switch_rate`` is the probability that a training sequence resamples its language after a phrase.
    """

    max_phrases: int = 30_000
    switch_rate: float = 0.3
    min_steps: int = 100
    learning_rate: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language model. The CRF and n-gram labels are indices into ``languages``."""

    languages: tuple[str, ...]
    crf: WordCrf
    ngrams: NgramProfiles

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, its mean per-word probability as ``score``, and ``spans``.

        Spans are single-language segments, given as half-open ranges of whitespace-separated word
        indices. Ties go to the language that sorts first. A text that is null or has no letters gets
        ``und``, score 0 and no spans, as does every text if the model has no languages.

        Any other text is assigned a known language, even if it is written in an unknown one. The
        ``familiarity`` column detects this: it is about 1 for known languages and near 0 otherwise.
        """
        return with_struct_fields(docs, self._result(docs))

    def keep(
        self,
        docs: DataFrame,
        languages: Collection[str] | None = None,
        min_score: float = 0.4,
        min_familiarity: float = 0.5,
    ) -> DataFrame:
        """Filter to rows identified as one of ``languages`` (default: all known), adding no columns.

        The default ``min_score`` accepts bilingual texts but rejects those with no dominant language.
        The default ``min_familiarity`` rejects texts that are mostly an unknown language or gibberish.
        """
        allowed_langs = self.languages if languages is None else languages
        scored_df = docs.select(
            struct("*").alias("row"), self._result(docs).alias("result")
        )
        is_match = col("result.lang_pred").isin(*allowed_langs) & (
            col("result.score") >= min_score
        )
        is_familiar = col("result.familiarity") >= min_familiarity
        return unpack_row(scored_df.where(is_match & is_familiar))

    def _result(self, docs: DataFrame) -> Column:
        broadcast_params = docs.sparkSession.sparkContext.broadcast(
            (tuple(self.crf), tuple(self.ngrams))
        )
        lang_names = pa.array([*self.languages, UNDETERMINED])

        def predict_batch(texts: pa.Array) -> pa.Array:
            crf, ngrams = broadcast_params.value
            return _predict_languages(
                WordCrf(*crf), NgramProfiles(*ngrams), lang_names, texts
            )

        # The CRF lattice has one column per language, so use smaller batches for more languages.
        batch_bytes = 4 * BATCH_BYTES // max(4, len(self.languages))
        return make_text_udf(predict_batch, _RESULT_SCHEMA, batch_bytes)(
            make_valid_utf8("text")
        )


def fit_language_identifier(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageIdentifier:
    """Train on a bounded sample of the rows with non-null ``text`` and ``lang``.

    Sampling is based on text hashes, so the model does not depend on ids or partitioning.
    """
    sample = _sample_phrases(docs, settings).toArrow()
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    phrases = sample["phrase"].combine_chunks()
    crf = init_crf(phrases, labels, len(languages))
    if len(languages) > 1:
        train(
            crf,
            _generate_training_batches(phrases, labels, settings),
            settings.learning_rate,
        )
    _, doc_indices = np.unique(sample["text_draw"], return_inverse=True)
    ngrams = fit_ngram_profiles(phrases, labels, doc_indices, len(languages))
    return LanguageIdentifier(tuple(languages), crf, ngrams)


def _sample_phrases(docs: DataFrame, settings: LanguageSettings) -> DataFrame:
    """Sample documents, then phrases from anywhere within them, stratified by language."""

    def hash_to_uniform(*columns: str) -> Column:
        return shiftrightunsigned(xxhash64(lit(settings.seed), *columns), 11) / 2**53

    labelled_df = docs.select("lang", make_valid_utf8("text").alias("text")).dropna()
    aggregates = F.sum(1 + length("text") / 64), count("*")
    lang_stats = (
        labelled_df.where(col("lang") != UNDETERMINED)
        .groupBy("lang")
        .agg(*aggregates)
        .collect()
    )
    quota = settings.max_phrases / max(len(lang_stats), 1)
    rates = [
        (lang, min(1.0, quota / 4 / num_texts), quota / num_phrases)
        for lang, num_phrases, num_texts in lang_stats
    ]
    rates = create_local_df(
        docs.sparkSession, rates, "lang string, text_rate double, rate double"
    )
    return (
        labelled_df.join(broadcast(rates), "lang")
        .withColumn("text_draw", hash_to_uniform("text"))
        .where(col("text_draw") < col("text_rate"))
        .select("*", posexplode(regexp_extract_all("text", lit(_PHRASE_PATTERN), 0)))
        .withColumn(
            "draw", hash_to_uniform("text_draw", "pos") * col("text_rate") / col("rate")
        )
        .where((col("draw") < _OVERSAMPLING_FACTOR) & col("col").rlike(r"\p{L}"))
        .select("draw", "text_draw", "lang", col("col").alias("phrase"))
        .orderBy("draw", "lang", "phrase")
        .limit(settings.max_phrases)
    )


def _generate_training_batches(
    phrases: pa.Array, labels: np.ndarray, settings: LanguageSettings
) -> Iterator[tuple[WordSequences, np.ndarray]]:
    """Yield batches of training sequences, each a few phrases long, with per-word labels.

    An epoch uses each phrase once: phrases are grouped into single-language segments and shuffled.
    """
    rng = np.random.default_rng(settings.seed)
    num_phrases = len(labels)
    num_batches = math.ceil(num_phrases / (_CHAINS_PER_BATCH * _PHRASES_PER_CHAIN))
    for _ in range(max(1, math.ceil(settings.min_steps / num_batches))):
        order = np.lexsort((rng.random(num_phrases), labels))
        # Include single-phrase sequences so that short texts are classified by their words alone.
        starts_sequence = rng.random(num_phrases) < 1 / _PHRASES_PER_CHAIN
        starts_segment = starts_sequence | (
            rng.random(num_phrases) < settings.switch_rate
        )
        segments = rng.permutation(
            arrays.find_runs(labels[order], np.cumsum(starts_segment)), axis=1
        )
        for indices in np.array_split(arrays.concat_ranges(*segments), num_batches):
            sequences = WordSequences(phrases.take(order[indices]))
            starts = np.flatnonzero(starts_sequence[indices])
            word_labels = np.repeat(labels[order[indices]], sequences.lengths)
            sequences.lengths = np.add.reduceat(
                sequences.lengths, np.union1d(0, starts)
            )
            yield sequences, word_labels


def _predict_languages(
    crf: WordCrf, ngrams: NgramProfiles, lang_names: pa.Array, texts: pa.Array
) -> pa.Array:
    undetermined_index = len(lang_names) - 1
    sequences = WordSequences(
        texts if undetermined_index else pa.nulls(len(texts), pa.string())
    )
    marginals = crf.marginals(sequences) if len(sequences.codes) else np.empty((0, 1))
    text_indices = arrays.parent_indices(sequences.lengths)
    lang_totals = np.stack(
        [np.bincount(text_indices, column, len(texts)) for column in marginals.T]
    )

    labels = marginals.argmax(axis=1)
    span_starts, span_lengths = arrays.find_runs(text_indices, labels)
    text_offsets = sequences.words.offsets[text_indices[span_starts]]
    spans = arrays.make_struct_list_array(
        np.bincount(text_indices[span_starts], minlength=len(texts)),
        start=sequences.positions[span_starts] - text_offsets,
        end=sequences.positions[span_starts + span_lengths - 1] + 1 - text_offsets,
        lang=lang_names.take(labels[span_starts]),
    )
    return arrays.make_struct_array(
        lang_pred=lang_names.take(
            np.where(
                sequences.lengths > 0, lang_totals.argmax(axis=0), undetermined_index
            )
        ),
        score=np.minimum(lang_totals.max(axis=0) / np.maximum(sequences.lengths, 1), 1),
        familiarity=ngrams.familiarity(sequences, labels) * (sequences.lengths > 0),
        spans=spans,
    )
