import math
import random
import re
import string
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from formbook.llm.quality_classifier import (
    ClassifierSettings,
    _features,
    _ftrl_update,
    fit_quality_classifier,
)
from formbook.llm.words import TokenizedBatch
from formbook.sources.storage import create_local_df
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_words

SMALL_SETTINGS = ClassifierSettings(hash_bits=14, shards=3)


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, quality int")


def make_word_order_corpus(count):
    """Generate two classes with the same unigram distribution, separable only by bigrams."""
    rng = random.Random(0)
    class_phrases = ["good not bad", "bad not good"]
    return [
        (n, " ".join([*random_words(rng, 4, 30), class_phrases[n % 2]]))
        for n in range(count)
    ]


def reference_features(text, settings):
    """Return a text's sparse feature vector. Only the n-gram hash comes from the library."""
    punctuation = re.escape(string.punctuation)
    words = re.findall(rf"[{punctuation}]+|[^{punctuation}\x20\x09-\x0D]+", text or "")
    num_reserved = 1 + 10 * settings.max_ngram
    num_buckets = (2**settings.hash_bits - num_reserved) // settings.max_ngram
    indicators = [0]
    counts = Counter()
    for n in range(1, min(settings.max_ngram, len(words)) + 1):
        ngrams = [
            " ".join(words[start : start + n]) for start in range(len(words) - n + 1)
        ]
        hashes, _ = TokenizedBatch(pa.array(ngrams)).ngrams(n)
        columns = [
            num_reserved + (n - 1) * num_buckets + h % num_buckets
            for h in hashes.tolist()
        ]
        indicators.append(
            1 + 10 * (n - 1) + 10 * (len(columns) - len(set(columns))) // len(columns)
        )
        counts.update(columns)
    l2_norm = math.hypot(*counts.values())
    return dict.fromkeys(indicators, 1.0) | {
        column: count / l2_norm for column, count in counts.items()
    }


def reference_weight(z, n, settings):
    rate = 1 / ((settings.beta + math.sqrt(n)) / settings.alpha + settings.l2)
    return 0 if abs(z) <= settings.l1 else -rate * (z - np.sign(z) * settings.l1)


def reference_score(z, n, x, settings):
    return 1 / (
        1 + math.exp(-sum(reference_weight(z[i], n[i], settings) * x[i] for i in x))
    )


def reference_update(z, n, x, label, settings):
    error = reference_score(z, n, x, settings) - label
    for i in x:
        g = error * x[i]
        weight = reference_weight(z[i], n[i], settings)
        z[i] += (
            g - (math.sqrt(n[i] + g * g) - math.sqrt(n[i])) / settings.alpha * weight
        )
        n[i] += g * g


def test_scores_match_sequential_reference_training(spark):
    rows = make_word_order_corpus(80) + list(
        enumerate([*EDGE_CASE_TEXTS, "Buy now!!! Buy now!!!"], 80)
    )
    docs = documents(spark, rows)
    labels = {n: n % 2 for n in range(20, 86)}
    hash_col = xxhash64(lit(SMALL_SETTINGS.seed), "doc_id", "text")
    examples = (
        docs.where(col("doc_id").isin(*labels))
        .select(hash_col, "doc_id", "text")
        .collect()
    )

    state = np.zeros((2, 2**SMALL_SETTINGS.hash_bits))
    for _ in range(SMALL_SETTINGS.epochs):
        shard_states = np.tile(state, (SMALL_SETTINGS.shards, 1, 1))
        shard_sizes = np.zeros(SMALL_SETTINGS.shards)
        for row_hash, doc_id, text in sorted(examples):
            shard = row_hash % SMALL_SETTINGS.shards
            reference_update(
                *shard_states[shard],
                reference_features(text, SMALL_SETTINGS),
                labels[doc_id],
                SMALL_SETTINGS,
            )
            shard_sizes[shard] += 1
        state = np.average(shard_states, axis=0, weights=shard_sizes)

    model = fit_quality_classifier(
        docs, make_labels_df(spark, labels.items()), settings=SMALL_SETTINGS
    )
    expected = {
        n: reference_score(
            *state, reference_features(text, SMALL_SETTINGS), SMALL_SETTINGS
        )
        for n, text in rows
    }
    actual = dict(model.score(docs).select("doc_id", "score").collect())
    assert actual == pytest.approx(expected, abs=1e-5)


def test_ftrl_update_matches_published_algorithm():
    settings = replace(SMALL_SETTINGS, l1=0.2, l2=0.3)
    texts = pa.array([text for _, text in make_word_order_corpus(30)])
    z, n = np.zeros((2, 2**14))
    rows, columns, values = _features(texts, settings)
    for row in range(30):
        x = dict(zip(columns[rows == row], values[rows == row], strict=True))
        reference_update(z, n, x, row % 2, settings)
    state = np.zeros((2, 2**14))
    _ftrl_update(
        *state, pa.record_batch({"text": texts, "label": np.arange(30) % 2}), settings
    )
    assert np.allclose(state, [z, n])


def test_learns_word_order_independently_of_partitioning(spark, set_conf):
    rows = make_word_order_corpus(400)
    labels_df = make_labels_df(spark, [(n, n % 2) for n in range(300)])
    model = fit_quality_classifier(
        documents(spark, rows), labels_df, settings=SMALL_SETTINGS
    )
    held_out = model.score(documents(spark, rows[300:])).collect()
    assert all(abs(row.score - row.doc_id % 2) < 0.2 for row in held_out)
    set_conf("spark.sql.shuffle.partitions", "2")
    retrained_model = fit_quality_classifier(
        documents(spark, rows[::-1], 7), labels_df, settings=SMALL_SETTINGS
    )
    assert np.array_equal(retrained_model.weights, model.weights)


def test_edge_case_texts_and_labels_produce_valid_scores(spark):
    docs = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (1, "twice"), (None, "no id")]
    )
    labels_df = make_labels_df(
        spark, [(0, 1), (1, 0), (1, 1), (2, None), (None, 1), (7, 0), (99, 1)]
    )
    scored = (
        fit_quality_classifier(docs, labels_df, settings=SMALL_SETTINGS)
        .score(docs)
        .collect()
    )
    assert len(scored) == 10 and all(0 < row.score < 1 for row in scored)
    assert len({row.score for row in scored if not (row.text or "").strip()}) == 1
    untrained_model = fit_quality_classifier(
        docs, make_labels_df(spark, []), settings=SMALL_SETTINGS
    )
    assert {row.score for row in untrained_model.score(docs).collect()} == {0.5}
