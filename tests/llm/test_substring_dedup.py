import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from formbook.llm import substring_dedup
from formbook.llm.substring_dedup import remove_repeated_passages
from formbook.llm.suffix_automaton import SuffixAutomaton
from formbook.llm.words import TokenizedBatch
from tests.llm.corpora import (
    documents,
    random_words,
    split_words,
    make_edge_case_corpus,
)


def reference_substring_dedup(rows, window_size=13):
    tokenized_docs = [(doc_id, split_words(text)) for doc_id, text in rows]
    first_doc_id = {}
    for doc_id, words in sorted(doc for doc in tokenized_docs if doc[0] is not None):
        for start in range(len(words) - window_size + 1):
            first_doc_id.setdefault(tuple(words[start : start + window_size]), doc_id)
    for doc_id, words in tokenized_docs:
        removed_mask = [False] * len(words)
        for start in range(len(words) - window_size + 1):
            if (
                doc_id is not None
                and first_doc_id[tuple(words[start : start + window_size])] < doc_id
            ):
                removed_mask[start : start + window_size] = [True] * window_size
        removed_spans = [
            list(group)
            for is_removed, group in groupby(
                range(len(words)), removed_mask.__getitem__
            )
            if is_removed
        ]
        kept_words = tuple(
            word
            for word, is_removed in zip(words, removed_mask, strict=True)
            if not is_removed
        )
        yield doc_id, len(words), sum(removed_mask), kept_words, tuple(
            (s[0], s[-1] + 1) for s in removed_spans
        )


def outcomes(deduped_df):
    return Counter(
        (
            r.doc_id,
            r.n_words,
            r.n_removed,
            tuple(split_words(r.text)),
            tuple(map(tuple, r.removed)),
        )
        for r in deduped_df.collect()
    )


@pytest.mark.parametrize("seed", range(20))
def test_matching_statistics_are_the_longest_suffixes_found_in_earlier_documents(seed):
    rng = random.Random(seed)
    texts = [
        "".join(rng.choices("abc", [5, 3, 1], k=rng.randrange(30))) for _ in range(12)
    ]
    ids = np.array(rng.choices(range(8), k=12))
    spaced_texts = pa.array(map(" ".join, texts))
    automaton = SuffixAutomaton.of(spaced_texts[:7], ids[:7])
    expected = []
    for text, doc_id in zip(texts, ids, strict=True):
        earlier_text = "|".join(
            t for t, other_id in zip(texts[:7], ids, strict=False) if other_id < doc_id
        )
        for end in range(1, len(text) + 1):
            expected.append(
                max(n for n in range(end + 1) if text[end - n : end] in earlier_text)
            )
    assert (
        automaton.matching_statistics(TokenizedBatch(spaced_texts), ids).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "options", [{}, {"shard_words": 1500}, {"shard_words": 1500, "broadcast_bytes": 0}]
)
def test_matches_sliding_window_reference_with_and_without_broadcast(spark, options):
    rows = make_edge_case_corpus(len(options))
    deduped_df = remove_repeated_passages(documents(spark, rows), **options)
    assert outcomes(deduped_df) == Counter(reference_substring_dedup(rows))


def test_passage_shared_by_all_documents_is_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_STREAMED_PIECES_PER_TASK", 20)
    rng = random.Random(0)
    passage = random_words(rng, 8)
    rows = [
        (n, " ".join(random_words(rng, n % 7) + passage + random_words(rng, 9)))
        for n in range(300)
    ]
    deduped_df = remove_repeated_passages(
        documents(spark, rows), min_words=5, broadcast_bytes=0
    )
    assert outcomes(deduped_df) == Counter(reference_substring_dedup(rows, 5))


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, "a b c\nd"),
        (2, " x\ta  b c y\nb c d \n"),
        (3, " new  text\n"),
        (4, None),
    ]
    deduped_df = remove_repeated_passages(documents(spark, rows), min_words=3)
    text_by_id = {row.doc_id: row.text for row in deduped_df.collect()}
    assert text_by_id == {1: "a b c\nd", 2: " x\ty\n", 3: " new  text\n", 4: None}


def test_removes_both_occurrences_of_duplicate_passage_in_long_text(spark, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    rng = random.Random(0)
    passage = random_words(rng, 13)
    rows = [
        (1, " ".join(passage)),
        (2, " ".join(passage + random_words(rng, 2000) + passage)),
    ]
    assert outcomes(remove_repeated_passages(documents(spark, rows))) == Counter(
        reference_substring_dedup(rows)
    )


def test_texts_sharing_a_doc_id_are_deduplicated_independently(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_VARIANTS", 2)
    rows = [(n % 3, text) for n, (_, text) in enumerate(make_edge_case_corpus(4))]
    deduped_df = remove_repeated_passages(documents(spark, rows), shard_words=1500)
    assert outcomes(deduped_df) == Counter(reference_substring_dedup(rows))
