import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.accumulators import AccumulatorParam
from pyspark.sql.functions import asc_nulls_last, xxhash64

from formbook.llm import anchors, queries, suffix_array, suffix_dedup
from formbook.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import documents, random_words, make_edge_case_corpus
from tests.support.tables import assert_same_rows, read_rows


def reference_suffix_dedup(texts, window_size=100):
    """Yield (n_bytes, n_removed, kept bytes, removed spans) per text, given earliest first."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                removed_mask[start : start + window_size] = b"\1" * window_size
            seen.add(data[start : start + window_size])
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.__getitem__)
            if is_removed
        )
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removed_mask, strict=True)
            if not is_removed
        )
        yield len(data), sum(removed_mask), kept_bytes, tuple(
            (run[0], run[-1] + 1) for run in runs
        )


def assert_matches_reference(docs, min_bytes=100, **options):
    rows = docs.orderBy(asc_nulls_last("doc_id"), xxhash64("text")).collect()
    distinct_rows = list(dict.fromkeys(rows))
    expected = dict(
        zip(
            distinct_rows,
            reference_suffix_dedup([row.text for row in distinct_rows], min_bytes),
            strict=True,
        )
    )
    actual = remove_repeated_bytes(docs, min_bytes, **options).collect()
    assert Counter(
        (r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept), tuple(map(tuple, r.removed)))
        for r in actual
    ) == Counter((row.doc_id, *expected[row]) for row in rows)


def fibonacci_word(length):
    previous, word = [1], [1, 2]
    while len(word) < length:
        previous, word = word, word + previous
    return word


def assert_sorted(*segments):
    texts = [[0, *symbols, 0] for symbols in segments]
    expected = []
    for text in texts:
        order = sorted(
            range(len(text)), key=lambda start: text[start : text.index(0, start) + 1]
        )
        expected += np.add(order, len(expected)).tolist()
    actual = suffix_array.build_suffix_array(
        np.concatenate(texts), list(map(len, texts))
    )
    assert actual.tolist() == expected


@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 1, 1, 2, 2, 300]), max_size=80), min_size=1
    )
)
@settings(deadline=None, max_examples=200)
def test_suffixes_are_sorted_within_each_segment(segments):
    assert_sorted(*segments)


@pytest.mark.parametrize("reach", [0, 1, 100])
def test_sorts_periodic_texts_with_any_step_size(monkeypatch, reach):
    monkeypatch.setattr(suffix_array, "_GROUPING_REACH", reach)
    monkeypatch.setattr(suffix_array, "_EMITTING_REACH", reach)
    assert_sorted(
        [1] * 300, [1] * 300 + [2], [2, 1, 1] * 99, [1, 2, 0] * 99, fibonacci_word(600)
    )


def test_groups_follow_lyndon_prefix_order():
    word = "gracefulgraceracerace"
    text = np.frombuffer(f"\0{word}\0".encode(), np.uint8)
    groups = suffix_array.LyndonGroups(text, np.array([0, len(text)]))
    ends = [
        next(j for j in range(i + 1, len(word) + 1) if word[j:] < word[i:])
        for i in range(len(word))
    ]
    prefixes = [word[start:end] for start, end in enumerate(ends)]
    assert (groups.following[1:-1] - 1).tolist() == ends
    assert (groups.group[1:-1] - 2).tolist() == [
        sorted(prefixes).index(p) for p in prefixes
    ]


@pytest.mark.parametrize(
    ("window", "anchor_bytes"), [(1, 1), (6, 3), (20, 10), (20, 20)]
)
def test_duplicate_windows_share_an_anchor_detected_as_repeated(
    monkeypatch, window, anchor_bytes
):
    monkeypatch.setattr(anchors, "_WINDOWS_AT_ONCE", 150)
    for seed in range(40):
        rng = random.Random(seed)
        periods = (
            "".join(rng.choices("abc", k=rng.randrange(1, 30))) for _ in range(6)
        )
        texts = [(period * 60)[: rng.randrange(60)] for period in periods]
        runs = anchors.compute_anchor_runs(
            pa.array([*texts, None]), window, anchor_bytes
        )
        last_text_runs = anchors.compute_anchor_runs(
            pa.array(texts[-1:]), window, anchor_bytes
        )
        assert np.array_equal(np.array(runs[1:])[:, runs.text == 5], last_text_runs[1:])
        anchor_counts, anchors_by_window = (
            Counter([*runs.anchor, *runs.anchor[runs.recurs]]),
            {},
        )
        for text_index, run_start, run_stop, anchor, _ in zip(*runs, strict=True):
            for start in range(run_start, run_stop):
                anchors_by_window.setdefault(
                    texts[text_index][start : start + window], []
                ).append(anchor)
        window_counts = Counter(
            t[i : i + window] for t in texts for i in range(len(t) - window + 1)
        )
        assert {
            substring: len(window_anchors)
            for substring, window_anchors in anchors_by_window.items()
        } == window_counts
        for window_anchors in anchors_by_window.values():
            assert len(set(window_anchors)) == 1 and (
                len(window_anchors) == 1 or anchor_counts[window_anchors[0]] > 1
            )


@pytest.mark.parametrize("options", [{}, {"min_bytes": 30, "shard_bytes": 3000}])
def test_matches_sliding_window_reference(spark, options):
    assert_matches_reference(
        documents(spark, make_edge_case_corpus(len(options), not options)), **options
    )


def test_suffix_array_size_is_bounded_when_all_documents_share_a_passage(
    spark, monkeypatch
):
    class MaxAccumulatorParam(AccumulatorParam):
        def zero(self, value):
            return 0

        def addInPlace(self, value1, value2):
            return max(value1, value2)

    def record_input_size(texts, *args):
        max_input_bytes.add(texts.nbytes)
        return original_fn(texts, *args)

    max_input_bytes = spark.sparkContext.accumulator(0, MaxAccumulatorParam())
    original_fn = suffix_dedup._kinds_of_windows
    monkeypatch.setattr(suffix_dedup, "_kinds_of_windows", record_input_size)
    rng = random.Random(0)
    passage = random_words(rng, 40)
    line = random_words(rng, 12)
    texts = (
        random_words(rng, 9) + passage + random_words(rng, 30) + line + [str(n)]
        for n in range(900)
    )
    rows = [
        *enumerate(map(" ".join, texts)),
        *[(5000, " ".join(random_words(rng, 50)))] * 500,
    ]
    assert_matches_reference(documents(spark, rows), shard_bytes=20_000)
    assert 0 < max_input_bytes.value < 3 * 20_000


def test_handles_intra_document_repeats_overlaps_and_split_utf8_characters(spark):
    rows = [
        (1, "aaaaaa"),
        (2, "abcéx"),
        (3, "abcèy"),
        (4, "a"),
        (5, "aaab"),
        (6, ""),
        (7, None),
    ]
    deduped_rows = (
        remove_repeated_bytes(documents(spark, rows), min_bytes=4)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in deduped_rows] == [
        "a",
        "abcéx",
        "\ufffdy",
        "a",
        "aaab",
        "",
        None,
    ]
    assert bytes(deduped_rows[2].kept) == b"\xa8y"


def test_query_counts_and_digests_match_sliding_window_reference(spark, small_dir):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")
    )
    ids, texts = zip(*rows, strict=True)
    expected = [
        {
            "doc_id": doc_id,
            "n_bytes": n_bytes,
            "n_removed": n_removed,
            "n_spans": len(spans),
            "kept_sha256": hashlib.sha256(kept_bytes).hexdigest(),
        }
        for doc_id, (n_bytes, n_removed, kept_bytes, spans) in zip(
            ids, reference_suffix_dedup(texts), strict=True
        )
    ]
    assert_same_rows(queries.suffix_array_dedup(spark, small_dir), expected)
