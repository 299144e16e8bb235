import random
from bisect import bisect_left
from collections import Counter
from itertools import combinations, groupby

import pytest

from formbook.llm.packing import (
    optimal_bucket_limits,
    pack_into_batches,
    build_padded_batches,
    with_input_ids,
)
from tests.llm.corpora import documents, make_edge_case_corpus

OPTIONS = {"max_length": 100, "buckets": 4, "token_budget": 450}


def padded_size(histogram, limits):
    return sum(count * limits[bisect_left(limits, n)] for n, count in histogram.items())


@pytest.fixture(scope="module")
def packed(spark, encoding):
    return pack_into_batches(
        documents(spark, make_edge_case_corpus(0)), encoding, **OPTIONS
    )


@pytest.mark.parametrize("seed", range(30))
def test_bucket_limits_minimize_padding(seed):
    rng = random.Random(seed)
    lengths = sorted(rng.sample(range(1, 60), rng.randint(1, 12)))
    num_buckets = seed % 5 + 1
    histogram = {length: rng.choice([1, 1, 3, 50, 10**11]) for length in lengths}
    limits = optimal_bucket_limits(histogram, num_buckets)
    candidates = combinations(lengths[:-1], min(num_buckets, len(lengths)) - 1)
    assert len(limits) <= num_buckets
    min_size = min(
        padded_size(histogram, [*lower_limits, lengths[-1]])
        for lower_limits in candidates
    )
    assert padded_size(histogram, limits) == min_size


def test_every_token_is_in_exactly_one_sequence(packed, plain_ids):
    encoded = [(doc_id, plain_ids(text)) for doc_id, text in make_edge_case_corpus(0)]
    chunks = (
        (d, n, ids[n : n + 100]) for d, ids in encoded for n in range(0, len(ids), 100)
    )
    rows = with_input_ids(packed).collect()
    actual = Counter((r.doc_id, r.piece, r.n_tokens, *r.input_ids) for r in rows)
    assert actual == Counter(
        (doc_id, n // 100, len(ids), *ids) for doc_id, n, ids in chunks
    )


def test_batches_are_full_and_within_token_budget(packed):
    rows = packed.orderBy("batch_id", "slot").collect()
    limits = optimal_bucket_limits(Counter(row.n_tokens for row in rows), 4)
    batches = [list(batch) for _, batch in groupby(rows, lambda row: row.batch_id)]
    last_batch_ids = {row.bucket: row.batch_id for row in rows}.values()
    for batch_id, batch in enumerate(batches):
        assert [(row.batch_id, row.slot) for row in batch] == [
            (batch_id, n) for n in range(len(batch))
        ]
        (bucket,) = {bisect_left(limits, row.n_tokens) for row in batch}
        assert {(row.bucket, row.padded_length) for row in batch} == {
            (bucket, limits[bucket])
        }
        free_slots = 450 // limits[bucket] - len(batch)
        assert free_slots >= 0 if batch_id in last_batch_ids else free_slots == 0


def test_packing_is_independent_of_partitioning(spark, set_conf, encoding, packed):
    expected = packed.orderBy("batch_id", "slot").collect()
    set_conf("spark.sql.shuffle.partitions", "3")
    repacked_df = pack_into_batches(
        documents(spark, make_edge_case_corpus(0)[::-1], 5), encoding, **OPTIONS
    )
    assert repacked_df.orderBy("batch_id", "slot").collect() == expected


def test_sequences_in_a_batch_are_padded_to_equal_length(packed):
    sequences = {
        (row.batch_id, row.slot): row for row in with_input_ids(packed).collect()
    }
    for batch in build_padded_batches(packed, pad_id=-1).collect():
        for slot, ids in enumerate(batch.input_ids):
            row = sequences.pop((batch.batch_id, slot))
            assert ids == row.input_ids + [-1] * (batch.padded_length - row.n_tokens)
            assert (batch.doc_ids[slot], batch.lengths[slot]) == (
                row.doc_id,
                row.n_tokens,
            )
    assert not sequences
