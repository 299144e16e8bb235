"""Convert documents to globally ordered sets of word n-grams for storage in prefix trees.

N-grams are identified by 64-bit hashes. Three lossless reductions cut the number and size of sets:

1. Texts that share too few n-grams with the whole corpus to reach the threshold are filtered out.
2. Identical sets are deduplicated.
3. N-grams that occur in exactly the same sets are merged into one weighted *run*, and rare runs
   are ordered first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    log2,
    monotonically_increasing_id,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from formbook.llm import arrays
from formbook.llm.fingerprints import count_fingerprint_matches
from formbook.llm.frames import (
    TEXT_KEY,
    broadcast_if_small,
    select_keyed_texts,
    make_text_udf,
)
from formbook.llm.parcels import FingerprintRecords
from formbook.llm.words import WHITESPACE_LOWER_RULE, TokenizedBatch, limit_batch_bytes
from formbook.sources.storage import ScratchSpace

# Sentinel owner for an n-gram that occurs in several texts of the same batch.
_MULTIPLE_OWNERS = 0


@dataclass(frozen=True)
class NgramSets:
    """The n-gram sets of a corpus.

    Attributes:
        sizes: ``n_shingles`` for every input row.
        members: The ``set_id`` of each text that may have a match.
        distinct: The deduplicated sets that may be similar to another set. Has ``set_id``,
            ``size``, ``anchor`` (the smallest shared hash, which similar sets are likely to have
            in common) and the ascending ``runs``. Each run has its ``weight`` and ``rest``, the
            total weight of that run and all later ones.
    """

    sizes: DataFrame
    members: DataFrame
    distinct: DataFrame


def build_ngram_sets(
    docs: DataFrame, ngram: int, percent: int, scratch: ScratchSpace
) -> NgramSets:
    """Build the n-gram sets of ``docs``, pruned for a Jaccard threshold of ``percent``."""
    if ngram < 1 or not 1 <= percent <= 100:
        raise ValueError("ngram must be at least 1, and percent from 1 to 100")
    texts = select_keyed_texts(docs)
    set_size_udf = make_text_udf(
        lambda batch: pa.array(_hash_distinct_ngrams(batch, ngram)[1]), "long"
    )
    sizes = scratch.store(
        texts.select(*TEXT_KEY, set_size_udf("text").alias("n_shingles"))
    )
    total_ngrams = sizes.agg(F.sum("n_shingles")).first()[0] or 0
    candidates = (
        sizes.groupBy("text_hash")
        .agg(F.min("n_shingles").alias("size"))
        .join(
            count_fingerprint_matches(texts, total_ngrams, _SharedNgramMatcher(ngram)),
            "text_hash",
        )
        .where(100 * col("count") >= percent * col("size"))
    )
    candidates = broadcast_if_small(scratch.store(candidates.select("text_hash")))
    sets = _sets(texts.join(candidates, "text_hash", "left_semi"), ngram)
    sets = scratch.store(sets.withColumn("row_no", monotonically_increasing_id()))
    set_ids = scratch.store(sets.groupBy("digest").agg(F.min("row_no").alias("set_id")))
    canonical_ids = broadcast_if_small(set_ids.select("set_id"))
    distinct_sets = sets.withColumnRenamed("row_no", "set_id").join(
        canonical_ids, "set_id", "left_semi"
    )
    elements = distinct_sets.select("set_id", "size", explode("ngrams").alias("ngram"))
    return NgramSets(
        sizes=sizes,
        members=sets.join(set_ids, "digest").select(*TEXT_KEY, "set_id"),
        distinct=scratch.store(
            _aggregate_runs(
                elements, scratch.store(_assign_ngram_runs(elements)), percent
            )
        ),
    )


def _hash_distinct_ngrams(texts: pa.Array, ngram: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-gram hashes in ascending order, and the count per text."""
    hashes, counts = TokenizedBatch(texts, WHITESPACE_LOWER_RULE).ngrams(
        ngram, short_texts=True
    )
    for text_ngrams in np.split(hashes, np.cumsum(counts)):
        text_ngrams.sort()
    text_indices = arrays.parent_indices(counts)
    first_indices, _ = arrays.find_runs(text_indices, hashes)
    return hashes[first_indices], np.bincount(
        text_indices[first_indices], minlength=len(texts)
    )


@dataclass(frozen=True)
class _SharedNgramMatcher:
    """Matcher that emits a text's hash once for each n-gram it shares with another row."""

    ngram: int
    owner = finding = ("text_hash",)

    def entries(self, batch: pa.RecordBatch) -> FingerprintRecords:
        hashes, sizes = _hash_distinct_ngrams(batch["text"], self.ngram)
        return FingerprintRecords(
            hashes, np.repeat([batch["text_hash"].to_numpy()], sizes, axis=1)
        )

    def against_witnesses(
        self, owners: np.ndarray, representatives: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        # A hot n-gram occurs in several sampled rows, so it is shared even for its representative.
        return np.ones(owners.shape[1], bool), owners

    def within_batch(
        self, entries: FingerprintRecords
    ) -> tuple[FingerprintRecords, FingerprintRecords]:
        hashes, owners = entries
        shared, codes = arrays.find_duplicates(hashes)
        matched = FingerprintRecords(hashes[shared], owners[:, shared])
        owners[:, shared] = _MULTIPLE_OWNERS
        duplicates = np.delete(shared, np.unique(codes, return_index=True)[1])
        return (
            FingerprintRecords(
                np.delete(hashes, duplicates), np.delete(owners, duplicates, axis=1)
            ),
            matched,
        )

    def across_batches(self, entries: FingerprintRecords) -> np.ndarray:
        owners = entries.facts[:, arrays.find_duplicates(entries.fingerprints)[0]]
        return owners[:, owners[0] != _MULTIPLE_OWNERS]


def _sets(texts: DataFrame, ngram: int) -> DataFrame:
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches):
            hashes, sizes = _hash_distinct_ngrams(batch["text"], ngram)
            offsets = arrays.sizes_to_offsets(sizes)
            digests = [
                xxhash.xxh3_128_digest(ngram_set)
                for ngram_set in np.split(hashes, offsets[1:-1])
            ]
            keys = {name: batch[name] for name in TEXT_KEY}
            ngrams = pa.ListArray.from_arrays(offsets, hashes)
            yield pa.record_batch(
                {**keys, "size": sizes, "digest": digests, "ngrams": ngrams}
            )

    schema = "doc_id long, text_hash long, size long, digest binary, ngrams array<long>"
    return texts.mapInArrow(shingle, schema)


def _assign_ngram_runs(elements: DataFrame) -> DataFrame:
    """Assign each shared n-gram a run id: a log-frequency byte, then a hash of its set ids."""
    frequency = shiftleft(floor(log2("holders")), 56)
    run = frequency.bitwiseOR(shiftrightunsigned("holders_hash", 8))
    return (
        elements.groupBy("ngram")
        .agg(
            count("*").alias("holders"),
            bit_xor(xxhash64("set_id")).alias("holders_hash"),
        )
        .where(col("holders") > 1)
        .select("ngram", run.alias("run"))
    )


def _aggregate_runs(
    elements: DataFrame, ngram_runs: DataFrame, percent: int
) -> DataFrame:
    suffix_window = Window.partitionBy("set_id").orderBy(desc("run"))
    runs = sort_array(collect_list(struct("run", "weight", "rest")))
    return (
        elements.join(ngram_runs, "ngram")
        .groupBy("set_id", "size", "run")
        .agg(count("*").alias("weight"), F.min("ngram").alias("anchor"))
        .withColumn("rest", F.sum("weight").over(suffix_window))
        .groupBy("set_id", "size")
        .agg(F.min("anchor").alias("anchor"), runs.alias("runs"))
        .where(100 * col("runs")[0]["rest"] >= percent * col("size"))
    )
