"""Group rare spelling variants in a corpus under their more frequent canonical forms.

Two words are *neighbours* if their Levenshtein distance is 1, measured in code points. Neighbours
always share one half, so the vocabulary is sharded with word halves as blocking keys, and each
shard is searched with an FM-index. Oversized blocks are split recursively on the rest of the word,
which keeps shards small even when many words share a prefix or suffix.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    left,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    right,
    shiftright,
    struct,
    translate,
    when,
    xxhash64,
)

from formbook.llm.fm_index import FmIndex
from formbook.sources.storage import ScratchSpace

WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"

_QUERY_BATCH_SIZE = 4096


@dataclass(frozen=True)
class VariantSettings:
    """Words need at least ``min_length`` code points and ``min_count`` occurrences. A word is a
    variant of a neighbour that is at least ``min_ratio`` times as frequent. ``shard_words`` is the
    target number of words per index and does not affect the results.
    """

    min_length: int = 6
    min_count: int = 5
    min_ratio: int = 5
    shard_words: int = 20_000

    def __post_init__(self):
        if self.min_length < 1 or self.min_ratio <= 1:
            raise ValueError("min_length must be at least 1, and min_ratio more than 1")


def extract_word_occurrences(docs: DataFrame, pattern: str = WORD_PATTERN) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every match of ``pattern``, lowercasing only A-Z."""
    word = col("word")
    lowercased = when(octet_length(word) == length(word), lower(word)).otherwise(
        translate(word, string.ascii_uppercase, string.ascii_lowercase)
    )
    matches = explode(regexp_extract_all("text", lit(pattern), 0)).alias("word")
    return docs.select("doc_id", matches).withColumn("word", lowercased)


def group_spelling_variants(
    occurrences: DataFrame, settings: VariantSettings = VariantSettings()
) -> DataFrame:
    """Return one row per ``word`` in ``occurrences`` that meets the length and count thresholds.

    ``n`` counts its occurrences and ``n_near`` its neighbours. ``form`` is its most frequent
    neighbour, or null if that one does not meet ``min_ratio``; ``form_n`` is the form's count.
    Following forms transitively leads to the ``root``, which identifies the group. A word without
    a form is its own root.

    Ties are broken by code point order. Duplicate rows are counted and null words are ignored.
    No other column is read.
    """
    with ScratchSpace(occurrences.sparkSession, "spelling-variants") as scratch:
        vocabulary = scratch.store(
            occurrences.where(length("word") >= settings.min_length)
            .groupBy("word")
            .agg(count("*").alias("n"))
            .where(col("n") >= settings.min_count)
        )
        most_frequent = F.min(struct((-col("near_n")).alias("rarity"), "near")).alias(
            "best"
        )
        neighbours = find_similar_words(vocabulary, settings.shard_words, scratch)
        neighbours = neighbours.groupBy("word").agg(
            count("*").alias("n_near"), most_frequent
        )
        is_variant = -col("best.rarity") >= settings.min_ratio * col("n")
        words = scratch.store(
            vocabulary.join(neighbours, "word", "left").select(
                "word",
                when(is_variant, col("best.near")).alias("form"),
                "n",
                coalesce("n_near", lit(0)).alias("n_near"),
                when(is_variant, -col("best.rarity")).alias("form_n"),
            )
        )
        resolved = words.join(_resolve_canonical_forms(words, scratch), "word", "left")
        root = coalesce("root", "word").alias("root")
        return scratch.keep(
            resolved.select("word", "form", root, "n", "n_near", "form_n")
        )


def find_similar_words(
    vocabulary: DataFrame, shard_words: int, scratch: ScratchSpace
) -> DataFrame:
    """Pair each ``word`` with every neighbour (``near``) and that neighbour's count (``near_n``)."""

    def search_shard(shard: pa.Table) -> pa.Table:
        shard = shard.group_by(["word", "n"], use_threads=False).aggregate([])
        words, matches = shard["word"].to_pylist(), []
        index = FmIndex(words)
        for offset in range(0, len(words), _QUERY_BATCH_SIZE):
            queries, neighbours = index.near(words[offset : offset + _QUERY_BATCH_SIZE])
            matches.append([offset + queries, neighbours])
        queries, neighbours = map(shard.take, np.hstack(matches))
        return pa.table(
            {
                "word": queries["word"],
                "near": neighbours["word"],
                "near_n": neighbours["n"],
            }
        )

    blocks = _blocks(vocabulary, shard_words, scratch)
    num_shards = max(1, math.ceil(blocks.count() / shard_words))
    sharded = blocks.select(pmod("block", lit(num_shards)).alias("shard"), "word", "n")
    pairs = sharded.groupBy("shard").applyInArrow(
        search_shard, "word string, near string, near_n long"
    )
    return pairs.distinct()


def _blocks(
    vocabulary: DataFrame, max_block_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Assign blocking keys to words so that any two neighbours share at least one block.

    Words in a block share a prefix of ``head`` and a suffix of ``tail`` code points, with ``gap`` or
    ``gap + 1`` in between. A gap of one cannot be split further, but admits only a few words.
    """
    lengths = explode(array(length("word"), length("word") - 1)).alias("gap")
    pending = vocabulary.select("*", lengths).withColumns(
        {"head": lit(0), "tail": lit(0)}
    )
    final_blocks = []
    while not final_blocks or not pending.isEmpty():
        bisected = _bisect_gaps(pending)
        block_sizes = bisected.groupBy("block").count().where(col("count") > 1)
        candidates = scratch.store(bisected.join(scratch.store(block_sizes), "block"))
        needs_split = (col("count") > max_block_size) & (col("gap") > 1)
        final_blocks.append(candidates.where(~needs_split))
        pending = candidates.where(needs_split)
    return reduce(DataFrame.union, final_blocks)


def _bisect_gaps(words: DataFrame) -> DataFrame:
    """Emit two rows per input row: for an edit in the first half of its gap, and in the second."""
    head = col("head")
    gap = col("gap")
    tail = col("tail")
    left_len = shiftright(gap, 1)
    right_len = shiftright(gap + 1, 1)
    halves = array(
        array(head, left_len, tail + right_len), array(head + left_len, right_len, tail)
    )
    fields = (
        col("half")[i].alias(name) for i, name in enumerate(("head", "gap", "tail"))
    )
    bisected = words.withColumn("half", explode(halves)).select("word", "n", *fields)
    blocking_key = xxhash64(head, gap, left("word", head), right("word", tail))
    return bisected.withColumn("block", blocking_key)


def _resolve_canonical_forms(words: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Resolve each variant to its root by pointer jumping, doubling the hops in each iteration."""
    roots = words.where(isnotnull("form")).select("word", col("form").alias("root"))
    while True:
        next_hops = scratch.store(
            roots.join(roots.toDF("root", "further"), "root", "left")
        )
        if next_hops.where(isnotnull("further")).isEmpty():
            return roots
        roots = next_hops.select("word", coalesce("further", "root").alias("root"))
