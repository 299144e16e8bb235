"""Find terms with a minimum document frequency per language, using iceberg prefix refinement.

Most distinct terms in a corpus are rare. A term's document frequency never exceeds that of its
prefixes, so short byte prefixes are counted first, and only those that reach the threshold are
extended and counted again. This prunes rare terms before they are shuffled.

Terms are runs of ASCII letters and non-ASCII characters, with A-Z lowercased. Every row counts as a
document, including duplicates. A null ``text``, ``lang`` or ``source`` is treated as an empty string.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    length,
    lit,
    substring,
    xxhash64,
)

from formbook.llm import arrays
from formbook.llm.frames import broadcast_if_small
from formbook.llm.words import TokenizationRule, TokenizedBatch, limit_batch_bytes
from formbook.sources.storage import ScratchSpace

PREFIX_BYTES = (4, 8, 16, 32)

_FULL_TERM_BYTES = 2**31 - 1
_TERM_RULE = TokenizationRule(
    bytes(b for b in range(128) if not chr(b).isalpha()), lower_ascii=True
)


def find_frequent_terms(
    docs: DataFrame, min_documents: int = 10, prefix_bytes: Sequence[int] = PREFIX_BYTES
) -> DataFrame:
    """Return ``lang``, ``term`` and ``documents`` for terms in at least ``min_documents`` documents.

    ``prefix_bytes`` lists the prefix lengths counted before full terms. It only affects performance.
    """
    prefix_sizes = sorted({*prefix_bytes, _FULL_TERM_BYTES})
    if prefix_sizes[0] < 1:
        raise ValueError("a prefix has at least one byte")
    with ScratchSpace(docs.sparkSession, "frequent-terms") as scratch:
        candidates_df = counts_df = scratch.store(
            _count_prefix_documents(docs, prefix_sizes)
        )
        full_term_dfs = []
        for size in prefix_sizes:
            prefix = substring("term", 1, size)
            frequent_df = scratch.store(
                candidates_df.groupBy("lang", prefix.alias("term"))
                .agg(F.sum(f"documents_{size}").alias("documents"))
                .where(col("documents") >= min_documents)
            )
            is_extendable = length("term") >= size
            full_term_dfs.append(frequent_df.where(~is_extendable))
            # Hash collisions are harmless: a false positive is recounted and pruned at the next level.
            hashes_df = frequent_df.where(is_extendable).select(
                xxhash64("lang", "term").alias("hash")
            )
            if hashes_df.isEmpty():
                break
            matches_prefix = xxhash64("lang", prefix) == col("hash")
            candidates_df = counts_df.where(is_extendable).join(
                broadcast_if_small(hashes_df), matches_prefix, "semi"
            )
        terms_df = reduce(DataFrame.union, full_term_dfs)
        return scratch.keep(terms_df.withColumn("term", col("term").cast("string")))


def count_terms_by_source(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Count the materialized ``terms`` by ``lang`` and ``source``, omitting zero counts."""

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = TokenizedBatch(batch["text"], _TERM_RULE)
        vocabulary, codes = tokens.vocabulary()
        langs, sources = (
            batch[name].dictionary_encode() for name in ("lang", "source")
        )
        lang_ids, source_ids = (
            column.indices.to_numpy().repeat(tokens.counts)
            for column in (langs, sources)
        )
        shape = len(langs.dictionary), len(vocabulary) + 1, len(sources.dictionary)
        group_keys = np.sort(np.ravel_multi_index((lang_ids, codes, source_ids), shape))
        group_starts, counts = arrays.find_runs(group_keys)
        lang_ids, term_ids, source_ids = np.unravel_index(
            group_keys[group_starts], shape
        )
        term_starts, num_sources = arrays.find_runs(lang_ids, term_ids)
        source_counts = arrays.make_struct_list_array(
            num_sources, source=sources.dictionary.take(source_ids), count=counts
        )
        key_columns = langs.dictionary.take(lang_ids[term_starts]), vocabulary.cast(
            pa.binary()
        ).take(term_ids[term_starts])
        return pa.record_batch([*key_columns, source_counts], ["lang", "term", "uses"])

    # Nest the per-source counts so that each (lang, term) is shuffled only once per batch.
    schema = "lang string, term binary, uses array<struct<source: string, count: long>>"
    hashes_df = broadcast_if_small(terms.select(xxhash64("lang", "term").alias("hash")))
    return (
        select_null_as_empty(docs, "lang", "source", "text")
        .mapInArrow(
            lambda batches: map(count_batch, limit_batch_bytes(batches)), schema
        )
        .withColumn("term", col("term").cast("string"))
        .join(hashes_df, xxhash64("lang", "term") == col("hash"), "semi")
        .repartition("lang", "term")
        .select("lang", "term", inline("uses"))
        .groupBy("lang", "source", "term")
        .agg(F.sum("count").alias("count"))
        .join(terms.select("lang", "term"), ["lang", "term"])
    )


def select_null_as_empty(docs: DataFrame, *columns: str) -> DataFrame:
    """Select the given string columns, replacing nulls with empty strings."""
    return docs.select(*(coalesce(name, lit("")).alias(name) for name in columns))


def _count_prefix_documents(docs: DataFrame, prefix_sizes: Sequence[int]) -> DataFrame:
    """Return each batch's terms with one partial document count per prefix size.

    When several terms in a document share a prefix, only the first counts that document. Summing
    over terms and batches therefore gives distinct document counts, without rescanning the texts.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches):
            tokens = TokenizedBatch(batch["text"], _TERM_RULE)
            vocabulary, codes = tokens.vocabulary()
            order = pc.sort_indices(vocabulary)
            vocabulary = vocabulary.cast(pa.binary()).take(order)
            codes = np.argsort(order)[codes]
            doc_term_keys = np.sort(arrays.parent_indices(tokens.counts) << 32 | codes)
            doc_ids, term_ids = np.divmod(
                doc_term_keys[arrays.find_runs(doc_term_keys)[0]], 2**32
            )
            langs = batch["lang"].dictionary_encode()
            group_keys = (
                langs.indices.to_numpy().astype(np.int64)[doc_ids] << 32 | term_ids
            )
            group_keys = pa.array(group_keys).dictionary_encode()
            group_ids, (group_langs, group_terms) = (
                group_keys.indices.to_numpy(),
                np.divmod(group_keys.dictionary, 2**32),
            )
            columns = {
                "lang": langs.dictionary.take(group_langs),
                "term": vocabulary.take(group_terms),
            }

            # Skip terms that share a prefix with the previous sorted term in the same document.
            doc_counts = np.bincount(group_ids)
            duplicates = 1 + np.flatnonzero(doc_ids[1:] == doc_ids[:-1])
            for size in prefix_sizes:
                prefixes = pc.binary_slice(vocabulary, 0, size)
                prefix_ids = arrays.sizes_to_offsets(
                    np.array(pc.not_equal(prefixes[1:], prefixes[:-1]))
                )
                duplicates = duplicates[
                    prefix_ids[term_ids[duplicates]]
                    == prefix_ids[term_ids[duplicates - 1]]
                ]
                duplicate_counts = np.bincount(
                    group_ids[duplicates], minlength=len(doc_counts)
                )
                columns[f"documents_{size}"] = (doc_counts - duplicate_counts).astype(
                    np.int32
                )
            yield pa.record_batch(columns)

    count_fields = ", ".join(f"documents_{size} int" for size in prefix_sizes)
    texts_df = select_null_as_empty(docs, "lang", "text")
    return texts_df.mapInArrow(
        count_batches, f"lang string, term binary, {count_fields}"
    )
