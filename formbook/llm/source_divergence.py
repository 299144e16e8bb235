"""Term distribution divergence between same-language sources, and each source's distinctive terms.

All arithmetic uses integers, so results do not depend on partitioning. Given a vocabulary of ``V``
terms with ``N`` total occurrences, a term that occurs ``count`` times has the *smoothed frequency*
``1 + floor(10**9 * (count + 2) / (N + 2 * V))``. The *per-term divergence* of frequencies ``p`` and
``q`` is ``floor((p - q)**2 / (p + q))``, the summand of the triangular discrimination.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from formbook.llm.frequent_terms import (
    find_frequent_terms,
    count_terms_by_source,
    select_null_as_empty,
)
from formbook.operators.groups import top_n_per_group
from formbook.sources.storage import ScratchSpace

FIXED_POINT_SCALE = 10**9
PSEUDO_COUNT = 2

# Approximate tile dimensions. Each tile compares two panels (hash buckets of sources) on a term slice.
_SOURCES_PER_TILE = 128
_TERMS_PER_TILE = 2048

_SOURCE_KEY = ["lang", "source"]


@dataclass(frozen=True)
class SourceAudit:
    """Two tables with columns ``lang``, ``source``, ``item``, ``value`` and a per-source ``rank``.

    In ``pairs``, the items are all other sources in the language, with the divergence summed over
    the vocabulary. In ``terms``, they are the terms overrepresented in the source whose frequency
    diverges most from the language-wide frequency.
    """

    pairs: DataFrame
    terms: DataFrame


def audit_sources(
    docs: DataFrame, min_documents: int = 10, top_terms: int = 10
) -> SourceAudit:
    """Compare sources on terms that occur in at least ``min_documents`` documents of their language.

    Items are ranked by descending value, with ties broken by UTF-8 order. A null text, ``lang`` or
    ``source`` is treated as an empty string, and duplicate rows are counted. A source with no
    vocabulary terms has a uniform distribution; if a language's vocabulary is empty, all its
    divergences are 0. A language with one source has no pairs. No other column is read.
    """
    with ScratchSpace(docs.sparkSession, "source-audit") as scratch:
        vocabulary = find_frequent_terms(docs, min_documents)
        counts = scratch.store(count_terms_by_source(docs, vocabulary))
        sources = scratch.store(_compute_source_totals(docs, vocabulary, counts))
        frequency = _smoothed_frequency(col("count"), col("total"))
        frequencies = counts.join(sources, _SOURCE_KEY).withColumn("share", frequency)

        ordering = desc("value"), "item"
        rank = row_number().over(Window.partitionBy(*_SOURCE_KEY).orderBy(*ordering))
        pairs = _compute_pairwise_divergences(frequencies, sources).withColumn(
            "rank", rank
        )
        distinctive_terms = _find_distinctive_terms(frequencies, counts, sources)
        terms = top_n_per_group(
            distinctive_terms, _SOURCE_KEY, ordering, top_terms, "rank"
        )
        return SourceAudit(scratch.keep(pairs), scratch.keep(terms))


def _compute_source_totals(
    docs: DataFrame, vocabulary: DataFrame, counts: DataFrame
) -> DataFrame:
    """Return each source's ``total`` in-vocabulary term count and its language's vocabulary size."""
    zero_counts = select_null_as_empty(docs, *_SOURCE_KEY).withColumn("count", lit(0))
    return (
        zero_counts.unionByName(counts.drop("term"))
        .groupBy(*_SOURCE_KEY)
        .agg(F.sum("count").alias("total"))
        .join(
            vocabulary.groupBy("lang").agg(F.count("*").alias("vocabulary")),
            "lang",
            "left",
        )
        .fillna(0, "vocabulary")
    )


def _smoothed_frequency(count: Column, total: Column) -> Column:
    # Cast to decimal because a count above nine billion would overflow a long when scaled.
    scaled = (count + PSEUDO_COUNT).cast("decimal(20, 0)") * FIXED_POINT_SCALE
    smoothed_total = greatest(total + PSEUDO_COUNT * col("vocabulary"), lit(1))
    return 1 + call_function("div", scaled, smoothed_total)


def _find_distinctive_terms(
    frequencies: DataFrame, counts: DataFrame, sources: DataFrame
) -> DataFrame:
    lang_totals = sources.groupBy("lang", "vocabulary").agg(
        F.sum("total").alias("total")
    )
    lang_counts = (
        counts.groupBy("lang", "term")
        .agg(F.sum("count").alias("count"))
        .join(lang_totals, "lang")
    )
    baseline = lang_counts.select(
        "lang", "term", _smoothed_frequency(col("count"), col("total")).alias("usual")
    )
    excess = col("share") - col("usual")
    divergence = call_function("div", excess * excess, col("share") + col("usual"))
    overrepresented = frequencies.join(baseline, ["lang", "term"]).where(excess > 0)
    return overrepresented.select(
        *_SOURCE_KEY, col("term").alias("item"), divergence.alias("value")
    )


def _compute_pairwise_divergences(
    frequencies: DataFrame, sources: DataFrame
) -> DataFrame:
    """Partition each language's source-term matrix into tiles and sum their partial divergences.

    The matrix is sparse: a null-term row holds a source's default frequency for unobserved terms.
    """
    panel_counts = sources.groupBy("lang").agg(
        ceil(F.count("*") / _SOURCES_PER_TILE).alias("panels")
    )
    num_slices = 1 + floor(col("vocabulary") / _TERMS_PER_TILE)
    observed = frequencies.withColumn("slice", pmod(xxhash64("term"), num_slices))
    defaults = sources.withColumn("share", _smoothed_frequency(lit(0), col("total")))
    defaults = defaults.withColumn("slice", explode(sequence(lit(0), num_slices - 1)))
    panel = pmod(xxhash64("source"), col("panels"))
    other_panel = col("other")
    return (
        observed.unionByName(defaults, allowMissingColumns=True)
        .join(panel_counts, "lang")
        .withColumn("other", explode(sequence(lit(0), col("panels") - 1)))
        .withColumns(
            {"low": least(panel, other_panel), "high": greatest(panel, other_panel)}
        )
        .withColumn("panel", panel)
        .drop("count", "total", "panels", "other")
        .groupBy("lang", "slice", "low", "high")
        .applyInArrow(
            _compute_tile_divergences,
            "lang string, source string, item string, value long",
        )
        .groupBy(*_SOURCE_KEY, "item")
        .agg(F.sum("value").alias("value"))
    )


def _compute_tile_divergences(key: tuple, tile: pa.Table) -> pa.Table:
    """Compute the partial divergence of each source pair in one tile.

    Slice 0 counts the whole vocabulary as unobserved, and each slice corrects for its own terms.
    """

    def term_divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // (p + q)

    _, term_slice, low_panel, high_panel = (part.as_py() for part in key)
    sources = tile.filter(tile["term"].is_null())
    observed = tile.filter(tile["term"].is_valid())
    default_freqs = sources["share"].to_numpy()
    panel = sources["panel"].to_numpy()
    terms = observed["term"].combine_chunks().dictionary_encode()
    freqs = np.repeat(default_freqs[:, np.newaxis], len(terms.dictionary), axis=1)
    source_idx = pc.index_in(observed["source"], sources["source"]).to_numpy()
    freqs[source_idx, terms.indices.to_numpy()] = observed["share"].to_numpy()

    pair_mask = np.triu((panel[:, np.newaxis] != panel) | (low_panel == high_panel), 1)
    sums = [
        term_divergence(row, freqs[mask]).sum(axis=1)
        for row, mask in zip(freqs, pair_mask)
    ]
    left_idx, right_idx = np.nonzero(pair_mask)
    default_weight = (
        0 if term_slice else sources["vocabulary"][0].as_py()
    ) - freqs.shape[1]
    values = np.concatenate(sums) + default_weight * term_divergence(
        default_freqs[left_idx], default_freqs[right_idx]
    )
    symmetric_pairs = sources.select(_SOURCE_KEY).take(np.append(left_idx, right_idx))
    symmetric_pairs = symmetric_pairs.append_column(
        "item", sources["source"].take(np.append(right_idx, left_idx))
    )
    return symmetric_pairs.append_column("value", [np.tile(values, 2)])
