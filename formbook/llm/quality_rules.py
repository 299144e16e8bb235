"""Heuristic quality filtering: a table of thresholds, compiled into one Spark projection.

Only built-in expressions are used, so the filter runs in the scan's stage without any shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from formbook.llm.frames import with_struct_fields
from formbook.llm.words import WORD_PATTERN, split_on_whitespace


class Threshold(NamedTuple):
    """Inclusive bounds for a quality metric. A bound of None is not enforced."""

    measure: str
    minimum: float | None = None
    maximum: float | None = None


# Mostly the thresholds from Rae et al., "Scaling language models" (2021), appendix A.1.
THRESHOLDS = (
    Threshold("n_words", minimum=50),
    Threshold("mean_word_length", 3, 10),
    Threshold("symbol_ratio", maximum=0.1),
    Threshold("alphabetic_ratio", minimum=0.8),
    Threshold("capitals_ratio", maximum=0.5),
    Threshold("stop_word_ratio", minimum=0.02),
    Threshold("repeat_word_ratio", maximum=0.5),
    Threshold("dup_line_ratio", maximum=0.3),
    Threshold("bullet_line_ratio", maximum=0.9),
    Threshold("ellipsis_line_ratio", maximum=0.3),
)

# Common stop words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the be to of and that have with a in is it for on as was
    der die das und den von zu mit ist nicht sich des auf für ein eine
    le la les de et un une du en est que qui dans pour par sur
    el los las y del se por con no para al lo su es
    """.split())

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_BULLET_LINE_PATTERN = r"^\s*[-*•‣◦]"
_ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\s*$"


def apply_quality_rules(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add quality metrics, the names of the ``failed`` metrics, and a ``kept`` flag to each row.

    Words are split on ASCII whitespace, and blank lines are ignored. The counts are ``n_words``,
    ``word_chars`` (code points in words), ``n_symbols``, ``n_lines``, ``n_dup_lines`` (duplicates
    of an earlier line) and ``n_repeat_words`` (words covered by a trigram that occurs more than
    once in the text). A threshold may refer to a count or a ratio. Stop words are matched as
    given, capitalised, and in uppercase.

    For null or blank text, all counts and ratios are 0 and the thresholds still apply.
    """

    def evaluate_rules(counts: Column) -> Column:
        metrics = _quality_metrics(counts)
        if unknown := {rule.measure for rule in thresholds} - set(metrics):
            raise ValueError(
                f"Unknown measures {sorted(unknown)}; choose from {list(metrics)}"
            )
        failures = (
            when(_violates_threshold(metrics[r.measure], r), r.measure)
            for r in thresholds
        )
        failed = array_compact(array(*failures).cast("array<string>"))
        results = {**metrics, "failed": failed, "kept": size(failed) == 0}
        return struct(*(value.alias(name) for name, value in results.items()))

    return with_struct_fields(
        docs, _bind_once(_counts(coalesce("text", lit("")), stop_words), evaluate_rules)
    )


def _violates_threshold(value: Column, rule: Threshold) -> Column:
    return (value < lit(rule.minimum)) | (value > lit(rule.maximum))


def _quality_metrics(counts: Column) -> dict[str, Column]:
    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / greatest(counts[denominator], lit(1))

    count_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_lines",
        "n_dup_lines",
        "n_repeat_words",
    )
    return {name: counts[name] for name in count_names} | {
        "mean_word_length": ratio("word_chars", "n_words"),
        "symbol_ratio": ratio("n_symbols", "n_words"),
        "alphabetic_ratio": ratio("n_alphabetic_words", "n_words"),
        "capitals_ratio": ratio("n_capitals", "word_chars"),
        "stop_word_ratio": ratio("n_stop_words", "n_words"),
        "repeat_word_ratio": ratio("n_repeat_words", "n_words"),
        "dup_line_ratio": ratio("n_dup_lines", "n_lines"),
        "bullet_line_ratio": ratio("n_bullet_lines", "n_lines"),
        "ellipsis_line_ratio": ratio("n_ellipsis_lines", "n_lines"),
    }


def _counts(text: Column, stop_words: Collection[str]) -> Column:
    stop_word_variants = sorted(
        {variant for w in stop_words for variant in (w, w.capitalize(), w.upper())}
    )

    def compute_counts(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_alphabetic_words": regexp_count(text, lit(r"\p{L}\S*")),
            "n_stop_words": _count_matching(
                words, lambda word: word.isin(stop_word_variants)
            ),
            "n_repeat_words": when(
                size(words) > 3, _repeated_trigram_words(words)
            ).otherwise(0),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": _count_matching(
                lines, lambda line: line.rlike(_BULLET_LINE_PATTERN)
            ),
            "n_ellipsis_lines": _count_matching(
                lines, lambda line: line.rlike(_ELLIPSIS_LINE_PATTERN)
            ),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return _bind_once(
        struct(split_on_whitespace(text).alias("words"), lines.alias("lines")),
        compute_counts,
    )


def _repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, using a sort to scale to very long texts.

    Hashes sort much faster, so they select the candidates; comparing words rules out collisions.
    """

    def pack_hash_and_start(start: Column) -> Column:
        trigram_hash = F.hash(words[start], words[start + 1], words[start + 2])
        return shiftleft(trigram_hash.cast("long"), 32) + start

    def lookup_trigram(key: Column) -> Column:
        start = key.bitwiseAND(2**32 - 1)
        trigram = concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return struct(trigram.alias("phrase"), start.alias("start"))

    keys = transform(sequence(lit(0), size(words) - 3), pack_hash_and_start)
    candidates = _filter_duplicates_by_prefix(keys, lambda key: shiftright(key, 32))
    starts = _filter_duplicates_by_prefix(
        transform(candidates, lookup_trigram), lambda x: x["phrase"]
    )["start"]
    covered_positions = transform(
        starts, lambda start: array(start, start + 1, start + 2)
    )
    return size(array_distinct(flatten(covered_positions)))


def _filter_duplicates_by_prefix(
    values: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Return the values whose prefix is not unique. The prefix must be the leading sort key."""

    def filter_adjacent_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, index: Column) -> Column:
            prev_prefix, next_prefix = (
                get_prefix(get(sorted_values, index + offset)) for offset in (-1, 1)
            )
            return get_prefix(value).isin(prev_prefix, next_prefix)

        return F.filter(sorted_values, is_duplicate)

    return _bind_once(sort_array(values), filter_adjacent_duplicates)


def _count_matching(values: Column, condition: Callable[[Column], Column]) -> Column:
    return size(F.filter(values, condition))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]
