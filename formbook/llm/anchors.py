"""Anchors for sliding byte windows: sparse fingerprints that always match for equal windows.

A window's anchor is the minimum hash of its fixed-length substrings (winnowing: Schleimer,
Wilkerson and Aiken, 2003). Adjacent windows usually share an anchor and form a *run*.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from formbook.llm import arrays
from formbook.llm.words import concat_texts

# Number of windows hashed per chunk, sized so that temporary arrays fit in the CPU cache.
_WINDOWS_AT_ONCE = 2**15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class AnchorRuns(NamedTuple):
    """Runs of windows in ``text``, at offsets ``[first, stop)``, that share the same ``anchor``.

    A run can contain duplicate windows only if ``recurs`` is set, meaning its anchor occurs more
    than once in the run.
    """

    text: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def compute_anchor_runs(
    texts: pa.Array, window_size: int, anchor_bytes: int, seed: int = 0
) -> AnchorRuns:
    """Assign every ``window_size``-byte window to exactly one run, independently for each text."""
    data, offsets = concat_texts(texts)
    # Each window is compared with its predecessor, so prepend a padding byte for the first one.
    data, offsets, num_windows = (
        bytes(1) + data + bytes(8),
        offsets + 1,
        len(data) - window_size + 2,
    )
    chunks = [(np.empty(0, np.int64),) * 3]
    for start in range(1, num_windows, _WINDOWS_AT_ONCE):
        count = min(_WINDOWS_AT_ONCE, num_windows - start)
        hashes = _rolling_hashes(
            data, start - 1, count + window_size - anchor_bytes + 1, anchor_bytes, seed
        )
        min_hashes = _expand_window(
            hashes, 1, window_size - anchor_bytes + 1, np.minimum
        )
        is_run_start = min_hashes[1:] != min_hashes[:-1]
        is_run_start[
            offsets[slice(*offsets.searchsorted([start, start + count]))] - start
        ] = True
        # Positions where the anchor slid out of the window but another occurrence remains in it.
        repeats = start + np.flatnonzero(
            (hashes[:count] == min_hashes[:-1]) & ~is_run_start
        )
        chunks.append(
            (
                start + np.flatnonzero(is_run_start),
                min_hashes[1:][is_run_start].view(np.int64),
                repeats,
            )
        )
    run_starts, anchors, repeats = map(np.concatenate, zip(*chunks, strict=True))

    text_idx = offsets.searchsorted(run_starts, "right") - 1
    run_stops = np.minimum(
        np.append(run_starts, num_windows)[1:], offsets[text_idx + 1] - window_size + 1
    )
    has_repeat = repeats.searchsorted(run_starts) < repeats.searchsorted(run_stops)
    runs = (
        text_idx,
        run_starts - offsets[text_idx],
        run_stops - offsets[text_idx],
        anchors,
        has_repeat,
    )
    return AnchorRuns(*(column[run_starts < run_stops] for column in runs))


def _rolling_hashes(
    data: bytes, start: int, count: int, size: int, seed: int
) -> np.ndarray:
    """Hash the ``size`` bytes at each of ``count`` consecutive positions from ``start``."""

    def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left ^ (left >> 29)) * _HASH_MULTIPLIER + right

    load_bytes = min(size, 8)
    values = np.ndarray(count + size - load_bytes, "<u8", data, start, strides=(1,))
    values = arrays.splitmix64(
        (values & np.uint64(256**load_bytes - 1)) + np.uint64(seed)
    )
    return _expand_window(values, load_bytes, size, combine_hashes)


def _expand_window(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Widen sliding-window aggregates from ``width`` to ``target_width`` by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values
