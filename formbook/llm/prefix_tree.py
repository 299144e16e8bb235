"""A prefix tree for the similarity join between one block of n-gram sets and its probe sets.

A set is represented as ascending *runs*. A run groups the n-grams that occur in exactly the same
sets, and its weight is their count. N-grams unique to one set count only towards that set's size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from formbook.llm import arrays


class SimilarityMatches(NamedTuple):
    """A stored set, the sets similar to it, and the number of n-grams each shares with it."""

    stored: int
    partners: np.ndarray
    overlaps: np.ndarray


class _Probes(NamedTuple):
    """The probe sets at a node, their overlap with the path to it, and their next run's index."""

    sets: np.ndarray
    overlaps: np.ndarray
    cursors: np.ndarray

    def where(self, mask: np.ndarray) -> _Probes:
        return _Probes(self.sets[mask], self.overlaps[mask], self.cursors[mask])


class PrefixTree:
    """A path-compressed trie of the rows of ``sets`` that are marked ``is_stored``.

    Paths are sorted lexicographically, so a node is a range of paths with a common prefix. Sets
    are identified by their row number.
    """

    def __init__(self, sets: pa.Table, percent: int):
        runs = sets["runs"].combine_chunks()
        self._percent = percent
        self._sizes = sets["size"].to_numpy()
        self._lengths = arrays.list_sizes(runs)
        self._offsets, set_indices = arrays.sizes_to_offsets(
            self._lengths
        ), arrays.parent_indices(self._lengths)
        distinct_runs, self._ranks = np.unique(
            runs.flatten().field("run"), return_inverse=True
        )
        self._weights = runs.flatten().field("weight").to_numpy()
        self._weight_before = arrays.sizes_to_offsets(self._weights)
        self._keys = set_indices << 32 | self._ranks
        self._weight_on_edge = np.zeros(len(distinct_runs), np.int64)

        suffix_weights = self._rest(set_indices, np.arange(len(set_indices)))
        self._in_prefix = 100 * suffix_weights >= percent * self._sizes[set_indices]
        self._prefix_holders = np.sort(
            (self._ranks << 32 | set_indices)[self._in_prefix]
        )

        stored = np.flatnonzero(sets["is_stored"].to_numpy())
        self._paths = np.array(
            sorted(stored, key=lambda set_index: self._path(set_index).tolist()),
            np.int64,
        )
        self._forks = np.array(
            [self._common_start(*pair) for pair in pairwise(self._paths)], int
        )

    def links(self, labels: np.ndarray) -> Iterator[SimilarityMatches]:
        """Probe the tree with all sets at once and yield the similar pairs whose ``labels`` differ.

        An edge's overlap is computed once for all paths below it. A probe is pruned as soon as its
        remaining weight, or that of those paths, is too small to reach the threshold. The caller
        may merge labels between results to skip comparing sets that are already connected.
        """
        stack = [
            (low, high, 0, None) for low, high in self._children(0, len(self._paths), 0)
        ]
        while stack:
            low, high, depth, probes = stack.pop()
            subtree_sets = self._paths[low:high]
            first_set = self._paths[low]
            probes = self._prefix_sharers(subtree_sets) if probes is None else probes
            probes = probes.where(self._may_link(probes, subtree_sets, depth, labels))
            if not len(probes.sets):
                continue
            branch_depth = self._forks[low : high - 1].min(
                initial=self._lengths[first_set]
            )
            probes = self._follow(
                probes, self._offsets[first_set] + np.arange(depth, branch_depth)
            )
            terminal_sets = subtree_sets[self._lengths[subtree_sets] == branch_depth]
            for stored in terminal_sets:
                is_similar = self._suffices(
                    probes.overlaps, probes.sets, self._sizes[stored]
                )
                matches = probes.where(
                    is_similar & (labels[probes.sets] != labels[stored])
                )
                if len(matches.sets):
                    yield SimilarityMatches(stored, matches.sets, matches.overlaps)
            children = self._children(low + len(terminal_sets), high, branch_depth)
            stack.extend((*child, branch_depth, probes) for child in children)

    def _path(self, set_index: int) -> np.ndarray:
        return self._ranks[self._offsets[set_index] : self._offsets[set_index + 1]]

    def _common_start(self, left: int, right: int) -> int:
        length = min(self._lengths[left], self._lengths[right])
        mismatches = np.flatnonzero(
            self._path(left)[:length] != self._path(right)[:length]
        )
        return mismatches.min(initial=length)

    def _children(self, low: int, high: int, depth: int) -> list[tuple[int, int]]:
        if low == high:
            return []
        boundaries = low + 1 + np.flatnonzero(self._forks[low : high - 1] == depth)
        return list(pairwise([low, *boundaries, high]))

    def _rest(self, sets: np.ndarray, cursors: np.ndarray) -> np.ndarray:
        return (
            self._weight_before[self._offsets[sets + 1]] - self._weight_before[cursors]
        )

    def _suffices(
        self, overlaps: np.ndarray, sets: np.ndarray, other_size: int
    ) -> np.ndarray:
        return 100 * overlaps >= self._percent * (
            self._sizes[sets] + other_size - overlaps
        )

    def _prefix_sharers(self, subtree_sets: np.ndarray) -> _Probes:
        """Select a subtree's probes by prefix filtering: similar sets share a prefix run."""
        run_indices = arrays.concat_ranges(
            self._offsets[subtree_sets], self._lengths[subtree_sets]
        )
        ranks = np.unique(self._ranks[run_indices[self._in_prefix[run_indices]]])
        start, stop = np.searchsorted(
            self._prefix_holders, [ranks << 32, (ranks + 1) << 32]
        )
        sets = np.unique(
            self._prefix_holders[arrays.concat_ranges(start, stop - start)] & 0xFFFFFFFF
        )
        return _Probes(sets, np.zeros_like(sets), self._offsets[sets])

    def _may_link(
        self, probes: _Probes, subtree_sets: np.ndarray, depth: int, labels: np.ndarray
    ) -> np.ndarray:
        max_path_remaining = self._rest(
            subtree_sets, self._offsets[subtree_sets] + depth
        ).max()
        probe_remaining = self._rest(probes.sets, probes.cursors)
        max_overlaps = probes.overlaps + np.minimum(probe_remaining, max_path_remaining)
        is_candidate = self._suffices(
            max_overlaps, probes.sets, self._sizes[subtree_sets].min()
        )
        if (labels[subtree_sets] == labels[subtree_sets[0]]).all():
            is_candidate &= labels[probes.sets] != labels[subtree_sets[0]]
        return is_candidate

    def _follow(self, probes: _Probes, edge: np.ndarray) -> _Probes:
        """Advance each probe past the last run of ``edge``, adding the weight of shared runs."""
        ranks = self._ranks[edge]
        cursors = np.searchsorted(self._keys, probes.sets << 32 | ranks[-1], "right")
        steps = cursors - probes.cursors
        self._weight_on_edge[ranks] = self._weights[edge]
        shared_weights = self._weight_on_edge[
            self._ranks[arrays.concat_ranges(probes.cursors, steps)]
        ]
        self._weight_on_edge[ranks] = 0
        return _Probes(
            probes.sets,
            probes.overlaps + arrays.segment_sums(shared_weights, steps),
            cursors,
        )
