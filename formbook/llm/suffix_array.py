"""Non-recursive suffix array construction by grouping (Baier, "Linear-time suffix sorting", 2016).

A suffix's *Lyndon prefix* extends to the start of the next smaller suffix. Phase one partitions the
suffixes into ordered groups with equal Lyndon prefixes, from the highest group to the lowest. Phase
two sorts the suffixes within each group, starting from the smallest suffix.

Each suffix is processed once per phase. Independent groups are processed in a single vectorized
step, so NumPy sorts a megabyte of typical text in a few thousand steps, and in far fewer if the
input consists of separate partitions that are sorted together.
"""

from __future__ import annotations

import numpy as np

from formbook.llm import arrays

DELIMITER = 0

# Per partition, each step examines about this factor times sqrt(partition size) suffixes.
_GROUPING_REACH = 0.7
_EMITTING_REACH = 1.5


def build_suffix_array(text: np.ndarray, sizes: np.ndarray | None = None) -> np.ndarray:
    """Return the start positions of all suffixes of ``text`` in lexicographic order.

    ``text`` holds any number of strings of small positive integers, with a ``DELIMITER`` before,
    between and after them. Suffixes that are equal up to a delimiter keep their text order.
    If ``sizes`` is given, ``text`` is a concatenation of such texts (partitions) with those sizes,
    and their suffix arrays are concatenated in the same order.
    """
    bounds = arrays.sizes_to_offsets([len(text)] if sizes is None else sizes)
    if (text[bounds[:-1]] != DELIMITER).any() or (
        text[bounds[1:] - 1] != DELIMITER
    ).any():
        raise ValueError("each text must begin and end with the delimiter")
    groups = LyndonGroups(text, bounds)
    return _induce_suffix_order(
        groups.group, groups.following, text == DELIMITER, bounds
    )


class LyndonGroups:
    """The suffixes of a delimited text, grouped by their Lyndon prefixes.

    For each suffix, ``group`` is the number of suffixes in lower groups, and ``following`` is the
    end of its Lyndon prefix. Each delimiter forms its own group.

    Suffixes are initially grouped by their first symbol. ``previous`` and ``following`` form a
    doubly linked list of the suffixes in unprocessed groups. By the time a group is processed, all
    larger suffixes have been unlinked, so ``previous`` points to the previous smaller suffix. That
    suffix's known prefix is extended by the group's prefix, moving it to the top of its own group.
    """

    def __init__(self, text: np.ndarray, bounds: np.ndarray):
        positions = np.arange(len(text))
        partition_ids = arrays.parent_indices(np.diff(bounds))
        bucket_keys = partition_ids * (int(text.max()) + 1) + text
        bucket_keys, self._members = np.divmod(
            np.sort(bucket_keys << 32 | positions), 2**32
        )
        starts, sizes = arrays.find_runs(
            bucket_keys, positions * (text[self._members] == DELIMITER)
        )
        self._slot = np.empty_like(positions)
        self._group_end = (starts + sizes).repeat(sizes)
        self._slot[self._members] = positions
        self.group = starts.repeat(sizes)[self._slot]
        self.previous = positions - 1
        self.following = positions + 1

        low = bounds[:-1] + np.bincount(partition_ids[text == DELIMITER])
        high = bounds[1:]
        while (active := low < high).any():
            low, high = low[active], high[active]
            first = self._first_independent(low, high)
            self._promote(
                *self._finish(
                    np.sort(self._members[arrays.concat_ranges(first, high - first)])
                )
            )
            high = first

    def _first_independent(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return, per partition, the start of a range of independent groups ending at ``high``.

        No group in the range is adjacent in the linked list to a higher group in the range.
        """
        lookahead = 1 + (_GROUPING_REACH * np.sqrt(high - low)).astype(np.int64)
        boundary_group = self.group[
            self._members[np.maximum(low, high - lookahead) - 1]
        ]
        first = np.minimum(
            self.group[self._members[high - 1]], self._group_end[boundary_group]
        )
        sizes = high - first
        suffixes = self._members[arrays.concat_ranges(first, sizes)]
        groups = self.group[suffixes]
        prev_groups = self.group[self.previous[suffixes]]
        next_groups = self.group[self.following[suffixes]]
        lower_neighbours = np.maximum(
            prev_groups * (prev_groups < groups), next_groups * (next_groups < groups)
        )
        highest_dependent = np.maximum.reduceat(
            lower_neighbours, sizes.cumsum() - sizes
        )
        return np.maximum(first, self._group_end[highest_dependent])

    def _finish(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unlink whole groups and return the previous smaller suffixes with their extension ranks.

        A rank encodes which group's prefix extends the suffix and how many times in a row it occurs.
        """
        predecessors = self.previous[suffixes]
        is_boundary = np.ones(len(suffixes) + 1, bool)
        is_boundary[1:-1] = predecessors[1:] != suffixes[:-1]
        (run_bounds,) = is_boundary.nonzero()
        first, last = run_bounds[:-1], run_bounds[1:] - 1
        prev_smaller = predecessors[first]
        successors = self.following[suffixes[last]]
        self.following[prev_smaller], self.previous[successors] = (
            successors,
            prev_smaller,
        )
        return prev_smaller, self.group[suffixes[first]] + last - first

    def _promote(self, suffixes: np.ndarray, extension_ranks: np.ndarray) -> None:
        """Move suffixes to the top of their groups, forming one new group per extension rank."""
        keys = self.group[suffixes] << 32 | extension_ranks
        order = keys.argsort()
        suffixes, keys = suffixes[order], keys[order]
        old_groups = keys >> 32
        starts, moved_counts = arrays.find_runs(old_groups)
        new_ends = self._group_end[old_groups[starts]] - moved_counts
        slots = arrays.concat_ranges(new_ends, moved_counts)
        self._group_end[old_groups[starts]] = new_ends

        vacated = self._slot[suffixes]
        self._members[vacated] = -1
        displaced = self._members[slots]
        displaced = displaced[displaced >= 0]
        vacated = vacated[vacated < self._group_end[old_groups]]
        self._members[vacated], self._slot[displaced] = displaced, vacated
        self._members[slots], self._slot[suffixes] = suffixes, slots

        starts, sizes = arrays.find_runs(keys)
        self.group[suffixes] = slots[starts].repeat(sizes)
        self._group_end[slots[starts]] = slots[starts] + sizes


def _induce_suffix_order(
    group: np.ndarray,
    prefix_ends: np.ndarray,
    is_delimiter: np.ndarray,
    bounds: np.ndarray,
) -> np.ndarray:
    """Sort each group by the suffix after its Lyndon prefix, which is smaller and so placed first."""
    non_delimiters = np.flatnonzero(~is_delimiter)
    by_prefix_end = (
        np.sort(prefix_ends[non_delimiters] << 32 | non_delimiters) & 0xFFFFFFFF
    )
    offsets = arrays.sizes_to_offsets(
        np.bincount(prefix_ends[non_delimiters], minlength=len(group))
    )
    suffix_array = np.full(len(group), -1)
    next_free_slot = np.arange(len(group))
    suffix_array[group[is_delimiter]] = np.flatnonzero(is_delimiter)

    cursor, end = bounds[:-1], bounds[1:]
    lookahead = 1 + (_EMITTING_REACH * np.sqrt(end - cursor)).astype(np.int64)
    while (active := cursor < end).any():
        cursor = cursor[active]
        end = end[active]
        lookahead = lookahead[active]
        stop = np.minimum(cursor + lookahead, end)
        slots = arrays.concat_ranges(cursor, stop - cursor)
        empty_slots = np.concatenate([slots[suffix_array[slots] < 0], end[-1:]])
        stop = np.minimum(stop, empty_slots[empty_slots.searchsorted(cursor)])
        placed = suffix_array[arrays.concat_ranges(cursor, stop - cursor)]
        cursor = stop

        first = offsets[placed]
        induced = by_prefix_end[
            arrays.concat_ranges(first, offsets[placed + 1] - first)
        ]
        keys = np.sort(group[induced] << 32 | np.arange(len(induced)))
        starts, sizes = arrays.find_runs(keys >> 32)
        target_groups = keys[starts] >> 32
        suffix_array[arrays.concat_ranges(next_free_slot[target_groups], sizes)] = (
            induced[keys & 0xFFFFFFFF]
        )
        next_free_slot[target_groups] += sizes
    return suffix_array
