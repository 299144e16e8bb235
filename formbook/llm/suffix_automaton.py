"""A suffix automaton over the words of one reference shard (Blumer et al., 1985)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from formbook.llm.words import TokenizedBatch

_ROOT_STATE = 0


class SuffixAutomaton(NamedTuple):
    """Accepts every word sequence that occurs inside one of a shard's passages.

    Each state represents the sequences with the same set of end positions. Per state, ``length`` is
    the length of the longest sequence, ``link`` is the suffix link, and ``first_doc`` is the
    smallest id of a document containing the sequences. ``edges`` holds the sorted transition keys,
    encoded as ``state << 32 | word``, and ``targets`` holds their destination states.
    """

    vocabulary: pa.Array
    edges: np.ndarray
    targets: np.ndarray
    length: np.ndarray
    link: np.ndarray
    first_doc: np.ndarray

    @classmethod
    def of(cls, passages: pa.Array, doc_ids: np.ndarray) -> SuffixAutomaton:
        """Build the automaton, in time and space proportional to the number of words."""
        order = np.argsort(doc_ids, kind="stable")
        words = TokenizedBatch(passages.take(order))
        vocabulary, symbols = words.vocabulary()
        # Append an out-of-vocabulary separator to each passage so that no match spans two passages.
        symbols = np.insert(symbols, words.offsets[1:], len(vocabulary))
        symbol_doc_ids = np.repeat(doc_ids[order], words.counts + 1)
        transitions, length, link, first_doc = _build_states(
            symbols.tolist(), symbol_doc_ids.tolist()
        )
        edges = np.fromiter(
            (s << 32 | w for s, outgoing in enumerate(transitions) for w in outgoing),
            np.int64,
        )
        targets = np.fromiter(
            (target for outgoing in transitions for target in outgoing.values()),
            np.int32,
        )
        order = np.argsort(edges)
        state_arrays = (
            np.array(length, np.int32),
            np.array(link, np.int32),
            np.array(first_doc, np.int64),
        )
        return cls(vocabulary, edges[order], targets[order], *state_arrays)

    def matching_statistics(
        self, words: TokenizedBatch, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match with an earlier document ending at each word.

        A document is earlier if its id is less than the text's id in ``doc_ids``. All texts advance
        in lockstep, each following one transition or one suffix link per step.
        """
        symbols = pc.index_in(words.values(), self.vocabulary).fill_null(-1).to_numpy()
        match_lengths = np.zeros(len(words), np.int32)
        position = words.offsets[:-1].copy()
        end = words.offsets[1:]
        state, current_length = np.zeros((2, len(end)), np.int64)
        active = np.flatnonzero(position < end)
        while len(active):
            current_state = state[active]
            edge_key = current_state << 32 | symbols[position[active]]
            edge_idx = np.minimum(
                np.searchsorted(self.edges, edge_key), len(self.edges) - 1
            )
            target = self.targets[edge_idx]
            fallback = np.maximum(self.link[current_state], _ROOT_STATE)
            can_extend = (self.edges[edge_idx] == edge_key) & (
                self.first_doc[target] < doc_ids[active]
            )
            state[active] = np.where(can_extend, target, fallback)
            current_length[active] = np.where(
                can_extend, current_length[active] + 1, self.length[fallback]
            )
            advancing = active[can_extend | (current_state == _ROOT_STATE)]
            match_lengths[position[advancing]] = current_length[advancing]
            position[advancing] += 1
            active = active[position[active] < end[active]]
        return match_lengths


def _build_states(
    symbols: list[int], doc_ids: list[int]
) -> tuple[list, list, list, list]:
    """Build the states and transitions with the online construction algorithm.

    ``doc_ids`` must be in ascending order, so that a state's first document has the smallest id.
    """
    transitions = [{}]
    length = [0]
    link = [-1]
    first_doc = [0]

    def add_state(
        outgoing: dict, max_length: int, suffix_link: int, doc_id: int
    ) -> int:
        transitions.append(outgoing)
        length.append(max_length)
        link.append(suffix_link)
        first_doc.append(doc_id)
        return len(transitions) - 1

    last = _ROOT_STATE
    for symbol, doc_id in zip(symbols, doc_ids, strict=True):
        state = last
        last = add_state({}, length[last] + 1, _ROOT_STATE, doc_id)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = link[state]
        if state < 0:
            continue
        target = transitions[state][symbol]
        if length[target] == length[state] + 1:
            link[last] = target
            continue
        clone = add_state(
            transitions[target].copy(),
            length[state] + 1,
            link[target],
            first_doc[target],
        )
        link[target] = link[last] = clone
        while state >= 0 and transitions[state][symbol] == target:
            transitions[state][symbol] = clone
            state = link[state]
    return transitions, length, link, first_doc
