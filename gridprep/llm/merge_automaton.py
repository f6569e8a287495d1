"""A deterministic automaton that accepts exactly the token sequences that BPE produces.

Construction starts from a single state with a self-loop for every symbol. Each merge (u, v), in
order, adds a *gadget* (Berglund, Martens and van der Merwe, 2024): an arc uv parallel to every path
u, v, and a new target state for the u arcs, which is a copy of their old target without the v arc.
Every word then corresponds to exactly one path, whose arc labels are the word's tokens.

A dense transition table would need a cell for every pair of tokens. Instead, each state stores only
its missing arcs and falls back to the state it was copied from. Labels are numbered so that the
arcs a gadget excludes (v and all later tokens that extend v to the right) form a contiguous range.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd

from gridprep.llm.arrays import lengths_to_offsets, concat_ranges

START_STATE = 0
Merge = tuple[int, int, int]


def _label_ranges(
    symbols: Sequence[int], merges: Sequence[Merge], n_tokens: int
) -> tuple:
    """Return each token's label and the size of each gadget's excluded range, which starts at v."""
    sizes = [1] * n_tokens
    labels = [0] * n_tokens
    gap_sizes = []
    for left, right, merged in reversed(merges):
        labels[merged] = sizes[left]
        sizes[left] += sizes[merged]
        gap_sizes.append(sizes[right])
    for prev_symbol, symbol in pairwise(symbols):
        labels[symbol] = labels[prev_symbol] + sizes[prev_symbol]
    for left, _, merged in merges:
        labels[merged] += labels[left]
    return np.array(labels), np.array(gap_sizes[::-1], np.int64)


@dataclass(frozen=True)
class Transitions:
    """Sparse transition table. State g belongs to the g-th gadget, whose u determines its `row`."""

    target: np.ndarray
    label: np.ndarray
    row: np.ndarray
    fallback: np.ndarray
    gap_starts: np.ndarray
    gap_stops: np.ndarray
    gap_since: np.ndarray

    @classmethod
    def compile(
        cls, symbols: Sequence[int], merges: Sequence[Merge], n_tokens: int
    ) -> tuple["Transitions", np.ndarray]:
        """Build the table and a mask of the merges whose path u, v still existed when applied."""
        target = [START_STATE] * n_tokens
        initial_target = [START_STATE] * n_tokens
        copied_states, fallback = [], [START_STATE]
        for state, (left, right, merged) in enumerate(merges, 1):
            target[merged] = initial_target[merged] = target[right]
            copied_states.append(target[left])
            fallback.append(initial_target[left])
            target[left] = state

        left_tokens, right_tokens, _ = np.array(merges, np.int64).reshape(-1, 3).T
        label, gap_sizes = _label_ranges(symbols, merges, n_tokens)
        row = np.append(0, left_tokens * n_tokens)
        starts = np.append(-1, row[1:] + label[right_tokens])
        gap_states = np.argsort(starts, kind="stable")
        starts, stops = (
            starts[gap_states],
            (starts + np.append(0, gap_sizes))[gap_states],
        )
        is_outermost = starts >= np.maximum.accumulate(np.append(-1, stops[:-1]))
        gaps = (column[is_outermost] for column in (starts, stops, gap_states))
        table = cls(np.array(target), label, row, np.array(fallback), *gaps)
        return table, table.has_arc(np.array(copied_states, np.int64), right_tokens)

    def has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Check whether each state has an arc for its token. If so, it leads to `target[token]`."""
        is_present = np.ones(len(states), bool)
        pending = np.flatnonzero(states != START_STATE)
        states = states[pending]
        labels = self.label[tokens]
        while len(pending):
            cells = self.row[states] + labels[pending]
            gap_indices = np.searchsorted(self.gap_starts, cells, "right") - 1
            is_missing = (cells < self.gap_stops[gap_indices]) & (
                self.gap_since[gap_indices] <= states
            )
            is_present[pending[is_missing]] = False
            states = self.fallback[states]
            is_active = ~is_missing & (states != START_STATE)
            pending = pending[is_active]
            states = states[is_active]
        return is_present


@dataclass(frozen=True)
class MergeAutomaton:
    """A transition table plus a trie for finding the tokens that match at each word position."""

    transitions: Transitions
    trie: pd.Index
    token_at_node: np.ndarray
    token_lengths: np.ndarray

    @classmethod
    def compile(
        cls, symbols: Sequence[int], merges: Sequence[Merge]
    ) -> "MergeAutomaton":
        """Build the automaton from base symbol IDs and rank-ordered (left, right, merged) merges."""
        n_tokens = max([*symbols, *(merged for *_, merged in merges)]) + 1
        known_tokens = set(symbols)
        for left, right, merged in merges:
            if (
                left not in known_tokens
                or right not in known_tokens
                or merged in known_tokens
            ):
                raise ValueError(
                    "each token must come from one merge of earlier tokens"
                )
            known_tokens.add(merged)
        transitions, usable_mask = Transitions.compile(symbols, merges, n_tokens)

        token_symbols = {symbol: (symbol,) for symbol in symbols}
        for (left, right, merged), is_usable in zip(merges, usable_mask, strict=True):
            if is_usable and left in token_symbols and right in token_symbols:
                token_symbols[merged] = token_symbols[left] + token_symbols[right]
        edges, terminal_nodes = {}, []
        for sequence in token_symbols.values():
            node = 0
            for symbol in sequence:
                node = edges.setdefault(node * n_tokens + symbol, len(edges) + 1)
            terminal_nodes.append(node)
        token_at_node = np.full(len(edges) + 1, -1)
        lengths = np.zeros(n_tokens, np.int64)
        token_at_node[terminal_nodes] = list(token_symbols)
        lengths[list(token_symbols)] = list(map(len, token_symbols.values()))
        return cls(transitions, pd.Index(list(edges)), token_at_node, lengths)

    def _spelled(
        self, symbols: np.ndarray, word_stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and ID of every token that matches within a word."""
        starts = np.arange(len(symbols))
        nodes = np.zeros_like(symbols)
        length = 0
        matches = []
        while len(starts):
            edge_keys = nodes * len(self.token_lengths) + symbols[starts + length]
            nodes = self.trie.get_indexer(edge_keys) + 1
            length = length + 1
            tokens = self.token_at_node[nodes]
            matches.append((starts[tokens >= 0], tokens[tokens >= 0]))
            is_active = (nodes > 0) & (starts + length < word_stops[starts])
            starts = starts[is_active]
            nodes = nodes[is_active]
        return tuple(map(np.concatenate, zip(*matches, strict=True)))

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words `symbols[offsets[i] : offsets[i + 1]]` into tokens and their offsets.

        All words are processed together, one symbol per step. Each prefix has a unique path, so it
        is enough to store the last arc of each prefix and backtrack from the end of the word.
        """
        if not len(symbols):
            return symbols, offsets
        lengths = np.diff(offsets)
        starts, tokens = self._spelled(symbols, np.repeat(offsets[1:], lengths))
        depths = concat_ranges(0, lengths).astype(np.min_scalar_type(lengths.max()))[
            starts
        ]
        order = np.argsort(depths, kind="stable")
        starts = starts[order]
        tokens = tokens[order]
        last_arc = np.empty_like(symbols)
        for low, high in pairwise(lengths_to_offsets(np.bincount(depths)).tolist()):
            positions = starts[low:high]
            arcs = tokens[low:high]
            if low:
                states = self.transitions.target[last_arc[positions - 1]]
                is_valid = self.transitions.has_arc(states, arcs)
                positions = positions[is_valid]
                arcs = arcs[is_valid]
            last_arc[positions + self.token_lengths[arcs] - 1] = arcs

        on_path = np.zeros(len(symbols), bool)
        word_starts = offsets[:-1]
        positions = offsets[1:] - 1
        while (in_word := positions >= word_starts).any():
            word_starts = word_starts[in_word]
            positions = positions[in_word]
            on_path[positions] = True
            positions = positions - self.token_lengths[last_arc[positions]]
        return last_arc[on_path], lengths_to_offsets(on_path)[offsets]
