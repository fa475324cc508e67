"""A double-array trie (Aoe, 1989) over integer sequences, with vectorized traversal.

From state ``s``, label ``c`` transitions to ``t = base[s] + c`` if ``check[t] == s``. Each symbol
is encoded as a few one-byte labels, because transition rows over a small alphabet pack densely.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from casewright.llm.arrays import sizes_to_offsets

ROOT = 0

_LABEL_BITS = 8
_N_LABELS = 1 << _LABEL_BITS
# The number of trailing slots searched when placing a node with multiple children.
_SEARCH_WIDTH = 4 * _N_LABELS


def _first_fit(labels: list[int], offsets: list[int]) -> Iterator[int]:
    """For each row of labels, yield the first base in the search window with no slot collisions."""
    window_start, used_mask = _N_LABELS, 0
    for start, end in pairwise(offsets):
        collision_mask = row_mask = 0
        for label in labels[start:end]:
            collision_mask |= used_mask >> label
            row_mask |= 1 << label
        shift = (~collision_mask & (collision_mask + 1)).bit_length() - 1
        yield window_start + shift
        used_mask |= row_mask << shift
        window_shift = max(used_mask.bit_length() - _SEARCH_WIDTH, 0)
        window_start = window_start + window_shift
        used_mask = used_mask >> window_shift


def _choose_bases(parents: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Assign each node a base, given edges sorted by parent. Single-child nodes fill the gaps."""
    fan_out = np.bincount(parents, minlength=len(parents) + 1)
    bases = np.zeros(len(fan_out), np.int64)
    is_single = fan_out[parents] == 1
    branching_rows = (
        labels[~is_single].tolist(),
        sizes_to_offsets(fan_out[fan_out > 1]).tolist(),
    )
    bases[fan_out > 1] = list(_first_fit(*branching_rows))
    n_single = int(is_single.sum())
    is_free = np.ones(bases.max() + _N_LABELS + n_single, bool)
    is_free[:_N_LABELS] = is_free[bases[parents[~is_single]] + labels[~is_single]] = (
        False
    )
    bases[parents[is_single]] = np.flatnonzero(is_free)[:n_single] - labels[is_single]
    return bases


class DoubleArrayTrie:
    """A trie of the keys ``symbols[offsets[n]:offsets[n + 1]]``, with symbols below ``n_symbols``.

    Attributes:
        accepting: The accepting state of each key.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, n_symbols: int):
        self._shifts = range(0, max(n_symbols - 1, 1).bit_length(), _LABEL_BITS)[::-1]
        edges, terminal_nodes = self._edges(symbols, offsets)
        parents = edges >> _LABEL_BITS
        labels = edges & (_N_LABELS - 1)
        bases = _choose_bases(parents, labels)
        states = np.append(ROOT, bases[parents] + labels)
        self._base = np.zeros(states.max() + _N_LABELS, np.int32)
        self._check = np.full(len(self._base), -1, np.int32)
        self._base[states], self._check[states[1:]] = bases, states[parents]
        self.accepting = states[terminal_nodes].astype(np.int32)

    @property
    def n_states(self) -> int:
        return len(self._base)

    def _spelled(self, symbols: np.ndarray) -> Iterator[np.ndarray]:
        return (symbols >> shift & (_N_LABELS - 1) for shift in self._shifts)

    def _edges(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return packed (parent, label) of nodes 1, 2, ... in BFS order and each key's end node."""
        lengths = np.diff(offsets)
        levels = [np.zeros(0, np.int64)]
        nodes = np.zeros(len(lengths), np.int64)
        n_nodes = 1
        for depth in range(lengths.max(initial=0)):
            keys = np.flatnonzero(lengths > depth)
            for labels in self._spelled(symbols[offsets[keys] + depth]):
                level, inverse = np.unique(
                    nodes[keys] << _LABEL_BITS | labels, return_inverse=True
                )
                nodes[keys], n_nodes = n_nodes + inverse, n_nodes + len(level)
                levels.append(level)
        return np.concatenate(levels), nodes

    def advance(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and next states of matching cursors. Negative symbols never match."""
        has_transition = symbols >= 0
        for labels in self._spelled(symbols):
            next_states = self._base.take(states) + labels
            has_transition &= self._check.take(next_states) == states
            states = next_states
        matched_indices = np.flatnonzero(has_transition)
        return matched_indices, states.take(matched_indices)
