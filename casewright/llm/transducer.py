"""A SentencePiece model compiled into weighted finite-state transducers.

Encoding is the shortest path, in the tropical semiring, through ``text ∘ N ∘ L ∘ G``:

* ``N``, the normaliser, rewrites characters and spaces. It is deterministic and unweighted.
* ``L``, the lexicon, is the closure of a trie that reads the characters of a piece and emits its
  id. A fallback arc reads any out-of-vocabulary character and emits its bytes.
* ``G``, the grammar, weights the pieces. In a unigram model, a piece costs its negative log
  probability. A BPE model has no probabilities, but its output is the unique path on which every
  adjacent pair of pieces is the BPE encoding of its own text, so ``G`` assigns infinite weight to
  all other pairs.

The composition is lazy: only the states reachable from the input are visited.
"""

import re
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd

from casewright.llm.arrays import (
    sizes_to_offsets,
    map_characters,
    mix64,
    mark_run_starts,
)
from casewright.llm.piece_model import (
    BPE,
    BYTE,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    PieceModel,
)

START, IN_WORD, IN_GAP = range(3)

# Extra cost of the unknown piece relative to the rarest known piece.
_UNKNOWN_TOKEN_PENALTY = 10
_PAIR_CACHE_SIZE = 1 << 21


class Normaliser:
    """The transducer ``N``: applies the model's character rules, then its whitespace rules."""

    def __init__(self, model: PieceModel):
        trie_bytes = int.from_bytes(model.character_rules[:4], "little")
        self._trie = np.frombuffer(
            model.character_rules[4 : 4 + trie_bytes], "<u4"
        ).tolist()
        self._replacements = model.character_rules[4 + trie_bytes :]
        prefix = SPACE_MARK * model.add_dummy_prefix
        # Maps state to (output, next state). Non-space characters are copied after the output.
        self._on_other = {
            START: (prefix, IN_WORD),
            IN_WORD: ("", IN_WORD),
            IN_GAP: (SPACE_MARK, IN_WORD),
        }
        if model.remove_extra_spaces:
            self._on_space = {
                START: ("", START),
                IN_WORD: ("", IN_GAP),
                IN_GAP: ("", IN_GAP),
            }
        else:
            self._on_space = {
                START: (prefix + SPACE_MARK, IN_WORD),
                IN_WORD: (SPACE_MARK, IN_WORD),
            }

    def _children(self, node: int) -> int:
        unit = self._trie[node]
        return node ^ (unit >> 10) << ((unit & 0x200) >> 6)

    def _longest_rule(self, word: bytes, start: int) -> tuple[bytes, int]:
        """Find the longest matching rule in the double-array trie, or copy the byte if none matches."""
        longest_match = (word[start : start + 1], start + 1)
        node = self._children(0)
        for pos in range(start, len(word)):
            unit = self._trie[node ^ word[pos]]
            if unit & 0x800000FF != word[pos]:
                break
            node = self._children(node ^ word[pos])
            if unit & 0x100:
                offset = self._trie[node] & 0x7FFFFFFF
                longest_match = (
                    self._replacements[offset : self._replacements.index(0, offset)],
                    pos + 1,
                )
        return longest_match

    def _rewrite_word(self, word: bytes) -> str:
        outputs, pos = [], 0
        while pos < len(word):
            output, pos = self._longest_rule(word, pos)
            outputs.append(output)
        return b"".join(outputs).decode()

    def rewrite_characters(self, text: str) -> str:
        """Apply the character rules. A literal ``SPACE_MARK`` is treated as a space."""
        if self._trie:
            words = text.split(" ")
            rewritten = {word: self._rewrite_word(word.encode()) for word in set(words)}
            text = " ".join(map(rewritten.get, words))
        return text.replace(SPACE_MARK, " ")

    def rewrite_spaces(self, text: str, state: int) -> str:
        result = ""
        for index, word in enumerate(text.split(" ")):
            if index:
                output, state = self._on_space[state]
                result += output
            if word:
                output, state = self._on_other[state]
                result += output + word
        return result


class Lattice(NamedTuple):
    """A text composed with the lexicon: states are text positions, and each arc emits a piece."""

    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray


class Lexicon:
    """The transducer ``L``. Fallback arcs emit the unknown piece."""

    def __init__(self, ids: dict[str, int], unknown_id: int):
        states = {"": 0}
        for text in ids:
            for end in range(len(text)):
                states.setdefault(text[: end + 1], len(states))
        # The arc at position n, keyed by its source state and character, leads to state n + 1.
        self._arcs = pd.Index(
            [states[text[:-1]] << 21 | ord(text[-1]) for text in states if text]
        )
        self._outputs = np.array([ids.get(text, -1) for text in states], np.int32)
        self._unknown = unknown_id

    def compose(self, characters: np.ndarray, ends: np.ndarray) -> Lattice:
        """Build the lattice by traversing the trie from all positions at once, bounded by ``ends``."""
        sources = np.arange(len(characters))
        states = np.zeros(len(characters), np.int64)
        arcs, length = [], 0
        while len(sources):
            states = (
                self._arcs.get_indexer(states << 21 | characters[sources + length]) + 1
            )
            pieces, length = self._outputs[states], length + 1
            if length == 1:
                pieces[pieces < 0] = self._unknown
            final = np.flatnonzero(pieces >= 0)
            arcs.append((sources[final], sources[final] + length, pieces[final]))
            active = np.flatnonzero((states > 0) & (sources + length < ends[sources]))
            sources, states = sources[active], states[active]
        return Lattice(*map(np.concatenate, zip(*arcs)))


class BpeMergeAcceptor:
    """The acceptor ``G`` of a BPE model. Its state is the last piece, and arcs are computed lazily."""

    def __init__(self, model: PieceModel, ids: dict[str, int]):
        self._size = len(model.pieces)
        scores = {text: model.pieces[piece_id].score for text, piece_id in ids.items()}
        merges = {
            ids[text[:split]] * self._size + ids[text[split:]]: score
            for text, score in scores.items()
            for split in range(1, len(text))
            if text[:split] in ids and text[split:] in ids
        }
        self._merges = pd.Index(list(merges), dtype=np.int64)
        self._merge_scores = np.array([*merges.values(), -np.inf], np.float32)
        # Indexed by (piece, merge step): the first and last symbols, and the next merge's score.
        shape = self._size, max(map(len, ids))
        self._first = np.zeros(shape, np.int32)
        self._last = np.zeros(shape, np.int32)
        self._next_score = np.full(shape, -np.inf, np.float32)
        self.reachable = {
            text: piece_id
            for text, piece_id in ids.items()
            if self._record(text, ids, scores)
        }
        self._remembered = None

    def _record(self, text: str, ids: dict[str, int], scores: dict[str, float]) -> bool:
        """Record the BPE merges that build a piece from characters; return False if unreachable."""
        symbols, piece_id = list(text), ids[text]
        if not all(symbol in ids for symbol in symbols):
            raise ValueError(f"the piece {text!r} has a character that is not a piece")
        for step in range(len(text)):
            self._first[piece_id, step], self._last[piece_id, step] = (
                ids[symbols[0]],
                ids[symbols[-1]],
            )
            pair_scores = [scores.get(a + b, -np.inf) for a, b in pairwise(symbols)]
            if (best_score := max(pair_scores, default=-np.inf)) == -np.inf:
                break
            self._next_score[piece_id, step], pos = best_score, pair_scores.index(
                best_score
            )
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return len(symbols) == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay each pair's merges by score, ties leftmost, and check none crosses the boundary."""
        is_valid = np.ones(len(left), bool)
        pairs = np.arange(len(left))
        left_step = np.zeros_like(pairs)
        right_step = np.zeros_like(pairs)
        while len(pairs):
            left_index = (left[pairs], left_step)
            right_index = (right[pairs], right_step)
            boundary_key = (
                self._last[left_index].astype(np.int64) * self._size
                + self._first[right_index]
            )
            boundary_score = self._merge_scores[self._merges.get_indexer(boundary_key)]
            left_score = self._next_score[left_index]
            right_score = self._next_score[right_index]
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            is_valid[pairs[crosses_boundary]] = False
            active = ~crosses_boundary & (np.maximum(left_score, right_score) > -np.inf)
            left_step = (left_step + (left_score >= right_score))[active]
            right_step = (right_step + (left_score < right_score))[active]
            pairs = pairs[active]
        return is_valid

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each ``right`` piece may follow the corresponding ``left`` piece."""
        if self._remembered is None:
            self._remembered = np.full(_PAIR_CACHE_SIZE, -1, np.int64)
        pair_keys = left.astype(np.int64) * self._size + right
        slots = mix64(pair_keys.view(np.uint64)).view(np.int64) & (_PAIR_CACHE_SIZE - 1)
        entries = self._remembered[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            entries[misses] = pair_keys[misses] << 1 | self._stay_apart(
                left[misses], right[misses]
            )
            self._remembered[slots[misses]] = entries[misses]
        return entries & 1 == 1


def shortest_path(
    lattice: Lattice, size: int, weights: np.ndarray, grammar: BpeMergeAcceptor | None
) -> np.ndarray:
    """Return the piece starting at each of ``size`` positions on the best path, or -1 if none does.

    Every path passes through the cut points, the positions that no arc spans. The segments between
    them are independent, so they are relaxed in parallel. A BPE grammar allows only one piece to
    end at each position, so the search state is just a position and its best last piece.
    """
    coverage_deltas = np.bincount(
        lattice.sources + 1, minlength=size + 1
    ) - np.bincount(lattice.targets)
    is_cut_point = np.cumsum(coverage_deltas) == 0
    positions = np.arange(size + 1)
    depths = (positions - np.maximum.accumulate(positions * is_cut_point))[
        lattice.sources
    ]
    order = np.argsort(depths.astype(np.min_scalar_type(depths.max())), kind="stable")
    sources, targets, pieces = (column[order] for column in lattice)

    distance = np.full(size + 1, np.inf)
    backpointers = np.zeros(size + 1, np.intp)
    for low, high in pairwise(sizes_to_offsets(np.bincount(depths)).tolist()):
        path_costs = weights[pieces[low:high]] + (
            distance[sources[low:high]] if low else 0
        )
        arcs = low + np.flatnonzero(path_costs < distance[targets[low:high]])
        if grammar and low:
            arcs = arcs[
                grammar.allows(pieces[backpointers[sources[arcs]]], pieces[arcs])
            ]
        distance[targets[arcs]], backpointers[targets[arcs]] = (
            path_costs[arcs - low],
            arcs,
        )

    best_path = np.full(size, -1, np.int32)
    ends = np.flatnonzero(is_cut_point)[1:]
    while len(ends):
        starts = sources[backpointers[ends]]
        best_path[starts] = pieces[backpointers[ends]]
        ends = starts[~is_cut_point[starts]]
    return best_path


class Transducer:
    """A model's full transducer cascade: normaliser, lexicon and grammar."""

    def __init__(self, model: PieceModel):
        kinds = [piece.kind for piece in model.pieces]
        ids = {
            piece.text: n
            for n, piece in enumerate(model.pieces)
            if piece.kind == NORMAL
        }
        self.normaliser = Normaliser(model)
        self._unknown = kinds.index(UNKNOWN)
        self._grammar = BpeMergeAcceptor(model, ids) if model.algorithm == BPE else None
        self._lexicon = Lexicon(
            self._grammar.reachable if self._grammar else ids, self._unknown
        )
        self._weights = np.array(
            [1.0 if self._grammar else -piece.score for piece in model.pieces]
        )
        self._weights[self._unknown] = (
            self._weights[list(ids.values())].max() + _UNKNOWN_TOKEN_PENALTY
        )
        byte_pieces = sorted(
            (p.text, n) for n, p in enumerate(model.pieces) if p.kind == BYTE
        )
        self._byte_ids = (
            np.int32([n for _, n in byte_pieces]) if model.byte_fallback else None
        )
        has_multiword_pieces = any(
            SPACE_MARK in text.lstrip(SPACE_MARK) for text in ids
        )
        self.segment = re.compile("(?s).+" if has_multiword_pieces else " *[^ ]+| +")

    def _write(self, text: str, path: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids on a path and their positions, applying byte fallback if enabled."""
        is_unknown = path == self._unknown
        if self._byte_ids is None:
            positions = np.flatnonzero(path >= 0)
            return path[positions], positions
        encoded = np.frombuffer(text.encode(), np.uint8)
        is_lead_byte = encoded & 0xC0 != 0x80
        positions = np.cumsum(is_lead_byte) - 1
        emitted = np.flatnonzero(
            is_unknown[positions] | is_lead_byte & (path[positions] >= 0)
        )
        positions = positions[emitted]
        fallback_ids = self._byte_ids[encoded[emitted]]
        return np.where(is_unknown[positions], fallback_ids, path[positions]), positions

    def best_paths(self, normalised: Sequence[str]) -> list[bytes]:
        """Return each normalised text's token ids as packed int32, merging consecutive unknowns."""
        text = "".join(normalised)
        offsets = sizes_to_offsets(map(len, normalised))
        if not text:
            return [b""] * len(normalised)
        ends = np.repeat(offsets[1:], np.diff(offsets))
        lattice = self._lexicon.compose(map_characters(text, ord, np.int64), ends)
        path = shortest_path(lattice, len(text), self._weights, self._grammar)
        ids, positions = self._write(text, path)
        keep_mask = (ids != self._unknown) | mark_run_starts(ids, ends[positions])
        packed = ids[keep_mask].tobytes()
        byte_offsets = np.searchsorted(positions[keep_mask], offsets) * ids.itemsize
        return [packed[start:end] for start, end in pairwise(byte_offsets.tolist())]
