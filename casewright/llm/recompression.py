"""Recompression: a locally consistent parsing that maps equal passages to equal symbols.

The initial symbols are words. Each round replaces every run of a repeated symbol with a new
symbol, then partitions the symbols into left and right classes and replaces every left-right
pair. A new symbol's id is a hash of what it replaces, and its class is a hash of its id and the
round, so all tasks agree on ids and classes without sharing a dictionary.

In each step, the surrounding text can affect only the first and last symbols of a passage. The
remainder, its *interior*, depends only on the passage itself, as do the boundary symbols trimmed
from both ends at each step. The trimmed symbols encode the whole passage in logarithmic space,
so two passages are equal if and only if their trimmed symbols are equal.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from casewright.llm.arrays import WordBatch, combine, mix64, mark_run_starts

_POSITION_BITS = 32
_TIE_BITS = 16
_MAX_RANKED_SIZE = (1 << 15) - 1
# Two of the XXH64 primes, one for each half of a signature.
_SIGNATURE_BASES = np.uint64(0x9E3779B185EBCA87), np.uint64(0xC2B2AE3D27D4EB4F)


class Level(NamedTuple):
    """The symbols at one compression level and each tracked passage's interior, ``low:high``."""

    names: np.ndarray
    sizes: np.ndarray
    low: np.ndarray
    high: np.ndarray
    passages: np.ndarray

    def without_spent(self) -> "Level":
        """Drop the passages whose interior has fewer than two symbols."""
        active = np.flatnonzero(self.high - self.low >= 2)
        return self._replace(
            low=self.low[active], high=self.high[active], passages=self.passages[active]
        )


class CompressionStep(NamedTuple):
    """One compression step. ``starts`` maps each new symbol to the first old symbol it replaces."""

    before: Level
    after: Level
    starts: np.ndarray

    def shed(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash the parts trimmed from each interior: left run, right run and any final symbol."""
        old = self.before
        new = self.after
        starts = np.append(self.starts, len(self.before.names))
        inner_low = np.minimum(starts[new.low], old.high)
        inner_high = np.maximum(starts[new.high], inner_low)
        return (
            old.names[old.low] * (inner_low - old.low).view(np.uint64),
            old.names[old.high - 1] * (old.high - inner_high).view(np.uint64),
            new.names.take(new.low, mode="clip") * (new.high - new.low == 1),
        )


def compress_runs(level: Level) -> CompressionStep:
    """Merge runs of equal symbols. Trim each interior's outer runs, which may extend beyond it."""
    is_start = mark_run_starts(level.names)
    starts = np.flatnonzero(is_start)
    old_to_new = np.cumsum(is_start) - 1
    run_lengths = np.diff(starts, append=len(is_start))
    symbol_ids = level.names[starts]
    runs = np.flatnonzero(run_lengths > 1)
    symbol_ids[runs] = combine(symbol_ids[runs], run_lengths[runs].astype(np.uint64))
    low = old_to_new[level.low] + 1
    high = old_to_new[level.high - 1]
    sizes = np.add.reduceat(level.sizes, starts)
    return CompressionStep(
        level, Level(symbol_ids, sizes, low, high, level.passages), starts
    )


def compress_pairs(level: Level, seed: int) -> CompressionStep:
    """Merge left-right pairs. Trim boundary symbols that could pair outside their interior."""
    is_left = combine(level.names, seed) >> 63 == 0
    pair_starts = np.flatnonzero(is_left[:-1] & ~is_left[1:])
    is_start = np.ones(len(is_left), bool)
    is_start[pair_starts + 1] = False
    starts = np.flatnonzero(is_start)
    old_to_new = np.cumsum(is_start) - 1
    symbol_ids = level.names[starts]
    symbol_ids[old_to_new[pair_starts]] = combine(
        level.names[pair_starts], level.names[pair_starts + 1]
    )
    low = old_to_new[level.low] + ~is_left[level.low]
    high = old_to_new[level.high - 1] + ~is_left[level.high - 1]
    sizes = np.add.reduceat(level.sizes, starts)
    return CompressionStep(
        level, Level(symbol_ids, sizes, low, high, level.passages), starts
    )


def _iter_compression_rounds(
    words: WordBatch, starts: np.ndarray, window: int
) -> Iterator[tuple[CompressionStep, CompressionStep]]:
    """Yield each round's run and pair steps until no window at ``starts`` has an interior left."""
    passages, seeds = np.arange(len(starts)), count()
    level = Level(words.hashes(), words.sizes() + 1, starts, starts + window, passages)
    while len(level.passages):
        run_step = compress_runs(level)
        pair_step = compress_pairs(run_step.after.without_spent(), next(seeds))
        yield run_step, pair_step
        level = pair_step.after.without_spent()


def _range_max(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the maximum of ``values[low:high]`` for each range. Ranges must be non-empty."""
    maxima = np.empty(len(low), values.dtype)
    lengths = high - low
    for power in range(int(lengths.max()).bit_length()):
        width = 1 << power
        indices = np.flatnonzero(lengths >> power == 1)
        maxima[indices] = np.maximum(
            values[low[indices]], values[high[indices] - width]
        )
        values = np.maximum(values[:-width], values[width:])
    return maxima


def _find_longest_pairs(level: Level) -> tuple[np.ndarray, np.ndarray]:
    """Return the id and rank of the adjacent pair that covers the most text in each interior."""
    pair_ids = combine(level.names[:-1], level.names[1:])
    sizes = np.minimum(level.sizes[:-1] + level.sizes[1:], _MAX_RANKED_SIZE)
    ranks = sizes << _TIE_BITS | (pair_ids >> (64 - _TIE_BITS)).astype(np.int64)
    best = _range_max(
        ranks << _POSITION_BITS | np.arange(len(ranks)), level.low, level.high - 1
    )
    return pair_ids[best & ((1 << _POSITION_BITS) - 1)], best >> _POSITION_BITS


def compute_anchors(words: WordBatch, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and anchor of every sequence of ``window`` consecutive words in a text.

    The anchor is the id of the longest adjacent symbol pair in the window's interior at any
    level. Equal windows always have the same anchor, and overlapping windows usually do.
    """
    starts = words.window_starts(window)
    anchors = np.zeros(len(starts), np.uint64)
    best_ranks = np.zeros(len(starts), np.int64)
    for (level, *_), _ in _iter_compression_rounds(words, starts, window):
        pair_ids, ranks = _find_longest_pairs(level)
        improved = np.flatnonzero(ranks > best_ranks[level.passages])
        passage_ids = level.passages[improved]
        anchors[passage_ids], best_ranks[passage_ids] = (
            pair_ids[improved],
            ranks[improved],
        )
    return starts, anchors


def compute_signatures(words: WordBatch, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's start and a 128-bit hash of its trimmed symbols, as two uint64 rows."""
    starts = words.window_starts(window)
    halves = np.zeros((len(_SIGNATURE_BASES), len(starts)), np.uint64)
    for step in (
        step
        for steps in _iter_compression_rounds(words, starts, window)
        for step in steps
    ):
        (left, right, last), passages = step.shed(), step.before.passages
        for half, base in zip(halves, _SIGNATURE_BASES):
            half[passages] = (
                (half[passages] * base + left) * base + right
            ) * base + last
    return starts, mix64(halves)
