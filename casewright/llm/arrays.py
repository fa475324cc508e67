"""NumPy helpers for word- and character-level processing of text batches."""

from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash

# SplitMix64 constants.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash on 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def combine(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Hash ordered pairs of 64-bit values."""
    return mix64(left * _GOLDEN_RATIO_64 + right)


def sizes_to_offsets(sizes: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    sizes = sizes if isinstance(sizes, np.ndarray) else np.fromiter(sizes, np.int64)
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the rows that differ from the previous row in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def mark_duplicates(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that occur more than once."""
    order = np.argsort(values)
    duplicate_indices = np.flatnonzero(~mark_run_starts(values[order]))
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[duplicate_indices]] = is_duplicate[
        order[duplicate_indices - 1]
    ] = True
    return is_duplicate


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges into sorted, disjoint ranges."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts)
    starts = starts[order]
    running_max_end = np.maximum.accumulate(ends[order])
    has_gap = starts[1:] > running_max_end[:-1]
    return starts[np.append(True, has_gap)], running_max_end[np.append(has_gap, True)]


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


class WordBatch:
    """A batch of texts tokenized on ASCII whitespace and flattened into one list of words.

    Attributes:
        items: All words, in order.
        bounds: Offsets into ``items``. Text ``n`` spans ``bounds[n]:bounds[n + 1]``.
        owner: The index of the text that each word belongs to.
    """

    def __init__(self, texts: Iterable[bytes]):
        words_by_text = [text.split() for text in texts]
        self.items = list(chain.from_iterable(words_by_text))
        self.bounds = sizes_to_offsets(map(len, words_by_text))
        self.owner = np.repeat(np.arange(len(words_by_text)), np.diff(self.bounds))

    def of_text(self, text_index: int) -> list[bytes]:
        return self.items[self.bounds[text_index] : self.bounds[text_index + 1]]

    def hashes(self) -> np.ndarray:
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.items), np.uint64, len(self.items)
        )

    def sizes(self) -> np.ndarray:
        return np.fromiter(map(len, self.items), np.int64, len(self.items))

    def window_starts(self, ngram_size: int) -> np.ndarray:
        """Return the start index of every word n-gram that lies within a single text."""
        end_text_indices = self.owner[ngram_size - 1 :]
        return np.flatnonzero(self.owner[: len(end_text_indices)] == end_text_indices)

    def windows(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and 64-bit hash of every word n-gram within a single text."""
        word_hashes = ngram_hashes = self.hashes()
        for offset in range(1, ngram_size):
            ngram_hashes = ngram_hashes[:-1] * _GOLDEN_RATIO_64 + word_hashes[offset:]
        starts = self.window_starts(ngram_size)
        return starts, mix64(ngram_hashes[starts])


def map_characters(text: str, func: Callable[[str], int], dtype: type) -> np.ndarray:
    """Map each character of ``text`` to a number, calling ``func`` once per distinct character."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.intp)
    counts = np.bincount(code_points)
    distinct_code_points = np.flatnonzero(counts)
    lookup_table = np.zeros(len(counts), dtype)
    lookup_table[distinct_code_points] = [func(chr(cp)) for cp in distinct_code_points]
    return lookup_table[code_points]
