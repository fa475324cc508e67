"""Vectorised hashing and comparison of byte spans in a text batch, without per-span objects."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casewright.llm.arrays import sizes_to_offsets, combine

_LIMB_BYTES = 8
_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(_LIMB_BYTES + 1)], np.uint64)


def concat_text_bytes(
    texts: pa.Array, terminator: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate non-null texts into one byte array and return it with the text offsets."""
    binary_type = pa.large_binary()
    joined = pc.binary_join_element_wise(
        texts.cast(binary_type),
        pa.scalar(b"", binary_type),
        pa.scalar(terminator, binary_type),
    )
    offsets = sizes_to_offsets(pc.binary_length(joined).to_numpy())
    return np.frombuffer(joined.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


class ByteSpans:
    """Ranges of a byte array, read as 64-bit words (limbs)."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        padded = np.concatenate([data, np.zeros(_LIMB_BYTES, np.uint8)])
        self._limb_at = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
        self._starts, self._sizes = starts, ends - starts
        self._heads = self._limbs(starts, self._sizes)

    def __len__(self) -> int:
        return len(self._starts)

    def _limbs(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return self._limb_at[starts] & _BYTE_MASKS[np.minimum(sizes, _LIMB_BYTES)]

    def _tails(self, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the limbs after each span's first, their byte offsets, and per-span start indices."""
        counts = (self._sizes[spans] - 1) // _LIMB_BYTES
        tail_starts = sizes_to_offsets(counts)[:-1]
        span_ids = np.repeat(spans, counts)
        offsets = _LIMB_BYTES * (
            np.arange(1, len(span_ids) + 1) - np.repeat(tail_starts, counts)
        )
        limbs = self._limbs(
            self._starts[span_ids] + offsets, self._sizes[span_ids] - offsets
        )
        return limbs, offsets, tail_starts

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span's bytes."""
        hashes = combine(self._heads, self._sizes.astype(np.uint64))
        multi_limb = np.flatnonzero(self._sizes > _LIMB_BYTES)
        limbs, offsets, tail_starts = self._tails(multi_limb)
        hashes[multi_limb] += np.add.reduceat(
            combine(offsets.astype(np.uint64), limbs), tail_starts
        )
        return hashes

    def equal(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare the spans at indices ``left`` and ``right`` element-wise for byte equality."""
        sizes = self._sizes[left]
        is_equal = (self._heads[left] == self._heads[right]) & (
            sizes == self._sizes[right]
        )
        multi_limb = np.flatnonzero(is_equal & (sizes > _LIMB_BYTES))
        left_limbs, _, tail_starts = self._tails(left[multi_limb])
        is_equal[multi_limb] = np.logical_and.reduceat(
            left_limbs == self._tails(right[multi_limb])[0], tail_starts
        )
        return is_equal


def deduplicate_within_groups(spans: ByteSpans, groups: np.ndarray) -> np.ndarray:
    """Return the index of one span per distinct value in each group.

    All spans are inserted at once into a hash table with linear probing. The hash only selects the
    initial slot: duplicates are confirmed by comparing bytes, so collisions cannot drop a span.
    """
    n_bits = len(spans).bit_length() + 1
    table = np.full(1 << n_bits, -1, np.int64)
    hashes = combine(spans.hashes(), groups.astype(np.uint64))
    pending = np.arange(len(spans))
    slots = (hashes >> (64 - n_bits)).astype(np.int64)
    while len(pending):
        free = np.flatnonzero(table[slots] < 0)
        table[slots[free]] = pending[free]
        collided = np.flatnonzero(table[slots] != pending)
        pending = pending[collided]
        slots = slots[collided]
        existing = table[slots]
        is_duplicate = (groups[pending] == groups[existing]) & spans.equal(
            pending, existing
        )
        pending = pending[~is_duplicate]
        slots = (slots[~is_duplicate] + 1) % len(table)
    return table[table >= 0]
