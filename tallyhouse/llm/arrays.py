"""NumPy helpers for hashing and for ragged arrays (many short segments in one flat array)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# SplitMix64 constants: the increment and the two multipliers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def deterministic_random_uint64(count: int) -> np.ndarray:
    """Generate pseudorandom 64-bit values that are reproducible across machines and runs."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment id of each element, given the segment sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to zero."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(
        (len(offsets) - 1, *values.shape[1:]), np.result_type(values, np.int32)
    )
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of segments totaling at most ``limit`` elements, or of one oversized segment."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from segment offsets and flat values."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


class HashIndex:
    """Maps up to ``capacity`` distinct 64-bit hashes to sequential ids in insertion order.

    Uses open addressing over two flat arrays, with 24 to 48 bytes per entry and vectorized lookups.
    """

    def __init__(self, capacity: int):
        num_slots = 2 << max(capacity - 1, 1).bit_length()
        self.size = 0
        self._keys = np.zeros(num_slots, np.uint64)
        self._numbers = np.full(num_slots, -1, np.int32)

    @classmethod
    def of(cls, keys: np.ndarray) -> "HashIndex":
        index = cls(len(keys))
        index.add(keys)
        return index

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the id of each key, or -1 if it is missing."""
        return self._numbers.take(self._slots(keys))

    def add(self, keys: np.ndarray) -> None:
        """Insert keys, which must be unique and not already in the index."""
        ids = np.arange(self.size, self.size + len(keys))
        self.size += len(keys)
        while len(keys):
            slots = self._slots(keys)
            self._keys[slots] = keys
            is_inserted = self._keys[slots] == keys
            self._numbers[slots[is_inserted]] = ids[is_inserted]
            keys, ids = keys[~is_inserted], ids[~is_inserted]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's slot by linear probing, or the first free slot if the key is missing."""
        mask = len(self._keys) - 1
        slots = keys.view(np.int64) & mask
        pending = np.flatnonzero(self._keys.take(slots) != keys)
        while len(pending := pending[self._numbers.take(slots[pending]) >= 0]):
            slots[pending] = (slots[pending] + 1) & mask
            pending = pending[self._keys.take(slots[pending]) != keys[pending]]
        return slots
