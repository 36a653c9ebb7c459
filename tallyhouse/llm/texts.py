"""Vectorized word extraction and hashing over a batch of texts stored as one UTF-8 byte array."""

import unicodedata
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sizes_to_offsets,
    sizes_to_segment_ids,
    batch_slices,
    concat_ranges,
)

# Tasks process about this many bytes of text at a time, to bound memory use and fit the CPU cache.
MAX_BATCH_BYTES = 1 << 19


class ByteRanges(NamedTuple):
    """Byte ranges in a batch. The ranges of text ``n`` are at indices ``offsets[n]:offsets[n + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        return sizes_to_segment_ids(np.diff(self.offsets))


class TextBatch:
    """Concatenated non-null texts, where text ``n`` is ``data[offsets[n]:offsets[n + 1]]``."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_string())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        self.offsets = offsets - offsets[0]
        self.raw = data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
        self.data = np.frombuffer(self.raw, np.uint8)

    def where(self, predicate: Callable[[str], bool]) -> np.ndarray:
        """Return a byte mask of matching characters, calling ``predicate`` once per distinct one."""
        ascii_table = bytes(code < 128 and predicate(chr(code)) for code in range(256))
        mask = np.frombuffer(bytearray(self.raw.translate(ascii_table)), bool)
        non_ascii = np.flatnonzero(self.data >= 128)
        codes = np.frombuffer(
            self.data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        code_mask = np.bincount(codes).astype(bool)
        code_mask[code_mask] = [
            predicate(chr(code)) for code in np.flatnonzero(code_mask)
        ]
        mask[non_ascii] = np.repeat(
            code_mask[codes], 2 + (codes >= 0x800) + (codes >= 0x10000)
        )
        return mask

    def runs(self, mask: np.ndarray) -> ByteRanges:
        """Return the maximal runs of bytes selected by ``mask``, split at text boundaries."""
        edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
        boundaries = np.unique(self.offsets)[1:-1]
        boundaries = np.repeat(boundaries[mask[boundaries] & mask[boundaries - 1]], 2)
        edges = np.insert(edges, np.searchsorted(edges, boundaries), boundaries)
        starts, ends = edges.reshape(-1, 2).T.copy()
        return ByteRanges(starts, ends, np.searchsorted(starts, self.offsets))

    def cut(self, starts: np.ndarray) -> ByteRanges:
        """Split at the sorted ``starts``, which must include the start of every non-empty text."""
        ends = np.append(starts, len(self.data))[1:]
        return ByteRanges(starts, ends, np.searchsorted(starts, self.offsets))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each non-empty range, in 8-byte blocks."""
        blocks = np.ndarray(len(self.raw), "<u8", self.raw + bytes(8), strides=(1,))

        def hash_block(start: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            unused_bits = (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
            return mix64(
                (blocks[start] << unused_bits)
                + remaining.view(np.uint64) * GOLDEN_GAMMA
            )

        hashes = hash_block(starts, ends - starts)
        multi_block = np.flatnonzero(ends - starts > 8)
        num_extra = (ends[multi_block] - starts[multi_block] - 1) >> 3
        extra_starts = np.repeat(starts[multi_block], num_extra) + 8 * concat_ranges(
            np.ones_like(num_extra), num_extra
        )
        extra_hashes = hash_block(
            extra_starts, np.repeat(ends[multi_block], num_extra) - extra_starts
        )
        hashes[multi_block] += np.add.reduceat(
            extra_hashes, sizes_to_offsets(num_extra)[:-1]
        )
        return hashes

    def strings(self, starts: np.ndarray, ends: np.ndarray) -> list[str]:
        return [
            self.raw[start:end].decode()
            for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def characters_before(
        self, positions: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions in the batch to code point offsets within their respective texts."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        starts = self.offsets[text_indices]
        return (
            positions
            - starts
            - (
                continuations.searchsorted(positions)
                - continuations.searchsorted(starts)
            )
        )


def text_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Slice a column into batches of about ``MAX_BATCH_BYTES`` without splitting any text."""
    return batch_slices(pc.binary_length(texts).to_numpy(), MAX_BATCH_BYTES)


def is_word_character(character: str) -> bool:
    """Return whether the character is a letter, combining mark or digit in any script."""
    return unicodedata.category(character)[0] in "LMN"


def extract_normalized_words(
    texts: pa.Array,
) -> tuple[TextBatch, ByteRanges, np.ndarray]:
    """Return the lowercased batch, its word ranges (excluding punctuation) and the word hashes."""
    batch = TextBatch(pc.utf8_lower(texts))
    words = batch.runs(batch.where(is_word_character))
    return batch, words, batch.hashes(words.starts, words.ends)


def shingle_hashes(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    """Combine word hashes into one hash per shingle of ``shingle_size`` consecutive words."""
    num_shingles = max(len(word_hashes) - shingle_size + 1, 0)
    shingles = word_hashes[:num_shingles].copy()
    for offset in range(1, shingle_size):
        shingles *= GOLDEN_GAMMA
        shingles += word_hashes[offset : offset + num_shingles]
    return mix64(shingles)
