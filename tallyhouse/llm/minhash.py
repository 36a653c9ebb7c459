"""Shingling, MinHash signatures, LSH banding and exact Jaccard matching for small batches."""

import hashlib
import math
import string
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    distinct,
    mix64,
    sizes_to_offsets,
    deterministic_random_uint64,
    segment_sums,
)
from tallyhouse.llm.texts import TextBatch, shingle_hashes

# Signatures are computed over batches of shingles small enough to fit in the CPU cache.
SHINGLES_PER_BATCH = 512


@dataclass(frozen=True)
class MinHash:
    """Matches texts whose ``shingle_words``-word shingles reach ``min_percent`` Jaccard similarity.

    The LSH bands and the signature filter are derived from these settings. Each has a false
    negative rate of at most ``miss_chance`` at the threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80
    hashes: int = 256
    miss_chance: float = 1e-5

    @cached_property
    def band_rows(self) -> int:
        """Maximum rows per LSH band that keep the false negative rate within ``miss_chance``."""
        similarity = self.min_percent / 100
        miss_rates = {
            n: (1 - similarity**n) ** (self.hashes // n)
            for n in range(1, self.hashes + 1)
        }
        return max(
            (n for n, rate in miss_rates.items() if rate <= self.miss_chance), default=1
        )

    @cached_property
    def min_agreement(self) -> int:
        """Minimum number of matching signature values required for an exact set comparison."""
        n, p = self.hashes, self.min_percent / 100
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1))
        return sum(cdf <= self.miss_chance for cdf in accumulate(pmf))

    @cached_property
    def _family(self) -> tuple[np.ndarray, np.ndarray]:
        """Coefficients (odd multipliers, addends) of the 32-bit multiply-add hash family."""
        multipliers, addends = (
            deterministic_random_uint64(self.hashes).view(np.uint32).reshape(2, -1)
        )
        return multipliers | 1, addends

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as 64-bit hashes in ascending order.

        Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
        ``shingle_words`` words yields one shingle, and a text with no words yields none.
        """
        batch = TextBatch(pc.ascii_lower(texts))
        starts, ends, offsets = batch.runs(~batch.where(string.whitespace.__contains__))
        word_hashes = batch.hashes(starts, ends)
        width = self.shingle_words
        shingles = shingle_hashes(word_hashes, width)
        return [
            (
                distinct(shingles[start : end - width + 1])
                if end - start >= width
                else shingle_hashes(word_hashes[start:end], end - start)
            )
            for start, end in zip(offsets.tolist(), offsets[1:].tolist())
        ]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature row per set, holding the minimum of each hash function."""
        multipliers, addends = self._family
        min_hashes = np.full(
            (len(sets), self.hashes), np.iinfo(np.uint32).max, np.uint32
        )
        scratch = np.empty((SHINGLES_PER_BATCH, self.hashes), np.uint32)
        for signature, shingles in zip(min_hashes, sets):
            for start in range(0, len(shingles), SHINGLES_PER_BATCH):
                keys = shingles[start : start + SHINGLES_PER_BATCH, None].astype(
                    np.uint32
                )
                values = np.multiply(keys, multipliers, out=scratch[: len(keys)])
                values += addends
                np.minimum(signature, values.min(axis=0), out=signature)
        return min_hashes

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row of LSH bucket keys per signature, with one hash per band."""
        num_hashes = self.hashes - self.hashes % self.band_rows
        terms = mix64(
            signatures[:, :num_hashes] + deterministic_random_uint64(num_hashes)
        )
        return (
            terms.reshape(len(signatures), -1, self.band_rows)
            .sum(axis=2)
            .view(np.int64)
        )

    def link(self, texts: pa.Array, labels: np.ndarray, num_queries: int) -> np.ndarray:
        """Return the component labels after merging matching texts under their minimum label.

        Each of the first ``num_queries`` texts is compared with all later texts, first by signature
        and then by exact Jaccard similarity. Pairs that already share a label are skipped.
        """
        sets = self.shingle_sets(texts)
        signatures = self.signatures(sets)
        labels = labels.copy()
        sizes = np.array([len(shingles) for shingles in sets])
        for query in np.flatnonzero(sizes[:num_queries]).tolist():
            candidates = (
                query + 1 + np.flatnonzero(labels[query + 1 :] != labels[query])
            )
            agreement = (signatures[candidates] == signatures[query]).sum(axis=1)
            candidates = candidates[agreement >= self.min_agreement]
            if not len(candidates):
                continue
            probes = np.concatenate([sets[candidate] for candidate in candidates])
            is_shared = (
                sets[query].take(sets[query].searchsorted(probes), mode="clip")
                == probes
            )
            intersection = segment_sums(
                is_shared, sizes_to_offsets(sizes[candidates])
            ).astype(np.int64)
            union = sizes[query] + sizes[candidates] - intersection
            matches = candidates[100 * intersection >= self.min_percent * union]
            merged_labels = labels[np.append(matches, query)]
            labels[np.isin(labels, merged_labels)] = merged_labels.min()
        return labels


def set_digest(shingles: np.ndarray) -> bytes:
    """Return a 128-bit fingerprint of a shingle set."""
    return hashlib.blake2b(shingles, digest_size=16).digest()
