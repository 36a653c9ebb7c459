"""Pre-token-level tokenization, so that each distinct pre-token is encoded only once per worker.

A BPE tokenizer first splits a text into pre-tokens and never merges across them. This module splits
only at boundaries the tokenizer is guaranteed to share: before whitespace, and between a letter or
digit and punctuation. Nearly every segment is then a single pre-token. The rest are short sequences
of pre-tokens that the tokenizer splits itself, so the ids always match the library's output.
"""

import os
import re
import string
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import HashIndex, sizes_to_offsets, concat_ranges
from tallyhouse.llm.texts import ByteRanges, TextBatch

# A worker's cache is cleared at this many pre-tokens or eight times as many token ids (70 MB).
CACHE_ENTRIES = 1 << 20

# Covers Latin, Greek and Cyrillic. No letters below this code point combine with each other.
PLAIN_LETTERS_END = 0x530

PROBE_TEXT = "It's 1,024.50 (Año  nuevo);\n\n\tthey'd say: ÉTÉ... done? "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def read_tokenizer(path: str) -> str:
    """Read a ``tokenizers`` JSON file, rejecting it if it breaks this module's splitting rules."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    encoder = PretokenEncoder(tokenizer_json, capacity=1)
    ids, _ = encoder.token_ids(TextBatch(pa.array([PROBE_TEXT])))
    if ids.tolist() != encoder.encode(PROBE_TEXT):
        raise ValueError(f"{path} does not encode words and punctuation independently")
    return tokenizer_json


class PretokenEncoder:
    """A tokenizer with a bounded cache keyed by the 64-bit hash of each pre-token."""

    def __init__(self, tokenizer_json: str, capacity: int = CACHE_ENTRIES):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        special_chars = "".join(token.content for token in added_tokens)
        self._spaces = frozenset(string.whitespace) - set(special_chars)
        self._punctuation = frozenset(string.punctuation) - set(special_chars)
        self._spelling = self._plain_spelling()
        letters = "".join(filter(str.isalpha, map(chr, self._spelling)))
        self._plain_word = re.compile(f" ?[{letters}]+" if letters else "(?!)")
        self._capacity = capacity
        self._empty_cache(capacity)

    def split(self, batch: TextBatch) -> ByteRanges:
        """Split the texts into pre-token byte ranges that cover them without gaps."""
        is_boundary = np.zeros(len(batch.data) + 1, bool)
        is_boundary[1:-1] = (
            batch.where(self._spaces.__contains__)[1:] & ~batch.where(str.isspace)[:-1]
        )
        is_alnum = batch.where(lambda char: char.isascii() and char.isalnum())
        is_boundary[1:-1] |= (
            batch.where(self._punctuation.__contains__)[1:] & is_alnum[:-1]
        )
        is_boundary[batch.offsets] = True
        return batch.cut(np.flatnonzero(is_boundary[:-1]))

    def encode(self, text: str) -> list[int]:
        """Return the token ids of ``text``. Plain words skip pre-tokenization and go straight to BPE."""
        if self._plain_word.fullmatch(text):
            return [token.id for token in self._merge(text.translate(self._spelling))]
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def lengths(
        self, batch: TextBatch, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        """Return the number of tokens in each of the given pre-tokens."""
        entries = self._entries(batch, starts, ends, hashes)
        return self._offsets[entries + 1] - self._offsets[entries]

    def token_ids(self, batch: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        starts, ends, offsets = self.split(batch)
        entries = self._entries(batch, starts, ends, batch.hashes(starts, ends))
        id_starts = self._offsets[entries]
        lengths = self._offsets[entries + 1] - id_starts
        return (
            self._ids.take(concat_ranges(id_starts, lengths)),
            sizes_to_offsets(lengths)[offsets],
        )

    def _entries(
        self, batch: TextBatch, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        """Return each pre-token's cache entry index, encoding and inserting any cache misses."""
        cache_size = self._index.size
        if (
            cache_size + len(hashes) > self._capacity
            or self._offsets[cache_size] > 8 * self._capacity
        ):
            self._empty_cache(max(self._capacity, len(hashes)))
        entries = self._index.find(hashes)
        misses = np.flatnonzero(entries < 0)
        new_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        new_pretokens = batch.strings(
            starts[misses[first_indices]], ends[misses[first_indices]]
        )
        encoded = [self.encode(pretoken) for pretoken in new_pretokens]

        cache_size = self._index.size
        offsets = self._offsets[cache_size] + sizes_to_offsets(
            np.fromiter(map(len, encoded), np.int64)
        )
        if offsets[-1] > len(self._ids):
            self._ids = np.resize(self._ids, offsets[-1] + self._capacity)
        self._ids[offsets[0] : offsets[-1]] = np.fromiter(
            chain.from_iterable(encoded), np.uint32
        )
        self._offsets[cache_size : cache_size + len(offsets)] = offsets
        self._index.add(new_hashes)
        entries[misses] = cache_size + inverse
        return entries

    def _empty_cache(self, capacity: int) -> None:
        self._index = HashIndex(capacity)
        self._offsets = np.zeros(capacity + 1, np.int64)
        self._ids = np.zeros(capacity, np.uint32)

    def _plain_spelling(self) -> dict[int, str]:
        """Map a leading space, and each letter that does not split a word, to its pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def pretokenize(text: str) -> list[str]:
            normalized = normalizer.normalize_str(text) if normalizer else text
            return [
                pretoken for pretoken, _ in pre_tokenizer.pre_tokenize_str(normalized)
            ]

        if (
            pre_tokenizer is None
            or pretokenize("a") != ["a"]
            or len(pretokenize(" a")) != 1
        ):
            return {}
        letters = filter(str.isalpha, map(chr, range(PLAIN_LETTERS_END)))
        probes = {letter: pretokenize(f"a{letter}a") for letter in letters}
        char_map = {
            letter: parts[0][1:-1]
            for letter, parts in probes.items()
            if len(parts) == 1
        }
        return str.maketrans({**char_map, " ": pretokenize(" a")[0][:-1]})
