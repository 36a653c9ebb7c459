"""Statistical tests of whether a token was drawn at random from its encoding's alphabet."""

import math
from collections.abc import Sequence
from itertools import product
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

from tallyhouse.llm.arrays import sizes_to_segment_ids

# Common key encodings, ordered from the smallest alphabet to the largest.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}

# Character classes whose frequencies distinguish words, names and numbers from random strings.
CHARACTER_CLASSES = (
    digits,
    "aeiou",
    "AEIOU",
    "bcdfghjklmnpqrstvwxyz",
    "BCDFGHJKLMNPQRSTVWXYZ",
    "+/-_",
)

# Below this length, words and names are common and harder to distinguish from keys.
LONG_TOKEN_LENGTH = 20


def infer_encoding(token: str) -> int:
    """Return the index of the first ``ALPHABETS`` entry with all of the token's characters, or -1."""
    matches = (not token.strip(alphabet) for alphabet in ALPHABETS.values())
    return next((index for index, is_match in enumerate(matches) if is_match), -1)


def score_randomness(tokens: Sequence[str], encodings: np.ndarray) -> np.ndarray:
    """Return each token's p-value, combining the individual tests with Fisher's method.

    This is the probability that a random token of the same length and encoding looks less random.
    Tokens without an encoding score 0. The tests have little power on short tokens, so those also
    get a word-likeness test.
    """
    combined_p_values = np.zeros(len(tokens))
    is_short = np.fromiter(map(len, tokens), np.int64) < LONG_TOKEN_LENGTH
    for (encoding, alphabet), is_short_group in product(
        enumerate(ALPHABETS.values()), (False, True)
    ):
        indices = np.flatnonzero((encodings == encoding) & (is_short == is_short_group))
        if len(indices):
            group_tokens = [tokens[index] for index in indices]
            p_values = run_randomness_tests(group_tokens, alphabet)
            if is_short_group:
                p_values["words"] = _word_likeness_p_values(group_tokens, alphabet)
            neg_log_sum = -sum(np.log(np.maximum(p, 1e-300)) for p in p_values.values())
            combined_p_values[indices] = _chi_squared_tail(
                2 * neg_log_sum, 2 * len(p_values)
            )
    return combined_p_values


def run_randomness_tests(tokens: Sequence[str], alphabet: str) -> dict[str, np.ndarray]:
    """Return each test's p-values. Tokens must have at least two characters, all from ``alphabet``."""
    lengths = np.array([len(token) for token in tokens])
    segment_ids = sizes_to_segment_ids(lengths)
    symbol_table = bytes.maketrans(alphabet.encode(), bytes(range(len(alphabet))))
    symbols = np.frombuffer("".join(tokens).encode().translate(symbol_table), np.uint8)
    class_names = [
        next(members for members in CHARACTER_CLASSES if char in members)
        for char in alphabet
    ]
    _, classes, class_sizes = np.unique(
        class_names, return_inverse=True, return_counts=True
    )
    cases = np.array([char.isupper() + 2 * char.islower() for char in alphabet])
    return {
        "symbols": _uniformity_p_values(
            symbols, np.ones(len(alphabet)) / len(alphabet), segment_ids, lengths
        ),
        "classes": _uniformity_p_values(
            classes[symbols], class_sizes / len(alphabet), segment_ids, lengths
        ),
        "runs": _runs_p_values(
            cases[symbols], np.bincount(cases) / len(alphabet), segment_ids, lengths
        ),
        "serial": _serial_correlation_p_values(
            symbols, len(alphabet), segment_ids, lengths
        ),
    }


def _uniformity_p_values(
    categories: np.ndarray,
    probabilities: np.ndarray,
    segment_ids: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Run Pearson's chi-squared test of each token's category counts against ``probabilities``."""
    expected = np.outer(lengths, probabilities)
    observed = np.bincount(
        segment_ids * len(probabilities) + categories, minlength=expected.size
    )
    statistic = ((observed.reshape(expected.shape) - expected) ** 2 / expected).sum(
        axis=1
    )
    return _chi_squared_tail(statistic, len(probabilities) - 1)


def _runs_p_values(
    cases: np.ndarray,
    probabilities: np.ndarray,
    segment_ids: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Test whether uppercase, lowercase and digits alternate as often as expected by chance."""
    transitions = _sum_over_adjacent_pairs(cases[1:] != cases[:-1], segment_ids)
    p_same_pair = (probabilities**2).sum()
    p_same_triple = (probabilities**3).sum()
    mean = (lengths - 1) * (1 - p_same_pair)
    variance = mean * p_same_pair + 2 * (lengths - 2) * (p_same_triple - p_same_pair**2)
    return 2 * _normal_tail(np.abs(transitions - mean) / np.sqrt(variance))


def _serial_correlation_p_values(
    symbols: np.ndarray, base: int, segment_ids: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Test whether the values of adjacent characters are uncorrelated."""
    standardized = (symbols - (base - 1) / 2) / math.sqrt((base**2 - 1) / 12)
    product_sums = _sum_over_adjacent_pairs(
        standardized[1:] * standardized[:-1], segment_ids
    )
    return 2 * _normal_tail(np.abs(product_sums) / np.sqrt(lengths - 1))


def _word_likeness_p_values(tokens: Sequence[str], alphabet: str) -> np.ndarray:
    """Test whether each token is word-like: more vowels and fewer digits than expected by chance."""
    scores = np.array(
        [(chr(code) in "aeiouAEIOU") - (chr(code) in digits) for code in range(128)]
    )
    alphabet_scores = scores[list(alphabet.encode())]
    lengths = np.array([len(token) for token in tokens])
    codes = np.frombuffer("".join(tokens).encode(), np.uint8)
    excess = np.bincount(
        sizes_to_segment_ids(lengths), scores[codes] - alphabet_scores.mean()
    )
    return _normal_tail(excess / np.sqrt(lengths * alphabet_scores.var()))


def _sum_over_adjacent_pairs(values: np.ndarray, segment_ids: np.ndarray) -> np.ndarray:
    return np.bincount(segment_ids[1:], values * (segment_ids[1:] == segment_ids[:-1]))


def _normal_tail(z_scores: np.ndarray) -> np.ndarray:
    return np.fromiter(map(math.erfc, z_scores / math.sqrt(2)), float) / 2


def _chi_squared_tail(statistic: np.ndarray, dof: int) -> np.ndarray:
    """Approximate the chi-squared survival function with the Wilson-Hilferty cube-root transform."""
    variance = 2 / (9 * dof)
    return _normal_tail((np.cbrt(statistic / dof) - 1 + variance) / math.sqrt(variance))
