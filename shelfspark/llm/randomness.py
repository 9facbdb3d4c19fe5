"""A battery of tests of whether a token was drawn at random from the alphabet of its encoding."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise
from math import erfc, exp, lgamma, log, sqrt
from string import ascii_lowercase, ascii_uppercase, digits

# The alphabets of common encodings, smallest first, each in the order of its digits' values.
ALPHABETS = {
    "hex": digits + "abcdef",
    "hex_upper": digits + "ABCDEF",
    "letters": ascii_lowercase,
    "letters_upper": ascii_uppercase,
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "base36_upper": digits + ascii_uppercase,
    "base62": ascii_uppercase + ascii_lowercase + digits,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}

# In fewer letters than this the tests cannot tell a key from a long word.
MIN_LETTERS = 32

# The eight most and the eight least common letters of western European languages.
_COMMON_LETTERS = "aeinorst"
_RARE_LETTERS = "jkqvwxyz"


def infer_encoding(token: str) -> str | None:
    """The smallest alphabet that holds the token."""
    fitting = (
        name for name, alphabet in ALPHABETS.items() if not token.strip(alphabet)
    )
    is_long = len(token) >= MIN_LETTERS
    return next(
        (name for name in fitting if is_long or not ALPHABETS[name].isalpha()), None
    )


def iter_candidate_strings(token: str, min_length: int) -> Iterator[str]:
    """What may be the random part of a token: all of it, what follows a label, or its groups.

    Groups are joined only if they hold a digit; without one they are the words of a name.
    """
    yield token
    if len(groups := re.split("[-_]", token)) > 1:
        joined = "".join(groups)
        parts = groups if joined.isalpha() else [*groups, joined]
        yield from (part for part in parts if len(part) >= min_length)


def score_most_random_candidate(token: str, min_length: int) -> tuple[str, float]:
    """The encoding and the p-value of the reading with the highest. To clear it clears them all."""
    encoded = (
        (part, infer_encoding(part))
        for part in iter_candidate_strings(token, min_length)
    )
    p_value, encoding = max(
        (randomness_p_value(part, name), name) for part, name in encoded
    )
    return encoding, p_value


def randomness_p_value(token: str, encoding: str) -> float:
    """A p-value for "the token is random": small if any one test objects (Šidák's rule)."""
    alphabet = ALPHABETS[encoding]
    values = [alphabet.index(character) for character in token]
    classes = _frequency_classes if alphabet.isalpha() else _character_classes
    p_values = (
        uniformity_p_value(token, alphabet),
        uniformity_p_value(classes(token), classes(alphabet)),
        runs(values, len(alphabet)),
        serial_correlation_p_value(values),
    )
    return 1 - (1 - min(p_values)) ** len(p_values)


def uniformity_p_value(drawn: Sequence, alphabet: Sequence) -> float:
    """Pearson's chi-squared test that each member of ``alphabet`` is drawn equally often."""
    seen, shares = Counter(drawn), Counter(alphabet)
    scale = len(drawn) / len(alphabet)
    statistic = sum(
        count**2 / (shares[cell] * scale) for cell, count in seen.items()
    ) - len(drawn)
    return chi_squared_tail(statistic, len(shares) - 1)


def runs(values: Sequence[int], base: int) -> float:
    """The Wald-Wolfowitz test on runs in the lower and upper half of the alphabet."""
    high = [2 * value >= base for value in values]
    size = len(values)
    expected = 2 * sum(high) * (size - sum(high)) / size
    variance = expected * (expected - 1) / (size - 1)
    changes = sum(left != right for left, right in pairwise(high))
    return (
        _two_sided_p_value((changes - expected) / sqrt(variance))
        if variance > 0
        else 2.0 ** (1 - size)
    )


def serial_correlation_p_value(values: Sequence[int]) -> float:
    """Knuth's test on the correlation of each value with the next, taken in a circle."""
    size, total = len(values), sum(values)
    spread = size * sum(value**2 for value in values) - total**2
    if not spread:
        return 0.0
    products = sum(left * right for left, right in pairwise([*values, values[0]]))
    correlation = (size * products - total**2) / spread
    deviation = sqrt(size * (size - 3) / (size + 1)) / (size - 1)
    return _two_sided_p_value((correlation + 1 / (size - 1)) / deviation)


def chi_squared_tail(statistic: float, freedom: int) -> float:
    """The probability that a chi-squared variable exceeds ``statistic``."""
    if statistic <= 0:
        return 1.0
    half, odd = statistic / 2, freedom % 2
    powers = (term + odd / 2 for term in range(freedom // 2))
    series = sum(exp(power * log(half) - half - lgamma(power + 1)) for power in powers)
    return min(1.0, series + odd * erfc(sqrt(half)))


def _character_classes(characters: str) -> list[int]:
    """Capitals, small letters and the rest: cells that even a short token fills well."""
    return [character.isupper() + 2 * character.islower() for character in characters]


def _frequency_classes(letters: str) -> list[int]:
    return [
        (letter in _COMMON_LETTERS) - (letter in _RARE_LETTERS)
        for letter in letters.lower()
    ]


def _two_sided_p_value(z_score: float) -> float:
    return erfc(abs(z_score) / sqrt(2))
