"""Statistical tests for whether a token is uniformly random over its encoding's alphabet."""

import math
import string

import numpy as np

DIGITS = string.digits
UPPER = string.ascii_uppercase
LOWER = string.ascii_lowercase
VOWELS = "aeiou"

# Alphabets used to encode secret keys, ordered from smallest to largest.
ENCODINGS = {
    "hex": DIGITS + "abcdef",
    "upper_hex": DIGITS + "ABCDEF",
    "base32": UPPER + "234567",
    "lower_base32": LOWER + "234567",
    "base36": DIGITS + LOWER,
    "upper_base36": DIGITS + UPPER,
    "base62": DIGITS + UPPER + LOWER,
    "base64": UPPER + LOWER + DIGITS + "+/",
    "base64url": UPPER + LOWER + DIGITS + "-_",
}


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet that contains every character of ``token``.

    Numbers and single-case words return ``None``, since keys are expected to mix character classes.
    """
    chars = set(token)
    if (
        sum(not chars.isdisjoint(char_class) for char_class in (DIGITS, UPPER, LOWER))
        < 2
    ):
        return None
    return next(
        (name for name, alphabet in ENCODINGS.items() if chars <= set(alphabet)), None
    )


def run_randomness_tests(token: str, encoding: str) -> dict[str, float]:
    """Return each test's p-value under the null hypothesis that ``token`` is uniformly random."""
    alphabet = ENCODINGS[encoding]
    char_to_index = bytes.maketrans(alphabet.encode(), bytes(range(len(alphabet))))
    values = np.frombuffer(token.encode().translate(char_to_index), np.uint8)
    # Short tokens leave most symbols unused, so also test uniformity over coarse character classes.
    char_classes = np.array(
        [(c in UPPER) + 2 * (c in LOWER) + (c in VOWELS) for c in alphabet]
    )
    return {
        "symbols": _chi_squared_p_value(values, np.ones(len(alphabet))),
        "kinds": _chi_squared_p_value(char_classes[values], np.bincount(char_classes)),
        "runs": _runs_p_value(values >= len(alphabet) / 2),
        "serial": _serial_correlation_p_value(values),
    }


def randomness_p_value(token: str, encoding: str) -> float:
    """Return the Simes-combined p-value: roughly uniform for random keys, near 0 otherwise."""
    p_values = sorted(run_randomness_tests(token, encoding).values())
    return min(p * len(p_values) / rank for rank, p in enumerate(p_values, 1))


def _chi_squared_p_value(values: np.ndarray, weights: np.ndarray) -> float:
    """Return the p-value of Pearson's chi-squared test, using the Wilson-Hilferty approximation."""
    support = weights > 0
    expected = len(values) * weights[support] / weights.sum()
    observed = np.bincount(values, minlength=len(weights))[support]
    dof = len(expected) - 1
    statistic = ((observed - expected) ** 2 / expected).sum()
    variance = 2 / (9 * dof)
    z = ((statistic / dof) ** (1 / 3) - 1 + variance) / math.sqrt(variance)
    return math.erfc(z / math.sqrt(2)) / 2


def _runs_p_value(in_upper_half: np.ndarray) -> float:
    """Return the runs test p-value. Random symbols switch alphabet halves with probability 1/2."""
    n_pairs = len(in_upper_half) - 1
    n_transitions = np.count_nonzero(in_upper_half[1:] != in_upper_half[:-1])
    return _two_sided_p_value((2 * n_transitions - n_pairs) / math.sqrt(n_pairs))


def _serial_correlation_p_value(values: np.ndarray) -> float:
    """Test lag-1 autocorrelation, which has mean -1/n and variance near 1/n for random symbols."""
    n, centred = len(values), values - values.mean()
    correlation = (centred[1:] * centred[:-1]).sum() / (centred * centred).sum()
    return _two_sided_p_value((correlation + 1 / n) * math.sqrt(n))


def _two_sided_p_value(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))
