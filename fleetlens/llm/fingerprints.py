"""Compute fuzzy fingerprints using context-triggered piecewise hashing (Kornblum, 2006).

A text is split wherever the rolling hash of the last seven bytes falls below a threshold, and each
chunk is hashed to one symbol. An edit therefore changes only the symbols of the affected chunks.
The format is ``block:signature:coarse:checksum``: the block size (mean chunk length in bytes), the
signatures at that size and at twice that size, and a checksum of the full text.
"""

import string
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    length,
    levenshtein,
    lit,
    split,
    when,
)

from fleetlens.llm.batches import with_arrow_columns
from fleetlens.llm.succession import with_next_value

BASE64_ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
WINDOW_SIZE = 7
MIN_BLOCK_SIZE = 3
TARGET_CHUNKS = 64

# Triggers closer than block_size / SPACING to the previous one are ignored. This limits even
# repetitive text to about TARGET_CHUNKS * SPACING chunks, so signatures never need truncating.
SPACING = 8

# Signatures shorter than this often match by chance, so their scores are scaled down.
MIN_SCORE_DENOMINATOR = 4

# Fibonacci hashing: 2**64 / golden ratio, an odd multiplier that mixes a window into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def with_fingerprints(docs: DataFrame, **source_cols: str) -> DataFrame:
    """Add a ``fingerprint`` of ``text``, or one column per ``output_col="text_col"`` keyword.

    Identical texts have identical fingerprints, and null is treated as empty. A fingerprint covers
    the full text and is about a hundred characters long, regardless of the text's length.
    """
    source_cols = source_cols or {"fingerprint": "text"}

    def compute_fingerprints(*columns: pa.Array) -> dict:
        fingerprints = (
            [fingerprint(text) for text in texts.to_pylist()] for texts in columns
        )
        return dict(zip(source_cols, fingerprints))

    inputs = [
        coalesce(col(name).cast("binary"), lit(b"")) for name in source_cols.values()
    ]
    return with_arrow_columns(
        docs, dict.fromkeys(source_cols, "string"), compute_fingerprints, inputs
    )


def with_similarity_scores(docs: DataFrame, **comparison_cols: str) -> DataFrame:
    """Compare ``text`` with other columns in the same row, such as an earlier or cleaned version.

    Adds ``fingerprint`` and, for each ``name="text_col"`` keyword, ``<name>_fingerprint`` and the
    similarity score ``near_<name>``. Null text is treated as empty. No shuffle is required.
    """
    source_cols = {
        f"{name}_fingerprint": column for name, column in comparison_cols.items()
    }
    scores = {
        f"near_{name}": fingerprint_similarity("fingerprint", f"{name}_fingerprint")
        for name in comparison_cols
    }
    return with_fingerprints(docs, fingerprint="text", **source_cols).withColumns(
        scores
    )


def with_similarity_to_next(docs: DataFrame) -> DataFrame:
    """Add ``fingerprint``, ``next_fingerprint`` and their similarity score ``near_next``.

    This detects consecutive near-duplicate documents in a crawl or revision history.
    Row order is defined by ``with_next_value``, and null text is treated as empty.
    """
    paired = with_next_value(with_fingerprints(docs), "fingerprint", "next_fingerprint")
    return paired.withColumn(
        "near_next", fingerprint_similarity("fingerprint", "next_fingerprint")
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the similarity of two fingerprints, from 0 to 1, or null if either is null.

    The score is the highest normalized Levenshtein similarity at any shared block size. Identical
    fingerprints score 1, and those whose block sizes differ by more than a factor of two score 0.
    """
    a, b = split(left, ":"), split(right, ":")
    block_a = a[0].cast("long")
    block_b = b[0].cast("long")
    return (
        when(a == b, 1.0)
        .when(
            block_a == block_b,
            greatest(
                _levenshtein_similarity(a[1], b[1]), _levenshtein_similarity(a[2], b[2])
            ),
        )
        .when(block_a == block_b * 2, _levenshtein_similarity(a[1], b[2]))
        .when(block_a * 2 == block_b, _levenshtein_similarity(a[2], b[1]))
        .when(block_a != block_b, 0.0)
    )


def _levenshtein_similarity(left: Column, right: Column) -> Column:
    max_length = greatest(length(left), length(right))
    return (max_length - levenshtein(left, right)) / greatest(
        max_length, lit(MIN_SCORE_DENOMINATOR)
    )


def fingerprint(text: bytes) -> str:
    """Compute the fingerprint of a UTF-8 encoded text."""
    block_size = MIN_BLOCK_SIZE
    while block_size * TARGET_CHUNKS < len(text):
        block_size *= 2
    rolling_hashes = _compute_rolling_hashes(text)
    fine, coarse = (
        _compute_signature(text, rolling_hashes, size)
        for size in (block_size, 2 * block_size)
    )
    return f"{block_size}:{fine}:{coarse}:{zlib.crc32(text):08x}"


def _compute_rolling_hashes(text: bytes) -> np.ndarray:
    """Compute a multiplicative hash of the window ending at each byte, read as a base-256 integer."""
    padded = bytes(WINDOW_SIZE - 1) + text + bytes(8)
    windows = np.ndarray(len(text), "<u8", padded, strides=(1,)) & np.uint64(
        256**WINDOW_SIZE - 1
    )
    windows *= HASH_MULTIPLIER
    return windows


def _compute_signature(text: bytes, rolling_hashes: np.ndarray, block_size: int) -> str:
    triggers = np.flatnonzero(rolling_hashes < np.uint64(2**64 // block_size)) + 1
    boundaries = triggers[np.diff(triggers, prepend=0) * SPACING >= block_size].tolist()
    chunks = (
        text[start:end]
        for start, end in pairwise([0, *boundaries, len(text)])
        if start < end
    )
    return "".join(
        [BASE64_ALPHABET[zlib.crc32(chunk) % len(BASE64_ALPHABET)] for chunk in chunks]
    )
