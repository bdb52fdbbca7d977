"""Word shingling, MinHash signatures and Bayesian pruning of candidate pairs."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fleetlens.llm.batches import Words, lengths_to_offsets

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
VALUES_PER_STEP = 32
SHINGLES_PER_STEP = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters.

    Two texts are similar if their sets of lowercased ``shingle_words``-word shingles have a Jaccard
    index of at least ``threshold``. A text with fewer words forms a single shingle. With the
    defaults, the false negative rate is about 1 in 100,000 at the threshold and about 1 in 100
    million at 0.85. Pairs below the threshold are never reported.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 42
    band_values: int = 6
    tolerance: float = 1e-6

    def __post_init__(self):
        if not (
            0 < self.threshold < 1 and 0 < self.bands < 64 and self.shingle_words > 0
        ):
            raise ValueError(
                "need 0 < threshold < 1, 1 to 63 bands and shingles of a word or more"
            )

    def shingles(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the 64-bit hashes of each text's shingles, including duplicates."""
        words = Words.of(pc.utf8_lower(texts))
        vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        # Zero-pad each text so that a short text still produces one full shingle.
        size = self.shingle_words
        offsets = lengths_to_offsets(words.counts + size)
        padded = np.zeros(offsets[-1] + size, np.uint64)
        padded[np.arange(len(words.codes)) + size * words.owners] = hashes[words.codes]
        shingle_hashes = _combine_hashes(
            [padded[shift : shift + offsets[-1]] for shift in range(size)]
        )
        counts = np.maximum(words.counts - size + 1, 1)
        return [
            shingle_hashes[start : start + count]
            for start, count in zip(offsets, counts)
        ]

    def signatures(self, shingles: list[np.ndarray]) -> np.ndarray:
        """Compute the MinHash signature matrix, with one row per text."""
        signatures = np.full(
            (len(shingles), len(self._multipliers)), 2**32 - 1, np.uint32
        )
        for signature, hashes in zip(signatures, shingles):
            odd_hashes = hashes.astype(np.uint32) | 1
            for start in range(0, len(odd_hashes), SHINGLES_PER_STEP):
                permuted = (
                    odd_hashes[start : start + SHINGLES_PER_STEP, None]
                    * self._multipliers
                )
                np.minimum(signature, permuted.min(axis=0), out=signature)
        return signatures

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature to an LSH bucket."""
        banded = signatures.reshape(-1, self.bands, self.band_values)
        return _combine_hashes(list(np.moveaxis(banded, 2, 0))).view(np.int64)

    def plausible(
        self, signatures: np.ndarray, query: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the ``candidates`` that may reach the threshold with ``query`` (all row indices).

        Signatures are compared in chunks, and most dissimilar pairs are pruned after the first
        (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity
        Search", 2012).
        """
        matches = np.zeros(len(candidates), np.int64)
        for chunk, min_matches in self._steps:
            matches += (signatures[candidates, chunk] == signatures[query, chunk]).sum(
                axis=1
            )
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
            if not len(candidates):
                break
        return candidates

    def posteriors(self, num_compared: int) -> list[float]:
        """Return P(Jaccard >= threshold) for each match count among ``num_compared`` hashes.

        Under a uniform prior the posterior is a beta distribution, whose tail is a binomial sum.
        """
        trials = num_compared + 1
        log_p = math.log(self.threshold)
        log_q = math.log1p(-self.threshold)
        return list(
            accumulate(
                math.exp(
                    math.log(math.comb(trials, k)) + k * log_p + (trials - k) * log_q
                )
                for k in range(trials)
            )
        )

    @cached_property
    def _steps(self) -> list[tuple[slice, int]]:
        """The signature slice and minimum cumulative match count for each pruning step."""
        num_hashes = self.bands * self.band_values
        return [
            (slice(start, stop), sum(p < self.tolerance for p in self.posteriors(stop)))
            for start, stop in pairwise(
                [*range(0, num_hashes, VALUES_PER_STEP), num_hashes]
            )
        ]

    @cached_property
    def _multipliers(self) -> np.ndarray:
        seeds = range(self.bands * self.band_values)
        return np.array(
            [xxhash.xxh32_intdigest(b"", seed) | 1 for seed in seeds], np.uint32
        )


def _combine_hashes(arrays: list[np.ndarray]) -> np.ndarray:
    """Combine the arrays element-wise into order-sensitive 64-bit hashes."""
    hashes = np.zeros(arrays[0].shape, np.uint64)
    for values in arrays:
        hashes = (hashes + values) * HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes
