"""Shingling, MinHash signatures and sequential Bayesian pruning of candidate pairs."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np

from tradeflow.llm.arrays import RaggedArray, mix, lengths_to_offsets
from tradeflow.llm.words import BLANK, WHITE_SPACE, hash_words

# Signatures store one byte per minimum, so two different minima collide with this probability.
_COLLISION_PROBABILITY = 1 / 256

_BYTE_KINDS = bytes(BLANK if byte in WHITE_SPACE else BLANK + 1 for byte in range(256))
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_STEP = 512
_POSTERIOR_GRID_SIZE = 4000


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH configured by a similarity threshold and a false negative tolerance.

    Texts are near-duplicates if the Jaccard similarity of their sets of ``shingle_words``-word
    shingles is at least ``threshold``. ``miss_probability`` applies separately to two stages: a
    pair exactly at the threshold shares no band of ``band_rows`` hashes with at most that
    probability, and a pair is pruned once its posterior probability of reaching the threshold
    falls below it. Signatures are compared ``batch_size`` hashes at a time.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_probability: float = 1e-6
    band_rows: int = 7
    batch_size: int = 32

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "threshold must lie in (0, 1] and miss_probability in (0, 1)"
            )
        if min(self.shingle_words, self.batch_size) < 1 or not 1 <= self.band_rows <= 8:
            raise ValueError(
                "shingles and batches must not be empty, and a band has 1 to 8 rows"
            )

    @cached_property
    def bands(self) -> int:
        """Minimum number of LSH bands needed to satisfy ``miss_probability``."""
        band_miss_prob = 1 - self.threshold**self.band_rows
        return (
            math.ceil(math.log(self.miss_probability, band_miss_prob))
            if band_miss_prob
            else 1
        )

    def shingle_sets(self, texts: RaggedArray) -> RaggedArray:
        """Return the distinct shingles of each text as sorted 64-bit hashes.

        Texts are split on ASCII whitespace, with A-Z lower-cased. A text shorter than a shingle
        produces a single shingle of all its words, and a text without words produces none.
        """
        lowered = np.frombuffer(texts.values.tobytes().lower(), np.uint8)
        word_hashes = hash_words(RaggedArray(lowered, texts.offsets), _BYTE_KINDS)
        sets = [self._shingle_set(hashes) for hashes in word_hashes]
        return RaggedArray(
            np.concatenate(sets),
            lengths_to_offsets([len(shingles) for shingles in sets]),
        )

    def signatures(self, sets: RaggedArray) -> np.ndarray:
        """Compute the MinHash signature of each set, with one byte per hash function."""
        seeds = mix(np.arange(1, self.bands * self.band_rows + 1, dtype=np.uint64))
        multipliers = seeds.astype(np.uint32) | 1
        minima = np.full(
            (len(sets), len(multipliers)), np.iinfo(np.uint32).max, np.uint32
        )
        odd_hashes = RaggedArray(mix(sets.values).astype(np.uint32) | 1, sets.offsets)
        for set_minima, shingles in zip(minima, odd_hashes, strict=True):
            for start in range(0, len(shingles), _SHINGLES_PER_STEP):
                hashed = (
                    shingles[start : start + _SHINGLES_PER_STEP, None] * multipliers
                )
                np.minimum(set_minima, hashed.min(axis=0), out=set_minima)
        return mix(minima + seeds).astype(np.uint8)

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Pack each band of each signature into a 64-bit key."""
        padded = np.zeros((len(signatures), self.bands, 8), np.uint8)
        padded[:, :, : self.band_rows] = signatures.reshape(
            -1, self.bands, self.band_rows
        )
        return padded.view(np.uint64)[:, :, 0]

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the row pairs that pass pruning after every batch of hashes."""
        active = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        for batch_idx, min_matches in enumerate(self.matches_needed):
            batch = signatures[
                :, batch_idx * self.batch_size : (batch_idx + 1) * self.batch_size
            ]
            matches += np.count_nonzero(
                batch[left[active]] == batch[right[active]], axis=1
            )
            active = active[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return active

    @cached_property
    def matches_needed(self) -> tuple[int, ...]:
        """Minimum cumulative hash matches for a pair to remain a candidate after each batch."""
        n_hashes = self.bands * self.band_rows
        batch_ends = [*range(self.batch_size, n_hashes, self.batch_size), n_hashes]
        return tuple(
            next(
                (m for m in range(n) if self.posterior(m, n) >= self.miss_probability),
                n,
            )
            for n in batch_ends
        )

    def posterior(self, matches: int, n_compared: int) -> float:
        """Return P(similarity >= threshold) given the hash match count, under a uniform prior."""
        similarity = (np.arange(_POSTERIOR_GRID_SIZE) + 0.5) / _POSTERIOR_GRID_SIZE
        match_prob = similarity + (1 - similarity) * _COLLISION_PROBABILITY
        log_density = matches * np.log(match_prob) + (n_compared - matches) * np.log1p(
            -match_prob
        )
        density = np.exp(log_density - log_density.max())
        return float(density[similarity >= self.threshold].sum() / density.sum())

    def are_similar(self, shingles: np.ndarray, others: RaggedArray) -> np.ndarray:
        """Return a mask of the sets whose Jaccard similarity to ``shingles`` meets the threshold.

        Uses exact arithmetic. All sets must be non-empty.
        """
        is_shared = (
            shingles.take(shingles.searchsorted(others.values), mode="clip")
            == others.values
        )
        intersection = np.add.reduceat(is_shared, others.offsets[:-1], dtype=np.int64)
        union = len(shingles) + others.lengths - intersection
        threshold = Fraction(self.threshold).limit_denominator(1_000_000)
        return intersection * threshold.denominator >= union * threshold.numerator

    def _shingle_set(self, word_hashes: np.ndarray) -> np.ndarray:
        width = min(self.shingle_words, len(word_hashes))
        if not width:
            return word_hashes
        shingles = word_hashes[: len(word_hashes) - width + 1].copy()
        for offset in range(1, width):
            shingles ^= shingles >> np.uint64(29)
            shingles *= _ODD_MULTIPLIER
            shingles += word_hashes[offset : offset + len(shingles)]
        shingles.sort()
        return shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]
