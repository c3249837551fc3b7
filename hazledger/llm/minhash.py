"""MinHash signatures and two-stage verification of candidate near-duplicate pairs.

The first stage is the sequential Bayesian test of Satuluri and Parthasarathy (2012). Signatures are compared one
batch of hashes at a time, and a pair is pruned as soon as it is sufficiently unlikely to reach the threshold.
The second stage computes the exact Jaccard similarity of the remaining pairs, so there are no false positives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import xxhash

SHINGLE_BATCH_SIZE = 1024
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Text is split on ASCII whitespace, with A-Z lowercased. Shingles are n-grams of `shingle_words` words; a shorter
    text forms a single shingle. Half of `miss_probability` bounds the chance that a pair with Jaccard similarity
    exactly at `threshold` shares no LSH band. The other half is divided among the batches and sets the posterior
    probability below which a pair is pruned.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_probability: float = 1e-6
    band_hashes: int = 6
    batch_hashes: int = 32
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "threshold and miss_probability must lie strictly between 0 and 1"
            )

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_probability / 2)
            / math.log1p(-(self.threshold**self.band_hashes))
        )

    @property
    def batches(self) -> int:
        return math.ceil(self.bands * self.band_hashes / self.batch_hashes)

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum cumulative number of matching hashes a pair needs after each batch to remain a candidate.

        Under a uniform prior, m matches of n give the posterior Beta(m + 1, n - m + 1). Its mass above the
        threshold t is the probability that a Binomial(n + 1, t) count is at most m.
        """
        min_matches = []
        for trials in range(
            self.batch_hashes + 1,
            self.batches * self.batch_hashes + 2,
            self.batch_hashes,
        ):
            counts = np.arange(trials + 1)
            log_coeffs = np.array(
                [math.log(math.comb(trials, count)) for count in counts]
            )
            pmf = np.exp(
                log_coeffs
                + counts * math.log(self.threshold)
                + (trials - counts) * math.log1p(-self.threshold)
            )
            min_matches.append(
                int(
                    np.searchsorted(
                        np.cumsum(pmf), self.miss_probability / 2 / self.batches
                    )
                )
            )
        return min_matches

    @cached_property
    def _multipliers(self) -> np.ndarray:
        values = [
            xxhash.xxh32_intdigest(b"%d" % k, self.seed) | 1
            for k in range(self.batches * self.batch_hashes)
        ]
        return np.array(values, np.uint32)

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def reaches(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        """Check whether `intersection_sizes / union_sizes` meets the threshold, using integer arithmetic."""
        return (
            intersection_sizes * self._ratio.denominator
            >= union_sizes * self._ratio.numerator
        )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[k:] for k in range(min(self.shingle_words, len(words)))))
        )

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of the distinct shingles in `text`."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.shingle_words, len(word_hashes))
        hashes = np.zeros(len(word_hashes) and len(word_hashes) - width + 1, np.uint64)
        for k in range(width):
            hashes = (
                hashes ^ (hashes >> np.uint64(29)) ^ word_hashes[k : k + len(hashes)]
            ) * HASH_MULTIPLIER
        hashes.sort()
        return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))

    def signature(self, hashes: np.ndarray) -> bytes:
        """Return the MinHash signature of a non-empty set, keeping 16 low-order bits of each minimum."""
        values = (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        min_hashes = np.full(len(self._multipliers), 2**32 - 1, np.uint32)
        for start in range(0, len(values), SHINGLE_BATCH_SIZE):
            min_hashes = np.minimum(
                min_hashes,
                (
                    values[start : start + SHINGLE_BATCH_SIZE, None] * self._multipliers
                ).min(axis=0),
            )
        return (min_hashes >> 1).astype("<u2").tobytes()

    def surviving(
        self,
        signature: np.ndarray,
        other_signatures: np.ndarray,
        candidates: np.ndarray,
    ) -> np.ndarray:
        """Return the `candidates` (row indices into `other_signatures`) that pass the sequential test."""
        matches = np.zeros(len(candidates), np.int64)
        for batch, min_matches in enumerate(self.least_matches):
            if not len(candidates):
                break
            batch_slice = slice(
                batch * self.batch_hashes, (batch + 1) * self.batch_hashes
            )
            matches += (
                other_signatures[candidates, batch_slice] == signature[batch_slice]
            ).sum(axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates

    def met_before(
        self, signature: np.ndarray, other_signatures: np.ndarray, band: int
    ) -> np.ndarray:
        """Check whether each of `other_signatures` collides with `signature` in any band before `band`."""
        matches = (
            other_signatures[:, : band * self.band_hashes]
            == signature[: band * self.band_hashes]
        )
        return (
            matches.reshape(len(other_signatures), band, self.band_hashes)
            .all(axis=2)
            .any(axis=1)
        )


class ShingleSetCache:
    """Lazily built shingle sets for a bounded number of texts, encoded as ids in a shared vocabulary."""

    def __init__(self, config: MinHashConfig, texts: Sequence[bytes]):
        self._similarity, self._texts = config, texts
        self._vocabulary: dict[bytes, int] = {}
        self._sets: dict[int, np.ndarray] = {}

    def similar(self, query_index: int, candidates: Sequence[int]) -> Iterator[int]:
        """Yield the `candidates` whose Jaccard similarity to the text at `query_index` meets the threshold."""
        query_set = self._set(query_index)
        candidate_sets = [self._set(candidate) for candidate in candidates]
        in_query = np.zeros(len(self._vocabulary), bool)
        in_query[query_set] = True
        intersection_sizes = np.array(
            [np.count_nonzero(in_query[shingle_ids]) for shingle_ids in candidate_sets],
            np.int64,
        )
        union_sizes = (
            len(query_set)
            + np.array([len(shingle_ids) for shingle_ids in candidate_sets], np.int64)
            - intersection_sizes
        )
        return (
            candidates[k]
            for k in np.flatnonzero(
                self._similarity.reaches(intersection_sizes, union_sizes)
            )
        )

    def _set(self, index: int) -> np.ndarray:
        if index not in self._sets:
            vocabulary = self._vocabulary
            shingles = map(b" ".join, self._similarity.shingles(self._texts[index]))
            self._sets[index] = np.array(
                [
                    vocabulary.setdefault(shingle, len(vocabulary))
                    for shingle in shingles
                ]
            )
        return self._sets[index]
