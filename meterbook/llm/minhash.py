"""Shingle sets, MinHash signatures, and sequential Bayesian signature comparison.

The comparison uses BayesLSH-Lite (Satuluri and Parthasarathy, 2012): signatures are compared one
batch of hashes at a time, and a pair is pruned as soon as the posterior probability that it meets
the similarity threshold is negligible.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterbook.llm.arrays import splitmix64
from meterbook.llm.words import Words

NUM_HASHES = 256
_BATCH_SIZE = 32
_MULTIPLIERS = (
    splitmix64(np.arange(1, NUM_HASHES + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A non-empty text with fewer than ``shingle_size`` words produces a single shingle.
    """
    words = Words.of(pc.ascii_lower(texts))
    hashes = words.hashes()
    remaining = words.remaining()
    shingles = hashes.copy()
    for offset in range(1, shingle_size):
        shingles = shingles * _HASH_MULTIPLIER + np.roll(hashes, -offset) * (
            remaining > offset
        )
    shingles = splitmix64(shingles)
    shingle_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        text_shingles = np.sort(
            shingles[start : max(end - shingle_size + 1, min(start + 1, end))]
        )
        shingle_sets.append(
            text_shingles[np.append(True, text_shingles[1:] != text_shingles[:-1])]
            if len(text_shingles) > 1
            else text_shingles
        )
    return shingle_sets


def compute_signatures(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return one MinHash signature row per shingle set. Empty sets get all zeros."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    signatures = np.zeros((NUM_HASHES, len(shingle_sets)), np.uint32)
    if sizes.any():
        values = np.concatenate(shingle_sets).astype(np.uint32)
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        permuted = np.empty_like(values)
        for row, multiplier in zip(signatures, _MULTIPLIERS, strict=True):
            row[sizes > 0] = np.minimum.reduceat(
                np.multiply(values, multiplier, permuted), starts
            )
    return signatures.T


def truncate_signatures(signatures: np.ndarray) -> np.ndarray:
    """Truncate each hash to one byte. Collisions can add candidate pairs but never drop them."""
    return np.ascontiguousarray(signatures >> 1, np.uint8)


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate similarity threshold and the tolerated false negative probability.

    ``miss_probability`` bounds both the probability that a pair at the threshold shares no LSH
    band, and the posterior probability that a pruned pair meets the threshold.
    """

    percent: int = 80
    shingle_words: int = 5
    miss_probability: float = 1e-5

    @cached_property
    def band_rows(self) -> int:
        """Largest band size within ``miss_probability``, which minimizes false positives."""
        threshold = self.percent / 100
        miss_probs = {
            rows: (1 - threshold**rows) ** (NUM_HASHES // rows) for rows in range(1, 17)
        }
        return max(
            (r for r, prob in miss_probs.items() if prob <= self.miss_probability),
            default=1,
        )

    @cached_property
    def least_matches(self) -> list[int]:
        """Minimum number of matching hashes a pair needs after each batch to remain a candidate.

        Under a uniform prior, given ``m`` matches among ``n`` hashes, the probability of meeting
        threshold ``t`` equals that of at most ``m`` successes in ``n + 1`` trials with rate ``t``.
        """
        t = self.percent / 100
        batch_miss_prob = self.miss_probability * _BATCH_SIZE / NUM_HASHES
        min_matches = []
        for n in range(_BATCH_SIZE, NUM_HASHES + 1, _BATCH_SIZE):
            pmf = (
                math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
                for m in range(n + 1)
            )
            min_matches.append(
                min(sum(cdf < batch_miss_prob for cdf in accumulate(pmf)), n)
            )
        return min_matches

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return an LSH bucket key per signature and band. Different bands do not share keys."""
        num_bands = NUM_HASHES // self.band_rows
        keys = np.tile(
            np.arange(1, num_bands + 1, dtype=np.uint64), (len(signatures), 1)
        )
        for row in range(self.band_rows):
            keys = splitmix64(
                keys * _HASH_MULTIPLIER
                + signatures[:, row * num_bands : (row + 1) * num_bands]
            )
        return keys.view(np.int64)

    def survivors(
        self, signature: np.ndarray, signatures: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the candidate row indices whose signatures may be similar to ``signature``."""
        matches = np.zeros(len(candidates), np.int64)
        for start, min_matches in zip(
            range(0, NUM_HASHES, _BATCH_SIZE), self.least_matches, strict=True
        ):
            if not len(candidates):
                break
            batch = slice(start, start + _BATCH_SIZE)
            matches += (signatures[candidates, batch] == signature[batch]).sum(axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates


class CandidateGroup:
    """A bounded group of shingle sets from one LSH bucket, compared to find similarity edges."""

    def __init__(
        self,
        shingle_sets: list[np.ndarray],
        signatures: np.ndarray,
        similarity: SimilarityConfig,
    ):
        self.sets = shingle_sets
        self.table = signatures
        self.similarity = similarity
        self.sizes = np.array([len(shingles) for shingles in shingle_sets])

    @cached_property
    def _shared_bits(self) -> np.ndarray:
        """One bitset per shingle set, with a bit for each shingle that occurs in multiple sets."""
        all_shingles = np.concatenate(self.sets)
        _, shingle_ids, counts = np.unique(
            all_shingles, return_inverse=True, return_counts=True
        )
        is_shared = counts[shingle_ids] > 1
        rows = np.repeat(np.arange(len(self.sets)), self.sizes)[is_shared]
        columns = (np.cumsum(counts > 1) - 1)[shingle_ids[is_shared]].astype(np.uint64)
        bits = np.zeros(
            (len(self.sets), np.count_nonzero(counts > 1) // 64 + 1), np.uint64
        )
        np.bitwise_or.at(bits, (rows, columns >> 6), np.uint64(1) << (columns & 63))
        return bits

    def spanning_links(
        self, labels: np.ndarray, sides: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield a spanning forest of label pairs connecting similar sets with different ``sides``.

        Sets with the same label are already in one connected component and are not compared.
        """
        labels = labels.copy()
        percent = self.similarity.percent
        for i, size in enumerate(self.sizes[:-1]):
            is_candidate = (labels != labels[i]) & (sides != sides[i])
            smaller = np.minimum(self.sizes, size)
            larger = np.maximum(self.sizes, size)
            is_candidate &= 100 * smaller >= percent * larger
            candidates = np.flatnonzero(is_candidate[i:]) + i
            candidates = self.similarity.survivors(
                self.table[i], self.table, candidates
            )
            if len(candidates):
                intersection_bits = self._shared_bits[candidates] & self._shared_bits[i]
                overlap = np.bitwise_count(intersection_bits).sum(
                    axis=1, dtype=np.int64
                )
                similar = candidates[
                    100 * overlap >= percent * (self.sizes[candidates] + size - overlap)
                ]
                merged_labels = np.unique(np.append(labels[similar], labels[i]))
                yield from (
                    (int(label), int(merged_labels[0])) for label in merged_labels[1:]
                )
                labels[np.isin(labels, merged_labels)] = merged_labels[0]
