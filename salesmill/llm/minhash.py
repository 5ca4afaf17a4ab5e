"""MinHash signatures over word shingles, and similarity checks for near-duplicate detection."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from salesmill.llm.arrays import lengths_to_bounds, flatten, ranges_mask, word_ranges
from salesmill.llm.hashing import hash_words, mix_bits, rolling_hashes

HASHES_PER_BATCH = 32
SKETCH_BATCH_BYTES = 512 << 10


@dataclass(frozen=True)
class MinHash:
    """Detect near-duplicates: texts whose shingles have Jaccard similarity >= ``threshold``.

    A shingle is ``shingle_words`` consecutive words, after ASCII lowercasing and splitting on ASCII
    whitespace. A shorter text forms one shingle, and a text without words has none.

    A pair exactly at the threshold shares no LSH band with probability at most
    ``miss_probability``, and pruning splits an equal error budget across its batches. False
    negatives are far rarer at higher similarities, and no pair below the threshold is accepted.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    batches: int = 8
    miss_probability: float = 5e-6

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1")
        if (1 - self.threshold) ** self.hashes > self.miss_probability:
            raise ValueError("that miss_probability needs more batches of hashes")

    @property
    def hashes(self) -> int:
        """The number of hashes in a signature."""
        return self.batches * HASHES_PER_BATCH

    @cached_property
    def band_width(self) -> int:
        """The largest band width that satisfies ``miss_probability``, to minimise candidates."""
        return max(
            width
            for width in range(1, self.hashes + 1)
            if (1 - self.threshold**width) ** (self.hashes // width)
            <= self.miss_probability
        )

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum match count a pair needs after each batch to avoid pruning (BayesLSH).

        With a uniform prior, m matches among n hashes give a Beta(m + 1, n - m + 1) posterior for
        the similarity. Its mass above t equals P(X <= m) for X ~ Binomial(n + 1, t). The cutoff
        includes a safety margin, as a pair exactly at t is pruned a few times as often as that.
        """
        cutoff = self.miss_probability / (4 * self.batches)

        def compute_min_matches(num_hashes: int) -> int:
            t, trials = self._ratio, num_hashes + 1
            pmf = (
                math.comb(trials, m) * t**m * (1 - t) ** (trials - m)
                for m in range(trials)
            )
            cdf = accumulate(map(float, pmf))
            return min(num_hashes, sum(probability < cutoff for probability in cdf))

        return [
            compute_min_matches(HASHES_PER_BATCH * (batch + 1))
            for batch in range(self.batches)
        ]

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(str(self.threshold))

    def sketch(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's distinct shingle count, signature and LSH bucket for each band.

        Signatures store one byte of each minimum hash. Byte collisions slightly overestimate a
        pair's similarity, which can only make it less likely to be pruned.
        """
        shingles, offsets = self.shingle_hashes(texts)
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        values = (shingles >> 32).astype(np.uint32) | 1
        factors = mix_bits(np.arange(self.hashes)).astype(np.uint32) | 1
        min_hashes = np.zeros((len(texts), self.hashes), np.uint64)
        min_hashes[non_empty] = np.transpose(
            [np.minimum.reduceat(values * factor, starts) for factor in factors]
        )
        min_hashes = mix_bits(
            min_hashes << 32 | np.arange(self.hashes, dtype=np.uint64)
        )
        banded = min_hashes[:, : self.hashes - self.hashes % self.band_width]
        buckets = (
            banded.reshape(len(texts), -1, self.band_width).sum(axis=2).view(np.int64)
        )
        return np.diff(offsets), min_hashes.astype(np.uint8), buckets

    def shingle_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes as a flat array with offsets."""
        shingles, offsets = self._hashes_in_order(texts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = np.ones(len(shingles), bool)
        is_first[1:] = shingles[1:] != shingles[:-1]
        is_first[offsets[offsets < len(shingles)]] = True
        return shingles[is_first], lengths_to_bounds(is_first)[offsets]

    def _hashes_in_order(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten(pc.ascii_lower(texts))
        starts, ends, offsets = word_ranges(data, offsets)
        word_counts = np.diff(offsets)
        padding = self.shingle_words - 1
        # Zero-pad each text so that one with too few words still produces a single shingle.
        padded = np.insert(
            hash_words(data, starts, ends), np.repeat(offsets[1:], padding), 0
        )
        shingle_counts = np.where(
            word_counts > 0, np.maximum(word_counts - padding, 1), 0
        )
        text_starts = lengths_to_bounds(word_counts + padding)[:-1]
        hashes = rolling_hashes(padded, self.shingle_words)
        is_shingle = ranges_mask(
            text_starts, text_starts + shingle_counts, len(padded)
        )[: len(hashes)]
        return mix_bits(hashes[is_shingle]), lengths_to_bounds(shingle_counts)

    def survivors(
        self,
        signature: np.ndarray,
        other_signatures: np.ndarray,
        candidates: np.ndarray,
    ) -> np.ndarray:
        """Prune candidates unlikely to match ``signature`` and return the rest, best match first.

        ``candidates`` holds row indices into ``other_signatures``.
        """
        matches = np.zeros(len(candidates), int)
        for batch, min_matches in enumerate(self.least_matches):
            if not len(candidates):
                break
            batch_slice = slice(
                batch * HASHES_PER_BATCH, (batch + 1) * HASHES_PER_BATCH
            )
            matches = matches + (
                other_signatures[candidates, batch_slice] == signature[batch_slice]
            ).sum(axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates[np.argsort(-matches, kind="stable")]

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the full shingle set of a UTF-8 text as raw bytes, avoiding hash collisions."""
        words = text.lower().split()
        shifted = [words[i:] for i in range(min(self.shingle_words, len(words)))]
        return set(map(b" ".join, zip(*shifted)))

    def are_alike(self, left: set[bytes], right: set[bytes]) -> bool:
        """Check whether two shingle sets meet the Jaccard threshold, using exact arithmetic."""
        intersection_size = len(left & right)
        ratio = self._ratio
        return (
            intersection_size * ratio.denominator
            >= (len(left) + len(right) - intersection_size) * ratio.numerator
            > 0
        )
