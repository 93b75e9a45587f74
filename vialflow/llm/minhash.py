"""MinHash signatures of word shingles, encoded as LSH band keys and an odd sketch.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit per MinHash sample. Samples shared
by two documents cancel in the XOR of their sketches, so the Hamming distance reflects only the
differing samples and is most precise at high similarity.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from vialflow.llm.words import (
    LOWER_CASE,
    hash_multipliers,
    mix64,
    split_words,
    window_hashes,
)

SIGNATURE_SCHEMA = (
    "n_shingles long, fingerprint binary, buckets array<long>, sketch binary"
)

_NUM_HASHES = 256
_SKETCH_BITS = 1024
# Maximum probability that a pair exactly at the threshold shares no LSH band.
_LSH_MISS_PROBABILITY = 1e-5
# Standard deviations by which such a pair's sketch distance may exceed its expected value.
_SKETCH_DEVIATIONS = 5


@dataclass(frozen=True)
class ShingleSimilarity:
    """Jaccard similarity test at ``threshold`` over shingles of ``width`` lower-cased words."""

    threshold: Fraction
    width: int

    @property
    def band_rows(self) -> int:
        """The largest number of rows per LSH band that meets the target miss probability."""
        miss_probs = {
            r: (1 - float(self.threshold) ** r) ** (_NUM_HASHES // r)
            for r in range(1, 17)
        }
        return max(
            (r for r, p in miss_probs.items() if p <= _LSH_MISS_PROBABILITY), default=1
        )

    @property
    def sketch_limit(self) -> int:
        """The maximum sketch Hamming distance at which a pair qualifies for exact verification."""
        mean_mismatches = _NUM_HASHES * float(1 - self.threshold)
        max_flips = 2 * (
            mean_mismatches + _SKETCH_DEVIATIONS * math.sqrt(mean_mismatches)
        )
        return math.ceil(_SKETCH_BITS / 2 * -math.expm1(-2 * max_flips / _SKETCH_BITS))

    def sign(self, texts: pa.Array) -> Sequence:
        """Compute ``SIGNATURE_SCHEMA`` fields. Equal shingle sets share a 128-bit fingerprint."""
        sets = list(self._hashed_sets(texts))
        sizes = np.array([len(shingles) for shingles in sets])
        hashes32 = (mix64(np.concatenate(sets)) >> 32).astype(np.uint32)
        non_empty = sizes > 0
        offsets = (np.cumsum(sizes) - sizes)[sizes > 0]
        min_hashes = np.zeros((len(sets), _NUM_HASHES), np.uint64)
        for i, multiplier in enumerate(hash_multipliers(_NUM_HASHES).astype(np.uint32)):
            min_hashes[non_empty, i] = np.minimum.reduceat(
                hashes32 * multiplier, offsets
            )
        samples = mix64(min_hashes + hash_multipliers(_NUM_HASHES))

        n_bands = _NUM_HASHES // self.band_rows
        buckets = (
            samples[:, : n_bands * self.band_rows]
            .reshape(len(sets), n_bands, -1)
            .sum(axis=2)
        )
        bit_indices = (samples % _SKETCH_BITS).view(np.int64)
        bit_indices += _SKETCH_BITS * np.arange(len(sets))[:, None]
        parities = (
            np.bincount(bit_indices.ravel(), minlength=len(sets) * _SKETCH_BITS) % 2
            == 1
        )
        return (
            sizes,
            [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
            list(buckets.view(np.int64)),
            [
                sketch.tobytes()
                for sketch in np.packbits(parities).reshape(len(sets), -1)
            ],
        )

    def shingles(self, text: str) -> set[tuple[bytes, ...]]:
        """Return the unhashed shingles. A text shorter than ``width`` words forms one shingle."""
        words = text.encode().lower().split()
        return set(
            zip(*(words[start:] for start in range(min(self.width, len(words)))))
        )

    def confirms(self, left: set, right: set) -> bool:
        """Check whether the exact Jaccard similarity of two sets meets the threshold."""
        overlap = len(left & right)
        union_size = len(left) + len(right) - overlap
        return (
            overlap * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )

    def _hashed_sets(self, texts: pa.Array) -> Iterable[np.ndarray]:
        words = split_words(texts, LOWER_CASE)
        padding = self.width - 1
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
        windows = window_hashes(padded, self.width)
        for i, n_words in enumerate(np.diff(words.bounds).tolist()):
            start = words.bounds[i] + i * padding
            shingles = np.sort(
                windows[start : start + max(n_words - padding, min(n_words, 1))]
            )
            yield np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1]))


def stack_sketches(sketches: Iterable[bytes]) -> np.ndarray:
    """Stack sketches into a matrix with one row per sketch."""
    return np.frombuffer(b"".join(sketches), np.uint64).reshape(-1, _SKETCH_BITS // 64)


def hamming_distances(sketches: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between ``sketch`` and each row of ``sketches``."""
    return np.bitwise_count(sketches ^ sketch).sum(axis=1)
