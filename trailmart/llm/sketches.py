"""Shingle sets, MinHash signatures, LSH band keys and odd sketches.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit for each MinHash sample. Samples
shared by two sets cancel in the XOR of their sketches, so its population count measures only their
symmetric difference. It is therefore most accurate for similar sets, and uses two bits per sample.
"""

from dataclasses import dataclass
from itertools import pairwise
from math import exp, sqrt

import numpy as np
import pyarrow as pa
import xxhash

from trailmart.llm.batches import (
    from_utf8_buffers,
    make_list_array,
    lengths_to_offsets,
    expand_ranges,
    make_struct_array,
)
from trailmart.llm.words import (
    HASH_MULTIPLIERS,
    TokenizedTexts,
    hash_word_ranges,
    mix64,
)

SKETCH_TYPE = (
    "struct<n_shingles: long, digest: binary, bands: array<long>, sketch: binary>"
)

SAMPLES, SKETCH_BITS, BANDS = 256, 512, 32

_MISS_RATE, _SIGMAS = 1e-5, 5


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in words and minimum Jaccard similarity, in percent, for near-duplicates."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 31 <= self.min_percent <= 100:
            raise ValueError(
                "shingles need a word, and the similarity must be 31 to 100 percent"
            )

    @property
    def band_samples(self) -> int:
        """The largest band size with a false negative rate below 1e-5 at the threshold."""
        sizes = range(1, SAMPLES // BANDS + 1)
        return max(
            n
            for n in sizes
            if (1 - (self.min_percent / 100) ** n) ** BANDS < _MISS_RATE
        )

    @property
    def max_odd_bits(self) -> float:
        """The expected sketch Hamming distance at the threshold, plus five standard deviations."""
        threshold = self.min_percent / 100
        load = 4 * SAMPLES * (1 - threshold) / SKETCH_BITS
        mean = SKETCH_BITS / 2 * (1 - exp(-load))
        sampling_variance = 4 * exp(-2 * load) * SAMPLES * threshold * (1 - threshold)
        collision_variance = SKETCH_BITS / 4 * (1 - exp(-2 * load) * (1 + 2 * load))
        return mean + _SIGMAS * sqrt(sampling_variance + collision_variance)


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets."""
    words = TokenizedTexts(texts, fold_case=True)
    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = expand_ranges(words.bounds[:-1], counts)
    shingles = hash_word_ranges(
        words.hashes(), starts, starts + np.repeat(widths, counts)
    )
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_distinct = np.ones(len(shingles) + 1, bool)
    is_distinct[1:-1] = shingles[1:] != shingles[:-1]
    is_distinct[offsets] = True
    return shingles[is_distinct[:-1]], lengths_to_offsets(is_distinct)[offsets]


def sketch_texts(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    """Return a ``SKETCH_TYPE`` struct per text. Identical shingle sets have the same digest."""
    shingles, offsets = compute_shingle_sets(texts, similarity.shingle_words)
    digests = [
        xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets.tolist())
    ]
    signatures = _min_hashes(shingles, offsets)
    bands = signatures[:, : BANDS * similarity.band_samples].reshape(
        len(texts), BANDS, -1
    )
    row_offsets = np.arange(len(texts) + 1)
    return make_struct_array(
        n_shingles=np.diff(offsets),
        digest=pa.array(digests, pa.binary()),
        bands=make_list_array(
            row_offsets * BANDS, bands.sum(axis=2).view(np.int64).ravel()
        ),
        sketch=from_utf8_buffers(
            _odd_sketches(signatures), row_offsets * (SKETCH_BITS // 8), pa.binary()
        ),
    )


def hamming_distances(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between ``sketch`` and each row of ``others``."""
    return np.bitwise_count(others ^ sketch).sum(axis=1)


def estimate_jaccard(distances: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from the Hamming distances between odd sketches."""
    parity_bias = np.maximum(1 - 2 * distances / SKETCH_BITS, 1 / SKETCH_BITS)
    return np.maximum(1 + SKETCH_BITS / (4 * SAMPLES) * np.log(parity_bias), 0)


def _min_hashes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a MinHash signature per set, hashing each sample with its permutation ID."""
    permutation_ids = np.arange(1, SAMPLES + 1, dtype=np.uint64)
    multipliers = mix64(permutation_ids * HASH_MULTIPLIERS[0]).astype(np.uint32) | 1
    non_empty = np.diff(offsets) > 0
    starts = offsets[:-1][non_empty]
    values = shingles.astype(np.uint32) | 1
    minima = np.empty((SAMPLES, len(starts)), np.uint32)
    permuted = np.empty_like(values)
    for row, multiplier in zip(minima, multipliers):
        np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts, out=row
        )
    signatures = np.zeros((len(non_empty), SAMPLES), np.uint64)
    signatures[non_empty] = minima.T
    return mix64(permutation_ids << 32 | signatures)


def _odd_sketches(signatures: np.ndarray) -> np.ndarray:
    bits = (signatures % SKETCH_BITS).view(np.int64) + SKETCH_BITS * np.arange(
        len(signatures)
    )[:, None]
    return np.packbits(
        np.bincount(bits.ravel(), minlength=len(signatures) * SKETCH_BITS) & 1
    )
