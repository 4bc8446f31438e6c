"""Word shingle sets and their MinHash signatures, computed with one-permutation hashing."""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa

from segmentry.llm.batches import lengths_to_offsets, concat_ranges, run_starts
from segmentry.llm.words import extend, hash_words, mix64

MAX_BINS = 256


def shingle_sets(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the count per text.

    A text with fewer than ``n_words`` words yields one shingle, and one without words yields none.
    """
    word_hashes, lengths = hash_words(texts)
    padded = np.insert(
        word_hashes, np.repeat(lengths_to_offsets(lengths)[1:], n_words), 0
    )
    shingles = padded[:-n_words]
    for shift in range(1, n_words):
        shingles = extend(shingles, padded[shift : shift - n_words])
    sizes = np.maximum(lengths - n_words + 1, np.sign(lengths))
    shingles = shingles[
        concat_ranges(lengths_to_offsets(lengths + n_words)[:-1], sizes)
    ]
    offsets = lengths_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], np.diff(lengths_to_offsets(is_first)[offsets])


def choose_lsh_bands(threshold: float, miss_rate: float) -> tuple[int, int]:
    """Return ``(n_bands, n_rows)`` with the most rows per band that satisfy ``miss_rate``.

    ``miss_rate`` is the maximum false negative rate for a pair at the similarity ``threshold``.
    """
    for n_rows in range(16, 0, -1):
        band_miss_rate = max(1 - threshold**n_rows, miss_rate)
        if band_miss_rate ** (MAX_BINS // n_rows) <= miss_rate:
            return math.ceil(math.log(miss_rate, band_miss_rate)), n_rows
    raise ValueError(
        f"{MAX_BINS} bins cannot find pairs at a similarity of {threshold}"
    )


class OnePermutationHasher:
    """Builds MinHash signatures by binning a set with one hash and taking each bin's minimum.

    Uses optimal densification: each empty bin probes the others in its own random order, which is
    the same for all sets, and copies the first non-empty one.
    """

    def __init__(self, n_bands: int, n_rows: int):
        self._n_bands = n_bands
        self._n_bins = n_bands * n_rows
        bins = np.arange(self._n_bins, dtype=np.uint64)
        probe_hashes = extend(mix64(bins + 1)[:, None], bins) | 1
        np.fill_diagonal(probe_hashes, 0)
        # Indexed by [source bin, target bin]. Each entry packs the source's rank in the target's
        # probe order (high byte) with the source's index (low byte).
        probe_ranks = np.argsort(np.argsort(probe_hashes, axis=0), axis=0).astype(
            np.uint16
        )
        self._probes = probe_ranks * np.uint16(MAX_BINS) + bins[:, None].astype(
            np.uint16
        )

    def signatures(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return one signature row per sorted shingle set. An empty set yields all zeros."""
        bins = ((shingles >> 32) * np.uint64(self._n_bins) >> 32).view(np.int64)
        flat_bins = np.repeat(np.arange(len(sizes)) * self._n_bins, sizes) + bins
        min_indices = run_starts(flat_bins)
        minima = np.zeros((len(sizes), self._n_bins), np.uint64)
        minima.ravel()[flat_bins[min_indices]] = shingles[min_indices]
        first_hits = np.zeros(minima.shape, np.uint16)
        last_probe = self._probes.max()
        for row, is_filled in zip(first_hits, minima != 0):
            self._probes[is_filled].min(axis=0, out=row, initial=last_probe)
        return np.take_along_axis(minima, first_hits % MAX_BINS, axis=1)

    def buckets(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the LSH bucket keys: one row per set, with one hash per signature band."""
        bands = self.signatures(shingles, sizes).reshape(len(sizes), -1, self._n_bands)
        keys = np.arange(1, self._n_bands + 1, dtype=np.uint64)
        for row in range(bands.shape[1]):
            keys = extend(keys, bands[:, row])
        return keys.view(np.int64)
