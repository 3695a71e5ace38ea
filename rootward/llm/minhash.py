"""Word n-gram shingling, MinHash LSH banding and exact set overlaps for a batch of texts."""

from __future__ import annotations

import math
from dataclasses import dataclass
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa

from rootward.llm.arrays import lengths_to_offsets, ranges, mark_run_starts, splitmix64
from rootward.llm.words import MULTIPLIER, WordSpans, window_hashes

# The text-by-n-gram incidence matrix is multiplied in chunks of this many entries.
_MAX_CHUNK_ENTRIES = 4_000_000


@dataclass(frozen=True)
class LshBanding:
    """LSH parameters. Two texts are a candidate pair if all ``rows`` MinHash values match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, max_hashes: int = 256
    ) -> LshBanding:
        """Choose the most rows per band, and so the fewest false positives, that achieve ``recall`` at ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)."
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        return cls(math.ceil(math.log1p(-recall) / math.log1p(-threshold)), 1)

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with this Jaccard similarity become a candidate pair."""
        return 1 - (1 - similarity**self.rows) ** self.bands


@dataclass(frozen=True)
class Shingles:
    """64-bit hashes of all word n-grams. The hashes for text ``t`` are ``hashes[offsets[t]:offsets[t + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n: int) -> Shingles:
        """Shingle each text. Texts with fewer than ``n`` words, including empty ones, are padded to a single n-gram."""
        words = WordSpans.of(texts)
        padded_lengths = np.maximum(words.counts, n)
        starts = lengths_to_offsets(padded_lengths)[:-1]
        ngram_counts = padded_lengths - n + 1
        padded_hashes = np.zeros(padded_lengths.sum(), np.uint64)
        padded_hashes[ranges(starts, words.counts)] = words.hashes()
        return cls(
            window_hashes(padded_hashes, n).take(ranges(starts, ngram_counts)),
            lengths_to_offsets(ngram_counts),
        )

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest per text. Texts with the same word sequence have the same digest."""
        return [
            blake2b(self.hashes[start:stop], digest_size=16).digest()
            for start, stop in pairwise(self.offsets)
        ]

    def band_hashes(self, banding: LshBanding) -> np.ndarray:
        """Return one row per text with one hash per band, seeded with the band index to keep bands distinct."""
        hashes32 = (self.hashes >> 32).astype(np.uint32)
        permuted = np.empty_like(hashes32)
        multipliers = (
            splitmix64(np.arange(banding.bands * banding.rows) + 1).astype(np.uint32)
            | 1
        )
        bucket_keys = np.empty((len(self.offsets) - 1, banding.bands), np.uint64)
        for band, band_multipliers in enumerate(
            multipliers.reshape(banding.bands, banding.rows)
        ):
            band_hash = np.full(len(bucket_keys), band, np.uint64)
            for multiplier in band_multipliers:
                np.multiply(hashes32, multiplier, out=permuted)
                band_hash = band_hash * MULTIPLIER + np.minimum.reduceat(
                    permuted, self.offsets[:-1]
                )
            bucket_keys[:, band] = band_hash
        return bucket_keys.view(np.int64)

    def sets(self) -> list[np.ndarray]:
        """Return the distinct n-grams of each text."""
        return [
            np.unique(self.hashes[start:stop]) for start, stop in pairwise(self.offsets)
        ]

    def core(self) -> np.ndarray:
        """Return the n-grams that occur in more than half of the texts."""
        ngrams, doc_freqs = np.unique(np.concatenate(self.sets()), return_counts=True)
        return ngrams[2 * doc_freqs > len(self.offsets) - 1]

    def close_to(self, core_ngrams: np.ndarray, threshold: float) -> np.ndarray:
        """Return a mask of texts so close to the core n-grams that any two of them meet the Jaccard threshold.

        A pair's intersection is at least the core minus the n-grams either text is missing, and its union is at most
        the core plus both texts' extra n-grams. This lower bound on similarity lies between the bounds each text would
        have with an equally distant text, so texts can be checked individually.
        """
        ngram_sets = self.sets()
        num_shared = np.array(
            [
                len(np.intersect1d(ngrams, core_ngrams, assume_unique=True))
                for ngrams in ngram_sets
            ]
        )
        num_missing = len(core_ngrams) - num_shared
        num_extra = np.array(list(map(len, ngram_sets))) - num_shared
        return (len(core_ngrams) - 2 * num_missing) / (
            len(core_ngrams) + 2 * num_extra
        ) >= threshold

    def overlaps(self, left: slice, right: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the exact pairwise intersection and union sizes of the n-gram sets in two slices of texts."""
        num_texts = len(self.offsets) - 1
        ngram_ids = np.unique(self.hashes, return_inverse=True)[1]
        entries = np.sort(
            ngram_ids * num_texts
            + np.repeat(np.arange(num_texts), np.diff(self.offsets))
        )
        ngram_ids, text_ids = np.divmod(entries[mark_run_starts(entries)], num_texts)
        set_sizes = np.bincount(text_ids, minlength=num_texts)
        is_shared = np.bincount(ngram_ids)[ngram_ids] > 1
        columns = np.cumsum(mark_run_starts(ngram_ids[is_shared])) - 1
        text_ids = text_ids[is_shared]

        intersection_sizes = np.zeros(
            (len(set_sizes[left]), len(set_sizes[right])), np.int64
        )
        chunk_starts = np.flatnonzero(
            mark_run_starts(columns // (_MAX_CHUNK_ENTRIES // num_texts + 1))
        )
        for start, stop in pairwise([*chunk_starts, len(columns)]):
            incidence = np.zeros(
                (num_texts, columns[stop - 1] - columns[start] + 1), np.float32
            )
            incidence[text_ids[start:stop], columns[start:stop] - columns[start]] = 1
            intersection_sizes += (incidence[left] @ incidence[right].T).astype(
                np.int64
            )
        return (
            intersection_sizes,
            set_sizes[left, None] + set_sizes[right] - intersection_sizes,
        )
