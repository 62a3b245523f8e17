"""Shingling, MinHash signatures, and an inverted-index similarity join within a bounded tile."""

import math
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash

_COORDINATE_BITS = 7
COORDINATES = 1 << _COORDINATE_BITS
# Probability of too few collisions for a pair exactly at the threshold; it drops quickly above it.
FALSE_NEGATIVE_RATE = 1e-6

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 1024


def _compute_min_collisions(similarity: float) -> int:
    """Return the ``FALSE_NEGATIVE_RATE`` binomial quantile of collisions at this similarity."""
    probs = (
        math.comb(COORDINATES, hits)
        * similarity**hits
        * (1 - similarity) ** (COORDINATES - hits)
        for hits in range(COORDINATES)
    )
    return sum(tail <= FALSE_NEGATIVE_RATE for tail in accumulate(probs))


def _build_shingle_bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """Build a membership bitmap for each set over the shingles that occur in more than one set."""
    rows = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    _, inverse, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts[inverse] > 1
    pos = (np.cumsum(counts > 1) - 1)[inverse[is_shared]]
    bitmaps = np.zeros((len(sets), np.count_nonzero(counts > 1) // 64 + 1), np.int64)
    np.add.at(
        bitmaps.reshape(-1),
        rows[is_shared] * bitmaps.shape[1] + pos // 64,
        1 << pos % 64,
    )
    return bitmaps.view(np.uint64)


class MinHasher:
    """Matches texts whose word shingles have a Jaccard similarity of at least ``threshold``.

    Matching signatures collide in at least ``least_collisions`` coordinates. Under any global order
    of the posting lists, both texts therefore share one of their first ``prefix`` lists.
    """

    def __init__(self, threshold: float, shingle_words: int, seed: int):
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        self.shingle_words = shingle_words
        self.least_collisions = (
            _compute_min_collisions(threshold) if 0 < threshold <= 1 else 0
        )
        if not self.least_collisions or shingle_words < 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be from 0.11 to 1."
            )
        self.prefix = COORDINATES - self.least_collisions + 1
        rng = np.random.default_rng(seed)
        self.permutations = (
            rng.integers(1 << 64, size=(COORDINATES, 1), dtype=np.uint64) | 1
        )

    def shingles(self, text: bytes | None) -> np.ndarray:
        """Return sorted, unique 64-bit shingle hashes. Lowercasing and splitting are ASCII-only."""
        words = (text or b"").lower().split()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        if not words:
            return word_hashes
        window_size = min(self.shingle_words, len(words))
        hashes = np.zeros(len(words) - window_size + 1, np.uint64)
        for offset in range(window_size):
            hashes += word_hashes[offset : offset + len(hashes)]
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> 32
        hashes.sort()
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum hash under each permutation, with the coordinate in its low bits."""
        batch_minima = [
            (self.permutations * shingles[start : start + _SHINGLE_BATCH_SIZE]).min(
                axis=1
            )
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE)
        ]
        return np.min(batch_minima, axis=0).view(
            np.int64
        ) << _COORDINATE_BITS | np.arange(COORDINATES)

    def peculiarities(self, texts: list[bytes], pivot: bytes) -> list[np.ndarray]:
        """Return each text's prefix-filter shingles, ordering those absent from ``pivot`` first.

        A prefix is just long enough to contain the first shingle shared with any matching text.
        """
        pivot_shingles = self.shingles(pivot)
        prefixes = []
        for shingles in map(self.shingles, texts):
            order = np.argsort(
                np.isin(shingles, pivot_shingles, assume_unique=True), kind="stable"
            )
            max_unmatched = len(shingles) - math.ceil(self.threshold * len(shingles))
            prefixes.append(shingles[order[: max_unmatched + 1]].view(np.int64))
        return prefixes

    def sketches(self, texts: pa.Array) -> tuple[list, list, list]:
        """Return each shingle set's size, 128-bit fingerprint and signature (size only if empty)."""
        sets = [self.shingles(text) for text in texts.to_pylist()]
        return (
            [len(shingles) for shingles in sets],
            [
                xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in sets
            ],
            [self.signature(shingles) if len(shingles) else None for shingles in sets],
        )

    def connect(self, tile: pa.Table) -> np.ndarray:
        """Return the minimum ``root`` in the connected component of each ``text`` in a tile.

        Candidates come from merging a text's shortest posting lists. Long lists are not scanned:
        only the candidates' entries are looked up to complete the collision count. Pairs that
        already share a root, or are in the same ``block`` of a two-block tile, are skipped.
        """
        roots = tile["root"].to_numpy().copy()
        blocks = tile["block"].to_numpy()
        sides = blocks if blocks.min() < blocks.max() else np.arange(len(blocks))
        sets = [self.shingles(text) for text in tile["text"].to_pylist()]
        sizes = np.array([len(shingles) for shingles in sets])
        bitmaps = _build_shingle_bitmaps(sets)

        signatures = np.stack([self.signature(shingles) for shingles in sets])
        _, keys, counts = np.unique(signatures, return_inverse=True, return_counts=True)
        prefixes = (
            np.sort(counts[keys] << 32 | keys, axis=1)[:, : self.prefix] & 0xFFFFFFFF
        )
        order = np.argsort(prefixes, axis=None, kind="stable")
        postings = order // self.prefix
        # Posting lists are in row order, so entries before a text's own belong to earlier texts.
        starts = prefixes.ravel()[order].searchsorted(prefixes).tolist()
        entries = np.argsort(order).reshape(prefixes.shape).tolist()

        for i in range(1, len(sets)):
            earlier = [postings[start:end] for start, end in zip(starts[i], entries[i])]
            matches = np.flatnonzero(np.bincount(np.concatenate(earlier)))
            matches = matches[
                (roots[matches] != roots[i]) & (sides[matches] != sides[i])
            ]
            matches = matches[
                (keys[matches] == keys[i]).sum(axis=1) >= self.least_collisions
            ]
            overlap = np.bitwise_count(bitmaps[matches] & bitmaps[i]).sum(
                axis=1, dtype=np.int64
            )
            union = sizes[matches] + sizes[i] - overlap
            matches = matches[
                overlap * self.threshold.denominator >= union * self.threshold.numerator
            ]
            if len(matches):
                merged_roots = np.append(roots[matches], roots[i])
                roots[np.isin(roots, merged_roots)] = merged_roots.min()
        return roots
