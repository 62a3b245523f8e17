"""An LSH forest over one shard of vectors (Bawa et al., 2005).

A vector's hash string in a tree tells on which side it lies of each of that tree's random planes.
A tree is the sorted array of these strings, so the vectors that share a prefix are one stretch.
"""

from collections.abc import Iterator

import numpy as np

from phoneshelf.llm.kernels.products import Best, Vectors, best_of

_STRING_BYTES = 6
_DEPTH = 8 * _STRING_BYTES
_HASHED_AT_ONCE = 512


def _scaled(values: np.ndarray) -> np.ndarray:
    """Each row times a power of two, which changes no cosine but keeps the squares in range."""
    _, exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True))
    return np.ldexp(values, -exponents)


def _stretches(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions from each start up to its end."""
    lengths = ends - starts
    return np.repeat(ends - np.cumsum(lengths), lengths) + np.arange(lengths.sum())


def _assured_cosines(trees: int, recall: float) -> np.ndarray:
    """For each depth from 1, the least cosine that matches so far in any tree with that chance."""
    in_one_tree = 1 - (1 - recall) ** (1 / trees)
    return np.cos(np.pi * (1 - in_one_tree ** (1 / np.arange(1, _DEPTH + 1))))


class Forest:
    """All trees lie in one sorted array of ``keys``: a tree's number followed by a hash string."""

    def __init__(self, items: Vectors, trees: int, recall: float, seed: int):
        self.ids = items.ids
        self.values = _scaled(items.values)
        self.norms = np.linalg.norm(self.values, axis=1)
        self.trees = trees
        self.assured = _assured_cosines(trees, recall)
        random = np.random.default_rng(seed)
        self.planes = random.standard_normal(
            (self.values.shape[1], trees * _DEPTH), np.float32
        )
        keys = self.hash(self.values).ravel()
        order = np.argsort(keys)
        self.keys = keys[order]
        self.rows = (order // trees).astype(np.int32)

    def hash(self, values: np.ndarray) -> np.ndarray:
        """Each vector's key in each tree."""
        strings = np.zeros((len(values), self.trees, 8), np.uint8)
        for start in range(0, len(values), _HASHED_AT_ONCE):
            part = slice(start, start + _HASHED_AT_ONCE)
            sides = np.packbits(values[part].astype(np.float32) @ self.planes > 0)
            strings[part, :, -_STRING_BYTES:] = sides.reshape(
                -1, self.trees, _STRING_BYTES
            )
        return strings.view(">i8")[:, :, 0] | np.arange(self.trees) << _DEPTH

    def _longest_match(
        self, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> int:
        """The longest prefix that a key shares with a neighbour of its stretch, in any tree."""
        before = self.keys[starts[starts > 0] - 1] ^ keys[starts > 0]
        after = self.keys[ends[ends < len(self.keys)]] ^ keys[ends < len(self.keys)]
        return (
            _DEPTH - int(np.append(before, after).min(initial=1 << _DEPTH)).bit_length()
        )

    def search(
        self,
        query_id: int,
        query: np.ndarray,
        keys: np.ndarray,
        k: int,
        floor: float = -1.0,
    ) -> Best:
        """Descend to each tree's longest match, then ascend in all together, scoring what comes in.

        The ascent ends once anything nearer than the k-th best so far would have been met with
        probability ``recall`` (Aumüller et al., 2019), or at the roots. A ``floor`` is a k-th best
        cosine that is known from elsewhere; at 1, there is only the descent.
        """
        starts = ends = self.keys.searchsorted(keys)
        places = np.append(starts - 1, ends).clip(0, len(self.keys) - 1)
        is_unseen = self.ids != query_id
        norm = np.linalg.norm(query)
        rows, cosines = np.empty(0, np.int64), np.empty(0)
        while True:
            is_met = np.zeros(len(self.ids), bool)
            is_met[self.rows[places]] = True
            fresh = np.flatnonzero(is_met & is_unseen)
            is_unseen[fresh] = False
            # Unlike a matrix product, this rounds equal rows equally, so that they tie.
            scores = np.einsum("ij,j->i", self.values[fresh], query) / (
                self.norms[fresh] * norm
            )
            rows, cosines = best_of(
                np.append(rows, fresh), np.append(cosines, scores), k
            )

            floor = max(floor, cosines[-1]) if len(rows) == k else floor
            needed = self.assured.searchsorted(floor, side="right")
            longest = self._longest_match(keys, starts, ends)
            if longest < needed:
                return rows, cosines
            # Only half the way, since what comes in may raise the floor and save the costly rest.
            depth = (longest + needed) // 2
            below = (1 << (_DEPTH - depth)) - 1
            wider = self.keys.searchsorted([keys & ~below, (keys | below) + 1])
            places = _stretches(np.append(wider[0], ends), np.append(starts, wider[1]))
            starts, ends = wider


def nearest(
    queries: Vectors,
    items: Vectors,
    k: int,
    floors: np.ndarray,
    *,
    trees: int,
    recall: float,
    seed: int,
) -> Iterator[Best]:
    """Index the items, and find each query's k largest cosines among those with another id."""
    forest = Forest(items, trees, recall, seed)
    values = _scaled(queries.values)
    asked = zip(queries.ids, values, forest.hash(values), floors, strict=True)
    for query_id, query, keys, floor in asked:
        yield forest.search(query_id, query, keys, k, floor)
