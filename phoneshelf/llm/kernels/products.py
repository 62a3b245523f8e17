"""The best inner products of a block of queries with a shard of items."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SCORES_AT_ONCE = 1 << 21
_EXACT_IN_DOUBLES = 1 << 53
_LARGEST_LONG = (1 << 63) - 1

# The rows of one query's best items, best first, and their scores.
Best = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Vectors:
    """Ascending ``ids``, so that of two rows the first wins a tie, and a row of ``values`` each."""

    ids: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, width: int) -> "Vectors":
        """From the columns ``id`` and ``vector``; shorter vectors are filled up with zeros."""
        rows = rows.sort_by("id")
        numbers = pc.list_flatten(rows["vector"]).to_numpy()
        lengths = pc.list_value_length(rows["vector"]).to_numpy()
        values = np.zeros((len(rows), width), numbers.dtype)
        values[np.arange(width) < lengths[:, None]] = numbers
        return cls(rows["id"].to_numpy(), values)


def top_lists(queries: Vectors, items: Vectors, answers: Iterable[Best]) -> pa.Table:
    """Each ``query`` with its ``best``: a list of ``loss``, the negated score, and ``id``."""
    rows, scores = zip(*answers, strict=True)
    losses = -np.concatenate(scores).astype(items.values.dtype)
    found = pa.StructArray.from_arrays(
        [losses, items.ids[np.concatenate(rows)]], ["loss", "id"]
    )
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.table(
        {"query": queries.ids, "best": pa.ListArray.from_arrays(offsets, found)}
    )


def best_of(rows: np.ndarray, scores: np.ndarray, k: int) -> Best:
    """The k rows with the highest scores. Only those that reach the k-th score are sorted."""
    if len(rows) > k:
        reaching = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        rows, scores = rows[reaching], scores[reaching]
    order = np.lexsort([rows, -scores])[:k]
    return rows[order], scores[order]


def _exact_type(queries: np.ndarray, items: np.ndarray) -> type:
    """The fastest type in which no product of these integer vectors loses a digit."""
    largest = [max(int(side.max()), -int(side.min())) for side in (queries, items)]
    bound = largest[0] * largest[1] * items.shape[1]
    if bound < _EXACT_IN_DOUBLES:
        return np.float64
    return np.int64 if bound <= _LARGEST_LONG else object


def best_products(queries: Vectors, items: Vectors, k: int) -> Iterator[Best]:
    """Each query's k largest inner products with the items that have another id."""
    is_integral = items.values.dtype.kind == "i"
    kind = _exact_type(queries.values, items.values) if is_integral else np.float64
    columns = items.values.T.astype(kind)
    rows = np.arange(len(items.ids))
    step = max(_SCORES_AT_ONCE // len(rows), 1)
    for start in range(0, len(queries.ids), step):
        tile = queries.values[start : start + step].astype(kind) @ columns
        if kind is object:
            tile = tile.clip(-_LARGEST_LONG, _LARGEST_LONG).astype(np.int64)
        for query, products in zip(
            queries.ids[start : start + step], tile, strict=True
        ):
            found, scores = best_of(rows, products, k + 1)
            is_other = items.ids[found] != query
            yield found[is_other][:k], scores[is_other][:k]
