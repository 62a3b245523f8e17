"""Per-task NumPy kernels that match queries to items using bitmap indexes."""

from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
import pyarrow as pa

_ITEM_BATCH_SIZE = 1_024


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack each row of flags into 64-bit words and append an all-zero row."""
    packed = np.packbits(flags, axis=1, bitorder="little")
    return np.pad(packed, [(0, 1), (0, -packed.shape[1] % 8)]).view("<u8")


def _build_threshold_bitmaps(values: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Build one bitmap per threshold, marking the values greater than or equal to it."""
    unique_values = np.unique(values)
    return _pack_bitmaps(values >= unique_values[:, None]).take(
        unique_values.searchsorted(thresholds), axis=0
    )


def _find_lowest_set_bits(bitmaps: np.ndarray) -> np.ndarray:
    """Return the index of the lowest set bit in each row."""
    word_indices = (bitmaps != 0).argmax(axis=1)
    words = bitmaps[np.arange(len(bitmaps)), word_indices]
    return 64 * word_indices + np.frexp(words & -words)[1] - 1


def first_matches(
    queries: pa.Table, items: pa.Table, columns: list[str], family: str, count: int
) -> tuple[pa.Array, pa.Array]:
    """Return the indices of each query's first ``count`` matching items as list offsets and values.

    An item matches if it meets or exceeds the query's value in all ``columns`` and no earlier item
    in its ``family`` does. All queries share one scan and stop once they have ``count`` matches.
    """
    conditions = [
        (items[name].to_numpy(), queries[name].to_numpy()) for name in columns
    ]
    # Unfilled entries in ``matches`` are -1, which indexes a trailing sentinel family with no items.
    family_codes = np.append(
        items[family].combine_chunks().dictionary_encode().indices, -1
    )
    matches = np.full((len(queries), count), -1)
    match_counts = np.zeros(len(queries), int)
    for start in range(0, len(items), _ITEM_BATCH_SIZE):
        batch = slice(start, min(start + _ITEM_BATCH_SIZE, len(items)))
        active = np.flatnonzero(match_counts < count)
        bitmaps = (
            _build_threshold_bitmaps(values[batch], thresholds[active])
            for values, thresholds in conditions
        )
        batch_families = pd.Index(family_codes[batch]).unique()
        exclusion_masks = ~_pack_bitmaps(
            family_codes[batch] == batch_families.to_numpy()[:, None]
        )
        candidates = reduce(and_, bitmaps)
        selected = matches[active]
        while (
            is_active := candidates.any(axis=1) & (match_counts[active] < count)
        ).any():
            active, candidates = active[is_active], candidates[is_active]
            for item_indices in selected[is_active].T:
                candidates &= exclusion_masks[
                    batch_families.get_indexer(family_codes[item_indices])
                ]
            has_match = candidates.any(axis=1)
            active, candidates = active[has_match], candidates[has_match]
            selected = start + _find_lowest_set_bits(candidates)[:, None]
            matches[active, match_counts[active]] = selected[:, 0]
            match_counts[active] += 1
    offsets = np.append(0, np.cumsum(match_counts))
    return pa.array(offsets, pa.int32()), pa.array(matches[matches >= 0], pa.int32())
