"""Per-task NumPy kernels for nearest-neighbour search using a k-d tree over a batch of points."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

_LEAF_SIZE = 128
_QUERY_BATCH_SIZE = 4_096

# Widens the search radius so that rounding error cannot exclude a point on the boundary.
_TOLERANCE_FACTOR = 1 + 1e-9


def to_coordinate_matrix(
    table: pa.Table | pa.RecordBatch, axes: Sequence[str]
) -> np.ndarray:
    """Convert the ``axes`` columns to a matrix with one row per point."""
    return np.column_stack([table[axis].to_numpy() for axis in axes])


class KDTree:
    """A k-d tree that partitions space into cells of at most ``leaf_size`` of the given points."""

    def __init__(self, points: np.ndarray, leaf_size: int):
        nodes, pending = [], [points]
        for node_id, node_points in enumerate(pending):
            pending[node_id] = None
            axis, split = (
                _find_median_split(node_points)
                if len(node_points) > leaf_size
                else (0, None)
            )
            if split is None:
                nodes.append((0, 0.0, 0))
                continue
            nodes.append((axis, split, len(pending)))
            is_above = node_points[:, axis] > split
            pending += [node_points[~is_above], node_points[is_above]]
        self.axis, self.cut, self.first_child = map(np.array, zip(*nodes, strict=True))

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the cell containing each point."""
        rows, cells = self.within(points, np.full(len(points), -1.0))
        return cells[np.argsort(rows)]

    def within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each point's row index with its own cell and every cell within its radius."""
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), dtype=np.int64)
        offsets = np.zeros_like(points)
        results = [(rows[:0], nodes[:0])]
        while len(rows):
            is_leaf = self.first_child[nodes] == 0
            results.append((rows[is_leaf], nodes[is_leaf]))
            rows = rows[~is_leaf]
            nodes = nodes[~is_leaf]
            offsets = offsets[~is_leaf]
            split_offsets = points[rows, self.axis[nodes]] - self.cut[nodes]
            far_offsets = offsets.copy()
            far_offsets[np.arange(len(rows)), self.axis[nodes]] = split_offsets
            crosses_split = (
                np.linalg.norm(far_offsets, axis=1) <= radii[rows] * _TOLERANCE_FACTOR
            )
            near_child = self.first_child[nodes] + (split_offsets > 0)
            far_child = self.first_child[nodes] + (split_offsets <= 0)
            rows = np.concatenate([rows, rows[crosses_split]])
            nodes = np.concatenate([near_child, far_child[crosses_split]])
            offsets = np.concatenate([offsets, far_offsets[crosses_split]])
        return tuple(map(np.concatenate, zip(*results, strict=True)))


def _find_median_split(points: np.ndarray) -> tuple[int, float | None]:
    """Return the highest-variance axis and a split between two distinct values near its median."""
    axis = int(np.argmax((points - points[0]).var(axis=0)))
    values = np.sort(points[:, axis])
    boundaries = np.flatnonzero(np.diff(values))
    if not len(boundaries):
        return axis, None
    split_idx = boundaries[np.argmin(np.abs(boundaries + 1 - len(values) / 2))]
    midpoint = (values[split_idx] + values[split_idx + 1]) / 2
    return axis, midpoint if midpoint < values[split_idx + 1] else values[split_idx]


def _group_by_cell(
    rows: np.ndarray, cells: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(cells, kind="stable")
    cell_ids, starts = np.unique(cells[order], return_index=True)
    return zip(cell_ids, np.split(rows[order], starts[1:]), strict=False)


def _pairwise_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    by_axis = zip(queries.T, points.T, strict=True)
    return np.sqrt(sum(np.subtract.outer(*coords) ** 2 for coords in by_axis))


def _kth_smallest(distances: np.ndarray, k: int) -> np.ndarray:
    if distances.shape[1] < k:
        return np.full(len(distances), np.inf)
    return np.partition(distances, k - 1, axis=1)[:, k - 1]


def compute_radius_bounds(points: np.ndarray, k: int) -> np.ndarray:
    """Return a radius for each point that is guaranteed to cover ``k`` points, including itself."""
    radii = np.empty(len(points))
    for _, rows in _group_by_cell(
        np.arange(len(points)), KDTree(points, _LEAF_SIZE).home(points)
    ):
        radii[rows] = _kth_smallest(_pairwise_distances(points[rows], points[rows]), k)
    return radii


def find_k_nearest(
    queries: np.ndarray, radii: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each query's ``k`` nearest points within its radius.

    Returns query indices, point indices and distances, including ties with the k-th point. Queries
    are processed in batches to limit memory use, since candidates far outnumber results.
    """
    if not len(queries) or not len(points):
        return np.empty(0, int), np.empty(0, int), np.empty(0)
    tree = KDTree(points, _LEAF_SIZE)
    rows_by_leaf = dict(_group_by_cell(np.arange(len(points)), tree.home(points)))
    results = []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        query_idx, *neighbours = _search_leaves(
            queries[batch], radii[batch], points, tree, rows_by_leaf, k
        )
        results.append((start + query_idx, *neighbours))
    return tuple(map(np.concatenate, zip(*results, strict=True)))


def _search_leaves(
    queries: np.ndarray,
    radii: np.ndarray,
    points: np.ndarray,
    tree: KDTree,
    rows_by_leaf: dict[int, np.ndarray],
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Search one batch for ``find_k_nearest``. ``rows_by_leaf`` maps leaves to point indices."""
    candidates = []
    for leaf, query_rows in _group_by_cell(*tree.within(queries, radii)):
        leaf_distances = _pairwise_distances(
            queries[query_rows], points[rows_by_leaf[leaf]]
        )
        limits = np.minimum(
            radii[query_rows] * _TOLERANCE_FACTOR, _kth_smallest(leaf_distances, k)
        )
        hits = np.nonzero(leaf_distances <= limits[:, None])
        candidates.append(
            (query_rows[hits[0]], rows_by_leaf[leaf][hits[1]], leaf_distances[hits])
        )
    query_idx, point_idx, distances = map(np.concatenate, zip(*candidates, strict=True))

    order = np.lexsort((distances, query_idx))
    query_idx = query_idx[order]
    point_idx = point_idx[order]
    distances = distances[order]
    starts = np.searchsorted(query_idx, query_idx)
    ends = np.searchsorted(query_idx, query_idx, side="right")
    is_top_k = distances <= distances[np.minimum(starts + k, ends) - 1]
    return query_idx[is_top_k], point_idx[is_top_k], distances[is_top_k]


def compute_search_radii(points: np.ndarray, global_tree: KDTree, k: int) -> np.ndarray:
    """Run ``compute_radius_bounds`` on one cell's points and minimise radii that cross its boundary.

    Otherwise a point in a sparse leaf would have to search every cell of ``global_tree``.
    """
    radii = compute_radius_bounds(points, k)
    if len(points) >= k:
        boundary_rows = np.flatnonzero(
            np.bincount(global_tree.within(points, radii)[0]) > 1
        )
        query_idx, _, distances = find_k_nearest(
            points[boundary_rows], radii[boundary_rows], points, k
        )
        radii[boundary_rows] = distances[
            np.searchsorted(query_idx, range(len(boundary_rows)), side="right") - 1
        ]
    return radii
