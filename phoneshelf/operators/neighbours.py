"""Exact k nearest neighbours in low dimensions, without comparing all pairs.

1. Items with identical coordinates are collapsed into one point, so duplicates add no search cost.
2. A k-d tree built from a bounded sample partitions the space into cells with similar point counts.
3. Each cell computes a search radius per point that is guaranteed to contain enough neighbours, and
   replicates the point as a query to every cell within that radius: its own and a few adjacent ones.
4. Each cell runs a local search for its queries, and the nearest results per point are kept.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phoneshelf.operators import cells
from phoneshelf.operators.lookup import LookupTable
from phoneshelf.operators.ordering import top_n_per_group
from phoneshelf.sources.workspace import checkpoint

# Pickle the module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(cells)

# A task holds a cell with all its queries and their results, so the upper bound caps its memory.
_CELL_POINTS = (2_000, 20_000)
_MAX_CELLS = 32_768
_SAMPLES_PER_CELL = 64


def standardise_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert columns to z-scores using the population standard deviation; constants become 0."""

    def mean_and_stddev(name: str):
        return F.struct(
            F.avg(name), F.when(F.min(name) < F.max(name), F.stddev_pop(name))
        )

    moments = df.agg(*map(mean_and_stddev, columns)).first()
    return df.withColumns(
        {
            name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in zip(columns, moments, strict=True)
        }
    )


def _build_balanced_cells(points: DataFrame, axes: Sequence[str]) -> cells.KDTree:
    """Build a k-d tree from a sample of at most about ``_MAX_CELLS * _SAMPLES_PER_CELL`` points."""
    num_points = points.count()
    points_per_core = num_points / points.sparkSession.sparkContext.defaultParallelism
    points_per_cell = max(
        np.clip(points_per_core, *_CELL_POINTS), num_points / _MAX_CELLS
    )
    sample = points.select(*axes).sample(
        float(_SAMPLES_PER_CELL / points_per_cell), seed=0
    )
    return cells.KDTree(
        cells.to_coordinate_matrix(sample.toArrow(), axes), _SAMPLES_PER_CELL
    )


def _find_nearest_points(points: DataFrame, axes: Sequence[str], k: int) -> DataFrame:
    """Return each point's ``axes`` with the ``members`` and ``distance`` of at least its k nearest."""
    tree = _build_balanced_cells(points, axes)

    def assign_cells(batches):
        for batch in batches:
            yield batch.append_column(
                "cell", pa.array(tree.home(cells.to_coordinate_matrix(batch, axes)))
            )

    def route_queries(cell_points: pa.Table) -> pa.Table:
        coordinates = cells.to_coordinate_matrix(cell_points, axes)
        radii = cells.compute_search_radii(coordinates, tree, k)
        indices, target_cells = tree.within(coordinates, radii)
        queries = cell_points.select(axes).take(indices)
        return queries.append_column("radius", [radii[indices]]).append_column(
            "cell", [target_cells]
        )

    def search_cell(queries: pa.Table, cell_points: pa.Table) -> pa.Table:
        query_indices, point_indices, distances = cells.find_k_nearest(
            cells.to_coordinate_matrix(queries, axes),
            queries["radius"].to_numpy(),
            cells.to_coordinate_matrix(cell_points, axes),
            k,
        )
        query_points = queries.select(axes).take(query_indices)
        neighbours = query_points.append_column(
            "members", cell_points["members"].take(point_indices)
        )
        return neighbours.append_column("distance", [distances])

    axes_ddl = ", ".join(f"{axis} double" for axis in axes)
    point_ddl = f"{axes_ddl}, members {dict(points.dtypes)['members']}"
    by_cell = points.mapInArrow(assign_cells, f"{point_ddl}, cell bigint").groupBy(
        "cell"
    )
    routed = by_cell.applyInArrow(
        route_queries, f"{axes_ddl}, radius double, cell bigint"
    ).groupBy("cell")
    return routed.cogroup(by_cell).applyInArrow(
        search_cell, f"{point_ddl}, distance double"
    )


def nearest_neighbours(
    items: DataFrame, id_column: str, axes: Sequence[str], k: int
) -> DataFrame:
    """Return each item's id with the ``rank``, ``neighbour`` and ``distance`` of its k nearest items.

    Ids must be unique and the axes non-null doubles. Distance is Euclidean, ties go to the smaller
    id, and self-matches are excluded. ``items`` is scanned more than once, so checkpoint it first.
    """
    axes, k_with_self = list(axes), k + 1
    points = checkpoint(
        top_n_per_group(items, axes, [id_column], k_with_self, "seat")
        .groupBy(*axes)
        .agg(F.collect_list(id_column).alias("members"))
    )
    candidates = _find_nearest_points(points, axes, k_with_self).select(
        *axes, "distance", F.explode("members").alias("neighbour")
    )
    neighbour_lists = (
        top_n_per_group(
            candidates, axes, ["distance", "neighbour"], k_with_self, "seat"
        )
        .groupBy(*axes)
        .agg(
            F.sort_array(F.collect_list(F.struct("distance", "neighbour"))).alias(
                "shortlist"
            )
        )
    )
    without_self = F.filter(
        "shortlist", lambda entry: entry.neighbour != F.col(id_column)
    )
    return (
        LookupTable(neighbour_lists, axes)
        .join(items, "inner")
        .select(
            id_column, F.posexplode(F.slice(without_self, 1, k)).alias("place", "entry")
        )
        .select(
            id_column,
            (F.col("place") + 1).alias("rank"),
            "entry.neighbour",
            "entry.distance",
        )
    )
