"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phoneshelf.functions.basics import ColumnOrName
from phoneshelf.operators.lookup import LookupTable
from phoneshelf.sources.tables import materialize_wide


def _build_edges(pairs: DataFrame, src: ColumnOrName, dst: ColumnOrName) -> DataFrame:
    edges = pairs.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    # Materialise as a table for accurate size statistics. A checkpoint would keep Spark's estimate,
    # which every join multiplies, so planning would dominate the runtime after a few iterations.
    return materialize_wide(edges.filter(edges.high != edges.low).distinct())


def _find_unconverged_nodes(edges: DataFrame) -> LookupTable:
    """Return each ``node`` that is not a star's centre or leaf, with its ``least`` neighbour."""
    return LookupTable(
        edges.union(edges.select("low", "high"))
        .toDF("node", "neighbour")
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), F.max("neighbour").alias("greatest"))
        .filter(F.col("least") < F.least("node", "greatest"))
        .drop("greatest"),
        ["node"],
    )


def connected_components(pairs: DataFrame, src: str, dst: str) -> DataFrame:
    """Return each non-root ``node`` with the smallest id it can reach as its ``component``.

    Iterations alternately reconnect a node's larger or smaller neighbours to its minimum neighbour.
    The edge count never increases, the iteration count is logarithmic in the component size, and
    adjacency lists are never collected in one place.
    """
    edges = _build_edges(pairs, src, dst)
    for moved_col, fixed_col in cycle([("low", "high"), ("high", "low")]):
        unconverged = _find_unconverged_nodes(edges)
        if unconverged.is_empty:
            return edges.toDF("node", "component")
        joined = unconverged.join(edges.withColumn("node", F.col(moved_col)))
        endpoint = F.when(F.col("least") != F.col(fixed_col), F.col("least")).otherwise(
            F.col(moved_col)
        )
        edges = _build_edges(joined, endpoint, fixed_col)
