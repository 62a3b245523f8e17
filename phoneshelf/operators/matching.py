"""Find the top items that satisfy all of a query's conditions, without a cross join.

A condition requires an item's value to equal the query's, or to be at least the query's. A null in
the query is a wildcard; a null in the item fails any non-wildcard condition.

1. Each value is bucketized into a *level*: the number of queried thresholds that it meets. Items
   with the same values and levels match the same queries, so only the top few are kept.
2. Queries and items are grouped into *panels*, one per queried combination of equality values.
   High-cardinality levels are encoded as digits, and the panels are split by the leading digits.
   Each panel is therefore a small grid with a few items per point, regardless of the data.
3. A task evaluates each distinct query point of a panel once, using bitmaps of the panel's items.
   The results are joined back to the queries, so no task holds the queries themselves in memory.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from phoneshelf.operators import bitmaps
from phoneshelf.operators.levels import ThresholdBucketizer
from phoneshelf.operators.lookup import LookupTable
from phoneshelf.operators.ordering import top_n_per_group
from phoneshelf.schema import to_ddl

# Pickle the module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(bitmaps)

PANEL_POINTS = 1 << 16
_WILDCARD = "*"


@dataclass(frozen=True)
class _Axis:
    """A grid axis that encodes one condition's ``levels`` in a fixed number of ``digits``.

    An item's level is at least a query's if they differ at most in the last digit and the item's is
    no smaller, or else if the item has the greater digit where they first differ.
    """

    levels: int
    digits: int = 1

    @property
    def base(self) -> int:
        return math.ceil(self.levels ** (1 / self.digits))

    def places(self, level: Column, is_query: bool) -> Column:
        """Return a ``(panel, digit)`` struct per digit; levels with the same prefix share a panel."""

        def encode_digit(position: int) -> Column:
            prefix = F.floor(level / self.base**position)
            panel = F.floor(prefix / self.base) * self.digits + position
            digit = prefix % self.base + int(is_query and position > 0)
            return F.struct(panel.alias("panel"), digit.alias("digit"))

        return F.array(*map(encode_digit, range(self.digits)))


def _plan_axes(level_counts: Mapping[str, int], panel_points: int) -> dict[str, _Axis]:
    """Choose the fewest digits per condition that limit a panel to ``panel_points`` points."""
    axes = {name: _Axis(count) for name, count in level_counts.items()}
    while math.prod(axis.base for axis in axes.values()) > max(
        panel_points, 2 ** len(axes)
    ):
        widest = max(axes, key=lambda name: axes[name].base)
        axes[widest] = replace(axes[widest], digits=axes[widest].digits + 1)
    return axes


def _build_equality_key(name: str) -> Column:
    """Build the join key for an equality condition; null maps to the wildcard."""
    return F.coalesce(
        F.concat(F.lit("="), F.col(name).cast("string")), F.lit(_WILDCARD)
    )


def _explode_to_panels(
    df: DataFrame,
    axes: Mapping[str, _Axis],
    is_query: bool,
    after_split: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Explode each row into one row per ``panel`` it belongs to, replacing levels with digits."""
    for name, axis in axes.items():
        df = df.withColumn(name, F.explode(axis.places(F.col(name), is_query)))
        if axis.digits > 1:
            df = after_split(df)
    panel = F.concat_ws("/", *(F.col(name).panel for name in axes))
    return df.withColumns(
        {"panel": panel, **{name: F.col(name).digit for name in axes}}
    )


def _select_top_items(df: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """Return the best item from each of the top ``count`` families per key."""
    best_per_family = df.groupBy(*keys, "family").agg(F.min("merit").alias("merit"))
    return top_n_per_group(best_per_family, keys, ["merit"], count, "rank")


def _find_candidates(
    items: DataFrame, query_keys: DataFrame, axes: Mapping[str, _Axis], count: int
) -> DataFrame:
    """Return the top items at each panel point, for the equality keys in ``query_keys``.

    Candidates are pruned after every step that can map items from different points to the same one.
    """

    def prune(df: DataFrame) -> DataFrame:
        return _select_top_items(
            df, [*reversed(axes), *query_keys.columns], count
        ).drop("rank")

    candidates = prune(items)
    for name in query_keys.columns:
        key_and_wildcard = F.array_distinct(F.array(name, F.lit(_WILDCARD)))
        candidates = candidates.withColumn(name, F.explode(key_and_wildcard))
    candidates = prune(candidates.join(query_keys, query_keys.columns, "left_semi"))
    return _explode_to_panels(candidates, axes, is_query=False, after_split=prune)


def find_best_matches(
    queries: DataFrame,
    items: DataFrame,
    equal: Sequence[str],
    at_least: Sequence[str],
    count: int,
    panel_points: int = PANEL_POINTS,
) -> DataFrame:
    """Return each query's id columns with the ``rank``, ``family`` and ``merit`` of its top matches.

    Both inputs have the ``equal`` and ``at_least`` columns; the remaining columns of ``queries``
    identify a query. ``items`` also has ``merit`` (lower is better) and ``family``; only the best
    match per family is kept. Both inputs are scanned more than once.
    """
    equal, at_least = list(equal), list(at_least)
    id_columns = [name for name in queries.columns if name not in equal + at_least]
    bucketizers = {name: ThresholdBucketizer(name, queries, items) for name in at_least}
    axes = _plan_axes(
        {name: bucketizers[name].count for name in at_least}, panel_points
    )
    equality_keys = {name: _build_equality_key(name) for name in equal}

    def map_to_grid(df: DataFrame) -> DataFrame:
        for name in at_least:
            df = bucketizers[name].of(df)
        return df.withColumns(equality_keys)

    query_keys = queries.withColumns(equality_keys).select(*equal).distinct()
    candidates = _find_candidates(map_to_grid(items), query_keys, axes, count)
    query_points = _explode_to_panels(map_to_grid(queries), axes, is_query=True)
    query_points = query_points.select(
        *id_columns, F.struct(*equal, "panel", *at_least).alias("point")
    )
    best = candidates.select(F.array(F.struct("family", "merit")).alias("best"))
    result_schema = StructType.fromDDL(
        to_ddl(dict(query_points.select("point").dtypes + best.dtypes))
    )

    def match_panel(points: pa.Table, panel_items: pa.Table) -> pa.Table:
        sorted_items = panel_items.sort_by("merit")
        offsets, indices = bitmaps.first_matches(
            points, sorted_items, at_least, "family", count
        )
        matched = (
            sorted_items.select(["family", "merit"])
            .take(indices)
            .to_struct_array()
            .combine_chunks()
        )
        match_lists = pa.ListArray.from_arrays(offsets, matched)
        return pa.table(
            [points["point"], match_lists], schema=to_arrow_schema(result_schema)
        )

    point_matches = (
        query_points.select("point", "point.*")
        .distinct()
        .groupBy(*equal, "panel")
        .cogroup(candidates.groupBy(*equal, "panel"))
        .applyInArrow(match_panel, result_schema)
    )
    matches = (
        LookupTable(point_matches, ["point"])
        .join(query_points, "inner")
        .select(*id_columns, F.posexplode("best").alias("place", "match"))
        .select(*id_columns, "match.*", (F.col("place") + 1).alias("rank"))
    )
    spans_multiple_panels = any(axis.digits > 1 for axis in axes.values())
    return (
        _select_top_items(matches, id_columns, count)
        if spans_multiple_panels
        else matches
    )
