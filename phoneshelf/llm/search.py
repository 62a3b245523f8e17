"""Batch top-k vector search, either exact or approximate using LSH forests.

Items are hash-partitioned by id into shards, and queries into blocks, so duplicate vectors cause no
skew. Each block-shard pair forms a tile of bounded size that emits one top-k list per query, and a
tree aggregation merges those lists. Nothing is broadcast or collected, so the query set can be as
large as the item set.

Both searches return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, and handle edge
cases the same way. An item with the same id as the query is excluded, and ties go to the smaller
id. Rows with a null id, a null vector, or a null or non-finite component are dropped. For duplicate
ids, the minimum vector is used. Shorter vectors are zero-padded. A query with fewer than k
candidates returns all of them, empty input returns no rows, and other columns are not read.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from phoneshelf.llm.kernels.forest import nearest
from phoneshelf.llm.kernels.products import (
    TopK,
    Vectors,
    best_products,
    build_top_k_table,
)
from phoneshelf.operators.shaping import filter_not_null

BLOCK_ROWS = 16_384
_MAX_BLOCK_ELEMENTS = 1 << 22
_FAN_IN = 64

# Takes a query block, an item shard and k, and yields the top-k items for each query.
SearchFn = Callable[..., Iterator[TopK]]


def _is_finite(vector: str) -> Column:
    return F.forall(
        vector, lambda component: F.abs(component.cast("double")) < math.inf
    )


def to_fixed_point(vector: str, scale: int) -> Column:
    """Multiply each component by ``scale`` and round down; return null unless all are finite."""
    rounded = F.transform(
        vector, lambda component: F.floor(scale * component.cast("double"))
    )
    return F.when(_is_finite(vector), rounded)


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str, dtype: str
) -> DataFrame:
    """Select valid rows as ``id`` and ``vector``, casting the components to ``dtype``."""
    vectors = df.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.col(vector_column).cast(f"array<{dtype}>").alias("vector"),
    )
    return filter_not_null(vectors, "id").filter(_is_finite("vector"))


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def _replicate_across_grid(
    vectors: DataFrame, axis: str, grid: dict[str, int]
) -> GroupedData:
    """Hash-partition the vectors along one grid ``axis`` and replicate them along the other."""
    (other_axis,) = grid.keys() - {axis}
    return (
        vectors.withColumn(axis, F.pmod(F.hash("id", F.lit(axis)), F.lit(grid[axis])))
        .withColumn(
            other_axis, F.explode(F.sequence(F.lit(0), F.lit(grid[other_axis] - 1)))
        )
        .groupBy(*grid)
    )


class _TileGrid:
    """A grid that pairs each block of ``queries`` with each shard of ``items``."""

    def __init__(self, queries: DataFrame, items: DataFrame, block_rows: int):
        shapes = [
            df.agg(F.count("*"), F.max(F.size("vector"))).first()
            for df in (queries, items)
        ]
        self.width = max(max_dim or 1 for _, max_dim in shapes)
        rows_per_block = max(min(block_rows, _MAX_BLOCK_ELEMENTS // self.width), 1)
        num_blocks, num_shards = (
            max(math.ceil(count / rows_per_block), 1) for count, _ in shapes
        )
        self.grid = {"block": num_blocks, "shard": num_shards}
        self.queries = _deduplicate_by_id(queries)
        self.items = _deduplicate_by_id(items)

    def best_lists(self, queries: DataFrame, search: SearchFn, k: int) -> DataFrame:
        """Run ``search`` on every tile and merge each ``query``'s top k (``best``) across shards.

        Columns of ``queries`` after the id and vector are passed to ``search`` as extra arguments.
        """
        if k < 1:
            raise ValueError("k must be at least 1.")
        width = self.width
        extra_columns = queries.columns[2:]
        num_shards = self.grid["shard"]

        def search_tile(query_table: pa.Table, item_table: pa.Table) -> pa.Table:
            if not (len(query_table) and len(item_table)):
                return pa.table({})
            block = Vectors.of(query_table, width)
            shard = Vectors.of(item_table, width)
            extras = query_table.select(["id", *extra_columns]).sort_by("id")
            results = search(
                block, shard, k, *(extras[name].to_numpy() for name in extra_columns)
            )
            return build_top_k_table(block, shard, results).append_column(
                "shard", query_table["shard"]
            )

        score_type = self.items.schema["vector"].dataType.elementType.simpleString()
        output_schema = (
            f"query bigint, best array<struct<loss:{score_type},id:bigint>>, shard int"
        )
        tiles = _replicate_across_grid(queries, "block", self.grid).cogroup(
            _replicate_across_grid(self.items, "shard", self.grid)
        )
        top_k = tiles.applyInArrow(search_tile, output_schema)
        parent = F.floor(F.col("shard") / _FAN_IN).alias("shard")
        merged = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias(
            "best"
        )
        while num_shards > 1:
            top_k = top_k.groupBy("query", parent).agg(merged)
            num_shards = math.ceil(num_shards / _FAN_IN)
        return top_k.drop("shard")


def _explode_rankings(top_k: DataFrame) -> DataFrame:
    return top_k.select("query", F.posexplode("best").alias("place", "found")).select(
        F.col("query").alias("query_id"),
        (F.col("place") + 1).alias("rank"),
        F.col("found.id").alias("vec_id"),
        (0 - F.col("found.loss")).alias("score"),
    )


def exact_top_k(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top k items by inner product, using tiled matrix multiplication.

    Integer vectors give exact integer scores that saturate at the 64-bit limits; other types give
    doubles. See the module docstring for edge cases.
    """
    types = [df.schema[vector_column].dataType.elementType for df in (queries, items)]
    dtype = (
        "bigint"
        if all(isinstance(element, IntegralType) for element in types)
        else "double"
    )
    queries, items = (
        _select_valid_vectors(df, id_column, vector_column, dtype)
        for df in (queries, items)
    )
    grid = _TileGrid(queries, items, block_rows)
    return _explode_rankings(grid.best_lists(grid.queries, best_products, k))


def approximate_neighbours(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    recall: float = 0.97,
    trees: int = 64,
    block_rows: int = BLOCK_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top k by cosine similarity, using an LSH forest per shard.

    The first pass descends to the query's longest prefix matches in every shard. The k-th best
    score across shards determines how far the second pass must ascend the trees, so the search
    terminates early in shards that contain none of the query's neighbours.

    Every item is indexed. A true neighbour is found with probability at least ``recall`` regardless
    of the data, because a query with distant neighbours ascends further. More ``trees`` use more
    memory and produce fewer candidates. Scores are exact cosines in double precision. Zero vectors
    are dropped; see the module docstring for other edge cases.
    """
    is_nonzero = F.exists("vector", lambda component: component != 0)
    queries, items = (
        _select_valid_vectors(df, id_column, vector_column, "double").filter(is_nonzero)
        for df in (queries, items)
    )
    search = partial(nearest, trees=trees, recall=recall, seed=seed)
    grid = _TileGrid(queries, items, block_rows)
    first_pass = grid.best_lists(
        grid.queries.withColumn("floor", F.lit(1.0)), search, k
    )
    kth_best = F.coalesce(-F.get("best", k - 1).loss, F.lit(-1.0))
    lower_bounds = first_pass.select(
        F.col("query").alias("id"), kth_best.alias("floor")
    )
    return _explode_rankings(
        grid.best_lists(grid.queries.join(lower_bounds.hint("merge"), "id"), search, k)
    )
