"""Ranks, running totals and top-k lists that never sort a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phoneshelf.functions.basics import ColumnOrName
from phoneshelf.sources.workspace import checkpoint

BLOCK_COLUMN = "_block"

SortOrder = Sequence[ColumnOrName]


def sort_into_blocks(
    df: DataFrame, groups: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Range-partition the rows into blocks of roughly equal size, numbered in ``BLOCK_COLUMN``.

    A large group can span several blocks. The range boundaries are sampled, so the result is
    checkpointed to give every reader the same blocks, even after an executor is lost.
    """
    partitioned_df = df.repartitionByRange(*groups, *order_by)
    return checkpoint(partitioned_df.withColumn(BLOCK_COLUMN, F.spark_partition_id()))


def add_running_totals(
    blocks: DataFrame, groups: Sequence[str], order_by: SortOrder, weight: ColumnOrName
) -> DataFrame:
    """Add ``running_total`` (including the current row) and ``group_total`` to sorted blocks.

    Each block is summed independently; only one subtotal per block is combined across the group.
    """
    # Use a struct as the join key: unlike plain columns, its fields are compared null-safely.
    block_key = F.struct(*groups, BLOCK_COLUMN).alias("_piece")
    group_window = Window.partitionBy(*groups).orderBy(BLOCK_COLUMN)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        blocks.groupBy(*groups, BLOCK_COLUMN)
        .agg(F.sum(weight).alias("_subtotal"))
        .select(
            block_key,
            (F.sum("_subtotal").over(group_window) - F.col("_subtotal")).alias(
                "_offset"
            ),
            F.sum("_subtotal").over(full_window).alias("group_total"),
        )
    )
    block_window = (
        Window.partitionBy("_piece")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        blocks.select("*", block_key)
        .withColumn("_so_far", F.sum(weight).over(block_window))
        .join(offsets, "_piece")
        .withColumn("running_total", F.col("_offset") + F.col("_so_far"))
        .drop("_piece", "_offset", "_so_far", BLOCK_COLUMN)
    )


def add_row_numbers(
    df: DataFrame, order_by: SortOrder, rank_column: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Add 1-based row numbers within each group, for groups of any size."""
    totals = add_running_totals(
        sort_into_blocks(df, groups, order_by), groups, order_by, F.lit(1)
    )
    return totals.select(
        *df.columns, F.col("running_total").cast("int").alias(rank_column)
    )


def top_n(df: DataFrame, order_by: SortOrder, n: int, rank_column: str) -> DataFrame:
    """Return the first ``n`` rows, ranked from 1. Each task emits at most ``n`` rows."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_column), "*"
    )


def top_n_per_group(
    df: DataFrame, groups: Sequence[str], order_by: SortOrder, n: int, rank_column: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, ranked from 1.

    Spark applies the limit within each task before the shuffle, so even a skewed group shuffles
    at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*groups).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= n)
