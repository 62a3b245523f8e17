"""Find runs of consecutive equal values (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phoneshelf.operators.ordering import BLOCK_COLUMN, sort_into_blocks

_RUN_COLUMNS = ("run_length", "previous_value", "ended_at")


def find_value_runs(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: str
) -> DataFrame:
    """Return the first row of each maximal run of equal ``value`` per key; nulls compare equal.

    Adds ``run_length``, ``previous_value`` and ``ended_at``, which is ``order_by[0]`` of the next
    run's first row.

    A long history is split into blocks that are scanned in parallel. Only the first and last run of
    a block can cross a block boundary, so only those two are shuffled by key and merged.
    """
    block_runs = _find_runs_within_blocks(
        sort_into_blocks(df, keys, order_by), keys, order_by, value
    )
    is_boundary = F.col("_opens") | F.col("_closes")
    merged_runs = _merge_boundary_runs(
        block_runs.filter(is_boundary), df.columns, keys, order_by, value
    )
    return (
        block_runs.filter(~is_boundary)
        .select(*df.columns, *_RUN_COLUMNS)
        .unionByName(merged_runs)
    )


def _find_runs_within_blocks(
    blocks: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: str
) -> DataFrame:
    """Find each key's runs per block, flagging the first as ``_opens`` and the last as ``_closes``."""
    window = Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(*order_by)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position = F.col("_position")
    next_start = F.lead("_position").over(window)
    return (
        blocks.withColumns(
            {
                "_position": F.row_number().over(window),
                "_size": F.count("*").over(full_window),
                "previous_value": F.lag(value).over(window),
            }
        )
        .filter((position == 1) | ~F.equal_null(value, "previous_value"))
        .withColumns(
            {
                "run_length": F.coalesce(next_start, F.col("_size") + 1) - position,
                "ended_at": F.lead(order_by[0]).over(window),
                "_opens": position == 1,
                "_closes": next_start.isNull(),
            }
        )
    )


def _merge_boundary_runs(
    boundary_runs: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    order_by: Sequence[str],
    value: str,
) -> DataFrame:
    """Link each block's first run to the preceding run, and merge those with the same value."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    is_first = F.col("_opens")
    is_last = F.col("_closes")
    previous = F.lag(value).over(window)
    linked_runs = boundary_runs.withColumns(
        {
            "_continues": is_first
            & (F.row_number().over(window) > 1)
            & F.equal_null(value, previous),
            "previous_value": F.when(is_first, previous).otherwise(
                F.col("previous_value")
            ),
            "ended_at": F.when(is_last, F.lead(order_by[0]).over(window)).otherwise(
                F.col("ended_at")
            ),
        }
    )
    run_window = (
        Window.partitionBy(*keys, "_run")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        linked_runs.withColumn("_run", F.count_if(~F.col("_continues")).over(window))
        .withColumns(
            {
                "run_length": F.sum("run_length").over(run_window),
                "ended_at": F.last("ended_at").over(run_window),
            }
        )
        .filter(~F.col("_continues"))
        .select(*columns, *_RUN_COLUMNS)
    )
