"""Single-pass approximate profiles whose memory use does not grow with the table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phoneshelf.operators.quantiles import QUARTILES
from phoneshelf.operators.shaping import create_names_df

_QUANTILE_ACCURACY = 4_000  # the relative rank error is at most 1 / accuracy
_HLL_LOG2_REGISTERS = 14  # a standard error of 0.8 percent
_FREQUENT_ITEMS_ERROR = (
    4  # with m counters and n values, the count error is below this times n/m
)
_MERGE_FAN_IN = 256


def approximate_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact count, min and max, and the approximate quartiles per ``column_name``."""
    fractions = list(QUARTILES.values())

    def build_stats(name: str):
        value = F.col(name).cast("double")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("value_count"),
            F.min(value).alias("min_value"),
            F.percentile_approx(value, fractions, _QUANTILE_ACCURACY).alias(
                "quartiles"
            ),
            F.max(value).alias("max_value"),
        )

    quartiles = [
        F.get("quartiles", index).alias(name) for index, name in enumerate(QUARTILES)
    ]
    return (
        df.agg(F.array(*map(build_stats, columns)).alias("columns"))
        .select(F.inline("columns"))
        .select("column_name", "value_count", "min_value", *quartiles, "max_value")
    )


def approximate_distinct_counts(
    df: DataFrame, columns: Sequence[str], group_column: str
) -> DataFrame:
    """Return ``value_count`` and ``distinct_estimate`` per ``column_name`` and non-null group.

    Rows with a null ``group_column`` cover the whole table, by merging the groups' sketches.
    """

    def build_sketch(name: str):
        # Hash first so that empty strings are counted; the sketch would otherwise skip them.
        hashed = F.when(F.isnotnull(name), F.xxhash64(name))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("value_count"),
            F.hll_sketch_agg(hashed, _HLL_LOG2_REGISTERS).alias("sketch"),
        )

    rollup_keys = F.array_distinct(F.array(group_column, F.lit(None)))
    sketches = (
        df.groupBy(group_column)
        .agg(F.array(*map(build_sketch, columns)).alias("columns"))
        .select(group_column, F.inline("columns"))
        .withColumn(group_column, F.explode(rollup_keys))
    )
    zero_counts = create_names_df(df.sparkSession, "column_name", columns).withColumn(
        "value_count", F.lit(0)
    )
    return (
        sketches.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name", group_column)
        .agg(
            F.sum("value_count").alias("value_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias(
                "distinct_estimate"
            ),
        )
    )


def approximate_frequent_values(
    df: DataFrame, columns: Sequence[str], sure_share: float, never_share: float
) -> DataFrame:
    """Return frequent values of string columns, with ``count_estimate`` and exact ``value_count``.

    Every value with at least ``sure_share`` of a column's non-null values is reported, and none
    with less than ``never_share``. The per-task sketches are merged in two stages.
    """
    tolerance = (sure_share - never_share) / 2
    num_counters = F.lit(round(_FREQUENT_ITEMS_ERROR / tolerance))
    max_items = F.lit(round(1 / never_share))
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col("value"), num_counters
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), max_items)
    return (
        df.select(F.posexplode(F.array(*columns)).alias("position", "value"))
        .filter(F.isnotnull("value"))
        .withColumn("team", F.floor(F.spark_partition_id() / _MERGE_FAN_IN))
        .groupBy("position", "team")
        .agg(F.count("*").alias("value_count"), partial_sketch.alias("sketch"))
        .groupBy("position")
        .agg(F.sum("value_count").alias("value_count"), merged_sketch.alias("sketch"))
        .select(
            F.get(F.lit(list(columns)), "position").alias("column_name"),
            F.inline(top_items).alias("category", "count_estimate"),
            "value_count",
        )
        .filter(
            F.col("count_estimate") >= (never_share + tolerance) * F.col("value_count")
        )
    )
