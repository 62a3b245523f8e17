"""Exact quantiles and box plot statistics for groups of any size.

``counts`` has the group columns, a non-null ``value`` and its ``weight``. Spark's ``percentile``
would collect all distinct values of a group in one task's memory; here they stay distributed over
sorted blocks, and a running total locates the values at the quantile positions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phoneshelf.operators.frequencies import count_by_group
from phoneshelf.operators.lookup import LookupTable
from phoneshelf.operators.ordering import add_running_totals, sort_into_blocks

QUARTILES = {"lower_quartile": 0.25, "median_value": 0.5, "upper_quartile": 0.75}
_IQR_MULTIPLIER = 1.5  # distance from quartile to fence, in interquartile ranges


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return an aggregate expression for the weighted mean of the non-null values."""
    weighted_sum = F.sum(value.cast("double") * weight)
    return F.try_divide(weighted_sum, F.sum(F.when(value.isNotNull(), weight)))


def _quantile(fraction: float) -> Column:
    """Interpolate linearly at position ``fraction * (n - 1)`` of the n sorted values."""

    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col("running_total") > position, F.col("value")))

    position = fraction * (F.col("group_total") - 1)
    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position % 1)


def _summarise_blocks(
    blocks: DataFrame, groups: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    return (
        add_running_totals(blocks, groups, ["value"], "weight")
        .groupBy(*groups)
        .agg(
            F.sum("weight").alias("value_count"),
            F.min("value").alias("min_value"),
            *(_quantile(fraction).alias(name) for name, fraction in quantiles.items()),
            F.max("value").alias("max_value"),
            weighted_mean(F.col("value"), F.col("weight")).alias("mean_value"),
        )
    )


def summarise(
    counts: DataFrame, groups: Sequence[str], quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Return ``value_count``, ``min_value``, quantiles, ``max_value`` and ``mean_value`` per group."""
    return _summarise_blocks(
        sort_into_blocks(counts, groups, ["value"]), groups, quantiles
    )


def _with_fences(summary: DataFrame) -> DataFrame:
    """Add the Tukey fences ``low_fence`` and ``high_fence``, beyond which a value is an outlier."""
    q1 = F.col("lower_quartile")
    q3 = F.col("upper_quartile")
    margin = _IQR_MULTIPLIER * (q3 - q1)
    return summary.withColumns({"low_fence": q1 - margin, "high_fence": q3 + margin})


def compute_box_plot_stats(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return ``value_count``, ``mean_value``, quartiles, whiskers and ``outlier_count`` per group.

    Null groups are excluded. A whisker ends at the last value within its fence, never inside the box.
    """
    blocks = sort_into_blocks(counts, groups, ["value"])
    stats_lookup = LookupTable(
        _with_fences(_summarise_blocks(blocks, groups, QUARTILES)), groups
    )
    is_inlier = F.col("value").between(F.col("low_fence"), F.col("high_fence"))
    inlier_value = F.when(is_inlier, F.col("value"))
    return (
        stats_lookup.join(blocks, "inner")
        .groupBy(*groups, "value_count", "mean_value", *QUARTILES)
        .agg(
            F.least(F.min(inlier_value), "lower_quartile").alias("whisker_low"),
            F.greatest(F.max(inlier_value), "upper_quartile").alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("weight"))).alias(
                "outlier_count"
            ),
        )
    )


def find_outliers(df: DataFrame, groups: Sequence[str], column: str) -> DataFrame:
    """Return the rows whose non-null ``column`` lies outside their group's Tukey fences.

    Adds ``side`` (``low`` or ``high``) and the ``fence`` that the value crossed.
    """
    value = F.col(column)
    low = F.col("low_fence")
    high = F.col("high_fence")
    fences = _with_fences(summarise(count_by_group(df, groups, column), groups))
    return (
        LookupTable(fences.select(*groups, low, high), groups)
        .join(df, "inner")
        .filter(~value.between(low, high))
        .select(
            *df.columns,
            F.when(value < low, "low").otherwise("high").alias("side"),
            F.when(value < low, low).otherwise(high).alias("fence"),
        )
    )
