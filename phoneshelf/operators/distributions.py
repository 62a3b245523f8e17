"""Histograms and kernel density estimates for the attributes of a frequency table.

Both read the table more than once, so checkpoint it first. The broadcast tables have one row per
attribute, that is, per column of the source table.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phoneshelf.operators.frequencies import drop_null_values
from phoneshelf.operators.quantiles import weighted_mean
from phoneshelf.sources.workspace import checkpoint

HISTOGRAM_BINS = 30
DENSITY_POINTS = 200

_CELLS_PER_BANDWIDTH = 64
_KERNEL_CUTOFF = (
    10  # in bandwidths; beyond this, the kernel is below 10^-21 of its peak
)


def _replicate_with_index(
    df: DataFrame, index_column: str, num_copies: int
) -> DataFrame:
    return df.withColumn(
        index_column, F.explode(F.sequence(F.lit(0), F.lit(num_copies - 1)))
    )


def compute_histograms(counts: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Compute an equal-width histogram over each attribute's range, including empty bins.

    The last bin includes its upper edge.

    Returns ``attribute``, ``bin_no``, ``bin_low``, ``bin_high`` and ``weight``.
    """
    non_null_df = drop_null_values(counts)
    min_value = F.min("value")
    max_value = F.max("value")
    margin = F.when(min_value == max_value, 0.5).otherwise(0.0)
    ranges_df = non_null_df.groupBy("attribute").agg(
        (min_value - margin).alias("low"),
        ((max_value + margin) - (min_value - margin)).alias("span"),
    )
    low = F.col("low")
    span = F.col("span")
    bin_no = F.col("bin_no")
    bin_index = F.least(F.floor(bins * (F.col("value") - low) / span), F.lit(bins - 1))
    binned_df = non_null_df.join(F.broadcast(ranges_df), "attribute").withColumn(
        "bin_no", bin_index
    )
    empty_bins_df = _replicate_with_index(ranges_df, "bin_no", bins).withColumn(
        "weight", F.lit(0)
    )
    return (
        binned_df.drop("value")
        .unionByName(empty_bins_df)
        .groupBy("attribute", "low", "span", "bin_no")
        .agg(F.sum("weight").alias("weight"))
        .select(
            "attribute",
            bin_no.cast("int"),
            (low + bin_no * span / bins).alias("bin_low"),
            (low + (bin_no + 1) * span / bins).alias("bin_high"),
            "weight",
        )
    )


def _compute_kde_params(non_null_df: DataFrame, num_points: int) -> DataFrame:
    """Compute the grid (``low``, ``step``), ``total`` weight and ``bandwidth`` per attribute.

    Constant attributes are excluded.
    """
    value = F.col("value")
    weight = F.col("weight")
    total = F.sum("weight")
    means_df = non_null_df.groupBy("attribute").agg(
        weighted_mean(value, weight).alias("mean")
    )
    variance = F.try_divide(F.sum(weight * (value - F.col("mean")) ** 2), total - 1)
    return (
        non_null_df.join(F.broadcast(means_df), "attribute")
        .groupBy("attribute")
        .agg(
            F.min(value).alias("low"),
            ((F.max(value) - F.min(value)) / (num_points - 1)).alias("step"),
            total.alias("total"),
            (F.sqrt(variance) * total**-0.2).alias("bandwidth"),
        )
        .filter(F.col("step") > 0)
    )


def estimate_densities(
    counts: DataFrame, num_points: int = DENSITY_POINTS
) -> DataFrame:
    """Compute a Gaussian kernel density estimate with Scott's bandwidth on an evenly spaced grid.

    Values are first grouped into bins 1/64 of the bandwidth wide and replaced by the bin's weighted
    mean. Each bin contributes only to grid points within the kernel cutoff. The error stays well
    below one percent of the peak density. Constant attributes are excluded.

    Returns ``attribute``, ``point_no``, ``x``, ``bandwidth`` and ``density``.
    """
    non_null_df = drop_null_values(counts)
    params_df = checkpoint(_compute_kde_params(non_null_df, num_points))
    value, weight = F.col("value"), F.col("weight")
    low = F.col("low")
    step = F.col("step")
    bandwidth = F.col("bandwidth")
    x = low + F.col("point_no") * step

    def to_grid_index(position: Column) -> Column:
        index = F.round((position - low) / step)
        return F.greatest(F.lit(0), F.least(index, F.lit(num_points - 1))).cast("int")

    cutoff = _KERNEL_CUTOFF * bandwidth
    grid_indices = F.sequence(
        to_grid_index(value - cutoff), to_grid_index(value + cutoff)
    )
    contributions_df = (
        non_null_df.join(F.broadcast(params_df), "attribute")
        .groupBy(
            *params_df.columns,
            F.floor((value - low) / bandwidth * _CELLS_PER_BANDWIDTH),
        )
        .agg(weighted_mean(value, weight).alias("value"), F.sum(weight).alias("weight"))
        .withColumn("point_no", F.explode(grid_indices))
        .select(
            *params_df.columns,
            "point_no",
            (weight * F.exp(-0.5 * ((x - value) / bandwidth) ** 2)).alias("mass"),
        )
    )
    zero_grid_df = _replicate_with_index(params_df, "point_no", num_points).withColumn(
        "mass", F.lit(0.0)
    )
    density = F.sum("mass") / (F.col("total") * bandwidth * math.sqrt(2 * math.pi))
    return (
        contributions_df.unionByName(zero_grid_df)
        .groupBy(*params_df.columns, "point_no")
        .agg(density.alias("density"))
        .select("attribute", "point_no", x.alias("x"), "bandwidth", "density")
    )
