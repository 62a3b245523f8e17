"""Relationships between discount and comment count, and between warranty length and rating."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phoneshelf.operators.distributions import estimate_densities, compute_histograms
from phoneshelf.operators.quantiles import (
    compute_box_plot_stats,
    find_outliers,
    weighted_mean,
)
from phoneshelf.operators.regression import (
    compute_confidence_bands,
    fit_weighted_regression,
)
from phoneshelf.operators.shaping import filter_not_null
from phoneshelf.sources.tables import read_table
from phoneshelf.sources.workspace import checkpoint

_COMMENT_COUNT_COLUMN = "so_luong_binh_luan"
_COMMENT_TREND = ("reduction", _COMMENT_COUNT_COLUMN)
_RATING_TREND = ("thoi_gian_bao_hanh", "danh_gia")


def _with_discount(listings: DataFrame) -> DataFrame:
    """Add signed ``discount``, ``is_discounted`` and ``reduction`` (null unless discounted)."""
    discount = F.col("gia_cu") - F.col("gia_moi")
    return listings.withColumns(
        {
            "discount": discount,
            "is_discounted": discount > 0,
            "reduction": F.when(discount > 0, discount),
        }
    )


def _get_listing_discounts(listings: DataFrame) -> DataFrame:
    """Filter to listings with both prices and a comment count, and add the discount columns."""
    return _with_discount(
        filter_not_null(listings, "gia_cu", "gia_moi", _COMMENT_COUNT_COLUMN)
    )


def count_discount_pairs(listings: DataFrame) -> DataFrame:
    """Count listings per (discount, comment count) pair as ``weight``.

    The result is checkpointed for reuse across the discount metrics.
    """
    grouped = _get_listing_discounts(listings).groupBy(
        "discount", "is_discounted", _COMMENT_COUNT_COLUMN
    )
    return checkpoint(grouped.agg(F.count("*").alias("weight")))


def _sum_weights(
    pairs: DataFrame, group_key: Column | str, value_column: str
) -> DataFrame:
    grouped = pairs.groupBy(
        group_key, F.col(value_column).cast("double").alias("value")
    )
    return grouped.agg(F.sum("weight").alias("weight"))


def _count_discounts(pairs: DataFrame) -> DataFrame:
    return _sum_weights(pairs, F.lit("discount").alias("attribute"), "discount")


def discount_bins(pairs: DataFrame) -> DataFrame:
    """Compute the discount histogram from the output of ``count_discount_pairs``."""
    bins = compute_histograms(_count_discounts(pairs))
    return bins.drop("attribute").withColumnRenamed("weight", "listing_count")


def comment_boxes(pairs: DataFrame) -> DataFrame:
    """Compute the mean and box plot statistics of comment counts, grouped by ``is_discounted``."""
    counts = _sum_weights(pairs, "is_discounted", _COMMENT_COUNT_COLUMN)
    return compute_box_plot_stats(counts, ["is_discounted"]).withColumnsRenamed(
        {"value_count": "listing_count", "mean_value": "mean_comments"}
    )


def discount_trend(pairs: DataFrame) -> DataFrame:
    """Compute the correlation and regression line of comment count against discount.

    The correlation covers all pairs; the line is fitted on discounted listings only.
    """
    discounted_fit = fit_weighted_regression(
        pairs.filter("is_discounted"), "discount", _COMMENT_COUNT_COLUMN
    )
    fit_struct = F.struct(
        F.col("pair_count").alias("discounted_count"), "slope", "intercept"
    )
    return (
        fit_weighted_regression(pairs, "discount", _COMMENT_COUNT_COLUMN)
        .withColumn("line", discounted_fit.select(fit_struct).scalar())
        .select("pair_count", "correlation", "line.*")
    )


def warranty_ratings(listings: DataFrame) -> DataFrame:
    """Compute the mean rating per warranty length, with a regression over all rated listings."""
    grouped = filter_not_null(listings, *_RATING_TREND).groupBy(*_RATING_TREND)
    pairs = checkpoint(grouped.agg(F.count("*").alias("weight")))
    regression = fit_weighted_regression(pairs, *_RATING_TREND)
    mean_rating = weighted_mean(F.col("danh_gia"), F.col("weight"))
    return (
        pairs.groupBy("thoi_gian_bao_hanh")
        .agg(F.sum("weight").alias("listing_count"), mean_rating.alias("mean_rating"))
        .withColumn(
            "trend",
            regression.select(F.struct("slope", "intercept", "correlation")).scalar(),
        )
        .select("thoi_gian_bao_hanh", "listing_count", "mean_rating", "trend.*")
    )


def _read_discount_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_discount_pairs(read_table(spark, data_dir, "phone_listings"))


def discount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of discounts with equal-width bins."""
    return discount_bins(_read_discount_pairs(spark, data_dir))


def discount_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density curve corresponding to ``discount_histogram``."""
    counts = checkpoint(_count_discounts(_read_discount_pairs(spark, data_dir)))
    return estimate_densities(counts).drop("attribute")


def comments_by_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the comment counts of discounted and non-discounted listings."""
    return comment_boxes(_read_discount_pairs(spark, data_dir))


def comment_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings whose comment count is outside the whiskers of ``comments_by_discount``."""
    discounts = _get_listing_discounts(read_table(spark, data_dir, "phone_listings"))
    comment_counts = discounts.select("row_id", "is_discounted", _COMMENT_COUNT_COLUMN)
    return find_outliers(comment_counts, ["is_discounted"], _COMMENT_COUNT_COLUMN)


def discount_comment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether larger discounts correlate with more comments."""
    return discount_trend(_read_discount_pairs(spark, data_dir))


def rating_by_warranty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether longer warranties correlate with higher ratings."""
    return warranty_ratings(read_table(spark, data_dir, "phone_listings"))


def customer_trend_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% confidence bands for comment count vs. price reduction and rating vs. warranty.

    If a horizontal line fits inside a band, the trend may not be statistically significant.
    """
    listings = _with_discount(read_table(spark, data_dir, "phone_listings"))
    bands = compute_confidence_bands(listings, [_COMMENT_TREND, _RATING_TREND])
    return bands.withColumnRenamed("x_name", "attribute")
