"""Breakdowns of the deduplicated listings by colour, price, OS, CPU and brand.

Text columns are aggregated before normalisation, so each distinct value is normalised only once.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phoneshelf.functions import categories
from phoneshelf.functions.basics import percent
from phoneshelf.functions.text import word
from phoneshelf.operators.frequencies import get_attribute_counts, value_counts
from phoneshelf.operators.lookup import LookupTable
from phoneshelf.operators.ordering import add_row_numbers
from phoneshelf.operators.shaping import with_column_once
from phoneshelf.plans.exploration.archive import read_distinct_listings
from phoneshelf.plans.exploration.filling import NEGOTIABLE_PRICE, impute_prices
from phoneshelf.sources.workspace import checkpoint

TOP_COLOURS = 5

# Below these thresholds, a brand is bucketed as Other in brand and brand_group respectively.
MIN_BRAND_LISTINGS = 10
MIN_BRAND_PCT = 5


def _count_listings_by(listings: DataFrame, column: str) -> DataFrame:
    return listings.groupBy(column).agg(F.count("*").alias("listing_count"))


def _sum_listing_counts(alias: str = "listing_count") -> Column:
    return F.sum("listing_count").alias(alias)


def _pct_within_group(*group_columns: str) -> Column:
    """Return each row's percentage of its group's listings. Assumes small window partitions."""
    return percent(
        F.col("listing_count"),
        F.sum("listing_count").over(Window.partitionBy(*group_columns)),
    )


def colour_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise colour names to base colours and rank them by listing count."""
    raw_counts = _count_listings_by(
        read_distinct_listings(spark, data_dir, "mau_sac"), "mau_sac"
    )
    colour_counts = (
        with_column_once(raw_counts, "colour", categories.base_colour("mau_sac"))
        .dropna(subset="colour")
        .groupBy("colour")
        .agg(_sum_listing_counts())
    )
    ranking = add_row_numbers(
        colour_counts, [F.desc("listing_count"), "colour"], "popularity_rank"
    )
    return ranking.withColumn("is_top_five", F.col("popularity_rank") <= TOP_COLOURS)


def price_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, discounted, negotiable-price and used listings."""
    distinct_listings = read_distinct_listings(
        spark, data_dir, "gia_moi", "gia_cu", "la_dien_thoai_cu"
    )
    return distinct_listings.withColumns(impute_prices()).agg(
        F.count("*").alias("total_count"),
        F.count_if(F.col("gia_cu") > F.col("gia_moi")).alias("discounted_count"),
        F.count_if(F.col("gia_cu") == NEGOTIABLE_PRICE).alias("negotiable_count"),
        F.count_if("la_dien_thoai_cu").alias("used_count"),
    )


def os_version_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings by OS family and version, with each family's share and version count."""
    os_counts = _count_listings_by(
        read_distinct_listings(spark, data_dir, "he_dieu_hanh"), "he_dieu_hanh"
    )
    version_counts = checkpoint(
        with_column_once(os_counts, "os_family", word("he_dieu_hanh", 0))
        .dropna(subset="os_family")
        .withColumn("os_version", F.coalesce(word("he_dieu_hanh", 1), F.lit("None")))
        .groupBy("os_family", "os_version")
        .agg(_sum_listing_counts())
    )
    family_stats = version_counts.groupBy("os_family").agg(
        _sum_listing_counts("family_count"),
        percent(
            F.sum("listing_count"), version_counts.agg(_sum_listing_counts()).scalar()
        ).alias("family_pct"),
        F.count("*").alias("family_versions"),
    )
    return LookupTable(family_stats, ["os_family"]).join(version_counts)


def cpu_family_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify CPU descriptions into five families and compute each family's share of listings."""
    return (
        _count_listings_by(read_distinct_listings(spark, data_dir, "cpu"), "cpu")
        .groupBy(categories.classify_cpu_family("cpu").alias("cpu_family"))
        .agg(_sum_listing_counts())
        .withColumn("share_pct", _pct_within_group())
    )


def build_brand_buckets(counts: DataFrame) -> DataFrame:
    """Return each raw brand name with its ``listing_count`` and three increasingly coarse labels.

    ``unified`` merges case variants, ``brand`` buckets rare brands as Other, and ``brand_group``
    also buckets those with a small market share. ``counts`` is a checkpointed frequency table.
    """
    raw_counts = get_attribute_counts(counts, "hang_dien_thoai", "listing_count")
    brand_listings = F.col("brand_listings")
    total = raw_counts.agg(_sum_listing_counts()).scalar()
    brand = F.when(brand_listings < MIN_BRAND_LISTINGS, categories.OTHER).otherwise(
        F.col("unified")
    )
    brand_group = F.when(
        100 * brand_listings < MIN_BRAND_PCT * total, categories.OTHER
    ).otherwise(brand)
    return (
        raw_counts.withColumn("unified", categories.unified_brand("hang_dien_thoai"))
        .withColumn(
            "brand_listings", F.sum("listing_count").over(Window.partitionBy("unified"))
        )
        .withColumns({"brand": brand, "brand_group": brand_group})
    )


def brand_share_bucketed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market share of each major brand, bucketing the rest as Other."""
    distinct_listings = read_distinct_listings(spark, data_dir, "hang_dien_thoai")
    return (
        build_brand_buckets(
            checkpoint(value_counts(distinct_listings, ["hang_dien_thoai"], "string"))
        )
        .groupBy("brand_group")
        .agg(_sum_listing_counts(), F.count_distinct("unified").alias("brand_count"))
        .withColumn("share_pct", _pct_within_group())
        .select("brand_group", "listing_count", "share_pct", "brand_count")
    )


def price_segments_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each brand's listings into budget, mid-range and premium segments."""
    return (
        read_distinct_listings(spark, data_dir, "hang_dien_thoai", "gia_moi")
        .filter(F.isnotnull("hang_dien_thoai") & F.isnotnull("gia_moi"))
        .groupBy(
            "hang_dien_thoai",
            categories.classify_price_segment(F.col("gia_moi")).alias("segment"),
        )
        .agg(F.count("*").alias("listing_count"), F.avg("gia_moi").alias("mean_price"))
        .withColumn("brand_pct", _pct_within_group("hang_dien_thoai"))
    )
