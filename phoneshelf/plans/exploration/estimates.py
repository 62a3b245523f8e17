"""Approximate profiles of the full archive, duplicates included, in one scan with small shuffles."""

from pyspark.sql import DataFrame, SparkSession

from phoneshelf.operators import sketches
from phoneshelf.operators.profile import get_numeric_columns
from phoneshelf.sources.tables import read_table

IDENTIFYING_COLUMNS = ("ten", "duong_dan", "mau_sac", "cpu", "thiet_ke")
FREE_TEXT_COLUMNS = ("loai_dien_thoai", "mau_sac", "cpu", "thiet_ke")


def numeric_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric column's exact count, min and max, and quartiles within 0.1% rank error."""
    listings = read_table(spark, data_dir, "phone_listings").drop("row_id")
    return sketches.approximate_quartiles(listings, get_numeric_columns(listings))


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct names, products, colours, CPUs and designs per brand.

    Rows with a null brand hold the counts for the whole archive.
    """
    listings = read_table(spark, data_dir, "phone_listings")
    return sketches.approximate_distinct_counts(
        listings, IDENTIFYING_COLUMNS, "hang_dien_thoai"
    )


def frequent_values_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent free-text values: all with a frequency of at least 0.2%, none below 0.1%."""
    listings = read_table(spark, data_dir, "phone_listings")
    return sketches.approximate_frequent_values(
        listings, FREE_TEXT_COLUMNS, sure_share=0.002, never_share=0.001
    )
