"""Frequency analysis of the shop's phone design descriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phoneshelf.functions.categories import split_design_phrases
from phoneshelf.functions.text import trim
from phoneshelf.operators.ordering import top_n
from phoneshelf.operators.shaping import filter_not_null
from phoneshelf.sources.tables import read_table

TOP_DESIGNS = 20


def _count_descriptions(listings: DataFrame) -> DataFrame:
    """Count listings per design description. All variants and crawls of a product share one."""
    return filter_not_null(listings, "thiet_ke").groupBy("thiet_ke").count()


def design_terms(listings: DataFrame) -> DataFrame:
    """Split design descriptions into lowercase phrases and count the occurrences of each."""
    return (
        _count_descriptions(listings)
        .select(F.explode(split_design_phrases("thiet_ke")).alias("phrase"), "count")
        .groupBy(trim(F.lower("phrase")).alias("term"))
        .agg(F.sum("count").alias("term_count"))
    )


def design_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the phrases in the design descriptions, as input for a word cloud."""
    return design_terms(read_table(spark, data_dir, "phone_listings"))


def top_designs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most common full design descriptions among priced listings."""
    design_counts = (
        _count_descriptions(
            filter_not_null(read_table(spark, data_dir, "phone_listings"), "gia_moi")
        )
        .groupBy(F.lower("thiet_ke").alias("design"))
        .agg(F.sum("count").alias("listing_count"))
    )
    return top_n(
        design_counts, [F.desc("listing_count"), "design"], TOP_DESIGNS, "design_rank"
    )
