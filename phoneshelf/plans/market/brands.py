"""Brand and model rankings by comment count, and brand rankings by mean price."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phoneshelf.functions.attributes import USED_KEYWORD
from phoneshelf.operators.ordering import add_row_numbers, top_n, top_n_per_group
from phoneshelf.operators.shaping import filter_not_null
from phoneshelf.sources.tables import read_table

TOP_BRANDS = 10
TOP_MODELS = 3
LOW_LISTING_THRESHOLD = 10


def rank_brands_by_comments(brand_totals: DataFrame) -> DataFrame:
    """Return the top brands by ``comment_total``, with their ``brand_rank``."""
    return top_n(
        brand_totals,
        [F.desc("comment_total"), "hang_dien_thoai"],
        TOP_BRANDS,
        "brand_rank",
    )


def discussed_brands(listings: DataFrame) -> DataFrame:
    """Sum comment counts by brand and return the top brands."""
    valid_listings = filter_not_null(listings, "hang_dien_thoai", "so_luong_binh_luan")
    comment_total = F.sum("so_luong_binh_luan").alias("comment_total")
    return rank_brands_by_comments(
        valid_listings.groupBy("hang_dien_thoai").agg(comment_total)
    )


def discussed_models(listings: DataFrame, leading: DataFrame) -> DataFrame:
    """Return the top models by comment count for each brand in ``leading``.

    ``leading`` holds the top ten brands returned by ``discussed_brands``.
    """
    model_columns = ["hang_dien_thoai", "ten", "so_luong_binh_luan"]
    models = (
        filter_not_null(listings, *model_columns)
        .join(F.broadcast(leading), "hang_dien_thoai")
        .select("brand_rank", *model_columns)
        .distinct()
    )
    order_by = [F.desc("so_luong_binh_luan"), F.desc("ten")]
    top_models = top_n_per_group(
        models, ["brand_rank"], order_by, TOP_MODELS, "model_rank"
    )
    return top_models.select("brand_rank", "model_rank", *model_columns)


def brand_prices(listings: DataFrame) -> DataFrame:
    """Rank brands with more than ``LOW_LISTING_THRESHOLD`` new phones by mean new-phone price."""
    has_used_keyword = F.coalesce(F.col("ten").contains(USED_KEYWORD), F.lit(False))
    brand_stats = (
        filter_not_null(listings, "hang_dien_thoai", "gia_moi")
        .filter(~has_used_keyword)
        .groupBy("hang_dien_thoai")
        .agg(F.count("*").alias("listing_count"), F.avg("gia_moi").alias("mean_price"))
        .filter(F.col("listing_count") > LOW_LISTING_THRESHOLD)
    )
    return add_row_numbers(
        brand_stats, [F.desc("mean_price"), "hang_dien_thoai"], "price_rank"
    )


def top_brands_by_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten brands by comment count (reviews and questions)."""
    return discussed_brands(read_table(spark, data_dir, "phone_listings"))


def top_models_of_top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three models of each of the top ten brands, both ranked by comment count."""
    listings = read_table(spark, data_dir, "phone_listings")
    return discussed_models(listings, discussed_brands(listings))


def brand_mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank brands by the mean price of their new phones, excluding brands with few listings."""
    return brand_prices(read_table(spark, data_dir, "phone_listings"))
