"""Rule-based recommendations that match a shopper's budget and preferences."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phoneshelf.functions.text import trim, word
from phoneshelf.operators.matching import find_best_matches
from phoneshelf.operators.shaping import filter_not_null, ensure_parallelism
from phoneshelf.sources.tables import read_table

MAX_RECOMMENDATIONS = 5

# Criteria for matching preferences to phones. ``newness`` is 1 for a new phone and 0 for a used
# one, and ``thrift`` is the negated price, so both act as lower bounds like the other minimums.
EXACT_MATCH_CRITERIA = ("brand", "os_family")
MINIMUM_CRITERIA = ("newness", "ram", "storage", "battery", "thrift")
CRITERIA = (*EXACT_MATCH_CRITERIA, *MINIMUM_CRITERIA)


def build_shopper_preferences(shoppers: DataFrame) -> DataFrame:
    """Return each ``shopper_id`` with a ``wish`` struct of ``CRITERIA``; null is unconstrained."""
    preferences = F.struct(
        F.lower(trim("brand")).alias("brand"),
        F.lower(trim("os_family")).alias("os_family"),
        F.when(~F.col("accepts_used"), 1).alias("newness"),
        F.col("min_ram").alias("ram"),
        F.col("min_storage").alias("storage"),
        F.col("min_battery").alias("battery"),
        (-F.col("max_price")).alias("thrift"),
    )
    return shoppers.select("shopper_id", preferences.alias("wish"))


def _descending_sort_key(name: str) -> Column:
    return F.coalesce(-F.col(name).cast("double"), F.lit(float("inf"))).alias(
        f"{name}_order"
    )


def get_available_phones(listings: DataFrame) -> DataFrame:
    """Return purchasable listings with their ``CRITERIA`` columns and their URL as ``family``.

    ``merit`` is a sort key: rating descending, then comment count descending, then price ascending.
    """
    sort_key = F.struct(
        *map(_descending_sort_key, ["danh_gia", "so_luong_binh_luan"]),
        "gia_moi",
        "row_id",
    )
    return ensure_parallelism(
        filter_not_null(listings, "duong_dan").filter(F.col("gia_moi") > 0)
    ).select(
        F.col("duong_dan").alias("family"),
        sort_key.alias("merit"),
        F.lower(trim("hang_dien_thoai")).alias("brand"),
        F.lower(word("he_dieu_hanh", 0)).alias("os_family"),
        (~F.col("la_dien_thoai_cu")).cast("int").alias("newness"),
        "ram",
        F.col("bo_nho_trong").alias("storage"),
        F.col("dung_luong_pin").alias("battery"),
        (-F.col("gia_moi")).alias("thrift"),
    )


def recommend_products(shoppers: DataFrame, phones: DataFrame) -> DataFrame:
    """Match each shopper row to up to ``MAX_RECOMMENDATIONS`` products that satisfy its ``wish``.

    Each distinct set of preferences is evaluated once, regardless of how many rows share it.
    """
    queries = shoppers.select("*", "wish.*")
    return find_best_matches(
        queries, phones, EXACT_MATCH_CRITERIA, MINIMUM_CRITERIA, MAX_RECOMMENDATIONS
    ).select(
        *shoppers.columns,
        F.col("rank").alias("pick_rank"),
        "merit.row_id",
        F.col("family").alias("duong_dan"),
        "merit.gia_moi",
    )


def recommend_for_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to each shopper the five top-rated products that meet all of their preferences."""
    shoppers = build_shopper_preferences(
        read_table(spark, data_dir, "shopper_profiles")
    )
    phones = get_available_phones(read_table(spark, data_dir, "phone_listings"))
    return recommend_products(shoppers, phones).drop("wish")
