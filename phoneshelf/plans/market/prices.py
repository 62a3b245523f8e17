"""Relationships between price and memory, battery capacity and screen size."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phoneshelf.operators.frequencies import count_by_group
from phoneshelf.operators.quantiles import compute_box_plot_stats, find_outliers
from phoneshelf.operators.regression import (
    compute_confidence_bands,
    correlation_matrix,
    fit_linear_regressions,
)
from phoneshelf.operators.shaping import filter_not_null
from phoneshelf.sources.tables import read_table, save_tables
from phoneshelf.sources.workspace import resolve_output_dir

CORRELATION_COLUMNS = (
    "gia_moi",
    "dung_luong_pin",
    "ram",
    "bo_nho_trong",
    "kich_thuoc_man_hinh",
)
MEMORY_COLUMNS = ("ram", "bo_nho_trong")

_MEMORY_SIZE_KEY = ("attribute", "attribute_value")
_PRICE_TRENDS = [(name, "gia_moi") for name in MEMORY_COLUMNS]


def _unpivot_memory_sizes(listings: DataFrame) -> DataFrame:
    """Unpivot each priced listing into a RAM row and a storage row, dropping null sizes."""
    sizes = filter_not_null(listings, "gia_moi").unpivot(
        ["row_id", "gia_moi"], list(MEMORY_COLUMNS), *_MEMORY_SIZE_KEY
    )
    return filter_not_null(
        sizes.select("attribute", "row_id", "attribute_value", "gia_moi"),
        *_MEMORY_SIZE_KEY
    )


def price_correlations(listings: DataFrame) -> DataFrame:
    """Compute the correlation matrix of price, battery capacity, RAM, storage and screen size."""
    return correlation_matrix(listings, CORRELATION_COLUMNS)


def price_lines(listings: DataFrame) -> DataFrame:
    """Fit least-squares regressions of price on RAM and on storage."""
    regressions = fit_linear_regressions(
        filter_not_null(listings, "gia_moi"), _PRICE_TRENDS
    )
    r2 = (F.col("correlation") ** 2).alias("r2")
    return regressions.select(
        F.col("x_name").alias("attribute"), "pair_count", "slope", "intercept", r2
    )


def price_boxes(listings: DataFrame) -> DataFrame:
    """Compute box plot statistics of price for each RAM size and each storage size."""
    counts = count_by_group(
        _unpivot_memory_sizes(listings), _MEMORY_SIZE_KEY, "gia_moi"
    )
    box_stats = compute_box_plot_stats(counts, _MEMORY_SIZE_KEY)
    return box_stats.drop("mean_value").withColumnRenamed(
        "value_count", "listing_count"
    )


def price_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit linear regressions of price on RAM and on storage."""
    return price_lines(read_table(spark, data_dir, "phone_listings"))


def price_trend_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 95% confidence band for each regression in ``price_trend_lines``."""
    priced_listings = filter_not_null(
        read_table(spark, data_dir, "phone_listings"), "gia_moi"
    )
    bands = compute_confidence_bands(priced_listings, _PRICE_TRENDS)
    return bands.withColumnsRenamed({"x_name": "attribute", "fitted": "fitted_price"})


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of price for each RAM size and each storage size."""
    return price_boxes(read_table(spark, data_dir, "phone_listings"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings priced outside the box plot fences for their RAM or storage size."""
    memory_sizes = _unpivot_memory_sizes(read_table(spark, data_dir, "phone_listings"))
    return find_outliers(memory_sizes, _MEMORY_SIZE_KEY, "gia_moi")


def explore_price_relations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the price analyses as a single job and return the correlation matrix.

    Writes ``correlation_matrix``, ``price_trend_lines`` and ``price_box_stats``.
    """
    listings = read_table(spark, data_dir, "phone_listings")
    tables = save_tables(
        spark,
        resolve_output_dir(spark, out_dir, "price-relations"),
        correlation_matrix=partial(price_correlations, listings),
        price_trend_lines=partial(price_lines, listings),
        price_box_stats=partial(price_boxes, listings),
    )
    return tables["correlation_matrix"]
