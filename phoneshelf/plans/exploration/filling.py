"""Missing-value imputation and the resulting distributions for exploratory analysis."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phoneshelf.functions.basics import map_lookup
from phoneshelf.functions.scores import camera_total
from phoneshelf.operators.distributions import estimate_densities, compute_histograms
from phoneshelf.operators.frequencies import drop_null_values, value_counts
from phoneshelf.operators.impute import (
    FrequencyRankedMean,
    Mean,
    impute_counts,
    compute_fill_values,
    fit_fills,
)
from phoneshelf.operators.ordering import top_n_per_group
from phoneshelf.operators.quantiles import summarise
from phoneshelf.plans.exploration.archive import CAMERA_TOTALS, read_distinct_listings
from phoneshelf.sources.workspace import checkpoint

FILL_RULES = {
    "ram": FrequencyRankedMean(),
    "bo_nho_trong": FrequencyRankedMean(),
    "dung_luong_pin": FrequencyRankedMean(values=10),
    "cong_suat_sac": FrequencyRankedMean(rarest=True),
    "do_sang_man_hinh": Mean(digits=2),
    "tan_so_quet": Mean(digits=0),
}
TEXT_FILLS = {
    "cpu": "Unknown",
    "loai_man_hinh": "Unknown",
    "loai_pin": "Không xác định",
}

# Sentinel for phones listed without a price, meaning that the price is negotiable.
NEGOTIABLE_PRICE = -1

TOP_VALUES = {"ram": 5, "bo_nho_trong": 5, "cong_suat_sac": 10, "tan_so_quet": 4}
CHARTED_COLUMNS = (
    "thoi_gian_bao_hanh",
    "danh_gia",
    "so_luong_binh_luan",
    "kich_thuoc_man_hinh",
    "dung_luong_pin",
    "do_sang_man_hinh",
)


def impute_prices() -> dict[str, Column]:
    """Impute the current and old prices from each other, falling back to ``NEGOTIABLE_PRICE``."""
    return {
        "gia_moi": F.coalesce("gia_moi", "gia_cu", F.lit(NEGOTIABLE_PRICE)),
        "gia_cu": F.coalesce("gia_cu", "gia_moi", F.lit(NEGOTIABLE_PRICE)),
    }


def _get_imputed_counts(counts: DataFrame, columns: Collection[str]) -> DataFrame:
    """Return the frequency table after imputing nulls in ``columns``."""
    checkpointed = checkpoint(counts)
    rules = {name: rule for name, rule in FILL_RULES.items() if name in columns}
    return impute_counts(checkpointed, fit_fills(checkpointed, rules))


def _compute_chart_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chart value counts, counting camera strings first so each is parsed only once."""
    camera_columns = {
        source_column: name for name, source_column in CAMERA_TOTALS.items()
    }
    distinct = read_distinct_listings(
        spark, data_dir, *CHARTED_COLUMNS, *camera_columns
    )
    camera_counts = value_counts(distinct, list(camera_columns), "string").withColumns(
        {
            "attribute": map_lookup("attribute", camera_columns),
            "value": camera_total("value"),
        }
    )
    counts = value_counts(distinct, CHARTED_COLUMNS).unionByName(camera_counts)
    return checkpoint(_get_imputed_counts(counts, CHARTED_COLUMNS))


def imputation_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fill value and null count for each numeric specification."""
    counts = value_counts(
        read_distinct_listings(spark, data_dir, *FILL_RULES), list(FILL_RULES)
    )
    return compute_fill_values(checkpoint(counts), FILL_RULES).withColumnRenamed(
        "attribute", "column_name"
    )


def top_spec_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most common RAM, storage, charging power and refresh rate values after imputation."""
    distinct = read_distinct_listings(spark, data_dir, *TOP_VALUES)
    counts = _get_imputed_counts(value_counts(distinct, list(TOP_VALUES)), TOP_VALUES)
    order = [F.desc("weight"), "value"]
    max_rank = max(TOP_VALUES.values())
    return (
        top_n_per_group(
            drop_null_values(counts), ["attribute"], order, max_rank, "popularity_rank"
        )
        .filter(F.col("popularity_rank") <= map_lookup("attribute", TOP_VALUES))
        .select("attribute", "popularity_rank", "value", "weight")
        .withColumnsRenamed({"value": "attribute_value", "weight": "listing_count"})
    )


def attribute_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of warranty, rating, comments, battery, screen size, brightness and cameras."""
    bins = compute_histograms(_compute_chart_counts(spark, data_dir))
    return bins.withColumnRenamed("weight", "listing_count")


def attribute_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate smooth density curves for ``attribute_histograms``."""
    return estimate_densities(_compute_chart_counts(spark, data_dir))


def attribute_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and quartile markers after imputation, to match ``attribute_histograms``."""
    return summarise(
        drop_null_values(_compute_chart_counts(spark, data_dir)), ["attribute"]
    )
