"""Exact profiles of the deduplicated listings, before imputation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phoneshelf.operators.dedupe import get_distinct_row_null_masks
from phoneshelf.operators.frequencies import (
    drop_null_values,
    value_counts,
    compute_value_shares,
)
from phoneshelf.operators.ordering import add_row_numbers
from phoneshelf.operators.profile import (
    describe_columns,
    describe_numeric_columns,
    profile_missing_values,
)
from phoneshelf.operators.quantiles import QUARTILES
from phoneshelf.plans.exploration.archive import dedupe_listings, read_distinct_listings
from phoneshelf.schema import LISTING, NUMERIC_COLUMNS
from phoneshelf.sources.tables import read_table, save_table
from phoneshelf.sources.workspace import checkpoint, join_path, resolve_output_dir

MAX_MISSING_PCT = 50

CATEGORY_COLUMNS = (
    "loai_dien_thoai",
    "mau_sac",
    "he_dieu_hanh",
    "cpu",
    "thiet_ke",
    "hang_dien_thoai",
    "loai_man_hinh",
    "loai_pin",
    "la_dien_thoai_cu",
)
COUNTED_ATTRIBUTES = (
    "thoi_gian_bao_hanh",
    "ram",
    "bo_nho_trong",
    "dung_luong_pin",
    "cong_suat_sac",
    "kich_thuoc_man_hinh",
    "do_sang_man_hinh",
    "tan_so_quet",
    "so_the_sim",
)


def profile_gaps(distinct: DataFrame, tally: DataFrame | None = None) -> DataFrame:
    """Rank listing columns by descending null rate and flag those above ``MAX_MISSING_PCT``."""
    return profile_missing_values(distinct.select(*LISTING), tally).select(
        "column_name",
        "missing_count",
        "missing_pct",
        F.coalesce(F.col("missing_pct") > MAX_MISSING_PCT, F.lit(False)).alias(
            "is_dropped"
        ),
        "missing_rank",
    )


def get_dropped_columns(missing_profile: DataFrame) -> list[str]:
    """Return the columns flagged ``is_dropped`` in the output of ``profile_gaps``."""
    return [row.column_name for row in missing_profile.filter("is_dropped").collect()]


def number_counts(distinct: DataFrame) -> DataFrame:
    """Build a checkpointed frequency table of the numeric columns."""
    return checkpoint(value_counts(distinct, NUMERIC_COLUMNS))


def text_counts(distinct: DataFrame, *other_columns: str) -> DataFrame:
    """Build a checkpointed frequency table of the categorical columns and ``other_columns``."""
    return checkpoint(
        value_counts(distinct, [*CATEGORY_COLUMNS, *other_columns], "string")
    )


def profile_numbers(numbers: DataFrame) -> DataFrame:
    """Return the null rate, min, quartiles, max and mean of each numeric column.

    All statistics except the mean are rounded to two decimals.
    """
    columns_to_round = ["missing_pct", "min_value", *QUARTILES, "max_value"]
    return describe_numeric_columns(numbers, NUMERIC_COLUMNS).select(
        F.col("attribute").alias("column_name"),
        *(F.bround(name, 2).alias(name) for name in columns_to_round),
        "mean_value",
    )


def profile_categories(texts: DataFrame) -> DataFrame:
    """Return the value counts of each categorical column, with percentages to one decimal."""
    return compute_value_shares(
        texts.filter(F.col("attribute").isin(*CATEGORY_COLUMNS))
    ).select(
        F.col("attribute").alias("column_name"),
        F.col("value").alias("category"),
        F.col("weight").alias("listing_count"),
        F.bround("share_pct", 1).alias("share_pct"),
        "num_values",
        F.bround("missing_pct", 1).alias("missing_pct"),
    )


def column_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each column's type, values and mode, before deduplication."""
    return describe_columns(
        read_table(spark, data_dir, "phone_listings").drop("row_id")
    )


def missing_value_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank the columns by null rate.

    Writes the deduplicated listings to the ``dense_listings`` table, dropping columns that are
    more than 50% null.
    """
    listings = read_table(spark, data_dir, "phone_listings").drop("row_id")
    missing_profile = checkpoint(profile_gaps(get_distinct_row_null_masks(listings)))
    path = join_path(
        resolve_output_dir(spark, out_dir, "missing-values"), "dense_listings"
    )
    save_table(
        dedupe_listings(spark, data_dir).drop(
            "copies", *get_dropped_columns(missing_profile)
        ),
        path,
    )
    return missing_profile


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric column: null rate, min, max, exact quartiles and mean."""
    return profile_numbers(
        number_counts(read_distinct_listings(spark, data_dir, *NUMERIC_COLUMNS))
    )


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each categorical column: null rate, cardinality and value distribution."""
    return profile_categories(
        text_counts(read_distinct_listings(spark, data_dir, *CATEGORY_COLUMNS))
    )


def attribute_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank every value of the warranty, memory, battery, screen and SIM attributes."""
    distinct_listings = read_distinct_listings(spark, data_dir, *COUNTED_ATTRIBUTES)
    counts = drop_null_values(value_counts(distinct_listings, COUNTED_ATTRIBUTES))
    return add_row_numbers(
        counts, [F.desc("weight"), "value"], "frequency_rank", ["attribute"]
    ).toDF("attribute", "attribute_value", "listing_count", "frequency_rank")
