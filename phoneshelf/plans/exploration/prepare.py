"""The end-to-end exploration pipeline as a single job.

Listings are deduplicated once, and row and null counts are collected while the result is written.
Two frequency tables, one numeric and one text, then supply the remaining profiles and all inputs
for preparing the listings, so the listings are shuffled only once.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from phoneshelf.concurrency import side_by_side
from phoneshelf.functions.categories import base_colour
from phoneshelf.functions.scores import camera_total
from phoneshelf.operators.impute import fill_nulls, fit_fills
from phoneshelf.operators.lookup import LookupTable
from phoneshelf.operators.profile import null_count_aggregates, size_aggregates
from phoneshelf.operators.readings import Readers, Readings
from phoneshelf.operators.shaping import all_not_null
from phoneshelf.plans.exploration import profiles
from phoneshelf.plans.exploration.archive import (
    CAMERA_TOTALS,
    archive_size,
    dedupe_listings,
)
from phoneshelf.plans.exploration.filling import FILL_RULES, TEXT_FILLS, impute_prices
from phoneshelf.plans.exploration.shares import build_brand_buckets
from phoneshelf.schema import LISTING
from phoneshelf.sources.tables import save_table, save_tables, materialize_wide
from phoneshelf.sources.workspace import join_path, resolve_output_dir

log = logging.getLogger(__name__)

_MISSING_PROFILE_TABLE = "missing_value_profile"
_PARSERS: Readers = {
    "mau_sac": {"colour": base_colour},
    **{
        source_column: {name: camera_total}
        for name, source_column in CAMERA_TOTALS.items()
    },
}


def _materialize_with_metrics(distinct: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the materialized listings and one row of size and null counts observed on write."""
    observation = Observation()
    metrics = [*size_aggregates(), *null_count_aggregates(LISTING)]
    materialized = materialize_wide(distinct.observe(observation, *metrics))
    dtypes = dict(materialized.agg(*metrics).dtypes)
    values = [
        F.lit(value).cast(dtypes[name]).alias(name)
        for name, value in observation.get.items()
    ]
    return materialized, distinct.sparkSession.range(1, numPartitions=1).select(values)


def _build_brand_lookup(texts: DataFrame) -> LookupTable:
    buckets = build_brand_buckets(texts).select(
        "hang_dien_thoai", "brand", "brand_group"
    )
    return LookupTable(buckets, ["hang_dien_thoai"])


def prepare_listings(
    distinct: DataFrame, numeric_counts: DataFrame, texts: DataFrame
) -> DataFrame:
    """Impute nulls, normalise colours and brands, and add camera totals to the distinct listings.

    ``numeric_counts`` and ``texts`` are the checkpointed frequency tables of those listings.
    """
    parsed_values, brand_lookup, fill_values = side_by_side(
        distinct.sparkSession,
        partial(Readings, texts, _PARSERS),
        partial(_build_brand_lookup, texts),
        partial(fit_fills, numeric_counts, FILL_RULES),
    )
    normalised = {"mau_sac": F.col("colour"), "hang_dien_thoai": F.col("brand")}
    return (
        fill_nulls(
            brand_lookup.join(parsed_values.add_to(distinct)),
            {**fill_values, **TEXT_FILLS},
        )
        .withColumns({**impute_prices(), **normalised})
        .select("row_id", *LISTING, "brand_group", *CAMERA_TOTALS)
    )


def prepare_exploration_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check the archive's size, then deduplicate, profile and prepare it for exploration.

    Writes ``size_check``, the three pre-imputation profiles and ``prepared_listings``. Columns that
    were more than 50% null are dropped from the saved table but kept in the returned DataFrame.
    """
    out_dir = resolve_output_dir(spark, out_dir, "exploration")
    distinct, metrics = _materialize_with_metrics(dedupe_listings(spark, data_dir))
    texts, numeric_counts, missing_profile = side_by_side(
        spark,
        partial(profiles.text_counts, distinct, *CAMERA_TOTALS.values()),
        partial(profiles.number_counts, distinct),
        partial(
            save_table,
            profiles.profile_gaps(distinct, metrics),
            join_path(out_dir, _MISSING_PROFILE_TABLE),
        ),
    )
    prepared = prepare_listings(distinct, numeric_counts, texts)
    size_observation = Observation()
    price_observation = Observation()
    null_price_count = F.count_if(~all_not_null(*impute_prices())).alias("unpriced")
    size_report = archive_size(distinct, metrics)
    observed_listings = prepared.observe(price_observation, null_price_count)
    save_tables(
        spark,
        out_dir,
        numeric_profile=partial(profiles.profile_numbers, numeric_counts),
        category_profile=partial(profiles.profile_categories, texts),
        size_check=partial(
            size_report.observe,
            size_observation,
            *(F.max(name).alias(name) for name in size_report.columns)
        ),
        prepared_listings=partial(
            observed_listings.drop, *profiles.get_dropped_columns(missing_profile)
        ),
    )
    log.info("Size check: %s", size_observation.get)
    if price_observation.get["unpriced"]:
        raise RuntimeError("Some listings have no price even after filling.")
    return prepared
