"""Profiling, imputation and category shares for the listing archive."""

from phoneshelf.plans.exploration.archive import (
    camera_totals,
    dataset_size_gate,
    dedupe_listings,
)
from phoneshelf.plans.exploration.estimates import (
    distinct_counts_approx,
    frequent_values_approx,
    numeric_profile_approx,
)
from phoneshelf.plans.exploration.filling import (
    attribute_densities,
    attribute_histograms,
    attribute_markers,
    imputation_values,
    top_spec_values,
)
from phoneshelf.plans.exploration.prepare import prepare_exploration_table
from phoneshelf.plans.exploration.profiles import (
    attribute_value_counts,
    category_profile,
    column_overview,
    missing_value_profile,
    numeric_profile,
)
from phoneshelf.plans.exploration.shares import (
    brand_share_bucketed,
    colour_popularity,
    cpu_family_share,
    os_version_share,
    price_segments_by_brand,
    price_status_counts,
)

__all__ = [
    "attribute_densities",
    "attribute_histograms",
    "attribute_markers",
    "attribute_value_counts",
    "brand_share_bucketed",
    "camera_totals",
    "category_profile",
    "colour_popularity",
    "column_overview",
    "cpu_family_share",
    "dataset_size_gate",
    "dedupe_listings",
    "distinct_counts_approx",
    "frequent_values_approx",
    "imputation_values",
    "missing_value_profile",
    "numeric_profile",
    "numeric_profile_approx",
    "os_version_share",
    "prepare_exploration_table",
    "price_segments_by_brand",
    "price_status_counts",
    "top_spec_values",
]
