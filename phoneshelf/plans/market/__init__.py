"""Market analysis of discounts, brands, designs, specifications and prices."""

from phoneshelf.plans.market.brands import (
    brand_mean_price,
    top_brands_by_comments,
    top_models_of_top_brands,
)
from phoneshelf.plans.market.customers import (
    comment_outliers,
    comments_by_discount,
    customer_trend_bands,
    discount_comment_trend,
    discount_density,
    discount_histogram,
    rating_by_warranty,
)
from phoneshelf.plans.market.deliveries import analyse_listing_files
from phoneshelf.plans.market.designs import design_term_counts, top_designs
from phoneshelf.plans.market.prices import (
    explore_price_relations,
    price_box_stats,
    price_outliers,
    price_trend_bands,
    price_trend_lines,
)
from phoneshelf.plans.market.report import market_questions_report
from phoneshelf.plans.market.specs import (
    cpu_scores,
    encode_spec_scores,
    pair_plot_sample,
    spec_price_correlations,
    spec_score_densities,
)

__all__ = [
    "analyse_listing_files",
    "brand_mean_price",
    "comment_outliers",
    "comments_by_discount",
    "cpu_scores",
    "customer_trend_bands",
    "design_term_counts",
    "discount_comment_trend",
    "discount_density",
    "discount_histogram",
    "encode_spec_scores",
    "explore_price_relations",
    "market_questions_report",
    "pair_plot_sample",
    "price_box_stats",
    "price_outliers",
    "price_trend_bands",
    "price_trend_lines",
    "rating_by_warranty",
    "spec_price_correlations",
    "spec_score_densities",
    "top_brands_by_comments",
    "top_designs",
    "top_models_of_top_brands",
]
